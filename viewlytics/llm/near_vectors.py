"""Near-duplicate vectors: pairs whose cosine reaches a threshold, and the groups they form.

Random hyperplanes cut the space; the sides a vector lies on are the bits of its signature. Vectors with equal
signatures in one of several tables are compared by exact cosine in double precision. The number of bits grows with
the logarithm of the number of vectors, so buckets stay small; the number of tables follows from the recall wanted
for pairs right at the threshold. Links form groups as connected components.

Equal vectors are compared once and counted as often as they occur. A vector that is null or zero, or that holds a
null, NaN or infinite component, links with nothing; nor do vectors of different lengths link. A null id takes part,
but names no group unless all ids in it are null. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.llm.buckets import BLOCK, roots, wanted_pairs, with_blocks
from viewlytics.llm.graph import components
from viewlytics.llm.storage import stored

# Vectors that share a bucket by chance, about.
BUCKET = 500


def plan_tables(n: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits a signature and number of tables for ``n`` vectors.

    A random hyperplane leaves two vectors at angle a on one side with probability 1 - a / pi.
    """
    bits = max(1, math.ceil(math.log2(max(n / BUCKET, 2))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same)))


def _signatures(vectors: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """``vectors`` (node, copies, vector) with ``buckets``, one for each table."""
    def sign(batches):
        for batch in batches:
            column = batch.column("vector")
            sizes = np.diff(column.offsets.to_numpy())
            flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.cumsum(sizes) - sizes
            out = np.zeros((len(sizes), tables), dtype=np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                values = flat[starts[rows][:, None] + np.arange(size)]
                planes = np.random.default_rng([seed, int(size)]).standard_normal((size, tables * bits))
                sides = (values @ planes > 0).reshape(len(rows), tables, bits)
                # Vectors of another length get other buckets.
                key = (int(size) * tables + np.arange(tables)) << 32
                out[rows] = key + sides @ (1 << np.arange(bits))
            offsets = pa.array(np.arange(len(sizes) + 1) * tables, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))],
                [*batch.schema.names, "buckets"])

    kind = dict(vectors.dtypes)["vector"]
    return vectors.mapInArrow(sign, f"node long, copies long, vector {kind}, buckets array<long>")


def near_vectors(embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.99999, seed: int = 0,
                 block: int = BLOCK) -> DataFrame:
    """For each row of ``embeddings`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors whose cosine with this one is ``threshold`` or more. ``component_id`` is
    the smallest id that links lead to, the row's own included; ``kept`` marks the row that has it. A task compares
    about two times ``block`` vectors at most.
    """
    number = F.col("embedding").isNotNull() & ~F.exists(
        F.coalesce("embedding", F.array()),
        lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = number & F.exists("embedding", lambda x: x != 0)
    nodes = stored(
        embeddings.where(usable).groupBy(F.col("embedding").alias("vector"))
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .select(F.monotonically_increasing_id().alias("node"), "copies", "first_id", "vector"), "vectors")
    bits, tables = plan_tables(nodes.count(), threshold, recall)
    signed = _signatures(nodes.select("node", "copies", "vector"), bits, tables, seed)

    def compare(group: pa.Table) -> pa.Table:
        nodes, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        values = np.array(group.column("vector").to_pylist(), dtype=np.float64)
        # Powers of two scale exactly, so neither tiny nor huge components lose the squares.
        values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
        norms = np.sqrt((values * values).sum(axis=1))
        linked = values @ values.T / (norms[:, None] * norms[None, :]) >= threshold
        rows = np.flatnonzero(linked.sum(axis=1) > 1)
        linked = linked[np.ix_(rows, rows)]
        if len(rows):
            buckets = group.column("buckets").take(pa.array(rows)).to_pylist()
            linked &= wanted_pairs(buckets, group.column("bucket")[0].as_py(), group.column("block").to_numpy()[rows],
                                   group.column("low")[0] != group.column("high")[0])
        found = linked.any(axis=1) if len(rows) else np.zeros(0, dtype=bool)
        root = roots(linked, nodes[rows]) if len(rows) else nodes[rows]
        return pa.table({"a": nodes[rows][found], "b": root[found], "links": (linked @ copies[rows])[found]})

    found = stored(
        with_blocks(signed, block=block).groupBy("bucket", "low", "high")
        .applyInArrow(compare, "a long, b long, links long"),
        "vector-links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b"))
    placed = (nodes.join(groups, "node", "left").join(links, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    firsts = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(firsts, "component").select(
        "vector", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    # An unusable vector has no match there.
    rows = embeddings.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"))
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
