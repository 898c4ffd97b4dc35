"""Exact search for the vectors with the largest inner products, with KD-trees.

Vectors are dealt into shards. A task builds a KD-tree over its shard: median splits on the widest component down to
small leaves, each with its tight bounding box. A box bounds the inner product of a query with everything inside it.
Each query visits the leaves from the best bound down and stops at the first bound below its k-th best score so far.
Every query first searches one shard; the k-th score found there goes along to all other shards.

Components are made whole numbers, floor(scale * x), so scores are exact. A shorter vector counts as filled up with
zeros. Vectors that are null or that hold a null, NaN or infinite component take no part, nor do null ids. Rows that
share an id are rows of their own, as queries and as results. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.llm.storage import stored

SHARD, LEAF, QUERIES = 8192, 256, 2048
_FOUND = "query_key long, query_id long, vec_id long, score long"


def build_leaves(values: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Row numbers of the leaves of a KD-tree: the widest component is split at its median until leaves are small."""
    open_, leaves = [np.arange(len(values))], []
    while open_:
        rows = open_.pop()
        spread = np.ptp(values[rows], axis=0) if len(rows) > leaf else np.zeros(1)
        if not spread.any():
            leaves.append(rows)
            continue
        axis = int(spread.argmax())
        order = np.argpartition(values[rows, axis], len(rows) // 2)
        open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def search(values: np.ndarray, ids: np.ndarray, keys: np.ndarray, queries: np.ndarray, query_keys: np.ndarray,
           bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each query, but its own: (query's row, id, score). Scores below ``bounds`` may be left out.

    Keys tell rows apart; ids may repeat.
    """
    leaves = build_leaves(values)
    low = np.array([values[rows].min(axis=0) for rows in leaves])
    high = np.array([values[rows].max(axis=0) for rows in leaves])
    reach = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-reach, axis=1, kind="stable")
    everyone = np.arange(len(queries))
    kth = bounds.copy()
    best = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=values.dtype))
    for turn in range(len(leaves)):
        leaf = order[:, turn]
        active = reach[everyone, leaf] >= kth
        if not active.any():
            break
        parts = [best]
        for one in np.unique(leaf[active]):
            asking, rows = np.flatnonzero(active & (leaf == one)), leaves[one]
            scores = queries[asking] @ values[rows].T
            keep = scores >= kth[asking][:, None]
            keep &= keys[rows][None, :] != query_keys[asking][:, None]
            q, r = np.nonzero(keep)
            parts.append((asking[q], ids[rows[r]], scores[q, r]))
        who, which, score = (np.concatenate(x) for x in zip(*parts))
        rank = np.lexsort((which, -score, who))
        who, which, score = who[rank], which[rank], score[rank]
        first = np.searchsorted(who, who)
        keep = np.arange(len(who)) - first < k
        last = np.arange(len(who)) - first == k - 1
        kth[who[last]] = np.maximum(kth[who[last]], score[last])
        best = who[keep], which[keep], score[keep]
    return best


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = column.to_pylist()
    if all(len(r) == width for r in rows):
        return np.array(rows, dtype=np.int64).reshape(len(rows), width)
    return np.array([r + [0] * (width - len(r)) for r in rows], dtype=np.int64)


def top_k(embeddings: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each row of ``embeddings`` (vec_id, embedding) that ``is_query`` marks: its ``k`` best other rows.

    Columns: query_id, rank (from 1), vec_id, score. Ties go to the smaller id.
    """
    usable = F.col("embedding").isNotNull() & ~F.exists(
        F.coalesce("embedding", F.array()), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = stored(
        embeddings.where(usable & F.col("vec_id").isNotNull())
        .select(F.monotonically_increasing_id().alias("key"), F.col("vec_id").cast("long"), whole.alias("vector"),
                F.coalesce(is_query, F.lit(False)).alias("query")), "vectors")
    n, n_queries = vectors.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = max(1, -(-n // SHARD)), max(1, -(-n_queries // QUERIES))
    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")
    block = F.pmod(F.xxhash64(F.lit(1), "key"), F.lit(blocks))
    queries = vectors.where("query").select(
        F.col("key").alias("query_key"), F.col("vec_id").alias("query_id"), F.col("vector").alias("question"),
        block.alias("block"))

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not rows.num_rows or not asked.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_key", "query_id", "vec_id", "score")})
        both = rows.column("vector"), asked.column("question")
        width = max(pc.max(pc.list_value_length(column)).as_py() for column in both)
        values, questions = (_matrix(column, width) for column in both)
        least = np.iinfo(np.int64).min
        bounds = asked.column("bound").fill_null(least).to_numpy()
        # Doubles hold whole numbers below 2**53 exactly and multiply much faster.
        largest = float(np.abs(values).max(initial=0)) * float(np.abs(questions).max(initial=0)) * width
        if largest < 2 ** 53:
            values, questions = values.astype(np.float64), questions.astype(np.float64)
            bounds = np.where(bounds == least, -np.inf, bounds)
        query_keys, query_ids = (asked.column(name).to_numpy() for name in ("query_key", "query_id"))
        who, which, score = search(values, rows.column("vec_id").to_numpy(), rows.column("key").to_numpy(), questions,
                                   query_keys, bounds, k)
        return pa.table({"query_key": query_keys[who], "query_id": query_ids[who], "vec_id": which, "score": score.astype(np.int64)})

    def found(rows: DataFrame, asked: DataFrame) -> DataFrame:
        return (rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
                .applyInArrow(compare, _FOUND))

    # Block b starts with shard b mod shards.
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    everywhere = vectors.select("key", "vec_id", "vector", shard, every_block.alias("block"))
    home = F.pmod(F.col("block"), F.lit(shards))
    start = stored(found(everywhere.where(home == F.col("shard")),
                         queries.select("*", home.alias("shard"), F.lit(None).cast("long").alias("bound"))), "first-shard")
    bounds = start.groupBy("query_key").agg(F.when(F.count("*") >= k, F.min("score")).alias("bound"))
    asked = (queries.join(bounds, "query_key", "left")
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
             .where(home != F.col("shard")))
    rest = found(everywhere.where(home != F.col("shard")), asked)
    best = Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id")
    return (start.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
