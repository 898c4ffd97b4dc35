"""Near-duplicate texts: pairs whose sets of word n-grams overlap by a threshold, and the groups they form.

MinHash banding finds the pairs: every text gets a number of minimum hashes over its n-grams, cut into bands, and
texts that agree on a whole band are compared on their full n-gram sets. The numbers of bands and rows follow from
the recall wanted for pairs right at the threshold. Links form groups as connected components.

Equal texts are compared once and counted as often as they occur. A text with fewer words than an n-gram has counts
as one n-gram. A null text, or one without words, links with nothing. Null ids take part, but name no group unless
all ids in it are null. Rows that share an id are documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.llm.buckets import roots, wanted_pairs, with_blocks
from viewlytics.llm.graph import components
from viewlytics.llm.storage import stored
from viewlytics.llm.words import gram_hashes, mixed, text_bytes, word_hashes

GRAM = 5
# The most minimum hashes a text gets.
HASHES = 128
# Up to this many texts to compare, their keys and buckets (under 400 bytes each) are sent to every task, and the
# texts stay where they are.
BROADCAST_TEXTS = 100_000
# Columns of a comparison worked on at a time.
_COLUMNS = 4096


def plan_bands(threshold: float, recall: float, hashes: int = HASHES) -> tuple[int, int]:
    """Bands and rows a band: the longest bands that reach ``recall`` at the threshold within ``hashes`` hashes.

    Texts with similarity s agree on a band of r rows with probability s ** r.
    """
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)))
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def text_grams(data: np.ndarray, offsets: np.ndarray, size: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams, one text after the other, and each text's number of them."""
    words, counts = word_hashes(data, offsets)
    grams = gram_hashes(np.concatenate([words, np.zeros(size - 1, dtype=np.uint64)]), size)
    first = np.cumsum(counts) - counts
    own = np.maximum(counts - size + 1, np.minimum(counts, 1))
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short.tolist():
        few = words[first[i]:first[i] + counts[i]]
        grams[first[i]] = gram_hashes(few, len(few))[0]
    place = np.arange(len(words)) - np.repeat(first, counts)
    return grams[:len(words)][place < np.repeat(own, counts)], own


def _bands(grams: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash (texts, bands) of each band's minimum hashes. Texts without n-grams must be left out."""
    seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    low = (grams >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(counts) - counts
    out = np.zeros((len(counts), bands), dtype=np.uint64)
    for i in range(bands * rows):
        values = (low ^ np.uint32(seeds[2 * i] >> np.uint64(32))) * np.uint32(seeds[2 * i + 1] | np.uint64(1))
        least = np.minimum.reduceat(values, starts)
        band = i // rows
        out[:, band] = mixed(out[:, band] + least + np.uint64(band + 1))
    return out


def _identified(documents: DataFrame) -> DataFrame:
    """doc_id, text_key (a digest of the text) and text, which is never null."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5(text).alias("text_key"),
                            text.alias("text"))


def _signatures(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """``texts`` (doc_id, text_key, text) with ``buckets`` in place of the text, one for each band."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                grams, counts = text_grams(*text_bytes(part.column("text")))
                some = counts > 0
                sizes = np.where(some, bands, 0)
                flat = _bands(grams, counts[some], bands, rows).view(np.int64).ravel() if some.any() else []
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"),
                     pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int64()))],
                    ["doc_id", "text_key", "buckets"])

    return texts.mapInArrow(sign, "doc_id long, text_key string, buckets array<long>")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of sets of numbers."""
    n = len(sets)
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=n)
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[sizes[0], both], [both, sizes[1]]])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    owner, flat = np.repeat(np.arange(n), sizes)[order], flat[order]
    column = np.concatenate([[0], np.cumsum(np.diff(flat) != 0)])
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.concatenate([[0], np.cumsum(np.diff(column) != 0)]) if len(column) else column
    total = np.zeros((n, n), dtype=np.float64)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        begin, end = np.searchsorted(column, [at, at + _COLUMNS])
        present = np.zeros((n, _COLUMNS), dtype=np.float32)
        present[owner[begin:end], column[begin:end] - at] = 1
        total += present @ present.T
    np.fill_diagonal(total, sizes)
    return total


def near_texts(documents: DataFrame, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, text_key, n_links, class_id, class_key, copies.

    ``n_links`` counts the other rows whose n-gram sets have a Jaccard similarity of ``threshold`` or more with this
    one's. ``class_id`` is the smallest id that links lead to, the row's own included. ``text_key`` is the text's
    MD5 digest, ``class_key`` that of the text which has the smallest id, and ``copies`` the number of rows with this
    very text. Both are null for texts without words.
    """
    bands, rows = plan_bands(threshold, recall)
    texts = _identified(documents)
    signed = stored(_signatures(texts, bands, rows), "signatures")
    nodes = stored(
        signed.where(F.size("buckets") > 0).groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("buckets").alias("buckets"))
        .select(F.monotonically_increasing_id().alias("node"), "*"), "texts")
    # Buckets with the same texts in them are compared once.
    shared = (
        nodes.select("node", F.explode("buckets").alias("bucket")).groupBy("bucket")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .where("n > 1").groupBy("n", "members").agg(F.min("bucket").alias("bucket"))
    )
    met = (nodes.select("node", F.explode("buckets").alias("bucket")).join(shared.select("bucket"), "bucket")
           .groupBy("node").agg(F.collect_set("bucket").alias("buckets")))
    met = stored(met.join(nodes.drop("buckets"), "node"), "candidates")
    asked = met.select("node", "copies", "buckets", F.col("text_key").alias("key"), F.col("first_id").alias("id"))
    if met.count() <= BROADCAST_TEXTS:
        asked = F.broadcast(asked)
    # Of equal texts only the first row is fetched; a row that is repeated whole is dropped after.
    fetched = (
        texts.join(asked, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
        .select("node", "copies", "buckets", "text")
    )

    def collect_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                grams, counts = text_grams(*text_bytes(part.column("text")))
                sets = [np.unique(s).tobytes() for s in np.split(grams, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("copies"), part.column("buckets"), pa.array(sets, pa.binary())],
                    ["node", "copies", "buckets", "grams"])

    def compare(group: pa.Table) -> pa.Table:
        nodes, first = np.unique(group.column("node").to_numpy(), return_index=True)
        if len(nodes) < 2:
            return pa.table({"a": nodes[:0], "b": nodes[:0], "links": nodes[:0]})
        group = group.take(pa.array(first))
        sets = [np.frombuffer(g, dtype=np.uint64) for g in group.column("grams").to_pylist()]
        both, sizes = _overlaps(sets), np.fromiter(map(len, sets), dtype=np.float64, count=len(sets))
        linked = both / (sizes[:, None] + sizes[None, :] - both) >= threshold
        linked &= wanted_pairs(group.column("buckets").to_pylist(), group.column("bucket")[0].as_py(),
                               group.column("block").to_numpy(), group.column("low")[0] != group.column("high")[0])
        found = linked.any(axis=1)
        return pa.table({"a": nodes[found], "b": roots(linked, nodes)[found],
                         "links": (linked @ group.column("copies").to_numpy())[found]})

    sets = fetched.mapInArrow(collect_grams, "node long, copies long, buckets array<long>, grams binary")
    found = stored(with_blocks(sets, met).groupBy("bucket", "low", "high")
                   .applyInArrow(compare, "a long, b long, links long"), "text-links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = (nodes.drop("buckets").join(components(found.select("a", "b")), "node", "left")
              .join(links, "node", "left").withColumn("component", F.coalesce("component", "node")))
    # A group goes by its smallest id; the digest tells texts apart that share an id, and those without one.
    firsts = placed.groupBy("component").agg(
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_key")).alias("first"))
    classes = placed.join(firsts, "component").select(
        "text_key", F.col("first.first_id").alias("class_id"), F.col("first.text_key").alias("class_key"), "copies", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (
        signed.select("doc_id", "text_key", (F.size("buckets") > 0).alias("worded"))
        .join(classes, "text_key", "left")
        .select("doc_id", "text_key", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
                "class_key", "copies")
    )


def one_of_each(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: the one with the smallest id.

    Rows whose text is null or has no words all stay.
    """
    found = near_texts(documents, threshold)
    first = (F.col("text_key") == F.col("class_key")) & F.col("doc_id").eqNullSafe(F.col("class_id"))
    kept = found.where(F.col("copies").isNull() | first).select(
        "doc_id", "text_key", F.col("copies").isNull().alias("all_stay")).distinct()
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")).select(
        "row", F.col("row.doc_id").cast("long").alias("id"), F.md5(F.coalesce("row.text", F.lit(""))).alias("key"))
    same = Window.partitionBy("key", "id").orderBy("key")
    return (
        rows.join(kept, (F.col("key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("doc_id")))
        .withColumn("n", F.row_number().over(same)).where("all_stay or n = 1").select("row.*")
    )
