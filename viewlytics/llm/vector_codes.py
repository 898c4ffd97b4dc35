"""Compress vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

Vectors become integers (each component times ``SCALE``, rounded down) and are cut into equal parts. Every part position
has a codebook, trained by exact k-means: assign all parts to their nearest entries, then move each entry to the mean of
its parts, rounded down.

Most parts need no search. When a part is compared with all entries, it keeps its nearest one and, for each group of
entries, the smallest distance to the group's others, with the number of that round. All codebooks since are kept. An
entry has come nearer by no more than the straight way from its place then to its place now, which is never longer than
the sum of its steps. Only where these bounds allow another entry to be as near is the part compared with all again.

Distances are exact integers. Each round's codes and bounds are stored, so lost executors repeat one round at most. Only
codebooks and their sums, of a fixed number of entries, reach the driver.

Vectors take part that hold no null or non-finite component, are as long as most of them (of equally common lengths the
largest; it must be a multiple of the number of parts), and whose components stay below ``LARGEST`` as integers, so that
sums fit in 64 bits. Others are left out. Repeated rows count again; rows without an id come last where order matters.
An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlytics.llm.storage import stored

SCALE = 1024
LARGEST = 1 << 26
# Entries share a bound in groups of this size.
GROUP = 32
# Bounds are rounded by this share to the safe side.
_SLACK = 1e-5


@dataclass
class Known:
    """For one part of many vectors: its entry, the bounds of all groups, and the round they are from."""

    entry: np.ndarray
    bounds: np.ndarray
    round: np.ndarray


def groups(entries: int) -> int:
    return -(-entries // GROUP)


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between all ``parts`` and all ``entries``."""
    largest = int(max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)))
    # Floating point is exact below 2 ** 53, and far faster.
    kind = np.float64 if 4 * largest ** 2 * parts.shape[1] < 1 << 53 else np.int64
    a, b = parts.astype(kind), entries.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def assign(parts: np.ndarray, known: Known, history: list[np.ndarray]) -> tuple[Known, np.ndarray, int]:
    """The nearest entry of the newest codebook for each of ``parts``, the first of equally near ones.

    ``history`` holds the codebook of every round, the newest last. Also returns the exact squared distances, and how many
    parts had to be compared with all entries.
    """
    newest, firsts = history[-1], np.arange(0, len(history[-1]), GROUP)
    # How far the entries of each group have moved at most, since each round.
    moved = np.stack([np.sqrt(((newest - old).astype(np.float64) ** 2).sum(1)) for old in history])
    moved = np.maximum.reduceat(moved, firsts, axis=1) * (1 + _SLACK)
    entry, bounds, since = known.entry.copy(), known.bounds.copy(), known.round.copy()
    least = ((parts - newest[entry]) ** 2).sum(1)
    reach = np.sqrt(least) * (1 + _SLACK)
    again = np.flatnonzero((bounds - moved[since] <= reach[:, None]).any(1))
    found = distances(parts[again], newest)
    rows = np.arange(len(again))
    entry[again] = nearest = found.argmin(1)
    least[again] = found[rows, nearest]
    found[rows, nearest] = np.iinfo(np.int64).max
    bounds[again] = np.sqrt(np.minimum.reduceat(found, firsts, axis=1)) * (1 - _SLACK)
    since[again] = len(history) - 1
    return Known(entry, bounds, since), least, len(again)


def _matrix(column: pa.ListArray, kind: type) -> np.ndarray:
    """A column of equally long arrays without nulls, of which there is one at least."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), kind))


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """One round over all vectors; ``history`` holds arrays (part, entry, position)."""
    names = state.columns

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            count, size = len(history[0]), len(history[0][0])
            vectors = np.split(_matrix(batch.column("vector"), np.int64), count, axis=1)
            entries, since = _matrix(batch.column("entries"), np.int64), _matrix(batch.column("rounds"), np.int64)
            bounds = _matrix(batch.column("bounds"), np.float32).reshape(len(entries), count, groups(size))
            error = np.zeros(len(entries), dtype=np.int64)
            for i, part in enumerate(vectors):
                known, least, _ = assign(part, Known(entries[:, i], bounds[:, i], since[:, i]), [h[i] for h in history])
                entries[:, i], bounds[:, i], since[:, i] = known.entry, known.bounds, known.round
                error += least
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("vector"), _lists(entries, pa.int32()),
                 _lists(bounds.reshape(len(entries), -1), pa.float32()), _lists(since, pa.int32()), pa.array(error)],
                names)

    return stored(state.mapInArrow(run, state.schema), "vector-codes")


def _moved(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; unused ones stay."""
    count, size, width = codebooks.shape

    def add(batches):
        # One row of numbers for each entry: how many parts it has, and their sums.
        sums = np.zeros((width + 1, count * size), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            places = _matrix(batch.column("entries"), np.int64) + np.arange(count) * size
            vectors = _matrix(batch.column("vector"), np.float64).reshape(len(places), count, width)
            sums[0] += np.bincount(places.ravel(), minlength=count * size)
            for i in range(width):  # exact: a batch's sums stay below 2 ** 53
                sums[i + 1] += np.bincount(places.ravel(), vectors[:, :, i].ravel(), count * size).astype(np.int64)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["place", "total"])

    totals = np.zeros((width + 1) * count * size, dtype=np.int64)
    found = (state.select("vector", "entries").mapInArrow(add, "place long, total long")
             .groupBy("place").agg(F.sum("total").alias("total")).toPandas())
    totals[found["place"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
    totals = totals.reshape(width + 1, count, size)
    means = np.moveaxis(totals[1:] // np.maximum(totals[0], 1), 0, 2)
    return np.where(totals[0][:, :, None] > 0, means, codebooks)


def compress(embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``embeddings`` (vec_id, embedding, label), and the codebooks: an array (part, entry, position).

    The rows are vec_id, label, entries (the index for each part) and error (the squared distance to the entries). The
    codebooks start as the vectors with the smallest ids, and are moved ``rounds`` times.
    """
    whole = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST / SCALE), F.lit(False)))
    usable = embeddings.where(fits & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    width = length["length"] if length else 0
    vectors = usable.where(F.size("embedding") == width).select("vec_id", "label", whole.cast("array<int>").alias("vector"))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    start = np.array([row["vector"] for row in first], dtype=np.int64).reshape(len(first), parts, width // parts)
    history = [np.moveaxis(start, 0, 1)]

    def filled(value: object, kind: str, n: int) -> Column:
        return F.array_repeat(F.lit(value).cast(kind), n)

    state = vectors.select(
        "*", filled(0, "int", parts).alias("entries"), filled(0, "float", parts * groups(len(first))).alias("bounds"),
        filled(0, "int", parts).alias("rounds"), F.lit(0).cast("long").alias("error"))
    for _ in range(rounds):
        state = _assigned(state, history)
        history.append(_moved(state, history[-1]))
    return _assigned(state, history).select("vec_id", "label", "entries", "error"), history[-1]


def code_report(embeddings: DataFrame) -> DataFrame:
    """A row for each compressed vector: vec_id, code, error, label_error, codebooks_sha256.

    ``code`` holds two hexadecimal digits for each part; ``label_error`` is the error of all vectors with the same label.
    """
    coded, codebooks = compress(embeddings)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("entries", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "")
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
