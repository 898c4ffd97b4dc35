"""Remove long passages that occur more than once, within a text or across texts.

Every byte covered by a string of ``length`` bytes that also starts somewhere else is removed, on every side. All
suffixes of all texts that begin with the same bytes form an interval of the corpus's suffix order. The search
refines these intervals without ever sorting suffixes. Each suffix is known by a place inside its first bytes that
its content alone decides, so equal strings agree on it, and neighbouring suffixes with the same place stand for one
another:

1. Count the short contexts after these places. A context that occurs once has no repeated string around it.
2. Count whole runs of neighbouring suffixes. A run that occurs twice is repeated throughout.
3. In what is left, at the borders of repeated passages, compare string by string.

Strings are compared by 64-bit fingerprints. Texts are UTF-8 bytes; strings never cross texts. A null text is empty.
Texts shorter than ``length`` stay whole. Null ids and other columns make no difference; the text of a repeated row
is a repeated text. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.llm.storage import stored
from viewlytics.llm.words import mixed, rolling, text_bytes

# Bytes that decide whether a place is chosen.
_SEED = 16
# Suffixes worked on at a time.
_STRETCH = 1 << 20
# Runs with the same context that one task compares; beyond that, their strings are counted across all tasks.
MANY = 20_000
# Up to this many runs are sent to every task instead of moving the texts to them (under 100 bytes each).
BROADCAST_RUNS = 1_000_000
_RUNS = "key long, size int, begin int, span int, near long, whole long"
_STRINGS = "key long, size int, begin int, near long, alone boolean, strings array<long>"
_FOUND = "key long, size int, first int, last int"


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Runs of neighbouring strings that share a place: text, begin, span, near (context), whole (the run's bytes).

    The place of a string is the least fingerprint among the first half of its bytes or so.
    """
    window = max(1, (length - _SEED) * 2 // 3)
    context = length - window + 1
    columns: list[list[np.ndarray]] = [[], [], [], [], []]
    sizes = np.diff(offsets)
    edges = np.zeros(len(data) + 1, dtype=np.int32)
    long_enough = sizes >= length
    np.add.at(edges, offsets[:-1][long_enough], 1)
    np.add.at(edges, offsets[1:][long_enough] - length + 1, -1)
    valid = np.cumsum(edges) > 0
    for start in range(0, max(len(data) - length + 1, 0), _STRETCH):
        part = data[start:start + _STRETCH + length]
        sums, inverse = rolling(part)
        seeds = mixed((sums[_SEED:] - sums[:-_SEED]) * inverse[:len(sums) - _SEED]) >> np.uint64(32)
        places = (seeds << np.uint64(32)) | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        while width * 2 <= window:
            places = np.minimum(places[:-width], places[width:])
            width *= 2
        places = np.minimum(places[:len(places) - (window - width)], places[window - width:])
        own = np.flatnonzero(valid[start:start + min(_STRETCH, len(part) - length + 1)])
        if not len(own):
            continue
        place = (places[own] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(own, prepend=-2) != 1))
        begin, end, place = own[new], own[np.append(new[1:], len(own)) - 1] + 1, place[new]
        whole = (sums[end + length - 1] - sums[begin]) * inverse[begin]
        shape = ((place - begin) * (length + 1) + end - begin).astype(np.uint64)
        text = np.searchsorted(offsets, begin + start, side="right") - 1
        for column, values in zip(columns, (
                text, begin + start - offsets[text], end - begin,
                (sums[place + context] - sums[place]) * inverse[place], mixed(whole + mixed(shape)))):
            column.append(values)
    return [np.concatenate(c) if c else np.zeros(0, dtype=np.int64) for c in columns]


def _string_hashes(data: np.ndarray, begin: int, span: int, length: int) -> np.ndarray:
    sums, inverse = rolling(data[begin:begin + span + length - 1])
    return ((sums[length:length + span] - sums[:span]) * inverse[:span]).view(np.int64)


def _streaks(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each streak of neighbouring numbers."""
    new = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return places[new], places[np.append(new[1:], len(places)) - 1]


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streaks of repeated strings among runs that arrive sorted by context."""
    held: list[pa.RecordBatch] = []

    def compare() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        strings = table.column("strings").combine_chunks()
        flat, sizes = strings.flatten().to_numpy(), np.diff(strings.offsets.to_numpy())
        _, which, counts = np.unique(flat, return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place += table.column("begin").to_numpy()[row]
        again = (counts[which] > 1) & table.column("alone").to_numpy(zero_copy_only=False)[row]
        row, place = row[again], place[again]
        # Rows lie further apart than places, so streaks end with their row.
        first, last = _streaks(place + (row << 32))
        row = pa.array(first >> 32)
        return pa.RecordBatch.from_arrays(
            [table.column("key").combine_chunks().take(row), table.column("size").combine_chunks().take(row),
             pa.array(first & 0xFFFFFFFF, pa.int32()), pa.array(last & 0xFFFFFFFF, pa.int32())],
            ["key", "size", "first", "last"])

    rows = 0
    for batch in batches:
        near = batch.column("near").to_numpy()
        if held and rows >= MANY:
            # Everything up to the next context may go.
            same = int(np.argmax(near != held[-1].column("near")[-1].as_py())) if len(near) else 0
            if len(near) and near[same] != held[-1].column("near")[-1].as_py():
                held.append(batch.slice(0, same))
                yield compare()
                held, rows, batch = [], 0, batch.slice(same)
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
    if held:
        yield compare()


def find_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Where repeated strings start in ``texts`` (key, text): key, size (bytes), first, last.

    ``key`` is a hash of the text. With its size it stands for all rows with that text.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                data, offsets = text_bytes(part.column("text"))
                text, begin, span, near, whole = find_runs(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(text)), pa.array(np.diff(offsets)[text], pa.int32()),
                     pa.array(begin, pa.int32()), pa.array(span, pa.int32()), pa.array(near.view(np.int64)),
                     pa.array(whole.view(np.int64))], ["key", "size", "begin", "span", "near", "whole"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                data, offsets = text_bytes(part.column("text"))
                rows = []
                for i, asked in enumerate(part.column("runs").to_pylist()):
                    own = data[offsets[i]:offsets[i + 1]]
                    rows += [(i, r, _string_hashes(own, r["begin"], r["span"], length)) for r in asked]
                if rows:
                    owner = pa.array([i for i, _, _ in rows])
                    ends = np.cumsum([0, *(len(s) for _, _, s in rows)])
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key").take(owner), part.column("size").take(owner),
                         *[pa.array([r[name] for _, r, _ in rows], kind)
                           for name, kind in (("begin", pa.int32()), ("near", pa.int64()), ("alone", pa.bool_()))],
                         pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.array(np.concatenate([s for _, _, s in rows])))],
                        ["key", "size", "begin", "near", "alone", "strings"])

    found = stored(texts.select("key", "text").mapInArrow(runs, _RUNS), "runs")
    kinds = found.groupBy("near", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "size", "begin", "span")).alias("one"))
    borders = kinds.groupBy("near").agg(F.count("*").alias("kinds"), F.count_if(F.col("n") == 1).alias("alone")) \
        .where("kinds > 1 and alone > 0").select("near", (F.col("kinds") > MANY).alias("many"))
    closer = stored(kinds.join(borders, "near").select("near", "many", (F.col("n") == 1).alias("alone"), "one.*"),
                    "borders")
    n, n_many = closer.agg(F.count("*"), F.count_if("many")).first()

    def strings_of(borders: DataFrame) -> DataFrame:
        asked = borders.groupBy("key", "size").agg(
            F.collect_list(F.struct("begin", "span", "near", "alone")).alias("runs"))
        if n <= BROADCAST_RUNS:
            asked = F.broadcast(asked)
        return texts.select("key", F.octet_length("text").alias("size"), "text").join(asked, ["key", "size"]) \
            .mapInArrow(strings, _STRINGS)

    whole_runs = found.join(kinds.where("n > 1"), ["near", "whole"], "left_semi").select(
        "key", "size", F.col("begin").alias("first"), (F.col("begin") + F.col("span") - 1).alias("last"))
    repeats = whole_runs.unionByName(
        strings_of(closer.where("not many")).repartition("near").sortWithinPartitions("near")
        .mapInArrow(_repeated_strings, _FOUND))
    if n_many:
        single = stored(strings_of(closer.where("many")), "strings").select(
            "key", "size", "begin", "alone", F.posexplode("strings").alias("step", "string"))
        again = single.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
        place = (F.col("begin") + F.col("step")).alias("first")
        repeats = repeats.unionByName(
            single.where("alone").join(again, "string").select("key", "size", place, place.alias("last")))
    return repeats.distinct()


def remove_repeats(documents: DataFrame, length: int = 400, with_kept: bool = False) -> DataFrame:
    """For each row of ``documents`` (doc_id, text), what is left of it.

    Columns: doc_id, n_bytes, n_removed, n_spans (removed stretches), kept_sha256 (of the remaining bytes together);
    with ``with_kept`` also kept, the remaining bytes. A cut may split a character.
    """
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                data, offsets = text_bytes(part.column("text"))
                out: list[tuple] = []
                for i, cuts in enumerate(part.column("cuts").to_pylist()):
                    own, end, spans, removed, kept = data[offsets[i]:offsets[i + 1]], 0, 0, 0, []
                    # Begin and end of each removed stretch; stretches that touch are one.
                    for first, last in sorted((c["first"], c["last"] + length) for c in cuts or ()):
                        if first > end or not spans:
                            kept.append(own[end:first].tobytes())
                            spans, removed, end = spans + 1, removed + last - first, last
                        elif last > end:
                            removed, end = removed + last - end, last
                    kept.append(own[end:].tobytes())
                    left = b"".join(kept)
                    out.append((len(own), removed, spans, hashlib.sha256(left).hexdigest(), left))
                names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 if with_kept else 4]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(c) for c in list(zip(*out))[:len(names)]]], ["doc_id", *names])

    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("key"), text.alias("text"))
    cuts = find_repeats(texts, length).groupBy("key", "size").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))
    rows = texts.withColumn("size", F.octet_length("text")).join(cuts, ["key", "size"], "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return rows.select("doc_id", "text", "cuts").mapInArrow(finish, schema + (", kept binary" if with_kept else ""))
