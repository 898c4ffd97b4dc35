"""Pack documents into training sequences of a fixed length, in their order, with little padding.

Each document is encoded and closed by an end id. The stream of ids is cut into windows of at most ``window`` ids.
Dynamic programming places the cuts: it minimises padding plus a penalty for each cut inside a document, smaller
after a sentence than elsewhere. A window is padded to the full length, except when its length is a power of two,
which trainers take as it is.

Every task packs the documents it reads, in the order it reads them, so nothing is shuffled and no sequence waits
for another task. A null text is empty and has only the end id. Null ids, repeated rows and other columns make no
difference. An empty table gives no pieces.
"""

from __future__ import annotations

import functools
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.llm.tokens import WordEncoder, encoder, with_end

# Penalties in ids of padding: a cut after a sentence, any other cut inside a document, a window shorter than full.
SENTENCE, ELSEWHERE, SHORT = 6.0, 48.0, 24.0
# In a stretch without sentences there may be a cut after every so many ids.
STRIDE = 64
# Cuts are placed for about this many ids at a time.
BLOCK = 1 << 20
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "offset long")


@functools.lru_cache(maxsize=1)
def _sentence_ids(words: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """By id: whether it can end a sentence, and whether it can follow one (it begins with white space)."""
    ends, follows = np.zeros((2, words.tokenizer.get_vocab_size()), dtype=bool)
    for token, i in words.tokenizer.get_vocab().items():
        ends[i] = token.rstrip("\"')")[-1:] in set(".!?\u010a")
        follows[i] = token[0] in "\u0120\u010a"  # how byte-level models spell a blank and a line break
    return ends, follows


def place_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> np.ndarray:
    """Indices of the best cuts among ``places`` (ascending, from 0, steps of at most ``window``); the last is one.

    The cost of a window from i to j is window - (j - i), so among the places that j can reach the best i has the
    least cost(i) + i. A monotone queue keeps that minimum while j moves on.
    """
    n = int(places[-1]) + 1
    index = np.full(n, -1, dtype=np.int64)
    index[places] = np.arange(len(places))
    # Windows whose length is a power of two need no padding.
    exact: dict[int, list[int]] = {}
    size = 1
    while size <= window:
        to = np.flatnonzero(places >= size)
        begin = index[places[to] - size]
        for j, i in zip(to[begin >= 0].tolist(), begin[begin >= 0].tolist()):
            exact.setdefault(j, []).append(i)
        size *= 2
    at, penalty = places.tolist(), penalties.tolist()
    cost, previous = [0.0] * len(at), [0] * len(at)
    queue = deque([(0.0, 0)])  # (cost + place, index), both rising
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - window:
            queue.popleft()
        best, source = queue[0]
        best += window - here
        for i in exact.get(j, ()):
            short = cost[i] + (SHORT if here - at[i] < window else 0.0)
            if short < best:
                best, source = short, i
        best += penalty[j]
        cost[j], previous[j] = best, source
        key = best + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    path = [len(at) - 1]
    while path[-1]:
        path.append(previous[path[-1]])
    return np.array(path[::-1])


def _candidates(ids: np.ndarray, ends: np.ndarray, words: WordEncoder, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a block may be cut, and their penalties. ``ends``: where its documents end."""
    n = len(ids)
    closes, follows = _sentence_ids(words)
    known = len(closes)
    small = np.minimum(ids, known - 1)
    penalties = np.full(n + 1, np.inf)
    stop = closes[small[:-1]] & follows[small[1:]]
    penalties[np.flatnonzero(stop) + 1] = SENTENCE
    penalties[ends] = 0.0
    penalties[[0, n]] = 0.0
    places = np.flatnonzero(penalties < np.inf)
    stride = min(STRIDE, window)
    gaps = np.diff(places)
    for begin, gap in zip(places[:-1][gaps > stride].tolist(), gaps[gaps > stride].tolist()):
        penalties[begin + stride:begin + gap:stride] = ELSEWHERE
    # The rest at the end of a block is cut to powers of two.
    powers = 1 << np.arange(int(window).bit_length())
    rest = np.unique(np.concatenate([powers, np.add.outer(powers, powers).ravel()]))
    rest = n - rest[rest < n]
    penalties[rest] = np.minimum(penalties[rest], ELSEWHERE)
    places = np.flatnonzero(penalties < np.inf)
    return places, penalties[places]


def pack(documents: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of ``documents`` (doc_id, text) and their places in sequences.

    Columns: doc_id, start and length (in the document's ids), ids_crc32 (over them as little-endian unsigned 32-bit
    integers), doc_tokens (ids of the document with the end id), sequence_id, offset (in the sequence).
    ``tokenizer``: path of a byte-level BPE file for the tokenizers library, readable on every executor.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[np.ndarray, np.ndarray, list]] = []

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            ids = np.concatenate([h[0] for h in held])
            counts = np.concatenate([h[1] for h in held])
            doc_ids = pa.array([i for h in held for i in h[2]], pa.int64())
            held.clear()
            ends = np.cumsum(counts)
            places, penalties = _candidates(ids, ends, words, window)
            cuts = places[place_cuts(places, penalties, window)]
            begins = np.union1d(cuts[:-1], ends - counts)
            stops = np.append(begins[1:], len(ids))
            document = np.searchsorted(ends, begins, side="right")
            own = np.searchsorted(cuts, begins, side="right") - 1
            data = memoryview(np.ascontiguousarray(ids, dtype="<u4")).cast("B")
            out = pa.RecordBatch.from_pydict({
                "doc_id": doc_ids.take(pa.array(document)), "start": begins - (ends - counts)[document],
                "length": stops - begins,
                "ids_crc32": pa.array([zlib.crc32(data[4 * b:4 * e]) for b, e in zip(begins.tolist(), stops.tolist())],
                                      pa.int64()),
                "doc_tokens": counts[document], "sequence_id": sequence + own, "offset": begins - cuts[own]})
            sequence += len(cuts) - 1
            return out

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids, counts = with_end(*words.encode(part.column("text").to_pylist()), end_id)
                held.append((ids, counts, part.column("doc_id").to_pylist()))
                size += len(ids)
                if size >= BLOCK:
                    yield packed()
                    size = 0
        if held:
            yield packed()

    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pieces, _PIECES)
