"""Find collocations: phrases of 2 to 5 words that occur far more often than their parts would by chance.

The corpus is read as a weighted de Bruijn graph. An edge is one of the longest phrases, its weight the number of its
occurrences; it leads from the node of its first words to that of its last ones. Only edges are counted in the texts.
A shorter phrase occurs as often as the edges that leave its node say, plus the times that it ends where nothing
longer can follow: at the end of a piece. The empty phrase is the root, whose flow is the number of all words.

A phrase is as rare as its rarest part, so edges also end where a word, or two or three words in a row, are too rare for
a result. Sieves of a fixed size say which are; what passes by chance costs work, never a count.

Where all of a node's flow runs through one longer phrase, the path has no branch, and only the longer phrase stays.

A phrase that begins or ends with a common word can't score high: its parts are expected together too often. So only
phrases with a seldom word at one end are counted first. Where the results of a language all score more than any phrase
with a common word at an end could, they are final. All phrases are counted for the other languages.

Texts are split at ``. , ; : ! ?`` and line ends into pieces, and those at spaces and tabs into words; ASCII letters
lose their case. A null text is empty, and a null language is ``und``. Repeated rows count again. Texts are worked on
in stretches that end with a piece, so their length doesn't matter. An empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.llm.storage import stored
from viewlytics.llm.words import gram_hashes, mixed, rolling, text_bytes

LONGEST = 5
# Words are seldom up to this many times the occurrences that a phrase needs.
SELDOM = 50
# Phrases of up to this many words are sieved.
SIEVES = 3
# A sieve has this many bits, 4 MB; Spark's bitmap functions build it in parts of 32,768.
SIEVE_BITS = 1 << 25
_PART_BITS = 1 << 15
# Keys to be counted are shuffled in this many groups, and a task sends them when it has this many.
GROUPS = 1 << 12
TOGETHER = 1 << 22
STRETCH = 1 << 21
_SPACE, _PIECE_END = 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(b" \t")] = _SPACE
_KIND[list(b".,;:!?\n\v\f\r")] = _PIECE_END
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


@dataclass
class Stretch:
    """Words of a stretch of text, each followed by one space in ``flat``."""

    flat: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray  # the text that each word is from
    follows: np.ndarray  # whether the next word is in the same piece

    @classmethod
    def read(cls, data: np.ndarray, row_starts: np.ndarray) -> Stretch:
        """``data`` ends with a piece; ``row_starts`` are the places where texts begin."""
        kind = _KIND[data]
        inside = kind == 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = np.flatnonzero(first)
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        flat = np.where(inside, _LOWER[data], np.uint8(32))[kept]
        ends = np.flatnonzero(flat == 32)
        piece = np.searchsorted(np.flatnonzero(kind == _PIECE_END), begins)
        follows = np.zeros(len(begins), dtype=bool)
        follows[:-1] = piece[1:] == piece[:-1]
        return cls(flat, np.append(0, ends + 1)[:-1], ends, np.searchsorted(row_starts, begins, "right") - 1, follows)


def _stretches(texts: pa.Array) -> Iterator[Stretch]:
    """The words of a column of texts that each end with a line end."""
    data, offsets = text_bytes(texts)
    at = 0
    while at < offsets[-1]:
        to = min(at + STRETCH, int(offsets[-1]))
        while _KIND[data[to - 1]] != _PIECE_END:
            ahead = np.flatnonzero(_KIND[data[to:to + STRETCH]] == _PIECE_END)
            to = to + int(ahead[0]) + 1 if len(ahead) else to + STRETCH
        yield Stretch.read(data[at:to], offsets[:-1] - at)
        at = to


def _place(group: Column | np.ndarray, key: Column | np.ndarray) -> Column | np.ndarray:
    """The bit for a key: its group and its lowest bits."""
    low = SIEVE_BITS // GROUPS
    return group * low + (key % low + low) % low


def _split(keys: np.ndarray, kind: type = np.int32) -> tuple[np.ndarray, np.ndarray]:
    """The group of each key and 32 more of its bits, or all with np.int64, as signed integers."""
    return (keys >> np.uint64(52)).astype(np.int64), (keys >> np.uint64(20) | keys << np.uint64(44)).astype(kind)


def _passes(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    group, key = _split(keys)
    place = _place(group, key.astype(np.int64))
    return (sieve[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _frequent(words: np.ndarray, follows: np.ndarray, sieves: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each size that has a sieve, whether the phrase of that size that starts with each word may be frequent.

    The last array says which phrases one word longer may be, by their parts.
    """
    sizes, may = [], np.ones(len(words), dtype=bool)
    for size, sieve in enumerate(sieves, 1):
        keys = gram_hashes(words, size)
        may[:len(keys)] &= _passes(sieve, keys)
        sizes.append(may)
        may = may & follows
        may[:-1] &= sizes[-1][1:]
    return sizes, may


def _word_keys(stretch: Stretch, sums: np.ndarray, inverse: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """A hash of each word and its text's language."""
    return mixed((sums[stretch.ends] - sums[stretch.starts]) * inverse[stretch.starts]) ^ languages[stretch.row]


def _grouped(keys: list[np.ndarray], counts: list[np.ndarray], kind: type) -> pa.RecordBatch:
    """Keys with their counts, one row for each group: group, keys, counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    group, key = _split(keys[order], kind)
    groups, starts = np.unique(group, return_index=True)
    offsets = pa.array(np.append(starts, len(group)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(groups.astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(key)),
         pa.ListArray.from_arrays(offsets, pa.array(counts[order].astype(np.int32)))], ["group", "keys", "counts"])


def _sieve(texts: DataFrame, least: int, sieves: list[np.ndarray]) -> list[np.ndarray]:
    """Bits of the phrases that occur ``least`` times, of one word more than the last of ``sieves`` is for.

    For single words, also the bits of those among them that are seldom. A seldom word must not be taken for a common
    one, so words are counted by whole keys.
    """
    kind, sql = (np.int32, "int") if sieves else (np.int64, "long")
    wanted = [F.lit(True)] if sieves else [F.lit(True), F.col("n") <= SELDOM * least]

    def count(batches):
        keys, counts = [], []
        for batch in batches:
            languages = batch.column("language").to_numpy().view(np.uint64)
            for stretch in _stretches(batch.column("text")):
                words = _word_keys(stretch, *rolling(stretch.flat), languages)
                found = gram_hashes(words, len(sieves) + 1)
                found = np.unique(found[_frequent(words, stretch.follows, sieves)[1][:len(found)]], return_counts=True)
                keys.append(found[0])
                counts.append(found[1])
                if sum(map(len, keys)) > TOGETHER:
                    yield _grouped(keys, counts, kind)
                    keys, counts = [], []
        if keys:
            yield _grouped(keys, counts, kind)

    place = _place(F.col("group"), F.col("key").cast("long")) + 1
    parts = (
        texts.select("language", "text").mapInArrow(count, f"group int, keys array<{sql}>, counts array<int>")
        .repartition("group").select("group", F.explode(F.arrays_zip("keys", "counts")).alias("found"))
        .groupBy("group", F.col("found.keys").alias("key")).agg(F.sum("found.counts").alias("n")).where(F.col("n") >= least)
        .groupBy(F.bitmap_bucket_number(place).alias("part"))
        .agg(*[F.bitmap_construct_agg(F.when(w, F.bitmap_bit_position(place))) for w in wanted])
    )
    found = np.zeros((len(wanted), SIEVE_BITS // _PART_BITS, _PART_BITS // 8), dtype=np.uint8)
    for part, *bits in parts.collect():  # at most 4 MB for each sieve
        found[:, part - 1] = [np.frombuffer(b, dtype=np.uint8) for b in bits]
    return [sieve.ravel() for sieve in found]


def _slices(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of UTF-8 bytes as strings."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    data = flat[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]) \
        .cast(pa.string())


def _edges(texts: DataFrame, sieves: list[np.ndarray], longest: int, seldom: np.ndarray | None = None) -> DataFrame:
    """For every word of the corpus, the longest phrase from there on that may matter: lang, phrase, words, ends, n.

    With ``seldom``, a sieve of single words, phrases matter only if their first or last word passes it. The bits of
    ``ends`` say which words of the phrase do, from the lowest on; without ``seldom``, all.
    """
    def read(batches):
        for batch in batches:
            languages = batch.column("language").to_numpy().view(np.uint64)
            for stretch in _stretches(batch.column("text")):
                n = len(stretch.starts)
                if not n:
                    continue
                sums, inverse = rolling(stretch.flat)
                words = _word_keys(stretch, sums, inverse, languages)
                may = _frequent(words, stretch.follows, sieves)[0]
                # Where the largest sieve lets phrases pass at one word after another, a longer phrase may run through.
                stops = np.append(np.flatnonzero(~may[-1]), n)
                places = np.arange(n)
                sizes = np.minimum(sum(m.astype(np.int64) for m in may[:-1])
                                   + stops[np.searchsorted(stops, places)] - places, longest)
                passes = np.ones(n, dtype=bool) if seldom is None else _passes(seldom, gram_hashes(words, 1))
                marks, last = np.zeros(n, dtype=np.int32), np.zeros(n, dtype=np.int64)
                for i in range(min(longest, n)):
                    here = np.append(passes[i:], np.zeros(i, dtype=bool)) & (sizes > i)
                    marks |= here.astype(np.int32) << i
                    last[here] = i + 1
                sizes = np.where(passes, sizes, last)
                ends = np.where(sizes > 0, stretch.ends[places + np.maximum(sizes, 1) - 1], stretch.starts)
                keys = mixed((sums[ends] - sums[stretch.starts]) * inverse[stretch.starts]) ^ languages[stretch.row]
                _, at, counts = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(stretch.row[at])),
                     _slices(stretch.flat, stretch.starts[at], ends[at]),
                     pa.array(sizes[at].astype(np.int32)), pa.array(marks[at]), pa.array(counts)],
                    ["lang", "phrase", "words", "ends", "n"])

    return (texts.mapInArrow(read, "lang string, phrase string, words int, ends int, n long")
            .groupBy("lang", "phrase", "words", "ends").agg(F.sum("n").alias("n")))


def _part(words: str) -> Column:
    """The first words of ``phrase``, or the last ones where ``words``, a SQL expression, is negative."""
    return F.expr(f"substring_index(phrase, ' ', {words})")


def _flow(edges: DataFrame) -> DataFrame:
    """Occurrences of every phrase that an edge begins with, the empty one included: lang, words, phrase, n.

    Phrases with a common word at both ends are left out, since not all their edges reach so far.
    """
    return (
        edges.withColumn("size", F.explode(F.sequence(F.lit(0), "words")))
        .where("size = 0 or ends & 1 = 1 or shiftright(ends, size - 1) & 1 = 1")
        .groupBy("lang", F.col("size").alias("words"), _part("size").alias("phrase"))
        .agg(F.sum("n").alias("n"))
    )


def _branching(counts: DataFrame, percent: int) -> DataFrame:
    """Phrases of two words or more of which no longer phrase holds ``percent`` of the occurrences or more."""
    onward = (counts.where("words > 2")
              .select("lang", F.explode(F.array(_part("words - 1"), _part("1 - words"))).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("onward")))
    return (counts.where("words > 1").join(onward, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("onward") < percent * F.col("n"), F.lit(True))).drop("onward"))


def ranked(counts: DataFrame, top: int, percent: int) -> DataFrame:
    """The ``top`` phrases of each language, from the occurrences of phrases of all lengths; see ``find_phrases``.

    Phrases with a part that ``counts`` lacks get no rank.
    """
    cuts = _branching(counts, percent).withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "words", F.col("n").alias("a"), "cut",
        _part("cut").alias("left"), _part("cut - words").alias("right"))
    exact = "decimal(38,0)"
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(counts.where("words = 0").select("lang", "n"), "lang")
        .withColumn("score", F.expr(
            f"(cast(1000 as {exact}) * cast(a as {exact}) * cast(n as {exact})) div (cast(l as {exact}) * cast(r as {exact}))"))
        .groupBy("lang", "phrase", "words", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"), F.count("*").alias("cuts"))
        .where("cuts = words - 1")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def find_phrases(documents: DataFrame, least: int = 100, top: int = 2000, longest: int = LONGEST,
                 percent: int = 100) -> DataFrame:
    """The ``top`` collocations of each language of ``documents`` (text, lang): lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``longest`` words counts if it occurs ``least`` times or more: ``a`` times. Cut in two, its parts
    occur ``l`` and ``r`` times among the language's ``n`` words. ``score`` is 1000 times the ratio of ``a`` to what
    chance gives, l * r / n, rounded down, for the cut that makes it lowest; of equal cuts the first. Ranks go by score,
    then ``a``, then phrase. A phrase is left out if ``percent`` of its occurrences or more lie in one longer phrase.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = documents.select(language.alias("lang"), F.xxhash64(language).alias("language"),
                             F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"))
    words, seldom = _sieve(texts, least, [])
    sieves = [words]
    for _ in range(1, min(SIEVES, longest)):
        sieves += _sieve(texts, least, sieves)

    def best(texts: DataFrame, seldom: np.ndarray | None) -> DataFrame:
        flow = _flow(_edges(texts, sieves, longest, seldom))
        return ranked(stored(flow.where((F.col("n") >= least) | (F.col("words") == 0)), "phrases"), top, percent)

    first = stored(best(texts, seldom), "ranked")
    # A phrase scores at most 1000 * n / f, where f is how often its first or its last word occurs.
    final = F.broadcast(first.where(f"rank = {top} and score > 1000 * n div {SELDOM * least + 1}").select("lang"))
    return first.join(final, "lang", "left_semi").unionByName(best(texts.join(final, "lang", "left_anti"), None))
