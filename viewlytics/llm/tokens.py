"""Fast exact encoding of text columns with a byte-level BPE tokenizer file.

A byte-level BPE tokenizer first cuts a text into words (letters, digits or punctuation with at most one leading
space, contractions, runs of white space) and then encodes each word on its own. Corpora repeat words, so
``WordEncoder`` cuts whole batches with array operations, has the tokenizers library encode each distinct word
once, and looks the rest up. The ids are the ones the library gives for the whole text.

The library itself says whether a character counts as letter, digit, white space or other, so both agree on every
character. Texts that hold one of the tokenizer's added tokens are encoded whole by the library.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

LETTER, DIGIT, SPACE, OTHER = 1, 2, 3, 4
# A text is worked on in stretches of about this many characters, which bounds memory for texts of any length.
STRETCH = 1 << 18
# Remembered words per worker, about 45 bytes each; the memory is emptied when full.
MEMORY = 1 << 20
_SLOTS = MEMORY * 2
# Between two letters a lone space always starts a word, so a text may be cut there.
_CUT = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
# Byte-level models spell each byte as one printable character: itself if it is one, else the next from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELLING = np.arange(256, dtype="<u2")
_SPELLING[[b for b in range(256) if b not in _PRINTABLE]] = 256 + np.arange(256 - len(_PRINTABLE))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random 64-bit number for each input."""
    x = (x.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + length), one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


class WordEncoder:
    """Encodes lists of texts to one flat id array with document offsets."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = np.zeros(0x110000, dtype=np.uint8)
        self.mix = _mixed(np.arange(0x110000))
        self._grow(2 * STRETCH)
        self._forget()

    def _grow(self, n: int) -> None:
        self.power, self.inverse = _powers(_BASE, n), _powers(_BASE_INVERSE, n)

    def _forget(self) -> None:
        self.keys = np.zeros(_SLOTS, dtype=np.uint64)
        self.where = np.zeros(_SLOTS, dtype=np.int32)
        self.sizes = np.zeros(_SLOTS, dtype=np.int32)
        self.ids = np.zeros(MEMORY, dtype=np.uint32)
        self.used = self.known = 0

    def _learn_kinds(self, codes: np.ndarray) -> None:
        """Ask the library's own splitter what the characters not met before count as."""
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for code in np.unique(codes).tolist():
            parts = [end - start for _, (start, end) in split(f"a{chr(code) * 2}!")]
            self.kinds[code] = {(3, 1): LETTER, (1, 2, 1): DIGIT, (1, 3): OTHER}.get(tuple(parts), SPACE)

    def _word_starts(self, codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """True where a word begins. ``text_starts``: where non-empty texts begin."""
        kinds = self.kinds[codes]
        if not kinds.all():
            self._learn_kinds(codes[kinds == 0])
            kinds = self.kinds[codes]
        first = np.zeros(len(codes), dtype=bool)
        first[text_starts] = True
        start = first.copy()
        start[1:] |= kinds[1:] != kinds[:-1]
        # The last white space before something else leaves its run; a blank leads the word that follows.
        space = kinds == SPACE
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:])
        start[last] = True
        start[last[codes[last] == 32] + 1] = False
        # Contractions: an apostrophe that begins a word takes 's 't 'm 'd 're 've 'll with it.
        quote = np.flatnonzero((codes == 39) & start)
        if len(quote):
            padded = np.concatenate([codes, np.zeros(3, dtype=codes.dtype)])
            text = np.concatenate([np.cumsum(first), np.full(3, -1)])
            one, two = padded[quote + 1], padded[quote + 2]
            short = np.isin(one, [ord(c) for c in "stmd"]) & (text[quote + 1] == text[quote])
            long = np.zeros(len(quote), dtype=bool)
            for pair in ("re", "ve", "ll"):
                long |= (one == ord(pair[0])) & (two == ord(pair[1]))
            long &= text[quote + 2] == text[quote]
            for at, size in ((quote[short], 2), (quote[long & ~short], 3)):
                start[at + 1] = False
                after = at + size
                after = after[after < len(codes)]
                start[after] |= kinds[after] == LETTER
        return start

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or of the free slot where it belongs."""
        slots = (hashes >> np.uint64(20)).astype(np.int64) & (_SLOTS - 1)
        open_ = np.flatnonzero((self.keys[slots] != hashes) & (self.keys[slots] != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (_SLOTS - 1)
            found = self.keys[slots[open_]]
            open_ = open_[(found != hashes[open_]) & (found != 0)]
        return slots

    def _learn_words(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode distinct words and remember their ids."""
        tokenize = self.tokenizer.model.tokenize
        flat, sizes = array("I"), array("i")
        raw = [word.encode() for word in words]
        spelled = _SPELLING[np.frombuffer(b"".join(raw), dtype=np.uint8)].tobytes().decode("utf-16-le")
        begin = 0
        for word in raw:
            end = begin + len(word)
            found = tokenize(spelled[begin:end])
            flat.extend([t.id for t in found])
            sizes.append(len(found))
            begin = end
        flat, sizes = np.frombuffer(flat, dtype=np.uint32), np.frombuffer(sizes, dtype=np.int32)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(flat)] = flat
        where = self.used + np.cumsum(sizes) - sizes
        self.used += len(flat)
        self.known += len(words)
        left = np.arange(len(words))
        while len(left):  # words that want the same free slot take turns
            slots = self._find(hashes[left])
            self.keys[slots] = hashes[left]
            won = self.keys[slots] == hashes[left]
            self.where[slots[won]], self.sizes[slots[won]] = where[left[won]], sizes[left[won]]
            left = left[~won]

    def _encode_stretch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and the number of ids of each text."""
        joined = "".join(texts)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        if not joined:
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        if len(codes) >= len(self.power):
            self._grow(len(codes) + 1)
        text_starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        starts = np.flatnonzero(self._word_starts(codes, text_starts))
        ends = np.append(starts[1:], len(codes))
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(self.mix[codes] * self.power[:len(codes)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self.inverse[starts]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
        slots = self._find(hashes)
        new = np.flatnonzero(self.keys[slots] == 0)
        if len(new):
            distinct, at = np.unique(hashes[new], return_index=True)
            if self.known + len(distinct) > MEMORY and self.known:
                self._forget()
                distinct, at = np.unique(hashes, return_index=True)
                new = np.arange(len(hashes))
            at = new[at]
            self._learn_words(distinct, [joined[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())])
            slots = self._find(hashes)
        sizes = self.sizes[slots].astype(np.int64)
        ids = self.ids[ranges(self.where[slots].astype(np.int64), sizes)]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        firsts = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
        return ids, np.diff(sums[firsts])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Flat uint32 ids of all texts in order, and each text's number of ids. A null text has none."""
        ids, counts = [], np.zeros(len(texts), dtype=np.int64)
        pieces: list[str] = []
        owners: list[int] = []
        held = 0

        def flush() -> None:
            nonlocal held
            if pieces:
                flat, sizes = self._encode_stretch(pieces)
                ids.append(flat)
                np.add.at(counts, owners, sizes)
                pieces.clear()
                owners.clear()
                held = 0

        for i, text in enumerate(texts):
            if not text:
                continue
            if any(a in text for a in self.added):
                flush()
                whole = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
                ids.append(whole)
                counts[i] = len(whole)
                continue
            begin = 0
            while begin < len(text):
                cut = _CUT.search(text, begin + STRETCH) if len(text) - begin > STRETCH else None
                end = cut.start() if cut else len(text)
                pieces.append(text[begin:end])
                owners.append(i)
                held += end - begin
                begin = end
                if held >= STRETCH:
                    flush()
        flush()
        return (np.concatenate(ids) if ids else np.zeros(0, dtype=np.uint32)), counts


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file; it is kept between tasks."""
    return WordEncoder(path)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after each text."""
    ends = np.cumsum(counts + 1) - 1
    out = np.full(len(ids) + len(counts), end_id, dtype=np.uint32)
    inner = np.ones(len(out), dtype=bool)
    inner[ends] = False
    out[inner] = ids
    return out, counts + 1
