"""Find licence and rights notices in texts by diagonal voting.

Every pair of neighbouring words of every text is looked up among the places where it stands in a set of notices. A
notice that begins at word d of a text puts all its matches on the diagonal (text place - notice place) = d, so the
number of different notice places on a diagonal says how much of the notice stands there. Phrases must stand there
whole. Longer notices may miss or gain a few words: neighbouring diagonals are merged into a span of the text, and if
they have a large enough share of the notice's pairs, the span's words are aligned in order with the notice's.

The notices are constants and a diagonal lies in one text, so each text is voted on and checked where it is read.

Words are runs of ASCII letters, digits and non-ASCII characters, without regard to ASCII case. A null text is
empty. Null ids, repeated rows and other columns make no difference; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.llm.words import gram_hashes, text_bytes, word_hashes

# Phrases that count wherever their words stand together, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Passages that are characteristic of a licence, without the names that users fill in, and their labels. One is enough.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "to deal in the software without restriction including without limitation the rights to use copy modify merge "
    "publish distribute sublicense and or sell copies of the software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "mit",
    "authors or copyright holders be liable for any claim damages or other liability": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "apache license version 2 0 january 2004": "apache-2.0",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
    "on an as is basis without warranties or conditions of any kind either express or implied": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without "
    "specific prior written permission": "bsd",
    "be liable for any direct indirect incidental special exemplary or consequential damages including but not limited "
    "to procurement of substitute goods or services loss of use data or profits or business interruption": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "if a copy of the mpl was not distributed with this file you can obtain one at": "mpl",
    "this work is licensed under a creative commons attribution": "creative-commons",
    "to view a copy of this license visit http creativecommons org licenses": "creative-commons",
    "this work is licensed under the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
    "free software foundation": "gpl",
    "is distributed in the hope that it will be useful but without any warranty without even the implied warranty of "
    "merchantability or fitness for a particular purpose": "gpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or "
    "as a compiled binary for any purpose commercial or non commercial and by any means": "unlicense",
    "the author or authors of this software dedicate any and all copyright interest in the software to the public "
    "domain": "unlicense",
}
# The share of a notice's word pairs that must be found, and how many words may be added or missing between them.
SHARE, DRIFT = 0.7, 3
# One word in so many may be missing, added or another; numbers, such as a version, must be there.
WORDS_PER_CHANGE = 6
_RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
           "labels string, score double")


def changes(words: np.ndarray, notice: np.ndarray, fixed: np.ndarray) -> int:
    """The fewest words to add, drop or replace to find ``notice`` somewhere in ``words``, in order.

    A missing word of the notice that ``fixed`` marks counts as much as the whole notice.
    """
    steps = np.arange(len(words) + 1)
    costs = np.zeros(len(words) + 1, dtype=np.int64)
    for word, cost in zip(notice, np.where(fixed, len(notice), 1)):
        after = costs + cost
        after[1:] = np.minimum(after[1:], costs[:-1] + np.where(words == word, 0, cost))
        # Words added to the text cost one each.
        costs = np.minimum.accumulate(after - steps) + steps
    return int(costs.min())


class _Notices:
    """All phrases and notices: their words, and the sorted pairs with the notice and place where each stands."""

    def __init__(self) -> None:
        texts = [*PHRASES, *NOTICES]
        self.labels = [*PHRASES.values(), *NOTICES.values()]
        self.is_phrase = np.arange(len(texts)) < len(PHRASES)
        self.words = [word_hashes(*text_bytes(pa.array([text])))[0] for text in texts]
        self.fixed = [np.array([word.isdigit() for word in text.split()]) for text in texts]
        self.n_pairs = np.array([len(words) - 1 for words in self.words])
        pairs = np.concatenate([gram_hashes(words, 2) for words in self.words])
        order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[order]
        self.notice = np.repeat(np.arange(len(texts)), self.n_pairs)[order]
        self.at = np.concatenate([np.arange(n) for n in self.n_pairs])[order]

    def vote(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Diagonals with matches, in order: text, notice, diagonal, votes, votes of all diagonals within ``DRIFT``."""
        starts = np.cumsum(counts) - counts
        hashes = gram_hashes(words, 2)
        first = np.searchsorted(self.pairs, hashes)
        known = np.flatnonzero(self.pairs[np.minimum(first, len(self.pairs) - 1)] == hashes)
        # The last word of a text forms no pair with the next text's first.
        text = np.searchsorted(np.cumsum(counts), known, side="right")
        inside = known + 1 < (starts + counts)[text]
        known, text = known[inside], text[inside]
        times = np.searchsorted(self.pairs, hashes[known], side="right") - first[known]
        match = np.repeat(np.arange(len(known)), times)
        entry = first[known][match] + np.arange(len(match)) - np.repeat(np.cumsum(times) - times, times)
        # One number for (text, notice, diagonal), with gaps of more than DRIFT between the notices.
        most = int(self.n_pairs.max()) + DRIFT + 1
        width = int(counts.max(initial=0)) + 2 * most
        diagonal = (known - starts[text])[match] - self.at[entry]
        keys, votes = np.unique((text[match] * len(self.labels) + self.notice[entry]) * width + diagonal + most,
                                return_counts=True)
        total = np.concatenate([[0], np.cumsum(votes)])
        near = (total[np.searchsorted(keys, keys + DRIFT, side="right")] - total[np.searchsorted(keys, keys - DRIFT)])
        return (keys // width // len(self.labels), keys // width % len(self.labels), keys % width - most, votes, near)

    def stands_in(self, words: np.ndarray, notice: int) -> bool:
        """Whether the words of a span hold a notice in order, but for a few changes."""
        own = self.words[notice]
        return changes(words, own, self.fixed[notice]) <= len(own) // WORDS_PER_CHANGE


def find_notices(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text), what it holds.

    Columns: doc_id, n_words, n_base (places where a phrase stands), first_word and last_word (the first and last of
    them, in words from 0; else null), base_labels (of the phrases), labels (of phrases and notices), score (the
    largest share of a phrase's or notice's word pairs that was found at one place, 0 to 1).
    """
    notices = _Notices()

    def search(part: pa.RecordBatch) -> pa.RecordBatch:
        words, counts = word_hashes(*text_bytes(part.column("text")))
        text, notice, diagonal, votes, near = notices.vote(words, counts)
        phrase = notices.is_phrase[notice]
        share = np.minimum(np.where(phrase, votes, near) / notices.n_pairs[notice], 1.0)
        score = np.zeros(len(counts))
        np.maximum.at(score, text, share)
        places: list[list[int]] = [[] for _ in counts]
        base: list[set[str]] = [set() for _ in counts]
        for i in np.flatnonzero(phrase & (share == 1)):
            places[text[i]].append(int(diagonal[i]))
            base[text[i]].add(notices.labels[notice[i]])
        labels = [set(found) for found in base]
        # Diagonals of a notice that lie close together form one span.
        similar = np.flatnonzero(~phrase & (share >= SHARE))
        apart = ((np.diff(text[similar]) != 0) | (np.diff(notice[similar]) != 0)
                 | (np.diff(diagonal[similar]) > DRIFT))
        starts = np.cumsum(counts) - counts
        for span in np.split(similar, np.flatnonzero(apart) + 1) if len(similar) else []:
            row, which = text[span[0]], notice[span[0]]
            if notices.labels[which] not in labels[row]:
                begin = max(diagonal[span[0]] - DRIFT, 0)
                end = min(diagonal[span[-1]] + len(notices.words[which]) + DRIFT, counts[row])
                if notices.stands_in(words[starts[row] + begin:starts[row] + end], which):
                    labels[row].add(notices.labels[which])
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(map(len, places), pa.int64()),
             pa.array([min(p, default=None) for p in places], pa.int64()),
             pa.array([max(p, default=None) for p in places], pa.int64()),
             pa.array([",".join(sorted(found)) for found in base], pa.string()),
             pa.array([",".join(sorted(found)) for found in labels], pa.string()), pa.array(score)],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                yield search(batch.slice(at, 200))

    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        search_all, _RESULT)
