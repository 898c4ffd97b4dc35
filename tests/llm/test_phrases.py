"""Collocations against a plain count of all phrases. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from viewlytics.llm import phrases


def plain(rows, least, top, longest=5):
    """Every phrase of every piece counted one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        inside = {q[i:i + k] for q, n in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if n >= frequent[q[i:i + k]]}
        rows = []
        for p in frequent.keys() - inside:
            score, cut = min((1000 * found[p] * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -found[p], " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    random.seed(3)
    parts = ["a", "B", "b", "ü", "the", "x\x00y", "😀", "?", ".", "\t", "  ", "\n", "of"]
    made = [(" ".join(random.choices(parts, k=random.randint(0, 40))), random.choice(["en", "de", None, "und"]))
            for _ in range(300)]
    return [*made, *made[:9], (None, "en"), ("", None), (" ", "fr"), ("a b", "xx"), ("of the B " * 5000, "en")]


def test_phrases_equal_a_plain_count(spark, rows):
    found = phrases.find_phrases(spark.createDataFrame(rows, "text string, lang string").repartition(3), least=8, top=40)
    assert sorted(map(tuple, found.collect())) == plain(rows, 8, 40)


def test_phrases_of_common_words_are_counted_only_where_they_may_rank(spark, monkeypatch):
    """60 pairs of seldom words fill the list of one language; the other has only phrases of common words."""
    made = [(f"x{i} y{i}. of the b of the b", "en") for i in range(60)] * 9 + [("a b c", "xx")] * 500
    counted, edges = [], phrases._edges
    monkeypatch.setattr(phrases, "_edges", lambda *given: counted.append(edges(*given)) or counted[-1])
    found = phrases.find_phrases(spark.createDataFrame(made, "text string, lang string"), least=8, top=40)
    assert sorted(map(tuple, found.collect())) == plain(made, 8, 40)
    assert {r.phrase[0] for c in counted for r in c.where("lang = 'en' and words > 0").collect()} == {"x", "y"}


def test_texts_longer_than_a_stretch(spark, rows, monkeypatch):
    """Stretches of 50 bytes cut most texts, and some pieces are longer than that."""
    monkeypatch.setattr(phrases, "STRETCH", 50)
    texts = phrases.pa.array([(text or "") + "\n" for text, _ in rows[:60]])
    short = [bytes(s.flat) for s in phrases._stretches(texts)]
    monkeypatch.undo()
    assert len(short) > 60 and b"".join(short) == b"".join(bytes(s.flat) for s in phrases._stretches(texts))


def test_scores_beyond_64_bits_are_exact(spark):
    """One pair of words among very many: 1000 * a * n alone passes 64 bits."""
    big = 3_000_000_019
    counts = [("en", 0, "", 7 * big), ("en", 1, "x", big), ("en", 1, "y", big - 2), ("en", 2, "x y", big - 5)]
    frame = spark.createDataFrame(counts, "lang string, words int, phrase string, n long")
    row = phrases.ranked(frame, 10, 100).first()
    assert row["score"] == 1000 * (big - 5) * 7 * big // (big * (big - 2))


def test_empty_table(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string, phrase int")).collect() == []
