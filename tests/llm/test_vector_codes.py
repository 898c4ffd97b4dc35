"""Vector codes against k-means that compares everything with everything."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from viewlytics.llm import vector_codes

DDL = "vec_id long, embedding array<float>, label int, code int"


def plain(rows, parts=4, entries=256, rounds=4):
    rows = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    vectors = np.floor(np.array([r[1] for r in rows], dtype=np.float64) * 1024).astype(np.int64)
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0], vectors[i].tolist()))[:entries]
    codes, errors, written = [], 0, []
    for part in np.split(vectors, parts, axis=1):
        book = part[first].copy()
        for turn in range(rounds + 1):
            far = ((part[:, None] - book[None]) ** 2).sum(2)
            near = far.argmin(1)
            if turn < rounds:
                for k in set(near.tolist()):
                    book[k] = part[near == k].sum(0) // (near == k).sum()
        codes.append(near)
        errors = errors + far.min(1)
        written += book.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, written)).encode()).hexdigest()
    labels = Counter()
    for row, error in zip(rows, errors):
        labels[row[2]] += int(error)
    return Counter((r[0], "".join(f"{c[i]:02x}" for c in codes), int(errors[i]), labels[r[2]], digest)
                   for i, r in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    centres = [[random.gauss(0, 0.3) for _ in range(8)] for _ in range(30)]
    made = [(i, [float(np.float32(x + random.gauss(0, 0.05))) for x in random.choice(centres)], random.choice([1, 2, None]), 0)
            for i in range(900)]
    odd = [None, [0.0] * 7 + [None], [0.0] * 7 + [float("nan")], [float("-inf")] + [0.0] * 7]
    return [*made, *made[:40], (None, made[3][1], 1, 0), *[(2000 + i, v, 1, 0) for i, v in enumerate(odd)]]


@pytest.mark.parametrize("scale", [1, 3000])
def test_codes_equal_plain_k_means(spark, rows, scale):
    """Large components take the way without floating point."""
    rows = [(i, v and [x if x is None else float(np.float32(x * scale)) for x in v], label, c) for i, v, label, c in rows]
    found = vector_codes.code_report(spark.createDataFrame(rows, DDL).repartition(3))
    assert Counter(map(tuple, found.collect())) == plain(rows)


def test_bounds_spare_comparisons_and_change_nothing():
    """Later rounds compare few parts of well separated groups, with the results of comparing all."""
    random = np.random.default_rng(1)
    parts = (random.integers(0, 64, (4000, 1)) * 5000 + random.integers(0, 300, (4000, 4))).astype(np.int64)
    history = [parts[:100].copy()]
    known = vector_codes.Known(np.zeros(4000, np.int64), np.zeros((4000, vector_codes.groups(100)), np.float32),
                               np.zeros(4000, np.int64))
    compared = []
    for _ in range(8):
        known, least, n = vector_codes.assign(parts, known, history)
        far = vector_codes.distances(parts, history[-1])
        assert (known.entry == far.argmin(1)).all() and (least == far.min(1)).all()
        compared.append(n)
        history.append(np.stack([parts[known.entry == k].sum(0) // max((known.entry == k).sum(), 1)
                                 if (known.entry == k).any() else history[-1][k] for k in range(100)]))
    assert compared[0] == 4000 and compared[-1] < 2000


def test_few_and_no_vectors(spark, rows):
    few = [rows[0], rows[1], (7, [1.0], 1, 0), (8, [], 1, 0), (9, [3e38] * 8, 1, 0)]
    frame = spark.createDataFrame(few, DDL)
    assert Counter(map(tuple, vector_codes.code_report(frame).collect())) == plain(few[:2])
    assert vector_codes.code_report(frame.limit(0)).collect() == []
    assert vector_codes.code_report(frame.where("vec_id > 6 and vec_id < 9")).collect() == []
