"""Vector codes against full scans of every entry, on made-up vectors."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from churnlab.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error int"


def plain_codes(rows, parts, entries, rounds):
    """All vectors against all entries in every round, in Python's whole numbers."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = [[math.floor(256 * x) for x in r[1]] for r in rows]
    width = len(whole[0]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [nearest(v[p], book) for v in cut]
            for e in set(own):
                members = [v[p] for v, o in zip(cut, own) if o == e]
                book[e] = tuple(sum(x) // len(members) for x in zip(*members))
    codes = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(distance(v[p], books[p][c[p]]) for p in range(parts)) for v, c in zip(cut, codes)]
    return {r[0]: (bytes(c), e) for r, c, e in zip(rows, codes, errors)}, ",".join(str(x) for book in books for entry in book for x in entry)


def made_up_vectors(n=900, size=12):
    """Clusters, exact copies, ties, and unusable rows."""
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.2, (9, size))
    rows = [(int(i), [float(np.float32(x)) for x in np.round(centres[i % 9] + rng.normal(0, 0.01 * (i % 4), size), 2)], (None, 1, 2)[i % 3]) for i in rng.permutation(n)]
    bad = [(None, 5), ([None] * size, 5), ([float("nan")] * size, 1), ([0.5] * (size - 1) + [float("inf")], 1)]
    return [(*r, "x", 1) for r in rows] + [(n + i, v, label, "x", 1) for i, (v, label) in enumerate(bad)]


@pytest.mark.parametrize("entries, rounds", [(16, 2), (5, 4), (2000, 1 + 1)])
def test_codes_equal_full_scans(spark, entries, rounds):
    rows = made_up_vectors(900 if entries < 100 else 200)
    want, books = plain_codes(rows, 4, entries, rounds)
    coded, found_books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), 4, entries, rounds)
    assert {r["vec_id"]: (bytes(r["codes"]), r["error"]) for r in coded.collect()} == want
    assert vector_codes.fingerprint(found_books) == hashlib.sha256(books.encode()).hexdigest()

    labels, totals = {r[0]: r[2] for r in rows}, Counter()
    for i, (_, error) in want.items():
        totals[labels[i]] += error
    assert {r["vec_id"]: r["label_error"] for r in vector_codes.label_errors(coded).collect()} == {i: totals[labels[i]] for i in want}


def test_unmoved_entries_are_not_compared_again(monkeypatch):
    """After the first call, a part whose entry stayed meets only the moved entries."""
    rng = np.random.default_rng(1)
    parts, books = rng.integers(-9, 9, (500, 2, 3)), rng.integers(-9, 9, (2, 20, 3))
    codes, distances = np.zeros((500, 2), np.int64), np.zeros((500, 2), np.int64)
    vector_codes.assign(parts, books, np.ones((2, 20), bool), codes, distances)
    moved = np.zeros((2, 20), bool)
    moved[:, [3, 17]] = True
    books[:, [3, 17]] += 1
    kept, seen, plain = (~moved[0][codes[:, 0]]).sum() + (~moved[1][codes[:, 1]]).sum(), Counter(), vector_codes._distances
    monkeypatch.setattr(vector_codes, "_distances", lambda a, b: seen.update({len(b): len(a)}) or plain(a, b))
    vector_codes.assign(parts, books, moved, codes, distances)
    assert seen == {2: kept, 20: 1000 - kept}
    for p in range(2):
        every = plain(parts[:, p], books[p])
        assert (codes[:, p] == every.argmin(axis=1)).all() and (distances[:, p] == every.min(axis=1)).all()


def test_odd_tables(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert vector_codes.label_errors(coded).count() == 0 and books.size == 0
    rows = [(3, [1e30] * 16, None, "x", 1), (3, [1e30] * 16, None, "x", 1), (4, [0.0] * 32, 1, "x", 1), (5, [0.0] * 5, 1, "x", 1), (None, [0.0] * 16, 1, "x", 1)]
    coded, _ = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert sorted((str(r["vec_id"]), r["error"]) for r in coded.collect()) == [("3", 0), ("3", 0), ("None", 0)]
