"""Vector codes against brute force on small vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from tweetlake.llm import vector_codes
from tweetlake.llm.vector_codes import EntryTree


@pytest.mark.parametrize("entries, queries, size", [((256, 3), 4000, 50), ((256, 2), 2000, 3), ((200, 16), 500, 1 << 27), ((1, 4), 50, 9), ((90, 1), 300, 40)])
def test_trees_find_the_first_nearest_entry(entries, queries, size):
    draw = np.random.default_rng(0)
    e, q = draw.integers(-size, size, entries), draw.integers(-size, size, (queries, entries[1]))
    all_ = ((q[:, None] - e) ** 2).sum(2)
    number, distance = EntryTree(e).nearest(q)
    assert (number == all_.argmin(1)).all() and (distance == all_.min(1)).all()


def test_equal_entries_give_the_first():
    number, _ = EntryTree(np.ones((256, 4), "i8")).nearest(np.zeros((5, 4), "i8"))
    assert number.tolist() == [0] * 5


def test_subtrees_are_left_out(monkeypatch):
    draw = np.random.default_rng(1)
    entries = np.repeat(draw.integers(-10**5, 10**5, (16, 8)), 16, axis=0) + draw.integers(-50, 50, (256, 8))
    compared, exact = [], vector_codes.squared_distances
    tree = EntryTree(entries)
    monkeypatch.setattr(vector_codes, "squared_distances", lambda x, y: compared.append(len(x) * len(y)) or exact(x, y))
    tree.nearest(entries[draw.integers(0, 256, 1000)] + 1)
    assert sum(compared) < 0.5 * 256 * 1000


def plain_codes(rows, n_entries, rounds):
    kept = [(i, [math.floor(v * 1024) for v in x], label) for i, x, label in rows
            if x and all(v is not None and math.isfinite(v) for v in x)]
    x = np.array([v for _, v, _ in kept], "i8").reshape(len(kept), 4, -1)
    books = x[np.argsort([i for i, _, _ in kept], kind="stable")[:n_entries]].swapaxes(0, 1).copy()
    nearest = lambda: np.stack([((x[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(4)], 1)
    for _ in range(rounds):
        codes = nearest()
        for p in range(4):
            for e in set(codes[:, p].tolist()):
                books[p, e] = np.floor_divide(x[codes[:, p] == e, p].sum(0), (codes[:, p] == e).sum())
    codes = nearest()
    errors = sum(((x[:, p] - books[p, codes[:, p]]) ** 2).sum(1) for p in range(4))
    return books, {i: (c, e, label) for (i, _, label), c, e in zip(kept, codes.tolist(), errors.tolist())}


def test_codes_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = [(int(i), draw.standard_normal(16).round(2).tolist(), None if i % 9 == 0 else int(i % 3)) for i in draw.permutation(700)]
    rows += [(1000 + i, rows[i][1], 1) for i in range(30)]
    rows += [(-5, None, 1), (-4, [math.nan] * 16, 1), (-3, [None] * 16, 1), (-2, [math.inf] * 16, 1), (-1, [], 2)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(5)
    rows = [(i, None if x is None else [None if v is None else float(np.float32(v)) for v in x], label) for i, x, label in rows]
    points = vector_codes.whole_vectors(vectors, scale=1024)
    books = vector_codes.learn_codebooks(points, n_entries=40, rounds=3)
    truth_books, truth = plain_codes(rows, 40, 3)
    assert books.tolist() == truth_books.tolist()
    coded = vector_codes.encode_vectors(points, books)
    found = {r.vec_id: r for r in vector_codes.with_label_error(coded).collect()}
    assert {i: (r.code, r.error, r.label) for i, r in found.items()} == truth
    for r in found.values():
        assert r.label_error == sum(e for _, e, label in truth.values() if label == r.label)
    for r in vector_codes.decode_vectors(coded, books, 1024).collect():
        assert np.allclose(r.approximate, (truth_books[range(4), r.code].ravel() + 0.5) / 1024)
    text = ",".join(str(v) for book in truth_books.tolist() for entry in book for v in entry)
    assert vector_codes.codebook_digest(books) == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    points = vector_codes.whole_vectors(vectors, scale=1024)
    books = vector_codes.learn_codebooks(points)
    assert vector_codes.with_label_error(vector_codes.encode_vectors(points, books)).collect() == []
