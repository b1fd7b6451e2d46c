"""Vector codes and links against plain comparisons of all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from aerolog.llm import similar_vectors
from aerolog.llm.similar_vectors import link_similar_vectors
from aerolog.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, entries string, node int"
NAN, INF = float("nan"), float("inf")


def rows_of(spark, vectors, first=0):
    return spark.createDataFrame([(first + n, v if v is None else [None if x is None else float(x) for x in v], n % 3, "x", 1) for n, v in enumerate(vectors)], SCHEMA)


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    whole = np.floor(1024 * vectors).astype(np.int64)
    codes, error = [], 0
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for again in range(rounds + 1):
            far = ((part[:, None] - book) ** 2).sum(2)
            nearest = far.argmin(1)
            for e in set(nearest.tolist()) if again < rounds else ():
                book[e] = part[nearest == e].sum(0) // (nearest == e).sum()
        codes.append(nearest)
        error = error + far.min(1)
    return np.stack(codes, 1).tolist(), error.tolist()


@pytest.mark.parametrize("size", [1, 50, 100_000])
def test_codes_equal_full_comparisons(spark, size):
    """Few different values give many ties; large ones leave the range of exact doubles."""
    vectors = np.random.default_rng(size).integers(-3, 4, (400, 8)) * size / 8
    coded, _ = compress_vectors(rows_of(spark, vectors).repartition(3), parts=4, entries=20, rounds=4)
    found = sorted((r.vec_id, list(r.entries), sum(r.distances)) for r in coded.collect())
    codes, error = plain_codes(vectors.astype(np.float32).astype(float), 4, 20, 4)
    assert found == [(n, c, e) for n, (c, e) in enumerate(zip(codes, error))]


def test_vectors_that_have_no_code(spark):
    odd = [[1, 2, 3, 4], None, [], [1, None, 3, 4], [1, NAN, 3, 4], [1, 2, 3, -INF], [1, 2, 3], [1, 2, 3, 1e30], [1, 2, 3, 4]]
    coded, books = compress_vectors(rows_of(spark, odd))
    assert {r.vec_id: r.entries for r in coded.collect()} == {0: [0] * 4, 8: [0] * 4, 6: None, 7: None}
    assert [b.tolist() for b in books] == [[[1024 * n]] * 2 for n in (1, 2, 3, 4)]
    coded, books = compress_vectors(rows_of(spark, odd[1:2]))
    assert coded.collect() == [] and all(not b.size for b in books)


def plain_links(vectors: np.ndarray, least: float):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= least
    group = np.arange(len(vectors))
    while True:
        new = np.array([group[row].min() for row in near])
        if (new == group).all():
            return (near.sum(1) - 1).tolist(), group.tolist()
        group = new


@pytest.mark.parametrize("block", [8_000, 30])
def test_links_equal_all_comparisons(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "LEAST_BLOCK", block)
    some = np.random.default_rng(5)
    centres = some.normal(size=(40, 24))
    vectors = (centres[some.integers(0, 40, 300)] + some.normal(size=(300, 24)) * some.choice([0, 0.2, 0.5], (300, 1))).astype(np.float32)
    found = sorted(link_similar_vectors(rows_of(spark, vectors), least=0.9).collect())
    links, groups = plain_links(vectors.astype(float), 0.9)
    assert [tuple(r) for r in found] == list(zip(range(300), links, groups))


def test_vectors_linked_with_nothing(spark):
    odd = [[1, 0], [2, 0], None, [], [0, 0], [1, None], [1, NAN], [INF, 0], [1, 0, 0], [1e-30, 0], [0, 1]]
    found = link_similar_vectors(rows_of(spark, odd)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {n: (2, 0) if n in (0, 1, 9) else (0, n) for n in range(len(odd))}


def test_vectors_that_share_an_id(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0]), (None, [0.0, 2.0]), (None, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    assert sorted(link_similar_vectors(rows).collect(), key=str) == [(1, 0, 1), (1, 1, 1), (None, 0, None), (None, 1, 1)]
    assert link_similar_vectors(rows.limit(0)).collect() == []
