"""Whitening, hard negatives and shared lines against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrospark.llm import hard_negatives, line_dedup, whitening

VECTORS = "vec_id long, label int, embedding array<float>, x string, n int"


def _vectors(spark, rows):
    return spark.createDataFrame([(k, label, v, "kept", 7) for k, label, v in rows], VECTORS)


def test_characteristic_polynomial_of_known_matrices(spark):
    for matrix, expected in (
        ([[2, 0], [0, 5]], [10, -7, 1]),
        ([[0, 0, 0], [0, 3, 0], [0, 0, 3]], [0, 9, -6, 1]),
        ([[2, -1, 0], [-1, 2, -1], [0, -1, 2]], [-4, 10, -6, 1]),
        ([[7]], [-7, 1]),
    ):
        assert whitening.characteristic_polynomial(spark, np.array(matrix, object)) == expected


def test_roots_are_isolated_with_their_multiplicity():
    assert [round(float(r), 12) for r in whitening.largest_roots([0, 9, -6, 1], 5)] == [3, 3]
    found = whitening.largest_roots([-4, 10, -6, 1], 2)  # 2 + sqrt(2), 2, 2 - sqrt(2)
    assert abs(found[0] - Fraction(3.414213562373095)) < 1e-14 and abs(found[1] - 2) < 1e-14


def test_axes_of_a_repeated_root_are_orthogonal():
    values, axes = whitening.principal_axes(np.diag([3, 3, 1]).astype(object), [Fraction(3), Fraction(3), Fraction(1)])
    assert np.allclose(values, [3, 3, 1]) and np.allclose(axes @ axes.T, np.eye(3), atol=1e-15)


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_whitening_equals_an_eigendecomposition_of_the_distinct_vectors(spark, offset):
    r = np.random.default_rng(3)
    base = r.integers(-64, 64, (60, 6)) / 16 + offset * (offset > 0) / 64
    base[:, 5] = base[:, 4]  # one direction without variance
    rows = [(k, 0, [float(c) for c in v]) for k, v in enumerate([*base, *base[:9], base[0]])]
    odd = [(100, 0, None), (101, 0, [None, *[1.0] * 5]), (102, 0, [float("nan")] * 6), (103, 0, [float("-inf")] * 6)]
    vectors = whitening.fixed_point(_vectors(spark, rows + odd))
    fitted, error = whitening.fit(vectors)
    x = np.floor(np.float32(base).astype(float) * 64)
    distinct = np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert fitted.n == len(distinct) and error < 1e-12
    assert len(fitted.variances) == 5 and np.allclose(fitted.variances, variances[:0:-1])
    made = whitening.whiten(vectors, fitted).orderBy("vec_id").collect()
    assert [m.vec_id for m in made] == list(range(70)) and {(m.label, m.n) for m in made} == {(0, 7)}
    expected = (x - distinct.mean(0)) @ axes[:, :0:-1] / np.sqrt(variances[:0:-1])
    assert np.allclose(np.abs([m.whitened for m in made[:60]]), np.abs(expected), atol=1e-9)
    total = distinct.sum(0).astype(int)
    assert int(made[3].deviation) == int(((len(distinct) * x[3].astype(int) - total) ** 2).sum())


def test_whitening_without_variance_has_no_axes(spark):
    for rows in ([], [(1, 0, [1.0, 2.0])] * 3, [(1, 0, [])]):
        vectors = whitening.fixed_point(_vectors(spark, rows))
        fitted, _ = whitening.fit(vectors)
        assert len(fitted.variances) == 0
        assert [r.whitened for r in whitening.whiten(vectors, fitted).collect()] == [[]] * len(rows)


def _expected_negatives(rows, anchors):
    usable = [(k, label, [int(np.floor(np.float32(c) * 256.0)) for c in v]) for k, label, v in rows if label is not None and v]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for a, label, v in usable:
        if a in anchors:
            scored = sorted((-dot(v, w), k, other) for k, other, w in usable if k != a)
            for s, p, _ in [x for x in scored if x[2] == label][:5]:
                near = [x for x in scored if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s]
                found |= {(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(near[:3], 1)}
    return found


@pytest.mark.parametrize("spread", [0.0, 0.3, 3.0])
def test_hard_negatives_equal_all_pairs(spark, spread):
    r = np.random.default_rng(7)
    centre = r.normal(size=(3, 8))
    rows = [(k, int(k % 3), [float(c) for c in centre[r.integers(3)] * r.uniform(0.2, 2) + spread * r.normal(size=8)]) for k in range(300)]
    rows += [(k, 1, rows[1][2]) for k in range(300, 330)]  # one vector many times, so that keys decide
    rows += [(400, None, [1.0] * 8), (450, 1, None), (500, 1, [0.0] * 8), (550, 2, [1.0, 2.0])]
    anchors = {k for k, _, _ in rows if k % 10 == 0}
    found = hard_negatives.hard_negatives(_vectors(spark, rows), F.col("vec_id") % 10 == 0)
    assert {tuple(f) for f in found.collect()} == _expected_negatives(rows, anchors)


def test_small_buckets_and_a_search_by_lists_find_the_same(spark, monkeypatch):
    r = np.random.default_rng(9)
    rows = spark.createDataFrame([(k, k % 4, [int(c) for c in r.integers(-99, 99, 5)]) for k in range(500)], "key long, label long, x array<long>")
    limits = rows.where("key < 40").select("*", F.array(F.lit(6000), F.lit(1)).alias("low"), F.array(F.lit(9000), F.lit(5000)).alias("high"))
    blocks = hard_negatives._blocks(limits, 7)
    found = [set(map(tuple, hard_negatives._best(blocks, hard_negatives.build_index(rows, size), 4, same_label=False).collect())) for size in (11, 4096)]
    assert found[0] == found[1] and len(found[0]) > 200


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives.hard_negatives(_vectors(spark, []), F.col("vec_id") % 2 == 0).collect() == []


_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _expected_lines(rows):
    keyed = [(k if k is not None else -(1 << 63), [(x, x.strip(" \t\n\v\f\r").translate(_LOWER)) for x in (t or "").split("\n")]) for k, t in rows]
    holders: dict[str, list[int]] = {}
    for k, lines in keyed:
        for key in {key for _, key in lines if len(key) >= 40}:
            holders.setdefault(key, []).append(k)
    stays = lambda k, key: len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == k
    return sorted((len(lines), sum(not stays(k, key) for _, key in lines), "\n".join(x for x, key in lines if stays(k, key))) for k, lines in keyed)


@pytest.mark.parametrize("filter_bits", [1 << 20, 1 << 28])
def test_shared_lines_stay_in_the_last_document_only(spark, filter_bits):
    r = random.Random(4)
    shared = ["Terms and conditions apply to every visitor of it", "é" * 40, "x" * 39, "日本語" * 14, "y" * 40, "z" * 50_000]
    rows: list[tuple[int | None, str | None]] = [(None, shared[0]), (900, None), (901, ""), (902, "\n\n"), (903, shared[0] + "\n" + shared[0])]
    for k in range(200):
        lines = [r.choice([*shared, f"only here {k} " + "w" * 40, "short", "", "\x1c" + shared[1]]) for _ in range(r.randint(0, 6))]
        rows.append((k, "\n".join(r.choice(["", " ", "\t\r"]) + (x.upper() if x.isascii() and r.random() < 0.3 else x) + r.choice(["", "  "]) for x in lines)))
    rows += [rows[20], rows[20]]
    docs = spark.createDataFrame([(k, t, "lines", 5) for k, t in rows], "doc_id long, text string, lines string, n_lines int")
    found = line_dedup.drop_repeated_lines(docs, filter_bits=filter_bits)
    assert found.columns == ["doc_id", "text", "lines", "n_lines", "n_dropped"]
    assert sorted((f.n_lines, f.n_dropped, f.text) for f in found.collect()) == _expected_lines(rows)


def test_shared_lines_of_nothing(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
