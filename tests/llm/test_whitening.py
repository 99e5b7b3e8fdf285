import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from busspark.llm.whitening import principal_directions, whiten

SCHEMA = "vec_id long, embedding array<double>, id string, x int"


def table(spark, vectors, first=0):
    """Made-up vectors, with columns whose names the operator uses itself."""
    return spark.createDataFrame([(first + i, v, "other", 7) for i, v in enumerate(vectors)], SCHEMA)


@settings(max_examples=200, deadline=None)
@given(arrays(float, st.tuples(st.just(7), st.just(7)), elements=st.integers(-9, 9).map(float)))
def test_directions_of_any_small_matrix(matrix):
    values, turned = principal_directions(np.triu(matrix), 7)
    expected = np.linalg.svd(np.triu(matrix))[1] ** 2
    assert np.allclose(values, expected, atol=1e-12 * (1 + expected[0]))
    assert np.allclose(turned.T @ turned, np.eye(7), atol=1e-9)
    assert np.allclose(np.triu(matrix).T @ (np.triu(matrix) @ turned), turned * values, atol=1e-9 * (1 + expected[0]))


@pytest.mark.parametrize("parts", [1, 5])
def test_components_match_the_covariance_of_distinct_vectors(spark, parts):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(60, 6)) * [5, 4, 3, 2, 1, 0.5]
    rows = [*vectors.tolist(), *vectors[:9].tolist(), *[vectors[0].tolist()] * 30]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [], [1.0, 2.0]]
    found = whiten(table(spark, rows + odd).repartition(parts)).toPandas().sort_values(["id", "component"])
    assert len(found) == 4 * len(rows) and list(found.id.unique()) == list(range(len(rows)))
    x = np.floor(256 * vectors)
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = (np.floor(256 * np.array(rows)) - x.mean(0)) @ directions / np.sqrt(values)
    got = found.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert np.allclose(np.cov(got[:60].T, bias=True), np.eye(4), atol=1e-9)
    assert np.allclose(found.explained[:4], values / np.trace(covariance))
    exact = ((60 * np.floor(256 * np.array(rows)) - x.sum(0)) ** 2).sum(1)
    assert (found.deviation.to_numpy().reshape(-1, 4)[:, 0] == exact).all()
    assert (found.n == 60).all() and found.identity_error.max() < 1e-9


def test_tables_without_variance_or_rows(spark):
    same = whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(same) == 6 and all(row.whitened is None and row.deviation == 0 for row in same)
    line = whiten(table(spark, [[0.0, 0.0], [2.0, 0.0]])).orderBy("id", "component").collect()
    assert [row.whitened and abs(row.whitened) for row in line] == pytest.approx([1.0, None, 1.0, None])
    assert whiten(table(spark, [None])).count() == 0
    assert whiten(table(spark, [[1.0]]).limit(0)).count() == 0


def test_large_entries_stay_exact_or_null(spark):
    found = whiten(table(spark, [[1e9, 0.0], [-1e9, 0.0], [5e12, 0.0]])).where("component = 1").orderBy("id").collect()
    x = [256 * 10**9, -256 * 10**9, 1280 * 10**12]
    exact = [(3 * own - sum(x)) ** 2 for own in x]
    assert [row.deviation for row in found] == [value if value < 2**63 else None for value in exact]
