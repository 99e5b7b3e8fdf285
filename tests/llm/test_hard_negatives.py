import numpy as np
import pytest
from pyspark.sql import functions as F

from busspark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, block int"


def expected(rows, positives=5, negatives=10):
    """All scores in full."""
    rows = [(i, [int(np.floor(256 * c)) for c in v], label) for i, v, label in rows]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for i, own, label in (row for row in rows if row[0] % 5 == 0):
        ranked = sorted((-score(own, v), j, other) for j, v, other in rows if len(v) == len(own))
        for positive, j, _ in [row for row in ranked if row[2] == label and row[1] != i][:positives]:
            inside = [row for row in ranked if row[2] != label and 30 * -positive <= 100 * -row[0] <= 90 * -positive]
            found += [(i, j, rank + 1, k, -positive, -own) for rank, (own, k, _) in enumerate(inside[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("kind, depth, least", [("spread", 2, 30), ("ties", 1, 1000), ("positive", 16, 50)])
def test_mined_rows_match_a_full_ranking(spark, monkeypatch, kind, depth, least):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", least)
    draw = np.random.default_rng(5)
    vectors = {
        "spread": draw.normal(size=(240, 4)),
        "ties": draw.integers(-1, 2, size=(240, 3)) / 4,
        "positive": np.abs(draw.normal(size=(240, 8))) + 1,
    }[kind]
    rows = [(i, v.tolist(), int(draw.integers(0, 3))) for i, v in enumerate(vectors)] + [(300, [1.0, 2.0], 1), (301, [1.0, 1.0], 1), (302, [1.0, 0.2], 2)]
    odd = [(305, None, 1), (310, [None] * 4, 1), (315, [float("nan")] * 4, 1), (320, [1.0] * 4, None), (325, [], 1), (None, [1.0] * 4, 1)]
    df = spark.createDataFrame([(*row, "other", 3) for row in rows + odd], SCHEMA)
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(row) for row in found.collect()) == expected(rows)
    assert hard_negatives.mine_hard_negatives(df, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_the_search_stops_before_all_rows_are_read():
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(size=(5000, 2)) * 256)
    block = hard_negatives.Block(np.arange(5000), draw.integers(0, 2, 5000), vectors)
    anchor = np.array([700.0, -20.0])
    fits = block.labels == 1
    rows, scores = block.search(anchor, lambda rows, scores, threshold: threshold < hard_negatives._kth(scores[fits[rows]], 5))
    assert len(rows) < 1000
    full = np.flatnonzero(fits)[np.argsort(-(vectors[fits] @ anchor), kind="stable")[:5]]
    own = rows[fits[rows]]
    assert set(own[block.best(own, scores[fits[rows]], 5)]) == set(full)
