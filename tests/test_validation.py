"""The Spark rule chains against the plain-Python restatement, on generated and odd tables."""

import pandas as pd
import pytest

from busspark.plans import crumb_job, stop_job

from . import bruteforce
from .conftest import tables


def _outcomes(df):
    return {(r["partition"], r["offset"]): r["outcome"] for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("profile", ["intended", "observed"])
def test_breadcrumb_outcomes_match_bruteforce(spark, scale, profile):
    raw = pd.read_parquet(f"{tables(scale)}/crumb_messages.parquet")
    expected = bruteforce.validate_readings(bruteforce.typed_readings(raw), profile)
    got = _outcomes(crumb_job.validated(spark, tables(scale), profile).select("partition", "offset", "outcome"))
    assert len(got) == len(expected)
    diffs = {k: (got.get(k), v) for k, v in expected.items() if got.get(k) != v}
    assert not diffs, list(diffs.items())[:10]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("profile", ["intended", "observed"])
def test_stop_outcomes_match_bruteforce(spark, scale, profile):
    raw = pd.read_parquet(f"{tables(scale)}/stop_messages.parquet")
    expected = bruteforce.validate_stops(bruteforce.typed_stops(raw), profile)
    got = _outcomes(stop_job.validated(spark, tables(scale), profile).select("partition", "offset", "outcome"))
    assert len(got) == len(expected)
    diffs = {k: (got.get(k), v) for k, v in expected.items() if got.get(k) != v}
    assert not diffs, list(diffs.items())[:10]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_bruteforce(spark, scale):
    raw = pd.read_parquet(f"{tables(scale)}/crumb_messages.parquet")
    expected = bruteforce.decode(raw, bruteforce.FIELDS)
    got = crumb_job.decode_breadcrumbs(spark, tables(scale)).toPandas()
    assert len(got) == len(expected)
    key = ["partition", "offset"]
    merged = expected.merge(got, on=key, suffixes=("_e", "_g"))
    assert len(merged) == len(expected)
    for f in bruteforce.FIELDS + ["batch_date"]:
        e = merged[f + "_e"].where(merged[f + "_e"].notna(), None)
        g = merged[f + "_g"].where(merged[f + "_g"].notna(), None)
        bad = merged[(e != g) & ~(e.isna() & g.isna())]
        assert bad.empty, (f, bad[key + [f + "_e", f + "_g"]].head())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dead_letters_cover_the_rest(spark, scale):
    raw = pd.read_parquet(f"{tables(scale)}/crumb_messages.parquet")
    recs = bruteforce.distinct_records(raw)
    expected = {}
    for r in recs.itertuples(index=False):
        reason, _ = bruteforce.decode_payload(r.value)
        if reason:
            expected[(r.partition, r.offset)] = reason
    got = {(r["partition"], r["offset"]): r["reason"] for r in crumb_job.crumb_dead_letters(spark, tables(scale)).collect()}
    assert got == expected
