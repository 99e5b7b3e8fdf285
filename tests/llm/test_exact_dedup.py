import hashlib
import re

import pytest
from pyspark.sql import functions as F

from busspark.llm.exact_dedup import content_hash, exact_groups
from tests.llm.rows import ODD, documents

TEXTS = ["a b", "ab", " a\tb ", "ab", "a b", "b a", *ODD, "", "ab  "]


def expected(texts):
    bare = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for text in texts]
    rows = set()
    for i, own in enumerate(bare):
        group = [j for j, other in enumerate(bare) if other == own]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        rows.add((i, keep, len(group), i == keep, hashlib.sha256(own.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize(
    "hashed", [content_hash, lambda content: F.length(content) % 2, lambda content: F.lit(1)]
)
def test_groups_match_a_direct_comparison_even_when_hashes_collide(spark, hashed):
    found = exact_groups(documents(spark, TEXTS), hashed=hashed).collect()
    assert {tuple(r) for r in found} == expected(TEXTS) and len(found) == len(TEXTS)


def test_null_and_repeated_ids_and_an_empty_table(spark):
    df = documents(spark, [(None, "x"), (3, "x"), (3, "x"), (4, "y")])
    found = sorted(exact_groups(df).select("id", "keep_id", "group_size", "kept").collect(), key=str)
    assert [tuple(r) for r in found] == [(3, None, 3, False), (3, None, 3, False), (4, 4, 1, True), (None, None, 3, True)]
    assert exact_groups(df.limit(0)).count() == 0
