import hashlib
import re

import pytest
from pyspark.sql import functions as F

from busspark.llm import fingerprints
from tests.llm.rows import ODD, documents

#: Made-up texts: two sections, an edit in the second, a moved section, long and unspaced text.
PLAIN = "Alpha beta. Gamma delta\nepsilon zeta eta theta iota kappa lambda mu nu xi\n\n\nOmicron pi.\nrho"
TEXTS = [*ODD, PLAIN, PLAIN.replace("pi", "psi"), PLAIN + "\n", "\n\n" + PLAIN, "w" * 95, "one two " * 40_000, "\n" * 9]


def expected(text):
    """The tree written out directly."""
    digest = lambda own: hashlib.md5(own.encode()).hexdigest()
    tree = [
        [re.findall(fingerprints.PASSAGE, paragraph, re.ASCII) for paragraph in re.split(r"(?<=\n)", section)]
        for section in re.split(fingerprints.SECTION_START, text or "")
    ]
    hashed = [[[digest(own) for own in paragraph] for paragraph in section] for section in tree]
    root = digest("".join(digest("".join(digest("".join(paragraph)) for paragraph in section)) for section in hashed))
    body = "/".join(" ".join("".join(own[:8] for own in paragraph) for paragraph in section) for section in hashed)
    return f"{root}/{body}"


def test_fingerprints_match_a_direct_construction(spark):
    df = documents(spark, TEXTS).withColumns({"id": F.lit("other"), "fingerprint": F.lit(1)})
    found = {row.id: row for row in fingerprints.fingerprint_documents(df).collect()}
    assert [found[i].fingerprint for i in range(len(TEXTS))] == [expected(text) for text in TEXTS]
    assert [found[i].n_chars for i in range(len(TEXTS))] == [len(text or "") for text in TEXTS]
    roots = {}
    for i, text in enumerate(TEXTS):
        roots.setdefault(found[i].fingerprint[:32], set()).add(text or "")
    assert all(len(texts) == 1 for texts in roots.values())
    assert fingerprints.fingerprint_documents(df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "before, after, places, near",
    [
        (PLAIN, PLAIN, [], 1.0),
        (PLAIN, PLAIN.replace("pi", "psi"), [(1, 0)], 2 * 6 / 14),
        (PLAIN, "Omicron pi.\nrho", [], 2 * 2 / 9),
        ("a\nb\n", "a\nb\nc", [(0, 2)], 0.8),
        ("", "a", [(0, 0)], 0.0),
        ("", None, [], 1.0),
    ],
)
def test_edits_are_located_and_weighed(spark, before, after, places, near):
    pair = spark.createDataFrame([(before, after)], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b")
    )
    row = pair.select(
        fingerprints.edited_paragraphs(F.col("a"), F.col("b")).alias("places"), fingerprints.likeness(F.col("a"), F.col("b")).alias("near")
    ).first()
    assert [tuple(place) for place in row.places] == places
    assert row.near == pytest.approx(near)
