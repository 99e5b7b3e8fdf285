import random

import pytest

from busspark.llm import jaccard_join
from busspark.llm.decontamination import plain
from busspark.llm.jaccard_join import near_duplicates
from tests.llm.rows import ODD, documents


def brute_force(texts):
    """Class and number of links of each text, comparing every pair."""
    sets = []
    for text in texts:
        words = plain(text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label, links = list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if own == old else own for own in label]
    return {i: (label[i], links[i], label[i] == i) for i in range(len(texts))}


def made_up(seed):
    """Groups of near copies with growing edits, exact copies, and a passage many texts share."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    common = [word() for _ in range(30)]
    texts = []
    for group in range(12):
        words = [word() for _ in range(draw.randrange(20, 150))]
        for _ in range(draw.randrange(1, 14)):
            own = list(words)
            for _ in range(draw.randrange(0, 4)):
                own[draw.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += texts[:9] + [" ".join(common + [word() for _ in range(40)]) for _ in range(40)]
    return texts + ODD


@pytest.mark.parametrize("bucket", [800, 6])
def test_links_and_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(jaccard_join, "BUCKET", bucket)
    texts = made_up(3)
    found = near_duplicates(documents(spark, texts)).collect()
    assert {r.id: (r.class_id, r.links, r.kept) for r in found} == brute_force(texts)
    assert len(found) == len(texts)


def test_repeated_and_null_ids_and_an_empty_table(spark):
    text = "one two three four five six"
    found = near_duplicates(documents(spark, [(None, text), (2, text), (2, text), (3, None)])).collect()
    assert sorted((r.id or 0, r.class_id or 0, r.links) for r in found) == [(0, 0, 2), (2, 0, 2), (2, 0, 2), (3, 3, 0)]
    assert sum(r.kept for r in found) == 2
    assert near_duplicates(documents(spark, [text]).limit(0)).count() == 0
