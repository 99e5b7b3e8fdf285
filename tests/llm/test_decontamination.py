import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from busspark.llm import decontamination
from busspark.llm.decontamination import EDIT_SHARE, PassageIndex, align, find_passages, plain
from tests.llm.rows import ODD, documents

LETTERS = "abcdefghijklmnopqrstuvwxyz   "


def closest(passage, text):
    """Fewest edits between the passage and any part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, own in enumerate(passage, 1):
        new = [i]
        for j, char in enumerate(text, 1):
            new.append(min(row[j - 1] + (own != char), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(text, edits, draw):
    for _ in range(edits):
        at = draw.randrange(len(text))
        text = text[:at] + draw.choice(["", "q", "zz"]) + text[at + draw.randrange(2) :]
    return text


def test_every_passage_within_the_budget_is_found_and_no_other(spark):
    draw = random.Random(4)
    made = lambda n: plain("".join(draw.choices(LETTERS, k=n)))
    items = [made(draw.randrange(60, 250)) for _ in range(12)]
    texts = []
    for i in range(120):
        held = edited(items[i % 12], draw.randrange(0, 24), draw) if i % 3 else ""
        texts.append(f"{made(draw.randrange(1, 400))} {held} {made(draw.randrange(1, 300))}".upper())
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            edits = closest(item, plain(text))
            if edits <= int(len(item) * EDIT_SHARE):
                expected[i, j] = edits
    for options in ({}, {"block_chars": 500}):
        found = find_passages(documents(spark, texts), benchmark, **options).collect()
        assert {(r.id, r.item): r.edits for r in found} == expected
        assert all(closest(plain(texts[r.id])[r.start : r.end], items[r.item]) <= r.edits for r in found)
    assert 20 < len(expected) < 100


@settings(max_examples=200, deadline=None)
@given(st.text("ab", min_size=3, max_size=12), st.text("ab", max_size=20))
def test_alignment_equals_the_full_table(passage, window):
    found = align(passage, window, len(passage), len(window))
    edits = closest(passage, window)
    assert found[0] == edits
    assert 0 <= found[1] <= found[2] <= len(window)


def test_odd_rows_and_empty_tables(spark):
    text = "a passage that is long enough to be looked for in texts"
    df = documents(spark, [*ODD, text, text])
    benchmark = spark.createDataFrame([(1, text), (1, text), (None, text), (3, None), (4, ""), (5, "short")], "item_id int, text string")
    found = sorted((r.id, r.item or 0, r.edits) for r in find_passages(df, benchmark).collect())
    assert found == [(i, item, 0) for i in (10, 11) for item in (0, 1, 1)]
    assert find_passages(df, benchmark.limit(0)).count() == find_passages(df.limit(0), benchmark).count() == 0


def test_repetitive_and_long_texts_take_bounded_time():
    index = PassageIndex([(1, "la" * 150), (2, "a passage that is long enough to be looked for in texts")])
    start = time.process_time()
    held = "word " * 400_000 + "a passage that is lonng enough to be looked for in texts"
    near = ["lax" + "la" * 148 + "b", "lo" + "la" * 80 + "q" + "la" * 69 + "lu"]
    found = index.matches([*near, "la" * 15_000, held])
    assert time.process_time() - start < 10
    edits = [closest("la" * 150, text) for text in near]
    assert {key: own[0] for key, own in found.items()} == {(0, 0): edits[0], (1, 0): edits[1], (2, 0): 0, (3, 1): 1}


def test_pieces_give_the_same_matches(monkeypatch):
    draw = random.Random(7)
    items = [(i, "".join(draw.choices("abc ", k=80))) for i in range(5)]
    texts = [plain("".join(draw.choices("abc ", k=200)) + edited(draw.choice(items)[1], 3, draw) * 2) for _ in range(20)]
    whole = PassageIndex(items).matches(texts)
    monkeypatch.setattr(decontamination, "PAIRS", 50)
    assert PassageIndex(items).matches(texts) == whole and len(whole) > 10
