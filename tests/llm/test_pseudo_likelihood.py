import random

import numpy as np
import pytest

from busspark.llm.pseudo_likelihood import MASK_EVERY, SIDE, TRAIN_ROUNDS, predict, score_documents, symbols_of, train_masked_model
from tests.llm.rows import ODD, documents

WORDS = "the old farmer carried water from the river to the garden every morning before breakfast".split()


def sentences(n, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS, k=25)) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(documents(spark, sentences(900, 1) + [None, ""]).repartition(3), mask_every=1, rounds=3, batch=64)


def test_held_out_sentences_score_above_scrambled_ones(spark, model):
    held_out = sentences(40, 2)
    scrambled = ["".join(random.Random(i).sample(text, len(text))) for i, text in enumerate(held_out)]
    found = sorted(score_documents(documents(spark, held_out + scrambled), model).collect())
    plain, mixed = [r.per_char for r in found[:40]], [r.per_char for r in found[40:]]
    assert min(plain) > max(mixed) and np.mean(plain) > -1.5


def test_default_training_learns_from_every_character(spark):
    assert {turn % MASK_EVERY for turn in range(TRAIN_ROUNDS)} == set(range(MASK_EVERY))
    model = train_masked_model(documents(spark, sentences(15_000, 4)).repartition(3))
    held_out = sentences(40, 5)
    scrambled = ["".join(random.Random(i).sample(text, len(text))) for i, text in enumerate(held_out)]
    found = [r.per_char for r in sorted(score_documents(documents(spark, held_out + scrambled), model).collect())]
    assert min(found[:40]) > max(found[40:]) and np.mean(found[:40]) > -1.5


def test_score_is_the_sum_over_every_character(spark, model):
    texts = [*ODD[:5], "The river!"]
    found = sorted(score_documents(documents(spark, texts), model).collect())
    for text, row in zip(texts, found):
        symbols, starts = symbols_of(model.characters, [text or ""])
        places = [starts[0] + i for i in range(len(symbols) - 2 * SIDE)]
        own = [predict(model.weights, symbols, np.array([place]))[1][0, symbols[place]] for place in places]
        assert len(own) >= len(text or "") == row.n_chars and row.log_likelihood == pytest.approx(sum(own), abs=1e-3)


def test_characters_outside_the_frequent_ones_are_predicted(spark):
    """A corpus led by one script, with words of another."""
    draw = random.Random(3)
    common = ["".join(draw.choices([chr(0x4E00 + i) for i in range(46)], k=600)) for _ in range(300)]
    words = "река течет мимо тихих холмов к открытой воде".split()
    other = [" ".join(draw.choices(words, k=20)) for _ in range(150)]
    model = train_masked_model(documents(spark, common + other).repartition(2), mask_every=1, rounds=3, batch=64)
    assert not set("".join(words)) & set(model.characters)
    mixed = ["".join(draw.sample(text, len(text))) for text in other[:20]]
    found = [r.per_char for r in sorted(score_documents(documents(spark, other[:20] + mixed), model).collect())]
    assert min(found[:20]) > max(found[20:]) + 0.5


def test_odd_texts_and_an_empty_table(spark, model):
    assert score_documents(documents(spark, ODD), model).count() == len(ODD)
    assert train_masked_model(documents(spark, [None]).limit(0)).characters == ""
