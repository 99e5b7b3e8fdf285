"""Training texts and insults are made up for the tests."""

import math
import random
from itertools import product

import pytest

from busspark.llm.toxicity import (
    ToxicityModel,
    labelled_texts,
    letter,
    letter_model,
    options,
    restore,
    score_toxicity,
    train_toxicity,
    word_beginnings,
)
from tests.llm.rows import ODD, documents

PLAIN = "the river runs past quiet hills and old farms toward open water where boats rest at night".split()
INSULTS = ["blockhead", "scoundrel", "nitwit"]


def made_up(n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = draw.choices(PLAIN, k=30), i % 4 == 0
        if toxic:
            words[draw.randrange(30)] = draw.choice(INSULTS)
            words[draw.randrange(30)] = draw.choice(INSULTS)
        rows.append((" ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    copies = [("some oddword in a copied text", 1)] * 50
    return train_toxicity(spark.createDataFrame(made_up(400, 1) + copies + [(None, 1), ("a", None)], "text string, toxic int"))


def scores(spark, model, texts):
    return [r.score for r in sorted(score_toxicity(documents(spark, texts), model).collect())]


def test_held_out_texts_are_told_apart(spark, model):
    rows = made_up(200, 2)
    found = scores(spark, model, [text for text, _ in rows])
    assert [score >= 0.5 for score in found] == [bool(toxic) for _, toxic in rows]


@pytest.mark.parametrize("text", ["n1tw1t", "n i t w i t", "n.i.t.w.i.t", "nitwiiiiit", "bl0ckh3ad", "$c0undrel", "BL0CKHEAD"])
def test_disguised_words_are_restored(spark, model, text):
    assert restore(text, model.letters) in INSULTS
    assert scores(spark, model, [f"the old {text} runs past", "the old river runs past"])[0] >= 0.5


@pytest.mark.parametrize(
    "text",
    [
        "such a n i t w i t",
        "t h e o l d n i t w i t r u n s",
        "q u i e t h i l l s a n d o l d f a r m s r e s t a t n i g h t n i t w i t",
        "n" + "i" * 70 + "twit",
        "quiet-hills-and-old-farms-toward-open-water-where-boats-rest-at-night-n1twit",
        "niitwit",
        "blockheead",
        "n  i  t  w  i  t",
        "n,i,t,w,i,t",
        "n/i/t/w/i/t",
        "n~i~t~w~i~t",
        "n_i_t_w_i_t",
        "n\u200bi\u200bt\u200bw\u200bi\u200bt",
        "n - i - t - w - i - t",
        "ni tw it",
        "ni.tw.it",
        "(n1tw1t)",
        "n!tw!t!",
    ],
)
def test_insults_beside_other_words_in_long_tokens_and_with_doubled_letters(spark, model, text):
    assert scores(spark, model, [f"river {text} water"])[0] >= 0.5


def test_search_equals_trying_every_reading():
    letters = letter_model({"nit": 3.0, "tin": 1.0, "into": 2.0})
    known = {"nit": -2.0, "into": -3.0, "in": -1.5, "a": -2.5}
    lexicon, unknown = word_beginnings(known), -3.0

    def worth(reading):
        total = 0.0
        for word in reading.split():
            symbols = [0, 0, 0, *map(letter, word), 0]
            spelled = sum(float(letters[quad]) for quad in zip(symbols, symbols[1:], symbols[2:], symbols[3:]))
            total += max(spelled + unknown, known.get(word, -math.inf))
        return total

    for text in ["n1t", "n-i-t", "in-t0", "a-n!t", "iin(to", "t1n-n1t", "nn-ii-tt", "a+in-a"]:
        best = max(worth("".join(reading)) for reading in product(*(choices for choices, _ in options(text))))
        assert worth(restore(text, letters, lexicon, unknown)) == pytest.approx(best, abs=1e-4)


def test_rows_of_digits_are_numbers(spark, model):
    insult = ToxicityModel({"zit": 0.9}, model.letters, model.known | {"zit": -3.0})
    assert scores(spark, insult, ["2 1 7 " * 40, "z 1 t"]) == [0.0, pytest.approx(0.9)]


def test_words_of_copied_texts_and_odd_texts_are_no_evidence(spark, model):
    assert scores(spark, model, ["oddword river", *ODD, "a1b2c3d4 1 2 3 4 $5.00", "x 1 " * 5000]) == [0.0] * (len(ODD) + 3)


def test_sample_is_bounded_and_drops_missing_labels(spark):
    df = documents(spark, ["t"] * 500)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    assert labelled_texts(df, labels).count() == 400
    many = spark.range(30_000).selectExpr("id AS doc_id", "'t' AS text", "1 AS toxic")
    assert labelled_texts(many.select("doc_id", "text"), many.select("doc_id", "toxic")).count() == 30_000


def test_labels_meet_texts_in_the_same_way_however_few_there_are(spark):
    texts = spark.createDataFrame([(1, "a text"), (2, None), (3, "no label")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 0), (3, None)], "doc_id long, toxic int")
    found = labelled_texts(texts, labels)
    assert sorted(found.collect(), key=str) == [("a text", 1), (None, 0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan
