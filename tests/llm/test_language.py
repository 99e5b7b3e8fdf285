import random

import tracemalloc

import numpy as np
import pytest

from busspark.llm import language
from busspark.llm.language import classify, gram_buckets, identify_languages, train_language_model
from tests.llm.rows import ODD, documents

WORDS = {"xx": "the and with from over".split(), "yy": "der und mit von über".split(), "zz": "el y con desde sobre".split()}


def made_up(n, seed):
    """Sentences in three made-up languages."""
    draw = random.Random(seed)
    return [(lang, " ".join(draw.choices(WORDS[lang], k=20)) + ".") for lang in WORDS for _ in range(n)]


def model(spark, **options):
    rows = [(text, lang) for lang, text in made_up(40, 1)] + [(None, "xx"), ("text", None)]
    return train_language_model(spark.createDataFrame(rows, "text string, lang string"), **options)


def test_held_out_text_gets_its_language(spark):
    held_out = made_up(30, 2)
    found = identify_languages(documents(spark, [text for _, text in held_out]), model(spark)).collect()
    assert [r.lang_pred for r in sorted(found)] == [lang for lang, _ in held_out]
    assert all(0.5 < r.score <= 1 for r in found)


def test_a_bounded_sample_still_tells_the_languages_apart(spark):
    found = identify_languages(documents(spark, ["und mit der", "con el"]), model(spark, train_rows=60)).collect()
    assert [r.lang_pred for r in sorted(found)] == ["yy", "zz"]


def test_text_without_letters_is_undetermined(spark):
    found = sorted(identify_languages(documents(spark, ODD), model(spark)).collect())
    assert [r.lang_pred == "und" for r in found] == [not any(map(str.isalpha, text or "")) for text in ODD]
    unlabelled = train_language_model(documents(spark, ["a"]))
    assert [r.lang_pred for r in identify_languages(documents(spark, ["a"]), unlabelled).collect()] == ["und"]


def test_posterior_equals_the_product_over_all_ngrams(spark):
    own, text = model(spark), "the und mit"
    logs = own.log_prior + sum(own.log_prob[bucket].astype(float) for bucket in gram_buckets([text])[0])
    langs, scores = classify(own, [text])
    assert (langs[0], scores[0]) == (own.languages[logs.argmax()], pytest.approx(np.exp(logs - np.logaddexp.reduce(logs)).max()))


def test_memory_does_not_grow_with_the_text(spark):
    own, text = model(spark), "und mit der " * 900_000
    tracemalloc.start()
    langs, scores = classify(own, ["con el sobre", text, "the from"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert langs == ["zz", "yy", "xx"] and scores[1] == pytest.approx(1)
    assert peak < 100e6
    assert [owners for owners, _ in language.in_pieces(["", "a" * language.PIECE_CHARS * 2, "b"])] == [[0, 1], [1], [2]]
