import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from busspark.llm.token_counts import ChunkCounter, count_tokens, load_tokenizer, whole_tokens
from tests.llm.rows import ODD, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [*ODD, "Hello, it's 2024!", "<|endoftext|>a <|startoftext|>", "don't　stop\x1cnow\x85", "é İSTANBUL ΣΑΣ ß", " ́x"]


@pytest.fixture(scope="module")
def counter():
    with open(PATH, encoding="utf-8") as file:
        spec = file.read()
    return ChunkCounter(spec, whole_tokens(load_tokenizer(spec)))


def library(counter, text):
    return len(counter.tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_most_of_the_vocabulary_is_proved_whole(counter):
    assert len(counter.whole) > 30_000 and "the" in counter.whole


def test_counts_equal_the_library(spark, counter):
    found = {r.id: r for r in count_tokens(documents(spark, TEXTS), PATH).collect()}
    assert [found[i].n_tokens for i in range(len(TEXTS))] == [library(counter, text) for text in TEXTS]
    assert [found[i].n_bytes for i in range(len(TEXTS))] == [len((text or "").encode()) for text in TEXTS]
    assert count_tokens(documents(spark, TEXTS).limit(0), PATH).count() == 0


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'stréA1<|>")), max_size=40))
def test_any_text_counts_as_in_the_library(counter, text):
    assert counter.count([text]) == [library(counter, text)]
