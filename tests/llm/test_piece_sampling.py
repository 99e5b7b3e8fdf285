import gc
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from busspark.llm.piece_sampling import PieceSampler, decode_pieces, decode_rows, piece_table, sample_pieces
from tests.llm.rows import ODD, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def sampler():
    with open(PATH, "rb") as file:
        return PieceSampler(piece_table(file.read()))


def all_cuts(table, text):
    """Every cut of a short text into pieces with its weight, by plain recursion."""
    if not text:
        return {(): 1.0}
    cuts = {}
    for end in range(1, len(text) + 1):
        if text[:end] in table.weights:
            piece, weight = table.weights[text[:end]]
            cuts |= {(piece, *rest): weight * own for rest, own in all_cuts(table, text[end:]).items()}
    return cuts


def test_cuts_are_drawn_with_their_probability(sampler):
    cuts = all_cuts(sampler.table, " then")
    total, n = sum(cuts.values()), 40_000
    ids, bounds = sampler.sample(["then"] * n, np.arange(n) * 7919)
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:]))
    assert set(drawn) <= set(cuts) and len(cuts) > 5
    for cut, weight in cuts.items():
        share = weight / total
        assert abs(drawn[cut] / n - share) < 5 * (share / n) ** 0.5 + 1e-3


def test_rows_decode_to_their_text_and_repeat_in_any_partitioning(spark):
    df = documents(spark, [*ODD, "Two  spaces \n and ▁ marks", " lead", "trail "])
    encoded = sample_pieces(df, PATH)
    first = {r.id: r.pieces for r in encoded.collect()}
    assert first == {r.id: r.pieces for r in sample_pieces(df.repartition(5), PATH).collect()}
    assert first != {r.id: r.pieces for r in sample_pieces(df, PATH, seed=1).collect()}
    restored = {r.id: r.text for r in decode_rows(encoded, PATH).collect()}
    assert restored == {r.doc_id: r.text or "" for r in df.collect()}
    assert first[0] == first[1] == []
    assert decode_rows(sample_pieces(df.limit(0), PATH), PATH).count() == 0


def test_workers_hold_no_chunks_once_their_tasks_have_ended(spark):
    def held(batches):
        for batch in batches:
            found = [own for own in gc.get_objects() if type(own).__name__ == "PieceSampler"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(found)]), pa.array([sum(len(own.places) for own in found)])], ["samplers", "chunks"]
            )

    df = documents(spark, [f"text number {i}" for i in range(64)]).repartition(16)
    assert sample_pieces(df, PATH).count() == 64
    sample_pieces(df, PATH).write.format("noop").mode("overwrite").save()
    rows = spark.range(0, 32, 1, 32).mapInArrow(held, "samplers long, chunks long").collect()
    assert any(row.samplers for row in rows)
    assert not any(row.chunks for row in rows)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(max_size=30), max_size=4))
def test_any_text_survives(sampler, texts):
    ids, bounds = sampler.sample(texts, np.arange(len(texts)))
    pieces = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
    assert decode_pieces(sampler.table, pieces).to_pylist() == texts
    assert decode_pieces(sampler.table, pieces[1:]).to_pylist() == texts[1:]
