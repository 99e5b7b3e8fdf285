"""Token counts of whole texts under a word-level BPE vocabulary.

Most vocabulary entries that end a word encode alone as themselves. That is
proved once, by encoding each, before any text is read. A chunk of text
that is such an entry counts as one token without further work; only the
other chunks go through the tokenizer's merges.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from busspark.llm.batches import text_slices, texts_of

#: Characters of chunks whose counts a task remembers; beyond it the memory starts afresh.
MEMORY_CHARS = 4_000_000


def load_tokenizer(spec: str) -> Tokenizer:
    """A tokenizer from its JSON text, without truncation or padding."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Strings that are proved to encode alone as exactly one token.

    Candidates are the vocabulary's entries as text; each is encoded and kept
    if one token comes back.
    """
    suffix, to_text = tokenizer.model.end_of_word_suffix or "", ByteLevel().decode
    candidates = sorted({to_text([entry.removesuffix(suffix)]) for entry in tokenizer.get_vocab()})
    encoded = tokenizer.encode_batch(candidates, add_special_tokens=False)
    return frozenset(text for text, found in zip(candidates, encoded) if len(found.ids) == 1)


class ChunkCounter:
    """Counts the tokens of texts, chunk by chunk between ASCII white space.

    The vocabulary's tokens never cross white space, so counts of chunks add up.
    """

    def __init__(self, spec: str, whole: frozenset[str]):
        self.tokenizer = load_tokenizer(spec)
        self.whole = whole
        self.known: dict[str, int] = {"": 0}
        self.chars = 0

    def count(self, texts: list[str]) -> list[int]:
        chunks = [
            Counter(text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" "))
            for text in texts
        ]
        if self.chars > MEMORY_CHARS:
            self.known, self.chars = {"": 0}, 0
        known = self.known
        new = {chunk for counter in chunks for chunk in counter if chunk not in known}
        self.chars += sum(map(len, new))
        single = new & self.whole
        known.update(dict.fromkeys(single, 1))
        merged = list(new - single)
        encoded = self.tokenizer.encode_batch_fast(merged, add_special_tokens=False)
        known.update(zip(merged, (len(found.ids) for found in encoded)))
        return [sum(known[chunk] * n for chunk, n in counter.items()) for counter in chunks]


def count_tokens(
    df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`id`, `n_bytes` (UTF-8) and `n_tokens` of every row's whole text.

    The counts equal the tokenizer library's own, without begin, end or added
    special tokens. Null text counts as empty: no bytes and no tokens. Repeated
    rows come back as often as they occur; other columns are ignored. The
    vocabulary file is read where the job is started and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    shipped = df.sparkSession.sparkContext.broadcast((spec, whole_tokens(load_tokenizer(spec))))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkCounter(*shipped.value)
        for part in text_slices(batches):
            found = counter.count(texts_of(part))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("n_bytes"), pa.array(found, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    rows = df.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counts, f"id {kind}, n_bytes long, n_tokens long")
