"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busspark.llm.batches import text_slices, texts_of

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
TRAIN_ROWS = 40_000
UNDETERMINED = "und"

#: ASCII code points as the model sees them: letters as they are, all else a space.
_ASCII = np.where([chr(i).isalpha() for i in range(128)], np.arange(128), 32).astype(np.uint64)


#: Characters whose n-grams are held at once.
PIECE_CHARS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their log-probabilities, one row per n-gram bucket."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, and where each text's begin.

    Each text is lower-cased and enclosed in spaces, so every text has n-grams.
    """
    joined = "".join(f"  {text.lower()} " for text in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ascii_ones = points < 128
    points[ascii_ones] = _ASCII[points[ascii_ones]]
    lengths = np.array([len(text.lower()) + 3 for text in texts])
    starts = np.cumsum(lengths) - lengths
    grams = np.empty((len(points), len(ORDERS)), np.int32)
    code = np.zeros(len(points), np.uint64)
    for column, order in enumerate(ORDERS):
        shifted = np.concatenate([np.full(order - 1, 32, np.uint64), points[: len(points) - order + 1]])
        code = code * np.uint64(0x9E3779B97F4A7C15) + shifted + np.uint64(order)
        mixed = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        grams[:, column] = mixed >> np.uint64(64 - 15)
    return grams.ravel(), starts * len(ORDERS)


def in_pieces(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """The texts' numbers and characters in groups of at most `PIECE_CHARS`; only longer texts are cut."""
    owners: list[int] = []
    pieces: list[str] = []
    size = 0
    for owner, text in enumerate(texts):
        for start in range(0, max(len(text), 1), PIECE_CHARS):
            piece = text[start : start + PIECE_CHARS]
            if owners and size + len(piece) > PIECE_CHARS:
                yield owners, pieces
                owners, pieces, size = [], [], 0
            owners.append(owner)
            pieces.append(piece)
            size += len(piece)
    if owners:
        yield owners, pieces


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def train_language_model(
    df: DataFrame, text_col: str = "text", lang_col: str = "lang", train_rows: int = TRAIN_ROWS
) -> LanguageModel:
    """Learn from labelled rows; of more than `train_rows`, an even sample of about so many.

    The sample is chosen by a hash of the text, so it is the same in every run.
    Rows without a language or a text are left out. Tasks count n-grams and
    Spark adds the counts up; the driver gets one row per language and bucket.
    """
    labelled = df.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    rows = labelled.count()
    share = min(1.0, train_rows / max(rows, 1))
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for part in text_slices(batches):
            langs = part.column("lang").to_pylist()
            for lang in langs:
                docs[lang] = docs.get(lang, 0) + 1
            for owners, pieces in in_pieces(texts_of(part)):
                buckets, starts = gram_buckets(pieces)
                for owner, start, end in zip(owners, starts.tolist(), [*starts[1:].tolist(), len(buckets)]):
                    own = sums.setdefault(langs[owner], np.zeros(BUCKETS, np.int64))
                    own += np.bincount(buckets[start:end], minlength=BUCKETS)
        for lang, own in sums.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(seen) + 1)), pa.array([-1, *seen], pa.int32()), pa.array([docs[lang], *own[seen]], pa.int64())],
                ["lang", "bucket", "n"],
            )

    counted = (
        labelled.mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(counted["lang"].unique()))
    table = np.full((BUCKETS + 1, len(languages)), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    table[counted["bucket"].to_numpy(), counted["lang"].map(place).to_numpy(int)] += counted["n"].to_numpy()
    grams, docs = table[:BUCKETS], table[BUCKETS]
    return LanguageModel(
        languages, np.log(docs / max(docs.sum(), 1)), np.log(grams / grams.sum(axis=0)).astype(np.float32)
    )


def classify(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its posterior probability."""
    totals = np.tile(model.log_prior, (len(texts), 1))
    for owners, pieces in in_pieces(texts):
        buckets, starts = gram_buckets(pieces)
        np.add.at(totals, owners, np.add.reduceat(model.log_prob[buckets], starts, axis=0, dtype=np.float64))
    best = totals.argmax(axis=1)
    score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[i] for i in best], score


def identify_languages(
    df: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`id`, `lang_pred` and `score` (0 to 1) for every row, from its whole text.

    Texts are read in pieces of `PIECE_CHARS` characters, so memory does not grow with their length.
    Text that is null or has no letter gets `und` and score 0, and so does
    every text when the model knows no language. Ties go to the first language
    in alphabetical order. Other columns are ignored. The model's size is fixed
    by the number of buckets and languages, so it is broadcast.
    """
    shipped = df.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, most=1 << 20):
            texts = texts_of(part)
            known = [i for i, text in enumerate(texts) if has_letter(text)] if shipped.value.languages else []
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if known:
                found, scores[known] = classify(shipped.value, [texts[i] for i in known])
                for i, lang in zip(known, found):
                    langs[i] = lang
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(langs, pa.string()), pa.array(scores)],
                ["id", "lang_pred", "score"],
            )

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double")
