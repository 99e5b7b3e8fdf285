"""Document scores from a masked language model over characters.

A small network predicts each symbol from the four on either side: a frequent
character, or a byte of any other, which are spelled in UTF-8. A
document's score is the sum of the conditional log-probabilities of all its
characters, its pseudo-likelihood. Tasks train copies of the network on their own rows and
Spark averages them, so training covers the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busspark.llm.batches import text_slices, texts_of

#: Symbols: the frequent characters, the edge of a text, and 256 bytes.
FREQUENT, HIDDEN, SIDE = 46, 16, 4
EDGE, BYTE = FREQUENT, FREQUENT + 1
SYMBOLS = BYTE + 256
OFFSETS = (*range(-SIDE, 0), *range(1, SIDE + 1))
#: In each of the training rounds, one symbol in so many is masked and learned from: over all rounds, each once.
MASK_EVERY, TRAIN_ROUNDS = 2, 2
BATCH, RATE = 1024, 0.01
#: The network first tells a frequent character from a byte, and then which byte.
SHAPES = ((len(OFFSETS), SYMBOLS, HIDDEN), (HIDDEN,), (HIDDEN, BYTE + 1), (BYTE + 1,), (HIDDEN, 256), (256,))


@dataclass(frozen=True)
class MaskedModel:
    """The frequent characters in order, and the network's weights."""

    characters: str
    weights: tuple[np.ndarray, ...]


def symbols_of(characters: str, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts with edges around each, and where each text's begin."""
    table = np.full(0x110000 + 1, BYTE, np.uint16)
    table[[ord(char) for char in characters]] = np.arange(len(characters))
    table[0x110000] = EDGE
    lowered = [text.lower() for text in texts]
    sizes = np.array([len(text) + SIDE for text in lowered])
    starts = np.cumsum(sizes) - sizes + SIDE
    points = np.full(int(sizes.sum()) + SIDE, 0x110000, np.uint32)
    inside = np.ones(len(points), bool)
    inside[:SIDE] = False
    inside[((starts + sizes - SIDE)[:, None] + np.arange(SIDE)).ravel()] = False
    points[inside] = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    symbols = table[points]
    rare = symbols == BYTE
    if not rare.any():
        return symbols, starts
    widths = np.where(rare, 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), 1)
    spelled = points[rare].astype("<u4").tobytes().decode("utf-32-le").encode()
    symbols = np.repeat(symbols, widths)
    symbols[np.repeat(rare, widths)] = np.frombuffer(spelled, np.uint8) + np.uint16(BYTE)
    return symbols, (np.cumsum(widths) - widths)[np.minimum(starts, len(widths) - 1)]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def hidden_values(weights: tuple[np.ndarray, ...], symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.tanh(sum(weights[0][i][symbols[at + offset]] for i, offset in enumerate(OFFSETS)) + weights[1])


def predict(weights: tuple[np.ndarray, ...], symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and log-probabilities of all symbols at the given places."""
    hidden = hidden_values(weights, symbols, at)
    kinds = log_softmax(hidden @ weights[2] + weights[3])
    return hidden, np.hstack([kinds[:, :BYTE], kinds[:, BYTE:] + log_softmax(hidden @ weights[4] + weights[5])])


def softmax(logits: np.ndarray) -> np.ndarray:
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def embedding_slopes(rows: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The embedding rows used by a batch, and for each the sum of `back` over its uses."""
    used = np.flatnonzero(np.bincount(rows.ravel()))
    place = np.empty(used[-1] + 1, np.int64)
    place[used] = np.arange(len(used))
    at = place[rows].ravel()
    sums = [np.bincount(at, np.tile(own, len(OFFSETS)), len(used)) for own in np.ascontiguousarray(back.T, float)]
    return used, np.array(sums, np.float32).T


def adapt(step: int, own: np.ndarray, mean: np.ndarray, square: np.ndarray, slope: np.ndarray) -> None:
    """One Adam update in place."""
    mean += np.float32(0.1) * (slope - mean)
    square += np.float32(0.01) * (slope * slope - square)
    own -= mean * np.float32(RATE / (1 - 0.9**step)) / (np.sqrt(square * np.float32(1 / (1 - 0.99**step))) + np.float32(1e-8))


def train_step(weights: tuple, moments: tuple, step: int, symbols: np.ndarray, at: np.ndarray) -> None:
    """One Adam step on the characters at the given places, in place.

    Only the embeddings of symbols beside these places change; most of the 256 bytes are rare.
    """
    embedded, means, squares = (own.reshape(-1, HIDDEN) for own in (weights[0], *moments[0]))
    rows = symbols[at + np.array(OFFSETS)[:, None]] + (np.arange(len(OFFSETS)) * SYMBOLS)[:, None]
    hidden, target = np.tanh(sum(embedded.take(own, axis=0) for own in rows) + weights[1]), symbols[at]
    error = softmax(hidden @ weights[2] + weights[3])
    error[np.arange(len(at)), np.minimum(target, BYTE)] -= 1
    error /= len(at)
    back = error @ weights[2].T
    slopes = [None, hidden.T @ error, error.sum(0)]
    rare = np.flatnonzero(target >= BYTE)
    if len(rare):
        byte_error = softmax(hidden[rare] @ weights[4] + weights[5])
        byte_error[np.arange(len(rare)), target[rare] - BYTE] -= 1
        byte_error /= len(at)
        back[rare] += byte_error @ weights[4].T
        slopes += [hidden[rare].T @ byte_error, byte_error.sum(0)]
    back *= 1 - hidden**2
    slopes[0] = back.sum(0)
    used, slope = embedding_slopes(rows, back)
    own, mean, square = embedded[used], means[used], squares[used]
    adapt(step, own, mean, square, slope)
    embedded[used], means[used], squares[used] = own, mean, square
    for own, (mean, square), slope in zip(weights[1:], moments[1:], slopes):
        adapt(step, own, mean, square, slope)


def first_weights() -> tuple[np.ndarray, ...]:
    draw = np.random.default_rng(0)
    return tuple(draw.normal(0, 0.1, shape).astype(np.float32) for shape in SHAPES)


def frequent_characters(rows: DataFrame) -> str:
    """The characters that occur most often in the whole corpus, in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0x110000, np.int64)
        for part in text_slices(batches):
            points = np.frombuffer("".join(texts_of(part)).lower().encode("utf-32-le"), np.uint32)
            own = np.bincount(points)
            counts[: len(own)] += own
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["point", "n"])

    counted = rows.mapInArrow(count, "point long, n long").groupBy("point").agg(F.sum("n").alias("n"))
    return "".join(chr(row.point) for row in counted.orderBy(F.desc("n"), "point").limit(FREQUENT).collect())


def train_masked_model(
    df: DataFrame,
    text_col: str = "text",
    mask_every: int = MASK_EVERY,
    rounds: int = TRAIN_ROUNDS,
    batch: int = BATCH,
) -> MaskedModel:
    """Train on every text of a corpus; null texts count as empty.

    In each round every task starts from the shared weights, learns from
    masked characters spread evenly over all its rows, and returns its weights,
    which are averaged by the number of characters learned from. A corpus without text leaves the
    first weights as they are. A small corpus needs a lower `mask_every`, more
    rounds and smaller batches.
    """
    rows = df.select(F.col(text_col).alias("text"))
    characters, weights = frequent_characters(rows), first_weights()
    for turn in range(rounds):
        weights = _averaged(rows, characters, weights, turn, mask_every, batch)
    return MaskedModel(characters, weights)


def _averaged(rows: DataFrame, characters: str, weights: tuple, turn: int, mask_every: int, batch: int) -> tuple[np.ndarray, ...]:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tuple(part.copy() for part in weights)
        moments = tuple((np.zeros_like(part), np.zeros_like(part)) for part in own)
        draw, step, learned = np.random.default_rng(turn), 0, 0
        for part in text_slices(batches, most=1 << 20):
            symbols, _ = symbols_of(characters, texts_of(part))
            places = np.flatnonzero(symbols != EDGE)
            masked = draw.permutation(places[turn % mask_every :: mask_every])
            for start in range(0, len(masked), batch):
                step += 1
                train_step(own, moments, step, symbols, masked[start : start + batch])
            learned += len(masked)
        flat = np.concatenate([part.ravel() for part in own]).astype(np.float64)
        if learned:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat * learned), pa.array(np.full(len(flat), learned))],
                ["place", "total", "learned"],
            )

    summed = rows.mapInArrow(train, "place long, total double, learned long").groupBy("place")
    found = summed.agg((F.sum("total") / F.sum("learned")).alias("weight")).orderBy("place").toPandas()
    if found.empty:
        return weights
    flat, parts, start = found["weight"].to_numpy(np.float32), [], 0
    for shape in SHAPES:
        size = int(np.prod(shape))
        parts.append(flat[start : start + size].reshape(shape))
        start += size
    return tuple(parts)


def log_likelihoods(model: MaskedModel, texts: list[str], block: int = 1 << 12) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the characters' conditional log-probabilities, and their number, for each text."""
    symbols, starts = symbols_of(model.characters, texts)
    places = np.flatnonzero(symbols != EDGE)
    embedded, bias, out, out_bias, byte_out, byte_bias = model.weights
    pairs = [(embedded[i][:, None] + embedded[i + 1][None]).reshape(-1, HIDDEN) for i in range(0, len(OFFSETS), 2)]
    double = symbols[:-1].astype(np.int32) * SYMBOLS + symbols[1:]
    found = np.empty(len(places))
    for start in range(0, len(places), block):
        at = places[start : start + block]
        hidden = pairs[0][double[at + OFFSETS[0]]]
        for table, offset in zip(pairs[1:], OFFSETS[2::2]):
            hidden += table[double[at + offset]]
        hidden, target = np.tanh(hidden + bias), symbols[at]
        logits = hidden @ out + out_bias
        own = logits[np.arange(len(at)), np.minimum(target, BYTE)] - np.log(np.exp(logits).sum(axis=1))
        rare = np.flatnonzero(target >= BYTE)
        if len(rare):
            spelled = log_softmax(hidden[rare] @ byte_out + byte_bias)
            own[rare] += spelled[np.arange(len(rare)), target[rare] - BYTE]
        found[start : start + block] = own
    reached = np.concatenate([[0.0], np.cumsum(found)])
    bounds = np.searchsorted(places, [*starts.tolist(), len(symbols)])
    return np.diff(reached[bounds]), np.array([len(text.lower()) for text in texts])


def score_documents(df: DataFrame, model: MaskedModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `log_likelihood` (natural log), `n_chars` and `per_char` of every row's whole text.

    Null and empty texts have no characters, a log-likelihood of 0 and a null
    `per_char`. Repeated rows get equal scores; other columns are ignored.
    The model has a fixed size and is broadcast.
    """
    shipped = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, most=1 << 20):
            total, sizes = log_likelihoods(shipped.value, texts_of(part))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(total), pa.array(sizes.astype(np.int64))], ["id", "log_likelihood", "n_chars"]
            )

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"id {kind}, log_likelihood double, n_chars long")
    return scored.withColumn("per_char", F.when(F.col("n_chars") > 0, F.col("log_likelihood") / F.col("n_chars")))
