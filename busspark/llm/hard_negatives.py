"""Hard negatives: rows of another label that score close to an anchor's positives.

Each block of rows keeps one list per dimension, sorted by value. For an anchor
the lists are read from the end that raises its score, all to the same depth, and every
row met is scored in full. No unseen row can score above the sum of what the
lists show at that depth (the threshold), so the search ends once the
threshold is below the last score needed. Blocks are searched by separate
tasks and their best rows merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these percentages of its positive's score.
LOWEST, HIGHEST = 30, 90
#: Rows of one block, and the fewest that are worth a task of their own.
BLOCK_ROWS, LEAST_ROWS, SPREAD = 65_536, 1024, 32
#: Depth of the first sorted access; each further one goes twice as deep.
DEPTH = 16
#: Largest component, so that scores are exact in double precision.
LARGEST = 32_767.0

WINDOWS = "array<struct<positive_id:bigint,low:bigint,high:bigint>>"


class Block:
    """Rows of a block with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.order = np.ascontiguousarray(np.argsort(self.vectors, axis=0, kind="stable").T)
        self.sorted = np.ascontiguousarray(np.take_along_axis(self.vectors, self.order.T, axis=0).T)

    def search(self, anchor: np.ndarray, enough: Callable[[np.ndarray, np.ndarray, float], bool]) -> tuple[np.ndarray, np.ndarray]:
        """Rows met and their scores, once `enough(rows, scores, threshold)` or all rows are seen."""
        size, depth = len(self.ids), DEPTH
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen = np.zeros(size, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        while True:
            if depth >= size or not len(up) + len(down):
                fresh, threshold = np.flatnonzero(~seen), -np.inf
            else:
                met = np.zeros(size, bool)
                met[self.order[up, -depth:]] = True
                met[self.order[down, :depth]] = True
                fresh = np.flatnonzero(met & ~seen)
                threshold = anchor[up] @ self.sorted[up, -depth] + anchor[down] @ self.sorted[down, depth - 1]
            seen[fresh] = True
            rows = np.concatenate([rows, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ anchor])
            if threshold == -np.inf or enough(rows, scores, threshold):
                return rows, scores
            depth *= 2

    def best(self, rows: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Places of the highest scores, ties by the smaller id."""
        return np.lexsort((self.ids[rows], -scores))[:most]


def _kth(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf


def nearest_alike(block: Block, anchor_id: int, label: int, anchor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best other rows with the anchor's label."""
    fits = (block.labels == label) & (block.ids != anchor_id)
    rows, scores = block.search(anchor, lambda rows, scores, threshold: threshold < _kth(scores[fits[rows]], most))
    rows, scores = rows[fits[rows]], scores[fits[rows]]
    found = block.best(rows, scores, most)
    return block.ids[rows[found]], scores[found]


def best_within(
    block: Block, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], most: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, ids and scores of its best rows with another label."""
    differs = block.labels != label

    def enough(rows: np.ndarray, scores: np.ndarray, threshold: float) -> bool:
        own = scores[differs[rows]]
        return all(threshold < max(low, _kth(own[(own >= low) & (own <= high)], most)) for low, high in windows if low <= high)

    rows, scores = block.search(anchor, enough)
    rows, scores = rows[differs[rows]], scores[differs[rows]]
    found = []
    for low, high in windows:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        inside = inside[block.best(rows[inside], scores[inside], most)]
        found.append((block.ids[rows[inside]], scores[inside]))
    return found


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _searched(batches: Iterator[pa.RecordBatch], answer: Callable[[Block, dict, np.ndarray], Iterator[tuple]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Answer the anchors of each block from its rows, which come first."""
    at, held, block = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("block").to_numpy()
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(start, end - start)
            if keys[start] != at:
                at, held, block = keys[start], [], None
            if not asks[start]:
                held.append((part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part)))
                continue
            if block is None and held:
                block = Block(*(np.concatenate(own) for own in zip(*held)))
                held = []
            if block is None:
                continue
            rows = part.drop_columns(["x"]).to_pylist()
            found = [line for row, anchor in zip(rows, _matrix(part)) for line in answer(block, row, anchor)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()) for own in zip(*found)], names)


def _met(rows: DataFrame, anchors: DataFrame, blocks: int) -> DataFrame:
    """Every block's rows followed by all anchors, which are few and copied to each block."""
    columns = ["block", "asks", "id", "label", "x", "windows"]
    asked = anchors.withColumns({"part": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "asks": F.lit(True)})
    held = rows.withColumns({"windows": F.lit(None).cast(WINDOWS), "asks": F.lit(False)})
    both = held.unionByName(asked).withColumn("block", F.xxhash64("part", F.size("x")))
    return both.select(*columns).repartition("block").sortWithinPartitions("block", "asks")


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    scale: int = SCALE,
) -> DataFrame:
    """The best-scoring rows of another label for every anchor and each of its positives.

    A score is the integer inner product of floor(scale * component) values;
    ties go to the smaller id. Positives are the anchor's best other rows of
    its own label; a negative's score lies between `lowest` and `highest` percent of the
    positive's, so a positive with a negative score has none. Columns: `anchor_id`, `positive_id`, `rank` (from 1),
    `negative_id`, `positive_score`, `negative_score`.

    Rows take no part if their id, label or vector is null, or a component is null,
    not finite or beyond 32,767 times 256 over `scale`. Vectors meet only those of equal length.
    Rows that repeat an id count each, but never as their own positive. Other columns
    are ignored, and an empty table or one without anchors gives no rows. Labels and ids are whole numbers.
    """
    entry = F.col("vector")
    largest = LARGEST * SCALE / scale
    rows = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        is_anchor.alias("chosen"),
    ).where(
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & (F.size(entry) > 0)
        & F.forall(entry, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) <= largest), F.lit(False)))
    )
    x = F.transform(entry, lambda c: F.floor(c * F.lit(float(scale))).cast("double"))
    count = rows.count()
    blocks = max(-(-count // BLOCK_ROWS), min(SPREAD, -(-count // LEAST_ROWS)), 1)
    rows = rows.select("id", "label", x.alias("x"), "chosen", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("part"))
    anchors = rows.where("chosen").select("id", "label", "x", F.lit(None).cast(WINDOWS).alias("windows"))
    rows = rows.drop("chosen")

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(block: Block, row: dict, anchor: np.ndarray) -> Iterator[tuple]:
            for other, score in zip(*nearest_alike(block, row["id"], row["label"], anchor, positives)):
                yield row["id"], int(other), int(score)

        return _searched(batches, answer, ["anchor_id", "positive_id", "positive_score"])

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = (
        _met(rows, anchors, blocks)
        .mapInArrow(alike, "anchor_id long, positive_id long, positive_score long")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= positives)
        .drop("place")
        .checkpoint()
    )
    low, high = (F.col("positive_score") * percent for percent in (lowest, highest))
    windows = found.groupBy("anchor_id").agg(
        F.collect_list(
            F.struct(
                "positive_id",
                ((low + F.pmod(-low, F.lit(100))) / 100).cast("long").alias("low"),
                ((high - F.pmod(high, F.lit(100))) / 100).cast("long").alias("high"),
            )
        ).alias("windows")
    )
    asked = anchors.drop("windows").join(windows.withColumnRenamed("anchor_id", "id"), "id")

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(block: Block, row: dict, anchor: np.ndarray) -> Iterator[tuple]:
            bounds = [(window["low"], window["high"]) for window in row["windows"]]
            for window, (ids, scores) in zip(row["windows"], best_within(block, row["label"], anchor, bounds, negatives)):
                for other, score in zip(ids, scores):
                    yield row["id"], window["positive_id"], int(other), int(score)

        return _searched(batches, answer, ["anchor_id", "positive_id", "negative_id", "negative_score"])

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    mined = (
        _met(rows, asked, blocks)
        .mapInArrow(different, "anchor_id long, positive_id long, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
    )
    return mined.join(found, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
