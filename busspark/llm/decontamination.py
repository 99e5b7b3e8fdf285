"""Benchmark passages inside documents, found even when lightly edited.

A passage of m characters changed by k edits still shares m + 1 - q - k * q of
its q-grams with the original, all on nearly the same diagonal. Shared q-grams are
therefore counted in overlapping bands of diagonals; only regions that reach
the bound are aligned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from busspark.llm.batches import text_slices, texts_of

Q = 10
#: Edits allowed per character of a passage; one edit per q characters would leave nothing to count.
EDIT_SHARE = 0.07
#: Benchmark characters that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000

#: Characters, or pairs of a text's and a passage's q-gram, that are held at once.
PAIRS = 1 << 20
#: Neighbouring bands that are aligned together at most.
JOINED = 1 << 10

GAPS = re.compile(r"[\W_]+")


def plain(text: str) -> str:
    """Lower-case words with single spaces; punctuation and layout do not count."""
    return GAPS.sub(" ", text.lower()).strip()


def gram_codes(points: np.ndarray) -> np.ndarray:
    """A code for the Q characters from each position on."""
    size = len(points) - Q + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    one = points.astype(np.uint64) + np.uint64(1)
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    four = two[:-2] * np.uint64(0xBF58476D1CE4E5B9) + two[2:]
    eight = four[:-4] * np.uint64(0x94D049BB133111EB) + four[4:]
    code = eight[:size] * np.uint64(0xD6E8FEB86659FD93) + two[8 : 8 + size]
    return code ^ (code >> np.uint64(32))


def points_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class PassageIndex:
    """Passages by their q-grams: for each gram, the passages and offsets that hold it."""

    def __init__(self, items: list[tuple]):
        kept = [(key, plain(text)) for key, text in items if text]
        self.keys, self.texts = zip(*kept) if kept else ((), ())
        sizes = np.array([len(text) for text in self.texts], np.int64)
        self.budget = np.minimum((sizes * EDIT_SHARE).astype(int), np.maximum(sizes - Q, 0) // Q)
        self.bound = sizes + 1 - Q - self.budget * Q
        codes = [gram_codes(points_of(text)) for text in self.texts]
        code = np.concatenate([np.zeros(0, np.uint64), *codes])
        order = np.argsort(code, kind="stable")
        self.item = np.repeat(np.arange(len(codes)), [len(own) for own in codes])[order]
        self.offset = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(own)) for own in codes)])[order]
        self.code, self.first, self.count = np.unique(code[order], return_index=True, return_counts=True)
        self.bits = max(16, int(len(code) * 32).bit_length())
        self.known = np.zeros(1 << self.bits, bool)
        self.known[self.code >> np.uint64(64 - self.bits)] = True

    def _shared(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and index entries of the q-grams shared with passages, `PAIRS` or so at a time."""
        for begin in range(0, len(points), PAIRS):
            code = gram_codes(points[begin : begin + PAIRS + Q - 1])
            at = np.flatnonzero(self.known[code >> np.uint64(64 - self.bits)])
            place = np.minimum(np.searchsorted(self.code, code[at]), len(self.code) - 1)
            same = self.code[place] == code[at]
            at, place = at[same] + begin, place[same]
            part = np.cumsum(self.count[place]) // PAIRS
            for cut in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
                times = self.count[place[cut]]
                first = self.first[place[cut]] - np.cumsum(times) + times
                yield np.repeat(at[cut], times), np.repeat(first, times) + np.arange(times.sum())

    def regions(self, texts: list[str]) -> np.ndarray:
        """(text, passage, first and last band) of each run of neighbouring bands that share enough q-grams.

        Band b of a passage starts at diagonal b * (2 * budget + 1) and is twice as wide.
        """
        points = points_of("\x00".join(texts))
        sizes = np.array([len(text) + 1 for text in texts])
        starts = np.cumsum(sizes) - sizes
        shift = max(map(len, self.texts)) + 2
        span = len(points) + 2 * shift
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at, each in self._shared(points):
            text = np.searchsorted(starts, at, side="right") - 1
            item = self.item[each]
            band = np.floor_divide(at - starts[text] - self.offset[each], 2 * self.budget[item] + 1)
            key = (text * len(self.texts) + item) * span + band + shift
            found, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, shared])).astype(np.int64)
        owner, band = np.divmod(keys, span)
        enough = counts >= self.bound[owner % len(self.texts)]
        owner, band = owner[enough], band[enough] - shift
        begins = np.diff(owner, prepend=-1).astype(bool) | (np.diff(band, prepend=0) > 2)
        begins |= np.diff(band // JOINED, prepend=-shift) != 0
        text, item = np.divmod(owner[begins], len(self.texts))
        return np.column_stack([text, item, band[begins], band[np.roll(begins, -1)]])

    def matches(self, texts: list[str]) -> dict[tuple[int, int], tuple[int, int, int]]:
        """For each text and passage in it: edits, start and end; the first of the closest."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, first, last in self.regions(texts).tolist():
            budget, passage = int(self.budget[item]), self.texts[item]
            first, last = first * (2 * budget + 1), last * (2 * budget + 1)
            low = max(0, first - budget)
            window = texts[text][low : last + 5 * budget + 2 + len(passage)]
            found = align(passage, window, budget, last + 4 * budget + 2 - low)
            if found:
                edits, start, end = found
                own = (edits, low + start, low + end)
                best[text, item] = min(own, best.get((text, item), own))
        return best


def align(passage: str, window: str, budget: int, last_start: int) -> tuple[int, int, int] | None:
    """Edits, start and end of the closest occurrence that starts by `last_start`, within the budget."""
    start = window.find(passage)
    if start >= 0:
        return 0, start, start + len(passage)
    edits, end = _banded(passage, window, budget, budget + last_start)
    if edits > budget:
        return None
    _, back = _banded(passage[::-1], window[:end][::-1], budget, budget, anchored=True)
    return edits, end - back, end


def _banded(passage: str, window: str, before: int, after: int, anchored: bool = False) -> tuple[int, int]:
    """Fewest edits that turn the passage into a part of the window, and where that part ends.

    Only diagonals from -before to after are followed. An anchored part begins
    where the window does.
    """
    columns = np.arange(-before, after + 1)
    own, text = points_of(passage), points_of(window)
    padded = np.full(before + len(own) + len(columns) + len(text), -1, np.int64)
    padded[before : before + len(text)] = text
    far = len(own) + len(text) + 1
    costs = np.where(columns < 0, far, columns if anchored else 0)
    for i, point in enumerate(own.tolist()):
        changed = costs + (padded[i : i + len(columns)] != point)
        changed[:-1] = np.minimum(changed[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(changed - columns) + columns
    ends = columns + len(own)
    costs = np.where((ends < 0) | (ends > len(text)), far, costs)
    best = int(costs.argmin())
    return int(costs[best]), int(ends[best])


def find_passages(
    df: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """`id`, `item`, `edits`, `start` and `end` of every passage found in a row's whole text.

    Texts are compared as lower-case words; start and end count characters of
    that form. A row holds a passage if some part of it is within the edit
    budget of the whole passage. Of several such parts, the closest is given, then the
    first. Null and empty texts match nothing, nor do passages of fewer than Q
    characters. Repeated rows and repeated items each give their rows; other
    columns are ignored. A benchmark larger than one block is looked
    for in several passes, so what is broadcast stays bounded.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where(
        F.char_length("text") >= Q
    )
    chars = items.agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // block_chars))
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}"
    part_of = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = [_find_block(rows, items.where(part_of == block), schema) for block in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _find_block(rows: DataFrame, items: DataFrame, schema: str) -> DataFrame:
    shipped = rows.sparkSession.sparkContext.broadcast([tuple(row) for row in items.collect()])
    names, kind = ["id", "item", "edits", "start", "end"], to_arrow_type(items.schema["item"].dataType)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(shipped.value)
        for part in text_slices(batches, most=1 << 19):
            if not index.keys:
                return
            found = index.matches([plain(text) for text in texts_of(part)])
            ids = part.column("id").take(pa.array([text for text, _ in found], pa.int64()))
            keys = pa.array([index.keys[item] for _, item in found], kind)
            spans = [pa.array(column, pa.int32()) for column in zip(*found.values())]
            if found:
                yield pa.RecordBatch.from_arrays([ids, keys, *spans], names)

    return rows.mapInArrow(find, f"{schema}, edits int, start int, end int")
