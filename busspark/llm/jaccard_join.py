"""Join of documents that share most of their five-word shingles.

A chosen-path join: each set of shingles picks a few of its tokens by hash, and
sets that picked the same token meet in a bucket. Buckets too large to compare
are split again on further tokens; the rest are compared pair by pair. Several
independent runs bring the recall to its target. Exact copies are joined once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busspark.llm.batches import text_slices, texts_of
from busspark.llm.decontamination import plain
from busspark.session import write_run_table

WORDS = 5
SIMILARITY = 0.8
#: Tokens a set picks in a run, on average. A pair at the least similarity shares 8/9 of its
#: tokens, so a run misses it with chance exp(-3 * 8/9), and four runs with chance 0.00002.
PICKS, RUNS = 3.0, 4
LEVELS = 3
BUCKET = 2500
#: Tokens and rows that a comparison holds as a dense matrix at once.
COLUMNS, STRIP = 2048, 256


def shingles(text: str, codes: WordCodes) -> np.ndarray:
    """Sorted 32-bit codes of the distinct five-word runs; a shorter text is one run."""
    words = plain(text).encode().split()
    if not words:
        return np.zeros(0, np.uint32)
    coded = np.array([codes[word] for word in words], np.uint64)
    size = max(1, len(coded) - WORDS + 1)
    mixed = np.zeros(size, np.uint64)
    for i in range(min(WORDS, len(coded))):
        mixed = (mixed ^ coded[i : i + size]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(16)).astype(np.uint32))


class WordCodes(dict):
    """64-bit codes of words, remembered while one task runs."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        code = int.from_bytes(blake2b(word, digest_size=8).digest())
        if len(word) <= 64:
            self[word] = code
        return code


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for part in text_slices(batches):
        tokens = [shingles(text, codes).tobytes() for text in texts_of(part)]
        prints = [blake2b(own, digest_size=16).digest() for own in tokens]
        yield pa.RecordBatch.from_arrays(
            [part.column("row"), part.column("id"), pa.array(prints), pa.array(tokens)],
            ["row", "id", "print", "tokens"],
        )


def _picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Child buckets of each of a row's buckets: one for each token it picks there."""
    for part in text_slices(batches, "tokens", 1 << 19):
        paths = part.column("paths").to_pylist()
        tokens = [np.frombuffer(own, np.uint32) for own in part.column("tokens").to_pylist()]
        tokens = [own for own, mine in zip(tokens, paths) for _ in mine]
        sizes = np.array([len(own) for own in tokens])
        path = np.repeat(np.array([path for mine in paths for path in mine], np.int64).astype(np.uint64), sizes)
        code = (np.concatenate(tokens).astype(np.uint64) + path) * np.uint64(0xBF58476D1CE4E5B9)
        code = (code ^ (code >> np.uint64(31)) ^ path) * np.uint64(0x94D049BB133111EB)
        code ^= code >> np.uint64(30)
        chosen = np.flatnonzero((code >> np.uint64(11)) * 2.0**-53 * np.repeat(sizes, sizes) < PICKS)
        row = np.repeat(part.column("row").to_numpy(), [len(mine) for mine in paths])
        rows = np.repeat(row, sizes)[chosen]
        child = code[chosen] * np.uint64(0x9E3779B97F4A7C15)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(child.astype(np.int64))], ["row", "path"])


def _buckets(members: DataFrame) -> DataFrame:
    """Buckets of two rows or more; of several with the same members, one."""
    return (
        members.groupBy("path")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("row").cast("decimal(20,0)")).alias("who"))
        .where("n > 1")
        .groupBy("n", "who")
        .agg(F.min("path").alias("path"))
        .select("path", "n")
    )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each block, read from rows sorted by block."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row["block"] != held[0]["block"]:
                yield _links(held)
                held = []
            held.append(row)
    if held:
        yield _links(held)


def shared_tokens(left: list[np.ndarray], right: list[np.ndarray] | None = None) -> np.ndarray:
    """How many tokens each set of one list shares with each of the other, or of its own."""
    others = len(left) if right else 0
    sets = left + (right or [])
    tokens, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    often = count > 1
    place = np.cumsum(often) - 1
    row, column = row[often[column]], place[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(sets) - others), np.float32)
    for start in range(0, int(often.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        for strip in range(0, len(left), STRIP):
            shared[strip : strip + STRIP] += held[strip : min(strip + STRIP, len(left))] @ held[others:].T
    return shared


def _smallest(linked: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row of a matrix, the smallest value among its linked columns."""
    none = np.iinfo(np.int64).max
    strips = range(0, len(linked), STRIP)
    return np.concatenate([np.where(linked[at : at + STRIP], values, none).min(axis=1, initial=none) for at in strips])


def _weighed(linked: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Number of linked columns of each row, each counted as often as it has copies."""
    strips = range(0, len(linked), STRIP)
    return np.concatenate([linked[at : at + STRIP] @ copies for at in strips])


def _links(rows: list[dict]) -> pa.RecordBatch:
    """For each row its linked documents counted here, and the smallest row it is connected to.

    A block holds one part of a bucket, compared with itself, or two, compared
    with each other. Two rows may meet in several buckets. Their link is counted in the first
    that both are in.
    """
    across = rows[0]["across"]
    left = [row for row in rows if not across or row["part"] == rows[0]["part"]]
    right = [row for row in rows if row["part"] != rows[0]["part"]] if across else left
    sets = [[np.frombuffer(row["tokens"], np.uint32) for row in side] for side in (left, right)]
    if not right:
        return _found(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    sizes = [np.array([len(own) for own in side], float) for side in sets]
    shared, linked = shared_tokens(*sets[: 1 + across]), np.empty((len(left), len(right)), bool)
    for at in range(0, len(left), STRIP):
        own = shared[at : at + STRIP].astype(float)
        linked[at : at + STRIP] = own >= SIMILARITY * (sizes[0][at : at + STRIP, None] + sizes[1] - own) - 1e-6
    del shared
    if not across:
        np.fill_diagonal(linked, False)
    keys = [np.array([row["row"] for row in side], np.int64) for side in (left, right)]
    first = [own.copy() for own in keys]
    while True:
        one = np.minimum(first[0], _smallest(linked, first[1]))
        two = np.minimum(first[1], _smallest(linked.T, one)) if across else one
        if (one == first[0]).all() and (two == first[1]).all():
            break
        first = [one, two]
    earlier: dict[int, tuple[list[int], list[int]]] = {}
    for side, members in enumerate((left, right)):
        for i, row in enumerate(members):
            for path in row["paths"]:
                if path < row["path"]:
                    earlier.setdefault(path, ([], []))[side].append(i)
    for one, two in earlier.values():
        linked[np.ix_(one, two)] = False
    copies = [np.array([row["copies"] for row in side], np.int64) for side in (left, right)]
    links = [_weighed(linked, copies[1])] + ([_weighed(linked.T, copies[0])] if across else [])
    count = 1 + across
    return _found(np.concatenate(keys[:count]), np.concatenate(first[:count]), np.concatenate(links))


def _found(key: np.ndarray, first: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    kept = np.flatnonzero((links > 0) | (first != key))
    return pa.RecordBatch.from_arrays(
        [pa.array(key[kept]), pa.array(first[kept]), pa.array(links[kept].astype(np.int64))], ["row", "first", "links"]
    )


def connected(edges: DataFrame) -> DataFrame:
    """The smallest `row` of each connected group, for every row that has an edge (`row`, `first`)."""
    both = edges.unionByName(edges.select(F.col("first").alias("row"), F.col("row").alias("first"))).distinct().checkpoint()
    labels = both.groupBy("row").agg(F.min("first").alias("other")).select("row", F.least("row", "other").alias("label"))
    labels = labels.checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("row", "first"), "first").select("row", "label")
        jumped = labels.select(F.col("row"), F.col("label").alias("via")).join(
            labels.select(F.col("row").alias("via"), "label"), "via"
        ).select("row", "label")
        new = near.unionByName(jumped).groupBy("row").agg(F.min("label").alias("new"))
        joined = labels.join(new, "row").select("row", F.least("label", "new").alias("label"), "label").toDF("row", "label", "old")
        joined = joined.checkpoint()
        labels = joined.select("row", "label")
        if joined.where("label < old").isEmpty():
            return labels


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `class_id`, `links` and `kept` for every row.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more. `links` counts the documents a row is linked
    to, copies included. Linked documents form a class, named by its smallest
    id, and one row of each class is kept. Words are compared in lower case
    without punctuation. A text of fewer than five words is one shingle; a text
    without words, or null, is linked to nothing. Null ids are allowed; rows with the same id count
    as separate rows. An empty table gives no rows.

    A bucket that further splits do not make small, as a large group of near
    copies, is compared in blocks that are separate tasks.
    """
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sets = rows.mapInArrow(_shingled, f"row long, id {kind}, print binary, tokens binary").checkpoint()
    worded = sets.where(F.length("tokens") > 0)
    groups = worded.groupBy("print").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies")).checkpoint()
    tokens = worded.select("row", "tokens")
    runs = F.array(*(F.lit(run * 7919 + 1).cast("long") for run in range(RUNS)))
    members = tokens.withColumn("paths", runs).mapInArrow(_picked, "row long, path long")
    members = members.join(groups.select("row"), "row", "left_semi").distinct().checkpoint()
    ready = []
    for level in range(1, LEVELS + 1):
        buckets = _buckets(members).checkpoint()
        small = buckets if level == LEVELS else buckets.where(F.col("n") <= BUCKET)
        ready.append(members.join(small, "path"))
        large = buckets.where(F.col("n") > BUCKET)
        if level == LEVELS or large.isEmpty():
            break
        again = members.join(large.select("path"), "path").groupBy("row").agg(F.collect_list("path").alias("paths"))
        # Written out, so that its size is known and a few rows are not met by shuffling all tokens.
        again = tokens.join(write_run_table(df.sparkSession, again, "large-buckets"), "row")
        members = again.mapInArrow(_picked, "row long, path long").distinct().checkpoint()
    met = ready[0]
    for more in ready[1:]:
        met = met.unionByName(more)
    found = _joined(met, groups, tokens).checkpoint()
    labels = connected(found.where("row != first").select("row", "first"))
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    named = (
        groups.join(labels, "row", "left")
        .join(links, "row", "left")
        .select("print", F.coalesce("label", "row").alias("label"), "copies", F.coalesce("links", F.lit(0)).alias("links"))
        .checkpoint()
    )
    classed = sets.select("row", "id", "print").join(named, "print", "left").withColumn("label", F.coalesce("label", "row"))
    classed = classed.select("row", "id", "label", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links")).checkpoint()
    heads = classed.groupBy("label").agg(F.min(F.struct("id", "row")).alias("head")).checkpoint()
    return classed.join(heads, "label").select(
        "id", F.col("head.id").alias("class_id"), "links", (F.col("row") == F.col("head.row")).alias("kept")
    )


def _joined(met: DataFrame, groups: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compare the members of every bucket, large ones as pairs of blocks."""
    paths = met.groupBy("row").agg(F.collect_list("path").alias("paths"))
    blocks = F.ceil(F.col("n") / BUCKET)
    part = F.pmod(F.xxhash64("row"), blocks)
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(other, part).alias("a"), F.greatest(other, part).alias("b")))
    placed = met.select("row", "path", part.alias("part"), F.explode(pairs).alias("pair"))
    full = (
        placed.join(paths, "row")
        .join(groups.select("row", "copies"), "row")
        .join(tokens, "row")
        .withColumn("block", F.xxhash64("path", "pair.a", "pair.b"))
        .withColumn("across", F.col("pair.a") != F.col("pair.b"))
        .select("block", "path", "part", "across", "row", "copies", "paths", "tokens")
    )
    return full.repartition("block").sortWithinPartitions("block").mapInArrow(_compared, "row long, first long, links long")
