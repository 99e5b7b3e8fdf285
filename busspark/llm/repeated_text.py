"""Removal of long byte strings that occur earlier in the corpus.

Suffixes are sorted across the cluster: each task sorts and front-codes its own
run, runs are exchanged by content, and a loser tree merges them. The tree
knows how much of its prefix a suffix shares with the last one that left, and
compares only what follows. Neighbours that share all of `LENGTH` bytes are repeats.

Sorting every suffix of a corpus would move a hundred times its size. Each
window of LENGTH bytes is therefore tied to the smallest hash among the short
strings in it, which equal windows share. Neighbouring windows tied to one
place form a block, and blocks are sorted first. Windows are sorted singly only
where different blocks share their anchor, as they do at the ends of a repeat:
within one task for each anchor, across the cluster for very common anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from busspark.llm.batches import SLICE_BYTES, text_slices
from busspark.session import write_run_table

LENGTH, GRAM = 100, 32
SPAN = LENGTH - GRAM + 1
BLOCK = "id long, row long, code long, lo int, hi int"
#: An anchor that more different blocks share has its windows spread over the cluster.
COMMON = 10_000
#: Blocks whose windows a task sorts at once, whole anchors at a time.
TOGETHER = 2_000


def anchored_blocks(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code, first and last window start of each block of windows tied to one place."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    for width in (1, 2, 4, 8, 16):
        code = code[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + code[width:]
        code ^= code >> np.uint64(29)
    least = (code >> np.uint64(32) << np.uint64(32)) | np.arange(len(code), dtype=np.uint64)
    for width in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-width], least[width:])
    least = np.minimum(least[: len(data) - LENGTH + 1], least[SPAN - 64 :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lo = np.flatnonzero(np.diff(place, prepend=-1))
    return code[place[lo]].astype(np.int64), lo, np.append(lo[1:], len(place)) - 1


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        found = [anchored_blocks(text or b"") for text in part.column("text").to_pylist()]
        sizes = [len(code) for code, _, _ in found]
        code, lo, hi = (np.concatenate(column) for column in zip(*found))
        keys = [np.repeat(part.column(name).to_numpy(), sizes) for name in ("id", "row")]
        columns = [*map(pa.array, (*keys, code)), pa.array(lo, pa.int32()), pa.array(hi, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "row", "code", "lo", "hi"])


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share `known` bytes."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (shared prefix with the one before, string, origin).

    Yields the same for the merged order. Each entry in the loser tree keeps
    the prefix it shares with the last string that left through its place: of two entries,
    the one that shares more is smaller, and only equal ones are compared, from there on.
    """
    size = len(runs)
    losers: list[tuple | None] = [None] * size

    def play(a: tuple | None, b: tuple | None) -> tuple[tuple | None, tuple | None]:
        if a is None or b is None:
            return (a, b) if b is None else (b, a)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        shared = common_prefix(a[1], b[1], a[0])
        if (a[1][shared:], a[2]) <= (b[1][shared:], b[2]):
            return a, (shared, *b[1:])
        return b, (shared, *a[1:])

    def pull(run: int) -> tuple | None:
        found = next(runs[run], None)
        return found and (*found, run)

    def first(node: int) -> tuple | None:
        if node >= size:
            return pull(node - size)
        winner, losers[node] = play(first(2 * node), first(2 * node + 1))
        return winner

    winner = first(1) if size > 1 else pull(0)
    while winner is not None:
        yield winner[:3]
        node = winner[3] + size
        winner = pull(winner[3])
        while node > 1:
            node //= 2
            if node:
                winner, losers[node] = play(winner, losers[node])


def front_coded(strings: list[tuple[bytes, tuple]]) -> tuple[bytes, bytes, bytes]:
    """A sorted run as shared prefix lengths and sizes, the remaining bytes, and origins."""
    sizes, rest, before = [], [], b""
    for text, _ in strings:
        shared = common_prefix(before, text, 0)
        sizes.append((shared, len(text)))
        rest.append(text[shared:])
        before = text
    origins = np.array([origin for _, origin in strings], np.int64)
    return tuple(compress(part) for part in (np.array(sizes, np.int32).tobytes(), b"".join(rest), origins.tobytes()))


def decoded(sizes: bytes, rest: bytes, origins: bytes) -> Iterator[tuple]:
    at, before = 0, b""
    sizes, rest, origins = map(decompress, (sizes, rest, origins))
    own = map(tuple, np.frombuffer(origins, np.int64).reshape(-1, 5).tolist())
    for (shared, size), origin in zip(np.frombuffer(sizes, np.int32).reshape(-1, 2).tolist(), own):
        before = before[:shared] + rest[at : at + size - shared]
        at += size - shared
        yield shared, before, origin


def firsts(strings: Iterator[tuple]) -> Iterator[tuple[bool, bytes, tuple]]:
    """Whether each string of a merged order is the first of its kind, by origin."""
    size = -1
    for shared, text, origin in strings:
        yield not shared == len(text) == size, text, origin
        size = len(text)


def _blocks(row: dict) -> Iterator[tuple[bytes, tuple]]:
    """The listed blocks of a document."""
    for block in row["blocks"]:
        lo, hi = block["lo"], block["hi"]
        yield row["text"][lo : hi + LENGTH], (row["id"], row["row"], lo, hi, block["code"])


def _windows(row: dict) -> Iterator[tuple[bytes, tuple]]:
    """The windows of a block."""
    for start in range(row["hi"] - row["lo"] + 1):
        at = row["lo"] + start
        yield row["text"][start : start + LENGTH], (row["id"], row["row"], at, at, row["code"])


def _sorted_runs(parts: int, strings, most: int):
    """Sort the strings of each slice of rows; repeats within it are settled at once."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, most=most):
            buckets: dict[int, list] = {}
            for row in part.to_pylist():
                for text, origin in strings(row):
                    buckets.setdefault(crc32(text) % parts, []).append((text, origin))
            rows = []
            for bucket, found in buckets.items():
                found.sort()
                kept, before = [], None
                settled = []
                for text, origin in found:
                    (settled if text == before else kept).append((text, origin))
                    before = text
                again = np.array([origin for _, origin in settled], np.int64).tobytes()
                rows.append((bucket, *front_coded(kept), again))
            columns = [pa.array(column) for column in zip(*rows)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "sizes", "rest", "origins", "settled"])

    return runs


def _merge_runs(table: pa.Table) -> pa.Table:
    runs = [decoded(*run) for run in zip(*(table.column(name).to_pylist() for name in ("sizes", "rest", "origins")))]
    rows = [(*origin, first, text if first else None) for first, text, origin in firsts(merged(runs))]
    for again in table.column("settled").to_pylist():
        rows += [(*origin, False, None) for origin in np.frombuffer(again, np.int64).reshape(-1, 5).tolist()]
    names = ["id", "row", "lo", "hi", "code", "first", "text"]
    kinds = [pa.int64()] * 2 + [pa.int32()] * 2 + [pa.int64(), pa.bool_(), pa.binary()]
    return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def _merged_order(rows: DataFrame, strings, most: int) -> DataFrame:
    """Each string of the rows with its place, whether it is the first of its kind, and if so its text."""
    parts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = rows.mapInArrow(
        _sorted_runs(parts, strings, most), "bucket long, sizes binary, rest binary, origins binary, settled binary"
    )
    schema = "id long, row long, lo int, hi int, code long, first boolean, text binary"
    return runs.groupBy("bucket").applyInArrow(_merge_runs, schema)


def _repeated(blocks: DataFrame) -> DataFrame:
    """Blocks whose anchor occurs more than once, with the number `n` of times.

    The counts are a table of their own, so that the join can split a common anchor.
    """
    codes = blocks.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return blocks.join(write_run_table(blocks.sparkSession, codes, "repeated-anchors"), "code")


def _settled_blocks(texts: DataFrame) -> DataFrame:
    """Every block whose anchor occurs again, and whether it is the first of its kind."""
    shared = _repeated(texts.select("id", "row", "text").mapInArrow(_anchors, BLOCK).drop("id"))
    listed = shared.groupBy("row").agg(F.collect_list(F.struct("lo", "hi", "code")).alias("blocks"))
    found = _merged_order(texts.select("id", "row", "text").join(listed, "row"), _blocks, SLICE_BYTES)
    return write_run_table(texts.sparkSession, found, "repeated-blocks")


def window_codes(data: bytes) -> np.ndarray:
    """A 64-bit code of the LENGTH bytes from each place on."""
    code = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    total, done, size = np.zeros(len(data) - LENGTH + 1, np.uint64), 0, len(data) - LENGTH + 1
    for bit in range(LENGTH.bit_length()):
        width = 1 << bit
        if LENGTH & width:
            total = total * np.uint64(0xBF58476D1CE4E5B9) + code[done : done + size]
            total ^= total >> np.uint64(31)
            done += width
        code = code[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + code[width:]
        code ^= code >> np.uint64(29)
    return total


def repeated_windows(blocks: pa.Table) -> np.ndarray:
    """`id`, `row`, first and last start of each run of windows that an earlier block holds too.

    Windows whose code occurs once are left out; the others are sorted.
    """
    texts = blocks.column("text").to_pylist()
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    owner = np.repeat(np.arange(len(texts)), sizes - LENGTH + 1)
    place = np.arange(len(owner)) + owner * (LENGTH - 1)
    ids, rows, lo = (blocks.column(name).to_numpy() for name in ("id", "row", "lo"))
    at = lo[owner] + place - (np.cumsum(sizes) - sizes)[owner]
    _, kind, count = np.unique(window_codes(data)[place], return_inverse=True, return_counts=True)
    maybe = np.flatnonzero(count[kind] > 1)
    columns = (column[maybe].tolist() for column in (place, ids[owner], rows[owner], at))
    strings = sorted((data[start : start + LENGTH], *origin) for start, *origin in zip(*columns))
    again = [own[1:] for before, own in pairwise(strings) if before[0] == own[0]]
    found = np.array(sorted(again), np.int64).reshape(-1, 3)
    begins = np.ones(len(found), bool)
    begins[1:] = (np.diff(found[:, 1]) != 0) | (np.diff(found[:, 2]) != 1)
    return np.column_stack([found[begins], found[np.roll(begins, -1), 2]])


def _settle_windows(table: pa.Table) -> pa.Table:
    table = table.sort_by("code")
    begins = np.flatnonzero(np.diff(table.column("code").to_numpy(), prepend=0, append=0) != 0)
    begins = np.union1d(begins[begins < len(table)], [0])
    cuts = [*begins[np.diff(begins // TOGETHER, prepend=-1) > 0].tolist(), len(table)]
    found = np.concatenate([repeated_windows(table.slice(a, b - a)) for a, b in pairwise(cuts)])
    return pa.table({"row": found[:, 1], "lo": found[:, 2].astype(np.int32), "hi": found[:, 3].astype(np.int32)})


def _repeats(texts: DataFrame) -> DataFrame:
    """`row`, `lo` and `hi` of runs of windows that occur earlier."""
    blocks = _settled_blocks(texts)
    differ = _repeated(blocks.where("first").drop("first"))
    parts = F.pmod("code", F.lit(4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    few = differ.where(F.col("n") <= COMMON).groupBy(parts).applyInArrow(_settle_windows, "row long, lo int, hi int")
    many = _merged_order(differ.where(F.col("n") > COMMON), _windows, SLICE_BYTES // 16)
    found = [own.where("not first").select("row", "lo", "hi") for own in (blocks, many)]
    return found[0].unionByName(found[1]).unionByName(few)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        rows = []
        for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
            kept, end, removed = [], 0, []
            for lo, hi in sorted((span["lo"], span["hi"]) for span in spans or ()):
                if removed and lo <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], hi + LENGTH)
                else:
                    removed.append([lo, hi + LENGTH])
            for lo, hi in removed:
                kept.append(text[end:lo])
                end = hi
            left = b"".join([*kept, text[end:]])
            rows.append((len(text), len(text) - len(left), len(removed), sha256(left).hexdigest(), left))
        columns = [pa.array(column) for column in zip(*rows)]
        yield pa.RecordBatch.from_arrays(
            [part.column("own"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        )


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier.

    Earlier means in a row with a smaller id, or before it in the same row.
    Rows with the same id are ordered as the table is read; null ids come first. Strings
    are judged on the input. Returns for every row `id`, `n_bytes`,
    `n_removed`, `n_spans`, `kept_sha256` and the bytes `kept`, which may cut a character. Null text
    counts as empty; texts under 100 bytes stay whole. Ids must be whole
    numbers; other columns are ignored.
    """
    texts = df.select(
        F.col(id_col).alias("own"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    spans = _repeats(texts).groupBy("row").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))
    kind = df.schema[id_col].dataType.simpleString()
    return texts.join(spans, "row", "left").select("own", "text", "spans").mapInArrow(
        _cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
