"""Sampled SentencePiece segmentation and its exact inverse.

A text can be cut into vocabulary pieces in many ways. Forward filtering sums
the weight of all cuts up to each position; backward sampling then draws one
cut with its proper probability. The draws are seeded by the row's key, so a
row's pieces are the same in any run and partitioning.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from busspark.llm.batches import text_slices, texts_of

SPACE = "▁"
#: Pieces hold spaces at their start only and no line breaks, so a text's cuts
#: are those of its chunks.
CHUNK = re.compile(r"\n| *[^ \n]+| +")
#: Edges a task remembers for the chunks it has met; beyond it, it starts afresh.
MEMORY = 4_000_000
#: New chunks whose lattices are built at once.
TOGETHER = 10_000
#: Lattices are built over code points; from here on a unit is a byte of a spelled character.
BYTE_UNITS = 0x110000
HASH = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class PieceTable:
    """A vocabulary: each piece's bytes, and the weight of those that text can hold."""

    content: pa.BinaryArray
    weights: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]


@lru_cache(maxsize=2)
def piece_table(model: bytes, smoothing: float = 1.0) -> PieceTable:
    """Read a SentencePiece model with byte fallback.

    A unigram model's scores are log-probabilities. A BPE model's scores are
    merge ranks below zero; a piece then weighs one over its rank. `smoothing`
    is the power the weights are raised to: 0 makes all cuts equally likely.
    """
    processor = SentencePieceProcessor(model_proto=model)
    size = processor.vocab_size()
    scores = [processor.get_score(i) for i in range(size)]
    ranked = min(s for i, s in enumerate(scores) if not processor.is_control(i)) < -1000
    content, weights, byte_ids = [], {}, [0] * 256
    for i, score in enumerate(scores):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            value = int(piece[3:5], 16)
            byte_ids[value] = i
            content.append(bytes([value]))
        elif processor.is_control(i) or processor.is_unknown(i):
            content.append(b"")
        else:
            text = piece.replace(SPACE, " ")
            content.append(text.encode())
            weight = 1 / (1 - score) if ranked else np.exp(score)
            weights[text] = (i, float(weight**smoothing))
    return PieceTable(pa.array(content, pa.binary()), weights, tuple(byte_ids))


class PieceSampler:
    """Draws cuts of texts; remembers the filtered lattice of each chunk it has met.

    A lattice's nodes are positions. The edges that reach a node are stored
    together with their cumulated probabilities. Drawing one edge per step walks
    the chunks of many texts backwards at once.
    """

    def __init__(self, table: PieceTable):
        self.table = table
        self.known = np.zeros(BYTE_UNITS, bool)
        spelled = [((BYTE_UNITS + value,), piece, 1.0) for value, piece in enumerate(table.byte_ids)]
        units = [(tuple(map(ord, text)), *own) for text, own in table.weights.items()]
        self.known[[own[0] for own, _, _ in units if len(own) == 1]] = True
        self.filter = np.zeros(1 << 20, np.uint8)
        by_length: dict[int, list[tuple[int, int, float]]] = {}
        for own, piece, weight in units + spelled:
            code = 0
            for unit in own:
                code = (code * HASH + unit + 1) & (2**64 - 1)
                self.filter[code >> 44] |= 1
            self.filter[code >> 44] |= 2
            by_length.setdefault(len(own), []).append((code, piece, weight))
        self.lengths = []
        for length in range(1, max(by_length) + 1):
            codes, pieces, weights = zip(*sorted(by_length.get(length, [(0, 0, 1.0)])))
            self.lengths.append((np.array(codes, np.uint64), np.array(pieces, np.int32), np.log(weights)))
        self.forget()

    def forget(self) -> None:
        """Drop all chunks met so far."""
        self.places: dict[str, int] = {}
        self.ends, self.sizes = array("i"), array("i")
        self.first = array("i")
        self.passed, self.pieces, self.back = array("f"), array("i"), array("i")

    def _units(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters of all chunks, those outside the vocabulary as bytes, and the chunks' bounds."""
        codes = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).astype(np.int64)
        spelled = ~self.known[codes]
        width = 1 + spelled * ((codes > 0x7F) * 1 + (codes > 0x7FF) + (codes > 0xFFFF))
        units = np.repeat(codes, width)
        as_bytes = "".join(map(chr, codes[spelled].tolist())).encode()
        units[np.repeat(spelled, width)] = BYTE_UNITS + np.frombuffer(as_bytes, np.uint8).astype(np.int64)
        reached = np.concatenate([[0], np.cumsum(width)])
        return units, reached[np.concatenate([[0], np.cumsum([len(chunk) for chunk in chunks])])]

    def _edges(self, units: np.ndarray, room: np.ndarray) -> list[np.ndarray]:
        """Every piece found in the units: its start, length, id and log-weight."""
        at, code, found = np.arange(len(units)), np.zeros(len(units), np.uint64), []
        for length, (codes, pieces, weights) in enumerate(self.lengths, 1):
            fits = room[at] >= length
            at, code = at[fits], code[fits]
            code = code * np.uint64(HASH) + (units[at + length - 1] + 1).astype(np.uint64)
            kind = self.filter[code >> np.uint64(44)]
            maybe = np.flatnonzero(kind & 2)
            place = np.minimum(np.searchsorted(codes, code[maybe]), len(codes) - 1)
            same = codes[place] == code[maybe]
            start, place = at[maybe[same]], place[same]
            found.append((start, np.full(len(start), length), pieces[place], weights[place]))
            at, code = at[kind > 0], code[kind > 0]
        return [np.concatenate(column) for column in zip(*found)]

    def _filter(self, chunks: list[str]) -> None:
        """Add the chunks' lattices, all advancing one position at a time."""
        units, bounds = self._units(chunks)
        sizes = np.diff(bounds)
        chunk_of = np.repeat(np.arange(len(chunks)), sizes)
        start, length, piece, weight = self._edges(units, bounds[1:][chunk_of] - np.arange(len(units)))
        source = start + chunk_of[start]
        node = source + length
        depth = start + length - bounds[chunk_of[start]]
        order = np.lexsort((node, depth))
        source, node, weight = source[order], node[order], weight[order]
        steps = np.searchsorted(depth[order], np.arange(1, sizes.max() + 2))
        total = np.zeros(len(units) + len(chunks))
        passed = np.empty(len(node), np.float32)
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
            own = node[a:b]
            new = np.flatnonzero(np.diff(own, prepend=-1))
            counts = np.diff(new, append=b - a)
            ways = total[source[a:b]] + weight[a:b]
            most = np.maximum.reduceat(ways, new)
            share = np.exp(ways - np.repeat(most, counts))
            summed = np.cumsum(share)
            before = np.concatenate([[0.0], summed[new[1:] - 1]])
            whole = summed[new + counts - 1] - before
            total[own[new]] = most + np.log(whole)
            part = (summed - np.repeat(before, counts)) / np.repeat(whole, counts)
            part[new + counts - 1] = 2.0
            passed[a:b] = part
        final = np.argsort(node, kind="stable")
        nodes, edges = len(self.first), len(self.passed)
        self.first.frombytes((edges + np.searchsorted(node[final], np.arange(len(total)))).astype(np.int32).tobytes())
        self.passed.frombytes(passed[final].tobytes())
        self.pieces.frombytes(piece[order][final].astype(np.int32).tobytes())
        self.back.frombytes(length[order][final].astype(np.int32).tobytes())
        self.places.update(zip(chunks, range(len(self.ends), len(self.ends) + len(chunks))))
        self.ends.frombytes((nodes + bounds[1:] + np.arange(len(chunks))).astype(np.int32).tobytes())
        self.sizes.frombytes(sizes.astype(np.int32).tobytes())

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after another, and where each text's begin and end."""
        if len(self.passed) > MEMORY:
            self.forget()
        chunks = [CHUNK.findall(" " + text) if text else [] for text in texts]
        flat = [chunk for found in chunks for chunk in found]
        new = list(set(flat) - self.places.keys())
        for start in range(0, len(new), TOGETHER):
            self._filter(new[start : start + TOGETHER])
        per_text = np.array([len(found) for found in chunks], np.int64)
        walked = np.fromiter(map(self.places.__getitem__, flat), np.int64, len(flat))
        ends, sizes, first, pieces, back = (
            np.frombuffer(own, np.int32) if own else np.zeros(0, np.int32)
            for own in (self.ends, self.sizes, self.first, self.pieces, self.back)
        )
        passed = np.frombuffer(self.passed, np.float32) if self.passed else np.zeros(0, np.float32)
        at, left = ends[walked], sizes[walked].astype(np.int64)
        text_of = np.repeat(np.arange(len(texts)), per_text)
        before = np.concatenate([[0], np.cumsum(left)])
        first_chunk = np.cumsum(per_text) - per_text
        place = before[1:] - before[first_chunk[text_of]] if len(left) else left
        seed = seeds.astype(np.uint64)[text_of]
        active = np.arange(len(at))
        drawn, counts = [], np.zeros(len(at), np.int64)
        while len(active):
            edge, draw = first[at[active]], _uniform(seed[active], place[active])
            missed = np.flatnonzero(passed[edge] <= draw)
            while len(missed):
                edge[missed] += 1
                missed = missed[passed[edge[missed]] <= draw[missed]]
            step = back[edge]
            drawn.append((active, pieces[edge]))
            counts[active] += 1
            at[active] -= step
            place[active] -= step
            left[active] -= step
            active = active[left[active] > 0]
        last = np.cumsum(counts)
        ids = np.empty(int(counts.sum()), np.int32)
        for step, (chunk, piece) in enumerate(drawn, 1):
            ids[last[chunk] - step] = piece
        bounds = np.concatenate([[0], last])[np.concatenate([first_chunk, [len(at)]])]
        return ids, bounds


def _uniform(seed: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Reproducible numbers in [0, 1) for places of seeded rows."""
    mixed = seed ^ (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)


@lru_cache(maxsize=1)
def piece_sampler(model: bytes, smoothing: float) -> PieceSampler:
    """One sampler for all tasks of a Python worker, so that the vocabulary is read once."""
    return PieceSampler(piece_table(model, smoothing))


def decode_pieces(table: PieceTable, pieces: pa.ListArray) -> pa.StringArray:
    """The texts that lists of pieces were drawn from."""
    bounds = pc.subtract(pieces.offsets, pieces.offsets[0])
    contents = pa.ListArray.from_arrays(bounds, table.content.take(pieces.flatten()))
    return pc.utf8_slice_codeunits(pc.binary_join(contents, b"").cast(pa.string()), 1)


def read_model(df: DataFrame, model_path: str):
    """The model file's bytes, read where the job is started and sent to the tasks."""
    with open(model_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def sample_pieces(
    df: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
    smoothing: float = 1.0,
) -> DataFrame:
    """`id` and the sampled `pieces` (ids) of every row's whole text.

    Rows with equal id and text get equal pieces. Null text counts as empty
    and has no pieces. Characters outside the vocabulary, the model's own
    space mark among them, are spelled in bytes. Other columns are ignored.
    """
    model = read_model(df, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model.value, smoothing)
        for part in text_slices(batches, most=1 << 20):
            seeds = part.column("seed").to_numpy(zero_copy_only=False)
            ids, bounds = sampler.sample(texts_of(part), seeds)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "pieces"])
        # The worker lives on and serves other jobs, which need its memory.
        sampler.forget()

    rows = df.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("seed"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, pieces array<int>")


def decode_rows(encoded: DataFrame, model_path: str) -> DataFrame:
    """Rows of `sample_pieces` with `text` restored; no pieces give an empty text."""
    model = read_model(encoded, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                pieces = part.column("pieces")
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pieces, decode_pieces(table, pieces)], ["id", "pieces", "text"]
                )

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "pieces").mapInArrow(decode, f"id {kind}, pieces array<int>, text string")
