"""Whitening of embedding vectors: decorrelated components of unit variance.

The principal directions come from the centred rows themselves, not from their
covariance, which would square the rounding errors. Tasks reduce their rows to
triangular factors (QR), which are merged into one. That small matrix is made
bidiagonal by reflections, the dqds iteration finds its singular values to full
relative accuracy, and twisted factorisations give the directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors are turned into whole numbers of this fraction of a unit, so that sums are exact.
SCALE = 256
COMPONENTS = 4
#: Tasks that merge the factors of all others, before one merges theirs.
MERGERS = 64
EPS = np.finfo(float).eps


def bidiagonal(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right rotation of a square matrix, by Householder reflections."""
    work, size = square.copy(), len(square)
    right = np.eye(size)

    def mirror(column: np.ndarray) -> np.ndarray:
        normal = column.copy()
        normal[0] += np.copysign(np.linalg.norm(column), column[0])
        length = np.linalg.norm(normal)
        return normal / length if length else normal

    for k in range(size):
        normal = mirror(work[k:, k])
        work[k:] -= 2 * np.outer(normal, normal @ work[k:])
        if k < size - 2:
            normal = mirror(work[k, k + 1 :])
            work[:, k + 1 :] -= 2 * np.outer(work[:, k + 1 :] @ normal, normal)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ normal, normal)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an unreduced upper bidiagonal matrix, by dqds, in falling order."""
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    found, moved, shift = [], 0.0, 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (moved + q[-1]):
            found.append(moved + q.pop())
            e, shift = e[:-1], 0.0
            continue
        new_q, new_e, d = [], [], q[0] - shift
        least = d
        for own, beside in zip(q[1:], e):
            if d < 0:
                break
            new_q.append(d + beside)
            ratio = own / new_q[-1]
            new_e.append(beside * ratio)
            d = d * ratio - shift
            least = min(least, d)
        if d < 0 or least < 0:  # the shift passed the smallest value
            shift = shift / 4 if shift > EPS * moved else 0.0
            continue
        q, e, moved = [*new_q, d], new_e, moved + shift
        shift = max(0.0, least * (1 - 2 * (e[-1] / (e[-1] + q[-1] + least or 1)) ** 0.5))
    return np.sort(np.array(found))[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Unit right singular vector of an unreduced bidiagonal matrix, for one squared singular value."""
    size, tiny = len(diagonal), np.finfo(float).tiny
    pivot, ratio = diagonal**2, above / diagonal[:-1]
    down, up = np.empty(size), np.empty(size)
    lower, upper = np.empty(size - 1), np.empty(size - 1)
    down[0], up[-1] = -value, pivot[-1] - value
    for k in range(size - 1):
        lower[k] = pivot[k] * ratio[k] / (down[k] + pivot[k] or tiny)
        down[k + 1] = lower[k] * ratio[k] * down[k] - value
    for k in range(size - 2, -1, -1):
        part = pivot[k] / (pivot[k] * ratio[k] ** 2 + up[k + 1] or tiny)
        upper[k] = ratio[k] * part
        up[k] = up[k + 1] * part - value
    twist = int(np.argmin(np.abs(down + up + value)))
    vector = np.zeros(size)
    vector[twist] = 1
    for k in range(twist - 1, -1, -1):
        vector[k] = -lower[k] * vector[k + 1]
    for k in range(twist, size - 1):
        vector[k + 1] = -upper[k] * vector[k]
    return vector / np.linalg.norm(vector)


def principal_directions(factor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix, and their right vectors as columns."""
    diagonal, above, right = bidiagonal(factor)
    size = float(np.abs(np.concatenate([diagonal, above])).max(initial=0))
    if not size:
        return np.zeros(min(most, len(factor))), np.eye(len(factor))[:, :most]
    # A zero on the diagonal becomes a value far below rounding, which the iteration can divide by.
    diagonal = np.where(np.abs(diagonal) < 1e-40 * size, 1e-40 * size, diagonal)
    cuts = [0, *(np.flatnonzero(np.abs(above) <= EPS * size * 1e-3) + 1).tolist(), len(diagonal)]
    found = []
    for start, end in zip(cuts, cuts[1:]):
        own, beside = diagonal[start:end], above[start : end - 1]
        found += [(value, start, end) for value in squared_singular_values(own, beside)]
    found.sort(key=lambda x: -x[0])
    vectors: list[np.ndarray] = []
    for value, start, end in found[:most]:
        vector = np.zeros(len(diagonal))
        vector[start:end] = twisted_vector(diagonal[start:end], above[start : end - 1], value)
        for other in vectors:  # values almost equal within a part leave a trace of each other
            vector -= (other @ vector) * other
        vectors.append(vector / np.linalg.norm(vector))
    return np.array([value for value, _, _ in found[:most]]), right @ np.array(vectors).T


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and their exact sum in each dimension, as Python integers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = _matrix(batch).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), batch.num_rows))],
                    ["place", "total", "n"],
                )

    parts = vectors.mapInArrow(add, "place long, total long, n long").groupBy("place")
    found = parts.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).orderBy("place").collect()
    return (found[0].n if found else 0), np.array([int(row.total) for row in found], object)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times the vectors less the sums, exactly: longs where these hold them, else Python integers."""
    whole = x if np.abs(x).max(initial=0) * float(n) < 2**62 else x.astype(object)
    return whole * n - sums.astype(whole.dtype)


def _factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors."""
    size = len(sums)

    def merged(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, size))
        for block in blocks:
            held = np.linalg.qr(np.vstack([held, block]), mode="r")
        if len(held):
            yield pa.RecordBatch.from_arrays([pa.array([held.tobytes()], pa.binary())], ["factor"])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merged(_centred(_matrix(batch), n, sums).astype(float) / n for batch in batches if batch.num_rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merged(np.frombuffer(own).reshape(-1, size) for batch in batches for own in batch.column("factor").to_pylist())

    factors = vectors.mapInArrow(reduce, "factor binary").repartition(MERGERS).mapInArrow(merge, "factor binary")
    found = factors.repartition(1).mapInArrow(merge, "factor binary").first()
    top = np.frombuffer(found.factor).reshape(-1, size)
    return np.vstack([top, np.zeros((size - len(top), size))])


def _identity_error(vectors: DataFrame, n: int, sums: np.ndarray, turn: np.ndarray) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured on all of them."""
    kept = np.flatnonzero(np.isfinite(turn).all(axis=0))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _centred(_matrix(batch), n, sums).astype(float) / n @ turn[:, kept]
            flat = (own.T @ own).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "total"])

    summed = vectors.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    covariance = np.array([row.total for row in summed.orderBy("place").collect()]).reshape(len(kept), len(kept)) / n
    return float(np.abs(covariance - np.eye(len(kept))).max(initial=0))


def whiten(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = COMPONENTS,
    scale: int = SCALE,
) -> DataFrame:
    """Whitened components of every vector, one row for each row of `df` and component.

    Entries become whole numbers, floor(scale * entry). The directions are fitted on
    the distinct vectors, each once, so copies do not weigh. Columns: `id`,
    `component` (from 1, by falling variance), `n` (distinct vectors),
    `deviation` (squared distance from the mean, times n squared, exact; null beyond a long), `whitened`, `explained` (share of the
    variance) and `identity_error` (largest deviation of the whitened vectors'
    covariance from the identity).

    Rows whose vector is null, empty or holds a null or non-finite entry are left out, as are
    vectors of another length than most (of the longest, if equally many). A component without variance
    has a null `whitened`. Repeated and null ids are kept; other columns are ignored. No valid row
    gives no rows.
    """
    entry = F.col("vector")
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        entry.isNotNull()
        & F.forall(entry, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
        & (F.size(entry) > 0)
    )
    x = F.transform(entry, lambda c: F.floor(c * F.lit(float(scale))).cast("long"))
    rows = rows.select("id", x.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    most = lengths.first()
    kind = rows.schema["id"].dataType.simpleString()
    shape = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if most is None:
        return df.sparkSession.createDataFrame([], shape)
    rows = rows.where(F.size("x") == most.length)
    vectors = rows.select("x").distinct().checkpoint()
    n, sums = _summed(vectors)
    factor = _factor(vectors, n, sums)
    squares, directions = principal_directions(factor, components)
    total = float((factor**2).sum())
    explained = squares / total if total else np.zeros(len(squares))
    spread = np.where(squares > (EPS * len(sums)) ** 2 * total, squares, np.nan) / n
    turn = directions / np.sqrt(spread)
    error = _identity_error(vectors, n, sums, turn)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(squares)
        for batch in batches:
            if not batch.num_rows:
                continue
            offset = _centred(_matrix(batch), n, sums)
            own = (offset.astype(float) / n @ turn).ravel()
            if (offset.astype(float) ** 2).sum(axis=1).max() >= 2**62:
                exact = [int(value) for value in (offset.astype(object) ** 2).sum(axis=1)]
                deviation = pa.array([value if value < 2**63 else None for value in exact], pa.int64())
            else:
                deviation = pa.array((offset.astype(np.int64) ** 2).sum(axis=1))
            each = pa.array(np.repeat(np.arange(batch.num_rows), count))
            tiled = lambda values, kind: pa.array(np.tile(values, batch.num_rows), kind)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(each),
                    tiled(np.arange(1, count + 1), pa.int32()),
                    pa.array(np.full(len(own), n), pa.int64()),
                    deviation.take(each),
                    pa.array(own, mask=np.isnan(own)),
                    tiled(explained, pa.float64()),
                    pa.array(np.full(len(own), error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, shape)
