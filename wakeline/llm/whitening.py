"""Whitening of embeddings along their principal components.

The covariance is summed up where the vectors are; only its d x d numbers reach the Spark driver. Its eigenvectors
are found quickly in single precision and then corrected by matrix products in double precision (Ogita and Aishima's
refinement). Eigenvectors whose eigenvalues are too close to be corrected one by one are first set straight
by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import discard, materialize

ROUNDS = 30
LARGEST_LONG = float(2**63)


def _set_clusters_straight(a: np.ndarray, x: np.ndarray, values: np.ndarray, close: float) -> np.ndarray:
    """Solves the problem within the span of each run of eigenvectors whose eigenvalues differ by ``close`` or less."""
    order = np.argsort(values)
    x = x[:, order]
    for run in np.split(np.arange(len(order)), np.flatnonzero(np.diff(values[order]) > close) + 1):
        if len(run) > 1:
            basis, _ = np.linalg.qr(x[:, run])
            middle = values[order][run].mean()
            _, turn = np.linalg.eigh(basis.T @ (a @ basis - middle * basis))
            x[:, run] = basis @ turn
    return x


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns, to double precision."""
    size = len(a)
    scale = float(np.abs(a).max(initial=0)) or 1.0
    a = (a + a.T) / (2 * scale)
    _, x = np.linalg.eigh(a.astype(np.float32))
    x, norm = x.astype(np.float64), np.linalg.norm(a, 2) if size else 0.0
    last = np.inf
    for _ in range(ROUNDS):
        lacks = np.eye(size) - x.T @ x
        turned = x.T @ (a @ x)
        values = turned.diagonal() / (1 - lacks.diagonal())
        # Eigenvalues no further apart than this error cannot be told apart yet.
        close = 2 * (np.linalg.norm(turned - np.diag(values), 2) + norm * np.linalg.norm(lacks, 2)) if size else 0.0
        gaps = values - values[:, None]
        apart = np.abs(gaps) > close
        fix = np.where(apart, (turned + values * lacks) / np.where(apart, gaps, 1), lacks / 2)
        x = x + x @ fix
        if (~apart).sum() > size:
            x = _set_clusters_straight(a, x, values, close)
        if close >= last / 2:  # rounding errors are all that is left
            break
        last = close
    x = x + x @ (np.eye(size) - x.T @ x) / 2  # the last correction was only right-angled to first order
    x = x / np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("cells").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, columns: int, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of a matrix that ``products`` makes from a block of them.

    Every task sends its own sum row by row; rows with the same number meet in one task, which adds them up as they
    come and so holds one matrix at most.
    """

    def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            part = products(_matrix(b, width))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for b in batches:
            sums = b.column("sums").flatten().to_numpy().reshape(-1, columns)
            for row, own in zip(b.column("row").to_pylist(), sums):
                totals[row] = totals.get(row, 0.0) + own
        yield pa.RecordBatch.from_pydict({"row": pa.array(list(totals), pa.int32()), "sums": pa.array(list(totals.values()), pa.list_(pa.float64()))})

    schema = "row int, sums array<double>"
    rows = vectors.select("cells").mapInArrow(add_blocks, schema).repartition("row").mapInArrow(add_rows, schema).collect()
    return np.array([r["sums"] for r in sorted(rows, key=lambda r: r["row"])])


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Projections of whole-number vectors (vec_id, cells array<bigint>) on their leading components, with variance 1.

    The components belong to the covariance of the distinct vectors, so copies do not weigh more. Returns for each row
    and component, numbered from 1 by falling variance: vec_id, component, n (distinct vectors), deviation (squared
    distance from the mean times n squared, exact; NULL if it needs over 64 bits), whitened, explained (share of the
    whole variance) and identity_error (how far the covariance of ``whitened`` is from the identity at most).

    Cells must not be NULL. Shorter vectors count as if zeros followed. There are no more components than cells. Along
    a component without variance ``whitened`` is NULL, and it takes no part in identity_error. A table without rows or
    without cells gives no rows. Rows that repeat a vec_id are each returned.
    """
    width = vectors.agg(F.max(F.size("cells"))).first()[0] or 0
    padded = F.concat("cells", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("cells")))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), padded.alias("cells"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    fit = materialize(vectors.select("cells").distinct(), "distinct-vectors")
    try:
        n, sums = _exact_sums(fit, width)
        mean = sums / n
        covariance = _summed(fit, width, width, lambda x: (x - mean).T @ (x - mean)) / n
        values, axes = eigenvectors(covariance)
        values, axes = values[:components], axes[:, :components]
        held = values > width * np.finfo(np.float64).eps * max(values[0], 0.0)
        scaled = axes[:, held] / np.sqrt(values[held])
        error = None
        if held.any():
            spread = _summed(fit, width, int(held.sum()), lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled)) / n
            error = float(np.abs(spread - np.eye(len(spread))).max())
    finally:
        discard(fit)
    whole = float(covariance.trace())
    explained = [float(v) / whole if whole > 0 else None for v in np.maximum(values, 0)]
    count = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b, width)
            far = ((x - mean) ** 2).sum(axis=1) * float(n) ** 2 >= LARGEST_LONG * (1 - 1e-9)
            exact = ((n * x - sums) ** 2).sum(axis=1)
            along = np.full((len(x), count), np.nan)
            along[:, held] = (x - mean) @ scaled
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": pa.array(np.repeat(b.column("vec_id").to_numpy(zero_copy_only=False), count), pa.int64()),
                    "component": pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                    "n": pa.array(np.full(len(x) * count, n), pa.int64()),
                    "deviation": pa.array(np.repeat(exact, count), pa.int64(), mask=np.repeat(far, count)),
                    "whitened": pa.array(along.ravel(), pa.float64(), from_pandas=True),
                    "explained": pa.array(explained * len(x), pa.float64()),
                    "identity_error": pa.array([error] * (len(x) * count), pa.float64()),
                }
            )

    return vectors.mapInArrow(project, schema)


def _exact_sums(fit: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of every cell, as whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(width, np.int64), 0
        for b in batches:
            total, rows = total + _matrix(b, width).sum(axis=0), rows + b.num_rows
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(-1, width), pa.int32()), "total": pa.array([rows, *total.tolist()], pa.int64())})

    totals = fit.mapInArrow(add, "cell int, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    n, *sums = (r["total"] for r in sorted(totals, key=lambda r: r["cell"]))
    return n, np.array(sums, np.int64)
