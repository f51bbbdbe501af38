"""Whitened embeddings: principal components found by slicing the covariance spectrum.

Vectors become whole numbers (256 times each entry, rounded down), so equal vectors are exactly equal and
all sums are exact. The covariance is taken over the distinct vectors; Spark sums it from one small matrix
for each part of the data, and only that matrix, whose size depends on the vectors' length alone, reaches
the driver. There an LDL' factorisation of the covariance minus a shift tells how many eigenvalues lie
above the shift. Bisection on that count isolates each leading eigenvalue, Rayleigh quotient iteration
refines it, and a last count on both sides certifies its number.

Rows whose vector is null, or holds a null, infinite or NaN entry, are left out; so are vectors of another
length than most (the longer, if two lengths are equally common). Repeated vectors count once in the
covariance, and every row is reported. Components without variance are left out, so a table of equal
vectors, like an empty one, gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.session import materialize

# Steps of one unit: entries are multiples of 1/256.
SCALE = 256
COMPONENTS = 4
# Share of the trace below which an eigenvalue counts as zero.
NO_VARIANCE = 1e-13

WHITENED = "id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x): the vectors as whole numbers, packed as 64-bit integers; unusable rows are gone."""
    usable = F.col("v").isNotNull() & ~F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(usable)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            x = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * SCALE).astype("<i8")
            ends = np.cumsum([0, *(8 * lists.value_lengths().to_numpy(zero_copy_only=False))])
            data = x.tobytes()
            packed = [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "x"])

    return rows.mapInArrow(pack, f"id {vectors.schema[id_col].dataType.simpleString()}, x binary")


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """The packed vectors of a batch as rows of a matrix of 64-bit integers."""
    data = b"".join(batch.column(column).to_pylist())
    return np.frombuffer(data, "<i8").reshape(batch.num_rows, -1)


def _exact_sums(x: np.ndarray) -> np.ndarray:
    """Column sums, in Python integers where 64 bits might not hold them."""
    if not len(x) or float(np.abs(x).max()) * len(x) < 2**62:
        return x.sum(axis=0)
    return x.astype(object).sum(axis=0)


def _column_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """How many vectors there are, and the exact sum of each dimension."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                count, total = count + batch.num_rows, total + _exact_sums(_matrix(batch)).astype(object)
        if count:
            sums = [str(count), *map(str, total)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums)], ["place", "value"])

    parts = fit.select("x").mapInArrow(partial, "place int, value string")
    rows = parts.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    values = [int(row.value) for row in sorted(rows, key=lambda row: row.place)]
    return values[0], values[1:]


def _second_moments(fit: DataFrame, means: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Mean product of each pair of projected, centred columns, summed in Spark."""
    width = projection.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((width, width)), 0
        for batch in batches:
            if batch.num_rows:
                centred = (_matrix(batch) - means) @ projection
                total, count = total + centred.T @ centred, count + batch.num_rows
        if count:
            places = np.arange(width * width, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], ["place", "value"])

    rows = fit.select("x").mapInArrow(partial, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(width * width)
    for row in rows:
        out[row.place] = row.value
    return out.reshape(width, width)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    By Sylvester's law the count is that of the positive pivots in an LDL' factorisation of the shifted
    matrix. The largest pivot is taken each time, of one row or, if the diagonal is too small, of two; a
    pivot of two rows always has one positive and one negative eigenvalue.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        off = np.abs(a - np.diag(np.diag(a)))
        i = int(diagonal.argmax())
        r, s = np.unravel_index(off.argmax(), off.shape)
        if diagonal[i] == 0 and off[r, s] == 0:
            break
        # (1 + sqrt(17)) / 8, the bound that keeps the remaining entries from growing
        pivot = [i] if diagonal[i] >= 0.6403882 * off[r, s] else [int(r), int(s)]
        above += 1 if len(pivot) == 2 else int(a[i, i] > 0)
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
        a = (a + a.T) / 2
    return above


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray, low: float, high: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from an isolated shift, kept at right angles to the vectors found."""
    size = len(matrix)
    start = np.random.default_rng(0).standard_normal(size)
    vector = start - found @ (found.T @ start)
    vector /= np.linalg.norm(vector)
    for step in range(50):
        try:
            solved = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += np.finfo(float).eps * 8
            continue
        for _ in range(2):
            solved -= found @ (found.T @ solved)
        solved /= np.linalg.norm(solved)
        change = min(np.linalg.norm(solved - vector), np.linalg.norm(solved + vector))
        vector = solved
        quotient = float(vector @ matrix @ vector)
        # the first steps stay at the bracket's middle; later ones may follow the quotient inside it
        if step >= 2 and low <= quotient <= high:
            shift = quotient
        if step >= 3 and change < 1e-14 * size:
            break
    return quotient, vector


def leading_components(covariance: np.ndarray, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as columns; those without variance are left out."""
    size, trace = len(covariance), float(np.trace(covariance))
    values, vectors = [], np.zeros((size, 0))
    if trace <= 0:
        return np.array(values), vectors
    matrix, width = covariance / trace, 1e-13
    for number in range(1, min(components, eigenvalues_above(matrix, NO_VARIANCE)) + 1):
        low, high = 0.0, 1 + 1e-12
        while True:
            above_low, above_high = eigenvalues_above(matrix, low), eigenvalues_above(matrix, high)
            if above_low == number and above_high == number - 1 and high - low < 0.05 * high or high - low < width:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)
        value, vector = _refined(matrix, (low + high) / 2, vectors, low, high)
        slack = max(width, value * 1e-10)
        if not eigenvalues_above(matrix, value + slack) < number <= eigenvalues_above(matrix, value - slack):
            raise ArithmeticError(f"eigenvalue {value * trace} is not number {number}")
        values.append(value * trace)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``id``, ``component`` and the vector's ``whitened`` coordinate.

    ``n`` counts the distinct vectors, ``deviation`` is n² times the squared distance from their mean,
    ``explained`` the component's share of all variance, and ``identity_error`` how far the covariance of
    the whitened distinct vectors lies from the identity.
    """
    schema = WHITENED.replace("id bigint", f"id {vectors.schema[id_col].dataType.simpleString()}")
    packed = whole_vectors(vectors, id_col, vector_col)
    fit = materialize(packed.select("x").distinct(), "distinct-vectors")
    widths = fit.groupBy(F.octet_length("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head(1)
    if not widths or not widths[0].width:
        return vectors.sparkSession.createDataFrame([], schema)
    same_width = F.octet_length("x") == widths[0].width
    fit = fit.where(same_width)
    n, sums = _column_sums(fit)
    means = np.array([total / n for total in sums])
    covariance = _second_moments(fit, means, np.eye(len(means))) / n
    values, axes = leading_components((covariance + covariance.T) / 2, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)
    identity_error = float(np.abs(_second_moments(fit, means, scaled) / n - np.eye(len(values))).max())
    explained = values / np.trace(covariance)
    largest = max(map(abs, sums))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, k = _matrix(batch), len(values)
            # n * x - S fits 64 bits with its squares, or Python integers take over
            reach = float(np.abs(x).max()) * n + largest
            exact = x if reach * reach * x.shape[1] < 2**62 else x.astype(object)
            deviation = ((exact * n - np.array(sums, dtype=exact.dtype)) ** 2).sum(axis=1)
            rows = batch.num_rows
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)),
                pa.array(np.repeat(deviation, k).tolist(), pa.int64()).cast(pa.decimal128(38, 0))
                if exact is x
                else pa.array([str(d) for d in np.repeat(deviation, k)]).cast(pa.decimal128(38, 0)),
                pa.array(((x - means) @ scaled).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * k, identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return packed.where(same_width).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings table on its leading components; ``deviation`` is null where it exceeds 64 bits."""
    rows = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS bigint)")).withColumnRenamed("id", "vec_id")
