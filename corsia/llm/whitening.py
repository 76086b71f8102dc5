"""Whiten embedding vectors: project them on their main components and give each the same variance.

Entries become whole numbers, so the covariance of the distinct vectors is an exact integer matrix
and its components do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corsia.llm.exact_spectrum import joined_remainders, largest_roots, null_vectors, polynomial_modulo, primes_for
from corsia.llm.texts import stored

#: Whole entries stop at this size, which keeps every exact sum within 38 digits.
LIMIT = 1 << 40
ROOT_BITS = 64


def whole_entries(vector: str, scale: int) -> Column:
    """floor(scale * entry) of every entry; null if the vector is null or empty or has a null or non-finite entry."""
    entry = lambda c: F.least(F.greatest(F.floor(c.cast("double") * scale), F.lit(-LIMIT)), F.lit(LIMIT))
    unusable = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when((F.size(vector) > 0) & ~unusable, F.transform(vector, entry))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(vectors: np.ndarray) -> np.ndarray:
    """The exact sum of the outer products of ``vectors``, whose entries are whole."""
    if len(vectors) * int(abs(vectors).max()) ** 2 < 1 << 53:
        wide = vectors.astype(np.float64)
        return (wide.T @ wide).astype(np.int64)
    wide = vectors.astype(object)
    return wide.T @ wide


def _summed(fit: DataFrame, size: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors, sums per dimension and sums of products, all exact."""
    row, column = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + len(row), object)
        for batch in batches:
            if batch.num_rows:
                vectors = _rows(batch.column(0))
                total += np.concatenate([[len(vectors)], vectors.sum(axis=0), _products(vectors)[row, column]]).astype(object)
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))], names=["cell", "total"])

    cells = fit.mapInArrow(run, "cell int, total decimal(38,0)").groupBy("cell").agg(F.sum("total").alias("total"))
    total = [int(r["total"]) for r in cells.orderBy("cell").collect()]
    products = np.zeros((size, size), object)
    products[row, column] = products[column, row] = total[1 + size:]
    return total[0], total[1:1 + size], products.tolist()


def _components(spark: SparkSession, matrix: list[list[int]], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above zero and their unit eigenvectors; tasks share the primes and the vectors."""
    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primes = batch.column(0).to_pylist()
            found = [polynomial_modulo(np.array([[v % p for v in row] for row in matrix]), p).tolist() for p in primes]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["prime", "found"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, root, times in zip(*(c.to_pylist() for c in batch.columns)):
                found = null_vectors(matrix, int(root), times, ROOT_BITS).tolist()
                yield pa.record_batch([pa.array(range(at, at + times), pa.int32()), pa.array(found, pa.list_(pa.float64()))], names=["at", "found"])

    def spread(rows: list[tuple], schema: str) -> DataFrame:
        return spark.createDataFrame(rows, schema).repartition(min(len(rows), spark.sparkContext.defaultParallelism))

    primes = spread([(p,) for p in primes_for(matrix)], "prime long")
    parts = primes.mapInArrow(remainders, "prime long, found array<long>").collect()
    polynomial = joined_remainders([r["prime"] for r in parts], [r["found"] for r in parts])
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    # A root within one unit of zero is zero: the vectors do not vary in that direction.
    roots = [r for r in largest_roots(polynomial, min(count, len(matrix)), trace, ROOT_BITS) if r > 1]
    if not roots:
        return np.zeros(0), np.zeros((0, len(matrix)))
    starts = spread([(roots.index(r), str(r), roots.count(r)) for r in dict.fromkeys(roots)], "at int, root string, times int")
    found = sorted(starts.mapInArrow(vectors, "at int, found array<double>").collect())
    units = np.array([r["found"] for r in found])
    # Either sign is right; the largest entry is made positive so that reruns agree.
    units *= np.sign(units[range(len(units)), abs(units).argmax(axis=1)])[:, None]
    return np.array([r / 2**ROOT_BITS for r in roots]), units


def whiten(vectors: DataFrame, count: int = 16, scale: int = 64, column: str = "embedding") -> DataFrame:
    """The first ``count`` whitened components of every vector, one row for each.

    Entries are taken as floor(``scale`` * entry), within 2**40 of zero.  Mean and covariance are those of the distinct
    vectors (``n`` of them).  Returns vec_id, component (from 1, by falling variance), n, deviation (the exact squared
    distance from the mean times n squared), whitened, explained (the component's share of the variance)
    and identity_error (how far the covariance of the whitened distinct vectors is from the identity, at most).

    Vectors that are null or empty or hold a null or non-finite entry are left out.  So are vectors of another length than
    the commonest (of equally common ones the longest).  Directions without variance give no component: a single distinct
    vector, or none, gives no rows.  Repeated rows and repeated or null ids each keep their rows.
    """
    spark = vectors.sparkSession
    whole = vectors.select("vec_id", whole_entries(column, scale).alias("entries")).where("entries is not null")
    fit = stored(whole.select("entries").distinct(), "distinct_vectors")
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    common = fit.groupBy(F.size("entries").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    size = common["size"]
    fit = fit.where(F.size("entries") == size)
    n, sums, products = _summed(fit, size)
    # n * n times the covariance, in whole numbers.
    matrix = [[n * products[i][j] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    values, units = _components(spark, matrix, count)
    if not len(values):
        return spark.createDataFrame([], schema)
    explained = values / float(sum(matrix[i][i] for i in range(size)))
    weights = (units / np.sqrt(values)[:, None]).T
    largest = max(map(abs, sums))

    def centred(entries: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exact."""
        fits = n * int(abs(entries).max()) + largest < 1 << 62
        return entries * n - np.array(sums) if fits else entries.astype(object) * n - np.array(sums, object)

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values), len(values)))
        for batch in batches:
            if batch.num_rows:
                white = centred(_rows(batch.column(0))).astype(np.float64) @ weights
                total += white.T @ white / n
        yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "total"])

    cells = fit.mapInArrow(covariance, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    measured = np.array([r["total"] for r in cells.orderBy("cell").collect()]).reshape(len(values), -1)
    error = float(abs(measured - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            far, k, rows = centred(_rows(batch.column(1))), len(values), batch.num_rows
            exact = far if int(abs(far).max()) ** 2 * size < 1 << 63 else far.astype(object)
            deviation = pa.array([Decimal(int(v)) for v in (exact * exact).sum(axis=1)], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(rows), k))
            yield pa.record_batch(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                 deviation.take(each), pa.array((far.astype(np.float64) @ weights).ravel()), pa.array(np.tile(explained, rows)),
                 pa.array(np.full(rows * k, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.where(F.size("entries") == size).mapInArrow(run, schema)
