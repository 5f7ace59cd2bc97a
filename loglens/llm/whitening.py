"""Principal components of embeddings, scaled to unit variance.

The centred vectors form the rows of a distributed matrix in blocks. Its transpose times itself is
their scatter matrix, small enough to take apart on the driver; the matrix times the scaled
eigenvectors whitens all rows at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.storage import written
from loglens.sources.tables import read_table

COMPONENTS = 8
# Numbers in one block of the distributed matrix: half a megabyte.
BLOCK_NUMBERS = 1 << 16
SCHEMA = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` written once, with ``row`` counting them from 0 without gaps."""
    # The number holds the writing task in its upper bits and the place among that task's rows below.
    table = written(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    task = F.shiftright("row", 33)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = table.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select("task", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.shiftleft("task", 33)).alias("offset"))
    # One row per writing task.
    return table.join(F.broadcast(offsets), task == F.col("task")).withColumn("row", F.col("row") + F.col("offset")).drop("task", "offset")


@contextmanager
def kept_on_disk(matrix: BlockMatrix) -> Iterator[BlockMatrix]:
    """``matrix`` with its blocks built once and kept on the executors' disks, until the end of the ``with`` block.

    A product looks at the blocks of both sides twice, first for their sizes only.
    """
    matrix.persist(StorageLevel.DISK_ONLY)
    try:
        yield matrix
    finally:
        matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself, as a local array of columns by columns."""
    java = matrix._java_matrix_wrapper
    # All blocks meet in one block of the result: sum them in as many groups as there are tasks first.
    groups = max(1, min(matrix.numRows() // matrix.rowsPerBlock, java._sc.defaultParallelism * 4))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", java._java_model, groups)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` principal components of ``vectors (id long, vector array<long>)``, one row each.

    Columns: ``id``, ``component`` (from 1, by falling variance), ``n`` (number of vectors),
    ``deviation`` (squared distance from the mean, times ``n`` squared; null beyond 64 bits),
    ``whitened`` (the vector on the component, with mean 0 and variance 1 over all vectors),
    ``explained`` (the component's share of the variance) and ``identity_error`` (the largest
    difference between the covariance of all whitened rows and the identity matrix).

    Null vectors and those with null components take no part; shorter ones count as padded with
    zeros. Repeated rows count each time. A component without variance, down to rounding, is left
    out: so equal vectors, a single one, or an empty table give no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.select("id", "vector").where(F.forall("vector", lambda x: x.isNotNull()))
    rows = _numbered(usable)
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    nothing = spark.createDataFrame([], SCHEMA)
    if not n or not width:
        return nothing
    totals = dict(rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect())
    sums = [totals.get(i, 0) for i in range(width)]
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", padded)

    mean = F.array(*(F.lit(s / n) for s in sums))
    centred = array_to_vector(F.zip_with("vector", mean, lambda x, m: x - m))
    indexed = MLUtils.convertVectorColumnsFromML(rows.select(F.col("row").alias("index"), centred.alias("vector")), "vector")
    matrix = IndexedRowMatrix(indexed, n, width).toBlockMatrix(max(1, BLOCK_NUMBERS // width), width)
    with kept_on_disk(matrix):
        covariance = scatter(matrix) / n
        variances, directions = np.linalg.eigh(covariance)
        order = np.argsort(-variances)[:components]
        order = order[variances[order] > variances.max() * width * np.finfo(float).eps]
        if not len(order) or variances.max() <= 0:
            return nothing
        scaled = directions[:, order] / np.sqrt(variances[order])
        columns = len(order)
        factor = BlockMatrix(
            spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, columns, scaled.ravel(order="F").tolist()))], 1), width, columns
        )
        projected = matrix.multiply(factor).toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
        projected = written(spark.createDataFrame(projected, "row long, whitened array<double>"), "whitened")

    pairs = [(i, j) for i in range(columns) for j in range(i + 1)]
    found = projected.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs)).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))

    exact = "decimal(38,0)"
    distance = F.aggregate(
        F.zip_with("vector", F.array(*(F.lit(s) for s in sums)), lambda x, s: x.cast(exact) * n - s),
        F.lit(0).cast(exact),
        lambda total, d: (total + d * d).cast(exact),
    )
    shares = F.array(*(F.lit(float(v)) for v in variances[order] / np.trace(covariance)))
    return (
        rows.select("row", "id", distance.try_cast("long").alias("deviation"))
        .join(projected, "row")
        .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight whitened components of every embedding, its entries scaled to whole 1024ths and shifted by 100,000."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = (
        read_table(spark, folder, "embeddings")
        .where(F.forall("embedding", finite))
        .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000).alias("vector"))
    )
    return whitened_vectors(vectors).withColumnRenamed("id", "vec_id")
