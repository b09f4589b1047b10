"""Whiten embeddings: principal components of equal variance, by distributed block matrices.

1. Entries become whole numbers, so that sums over all vectors are exact and
   equal vectors stay equal.
2. Each different vector counts once when means and covariance are taken,
   however many copies there are.
3. The centred vectors are the rows of a BlockMatrix. It times its transpose
   gives the scatter, a square of the vectors' length, whose eigenvectors are
   worked out locally. A second product with the whitening matrix projects
   every row.

Null vectors and those without entries, or with entries that are null or not
finite, are left out. All others must be of one length. Repeated rows get
equal results, one for each row. Components without variance are left out, so
that copies of a single vector, like an empty table, give no rows. Columns
besides the id and the vector are not carried along.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sinks.files import shared_dir

#: Rows of a block; a block of vectors of length 1,000 takes 8 MB.
BLOCK = 1024
#: Blocks that one task of a product of many rows takes.
BLOCKS_AT_ONCE = 16


def _numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` in a table of the shared folder, with numbers from 0 on as ``row``, and how many there are."""
    spark, path = rows.sparkSession, shared_dir(rows.sparkSession, "vectors")
    # The id that Spark gives holds the writing task's number, then the place among its rows.
    rows.withColumn("__at", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumns({"__task": F.shiftright("__at", 33), "__at": F.col("__at").bitwiseAND((1 << 33) - 1)})
    counts = sorted(stored.groupBy("__task").count().collect())
    starts = np.cumsum([0, *(c for _, c in counts)]).tolist()
    first = spark.createDataFrame([(task, start) for (task, _), start in zip(counts, starts)], "__task long, __start long")
    numbered = stored.join(F.broadcast(first), "__task").withColumn("row", F.col("__start") + F.col("__at"))
    return numbered.drop("__task", "__at", "__start"), starts[-1]


def _literal(values: list, kind: str) -> Column:
    return F.array(*[F.lit(v).cast(kind) for v in values])


def _blocks(rows: DataFrame, count: int, means: list[float]) -> BlockMatrix:
    """The centred vectors ``x`` as rows of a matrix."""
    centred = F.zip_with("x", _literal(means, "double"), lambda x, mean: x - mean)
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(indexed, count, len(means)).toBlockMatrix(BLOCK, len(means))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix, summed up from runs of blocks in separate tasks."""
    runs = -(-matrix.numRowBlocks // BLOCKS_AT_ONCE)
    # The Python class has no parameter for the number of runs, without which one task takes all rows.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, runs)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitened(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", components: int = 16, steps: int = 64) -> DataFrame:
    """Each vector's place on the components of largest variance, in units of their standard deviations.

    Entries are counted in steps of 1 / ``steps``. Returns one row for each
    vector and component: the id; ``component``, numbered from 1 by falling
    variance; ``n``, the number of different vectors; ``deviation``, n^2
    times the squared distance from the mean, exactly, or null beyond 64
    bits; ``whitened``; ``explained``, the component's share of the variance;
    and ``identity_error``, the largest difference between the covariance of
    the whitened vectors and the identity matrix.
    """
    spark, entry = vectors.sparkSession, F.col(column)
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(entry, lambda c: F.floor(c.cast("double") * steps) + 1_000_000)
    rows, count = _numbered(vectors.where((F.size(entry) > 0) & finite).select(F.col(id_column).alias("id"), whole.alias("x")))
    result = (
        f"id as `{id_column}`", "component", "n", "deviation", "whitened", "explained", "identity_error"
    )
    fitted, n = _numbered(rows.select("x").distinct())
    totals = fitted.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("col")).orderBy("pos").collect()
    if any(entries != n for _, _, entries in totals):
        raise ValueError(f"the vectors in {column} differ in length")
    sums = [total for _, total, _ in totals]
    means = [total / n for total in sums]

    values, axes, matrix = np.zeros(0), np.zeros((len(sums), 0)), None
    if n > 1:
        matrix = _blocks(fitted, n, means)
        values, axes = np.linalg.eigh(_scatter(matrix) / n)
        values, axes = values[::-1], axes[:, ::-1]
    total = float(values.sum())
    kept = values[:components][values[:components] > max(total, 0.0) * len(sums) * np.finfo(float).eps]
    if not len(kept):
        empty = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], empty).selectExpr(*result)
    whitening = axes[:, : len(kept)] / np.sqrt(kept)
    local = Matrices.dense(*whitening.shape, whitening.ravel(order="F").tolist())
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), len(sums), len(kept), len(sums), len(kept))
    error = float(np.abs(_scatter(matrix.multiply(projection)) / n - np.eye(len(kept))).max())

    projected = _blocks(rows, count, means).multiply(projection).toIndexedRowMatrix()
    placed = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).toDF("row", "vector")
    apart = F.transform(F.zip_with("x", _literal(sums, "long"), lambda x, s: x * n - s), lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), F.try_add)
    found = rows.select("row", "id", deviation.alias("deviation")).join(placed, "row")
    found = found.select("id", "deviation", F.posexplode(vector_to_array("vector")).alias("place", "whitened"))
    explained = F.element_at(_literal((kept / total).tolist(), "double"), F.col("place") + 1)
    return found.withColumns(
        {
            "component": F.col("place") + 1,
            "n": F.lit(n).cast("long"),
            "explained": explained,
            "identity_error": F.lit(error),
        }
    ).selectExpr(*result)
