"""Whitening of embeddings: uncorrelated components of unit variance.

The distinct vectors, centred, form a distributed block matrix. Its product with its own
transpose is the scatter matrix, which is as small as the vectors are long and is decomposed
locally. A second block product projects every row on the first components.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgate.llm.vectors import integer_vectors, number_rows

COMPONENTS = 4
BLOCK_ROWS = 1024
_SCHEMA = ("vec_id {}, component int, n long, deviation decimal(38,0), whitened double, "
           "explained double, identity_error double")


def _blocks(rows: DataFrame, index: str, mean: np.ndarray) -> BlockMatrix:
    """The centred vectors of numbered ``rows`` as a block matrix, one block across."""
    centred = F.zip_with("x", F.lit(mean.tolist()), lambda value, middle: value - middle)
    vectors = MLUtils.convertVectorColumnsFromML(
        rows.select(F.col(index), array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, 0, len(mean)).toBlockMatrix(BLOCK_ROWS, len(mean))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The product of a tall matrix's transpose with itself.

    All block pairs belong to one small result block. They are summed in as many parts as there
    are tasks, which the Scala method allows and its Python form leaves out.
    """
    tasks = matrix._java_matrix_wrapper.call("blocks").getNumPartitions()
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Return each usable row's first ``components`` whitened components, one per row.

    Columns: vec_id, component (from 1, by falling variance), n (distinct vectors, on which mean and
    covariance rest), deviation (squared distance from the mean, times n squared, exact),
    whitened, explained (the component's share of all variance) and identity_error (how far
    the whitened vectors' covariance is from the identity at most).

    Unusable vectors (see ``integer_vectors``) have no rows. Rows with a null or repeated vec_id
    are each whitened. A component without variance is 0 throughout. Shorter vectors have fewer
    components, and an empty table gives an empty result. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows, length = integer_vectors(embeddings, "vec_id")
    if not length:
        return spark.createDataFrame([], _SCHEMA.format(dict(embeddings.dtypes)["vec_id"]))
    rows = number_rows(rows, "at")
    fit = number_rows(rows.select("x").distinct(), "at")

    totals = (fit.select(F.posexplode("x").alias("place", "value")).groupBy("place")
              .agg(F.sum("value").alias("total"), F.count("*").alias("n")).orderBy("place").collect())
    n, sums = totals[0].n, np.array([t.total for t in totals])
    fit_blocks = _blocks(fit, "at", sums / n)
    covariance = _scatter(fit_blocks) / n
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    real = values > 1e-12 * max(trace, 1e-300)
    weights = np.where(real, vectors / np.sqrt(np.where(real, values, 1)), 0)
    explained = np.maximum(values, 0) / trace if trace > 0 else np.zeros(len(values))

    width = weights.shape[1]
    weight_block = DenseMatrix(length, width, weights.ravel(order="F"))
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), weight_block)], 1), length, width)
    error = np.abs(_scatter(fit_blocks.multiply(projection)) / n - np.eye(width)).max()

    projected = _blocks(rows, "at", sums / n).multiply(projection).toIndexedRowMatrix().rows.map(
        lambda row: (row.index, row.vector.toArray().tolist())).toDF("at long, whitened array<double>")
    exact = "decimal(38,0)"
    distance = F.aggregate(
        F.zip_with("x", F.lit([int(s) for s in sums]), lambda x, s: (x * n - s).cast("decimal(19,0)")),
        F.lit(0).cast(exact), lambda sum_, d: (sum_ + d * d).cast(exact))
    place = F.col("component") - 1
    return (rows.select("at", "vec_id", distance.alias("deviation")).join(projected, "at")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened"))
            .select("vec_id", (F.col("component") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened")
            .withColumn("explained", F.lit(explained.tolist())[place])
            .withColumn("identity_error", F.lit(float(error))))
