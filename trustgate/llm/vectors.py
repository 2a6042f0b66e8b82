"""Embedding vectors as exact integers, and row numbers for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustgate.session import checkpointed

SCALE = 256  # a component c becomes floor(SCALE * c)
_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def integer_vectors(embeddings: DataFrame, *columns: str | Column) -> tuple[DataFrame, int]:
    """Return ``columns`` and ``x`` (array of long) of every usable vector, and x's length.

    Null and empty vectors and those with a null or non-finite component are left out. Vectors
    can only be compared at equal length, so those of another length than most (the greater one
    in a tie) are left out too. The length is 0 if no vector is usable.
    """
    value = F.col("embedding")
    usable = embeddings.where(value.isNotNull() & (F.size(value) > 0) & F.forall(value, _is_finite))
    lengths = usable.groupBy(F.size(value).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = most.length if most else 0
    x = F.transform(value, lambda c: F.floor(c.cast("double") * SCALE))
    return usable.where(F.size(value) == length).select(*columns, x.alias("x")), length


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once and number them 0, 1, 2... without gaps, in no particular order."""
    placed = checkpointed(rows.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright("_mid", _INDEX_BITS)
    sizes = placed.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part")) - F.col("count")
    # One row per partition, whatever the number of rows.
    offsets = F.broadcast(sizes.select("_part", before.alias("_before")))
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return (placed.join(offsets, part == F.col("_part"))
            .withColumn(name, F.col("_before") + index).drop("_mid", "_part", "_before"))
