"""Tables of fixed size that many tasks fill and Spark merges."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgate.session import ship_package

_BLOCK = 65_536
_SALTS = 64
_SCHEMA = "name string, block int, salt int, data binary"


def merge_over_tasks(rows: DataFrame, fill: Callable[[dict[str, np.ndarray], pa.RecordBatch], None],
                     tables: dict[str, tuple[int, type]]) -> dict[str, np.ndarray]:
    """Let every task fill its own copy of ``tables`` from its rows, then merge the copies.

    ``tables`` names each table's length and type: floating-point tables are added,
    tables of bit sets (unsigned integers) are united. Copies are merged in blocks,
    a share of the tasks at a time, so no step holds more than one block of
    its share. Only the merged tables, whose size the caller fixes, reach the driver.
    """
    ship_package(rows.sparkSession)

    def partial(batches):
        own = {name: np.zeros(size, kind) for name, (size, kind) in tables.items()}
        for batch in batches:
            fill(own, batch)
        salt = TaskContext.get().partitionId() % _SALTS
        for name, table in own.items():
            blocks = range(0, len(table), _BLOCK)
            yield pa.RecordBatch.from_pydict({
                "name": [name] * len(blocks),
                "block": pa.array([at // _BLOCK for at in blocks], pa.int32()),
                "salt": pa.array([salt] * len(blocks), pa.int32()),
                "data": [table[at:at + _BLOCK].tobytes() for at in blocks]})

    def merge(parts: pa.Table) -> pa.Table:
        name, block = parts["name"][0].as_py(), parts["block"][0].as_py()
        kind = tables[name][1]
        total = np.frombuffer(parts["data"][0].as_buffer(), kind).copy()
        unite = np.add if total.dtype.kind == "f" else np.bitwise_or
        for data in parts["data"][1:]:
            unite(total, np.frombuffer(data.as_buffer(), kind), out=total)
        return pa.table({"name": [name], "block": pa.array([block], pa.int32()),
                         "salt": pa.array([0], pa.int32()), "data": [total.tobytes()]})

    parts = rows.mapInArrow(partial, _SCHEMA)
    for keys in (("name", "block", "salt"), ("name", "block")):
        parts = parts.groupBy(*keys).applyInArrow(merge, _SCHEMA)
    result = {name: np.zeros(size, kind) for name, (size, kind) in tables.items()}
    for row in parts.select("name", "block", "data").collect():
        part = np.frombuffer(row.data, tables[row.name][1])
        result[row.name][row.block * _BLOCK:row.block * _BLOCK + len(part)] = part
    return result



def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Return ``documents`` with the label of at most ``rows`` of them, else null.

    The sample is drawn by a hash of doc_id. Its size is bounded by ``rows``, so
    the few numbers per document can be broadcast. Repeated labels of a
    document count once, by their greatest value.
    """
    sample = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").alias("_id")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    texts = documents.select(F.col("doc_id").alias("_id"), "text")
    return texts.join(F.broadcast(sample), "_id", "left")
