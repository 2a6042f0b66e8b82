"""Declared schemas of the gate's input and history tables, and their reader.

Every table is read with an explicit schema: a run with no rows for a table
still gets the right columns, and raw text columns are never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, B, L = T.StringType(), T.TimestampType(), T.BooleanType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDERS_RAW = _schema(("order_id", S), ("customer_id", S), ("order_ts", S), ("status", S),
                     ("amount", S), ("data_dir", S), ("ingested_at", TS))
PAYMENTS_RAW = _schema(("payment_id", S), ("order_id", S), ("paid_ts", S), ("status", S),
                       ("amount", S), ("data_dir", S), ("ingested_at", TS))
RECON_EXCEPTIONS = _schema(("mismatch_type", S), ("key", S), ("expires_at", TS), ("ticket_id", S),
                           ("reason", S), ("created_ts", TS))
EXCEPTION_REQUESTS = _schema(("requested_at", TS), ("mismatch_type", S), ("key", S),
                             ("expires_at", TS), ("ticket_id", S), ("reason", S),
                             ("requested_by", S))
RUN_LEDGER = _schema(("run_id", S), ("event", S), ("event_ts", TS), ("data_dir", S), ("git_sha", S),
                     ("status", S), ("tests_ok", B), ("recon_ok", B), ("mismatch_count", L),
                     ("failing_metric_count", L), ("suppressed_mismatch_count", L),
                     ("error_message", S))
MISMATCH_HISTORY = _schema(("run_id", S), ("mismatch_type", S), ("key", S), ("details", S),
                           ("run_ts", TS), ("suppressed", B), ("exception_ticket_id", S),
                           ("exception_expires_at", TS))
METRIC_HISTORY = _schema(("run_id", S), ("metric_date", T.DateType()), ("metric_name", S),
                         ("system_a_value", T.DecimalType(28, 6)),
                         ("system_b_value", T.DecimalType(28, 6)),
                         ("delta", T.DecimalType(29, 6)), ("delta_pct", T.DecimalType(38, 9)),
                         ("passed", B), ("run_ts", TS))
CHECK_HISTORY = _schema(("run_id", S), ("test_name", S), ("passed", B), ("details", S),
                        ("run_ts", TS))

SCHEMAS: dict[str, T.StructType] = {
    "orders_raw": ORDERS_RAW,
    "payments_raw": PAYMENTS_RAW,
    "recon_exceptions": RECON_EXCEPTIONS,
    "exception_requests": EXCEPTION_REQUESTS,
    "run_ledger": RUN_LEDGER,
    "mismatch_history": MISMATCH_HISTORY,
    "metric_history": METRIC_HISTORY,
    "check_history": CHECK_HISTORY,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the gate's tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def open_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """``source`` itself if it is already an opened set of tables, else the tables of that folder."""
    return source if isinstance(source, Tables) else Tables(spark, source)
