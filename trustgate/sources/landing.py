"""Landing of CSV drops: read files by header name, validate columns, write the raw layer.

A landing folder has one of two layouts. Large drops are kept by source table and
partitioned by drop, ``<root>/<table>/data_dir=<drop>/*.csv``. Plain datasets are folders with
an ``orders.csv`` and a ``payments.csv``: ``<root>/<dataset>/<table>.csv``, or the root itself
if it holds the two files. Instead of a file, ``<table>.csv`` may be a folder of part files, as Spark
writes it. Files of one table may list their
columns in any order and carry extra columns. Each file's header is read from
its first line only; files sharing a header are read together with an
all-text schema in that header's order, then columns are picked by name.
Empty fields read as '' (the writer's NULL), and blank lines are skipped.
"""

from __future__ import annotations

import csv
import io
import os
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustgate.functions import rules as R
from trustgate.sources.files import file_system, names_in

ORDER_COLUMNS = ["order_id", "customer_id", "order_ts", "status", "amount"]
PAYMENT_COLUMNS = ["payment_id", "order_id", "paid_ts", "status", "amount"]
REQUIRED = {"orders": ORDER_COLUMNS, "payments": PAYMENT_COLUMNS}
TIMESTAMP_COLUMN = {"orders": "order_ts", "payments": "paid_ts"}

# The end of a plain dataset's path: its table's file, or a part of it.
_TABLE_FILE = r"(^|/)({})\.csv(/part-[^/]*\.csv)?$"

# A NULL marker no CSV field contains, so that an empty field reads as ''.
_NO_NULL = "\u0000<null>\u0000"
CSV_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8",
               "nullValue": _NO_NULL, "emptyValue": "", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "_ragged",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITE_OPTIONS = {"header": "true", "escape": '"', "quoteAll": "false", "encoding": "UTF-8",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """All ``*.csv`` files below ``folder`` (recursively)."""
    jpath, fs = file_system(spark, folder)
    if not fs.exists(jpath):
        return []
    files, it = [], fs.listFiles(jpath, True)
    while it.hasNext():
        p = it.next().getPath().toString()
        if p.endswith(".csv"):
            files.append(p)
    return sorted(files)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names on the first line of a CSV file; reads only that line."""
    jpath, fs = file_system(spark, path)
    jio = spark._jvm.java.io
    reader = jio.BufferedReader(jio.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    if not line:
        return []
    return next(csv.reader(io.StringIO(line.lstrip("\ufeff").rstrip("\r"))))


def headers(spark: SparkSession, files: Sequence[str]) -> dict[str, list[str] | None]:
    """Each file's column names, None where the file cannot be opened and read.

    Files are opened side by side, as each one costs a round trip.
    """
    def names(path: str) -> list[str] | None:
        try:
            return read_header(spark, path)
        except Py4JJavaError:
            return None

    with ThreadPoolExecutor(32) as pool:
        return dict(zip(files, pool.map(names, files), strict=True))


def is_plain(spark: SparkSession, root: str) -> bool:
    """Whether a landing folder holds plain datasets instead of one folder per table."""
    return not set(REQUIRED) & set(names_in(spark, root))


def _root_path(spark: SparkSession, root: str) -> str:
    jpath, fs = file_system(spark, root)
    return fs.makeQualified(jpath).toUri().getPath().rstrip("/")


def table_files(spark: SparkSession, root: str, table: str) -> dict[str, str | None]:
    """The CSV files of a table in a landing folder, each with the drop it belongs to."""
    if not is_plain(spark, root):
        files = csv_files(spark, os.path.join(root, table))
        found = {f: re.search(r"data_dir=([^/]+)/", f) for f in files}
        return {f: unquote(drop.group(1)) if drop else None for f, drop in found.items()}
    top = _root_path(spark, root)
    below = {f: f.partition(f"{top}/")[2] for f in csv_files(spark, root)}
    ends = {f: re.search(_TABLE_FILE.format(table), path) for f, path in below.items()}
    return {f: below[f][:end.start()] or os.path.basename(top) for f, end in ends.items() if end}


def drop_column(spark: SparkSession, root: str) -> Column:
    """The drop of a row read from a landing folder."""
    if not is_plain(spark, root):
        return F.col("data_dir")
    top = _root_path(spark, root)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring(path, F.locate(f"{top}/", path) + len(top) + 1, F.length(path))
    dataset = F.regexp_replace(below, _TABLE_FILE.format("|".join(REQUIRED)), "")
    return F.when(dataset == "", F.lit(os.path.basename(top))).otherwise(dataset)


def _fields(line: Column) -> Column:
    """How many fields a CSV line has; commas within quotes don't count."""
    bare = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def read_by_header(spark: SparkSession, root: str, table: str, found: dict[str, list[str]],
                   columns: Sequence[str], empty_field_is_null: bool = False,
                   multi_line: bool = True) -> DataFrame:
    """Rows of a table's files with ``columns`` picked by header name, plus ``data_dir``
    and ``ingested_at`` (the file's modification time, when it landed).

    An unquoted empty field reads as '' by default; with ``empty_field_is_null``
    it reads as NULL while a quoted empty field ``""`` stays '', which keeps
    NULL and '' apart for files written that way. Files missing a column give
    NULL for it; validate first to reject them. A row with fewer fields than the
    header reads its unset fields as NULL, and further fields are left out.
    ``found`` gives each file's header.
    ``multi_line`` allows line breaks within quotes; without them, turn it off so
    that large files are split between tasks.
    """
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for f, h in found.items():
        groups[tuple(h)].append(f)
    plain, drop = is_plain(spark, root), drop_column(spark, root)
    out = None
    for header, group in sorted(groups.items()):
        if not header:
            continue
        unique = len(set(header)) == len(header) and "data_dir" not in header and all(header)
        names = list(header) if unique else [f"_c{i}" for i in range(len(header))]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        schema = schema.add("_ragged", T.StringType())
        if not plain:
            schema = schema.add("data_dir", T.StringType())
        df = (spark.read.options(**CSV_OPTIONS)
              .option("basePath", root if plain else os.path.join(root, table))
              .option("multiLine", multi_line).schema(schema).csv(group))
        named = {h: names[i] for i, h in reversed(list(enumerate(header)))}

        def pick(c: str):
            if c not in named:
                return F.lit(None).cast("string")
            value = F.col(f"`{named[c]}`")
            present = F.col("_ragged").isNull() | (_fields(F.col("_ragged")) > names.index(named[c]))
            return value if empty_field_is_null else F.coalesce(value, F.when(present, F.lit("")))
        df = df.select(drop.alias("data_dir"), *[pick(c).alias(c) for c in columns],
                       F.col("_metadata.file_modification_time").alias("ingested_at"))
        out = df if out is None else out.unionByName(df)
    if out is None:
        fields = [T.StructField("data_dir", T.StringType())] + [
            T.StructField(c, T.StringType()) for c in columns] + [
            T.StructField("ingested_at", T.TimestampType())]
        return spark.createDataFrame([], T.StructType(fields))
    return out


def write_csv_drops(df: DataFrame, folder: str, columns: Sequence[str]) -> None:
    """Write one CSV file per drop with a header in ``columns`` order."""
    (df.select("data_dir", *columns).repartition("data_dir").write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").options(**WRITE_OPTIONS)
       .partitionBy("data_dir").csv(folder))


def data_lines(spark: SparkSession, root: str, table: str, files: Sequence[str]) -> DataFrame:
    """Non-blank lines after the header per file: (file name, data_dir, lines)."""
    if not files:
        return spark.createDataFrame([], "file string, data_dir string, lines bigint")
    text = spark.read.option("basePath", root if is_plain(spark, root) else os.path.join(root, table)) \
        .text(list(files))
    return (text.select(F.col("_metadata.file_name").alias("file"),
                        drop_column(spark, root).alias("data_dir"), "value")
            .groupBy("file", "data_dir")
            .agg((F.count_if(F.trim("value") != "") - 1).alias("lines")))


def missing_columns(spark: SparkSession, root: str,
                    found: dict[str, dict[str, list[str]]] | None = None) -> DataFrame:
    """Per drop, required columns absent from a file with data lines, as 'file.column'.

    Tables and columns are listed in their required order. Only files that lack a column
    are searched for data lines. ``found`` gives the headers of each table's files, if known.
    """
    rows, lines = [], None
    for rank, (table, cols) in enumerate(REQUIRED.items()):
        drops = table_files(spark, root, table)
        short = set()
        for f, h in (found[table] if found else headers(spark, list(drops))).items():
            for i, c in enumerate(cols):
                if c not in (h or []):
                    short.add(f)
                    rows.append((os.path.basename(f), drops[f], table, rank, i, f"{table}.{c}"))
        counted = data_lines(spark, root, table, sorted(short)).withColumn("tbl", F.lit(table))
        lines = counted if lines is None else lines.unionByName(counted)
    present = landed_drops(spark, root)
    gaps = spark.createDataFrame(rows, "file string, data_dir string, tbl string, t int, c int, missing string")
    gaps = (gaps.join(lines.where(F.col("lines") > 0), ["file", "data_dir", "tbl"])
            .groupBy("data_dir").agg(F.array_sort(F.collect_set(F.struct("t", "c", "missing")))
                                     .alias("_gaps")))
    joined = F.concat_ws(",", F.transform(F.coalesce("_gaps", F.array()), lambda s: s["missing"]))
    return (present.join(gaps, "data_dir", "left")
            .select("data_dir", joined.alias("missing_columns"),
                    (joined == F.lit("")).alias("ok")))


def land(spark: SparkSession, root: str, table: str, empty_field_is_null: bool = False,
         found: dict[str, list[str]] | None = None) -> DataFrame:
    """A landed table's lines by header name, with ``data_dir`` from the folder.

    ``found`` gives the headers of the table's files, if known.
    """
    found = headers(spark, list(table_files(spark, root, table))) if found is None else found
    return read_by_header(spark, root, table, found, REQUIRED[table], empty_field_is_null)


def landing_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per drop: lines of each file, lines with an invalid timestamp, timestamps_ok."""
    def counts(df: DataFrame, name: str, ts: str) -> DataFrame:
        return df.groupBy("data_dir").agg(F.count(F.lit(1)).alias(name),
                                          F.count_if(R.is_bad_instant(ts)).alias(f"{name}_bad"))
    o = counts(orders, "order_lines", "order_ts")
    p = counts(payments, "payment_lines", "paid_ts")
    zero = F.lit(0).cast("bigint")
    bad = F.coalesce("order_lines_bad", zero) + F.coalesce("payment_lines_bad", zero)
    return o.join(p, "data_dir", "full").select(
        "data_dir", F.coalesce("order_lines", zero).alias("order_lines"),
        F.coalesce("payment_lines", zero).alias("payment_lines"),
        bad.alias("bad_timestamp_lines"), (bad == 0).alias("timestamps_ok"))


def write_raw_layer(df: DataFrame, table: str, folder: str) -> None:
    """Write landed lines per drop with the timestamp typed as an instant.

    The original text is kept beside it, so an unreadable value stays visible.
    """
    ts = TIMESTAMP_COLUMN[table]
    typed = df.withColumn(f"{ts}_text", F.col(ts)).withColumn(ts, R.parse_instant(ts))
    (typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("data_dir").parquet(folder))


def drop_names(spark: SparkSession, root: str) -> list[str]:
    """Every drop with a landed file, header-only files included; an empty folder is one drop."""
    names = {name for table in REQUIRED for name in table_files(spark, root, table).values()}
    return sorted(names - {None}) or [os.path.basename(_root_path(spark, root))]


def landed_drops(spark: SparkSession, root: str) -> DataFrame:
    """Every drop with a landed file (one row per drop)."""
    return spark.createDataFrame([(n,) for n in drop_names(spark, root)], "data_dir string")
