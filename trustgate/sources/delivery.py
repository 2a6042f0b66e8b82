"""What a landing folder delivered: which files are there, sound and new.

One Spark job reads every file line by line and reports per file. A file that cannot be
read, or not to its end, or that is not UTF-8, fails only its own drop. The report also tells
which files have line breaks within quotes, so that all others are read in parallel
parts, and gives each drop a digest of its lines that ignores their order.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustgate.sources import landing
from trustgate.sources.files import file_system

MISSING_FILE, UNREADABLE_FILE = "missing_file", "unreadable_file"

# Bytes by which a sound file may differ from its lines with a line end each: none, a last line
# without an end, and a byte order mark in either case.
_SOUND = (0, -1, 3, 2)


class LandedFile(NamedTuple):
    """One CSV file of a drop. ``digest`` is None where lines have to be read as records first."""

    table: str
    data_dir: str
    path: str
    header: list[str]
    readable: bool
    splittable: bool
    digest: str | None


def _key(path: str) -> str:
    """A file's path without scheme and host, as listings and readers write these differently."""
    return re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", path)


def _line_report(spark: SparkSession, paths: Iterable[str]) -> dict[str, tuple]:
    """Per file: (size, bytes read, lines not UTF-8, lines that need a record reader, lines, sum of hashes)."""
    # A file that fails while it is read yields the lines before the failure.
    text = (spark.read.option("lineSep", "\n").option("ignoreCorruptFiles", "true").text(list(paths))
            .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")))
    line = F.rtrim(F.col("value"), F.lit("\r"))
    # Within quotes, a line break leaves an odd number of quotes on the lines before and after it.
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    lone_return = F.contains(line, F.lit("\r"))
    only_blanks = F.rlike(line, F.lit(r"^[\x00-\x20]+\z"))
    rows = text.groupBy("path").agg(
        F.max("size"), F.sum(F.octet_length("value") + 1), F.count_if(~F.is_valid_utf8("value")),
        F.count_if((quotes % 2 != 0) | lone_return | only_blanks), F.count("*"),
        *_hash_sums(line))
    # One row per file, as many as the listing has.
    return {_key(unquote(row[0])): (*row[1:6], _hash_sum(*row[6:])) for row in rows.collect()}


def _hash_sums(*columns: Column | str) -> tuple[Column, Column]:
    """The sum of row hashes in two halves, as whole numbers add up much faster than decimals."""
    h = F.xxhash64(*columns)
    return F.sum(F.shiftright(h, 32)), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF)))


def _hash_sum(high: int, low: int) -> int:
    return (high << 32) + low


def landed_files(spark: SparkSession, root: str) -> list[LandedFile]:
    """Report on every CSV file of a landing folder."""
    drops = {table: landing.table_files(spark, root, table) for table in landing.REQUIRED}
    paths = [path for files in drops.values() for path in files]
    lines = _line_report(spark, paths) if paths else {}
    found = []
    for table, files in drops.items():
        headers = landing.headers(spark, list(files))
        for path, data_dir in files.items():
            header, report = headers[path], lines.get(_key(path))
            if report is None:  # an empty file, or one that cannot be opened
                jpath, fs = file_system(spark, path)
                readable = header is not None and fs.getFileStatus(jpath).getLen() == 0
                found.append(LandedFile(table, data_dir, path, header or [], readable, True,
                                        "" if readable else None))
                continue
            size, read, broken, records, count, total = report
            whole = size - read in _SOUND and header is not None
            found.append(LandedFile(table, data_dir, path, header or [], whole and not broken, not records,
                                    f"{count}:{total}" if whole and not records else None))
    return found


def delivery_faults(files: Iterable[LandedFile], drops: Iterable[str]) -> dict[str, tuple[str, int]]:
    """The drops that lack a table's file or have an unreadable one: reason and number of files."""
    by_drop = defaultdict(list)
    for file in files:
        by_drop[file.data_dir].append(file)
    faults = {}
    for drop in drops:
        missing = set(landing.REQUIRED) - {file.table for file in by_drop[drop]}
        unreadable = sum(not file.readable for file in by_drop[drop])
        if missing:
            faults[drop] = MISSING_FILE, len(missing)
        elif unreadable:
            faults[drop] = UNREADABLE_FILE, unreadable
    return faults


def drop_digests(spark: SparkSession, root: str, files: list[LandedFile]) -> dict[str, str | None]:
    """A digest of each drop's lines that is the same in any order of lines.

    Files with line breaks within quotes count by record. A drop with a file that could not be read
    to its end has no digest: it may read well next time.
    """
    parts, unknown = defaultdict(list), set()
    for file in files:
        if file.digest is not None:
            parts[file.data_dir].append(f"{file.table} {file.digest}")
        elif file.readable:
            parts[file.data_dir].append(f"{file.table} {file.header}")
        else:
            unknown.add(file.data_dir)
    for table, columns in landing.REQUIRED.items():
        records = {f.path: f.header for f in files if f.table == table and f.readable and f.digest is None}
        if records:
            rows = landing.read_by_header(spark, root, table, records, columns, empty_field_is_null=True)
            sums = rows.groupBy("data_dir").agg(
                F.count("*"), *_hash_sums(*columns))
            for drop, count, *halves in sums.collect():
                parts[drop].append(f"{table} records {count}:{_hash_sum(*halves)}")
    return {drop: None if drop in unknown else hashlib.md5("\n".join(sorted(found)).encode()).hexdigest()
            for drop, found in {**{d: [] for d in unknown}, **parts}.items()}


def read_delivery(spark: SparkSession, root: str, files: list[LandedFile], drops: list[str],
                  empty_field_is_null: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(orders_raw, payments_raw, drops that cannot be processed) of the landed ``files`` of ``drops``.

    The first two have the raw tables' columns and only rows of complete, readable drops. The third has
    one row per failed drop: data_dir, reason ('missing_file', 'unreadable_file' or
    'missing_column') and bad_lines, here the number of such files or columns.
    """
    faults = delivery_faults(files, drops)
    sound = [file for file in files if file.data_dir not in faults]
    tables = []
    for table, columns in landing.REQUIRED.items():
        parts = [landing.read_by_header(
            spark, root, table, {f.path: f.header for f in sound if f.table == table and f.splittable == plain},
            columns, empty_field_is_null, multi_line=not plain) for plain in (True, False)]
        tables.append(parts[0].unionByName(parts[1]).select(*columns, "data_dir", "ingested_at"))
    headers = {table: {f.path: f.header for f in sound if f.table == table} for table in landing.REQUIRED}
    lacking = landing.missing_columns(spark, root, headers).where(~F.col("ok")).select(
        "data_dir", F.lit("missing_column").alias("reason"),
        F.size(F.split("missing_columns", ",")).cast("bigint").alias("bad_lines"))
    failed = spark.createDataFrame([(drop, *fault) for drop, fault in sorted(faults.items())],
                                   "data_dir string, reason string, bad_lines bigint")
    return tables[0], tables[1], failed.unionByName(lacking)
