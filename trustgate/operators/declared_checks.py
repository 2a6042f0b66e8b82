"""Data checks for any table, compiled from a list of declarations.

All checks of a table that look at single rows or count distinct keys share one aggregate. A check
never stops the others, and a table or group without rows passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Check(NamedTuple):
    """One declared check. ``name``, if given, labels its results."""

    check_type: str
    table: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()
    other: tuple[str, str] = ("", "")
    name: str = ""


def unique(table: str, *columns: str, name: str = "") -> Check:
    """Every row has its own combination of values, none of them NULL."""
    return Check("unique", table, columns, name=name)


def accepted(table: str, column: str, values: Sequence[str], name: str = "") -> Check:
    """Every value that is not NULL is one of ``values``."""
    return Check("accepted", table, (column,), tuple(values), name=name)


def not_blank(table: str, column: str, name: str = "") -> Check:
    """No value is NULL or ''."""
    return Check("not_blank", table, (column,), name=name)


def known(table: str, column: str, other_table: str, other_column: str, name: str = "") -> Check:
    """Every value that is not NULL occurs in a column of another table."""
    return Check("known", table, (column,), other=(other_table, other_column), name=name)


def _measure(check: Check) -> Column:
    """Distinct combinations for ``unique``, else the number of bad rows."""
    if check.check_type == "unique":
        return F.count_distinct(*check.columns)
    value = F.col(check.columns[0])
    if check.check_type == "accepted":
        return F.count_if(~value.isin(*check.values))
    if check.check_type == "not_blank":
        return F.count_if(value.isNull() | (value == ""))
    raise ValueError(f"unknown check type: {check.check_type}")


def _result(check: Check, measure: str) -> Column:
    if check.check_type == "unique":
        passed, details = F.col("_total") == F.col(measure), F.format_string("total=%d, distinct=%d", "_total", measure)
    else:
        passed, details = F.col(measure) == 0, F.format_string("bad_rows=%d", measure)
    return F.struct(
        F.lit(check.check_type).alias("check_type"), F.lit(check.table).alias("table_name"),
        F.lit(",".join(check.columns)).alias("column_names"), F.lit(check.name).alias("test_name"),
        passed.alias("passed"), details.alias("details"))


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check], groups: DataFrame | None = None
               ) -> DataFrame:
    """Run ``checks`` over ``tables``: one row per check, or per check and row of ``groups``.

    ``groups`` has the columns that split each table into parts checked on their own, such as one
    row per landing drop; a part without rows passes. The other table of a ``known`` check
    is never split. Columns: those of ``groups``, check_type, table_name, column_names, test_name, passed,
    details ('total=N, distinct=M' for ``unique``, else 'bad_rows=N').
    """
    by = [] if groups is None else groups.columns

    def complete(counts: DataFrame, names: Sequence[str]) -> DataFrame:
        joined = counts if groups is None else groups.join(counts, by, "left")
        return joined.select(*by, *[F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in names])

    parts = []
    for table in dict.fromkeys(check.table for check in checks):
        own = [c for c in checks if c.table == table and c.check_type != "known"]
        if own:
            names = [f"_{i}" for i in range(len(own))]
            counts = tables[table].groupBy(*by).agg(
                F.count("*").alias("_total"), *[_measure(c).alias(n) for c, n in zip(own, names, strict=True)])
            rows = F.array(*[_result(c, n) for c, n in zip(own, names, strict=True)])
            parts.append(complete(counts, ["_total", *names]).select(*by, F.inline(rows)))
    for check in checks:
        if check.check_type == "known":
            # Equal values are counted first, so that a frequent one is joined once.
            values = tables[check.table].groupBy(*by, F.col(check.columns[0]).alias("_value")).count()
            others = tables[check.other[0]].select(F.col(check.other[1]).alias("_value")).distinct()
            bad = (values.where("_value is not null").join(others, "_value", "left_anti")
                   .groupBy(*by).agg(F.sum("count").alias("_bad")))
            parts.append(complete(bad, ["_bad"]).select(*by, F.inline(F.array(_result(check, "_bad")))))
    return reduce(DataFrame.unionByName, parts)
