"""Column rules shared by every stage: key blankness, instants, amounts, statuses.

All rules are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money type of staged amounts, and the types of sums and differences of it.
MONEY = T.DecimalType(18, 6)
MONEY_SUM = T.DecimalType(28, 6)
MONEY_DELTA = T.DecimalType(29, 6)
RATIO = T.DecimalType(38, 9)
TOLERANCE = T.DecimalType(9, 6)

# ISO 8601 date-time with a UTC offset: 'Z' or +HH:MM / -HH:MM, optional fraction.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

# A well-formed amount: optional sign, digits with an optional fraction, an
# optional exponent, and surrounding whitespace.
AMOUNT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Accepted normalised statuses per source table.
ACCEPTED_ORDER_STATUS = ("PAID", "CANCELLED")
ACCEPTED_PAYMENT_STATUS = ("PAID", "REFUND")
PAID = "PAID"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for NULL or '' keys. Whitespace-only keys are not blank."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def parse_instant(c: str | Column) -> Column:
    """The UTC instant of an ISO 8601 text with offset, NULL when NULL or invalid.

    The pattern fixes the shape; the cast, which is much faster than a datetime format,
    rejects impossible dates, times and offsets.
    """
    c = col(c)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast(T.TimestampType()))


def is_bad_instant(c: str | Column) -> Column:
    """True for a non-NULL text that is not a valid instant ('' included)."""
    c = col(c)
    return c.isNotNull() & parse_instant(c).isNull()


def is_malformed_amount(c: str | Column, dtype: T.DecimalType = MONEY) -> Column:
    """True for amount text that is neither blank nor a number that fits ``dtype``."""
    c = col(c)
    return (~is_blank(c)) & (~c.rlike(AMOUNT_PATTERN) | c.try_cast(dtype).isNull())


def parse_amount(c: str | Column, dtype: T.DecimalType = MONEY) -> Column:
    """Parse amount text: NULL or '' is 0; malformed text gives NULL, never 0."""
    c = col(c)
    return F.when(is_blank(c), F.lit(0).cast(dtype)).otherwise(
        F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(dtype)))


def amount_text(c: str | Column) -> Column:
    """The raw amount as shown in messages: trimmed, or '0' when blank."""
    c = col(c)
    return F.when(is_blank(c), F.lit("0")).otherwise(F.regexp_replace(c, r"^\s+|\s+$", ""))


def normalise_status(c: str | Column) -> Column:
    """Full Unicode upper-casing without trimming ('paid ' stays distinct)."""
    return F.upper(col(c))


def plain_number(c: str | Column) -> Column:
    """Render a decimal without trailing fractional zeros or a trailing point."""
    text = col(c).cast("string")
    return F.when(text.contains("."),
                  F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
                  ).otherwise(text)


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
