"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint is the k smallest hashes of a text's distinct shingles. Fingerprints of
parts merge into that of the whole, and two of them estimate how alike their texts
are, how much of one lies in the other and how many shingles each has.
Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, size: int = SIZE, width: int = SHINGLE_WORDS) -> Column:
    """Return the ``size`` smallest shingle hashes, ascending.

    Words are separated by white space. A text of fewer than ``width`` words is one
    shingle; a text without words, or null, has an empty fingerprint.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def shingles(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(found) - width, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(width))))

    # A one-element array binds the words to a variable, so that they are split once.
    hashes = F.flatten(F.transform(F.array(words), lambda w: F.when(
        F.size(w) > 0, shingles(w)).otherwise(F.array().cast("array<bigint>"))))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(left: Column, right: Column, size: int = SIZE) -> Column:
    """Return the fingerprint of two parts' shingles together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def distinct_shingles(found: Column, size: int = SIZE) -> Column:
    """Estimate the number of distinct shingles; exact below ``size``."""
    reach = (F.element_at(found, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(found) < size, F.size(found).cast("double")).otherwise((size - 1) / reach)


def resemblance(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimate the Jaccard similarity, 0 to 1; two texts without words are alike."""
    both = merge(left, right, size)
    shared = F.size(F.array_intersect(F.array_intersect(both, left), right))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def containment(part: Column, whole: Column, size: int = SIZE) -> Column:
    """Estimate the share of ``part``'s shingles that ``whole`` has, 0 to 1."""
    union = distinct_shingles(merge(part, whole, size), size)
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.least(
        F.lit(1.0), resemblance(part, whole, size) * union / distinct_shingles(part, size)))


def as_text(found: Column) -> Column:
    """Write a fingerprint as hexadecimal numbers joined by commas."""
    return F.array_join(F.transform(found, lambda h: F.lower(F.hex(h))), ",")


def with_next(rows: DataFrame, key: str, values: list[str], order: str) -> DataFrame:
    """Add column ``next``: ``values`` of the row after each one, by descending ``key``.

    After the last row comes the first. Rows with equal keys follow each other by
    ``order``; null keys come last. Rows are dealt into ranges of the key, and a copy of each range's
    first row closes the range before it, so no task sees more than one range.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    edges = rows.select(F.percentile_approx(key, F.array(*map(F.lit, shares or [0.5])))).first()[0]
    edges = F.array(*(F.lit(edge) for edge in sorted(set(edges or [0]))))
    place = F.coalesce(F.size(F.filter(edges, lambda edge: edge <= F.col(key))), F.lit(-1))
    place = F.when(F.col(key).isNull(), F.lit(-1)).otherwise(place)
    rank = F.struct(F.col(key), F.col(order))
    heads = sorted(rows.select(place.alias("range"), rank.alias("rank")).groupBy("range")
                   .agg(F.max("rank").alias("rank")).collect(), reverse=True)
    if not heads:
        return rows.withColumn("next", F.struct(*values))
    closes = [(head.range, head.rank[0], head.rank[1], heads[i - 1].range)
              for i, head in enumerate(heads)]
    kinds = dict(rows.dtypes)
    first = F.broadcast(spark.createDataFrame(  # one row for each range
        closes, f"_range int, _key {kinds[key]}, _order {kinds[order]}, _closes int"))
    is_first = F.col(key).eqNullSafe(F.col("_key")) & F.col(order).eqNullSafe(F.col("_order"))
    copies = (rows.withColumn("_range", place).join(first, "_range")
              .withColumn("_copy", F.explode(F.when(is_first, F.array(F.lit(False), F.lit(True)))
                                             .otherwise(F.array(F.lit(False)))))
              .withColumn("_range", F.when(F.col("_copy"), F.col("_closes")).otherwise(F.col("_range"))))
    window = Window.partitionBy("_range").orderBy(
        "_copy", F.desc_nulls_last(key), F.desc_nulls_last(order))
    return (copies.withColumn("next", F.lead(F.struct(*values)).over(window)).where(~F.col("_copy"))
            .drop("_range", "_key", "_order", "_closes", "_copy"))


def fingerprint_report(documents: DataFrame) -> DataFrame:
    """Fingerprint every document, and measure the fingerprints on edited texts.

    The edited text is the document with its second half replaced by the start of the next
    document (by descending doc_id). Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness to the edited text and
    to the next document) and n_shingles (estimated).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash"))
    rows = rows.withColumn("sketch", sketch(F.col("text")))
    rows = with_next(rows, "doc_id", ["text", "sketch"], "hash").withColumn("n_chars", F.length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars") - half),
                      F.substring(F.col("next.text"), F.lit(1), half))
    rows = (rows.select("doc_id", "n_chars", "sketch", F.col("next.sketch").alias("next_sketch"),
                        edited.alias("edited"))
            .withColumn("edited_sketch", sketch(F.col("edited"))))
    return rows.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("n_shingles"))
