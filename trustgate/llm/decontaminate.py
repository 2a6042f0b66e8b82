"""Find benchmark items inside documents by a prefix-filtered set join.

A window is a run of consecutive item words (the whole item if it is shorter). A document
contains a window only if it contains all of the window's shingles, so it is enough to
look up one necessary shingle of each: the one that is rarest in the corpus. A
match must leave room for the rest of the window within the document; then
all words are compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgate.llm.tables import merge_over_tasks
from trustgate.llm.tokens import (
    Tokens,
    byte_table,
    row_slices,
    shingle_hashes,
    text_bytes,
    tokenize,
)
from trustgate.session import checkpointed, ship_package

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
BLOCK_BYTES = 8 << 20  # benchmark text indexed at a time; each further block is one more pass

_WORD_BYTES = byte_table(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))
_FILTER_BITS = np.uint64((1 << 20) - 1)


class Windows(NamedTuple):
    """Windows of some items: their words and the shingle to look each window up by."""

    item_ids: list[str]
    words: np.ndarray  # word hashes of all items in a row
    starts: np.ndarray  # first word of each window
    lengths: np.ndarray
    items: np.ndarray  # each window's index into item_ids
    keys: np.ndarray  # hash of the window's necessary shingle
    places: np.ndarray  # the shingle's place in the window


def _tokens(texts: pa.Array):
    data, offsets = text_bytes(texts)
    for first, last in row_slices(offsets):
        yield tokenize(data[offsets[first]:offsets[last]],
                       offsets[first:last + 1] - offsets[first], _WORD_BYTES)


def _shingles(tokens: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of exactly ``width`` words with the word each starts at."""
    if len(tokens.hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = Tokens(tokens.hashes, tokens.starts, tokens.ends, np.array([0, len(tokens.hashes)]))
    hashes, _ = shingle_hashes(whole, width)
    inside = np.ones(len(hashes), bool)
    for end in tokens.row_starts[1:-1]:
        inside[max(0, end - width + 1):end] = False
    return hashes[inside], np.flatnonzero(inside)


def index_windows(items: list[tuple[str, str]], documents: DataFrame) -> Windows:
    """Cut items into windows and choose each window's rarest shingle over all documents."""
    texts = pa.array([text for _, text in items], pa.large_string())
    data, offsets = text_bytes(texts)
    tokens = tokenize(data, offsets, _WORD_BYTES)
    counts = np.diff(tokens.row_starts)
    lengths = np.minimum(counts, WINDOW_WORDS)
    windows = np.where(counts > 0, counts - lengths + 1, 0)
    owner = np.repeat(np.arange(len(items)), windows)
    before = np.concatenate(([0], np.cumsum(windows)[:-1])) if len(items) else windows
    starts = np.arange(windows.sum()) - np.repeat(before - tokens.row_starts[:-1], windows)
    lengths = lengths[owner]

    shingles = {w: _shingles(tokens, w) for w in range(1, SHINGLE_WORDS + 1)}
    known = np.unique(np.concatenate([hashes for hashes, _ in shingles.values()]))
    frequency = _count_shingles(known, documents)
    keys, places = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int64)
    for width, (hashes, at) in shingles.items():
        mine = np.flatnonzero(np.minimum(lengths, SHINGLE_WORDS) == width)
        if not len(mine):
            continue
        hash_at = np.zeros(len(tokens.hashes) + SHINGLE_WORDS, np.uint64)
        hash_at[at] = hashes
        best = np.full(len(mine), np.inf)
        for place in range(WINDOW_WORDS - width + 1):
            fits = place + width <= lengths[mine]
            key = hash_at[np.minimum(starts[mine] + place, len(hash_at) - 1)]
            spot = np.minimum(np.searchsorted(known, key), len(known) - 1)
            rarer = fits & (frequency[spot] < best)
            best[rarer] = frequency[spot][rarer]
            keys[mine[rarer]], places[mine[rarer]] = key[rarer], place
    order = np.argsort(keys, kind="stable")
    return Windows([item for item, _ in items], tokens.hashes, starts[order], lengths[order],
                   owner[order], keys[order], places[order])


def _filter(keys: np.ndarray) -> np.ndarray:
    """A bit table that holds no key's low bits unless the key may be among ``keys``."""
    table = np.zeros(int(_FILTER_BITS) + 1, bool)
    table[(keys & _FILTER_BITS).astype(np.int64)] = True
    return table


def _count_shingles(known: np.ndarray, documents: DataFrame) -> np.ndarray:
    """Count each known shingle over all documents."""
    if not len(known):
        return np.zeros(1)
    maybe = _filter(known)

    def fill(tables: dict[str, np.ndarray], batch: pa.RecordBatch) -> None:
        for tokens in _tokens(batch.column(0)):
            for width in range(1, SHINGLE_WORDS + 1):
                hashes, _ = _shingles(tokens, width)
                hashes = hashes[maybe[(hashes & _FILTER_BITS).astype(np.int64)]]
                spots = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                tables["counts"] += np.bincount(spots[known[spots] == hashes], minlength=len(known))

    return merge_over_tasks(documents.select("text"), fill,
                            {"counts": (len(known), np.float64)})["counts"]


def find_windows(tokens: Tokens, index: Windows, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word and the window of every occurrence of an indexed window."""
    firsts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for width in range(1, SHINGLE_WORDS + 1):
        hashes, at = _shingles(tokens, width)
        near = maybe[(hashes & _FILTER_BITS).astype(np.int64)]
        hashes, at = hashes[near], at[near]
        low = np.searchsorted(index.keys, hashes, "left")
        count = np.searchsorted(index.keys, hashes, "right") - low
        window = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
        first = np.repeat(at, count) - index.places[window]
        row = np.searchsorted(tokens.row_starts, np.repeat(at, count), "right") - 1
        fits = ((np.minimum(index.lengths[window], SHINGLE_WORDS) == width)
                & (first >= tokens.row_starts[row])
                & (first + index.lengths[window] <= tokens.row_starts[row + 1]))
        first, window = first[fits], window[fits]
        for step in range(WINDOW_WORDS):
            inside = step < index.lengths[window]
            same = tokens.hashes[np.where(inside, first + step, first)] == index.words[
                index.starts[window] + np.where(inside, step, 0)]
            same |= ~inside
            first, window = first[same], window[same]
        firsts.append(first)
        found.append(window)
    return np.concatenate(firsts), np.concatenate(found)


_MARKS = "struct<n_words:long,covered:array<long>,items:array<string>>"


def _marker(index: Windows):
    """A function that adds an index's matches to what earlier indexes covered."""
    maybe = _filter(index.keys)

    @F.arrow_udf(_MARKS)
    def mark(texts: pa.Array, before: pa.Array) -> pa.Array:
        words, covered, items = [], [], []
        earlier = iter(before.to_pylist())
        for tokens in _tokens(texts):
            first, window = find_windows(tokens, index, maybe)
            change = np.zeros(len(tokens.hashes) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + index.lengths[window], -1)
            hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            row = np.searchsorted(tokens.row_starts, first, "right") - 1
            pairs = np.unique(np.stack((row, index.items[window])), axis=1)
            hit_ends = np.searchsorted(hit, tokens.row_starts)
            pair_ends = np.searchsorted(pairs[0], np.arange(len(tokens.row_starts)))
            for r, start in enumerate(tokens.row_starts[:-1]):
                old = next(earlier) or {"covered": [], "items": []}
                own = (hit[hit_ends[r]:hit_ends[r + 1]] - start).tolist()
                ids = [index.item_ids[i] for i in pairs[1, pair_ends[r]:pair_ends[r + 1]]]
                words.append(int(tokens.row_starts[r + 1] - start))
                covered.append(sorted({*own, *old["covered"]}))
                items.append(sorted({*ids, *old["items"]}))
        return pa.StructArray.from_arrays(
            [pa.array(words, pa.int64()), pa.array(covered, pa.list_(pa.int64())),
             pa.array(items, pa.list_(pa.string()))], ["n_words", "covered", "items"])

    return mark


def mark_contamination(documents: DataFrame, benchmark: DataFrame, column: str = "benchmark") -> DataFrame:
    """Add a struct column on the benchmark words of each document's text.

    ``benchmark`` has item_id and text; items without an id or without words are
    ignored. The struct has n_words, n_hit (words inside any occurrence of a window), items (ids
    of the items found, sorted) and contaminated: whether hits are at least a
    twentieth of the words. A null text has no words. All columns and rows of
    ``documents`` stay; ``column`` must not be among them.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    result = documents.withColumn(column, F.lit(None).cast(_MARKS))
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = index_windows([tuple(row) for row in sorted(mine.collect())], documents)
        result = result.withColumn(column, _marker(index)("text", column))
        if block + 1 < blocks:  # one index at a time in a task's memory
            result = checkpointed(result)
    found = F.col(column)
    hits = F.size(found["covered"]).cast("long")
    return result.withColumn(column, F.struct(
        found["n_words"].alias("n_words"), hits.alias("n_hit"), found["items"].alias("items"),
        ((hits > 0) & (20 * hits >= found["n_words"])).alias("contaminated")))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return doc_id, n_words, n_hit, n_items, items_sha256 and contaminated per document.

    items_sha256 is the digest of the found item ids, sorted as strings and joined by commas.
    """
    found = mark_contamination(documents.select("doc_id", "text"), benchmark, "found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), "found.contaminated")
