"""Hard negatives for contrastive training, found through an inverted multi-index.

Two codebooks, one for each half of a vector, split the vectors into cells. No vector of a cell
can score higher with an anchor than the sum of its halves' bounds: codeword score plus radius times
the anchor's length. A heap visits the cells by falling bound and stops once the bound
shows that no later cell can add to the result, so the result is exact.

Rows are dealt in blocks, each with cells of its own, and every block answers all
anchors. Only an anchor's few best rows leave a block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustgate.llm.vectors import integer_vectors
from trustgate.operators.ordering import top_n_per_group
from trustgate.session import checkpointed, ship_package

POSITIVES, NEGATIVES = 5, 10
LOW_PERCENT, HIGH_PERCENT = 30, 90  # a negative's score, as a share of the positive's
CODEWORDS = 16  # per half
SAMPLE_ROWS = 20_000  # the codebooks are fitted on so many rows at most
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 2_048
_STEP_ROWS = 2_048  # rows scored between two looks at the bound
_FOUND = "anchor_id long, goal long, vec_id long, score long"
_RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
           "negative_score long")


def fit_codebook(points: np.ndarray, size: int = CODEWORDS, rounds: int = 10) -> np.ndarray:
    """Find codewords for ``points`` by k-means, starting from distinct points."""
    distinct = np.unique(points, axis=0)
    words = distinct[np.linspace(0, len(distinct) - 1, min(size, len(distinct))).astype(int)]
    for _ in range(rounds):
        codes = _nearest(points, words)
        for code in np.unique(codes):
            words[code] = points[codes == code].mean(axis=0)
    return words


def _nearest(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words ** 2).sum(axis=1) - 2 * points @ words.T, axis=1)


class CellIndex:
    """A block of vectors in cells; a cell's vectors lie side by side."""

    def __init__(self, vectors: np.ndarray, codebooks: list[np.ndarray]):
        middle = codebooks[0].shape[1]
        self.cuts = (slice(0, middle), slice(middle, None))
        self.words, self.radii, codes = codebooks, [], []
        for cut, words in zip(self.cuts, codebooks, strict=True):
            half = vectors[:, cut]
            codes.append(_nearest(half, words))
            radii = np.full(len(words), -np.inf)  # codewords without vectors are never visited
            np.maximum.at(radii, codes[-1], np.linalg.norm(half - words[codes[-1]], axis=1))
            self.radii.append(radii)
        cells = codes[0] * len(codebooks[1]) + codes[1]
        self.order = np.argsort(cells, kind="stable")
        self.vectors = vectors[self.order]
        count = len(codebooks[0]) * len(codebooks[1])
        self.starts = np.searchsorted(cells[self.order], np.arange(count + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, float, int, int]]:
        """Yield (upper bound, lower bound, start, end) of the cells by falling upper bound."""
        halves = []
        for cut, words, radii in zip(self.cuts, self.words, self.radii, strict=True):
            spread = np.linalg.norm(anchor[cut]) * np.maximum(radii, 0) * (1 + 1e-9) + 1e-3
            middle = words @ anchor[cut]
            order = np.argsort(-(middle + spread))
            order = order[radii[order] >= 0]
            halves.append((order.tolist(), (middle + spread)[order].tolist(),
                           (middle - spread)[order].tolist()))
        (first, high, low), (second, high2, low2) = halves
        heap = [(-high[0] - high2[0], 0, 0)] if first else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-high[i + 1] - high2[0], i + 1, 0))
            if j + 1 < len(second):
                heapq.heappush(heap, (-high[i] - high2[j + 1], i, j + 1))
            cell = first[i] * len(self.words[1]) + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, low[i] + low2[j], self.starts[cell], self.starts[cell + 1]


def search(index: CellIndex, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
           windows: list[tuple[int, int]], count: int) -> list[np.ndarray]:
    """Find for each window of scores the ``count`` best allowed rows within it.

    ``ids`` and ``allowed`` are in the index's order. Returns positions in it, by falling score,
    then by id, and the scores of all rows seen.
    """
    scores = np.full(len(ids), -np.inf)
    least, most = min(w[0] for w in windows), max(w[1] for w in windows)
    unseen = 0

    def certified(bound: float) -> bool:
        seen = scores[allowed & (scores >= max(least, bound))]
        return all(bound < low or np.count_nonzero((seen <= high) & (seen > bound)) >= count
                   for low, high in windows)

    for upper, lower, start, end in index.visit(anchor):
        if upper < least or (unseen >= _STEP_ROWS and certified(upper)):
            break
        if lower <= most:
            unseen = (0 if unseen >= _STEP_ROWS else unseen) + end - start
            scores[start:end] = index.vectors[start:end] @ anchor
    found = []
    for low, high in windows:
        inside = np.flatnonzero(allowed & (scores >= low) & (scores <= high))
        if len(inside) > count:
            edge = np.partition(scores[inside], len(inside) - count)[len(inside) - count]
            inside = inside[scores[inside] >= edge]
        found.append(inside[np.lexsort((ids[inside], -scores[inside]))][:count])
    return [*found, scores]


def _matrix(column: pa.ChunkedArray, length: int) -> np.ndarray:
    values = column.combine_chunks().flatten()
    return values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def _best_rows(rows: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], length: int,
               same_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows for every goal of every anchor, numbered by ``position``.

    ``anchors`` has anchor_id, label, x and goals: an array of (goal, low, high), the
    window of scores that count for a goal. Rows of the anchor's label count, or all others.
    """
    blocks = -(-rows.count() // BLOCK_ROWS)
    anchor_blocks = -(-anchors.count() // BLOCK_ANCHORS)

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(number, 1) - 1)))

    def block(name: str, number: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(max(number, 1))).cast("int")

    def answer(mine: pa.Table, asked: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if mine.num_rows and asked.num_rows:
            index = CellIndex(_matrix(mine["x"], length), codebooks)
            ids, labels = (mine[c].to_numpy()[index.order] for c in ("vec_id", "label"))
            for anchor_id, label, x, goals in zip(
                    *(asked[c].to_pylist() for c in ("anchor", "anchor_label")), _matrix(asked["anchor_x"], length),
                    asked["goals"].to_pylist(), strict=True):
                allowed = ((labels == label) == same_label) & (ids != anchor_id)
                *found, scores = search(index, ids, allowed, x, [(g["low"], g["high"]) for g in goals], count)
                for goal, places in zip(goals, found, strict=True):
                    out[0] += [anchor_id] * len(places)
                    out[1] += [goal["goal"]] * len(places)
                    out[2] += ids[places].tolist()
                    out[3] += scores[places].astype(np.int64).tolist()
        return pa.table([pa.array(c, pa.int64()) for c in out], names=["anchor_id", "goal", "vec_id", "score"])

    dealt = rows.select("vec_id", "label", "x", block("vec_id", blocks).alias("rows"),
                        every(anchor_blocks).alias("asked"))
    asked = anchors.select(
        F.col("anchor_id").alias("anchor"), F.col("label").alias("anchor_label"), F.col("x").alias("anchor_x"),
        "goals", block("anchor_id", anchor_blocks).alias("asked"), every(blocks).alias("rows"))
    found = dealt.groupBy("rows", "asked").cogroup(asked.groupBy("rows", "asked")).applyInArrow(answer, _FOUND)
    return top_n_per_group(found, ["anchor_id", "goal"], [F.desc("score"), F.asc("vec_id")], count)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Return the hardest negatives for each anchor and each of its positives.

    ``embeddings`` has vec_id (an integer), label (an integer) and embedding. An anchor's positives are
    the five other rows of its label that score highest with it. A pair's negatives are the ten
    rows of other labels with the highest scores among those from 30 to 90 percent of the
    positive's. Scores are inner products of ``integer_vectors``; ties go to the lesser vec_id.

    Rows without vec_id, label or a usable vector take no part, and of rows that share a vec_id only one
    does (least label, then least vector). Pairs with a negative score have no such rows.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows, length = integer_vectors(embeddings.where("vec_id is not null and label is not null"),
                                   F.col("vec_id").cast("long").alias("vec_id"),
                                   F.col("label").cast("long").alias("label"))
    if not length:
        return spark.createDataFrame([], _RESULT)
    rows = checkpointed(rows.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row"))
                        .select("vec_id", "row.label", "row.x"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("x").toPandas()["x"]
    points = np.array(sample.tolist(), np.float64).reshape(len(sample), length)
    middle = (length + 1) // 2
    codebooks = [fit_codebook(half) for half in (points[:, :middle], points[:, middle:])]

    anchors = rows.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    everything = F.struct(F.lit(0).cast("long").alias("goal"), F.lit(-2**62).alias("low"),
                          F.lit(2**62).alias("high"))
    positives = _best_rows(rows, anchors.withColumn("goals", F.array(everything)), codebooks, length,
                           True, POSITIVES)
    positives = checkpointed(positives.where("score >= 0").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    goals = positives.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("positive_id").alias("goal"),
        F.expr(f"({LOW_PERCENT} * positive_score + 99) div 100").alias("low"),
        F.expr(f"({HIGH_PERCENT} * positive_score) div 100").alias("high"))).alias("goals"))
    negatives = _best_rows(rows, anchors.join(goals, "anchor_id"), codebooks, length, False, NEGATIVES)
    return (negatives.withColumnRenamed("goal", "positive_id").join(positives, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", F.col("position").cast("int").alias("rank"),
                    F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
