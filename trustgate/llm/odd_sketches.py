"""Near-duplicate documents by MinHash bands, odd sketches and a last look at the full sets.

Every document gets MinHash samples of its word shingles. Documents that agree on a whole band of
samples are candidates. The samples are also folded into an odd sketch: a bitmap that holds for
each bit whether an odd number of samples fell on it. The bits in which two sketches differ
tell how many samples differ, most precisely for very similar documents, so most
false candidates end there. Only the full sets decide.

1. Each candidate is compared with one other: that of least id with which it shares most bands.
   This joins nearly all copies of a text, in time proportional to their number.
2. Candidates that share a band but are not joined yet are compared with each other. The largest
   joined part of a group is not compared with itself, and large groups are split by size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgate.llm.components import connected_components
from trustgate.llm.tokens import mix, row_slices, shingle_hashes, text_bytes, tokenize
from trustgate.session import checkpointed, ship_package

SHINGLE_WORDS = 3
PERCENT = 85  # least Jaccard similarity
BANDS, BAND_SAMPLES = 36, 5  # at the least similarity a pair is missed once in 10**9
SKETCH_BITS = 1024
BLOCK_SHINGLES = 2_000_000  # shingles of one side of a comparison task

_SAMPLES = BANDS * BAND_SAMPLES
# So many samples differ between linked documents at most (six standard deviations above the
# mean). Each differing sample changes two bits at most.
_SHARE = PERCENT / 100
MOST_BITS = int(2 * (_SAMPLES * (1 - _SHARE) + 6 * (_SAMPLES * _SHARE * (1 - _SHARE)) ** 0.5))

_FACTORS = np.random.default_rng(85).integers(1, 2**63, (2, _SAMPLES), dtype=np.uint64) | np.uint64(1)
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_KINDS = np.ones(256, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_SET = "set_id long, size long, sketch binary, shingles binary"


def _shingles(texts: pa.Array):
    """Yield the shingle hashes of runs of texts, with row offsets."""
    data, offsets = text_bytes(texts)
    for first, last in row_slices(offsets):
        tokens = tokenize(data[offsets[first]:offsets[last]],
                          offsets[first:last + 1] - offsets[first], _BYTES, _KINDS)
        yield shingle_hashes(tokens, SHINGLE_WORDS)


def _set_id(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].view(np.int64))


def min_hashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sample every set: one row of minima per set, one column per hash function."""
    samples = np.empty((len(starts), _SAMPLES), np.uint64)
    for i in range(_SAMPLES):
        samples[:, i] = np.minimum.reduceat(hashes * _FACTORS[0, i] + _FACTORS[1, i], starts)
    return samples


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold samples into parity bitmaps, one row of bytes per set."""
    places = mix(samples + np.arange(_SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    places = (places % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    counts = np.bincount(places.ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).reshape(len(samples), -1)


def _band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(samples), 1), np.uint64)
    for step in range(BAND_SAMPLES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + samples[:, step::BAND_SAMPLES])
    return keys.view(np.int64)


def describe(documents: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles, set_id and bands; the last two are null without shingles."""
    def rows(batches):
        for batch in batches:
            sizes, ids, bands = [], [], []
            for hashes, offsets in _shingles(batch.column(1)):
                sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                filled = np.diff(offsets) > 0
                keys = iter(_band_keys(min_hashes(hashes, offsets[:-1][filled])) if filled.any() else ())
                sizes += [len(s) for s in sets]
                ids += [_set_id(s) if len(s) else None for s in sets]
                bands += [next(keys) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "bands"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, n_shingles long, set_id long, bands array<long>")


def _full_sets(texts: DataFrame) -> DataFrame:
    """Return the sets of some texts, with their sketches; other sets of the same doc_id are left out."""
    def rows(batches):
        for batch in batches:
            out = [[], [], [], []]
            wanted = iter(batch.column(1).to_pylist())
            for hashes, offsets in _shingles(batch.column(0)):
                filled = np.diff(offsets) > 0
                sketches = iter(odd_sketches(min_hashes(hashes, offsets[:-1][filled])) if filled.any() else ())
                for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                    want, sketch = next(wanted), next(sketches) if start < end else None
                    shingles = np.unique(hashes[start:end])
                    if len(shingles) and _set_id(shingles) == want:
                        for column, value in zip(out, (want, len(shingles), sketch.tobytes(),
                                                       shingles.tobytes()), strict=True):
                            column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(out, (pa.int64(), pa.int64(), pa.binary(), pa.binary()),
                                                strict=True)], ["set_id", "size", "sketch", "shingles"])

    return texts.select("text", "set_id").mapInArrow(rows, _SET).dropDuplicates(["set_id"])


def linked(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Tell which sorted sets of shingles are similar enough to ``own``."""
    sizes = np.array([len(o) for o in others])
    joined = np.concatenate(others)
    shared = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
    both = np.add.reduceat(shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * both >= PERCENT * (len(own) + sizes - both)


def _linked_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the pairs (a, b) whose sketches and then sets are similar enough."""
    def rows(batches):
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(2, 6)]
            keep = []
            for sketch, other_sketch, shingles, other in zip(*columns, strict=True):
                bits = np.bitwise_count(np.frombuffer(sketch, np.uint64) ^ np.frombuffer(other_sketch, np.uint64))
                keep.append(bool(bits.sum() <= MOST_BITS and linked(
                    np.frombuffer(shingles, np.uint64), [np.frombuffer(other, np.uint64)])[0]))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "sketch", "other_sketch", "shingles", "other").mapInArrow(rows, "a long, b long")


def compare_group(labels: np.ndarray, minor: np.ndarray, sketches: np.ndarray,
                  sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Find links between sets of different labels, at least one of them ``minor``.

    Returns pairs of labels. Labels that are joined by then are not compared again.
    """
    _, roots = np.unique(labels, return_inverse=True)
    sizes, found = np.array([len(s) for s in sets]), []
    for one in np.flatnonzero(minor):
        near = np.flatnonzero((roots != roots[one]) & (
            100 * np.minimum(sizes, sizes[one]) >= PERCENT * np.maximum(sizes, sizes[one])))
        if len(near):
            near = near[np.bitwise_count(sketches[near] ^ sketches[one]).sum(axis=1) <= MOST_BITS]
        if len(near):
            near = near[linked(sets[one], [sets[i] for i in near])]
            found += [(int(labels[one]), int(label)) for label in np.unique(labels[near])]
            roots[np.isin(roots, roots[near])] = roots[one]
    return found


def local_stars(edges: DataFrame) -> DataFrame:
    """Replace the edges (a, b) of every task by stars that connect the same nodes.

    Each node is tied to the least one that the task's edges lead to. Nodes that many tasks share then mostly
    give equal edges.
    """
    def rows(batches):
        parent = {}

        def top(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                first, second = sorted((top(a), top(b)))
                parent[second] = first
        ends = [(node, top(node)) for node in list(parent)]
        ends = [(node, root) for node, root in ends if node != root]
        yield pa.RecordBatch.from_arrays(
            [pa.array([e[i] for e in ends], pa.int64()) for i in (0, 1)], ["a", "b"])

    return edges.select("a", "b").mapInArrow(rows, "a long, b long")


def follow(pointers: DataFrame) -> DataFrame:
    """Lead every ``a`` to the end of its chain of pointers (a, b), where each a has one and b < a."""
    while True:
        further = pointers.select(F.col("a").alias("b"), F.col("b").alias("further"))
        moved = checkpointed(pointers.join(further, "b", "left").select(
            "a", F.coalesce("further", "b").alias("b"), F.col("further").isNotNull().alias("moved")))
        pointers = moved.select("a", "b")
        if moved.where("moved").isEmpty():
            return pointers


def _links_within_groups(members: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare candidates that share a band but no label; return links between labels."""
    members = members.join(labels, "set_id")
    lows = members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")) \
        .where("low <> high").select("band", "low")
    open_sets = checkpointed(members.join(lows, "band").select("set_id", "label", "low")
                             .repartition("set_id").distinct())
    groups = connected_components(local_stars(open_sets.select(F.col("label").alias("a"), F.col("low").alias("b"))))
    placed = (open_sets.select("set_id", "label").distinct()
              .join(groups.select(F.col("node").alias("label"), F.col("component").alias("part")), "label")
              .join(sets.select("set_id", "size"), "set_id"))
    placed = checkpointed(placed)
    by_label = placed.groupBy("part", "label").agg(F.sum("size").alias("size"))
    shape = by_label.groupBy("part").agg(F.max_by("label", F.struct("size", "label")).alias("major"),
                                         F.max("size").alias("major_size"), F.sum("size").alias("all_size"))
    small = F.col("all_size") <= BLOCK_SHINGLES
    minors = F.when(small, 1).otherwise(F.ceil((F.col("all_size") - F.col("major_size")) / BLOCK_SHINGLES))
    majors = F.when(small, 0).otherwise(F.ceil(F.col("major_size") / BLOCK_SHINGLES))
    shape = shape.select("part", "major", minors.cast("int").alias("minors"), majors.cast("int").alias("majors"))
    # Blocks 0 to minors - 1 meet all blocks; the others hold the largest label and meet only those.
    spread = F.xxhash64("set_id")
    is_minor = (F.col("label") != F.col("major")) | (F.col("majors") == 0)
    placed = placed.join(shape, "part").select(
        "set_id", "label", "part", "minors", is_minor.alias("minor"),
        F.when(is_minor, F.pmod(spread, F.col("minors")))
         .otherwise(F.col("minors") + F.pmod(spread, F.greatest("majors", F.lit(1)))).cast("int").alias("block"),
        F.when(is_minor, F.col("minors") + F.col("majors")).otherwise(F.col("minors")).alias("meets"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))).select(
        "set_id", "label", "part", "minor", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
        found = compare_group(table["label"].to_numpy(), table["minor"].to_numpy(), sketches,
                              [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return placed.join(sets, "set_id").groupBy("part", "low", "high").applyInArrow(compare, "a long, b long")


def sketched_duplicates(documents: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every document.

    Documents link if they share 85 percent of their distinct three-word shingles; shorter texts are one
    shingle. component_id is the least doc_id that links lead to, and kept marks that document.
    Documents without words, and those without a doc_id (whose component_id is null), link with
    nothing. Rows that share a doc_id stay separate rows; extra columns are ignored.
    """
    ship_package(documents.sparkSession)
    described = checkpointed(describe(documents))
    known = described.where("set_id is not null and doc_id is not null")
    banded = known.select("set_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")) \
        .where("hub <> last").select("band", "hub")
    members = checkpointed(banded.join(hubs, "band").distinct())

    wanted = members.select("set_id").distinct()
    firsts = known.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    texts = firsts.join(wanted, "set_id").withColumnRenamed("first_id", "doc_id")
    sets = checkpointed(_full_sets(documents.select("doc_id", "text").join(texts, "doc_id")))

    votes = members.where("set_id <> hub").groupBy("set_id", "hub").count()
    stars = votes.groupBy("set_id").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub"))
    others = sets.select(F.col("set_id").alias("hub"), F.col("sketch").alias("other_sketch"),
                         F.col("shingles").alias("other"))
    links = _linked_pairs(stars.join(sets, "set_id").join(others, "hub").withColumnsRenamed(
        {"set_id": "a", "hub": "b"}))
    joined = follow(checkpointed(links))
    labels = checkpointed(wanted.join(joined, wanted.set_id == joined.a, "left").select(
        "set_id", F.coalesce("b", "set_id").alias("label")))

    last = connected_components(_links_within_groups(members.select("set_id", "band"), labels, sets))
    labels = labels.join(last, labels.label == last.node, "left").select(
        "set_id", F.coalesce("component", "label").alias("label"))
    firsts = firsts.join(labels, "set_id", "left").select(
        "set_id", "first_id", F.coalesce("label", "set_id").alias("label"))
    least = firsts.groupBy("label").agg(F.min("first_id").alias("least_id"))
    firsts = firsts.join(least, "label").select("set_id", "least_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("least_id", "doc_id"))
    return (described.join(firsts, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
