"""Exact n-gram Jaccard join that finds groups of near-duplicate documents.

Two documents link if their sets of word shingles have a Jaccard similarity of at least a
threshold. Then, under any order of all shingles, the first few of both sets must
meet. The join uses several such orders:

1. Shingles are counted over the corpus. Under the first order, by rarity, a document whose
   first shingles occur nowhere else has no partner; the others meet on their
   first shingles and form candidate groups.
2. Within a group, two documents are compared only if their first shingles also meet
   under further, random orders. All shared shingles then decide exactly.

Equal sets count as one throughout, and once two documents are known to be connected they are
not compared again, so a large group of copies costs little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgate.llm.components import connected_components
from trustgate.llm.tokens import mix, row_slices, shingle_hashes, text_bytes, tokenize
from trustgate.session import checkpointed, ship_package

SHINGLE_WORDS = 5
PERCENT = 80  # least Jaccard similarity
GROUP_SETS = 8_192  # sets compared in one task; larger groups are split into pairs of blocks

_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_KINDS = np.ones(256, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = 0


def _sets(texts: pa.Array):
    """Yield each text's distinct shingle hashes, sorted."""
    data, offsets = text_bytes(texts)
    for first, last in row_slices(offsets):
        tokens = tokenize(data[offsets[first]:offsets[last]],
                          offsets[first:last + 1] - offsets[first], _BYTES, _KINDS)
        hashes, rows = shingle_hashes(tokens, SHINGLE_WORDS)
        for start, end in zip(rows[:-1], rows[1:], strict=True):
            yield np.unique(hashes[start:end])


def _set_id(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].view(np.int64))


def shingle_sets(documents: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and set_id (null without shingles) for every document."""
    ship_package(documents.sparkSession)

    def describe(batches):
        for batch in batches:
            sizes, ids = [], []
            for shingles in _sets(batch.column(1)):
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                ["doc_id", "n_shingles", "set_id"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, set_id long")


# Shingles travel packed: for runs of sets their ids, sizes and numbers of shingles sent,
# then the shingles (the low six bytes of a hash; the bucket tells the rest apart).
_PACKED = "bucket int, ids binary, sizes binary, counts binary, shingles binary, ranks binary"


def _short(hashes: np.ndarray) -> bytes:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _long(data: bytes) -> np.ndarray:
    result = np.zeros((len(data) // 6, 8), np.uint8)
    result[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return result.view(np.uint64).ravel()


def _pack(buckets: np.ndarray, ids: np.ndarray, sizes: np.ndarray, owner: np.ndarray,
          shingles: np.ndarray, ranks: np.ndarray | None = None):
    """Yield one packed row for each bucket; ``owner`` (ascending) gives each shingle's set."""
    order = np.argsort(buckets, kind="stable")
    ordered = buckets[order]
    for part in np.split(order, np.flatnonzero(ordered[1:] != ordered[:-1]) + 1):
        if len(part):
            mine, counts = np.unique(owner[part], return_counts=True)
            yield (int(buckets[part[0]]), ids[mine].tobytes(), sizes[mine].astype(np.int32).tobytes(),
                   counts.astype(np.int32).tobytes(), _short(shingles[part]),
                   b"" if ranks is None else ranks[part].tobytes())


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 6
    kinds = [pa.int32()] + [pa.binary()] * 5
    names = ["bucket", "ids", "sizes", "counts", "shingles", "ranks"]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return set id, set size, shingle and rank of all shingles in packed rows."""
    joined = {name: b"".join(table[name].to_pylist()) for name in table.column_names if name != "bucket"}
    counts = np.frombuffer(joined["counts"], np.int32)
    return (np.repeat(np.frombuffer(joined["ids"], np.int64), counts),
            np.repeat(np.frombuffer(joined["sizes"], np.int32), counts),
            _long(joined["shingles"]), np.frombuffer(joined["ranks"], np.uint8))


def _shared_sets(documents: DataFrame) -> DataFrame:
    """Return the sets that can have a partner, with their shingles that other sets have too.

    Columns: id, size (of the whole set), shingles (packed, rarest first) and first (those
    on which a partner must meet it).
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches):
        sent = set()
        for batch in batches:
            ids, sets, size = [], [], 0
            for shingles in _sets(batch.column(0)):
                if not len(shingles) or (name := _set_id(shingles)) in sent:
                    continue
                sent.add(name)
                ids.append(name)
                sets.append(shingles)
                size += len(shingles)
                if size > 2_000_000:
                    yield _batch(list(pack_sets(ids, sets)))
                    ids, sets, size = [], [], 0
            if sets:
                yield _batch(list(pack_sets(ids, sets)))

    def pack_sets(ids, sets):
        sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        return _pack(((shingles >> np.uint64(48)) % np.uint64(buckets)).astype(np.int64),
                     np.array(ids, np.int64), sizes, np.repeat(np.arange(len(sets)), sizes), shingles)

    def reply(table: pa.Table) -> pa.Table:
        """Keep the shingles of a bucket that several sets have; send them back with their rank."""
        bucket = table["bucket"][0].as_py()
        ids, sizes, shingles, _ = _unpack(table)
        order = np.argsort(shingles)
        ordered = shingles[order]
        same = np.concatenate(([False], ordered[1:] == ordered[:-1], [False]))
        order = order[same[1:] | same[:-1]]
        order = order[np.lexsort((ids[order], shingles[order]))]
        ids, sizes, shingles = ids[order], sizes[order], shingles[order]
        once = np.ones(len(ids), bool)  # a set may have come from several tasks
        once[1:] = (ids[1:] != ids[:-1]) | (shingles[1:] != shingles[:-1])
        ids, sizes, shingles = ids[once], sizes[once], shingles[once]
        _, place, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        counts = counts[place]
        keep = counts > 1
        ids, sizes, counts = ids[keep], sizes[keep], counts[keep]
        shingles = shingles[keep] & np.uint64((1 << 48) - 1)
        ranks = np.minimum(255, np.round(6 * np.log2(np.maximum(counts, 1)))).astype(np.uint8)
        names, firsts, owner = np.unique(ids, return_index=True, return_inverse=True)
        by_owner = np.argsort(owner, kind="stable")
        rows = _pack((names % buckets)[owner[by_owner]], names, sizes[firsts], owner[by_owner],
                     shingles[by_owner], ranks[by_owner])
        batch = _batch(list(rows))
        return pa.Table.from_batches([batch]).append_column(
            "sender", pa.array([bucket] * batch.num_rows, pa.int32()))

    def gather(table: pa.Table) -> pa.Table:
        """Put sets together again and keep those with enough shared shingles for a partner."""
        parts = [_unpack(table.slice(i, 1).drop_columns(["sender"])) for i in range(table.num_rows)]
        senders = np.repeat(table["sender"].to_numpy(), [len(p[0]) for p in parts])
        ids, sizes, shingles, ranks = (np.concatenate(c) for c in zip(*parts, strict=True))
        shingles = shingles | (senders.astype(np.uint64) << np.uint64(48))
        order = np.lexsort((shingles, ranks, ids))
        ids, sizes, shingles = ids[order], sizes[order], shingles[order]
        edges = np.concatenate(([0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]))
        rows = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if start < end:
                size, shared = int(sizes[start]), int(end - start)
                least = -(-PERCENT * size // 100)  # shingles that a partner has at least
                if shared >= least:
                    first = shingles[start:start + shared - least + 1]
                    rows.append((int(ids[start]), size, shingles[start:end].tobytes(),
                                 first.view(np.int64)))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                        names=["id", "size", "shingles", "first"])

    return (documents.select("text").mapInArrow(send, _PACKED)
            .groupBy("bucket").applyInArrow(reply, _PACKED + ", sender int")
            .groupBy("bucket").applyInArrow(gather, "id long, size long, shingles binary, first array<long>"))


def link_sets(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Return for each set the first set that it is connected with by links.

    A set is compared with those not yet connected to any: first under the random orders,
    then by the exact size of the intersection.
    """
    roots = ids.copy()
    flat, places = np.unique(np.concatenate(sets), return_inverse=True)
    lengths = np.array([len(s) for s in sets])
    ends = np.cumsum(lengths)
    whole = [places[end - length:end] for end, length in zip(ends, lengths, strict=True)]
    spare = sizes - (-(-PERCENT * sizes // 100)) + 1  # length of a first part
    orders = [mix(flat ^ np.uint64(seed)) for seed in (1, 2)]
    parts = [[s[np.argpartition(order[s], k - 1)[:k]] if (k := int(min(n, len(s)))) < len(s) else s
              for s, n in zip(whole, spare, strict=True)] for order in orders]
    left = np.arange(len(ids))
    mark = np.zeros(len(flat), bool)

    def meeting(groups: list[np.ndarray], chosen: np.ndarray, own: np.ndarray) -> np.ndarray:
        mark[own] = True
        some = [groups[i] for i in chosen]
        starts = np.cumsum([0] + [len(g) for g in some[:-1]])
        counts = np.add.reduceat(mark[np.concatenate(some)], starts, dtype=np.int64)
        mark[own] = False
        return counts

    while len(left):
        root, left = left[0], left[1:]
        work = [root]
        while work and len(left):
            one = work.pop()
            near = left[(100 * np.minimum(sizes[left], sizes[one])
                         >= PERCENT * np.maximum(sizes[left], sizes[one]))]
            for part in parts:
                if len(near):
                    near = near[meeting(part, near, part[one]) > 0]
            if len(near):
                both = meeting(whole, near, whole[one])
                near = near[100 * both >= PERCENT * (sizes[near] + sizes[one] - both)]
                roots[near] = ids[root]
                work.extend(near.tolist())
                left = np.setdiff1d(left, near, assume_unique=True)
    return roots


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every document.

    component_id is the least doc_id that links lead to. Documents without words, and those
    without a doc_id, link with nothing. Rows that share a doc_id stay separate
    rows; extra columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    sets = checkpointed(shingle_sets(documents))
    shared = checkpointed(_shared_sets(documents))

    # Candidate groups: sets that meet on a first shingle, directly or through others.
    meets = shared.select("id", F.explode("first").alias("shingle"))
    hubs = meets.groupBy("shingle").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(meets.join(hubs, "shingle").select(
        F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
    blocks = groups.groupBy("component").agg(
        F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("blocks"))
    placed = groups.join(blocks, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = placed.select("node", "component", "block", other).select(
        "node", "component", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table["id"].to_numpy())
        ids, sizes = table["id"].to_numpy()[order], table["size"].to_numpy()[order]
        data = table["shingles"].to_pylist()
        roots = link_sets(ids, sizes, [np.frombuffer(data[i], np.uint64) for i in order])
        return pa.table({"a": ids, "b": roots})

    links = (shared.join(placed, shared.id == placed.node)
             .select("component", "low", "high", "id", "size", "shingles")
             .groupBy("component", "low", "high").applyInArrow(compare, "a long, b long"))
    linked = connected_components(links)

    firsts = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    known = firsts.join(linked, firsts.set_id == linked.node, "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    least = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(least, "component").select("set_id", "component_id")
    return (sets.join(known, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
