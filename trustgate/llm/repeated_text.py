"""Remove passages that occur earlier in the corpus, byte for byte.

The suffixes of all texts, cut to ``LENGTH`` bytes, are sorted bucket by bucket, as when a
suffix array is built blockwise; all but the first of equal suffixes are repeats.
Most suffixes never get that far: a difference cover picks places so that any two equal
suffixes have a picked place at the same distance from their start. More places are picked
by what stands there, so equal suffixes have all of those in common. These few samples are
ranked first. A suffix can tie with another only if it holds a sample of the cover that has
an equal elsewhere and no sample picked by content that has none; the others aren't sorted.

Suffixes and samples are compared by their hashes. A bucket holds those of a share of the hash
range and about ``BUCKET_BYTES`` of text, and sorts them a part at a time, so memory is bounded.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgate.llm.tokens import prefix_hashes, span_hashes
from trustgate.session import checkpointed_without_shuffles, ship_package

LENGTH = 100
# Every distance from 0 to PERIOD - 1 is a difference of two of these places, modulo PERIOD.
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
PERIOD = 57
SAMPLE = LENGTH - PERIOD + 1  # bytes of a sample, all within any suffix that it is picked for
# Bytes of each hash that are sent. A false tie of samples only costs time, one of suffixes counts.
SAMPLE_HASH, SUFFIX_HASH = 4, 8
BUCKET_BYTES = 64 << 20  # text whose samples or suffixes meet in one bucket
SORTED_PARTS = 16  # parts in which a bucket is sorted
FLUSH = 500_000  # hashes that a task collects before it sends them


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _picked_by_content(data: np.ndarray) -> np.ndarray:
    """Tell for each byte whether it and the three next pick it; about one in 16 is, never two in a row."""
    wide = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint32)
    four = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    picked = four * np.uint32(2654435761) >> 28 == 0
    picked[1:] &= ~picked[:-1]
    return picked


def _samples(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the places of a text's samples, whether each is of the cover, and whether content picks it."""
    size = len(data) - SAMPLE + 1 if len(data) >= LENGTH else 0
    in_cover = np.zeros(-(-size // PERIOD) * PERIOD, bool)
    in_cover.reshape(-1, PERIOD)[:, COVER] = True
    in_cover, by_content = in_cover[:size], _picked_by_content(data)[:size]
    places = np.flatnonzero(in_cover | by_content)
    return places, in_cover[places], by_content[places]


def _sample_hashes(data: np.ndarray) -> np.ndarray:
    places = _samples(data)[0]
    return span_hashes(*prefix_hashes(data), places, places + SAMPLE)


def _held(places: np.ndarray, first: int, last: int, size: int) -> np.ndarray:
    """Tell which of ``size`` starts have one of the places from ``first`` to ``last`` bytes after them."""
    change = np.zeros(size + 2 * last + 2, np.int8)  # starts are moved by ``last``, so that none is negative
    change[places] = 1  # places are distinct
    change[places + (last - first + 1)] -= 1
    return np.cumsum(change, dtype=np.int32)[last:last + size] > 0


def _suffixes(data: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the places and hashes of a text's suffixes that may have an equal elsewhere."""
    places, in_cover, by_content = _samples(data)
    sums = prefix_hashes(data)
    hashes = span_hashes(*sums, places, places + SAMPLE)
    known = np.isin(hashes & np.uint64((1 << 8 * SAMPLE_HASH) - 1), shared)
    size = max(0, len(data) - LENGTH + 1)
    # The byte before a place also decides whether its content picks it, so that must be held too.
    starts = np.flatnonzero(_held(places[in_cover & known], 0, PERIOD - 1, size)
                            & ~_held(places[by_content & ~known], 1, PERIOD - 1, size))
    return starts, span_hashes(*sums, starts, starts + LENGTH)


def _short(hashes: np.ndarray, width: int) -> bytes:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _long(data: bytes, width: int) -> np.ndarray:
    result = np.zeros((len(data) // width, 8), np.uint8)
    result[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return result.view(np.uint64).ravel()


_PACKED = "bucket int, docs binary, texts binary, counts binary, hashes binary"


class _Packer:
    """Collects texts' hashes and packs them into one row for each bucket."""

    def __init__(self, buckets: int, width: int):
        self.buckets, self.width = buckets, width
        self.docs: list[int] = []
        self.texts: list[int] = []
        self.hashes: list[np.ndarray] = []
        self.size = 0

    def add(self, doc: int, text: int, hashes: np.ndarray) -> None:
        if len(hashes):
            self.docs.append(doc)
            self.texts.append(text)
            self.hashes.append(hashes)
            self.size += len(hashes)

    def flush(self) -> pa.RecordBatch:
        hashes = np.concatenate(self.hashes)
        owner = np.repeat(np.arange(len(self.docs)), [len(h) for h in self.hashes])
        buckets = bucket_of(hashes, self.buckets)
        docs, texts = np.array(self.docs), np.array(self.texts)
        order = np.argsort(buckets, kind="stable")
        rows = []
        for part in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            mine, counts = np.unique(owner[part], return_counts=True)
            rows.append((int(buckets[part[0]]), docs[mine].tobytes(), texts[mine].tobytes(),
                         counts.astype(np.int32).tobytes(), _short(hashes[part], self.width)))
        self.__init__(self.buckets, self.width)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 4,
                                            strict=True)],
            ["bucket", "docs", "texts", "counts", "hashes"])


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Deal hashes to buckets by their high bits."""
    return ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)


def _unpack(table: pa.Table):
    docs, texts, counts, hashes = (b"".join(value.as_buffer() for value in table[n])
                                   for n in ("docs", "texts", "counts", "hashes"))
    return (np.frombuffer(docs, np.int64), np.frombuffer(texts, np.int64),
            np.frombuffer(counts, np.int32), hashes)


def _parts(hashes: np.ndarray, counts: np.ndarray):
    """Yield the places of a part of the hashes at a time, equal ones together, with their owners."""
    part_of = hashes.view(np.uint8)[::hashes.itemsize] % SORTED_PARTS
    ends = np.cumsum(counts)
    for part in range(SORTED_PARTS):
        places = np.flatnonzero(part_of == part)
        yield places, np.searchsorted(ends, places, "right")


_PARTS = "array<struct<bucket:int,data:binary>>"
_REPLY = "home int, bucket int, texts binary, sizes binary, data binary"


def _reply(bucket: int, texts: np.ndarray, data: list[bytes], buckets: int) -> pa.Table:
    """Pack a bucket's answers to texts into one row for each home bucket of texts."""
    homes = texts % buckets
    order = np.argsort(homes, kind="stable")
    rows = [(int(homes[part[0]]), bucket, texts[part].tobytes(),
             np.array([len(data[i]) for i in part], np.int32).tobytes(), b"".join(data[i] for i in part))
            for part in np.split(order, np.flatnonzero(np.diff(homes[order])) + 1) if len(part)]
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["home", "bucket", "texts", "sizes", "data"])


def _by_text(table: pa.Table) -> pa.Table:
    """Unpack a home bucket's answers into one row for each text."""
    parts: dict[int, list[dict]] = {}
    for row in table.to_pylist():
        at = 0
        for text, size in zip(np.frombuffer(row["texts"], np.int64).tolist(),
                              np.frombuffer(row["sizes"], np.int32).tolist(), strict=True):
            parts.setdefault(text, []).append({"bucket": row["bucket"], "data": row["data"][at:at + size]})
            at += size
    kind = pa.list_(pa.struct([("bucket", pa.int32()), ("data", pa.binary())]))
    return pa.table({"text": pa.array(list(parts), pa.int64()), "parts": pa.array(list(parts.values()), kind)})


def find_repeats(documents: DataFrame) -> DataFrame:
    """Return each document's text with what repeats earlier text.

    Columns: doc_id; text; copy (whether an earlier document has the same text); shared, the
    samples that stand elsewhere too; repeats, which marks by bucket those of the text's
    suffixes that start earlier too; and buckets, their number.
    """
    spark = documents.sparkSession
    ship_package(spark)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4, -(-size // BUCKET_BYTES))
    # A document's rank is its doc_id; without one it comes last, and ties go by text.
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    rows = documents.select("doc_id", rank.alias("rank"), F.xxhash64("text").alias("text_id"), "text")
    firsts = rows.groupBy("text_id").agg(F.min("rank").alias("first"))

    def send_samples(batches):
        packer, sent = _Packer(buckets, SAMPLE_HASH), set()
        for batch in batches:
            for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if text_id not in sent:  # copies within a task go once
                    sent.add(text_id)
                    packer.add(0, text_id, _sample_hashes(_bytes(text.as_py())))
                    if packer.size > FLUSH:
                        yield packer.flush()
        if packer.size:
            yield packer.flush()

    def rank_samples(table: pa.Table) -> pa.Table:
        """Keep the samples of a bucket that stand at two places or in two texts."""
        _, texts, counts, hashes = _unpack(table)
        hashes = np.frombuffer(hashes, np.uint32)  # SAMPLE_HASH bytes each
        tied = np.zeros(len(hashes), bool)
        for places, owner in _parts(hashes, counts):
            order = np.argsort(hashes[places], kind="stable")
            places, owner = places[order], owner[order]
            same = hashes[places[1:]] == hashes[places[:-1]]
            left, right = owner[:-1], owner[1:]
            # The same text from two tasks doesn't count as two.
            pair = same & ((left == right) | (texts[left] != texts[right]))
            group = np.cumsum(np.concatenate(([False], ~same)))[:len(places)]
            tied[places] = np.bincount(group[1:][pair], minlength=len(places) + 1)[group] > 0
        places = np.flatnonzero(tied)
        kept = hashes[places]
        ends = np.searchsorted(places, np.concatenate(([0], np.cumsum(counts))))
        some = np.flatnonzero(np.diff(ends))
        return _reply(table["bucket"][0].as_py(), texts[some],
                      [kept[ends[i]:ends[i + 1]].tobytes() for i in some], buckets)

    shared = checkpointed_without_shuffles(
        rows.select("text_id", "text").mapInArrow(send_samples, _PACKED)
              .groupBy("bucket").applyInArrow(rank_samples, _REPLY)
              .groupBy("home").applyInArrow(_by_text, f"text long, parts {_PARTS}")
              .join(firsts, F.col("text") == F.col("text_id"))
              .select(F.col("first").alias("r"), F.col("text_id").alias("t"),
                      F.col("parts.data").alias("shared")))
    # Both joins use the same columns of all documents, so that Spark deals the texts out once.
    found = (rows.join(shared, (rows["rank"] == shared["r"]) & (rows["text_id"] == shared["t"]))
             .select("doc_id", "rank", "text_id", "text", "shared"))

    def send_suffixes(batches):
        packer, last = _Packer(buckets, SUFFIX_HASH), None
        for batch in batches:
            _, ranks, ids, texts, samples = batch.columns
            for doc, text_id, text, own in zip(ranks.to_pylist(), ids.to_pylist(), texts, samples, strict=True):
                if (doc, text_id) == last:  # a repeated row; the join sorts them together
                    continue
                last = doc, text_id
                own = _long(b"".join(own.as_py()), SAMPLE_HASH)
                packer.add(doc, text_id, _suffixes(_bytes(text.as_py()), own)[1])
                if packer.size > FLUSH:
                    yield packer.flush()
        if packer.size:
            yield packer.flush()

    def sort_suffixes(table: pa.Table) -> pa.Table:
        """Sort a bucket's suffixes; mark all that have an equal one before them."""
        docs, texts, counts, hashes = _unpack(table)
        hashes = np.frombuffer(hashes, np.uint64)  # SUFFIX_HASH bytes each
        order = np.lexsort((texts, docs))
        again = np.zeros(len(docs), bool)  # a repeated row that another task has sent too
        again[order[1:]] = (docs[order[1:]] == docs[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
        if again.any():
            hashes = hashes[~np.repeat(again, counts)]
            docs, texts, counts = docs[~again], texts[~again], counts[~again]
            order = np.lexsort((texts, docs))
        place = np.empty(len(docs), np.int64)
        place[order] = np.arange(len(docs))
        later = np.zeros(len(hashes), bool)
        for places, owner in _parts(hashes, counts):
            places = places[np.lexsort((place[owner], hashes[places]))]  # stable: by start within a document
            later[places[1:]] = hashes[places[1:]] == hashes[places[:-1]]
        ends = np.concatenate(([0], np.cumsum(counts)))
        some = np.flatnonzero(np.diff(np.searchsorted(np.flatnonzero(later), ends)))
        return _reply(table["bucket"][0].as_py(), texts[some],
                      [np.packbits(later[ends[i]:ends[i + 1]]).tobytes() for i in some], buckets)

    repeats = (found.mapInArrow(send_suffixes, _PACKED)
               .groupBy("bucket").applyInArrow(sort_suffixes, _REPLY)
               .groupBy("home").applyInArrow(_by_text, f"text long, parts {_PARTS}")
               .select(F.col("text").alias("t"), F.col("parts").alias("repeats")))
    marks = shared.join(repeats, "t").select("r", "t", "shared", "repeats", F.lit(False).alias("copy"))
    whole = firsts.select(F.col("text_id").alias("f"), "first")
    copies = rows.select("rank", "text_id").join(whole, F.col("text_id") == F.col("f")).where(
        F.col("rank") > F.col("first")).select(F.col("rank").alias("r"), F.col("text_id").alias("t")).distinct()
    notes = marks.unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    return (rows.join(notes, (rows["rank"] == notes["r"]) & (rows["text_id"] == notes["t"]), "left")
            .select("doc_id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "shared", "repeats",
                    F.lit(buckets).alias("buckets")))


def removed_bytes(data: np.ndarray, copy: bool, shared: list[bytes] | None,
                  repeats: list[dict] | None, buckets: int) -> np.ndarray:
    """Tell for each byte of a text whether a repeated passage covers it."""
    if copy:
        return np.full(len(data), len(data) >= LENGTH)
    change = np.zeros(len(data) + 1, np.int32)
    if repeats:
        starts, hashes = _suffixes(data, _long(b"".join(shared), SAMPLE_HASH))
        bucket = bucket_of(hashes, buckets)
        for part in repeats:
            mine = starts[bucket == part["bucket"]]
            later = mine[np.unpackbits(np.frombuffer(part["data"], np.uint8))[:len(mine)].astype(bool)]
            change[later] += 1  # starts are distinct, and so are their ends
            change[later + LENGTH] -= 1
    return np.cumsum(change[:-1]) > 0


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Return per document what is left once repeated passages are removed.

    A byte goes if a 100-byte string covers it that also starts earlier: in a document with
    smaller doc_id, or earlier in its own. A null text is empty. A document without doc_id comes
    last, and rows that repeat both doc_id and text count as one. Columns: doc_id,
    n_bytes, n_removed, n_spans (unbroken removed runs), kept_sha256 and kept (the text left;
    characters cut in two are dropped).
    """
    def cut(batches):
        for batch in batches:
            results = []
            for row in batch.select(["text", "copy", "shared", "repeats", "buckets"]).to_pylist():
                data = _bytes(row["text"])
                gone = removed_bytes(data, row["copy"], row["shared"], row["repeats"], row["buckets"])
                kept = data[~gone].tobytes()
                spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                results.append((len(data), int(gone.sum()), spans, sha256(kept).hexdigest(),
                                kept.decode("utf-8", "ignore")))
            columns = list(zip(*results, strict=True)) or [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = dict(documents.dtypes)["doc_id"]
    return find_repeats(documents).mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")


def repeated_text_report(documents: DataFrame) -> DataFrame:
    """Return doc_id, n_bytes, n_removed, n_spans and kept_sha256 for every document."""
    return remove_repeats(documents).drop("kept")
