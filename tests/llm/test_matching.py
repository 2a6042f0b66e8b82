"""Operators that match texts, compared with brute force on rows made up for the tests."""

import hashlib
import random
import re
import time
from pathlib import Path

import pytest

from trustgate.llm import decontaminate, fingerprints, near_duplicates, repeated_text

SCHEMA = "doc_id long, text string, size int"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, small edits, shared passages, ties and empty rows."""
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "né", "ru") for b in ("b", "dd", "st", "x", "")]
    base = [" ".join(draw.choice(words) for _ in range(draw.choice((3, 30, 90, 300)))) for _ in range(25)]
    out = [None, "", "  \n", "one", "ONE", "a\x00b c"]
    for text in base:
        out.append(text)
        copy = text.split(" ")
        for _ in range(draw.randrange(3)):
            copy[draw.randrange(len(copy))] = "new"
        out += [" ".join(copy), text[:150] + "\n" + draw.choice(base)[-180:]]
    out += base[:5]
    draw.shuffle(out)
    return out


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_near_duplicates(spark, texts):
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, left in enumerate(sets):
        for j in range(i):
            if left and 100 * len(left & sets[j]) >= 80 * len(left | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(_frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_groups(_frame(spark, texts).limit(0)).count() == 0


def _without_repeats(texts):
    """Remove repeated passages by looking up every 100-byte string, one after another."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return expected


def test_repeated_passages(spark, texts):
    found = repeated_text.repeated_text_report(_frame(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _without_repeats(texts)


def test_repeated_passages_in_odd_rows(spark):
    draw = random.Random(5)
    long = "".join(draw.choices("abcdé \n", k=200_000))
    passage = long[70_000:70_101]
    texts = ["x" * 3000, long + long[500:700], "ab" * 400 + passage, "y" * 99, "y" * 100, "x" * 100 + "é" * 80,
             passage[:99] + "!" + passage[1:], long[-5000:] + passage]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    rows[-1] = (None, texts[-1], 1)                # a row without doc_id comes last
    rows += [rows[1], rows[2], rows[-1]]           # repeated rows count as one document
    expected = _without_repeats(texts)
    expected[None] = expected.pop(len(texts) - 1)
    for parts in (1, 4, 11):                       # repeated rows in one task and in several
        documents = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        found = repeated_text.repeated_text_report(documents).collect()
        assert len(found) == len(rows)
        assert {tuple(row) for row in found} == {(i, *result) for i, result in expected.items()}
    empty = repeated_text.repeated_text_report(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == []


def test_repeated_passages_free_the_disk_of_ranked_samples(spark):
    def shuffled():
        return set(Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data"))

    text = "".join(random.Random(7).choices("abcdefgh ", k=300_000))  # its samples take some 200 kB
    documents = spark.createDataFrame([(1, text, 1), (2, text[1000:], 1)], SCHEMA)
    before = shuffled()
    found = repeated_text.find_repeats(documents)  # has ranked the samples, but sorted no suffixes yet
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
    for _ in range(50):                            # files go in the background
        left = [path.stat().st_size for path in shuffled() - before if path.exists()]
        if sum(left) < 10_000:
            break
        time.sleep(0.2)
    assert sum(left) < 10_000
    assert found.count() == 2


def test_cover_has_every_distance():
    cover, period = repeated_text.COVER, repeated_text.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_contamination(spark, texts, monkeypatch):
    items = [("a", texts[10]), ("b", "one"), ("c", ""), (None, "one"), ("d", texts[20]), ("e", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                          re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, other in items:
            other = words(other) if item else []
            size = min(13, len(other))
            for at in range(len(other) - size + 1 if other else 0):
                for k in range(len(own) - size + 1):
                    if own[k:k + size] == other[at:at + size]:
                        hit |= set(range(k, k + size))
                        found.add(item)
        expected[i] = (len(own), len(hit), len(found), bool(hit) and 20 * len(hit) >= len(own))
    for block in (8 << 20, 60):                    # one index, then one for nearly every item
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        rows = decontaminate.contamination_report(_frame(spark, texts), benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in rows} == expected


def test_fingerprints(spark, texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_report(_frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""    # the last row comes after the first
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
