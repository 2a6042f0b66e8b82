"""Near-duplicates by odd sketches, compared with brute force on texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from trustgate.llm import odd_sketches

SCHEMA = "doc_id long, text string, set_id int, label string"


def _words(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _components(texts):
    sets = []
    for words in map(_words, texts):
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for i, left in enumerate(sets):
        for j in range(i):
            if left and 100 * len(left & sets[j]) >= 85 * len(left | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


@pytest.fixture(scope="module")
def texts():
    """Invented texts: chains of small edits, so that ends of a chain are not similar; copies; odd texts."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefgé") for _ in range(4))
    out = [None, "", " \t\n", "one", "ONE", "one two", "One  Two\n", "z " * 30_000]
    for size in (5, 40, 120, 300):
        for _ in range(4):
            words = [word() for _ in range(size)]
            for _ in range(12):
                out.append(" ".join(words))
                words = list(words)
                for _ in range(max(1, size // 60)):
                    words[draw.randrange(size)] = word()
    out += out[20:26]
    draw.shuffle(out)
    return out


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.mark.parametrize("block", [2_000_000, 500])
def test_groups(spark, texts, monkeypatch, block):
    monkeypatch.setattr(odd_sketches, "BLOCK_SHINGLES", block)
    found = odd_sketches.sketched_duplicates(_frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _components(texts)


def test_empty_null_and_repeated_ids(spark):
    assert odd_sketches.sketched_duplicates(_frame(spark, ["a"]).limit(0)).count() == 0
    rows = [(None, "a b c d", 1, ""), (4, "a b c d", 1, ""), (4, "x y z", 1, ""), (4, "x y z", 1, ""),
            (3, "x y z", 1, ""), (9, "A b c d", 1, "")]
    found = odd_sketches.sketched_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found) == [
        (0, 2, 0, False), (3, 1, 3, True), (4, 1, 3, False), (4, 1, 3, False), (4, 2, 4, True), (9, 2, 4, False)]


def test_sketches_estimate_how_many_samples_differ():
    draw = np.random.default_rng(2)
    for share in (0.95, 0.85, 0.7, 0.4):
        both = draw.integers(1, 2**63, int(1000 * share), dtype=np.uint64)
        rest = draw.integers(1, 2**63, (2, 1000 - len(both)), dtype=np.uint64)
        sides = np.concatenate([both, rest[0][::2], both, rest[1][1::2]])
        samples = odd_sketches.min_hashes(sides, np.array([0, len(both) + len(rest[0][::2])]))
        sketches = odd_sketches.odd_sketches(samples).view(np.uint64)
        bits = np.bitwise_count(sketches[0] ^ sketches[1]).sum()
        differing = np.count_nonzero(samples[0] != samples[1])
        size = odd_sketches.SKETCH_BITS
        estimate = -size / 4 * np.log(1 - 2 * bits / size)
        assert abs(estimate - differing) <= 4 + differing / 5
        if share >= 0.85:
            assert bits <= odd_sketches.MOST_BITS
