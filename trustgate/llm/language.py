"""Language identification with hyperdimensional profiles.

Every letter has a random vector of -1 and 1. A letter trigram binds its
letters' vectors, each permuted by its place, into one vector; a text bundles
(adds up) the vectors of its trigrams, and a language prototype bundles those of
its texts. A text gets the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustgate.session import ship_package

UNKNOWN = "und"
DIMENSIONS = 256
_SLOTS = 4096  # letters beyond these code points share vectors
_vectors: dict[int, list[np.ndarray]] = {}


def _letter_vectors(dimensions: int) -> list[np.ndarray]:
    """One table of letter vectors for each place in a trigram; slot 0 is a word's edge."""
    if dimensions not in _vectors:
        letters = np.random.default_rng(7).choice(
            np.array([-1, 1], np.int8), (_SLOTS, dimensions))
        _vectors[dimensions] = [np.roll(letters, place, axis=1) for place in range(3)]
    return _vectors[dimensions]


def _letter_table() -> np.ndarray:
    if 0 not in _vectors:
        table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        slots = np.where(table, 1 + np.arange(0x110000) % (_SLOTS - 1), 0).astype(np.uint32)
        _vectors[0] = [slots]
    return _vectors[0][0]


def bundle(text: str | None, dimensions: int = DIMENSIONS) -> np.ndarray | None:
    """Return a text's vector of unit length, or None if it has no letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    slots = np.concatenate(([0], _letter_table()[codes], [0])).astype(np.int64)
    if not slots.any():
        return None
    keep = np.ones(len(slots), bool)
    keep[1:] = (slots[1:] != 0) | (slots[:-1] != 0)  # one edge between two words
    slots = np.concatenate((slots[keep], [0]))
    grams = (slots[:-2] * _SLOTS + slots[1:-1]) * _SLOTS + slots[2:]
    grams, counts = np.unique(grams, return_counts=True)
    first, second, third = _letter_vectors(dimensions)
    total = np.zeros(dimensions, np.float32)
    for at in range(0, len(grams), 4096):
        part = grams[at:at + 4096]
        bound = (first[part // _SLOTS**2] * second[part // _SLOTS % _SLOTS]
                 * third[part % _SLOTS])
        total += counts[at:at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def learn_prototypes(documents: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Bundle one prototype for each value of ``lang`` from all rows with a language.

    The result holds ``dimensions`` numbers per language. Rows without a
    language or without letters teach nothing.
    """
    ship_package(documents.sparkSession)

    def partial(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                vector = bundle(text.as_py(), dimensions)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(list(sums), pa.string()),
            "sums": pa.array([v.astype(float) for v in sums.values()], pa.list_(pa.float64()))})

    sums = (documents.where(F.col("lang").isNotNull()).select("text", "lang")
            .mapInArrow(partial, "lang string, sums array<double>")
            .select("lang", F.posexplode("sums").alias("dimension", "part"))
            .groupBy("lang", "dimension").agg(F.sum("part").alias("part"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("dimension", "part"))).alias("parts"))
            .orderBy("lang").collect())
    prototypes = {row.lang: np.array([p.part for p in row.parts], np.float32) for row in sums}
    return {lang: v / max(float(np.linalg.norm(v)), 1e-9) for lang, v in prototypes.items()}


def language_of(text: Column, prototypes: dict[str, np.ndarray],
                dimensions: int = DIMENSIONS) -> Column:
    """Return a struct of the nearest language and its cosine, floored at 0.

    Texts that are null, empty or without letters get ``und`` and 0.0; so does
    every text if there are no prototypes. Ties go to the first name.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), dimensions)

    @F.arrow_udf("struct<lang:string,score:double>")
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            vector = bundle(text.as_py(), dimensions) if names else None
            cosines = matrix @ vector if vector is not None else np.zeros(1)
            best = int(cosines.argmax())
            langs.append(names[best] if vector is not None else UNKNOWN)
            scores.append(min(1.0, max(0.0, float(cosines[best]))))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return nearest(text)


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predict the language of every document from prototypes of two thirds of them.

    Documents whose ``crc32(doc_id) % 3`` is 1 are held out: their languages are
    never learned from. Returns doc_id, held_out, lang_pred and score.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    prototypes = learn_prototypes(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             language_of(F.col("text"), prototypes).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
