"""Quality classifier: random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. A word's vector is the sum of
the index vectors of its neighbours over the whole corpus, so words used alike
get similar vectors. A document is described by the mean and the spread of its
words' vectors; a two-layer network turns that into a probability, whose
temperature is set on labelled documents that the network did not learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustgate.llm.tables import labelled_sample, merge_over_tasks
from trustgate.llm.tokens import Tokens, row_slices, text_bytes, tokenize

SLOTS = 16_384  # word vectors; words are dealt to them by hash, so none is left out
DIMENSIONS = 32
TRAINING_ROWS = 20_000  # bound of the labelled sample that the network learns from
THRESHOLD = 0.3

_BYTES = np.arange(256, dtype=np.uint8)
# Classes of bytes: 1 for letters and digits, 2 for signs, 0 for blanks.
_KINDS = np.array([0 if b <= 32 or b == 127 else
                   1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


@dataclass
class QualityModel:
    """Word vectors, the network's two layers and the calibrating temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the two non-zero entries of every slot's index vector."""
    draw = np.random.default_rng(11)
    return draw.integers(0, DIMENSIONS, (2, SLOTS)), draw.choice([-1.0, 1.0], (2, SLOTS))


def _tokens(texts: pa.Array):
    data, offsets = text_bytes(texts)
    for first, last in row_slices(offsets):
        part = data[offsets[first]:offsets[last]]
        tokens = tokenize(part, offsets[first:last + 1] - offsets[first], _BYTES, _KINDS)
        yield tokens, (tokens.hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def learn_word_vectors(documents: DataFrame) -> np.ndarray:
    """Add up neighbours' index vectors over all documents; rows have unit length."""
    def fill(tables: dict[str, np.ndarray], batch: pa.RecordBatch) -> None:
        places, signs = _index_vectors()
        for tokens, slots in _tokens(batch.column(0)):
            pair = np.ones(max(len(slots) - 1, 0), bool)
            inner = tokens.row_starts[1:-1]
            pair[inner[(inner > 0) & (inner < len(slots))] - 1] = False
            left, right = slots[:-1][pair], slots[1:][pair]
            for word, neighbour in ((left, right), (right, left)):
                for place, sign in zip(places, signs, strict=True):
                    tables["vectors"] += np.bincount(
                        word * DIMENSIONS + place[neighbour], sign[neighbour],
                        SLOTS * DIMENSIONS).astype(np.float32)

    size = SLOTS * DIMENSIONS
    sums = merge_over_tasks(documents.select("text"), fill, {"vectors": (size, np.float32)})
    vectors = sums["vectors"].reshape(SLOTS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def _per_text(tokens: Tokens, values: np.ndarray) -> np.ndarray:
    """Mean of each text's rows of ``values``; 0 for a text without tokens."""
    counts = np.diff(tokens.row_starts)
    result = np.zeros((len(counts), values.shape[1]), np.float32)
    full = counts > 0
    if full.any():
        sums = np.add.reduceat(values, tokens.row_starts[:-1][full], axis=0)
        result[full] = sums / counts[full, None]
    return result


def pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Describe each text by the mean and spread of its word vectors and its length."""
    rows = [np.zeros((0, 2 * DIMENSIONS + 1), np.float32)]
    for tokens, slots in _tokens(texts):
        words = vectors[slots]
        mean, square = _per_text(tokens, words), _per_text(tokens, words * words)
        length = np.log1p(np.diff(tokens.row_starts)).astype(np.float32)[:, None]
        rows.append(np.hstack((mean, np.sqrt(np.maximum(square - mean * mean, 0)), length)))
    return np.vstack(rows)


def _logits(inputs: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(inputs @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, hidden: int = 24,
                epochs: int = 40) -> list[np.ndarray]:
    """Fit two layers to standardised inputs by Adam on the log loss."""
    draw = np.random.default_rng(5)
    width = inputs.shape[1]
    layers = [draw.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden),
              draw.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    means, squares, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(len(labels)), max(1, len(labels) // 256)):
            step += 1
            state, logits = _logits(inputs[rows], layers)
            error = (_probability(logits) - labels[rows]) / len(rows)
            back = error[:, None] * layers[2] * (1 - state * state)
            slopes = [inputs[rows].T @ back + 1e-4 * layers[0], back.sum(0),
                      state.T @ error, error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope * slope
                layers[i] = layers[i] - 0.003 * (means[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the divisor of the logits with the least log loss."""
    def loss(temperature: float) -> float:
        p = np.clip(_probability(logits / temperature), 1e-9, 1 - 1e-9)
        return -float(np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))
    return min(np.geomspace(0.25, 8, 61), key=loss) if len(labels) else 1.0


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn word vectors from all documents and the network from at most ``rows`` labels.

    ``labels`` has doc_id and quality (0 or 1). Without any label the model
    gives every document an even chance.
    """
    vectors = learn_word_vectors(documents)

    def features(batches):
        for batch in batches:
            found = pooled_features(batch.column(0), vectors)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.tobytes() for row in found], pa.binary()), batch.column(1)],
                ["features", "label"])

    known = (labelled_sample(documents, labels, "quality", rows).where("label is not null")
             .select("text", F.col("label").cast("double").alias("label"))
             .mapInArrow(features, "features binary, label double").collect())
    width = 2 * DIMENSIONS + 1
    inputs = np.frombuffer(b"".join(r.features for r in known), np.float32).reshape(-1, width)
    wanted = np.array([r.label for r in known], float)
    if not len(wanted):
        return QualityModel(vectors, np.zeros(width), np.ones(width),
                            [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 1.0)
    order = np.lexsort(inputs.T)  # the same model whatever order the rows arrive in
    inputs, wanted = inputs[order].astype(float), wanted[order]
    centre, scale = inputs.mean(0), inputs.std(0) + 1e-6
    inputs = (inputs - centre) / scale
    held = np.arange(len(wanted)) % 5 == 0
    layers = fit_network(inputs[~held], wanted[~held]) if (~held).any() else fit_network(inputs, wanted)
    temperature = fit_temperature(_logits(inputs[held], layers)[1], wanted[held])
    return QualityModel(vectors, centre, scale, layers, temperature)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability that a text is of good quality; null texts count as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        inputs = (pooled_features(texts, model.vectors) - model.centre) / model.scale
        return pa.array(_probability(_logits(inputs, model.layers)[1] / model.temperature))

    return score(text)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; a fifth of the documents is held out from learning.

    Documents with ``crc32(doc_id) % 5 == 0`` are held out: their labels are never
    used. Returns doc_id, held_out, score and predicted (1 from a score of 0.3).
    """
    def held_out(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))

    model = train(documents, labels.where(~held_out("doc_id")))
    return (documents.select("doc_id", held_out("doc_id").alias("held_out"),
                             quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
