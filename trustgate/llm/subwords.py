"""SentencePiece encodings drawn without replacement, and decoding.

A text is a lattice of vocabulary pieces. Its segmentations are drawn by Gumbel top-k: each
has its log-probability plus Gumbel noise, and the best k are returned. A perturbed A* search
finds them without listing them all: an open node stands for all segmentations that agree
with a known one up to some word and differ there, and carries an exact bound for
the best noisy score among them. The random numbers depend only on the row's key.

Texts are cut only where no piece can cross: before runs of blanks, around line ends, and within long runs
without blanks at places that no piece covers. So the lattice falls into words whose sums are computed once
for each different word of a batch.
"""

from __future__ import annotations

import math
import random
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgate.llm.tokens import mix, prefix_hashes, row_slices, text_bytes
from trustgate.session import ship_package

MAX_WORD = 64  # bytes; longer runs without blanks are cut where no piece crosses
_BYTE_CHANCE = np.exp(-25.0)  # a single byte, by which any text can be written
_BATCH_BYTES = 1_500_000
LEAST_REST = 1e-6  # a word's other segmentations wait for those of other words if their chances add up to less


class Vocabulary(NamedTuple):
    """Pieces by length: sorted hashes, their leading bits as a filter, and ids.

    ``weights`` and ``pieces`` hold the chance and the bytes of every id; the last weight, 0, stands for no piece.
    """

    hashes: list[np.ndarray]
    filters: list[np.ndarray]
    ids: list[np.ndarray]
    weights: np.ndarray
    byte_ids: np.ndarray
    pieces: list[bytes]


def _raw_hashes(sums: np.ndarray, inverse: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    return (sums[starts + size] - sums[starts]) * inverse[starts]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model's pieces; a piece is the likelier the earlier it stands in the model."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, by_size = [], {}
    byte_ids = np.zeros(256, np.int32)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(piece[1:-1], 16)]))
            byte_ids[pieces[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i):
            pieces.append(b"")
        else:
            piece = piece.replace("▁", " ")
            if re.search("[^ ] |\n.|.\n", piece, re.DOTALL):
                raise ValueError(f"piece {i} of the model crosses words: {piece!r}")
            pieces.append(piece.encode())
            by_size.setdefault(len(pieces[-1]), []).append(i)
    total = sum(1 / (i + 10) for i in range(len(pieces)))
    weights = np.zeros(len(pieces) + 1)
    weights[byte_ids] = _BYTE_CHANCE
    columns = ([], [], [])
    for size in range(1, max(by_size) + 1):
        ids = by_size.get(size, [])
        data = np.frombuffer(b"".join(pieces[i] for i in ids), np.uint8)
        hashes = _raw_hashes(*prefix_hashes(data), np.arange(len(ids)) * size, size)
        order = np.argsort(hashes)
        ids = np.array(ids, np.int32)[order]
        weights[ids] = 1 / (ids + 10) / total
        leading = np.zeros(1 << 16, bool)
        leading[(hashes >> np.uint64(48)).astype(np.int64)] = True
        for column, values in zip(columns, (hashes[order], leading, ids), strict=True):
            column.append(values)
    return Vocabulary(*columns, weights, byte_ids, pieces)


def _find(sums: np.ndarray, inverse: np.ndarray, starts: np.ndarray, size: int,
          vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tell which of ``starts`` begin a piece of ``size`` bytes, and the pieces' ids."""
    known = vocabulary.hashes[size - 1]
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    found = _raw_hashes(sums, inverse, starts, size)
    near = np.flatnonzero(vocabulary.filters[size - 1][(found >> np.uint64(48)).astype(np.int64)])
    spot = np.minimum(np.searchsorted(known, found[near]), len(known) - 1)
    same = known[spot] == found[near]
    return near[same], vocabulary.ids[size - 1][spot[same]]


def decode(ids: list[int] | np.ndarray, vocabulary: Vocabulary) -> str:
    """Return the text that pieces stand for."""
    return b"".join(vocabulary.pieces[i] for i in ids).decode("utf-8", "surrogatepass")


class _Words:
    """The lattices of a batch's different words, and draws from them.

    Words are sorted by falling length; the values for one place in all words that reach it
    are neighbours, from ``first[place]`` on.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary):
        sums, inverse = prefix_hashes(data)
        order = np.argsort(-sizes, kind="stable")
        self.rank = np.empty(len(sizes), np.int64)
        self.rank[order] = np.arange(len(sizes))
        starts, sizes = starts[order], sizes[order]
        self.sizes = sizes
        longest = int(sizes[0])
        reach = np.searchsorted(-sizes, -np.arange(longest + 2), side="right")  # words at least so long
        self.first = np.concatenate(([0], np.cumsum(reach[1:longest + 1])))
        places = np.repeat(np.arange(1, longest + 1), reach[1:longest + 1])
        stops = starts[np.arange(len(places)) - self.first[places - 1]] + places
        none = len(vocabulary.pieces)
        found = [(size, self.first[size - 1], *_find(sums, inverse, stops[self.first[size - 1]:] - size, size, vocabulary))
                 for size in range(1, min(longest, len(vocabulary.hashes)) + 1)]
        self.width = max((size for size, _, near, _ in found if len(near)), default=1)  # of the longest piece in use
        self.ids = np.full((len(places), self.width), none, np.uint16 if none < 1 << 16 else np.int32)
        self.ids[:, 0] = vocabulary.byte_ids[data[stops - 1]]
        for size, begin, near, ids in found[:self.width]:
            self.ids[begin + near, size - 1] = ids
        del found, places, stops
        self.chances = np.zeros(self.ids.shape, np.float32)
        forward = np.zeros((len(sizes), self.width))  # sums up to the last places, in turn
        forward[:, 0] = 1
        back = np.arange(1, self.width + 1)
        for end in range(1, longest + 1):
            n = reach[end]
            rows = slice(self.first[end - 1], self.first[end - 1] + n)
            chances = vocabulary.weights[self.ids[rows]] * forward[:n, (end - back) % self.width]
            total = chances.sum(1)
            self.chances[rows] = chances / total[:, None]
            forward[:n, end % self.width] = total
            if end % 8 == 0:  # keep sums relative to this place, so nothing underflows
                forward[:n] /= total[:, None]
        self.steps = np.cumsum(self.chances, axis=1)

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Draw a segmentation for each word by its own seed.

        Returns all pieces in reading order, where each word's pieces start (and the end), and
        the log-probability of each word's segmentation.
        """
        rows = self.rank[words]
        logs, counts = np.zeros(len(rows)), np.zeros(len(rows), np.int64)
        active, left, parts, step = np.arange(len(rows)), self.sizes[rows], [], 0
        chances, ids = self.chances.ravel(), self.ids.ravel()
        while len(active):
            cell = self.first[left - 1] + rows
            steps = self.steps[cell]
            noise = mix(seeds + np.uint64(step)) >> np.uint64(40)
            level = (noise + np.float32(0.5)).astype(np.float32) * np.float32(2**-24) * steps[:, -1]
            size = (steps >= level[:, None]).argmax(axis=1)
            place = cell * self.width + size
            logs[active] += np.log(np.maximum(chances[place], 1e-30))
            parts.append((active, ids[place]))
            counts[active] += 1
            left = left - size - 1
            more = left > 0
            active, left, rows, seeds = active[more], left[more], rows[more], seeds[more]
            step += 1
        ends = np.concatenate(([0], np.cumsum(counts)))
        pieces = np.empty(ends[-1], np.int32)
        for step, (active, ids) in enumerate(parts):  # drawn from the last piece to the first
            pieces[ends[active + 1] - 1 - step] = ids
        return pieces, ends, logs

    def _open(self, word: int, taken: list[tuple]) -> list[tuple[float, list[tuple]]]:
        """The places that a word's ``taken`` segmentations lead through, from its end to its start.

        Each has the chance that the bytes before it have other segmentations than the taken ones, and its
        choices: the chance of all others that end in a piece, the piece's own chance, its id, its size and
        where the place before it stands in the list, None if no taken one leads there. Chances are added up,
        never taken from 1, so tiny ones are exact.
        """
        todo = [(int(self.sizes[self.rank[word]]), 0, [t[::-1] for t in taken])]
        choices = []
        for left, depth, mine in todo:  # grows on the way
            cell = self.first[left - 1] + self.rank[word] if left else 0
            found = []
            for size, (chance, piece) in enumerate(zip(self.chances[cell].tolist(), self.ids[cell].tolist(),
                                                       strict=True), 1) if left else ():
                if chance > 0:
                    same = [t for t in mine if t[depth] == piece]
                    found.append((chance, piece, size, len(todo) if same else None))
                    if same:
                        todo.append((left - size, depth + 1, same))
            choices.append(found)
        places: list = [None] * len(todo)
        for i in reversed(range(len(todo))):
            found = [(chance * (1.0 if to is None else places[to][0]), chance, piece, size, to)
                     for chance, piece, size, to in choices[i]]
            places[i] = (sum(f[0] for f in found), found)
        return places

    def rest(self, word: int, taken: list[tuple]) -> float:
        """The chance that the word has a segmentation that is not ``taken``."""
        return self._open(word, taken)[0][0]

    def other(self, word: int, taken: list[tuple], seed: int) -> tuple[np.ndarray, float]:
        """Draw a segmentation of a word that is none of ``taken``: its pieces and log-probability."""
        draw, pieces, log = random.Random(seed), [], 0.0
        left, places, at = int(self.sizes[self.rank[word]]), self._open(word, taken), 0
        while left:
            if at is None:
                cell = self.first[left - 1] + self.rank[word]
                found = [(chance, chance, piece, size, None) for size, (chance, piece) in enumerate(
                    zip(self.chances[cell].tolist(), self.ids[cell].tolist(), strict=True), 1) if chance > 0]
            else:
                found = places[at][1]
            _, chance, piece, size, at = draw.choices(found, [f[0] for f in found])[0]
            pieces.append(piece)
            log += math.log(chance)
            left -= size
        return np.array(pieces[::-1], np.int32), log


def _word_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cut texts before each run of blanks and around line ends."""
    edge = np.zeros(len(data) + 1, bool)
    edge[:-1] = (data == 32) | (data == 10)
    edge[1:-1] &= (data[1:] != 32) | (data[:-1] != 32)
    edge[1:] |= data == 10
    edge[offsets] = True
    return np.flatnonzero(edge)


def _cut_long_runs(sums: np.ndarray, inverse: np.ndarray, edges: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Cut words of more than ``MAX_WORD`` bytes at all places that no piece of the vocabulary crosses."""
    sizes = np.diff(edges)
    long = np.flatnonzero(sizes > MAX_WORD)
    if not len(long):
        return edges
    sizes, shift = sizes[long], np.cumsum(sizes[long]) - sizes[long]
    starts = np.arange(sizes.sum()) + np.repeat(edges[long] - shift, sizes)
    left = np.repeat(edges[long + 1], sizes) - starts
    crossed = np.zeros(len(starts) + 1, np.int64)  # changes in the number of pieces across a place
    for size in range(2, len(vocabulary.hashes) + 1):
        inside = np.flatnonzero(left >= size)
        begin = inside[_find(sums, inverse, starts[inside], size, vocabulary)[0]]
        crossed[begin + 1] += 1
        crossed[begin + size] -= 1
    return np.union1d(edges, starts[np.cumsum(crossed)[:-1] == 0])


def _uniform(seed: int, *place: int) -> float:
    value = np.array([seed], np.uint64)
    for number in place:
        value = mix(value + np.uint64(number + 1))
    return (int(value[0]) + 0.5) / 2.0**64


def _bound(location: float | np.ndarray, most: float, chance: float | np.ndarray):
    """The best Gumbel score of a set with total log-probability ``location``, known to be below ``most``."""
    with np.errstate(divide="ignore", over="ignore"):
        return location - np.log(np.exp(location - most) - np.log(chance))


def _sample_text(words: _Words, mine: np.ndarray, seed: int, draws: list, first: int, last: int,
                 samples: int) -> list[tuple[np.ndarray, float, float]]:
    """Search for the best ``samples`` segmentations of one text: (pieces, log-probability, inclusion)."""
    def run(draw: int, start: int, end: int) -> np.ndarray:
        pieces, ends, _ = draws[draw]
        return pieces[ends[first + start]:ends[first + end]]

    paths: list[tuple[np.ndarray, list]] = []  # log-probability of each word, runs of pieces
    nodes: list[tuple[np.ndarray, np.ndarray]] = []  # by path and word: bound, log-probability before
    taken: dict[tuple[int, int], list[tuple]] = {}  # by node: the word's segmentations already drawn
    waiting: list[tuple[int, int, float]] = []  # nodes with hardly any chance: path, word, score of the path

    def add(score: float, logs: np.ndarray, runs: list, start: int) -> None:
        """Keep a segmentation and open a node for each later word at which others part from it."""
        before = np.concatenate(([0.0], np.cumsum(logs[:-1])))
        before = before[:np.searchsorted(-before, 60.0)]  # beyond, less than e**-60 of all is left
        rest = -np.expm1(logs[:len(before)])
        noise = mix(np.arange(len(before), dtype=np.uint64) + np.uint64((seed + len(paths)) % 2**63))
        with np.errstate(divide="ignore"):
            bounds = _bound(before + np.log(rest), score, (noise >> np.uint64(11)) * 2.0**-53 + 2.0**-54)
        rare = np.flatnonzero(rest <= LEAST_REST)
        waiting.extend((len(paths), int(word), score) for word in rare[rare >= start])
        bounds[rare] = -np.inf
        bounds[:start] = -np.inf
        paths.append((logs, runs))
        nodes.append((bounds, before))

    def pieces_at(runs: list, word: int) -> tuple:
        """The pieces that a segmentation has for one word."""
        source = next(d for d, s, e in runs if s <= word < e)
        return tuple((source if isinstance(source, np.ndarray) else run(source, word, word + 1)).tolist())

    def rest_at(word: int, known: list[tuple]) -> float:
        return words.rest(mine[word], known)

    def open_waiting() -> None:
        """Open the nodes that were put off, by the exact chance of what they stand for."""
        for path, word, score in waiting:
            known = taken.setdefault((path, word), [pieces_at(paths[path][1], word)])
            if word < len(nodes[path][0]) and (rest := rest_at(word, known)) > 0:
                nodes[path][0][word] = _bound(nodes[path][1][word] + np.log(rest), score, _uniform(seed, path, word))
        waiting.clear()

    add(-np.log(-np.log(_uniform(seed, 0))), draws[0][2][first:last], [(0, 0, last - first)], 0)
    while len(paths) < samples:
        if waiting and all(bounds.max(initial=-np.inf) == -np.inf for bounds, _ in nodes):
            open_waiting()
        path = max(range(len(nodes)), key=lambda i: nodes[i][0].max(initial=-np.inf))
        bounds, before = nodes[path]
        word = int(bounds.argmax()) if len(bounds) else 0
        if not len(bounds) or bounds[word] == -np.inf:
            break
        score, fresh, (old_logs, old_runs) = float(bounds[word]), len(paths), paths[path]
        known = taken.setdefault((path, word), [pieces_at(old_runs, word)])
        pieces, log = words.other(mine[word], known, seed + fresh * 1_000_003 + word)
        known.append(tuple(pieces.tolist()))
        rest = rest_at(word, known)
        bounds[word] = -np.inf if rest <= 0 else _bound(
            before[word] + np.log(rest), score, _uniform(seed, fresh, word))
        runs = [(d, s, min(e, word)) for d, s, e in old_runs if s < word]
        runs += [(pieces, word, word + 1), (fresh, word + 1, last - first)]
        add(score, np.concatenate((old_logs[:word], [log], draws[fresh][2][first + word + 1:last])),
            runs, word + 1)
    limit = max(bounds.max(initial=-np.inf) for bounds, _ in nodes)
    results = []
    for logs, runs in paths:
        total = float(logs.sum())
        pieces = [d if isinstance(d, np.ndarray) else run(d, s, e) for d, s, e in runs if s < e]
        inclusion = 1.0 if limit == -np.inf else float(-np.expm1(-np.exp(min(total - limit, 50.0))))
        results.append((np.concatenate(pieces) if pieces else np.zeros(0, np.int32), total, inclusion))
    return results


def sample_texts(texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, samples: int):
    """Yield for each text its sampled segmentations, best noisy score first."""
    data, offsets = text_bytes(texts)
    for low, high in row_slices(offsets, _BATCH_BYTES):
        part, rows = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        if not len(part):
            yield from ([(np.zeros(0, np.int32), 0.0, 1.0)] for _ in range(low, high))
            continue
        sums, inverse = prefix_hashes(part)
        edges = _cut_long_runs(sums, inverse, _word_edges(part, rows), vocabulary)
        starts, sizes = edges[:-1], np.diff(edges)
        names = mix((sums[edges[1:]] - sums[starts]) * inverse[starts]) + sizes.astype(np.uint64)
        _, firsts, words = np.unique(names, return_index=True, return_inverse=True)
        lattice = _Words(part, starts[firsts], sizes[firsts], vocabulary)
        text_words = np.searchsorted(edges, rows)
        place = np.arange(len(starts)) - np.repeat(text_words[:-1], np.diff(text_words))
        own = np.repeat(seeds[low:high], np.diff(text_words))
        draws = [lattice.draw(words, mix(own + mix((place * samples + s).astype(np.uint64))))
                 for s in range(samples)]
        for i, (first, last) in enumerate(zip(text_words[:-1], text_words[1:], strict=True)):
            if first == last:
                yield [(np.zeros(0, np.int32), 0.0, 1.0)]
            else:
                yield _sample_text(lattice, words[first:last], int(seeds[low + i]), draws, first, last, samples)


def encode_samples(documents: DataFrame, model_file: str, samples: int = 2, seed: int = 0) -> DataFrame:
    """Draw up to ``samples`` different segmentations of every document.

    Returns one row for each: doc_id, sample (from 1, best noisy score first), pieces (ids in
    the model), log_prob, inclusion (the chance that the sample is among those drawn, given the next
    best score) and exact (whether decoding gives back the text). A text with
    fewer segmentations has fewer rows; a null or empty text has one without pieces. Draws depend
    on doc_id, text and ``seed`` only.
    """
    ship_package(documents.sparkSession)
    vocabulary = load_vocabulary(model_file)

    def encode(batches):
        table = np.array(vocabulary.pieces, object)
        for batch in batches:
            seeds = batch.column(2).to_numpy().view(np.uint64)
            columns = ([], [], [], [], [], [])
            for doc_id, text, found in zip(batch.column(0), batch.column(1), sample_texts(
                    batch.column(1), seeds, vocabulary, samples), strict=True):
                wanted = (text.as_py() or "").encode()
                for number, (pieces, log_prob, inclusion) in enumerate(found, 1):
                    row = (doc_id, number, pieces, log_prob, inclusion, b"".join(table[pieces]) == wanted)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
            ends = np.concatenate(([0], np.cumsum([len(p) for p in columns[2]]))).astype(np.int32)
            pieces = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *columns[2]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([d.as_py() for d in columns[0]], batch.column(0).type),
                 pa.array(columns[1], pa.int32()), pieces, pa.array(columns[3], pa.float64()),
                 pa.array(columns[4], pa.float64()), pa.array(columns[5], pa.bool_())],
                ["doc_id", "sample", "pieces", "log_prob", "inclusion", "exact"])

    kind = dict(documents.dtypes)["doc_id"]
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text", F.lit(seed)).alias("seed"))
    return keyed.mapInArrow(encode, f"doc_id {kind}, sample int, pieces array<int>, log_prob double, "
                                    "inclusion double, exact boolean")
