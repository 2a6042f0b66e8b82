"""Secret scanning through nested encodings.

A text is searched for credentials, then everything in it that looks encoded (URL
escapes, Unicode escapes, base64, compressed bytes) is unwrapped and searched again,
layer by layer, until nothing new appears. A layer seen before in the same place is not
opened twice. Findings in an inner layer are mapped back to the characters of the
outer text that carry them; those in compressed bytes, to all characters of these bytes.
"""

from __future__ import annotations

import base64
import codecs
import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustgate.session import ship_package

KINDS = ("assign", "access", "hex")
PIECE = 1 << 20  # characters of an unpacked layer that are searched at a time
LONGEST_RUN = 16 * PIECE  # an unpacked run without any break is searched in pieces of this size
OVERLAP = 1 << 16  # characters that two pieces of such a run share
MARK = "[SECRET]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("password", "passwd", "secret", "token", "api")
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
# A line break within base64, as it is or written as an escape.
_BREAK = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*")
# Base64 goes on in the next line if that holds nothing else up to its end or a closing sign.
_BASE64 = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}+(?:{_BREAK.pattern}[A-Za-z0-9+/_-]++"
                     r"(?=[ \t]*(?:[\r\n]|\\[rn]|\Z)|[=\"'<]))*+={0,2}")
# The least secret has 12 bytes, so shorter readable stretches of decoded bytes hold none.
_READABLE = re.compile(rb"(?:[\t-\r\x1c-\x1f\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]"
                       rb"|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xed[\x80-\x9f][\x80-\xbf]|\xf0[\x90-\xbf][\x80-\xbf]{2}"
                       rb"|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2}){12,}+")
# First bytes of gzip, zlib and Zstandard data, in base64 and in escapes.
_PACKED_BASE64 = re.compile(r"H4sI|KLUv/[Q-f]|(?<![A-Za-z0-9])e[AFJN]")
_PACKED_ESCAPES = re.compile(r"E1fE8b|(?:x|E78)(?:\^|E(?:01|5e|9c|da))|(?:\(|E28)Eb5".replace("E", r"(?:%|\\x|\\u00)"),
                             re.IGNORECASE)
# Characters that stand for one byte each, as URLs, forms and program texts write them.
_BYTES = tuple(re.compile(rf"{escape}|[^\r\nĀ-\U0010ffff]") for escape in (
    r"%([0-9A-Fa-f]{2})", r"%([0-9A-Fa-f]{2})|(\+)", r"\\(?:x|u00)([0-9A-Fa-f]{2})|\\([abfnrtv0\\'\"])"))
_SIGNS = {"+": " ", r"\a": "\a", r"\b": "\b", r"\f": "\f", r"\n": "\n", r"\r": "\r", r"\t": "\t", r"\v": "\v",
          r"\0": "\0", r"\\": "\\", r"\'": "'", r"\"": '"'}
# Start of a line in which no base64 of the line before goes on.
_OTHER_LINE = re.compile(r"""[ \t]*(?:[\r\n]|[A-Za-z0-9+/_-]*+(?:[ \t]+\S|[^A-Za-z0-9+/_\s"'<=\\-]))""")


class Layer(NamedTuple):
    """A text with, for each character, the span of the outermost text it comes from."""

    text: str
    starts: Sequence[int]
    ends: Sequence[int]


def base_secrets(text: str) -> list[tuple[int, int, int]]:
    """Find secrets written openly as (start, kind, end), ordered."""
    found = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _unescaped(layer: Layer) -> Iterator[Layer]:
    """Unwrap all URL and Unicode escapes of a layer at once, so a secret may lie across them."""
    pieces, starts, ends, at = [], array("q"), array("q"), 0
    for match in _ESCAPES.finditer(layer.text):
        run, width = match.group(), 3
        if run[0] == "%":
            codes = bytes.fromhex(run.replace("%", ""))
            text = codes.decode("utf-8", "replace")
            sizes = [width * len(c.encode("utf-8")) for c in text]
            if "�" in text:
                text, sizes = codes.decode("latin-1"), [width] * len(codes)
        else:
            units = re.findall(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})", run)
            text = "".join(chr(int(a or b, 16)) for a, b in units)
            sizes = [6 if a else 4 for a, _ in units]
        pieces += [layer.text[at:match.start()], text]
        starts.extend(layer.starts[at:match.start()])
        ends.extend(layer.ends[at:match.start()])
        place = match.start()
        for size in sizes:
            starts.append(layer.starts[place])
            ends.append(layer.ends[place + size - 1])
            place += size
        at = match.end()
    if pieces:
        starts.extend(layer.starts[at:])
        ends.extend(layer.ends[at:])
        yield Layer("".join(pieces) + layer.text[at:], starts, ends)


class _Unpacking:
    """Unpacked pieces of gzip, zlib or Zstandard bytes; ``taken`` counts the bytes used."""

    def __init__(self, data: Iterable[bytes]):
        self.data, self.taken = data, 0

    def __iter__(self) -> Iterator[bytes]:
        stream, rest = None, b""
        # Small steps bound what one step can unpack to.
        for step in (part[at:at + 1024] for part in self.data for at in range(0, len(part), 1024)):
            rest += step
            while rest and (stream or len(rest) >= 4):
                if not stream and rest[:4] == b"\x28\xb5\x2f\xfd":
                    stream = zstandard.ZstdDecompressor().decompressobj()
                elif not stream and (rest[:2] == b"\x1f\x8b" or rest[:1] == b"\x78"):
                    stream = zlib.decompressobj(47)
                elif not stream:
                    return
                try:
                    piece = stream.decompress(rest)
                except (zlib.error, zstandard.ZstdError):
                    return
                left = stream.unused_data if stream.eof else b""
                self.taken += len(rest) - len(left)
                rest, stream = left, None if stream.eof else stream
                if piece:
                    yield piece


def _texts(data: Iterable[bytes]) -> Iterator[str]:
    """Join bytes to texts of about a piece, cut between lines that can't share a secret."""
    decoder, text, searched = codecs.getincrementaldecoder("utf-8")("replace"), "", 0
    for part in data:
        text += decoder.decode(part)
        if len(text) - searched < PIECE:
            continue
        at = len(text)
        while (at := text.rfind("\n", searched, at)) >= 0 and not _OTHER_LINE.match(text, at + 1):
            pass
        searched = len(text)
        if at >= 0:
            yield text[:at + 1]
            text, searched = text[at + 1:], 0
        elif len(text) >= LONGEST_RUN:
            yield text
            text, searched = text[-OVERLAP:], 0
    yield text


def _packed_kinds(data: Callable[[], Iterable[bytes]], opened: frozenset[bytes]) -> tuple[set[int], int]:
    """Return the kinds of secrets in compressed bytes, and how many bytes these are.

    ``data`` gives the bytes anew at each call, so that they are never held as a whole.
    ``opened`` has the digests of the layers around: data may unpack to itself.
    """
    digest, stream, size = sha256(), _Unpacking(data()), 0
    for piece in stream:
        digest.update(piece)
        size += len(piece)
    if not size or digest.digest() in opened:
        return set(), stream.taken
    opened |= {digest.digest()}
    kinds, _ = _packed_kinds(lambda: _Unpacking(data()), opened)
    if not kinds:
        for text in _texts(_Unpacking(data())):
            kinds.update(kind for _, kind, _ in all_secrets(text, opened))
    return kinds, stream.taken


def _spelt(text: str, at: int, pattern: re.Pattern, ends: array) -> Iterator[bytes]:
    """Yield the bytes that a text spells from a place on; ``ends`` gets the end of each."""
    data = bytearray()
    for match in pattern.finditer(text, at):
        written = match.group()
        data.append(int(match[1], 16) if match.lastindex == 1 else ord(_SIGNS[written] if match.lastindex else written))
        ends.append(match.end())
        if len(data) == 1024:
            yield bytes(data)
            data.clear()
    yield bytes(data)


def _escaped_packs(layer: Layer, opened: frozenset[bytes]) -> Iterator[tuple[int, int, int]]:
    """Find secrets in compressed bytes that are written with escapes."""
    done = 0
    for match in _PACKED_ESCAPES.finditer(layer.text) if "%" in layer.text or "\\" in layer.text else ():
        first = match.start()
        for pattern in _BYTES if first >= done else ():
            ends = array("q")
            kinds, taken = _packed_kinds(lambda: _spelt(layer.text, first, pattern, ends), opened)
            if kinds:
                done = ends[taken - 1]
                yield from ((layer.starts[first], kind, layer.ends[done - 1]) for kind in kinds)
                break


def _runs(layer: Layer) -> Iterator[tuple[str, Sequence[int]]]:
    """Yield every base64 run, its lines joined, with the places of its characters and padding."""
    for match in _BASE64.finditer(layer.text):
        run, first = match.group(), match.start()
        places = range(first, match.end())
        if breaks := list(_BREAK.finditer(run)):
            lines = zip([0, *(b.end() for b in breaks)], [*(b.start() for b in breaks), len(run)], strict=True)
            places = array("q", (first + at for start, end in lines for at in range(start, end)))
            run = _BREAK.sub("", run)
        yield run.rstrip("=").replace("-", "+").replace("_", "/"), places


def _from_base64(run: str) -> bytes:
    run = run[:-1] if len(run) % 4 == 1 else run
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _base64_packs(layer: Layer, opened: frozenset[bytes]) -> Iterator[tuple[int, int, int]]:
    """Find secrets in compressed bytes that are written in base64."""
    for run, places in _runs(layer):
        done = 0
        for match in _PACKED_BASE64.finditer(run):
            first = match.start()
            if first < done:
                continue
            kinds, taken = _packed_kinds(lambda: (_from_base64(run[at:at + 4096])
                                                  for at in range(first, len(run), 4096)), opened)
            if kinds:
                done = first + (taken * 4 + 2) // 3
                done = done if done < len(run) else len(places)
                yield from ((layer.starts[places[first]], kind, layer.ends[places[done - 1]]) for kind in kinds)


def _decoded(layer: Layer) -> Iterator[Layer]:
    """Unwrap all readable text in base64 runs, which may begin after any of their characters."""
    for run, places in _runs(layer):
        for shift in range(4):
            for match in _READABLE.finditer(_from_base64(run[shift:])):
                text, starts, ends, place = match.group().decode(), array("q"), array("q"), match.start()
                for character in text:
                    size = len(character.encode())
                    starts.append(layer.starts[places[shift + place * 4 // 3]])
                    ends.append(layer.ends[places[min(len(run), shift + ((place + size) * 4 + 2) // 3) - 1]])
                    place += size
                yield Layer(text, starts, ends)


def all_secrets(text: str, opened: frozenset[bytes] = frozenset()) -> list[tuple[int, int, int]]:
    """Find secrets in a text and in every layer encoded within it, ordered, each span once.

    ``opened`` has the digests of the compressed layers that the text was found in.
    """
    places = range(len(text) + 1)
    work, seen, found = [Layer(text, places[:-1], places[1:])], set(), set()
    while work:
        layer = work.pop()
        found.update((layer.starts[start], kind, layer.ends[end - 1])
                     for start, kind, end in base_secrets(layer.text))
        found.update(_escaped_packs(layer, opened))
        found.update(_base64_packs(layer, opened))
        for unwrap in (_unescaped, _decoded):
            for inner in unwrap(layer):
                place = inner.text, inner.starts[0], inner.ends[-1]
                if place not in seen:
                    seen.add(place)
                    work.append(inner)
    return sorted(found)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """List the secrets of every document; a null text is empty.

    Returns doc_id; n_assign, n_access and n_hex, the numbers of secrets written openly;
    base_sha256, the digest of their spans; and spans, all findings with those in encoded
    layers, each ``kind:start:end`` in characters of the text.
    """
    @F.arrow_udf("struct<n_assign:long,n_access:long,n_hex:long,base_sha256:string,spans:string>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            base = base_secrets(text or "")
            kinds = [kind for _, kind, _ in base]
            rows.append((*(kinds.count(k) for k in range(3)),
                         sha256(_written(base).encode()).hexdigest(), _written(all_secrets(text or ""))))
        names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64() if i < 3 else pa.string()) for i, c in enumerate(columns)], names)

    ship_package(documents.sparkSession)
    return documents.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def redact_secrets(text: Column) -> Column:
    """Replace every secret, open or encoded, by a mark; a null text stays null."""
    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if text is None else redacted(text) for text in texts.to_pylist()],
                        pa.string())

    return redact(text)


def redacted(text: str) -> str:
    """Return ``text`` with each run of overlapping secret spans replaced by one mark."""
    pieces, at = [], 0
    for start, _, end in all_secrets(text):
        if start >= at:
            pieces += [text[at:start], MARK]
        at = max(at, end)
    return "".join(pieces) + text[at:]
