"""Secrets in texts, also behind layers of encoding.

Every text is scanned for credential patterns, then decoded into layers: the whole text without its percent or Unicode escapes, and
each run of base64, as ASCII or UTF-16 text or as gzip or zlib data. Layers are scanned and decoded in turn
until nothing is left to decode. Base64 may be wrapped into lines and may follow other characters of its alphabet, as in a
path, so it is decoded from each of four neighbouring starts. A layer that was seen before is skipped, so data that decodes to itself
ends. What a layer holds is reported at the place in the original text that it came from.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnscope.functions.shipping import ship_module
from turnscope.llm.byte_bpe import small_batches

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex")
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A next line that begins with an ordinary word is taken for prose, not for more of the data.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*(?![A-Z]?[a-z]+(?![A-Za-z0-9+/=_-]))[A-Za-z0-9+/_-]+)*={0,2}")
_BREAK = re.compile(r"\s+")
#: Decoded bytes without so long a run of ASCII characters hold neither a credential nor an encoded one.
_READABLE = re.compile(rb"[\x20-\x7e]{12}")
#: The same in UTF-16, whichever byte comes first.
_WIDE = re.compile(rb"(?:[\x20-\x7e]\x00){11}[\x20-\x7e]")
#: How gzip and zlib data begin.
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
_PERCENT_BYTES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE_UNITS = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
#: Compressed data is unpacked and scanned so many bytes at a time. Each part begins with the end of the one before.
UNPACKED_AT_ONCE, OVERLAP = 32_000_000, 100_000


@dataclass
class Layer:
    """A decoded text. ``places`` has where each of its characters began in the layer above, and the end of
    the last; with two entries for a longer text, all of it stands for one stretch. ``stops`` has where each character ended,
    if that isn't where the next one began."""

    text: str
    places: list[int] | np.ndarray
    above: Layer | None = None
    stops: np.ndarray | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Span of the original text behind ``text[start:end]``."""
        layer = self
        while layer.above:
            whole = len(layer.places) != len(layer.text) + 1
            if whole:
                start, end = layer.places[0], layer.places[-1]
            else:
                start, end = layer.places[start], layer.places[end] if layer.stops is None else layer.stops[end - 1]
            layer = layer.above
        return int(start), int(end)


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every credential written openly in ``text``."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(*match.span(), "assign") for match in _ASSIGN.finditer(text) if len(match[2]) >= 6]
    if "AKIA" in text:
        found += [(*match.span(), "access") for match in _ACCESS.finditer(text)]
    found += [(*match.span(), "hex") for match in _HEX.finditer(text)]
    return sorted(found, key=_order)


def _order(span: tuple[int, int, str]) -> tuple[int, int, int]:
    return span[0], KINDS.index(span[2]), span[1]


def percent_pieces(run: str) -> Iterator[tuple[str, int]]:
    """Characters behind a run of percent escapes, and the length of each one's escapes."""
    raw = bytes.fromhex(run.replace("%", ""))
    for char in raw.decode("utf-8", "surrogateescape"):
        yield char, 3 * len(char.encode("utf-8", "surrogateescape"))


def unicode_pieces(run: str) -> Iterator[tuple[str, int]]:
    """Characters behind a run of Unicode escapes, and the length of each one's escapes."""
    raw = bytes.fromhex(run.replace("\\u", ""))
    for char in raw.decode("utf-16-be", "surrogatepass"):
        yield char, 3 * len(char.encode("utf-16-be", "surrogatepass"))


def unescape(layer: Layer, units: re.Pattern, pieces) -> Layer | None:
    """The whole layer with all runs of escapes undone, or None if it has none."""
    text, places, at = [], [], 0
    for run in units.finditer(layer.text):
        text.append(layer.text[at:run.start()])
        places.append(np.arange(at, run.start()))
        at = run.start()
        chars, sizes = zip(*pieces(run[0]), strict=True)
        text += chars
        ends = at + np.cumsum(sizes)
        places.append(ends - sizes)
        at = int(ends[-1])
    if not text:
        return None
    text.append(layer.text[at:])
    return Layer("".join(text), np.concatenate([*places, np.arange(at, len(layer.text) + 1)]), layer)


def unpacked(raw: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and content of gzip and zlib data anywhere in ``raw``. Long content comes in parts that overlap."""
    at = 0
    while head := _PACKED.search(raw, at):
        at = head.start() + 1
        stream = zlib.decompressobj(47)
        packed, kept, parts = memoryview(raw)[head.start():], b"", False
        try:
            while out := stream.decompress(packed, UNPACKED_AT_ONCE):
                out = kept + out
                if _READABLE.search(out) or _WIDE.search(out):
                    yield head.start(), len(raw) - len(stream.unused_data), out
                kept, packed, parts = out[-OVERLAP:], stream.unconsumed_tail, True
        except zlib.error:
            continue
        if parts and stream.eof:
            at = len(raw) - len(stream.unused_data)


def readings(raw: bytes) -> Iterator[tuple[str, slice]]:
    """``raw`` as text, and which of its bytes the characters are."""
    if _READABLE.search(raw):
        yield ascii_text(raw), slice(None)
    if wide := _WIDE.search(raw):
        chosen = slice(wide.start() % 2, None, 2)
        yield ascii_text(raw[chosen]), chosen


def ascii_text(raw: bytes) -> str:
    """``raw`` with a separator for every byte that no credential has, encoded or not."""
    return raw.translate(_ASCII).decode("ascii")


_ASCII = bytes(code if 32 <= code < 127 or code in b"\t\n\r" else 11 for code in range(256))


def base64_layers(layer: Layer, part: re.Match) -> Iterator[Layer]:
    """Layers of a run of base64 characters, which may go on over several lines."""
    body = part[0].rstrip("=")
    where = np.arange(part.start(), part.start() + len(body))
    if "\n" in body:
        where = where[~np.isin(np.frombuffer(body.encode(), np.uint8), list(b"\r\n\t "))]
        body = _BREAK.sub("", body)
    body = body.translate(_URL_SAFE)
    for skipped in range(4):
        own = body[skipped:]
        own = own[:-1] if len(own) % 4 == 1 else own
        raw = base64.b64decode(own + "=" * (-len(own) % 4))
        # Three bytes come from four characters.
        edge = skipped + np.arange(len(raw) + 1) * 4 // 3
        starts, stops = where[np.minimum(edge, len(where) - 1)], where[edge[1:] - 1] + 1
        if len(stops):
            stops[-1] = part.end()
        for text, chosen in readings(raw):
            yield Layer(text, np.append(starts[:-1][chosen], starts[-1]), layer, stops[chosen])
        for start, end, content in unpacked(raw):
            for text, _ in readings(content):
                yield Layer(text, [starts[start], stops[end - 1]], layer)


def decoded_layers(layer: Layer) -> Iterator[Layer]:
    """Layers directly below ``layer``."""
    for mark, units, pieces in (("%", _PERCENT_BYTES, percent_pieces), ("\\u", _UNICODE_UNITS, unicode_pieces)):
        if mark in layer.text and (plainer := unescape(layer, units, pieces)):
            yield plainer
    for part in _BASE64.finditer(layer.text):
        yield from base64_layers(layer, part)


_URL_SAFE = str.maketrans("-_", "+/")


def all_spans(text: str) -> list[tuple[int, int, str, bool]]:
    """Start, end and kind of every credential in ``text``, and whether it only shows after decoding."""
    root = Layer(text, [])
    plain = plain_spans(text)
    hidden, seen, work = set(), {(text, 0)}, [root]
    while work:
        for layer in decoded_layers(work.pop()):
            key = layer.text, layer.origin(0, len(layer.text))[0]
            if key not in seen:
                seen.add(key)
                hidden.update((*layer.origin(a, b), kind) for a, b, kind in plain_spans(layer.text))
                work.append(layer)
    found = [(*span, False) for span in plain] + [(*span, True) for span in hidden.difference(plain)]
    return sorted(found, key=_order)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``secrets`` of every row: an array of ``kind``, ``start``, ``end`` and ``hidden``.

    Kinds are ``assign`` (a name such as password, a sign and a value of 6 characters or more), ``access`` (access key ids)
    and ``hex`` (24 or more hexadecimal digits). Positions are in characters, end exclusive; ``hidden`` ones only
    show after decoding. Null and empty texts have an empty array.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            found = [
                [{"kind": kind, "start": start, "end": end, "hidden": hidden} for start, end, kind, hidden in all_spans(row or "")]
                for row in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPANS)], [key, "secrets"])

    kept = docs.select(key, text)
    kind = kept.schema[0].dataType.simpleString()
    return kept.mapInArrow(run, f"`{key}` {kind}, secrets array<struct<kind:string,start:long,end:long,hidden:boolean>>")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("hidden", pa.bool_())]))

ship_module(__name__)
