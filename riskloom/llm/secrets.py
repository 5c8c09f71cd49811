"""Secrets in texts, also under layers of encoding.

A text is scanned as it is. Then a worklist unwraps what is encoded in it: percent
escapes, Unicode escapes, Base64 and compressed data, one inside the other in
any order. Each new layer is scanned, and its findings are traced back to the
characters of the original text that carry them. A layer seen before at the same
place is not opened again, so the work always ends.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import with_computed

KINDS = ("assign", "access", "hex")
# Runs on text whose ASCII letters are lower-case, so any case matches.
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# The same over several lines, which may be indented.
_BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+[\x20\t]*+\r?\n[\x20\t]*+(?=[A-Za-z0-9+/_-]))++[A-Za-z0-9+/_-]++={0,2}")
# How gzip and zlib streams begin, as bytes and as characters.
_PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")
# In text, x^ stands alone too; a packed stream goes on with bytes beyond ASCII.
_PACKED_TEXT = re.compile("\x1f\x8b|x[\x01\x9c\xda]|x\\^(?=[\x00-\xff]{16})(?=[\x00-\x7f]{0,15}[\x80-\xff])")
# JSON writes some bytes of a packed stream this way, beside Unicode escapes.
_SHORT = re.compile(r"""\\["\\/bfnrt]""")
_SHORT_MEANS = dict(zip('"\\/bfnrt', '"\\/\b\f\n\r\t', strict=True))
_BLOCK, _LEAST_STEP = 1 << 14, 1 << 21


class Layer(NamedTuple):
    """Decoded text; character i comes from ``start[i]:end[i]`` of the original."""

    text: str
    start: np.ndarray
    end: np.ndarray


def findings(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind number and end of each secret written openly in ``text``."""
    for m in _ASSIGN.finditer(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")):
        if m.end() - m.start(1) >= 6:
            yield m.start(), 0, m.end()
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        for m in pattern.finditer(text):
            yield m.start(), kind, m.end()


def _replaced(layer: Layer, pattern: re.Pattern, decode: Callable[[str], tuple[str, np.ndarray | list[int]]]) -> Iterator[Layer]:
    """The layer with every match decoded; nothing without a match."""
    text, start, end, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        plain, widths = decode(m[0])
        stops = m.start() + np.cumsum(widths, dtype=np.int64)
        text += [layer.text[at:m.start()], plain]
        start += [layer.start[at:m.start()], layer.start[stops - np.array(widths)]]
        end += [layer.end[at:m.start()], layer.end[stops - 1]]
        at = m.end()
    if at:
        yield Layer("".join([*text, layer.text[at:]]), np.concatenate([*start, layer.start[at:]]),
                    np.concatenate([*end, layer.end[at:]]))


def _as_text(data: bytes) -> tuple[str, np.ndarray]:
    """Decoded bytes and how many bytes each character takes.

    A byte that isn't UTF-8 becomes a lone surrogate, so the text still holds all bytes.
    """
    text = data.decode("utf-8", "surrogateescape")
    if len(text) == len(data):
        return text, np.ones(len(data), dtype=np.int64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    widths = np.searchsorted([0x80, 0x800, 0x10000], codes, side="right") + 1
    return text, np.where((codes >= 0xDC80) & (codes <= 0xDCFF), 1, widths)


def _percent(run: str) -> tuple[str, np.ndarray]:
    """Characters of an escaped run and how many characters of it each takes."""
    text, widths = _as_text(bytes.fromhex(run.replace("%", "")))
    return text, 3 * widths


def _unicode(run: str) -> tuple[str, list[int]]:
    units = bytes.fromhex(run.replace("\\u", ""))
    plain = units.decode("utf-16-be", "replace")
    widths = [6 * (len(c.encode("utf-16-be")) // 2) for c in plain]
    return (plain, widths) if sum(widths) == len(run) else ("?" * (len(run) // 6), [6] * (len(run) // 6))


def _inflated(data: memoryview) -> Iterator[tuple[bytes, int]]:
    """Blocks of what the stream at the start of ``data`` holds, and how many bytes were read so far.

    A damaged or cut stream is read as far as it goes.
    """
    stream = zlib.decompressobj(47)
    for at in range(0, len(data), _BLOCK):
        rest = data[at:at + _BLOCK]
        upto = at + len(rest)
        try:
            while block := stream.decompress(rest, _BLOCK):
                rest = stream.unconsumed_tail
                yield block, upto - len(rest) - len(stream.unused_data)
        except zlib.error:
            return
        if stream.eof:
            yield b"", upto - len(stream.unused_data)
            return


def _steps(blocks: Iterator[tuple[bytes, int]], size: int) -> Iterator[bytes]:
    """The blocks joined to parts of about ``size`` bytes."""
    part = bytearray()
    for block, _ in blocks:
        part += block
        if len(part) >= size:
            yield bytes(part)
            part.clear()
    yield bytes(part)


def _unpacked(layer: Layer) -> Iterator[Layer]:
    """Layers for the gzip and zlib streams in the layer's bytes, wherever they begin.

    A large stream comes in pieces, each sharing half with the next. That half is at least
    as long as the packed stream, so what is packed once more inside fits a piece.
    """
    readings = [layer.text.encode("utf-8", "surrogateescape")]
    if _PACKED_TEXT.search(layer.text):  # Unicode escapes give each byte as a character
        readings.append(layer.text.encode("latin-1", "replace"))
    for data in readings:
        at, stops = 0, None
        while m := _PACKED.search(data, at):
            packed = memoryview(data)[m.start():]
            size = used = 0
            for block, used in _inflated(packed):
                size += len(block)
            at = m.start() + max(used, 1)
            if not size:
                continue
            if stops is None:
                stops = np.arange(1, len(data) + 1) if len(data) == len(layer.text) else np.cumsum(_as_text(data)[1])
            first, last = np.searchsorted(stops, [m.start(), at - 1], side="right")
            for a, b in pairwise(chain(_steps(_inflated(packed), max(used, _LEAST_STEP)), [b""])):
                if text := _as_text(a + b)[0]:
                    yield Layer(text, np.broadcast_to(layer.start[first], len(text)), np.broadcast_to(layer.end[last], len(text)))


def _base64(layer: Layer) -> Iterator[Layer]:
    """Layers for each Base64 run, read from each of its first four characters.

    What stands before the encoded text, such as the path of a URL, can belong to
    the run. One of the four readings is in step with the encoded text all the same.
    """
    for m in chain(_BASE64.finditer(layer.text), _BASE64_LINES.finditer(layer.text) if "\n" in layer.text else ()):
        whole = "".join(m[0].split()).rstrip("=").translate({45: "+", 95: "/"})
        place = m.start() + np.flatnonzero(np.frombuffer(m[0].encode(), dtype=np.uint8) > 32)
        for skipped in range(4):
            run = whole[skipped:]
            if len(run) % 4 == 1:  # a single character is less than a byte
                run = run[:-1]
            text, widths = _as_text(base64.b64decode(run + "=" * (-len(run) % 4)))
            stops = np.cumsum(widths)  # three bytes take four characters
            first, last = (stops - widths) * 4 // 3, np.minimum(-(-stops * 4 // 3), len(run)) - 1
            yield Layer(text, layer.start[place[skipped + first]], layer.end[place[skipped + last]])


def _opened(layer: Layer) -> Iterator[Layer]:
    """What each decoder makes of a layer."""
    yield from _replaced(layer, _PERCENT, _percent)
    yield from _replaced(layer, _UNICODE, _unicode)
    if _PACKED_TEXT.search(layer.text):
        yield from _replaced(layer, _SHORT, lambda escape: (_SHORT_MEANS[escape[1]], [2]))
    yield from _base64(layer)
    yield from _unpacked(layer)


def scan_text(text: str | None) -> tuple[list, list]:
    """Secrets written openly, and all secrets; both as sorted (start, kind number, end)."""
    text = text or ""
    plain = sorted(findings(text))
    if not any(p.search(text) for p in (_PERCENT, _UNICODE, _BASE64, _PACKED_TEXT)):
        return plain, plain
    place, found, seen = np.arange(len(text) + 1), set(plain), {(sha256(text.encode()).digest(), 0, len(text))}
    work = [_opened(Layer(text, place[:-1], place[1:]))]
    while work:
        new = next(work[-1], None)
        if new is None:
            work.pop()
            continue
        mark = sha256(new.text.encode("utf-8", "surrogatepass")).digest(), int(new.start[0]), int(new.end[-1])
        if mark not in seen:
            seen.add(mark)
            found.update((int(new.start[a]), kind, int(new.end[b - 1])) for a, kind, b in findings(new.text))
            work.append(_opened(new))
    return plain, sorted(found)


def _listed(spans: list) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``open_spans`` and ``spans`` of every row.

    Both are lists like ``assign:10:42,hex:20:42`` by start and kind, in characters,
    the end exclusive. ``spans`` also covers encoded secrets. A NULL or empty text
    has none. Repeated rows stay; other columns are ignored.
    """
    def scan(texts: list[str | None]) -> tuple[list, list]:
        scanned = [scan_text(t) for t in texts]
        return [_listed(a) for a, _ in scanned], [_listed(b) for _, b in scanned]

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_computed(docs, ["text"], "open_spans string, spans string", lambda: scan).drop("text")
