"""Decode nested encodings layer by layer while tracking offsets into the source text.

Binary layers are also strings: bytes that are not valid UTF-8 are kept as lone surrogates.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import cache, partial
from itertools import accumulate
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# One percent-encoded UTF-8 character, falling back to a single byte.
_PERCENT_ESCAPE_PATTERN = re.compile(
    r"%(?:[CD][0-9A-F]%[89AB][0-9A-F]|E[0-9A-F](?:%[89AB][0-9A-F]){2}"
    r"|F[0-4](?:%[89AB][0-9A-F]){3}|[0-9A-F]{2})",
    re.IGNORECASE | re.ASCII,
)
# The soft hyphen, zero-width spaces and joiners, and the byte-order mark.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Backslash escapes, HTML entities, invisible characters and ASCII homoglyphs.
_UNICODE_PATTERN = re.compile(
    rf"[\\&{_INVISIBLE_CHARS}\u00a0\uff01-\uff5e\U0001d400-\U0001d7ff]"
    r"(?:(?<=\\)(?:[\\/\"'nrt]|x[0-9a-fA-F]{2}|(?:u|U000[0-9a-fA-F]|U0010)[0-9a-fA-F]{4})"
    r"|(?<=&)(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z]{2,8});|(?<![\\&]))"
)
_BASE64_PATTERN = re.compile(
    r"[A-Za-z0-9+/_-]{16,}(?:(?<=[A-Za-z0-9+/]{60})\r?\n[A-Za-z0-9+/]+)*={0,2}"
)
_LINE_BREAK_PATTERN = re.compile(r"\r?\n")
# A control character, or an invalid UTF-8 byte that cannot be part of a truncated final character.
_BINARY_PATTERN = re.compile(r"[\x00-\x08\x0e-\x1f]|[\udc80-\udcff].{3}", re.DOTALL)
_URL_SAFE_TRANSLATION = str.maketrans("-_", "+/", "=")
_FEED_BYTES = 256


class DecodedLayer(NamedTuple):
    """The result of decoding a `region` of the `parent` layer as `encoding`.

    `locate` maps a decoded span to offsets within that region. `is_cut` is true if decoding
    stopped because the budget ran out.
    """

    text: str
    encoding: str = ""
    region: Span = (0, 0)
    locate: Callable[[int, int], Span] | None = None
    parent: DecodedLayer | None = None
    is_cut: bool = False

    def in_source(self, start: int, end: int) -> Span:
        """Map a span of this layer back to the span of source text it was decoded from."""
        for layer in self._lineage():
            start, end = (
                layer.region[0] + offset for offset in layer.locate(start, end)
            )
        return start, end

    @property
    def encodings(self) -> list[str]:
        """The chain of encodings from the outermost layer to this one."""
        return [layer.encoding for layer in self._lineage()][::-1]

    def _lineage(self) -> Iterator[DecodedLayer]:
        layer = self
        while layer.parent:
            yield layer
            layer = layer.parent


def decode_layers(source: str, budget: int) -> Iterator[tuple[DecodedLayer, bool]]:
    """Yield `(layer, within_budget)` for the source text and every nested layer, breadth first.

    Stops when no layer decodes to anything new. Layers are deduplicated by source span and content,
    since a different decoding order or a cycle can repeat them. A layer that exceeds the remaining
    character `budget`, such as a decompression bomb, is yielded but not decoded further. It halves
    the remaining budget, so later layers are still scanned and many bombs take bounded time.
    """
    queue, seen = deque([DecodedLayer(source)]), set()
    while queue:
        parent = queue.popleft()
        yield parent, True
        for child in _decodings(parent.text, budget):
            if not child.text:
                continue
            child = child._replace(parent=parent)
            digest = hashlib.sha256(_bytes(child.text)).digest()
            dedup_key = child.in_source(0, len(child.text)), digest
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(child.text) <= budget and not child.is_cut:
                budget -= len(child.text)
                queue.append(child)
            else:
                budget //= 2
                yield child, False


def _decodings(text: str, budget: int) -> Iterator[DecodedLayer]:
    for region in _find_matching_lines(_PERCENT_ESCAPE_PATTERN, text):
        yield _decode_matches(text, region, "url", _PERCENT_ESCAPE_PATTERN, _unquote)
    for region in _find_matching_lines(_UNICODE_PATTERN, text):
        yield _decode_matches(text, region, "unicode", _UNICODE_PATTERN, _unescape)
    for match in _BASE64_PATTERN.finditer(text):
        tail = match[0][1:]
        if tail == tail.lower() or tail == tail.upper():
            continue
        if "\n" in tail:
            yield _decode_matches(
                text, match.span(), "folded", _LINE_BREAK_PATTERN, lambda _: ""
            )
        else:
            yield from _decode_base64(match)
    yield from _decode_compressed_layers(text, budget)


def _find_matching_lines(pattern: re.Pattern, text: str) -> Iterator[Span]:
    end = 0
    while match := pattern.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def _decode_matches(
    text: str,
    region: Span,
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[str], str],
) -> DecodedLayer:
    """Decode each match in `region`. Segments alternate between unchanged and decoded text."""
    source = text[slice(*region)]
    segments, source_offsets, decoded_offsets = [], [0], [0]
    for match in pattern.finditer(source):
        literal = source[source_offsets[-1] : match.start()]
        decoded = decode(match[0])
        segments += [literal, decoded]
        source_offsets += match.span()
        decoded_offsets += [
            decoded_offsets[-1] + len(literal),
            decoded_offsets[-1] + len(literal) + len(decoded),
        ]

    def get_source_span(at: int) -> Span:
        index = bisect_right(decoded_offsets, at) - 1
        start = source_offsets[index] + at - decoded_offsets[index]
        return (
            (source_offsets[index], source_offsets[index + 1])
            if index % 2
            else (start, start + 1)
        )

    def locate(start: int, end: int) -> Span:
        return get_source_span(start)[0], get_source_span(end - 1)[1]

    return DecodedLayer(
        "".join([*segments, source[source_offsets[-1] :]]), encoding, region, locate
    )


def _unquote(escape: str) -> str:
    return _text(bytes.fromhex(escape.replace("%", "")))


def _unescape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] != "\\":
        return (
            "" if escape in _INVISIBLE_CHARS else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return {"n": "\n", "r": "\r", "t": "\t"}.get(escape[1], escape[1])
    code = int(escape[2:], 16)
    if escape[1] == "x":
        return _text(bytes([code]))
    return "\ufffd" if 0xD800 <= code < 0xE000 else chr(code)


def _decode_base64(match: re.Match) -> Iterator[DecodedLayer]:
    """Decode all four alignments, since a match may start with characters outside the payload."""
    encoded = match[0].translate(_URL_SAFE_TRANSLATION)
    for offset in range(4):
        aligned = encoded[offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)]
        decoded = _text(binascii.a2b_base64(aligned + "=="))
        get_offsets = cache(partial(_byte_offsets, decoded))
        locate = partial(_base64_span, get_offsets, len(match[0]) - offset)
        yield DecodedLayer(
            decoded, "base64", (match.start() + offset, match.end()), locate
        )


def _base64_span(
    get_offsets: Callable[[], Sequence[int]], size: int, start: int, end: int
) -> Span:
    """Map a decoded span to the four-character base64 groups that contain its bytes."""
    return get_offsets()[start] // 3 * 4, min(-(-get_offsets()[end] // 3) * 4, size)


def _byte_offsets(text: str) -> Sequence[int]:
    """Return the byte offset of each character, followed by the total byte length."""
    if text.isascii():
        return range(len(text) + 1)
    return array("q", accumulate(map(len, map(_bytes, text)), initial=0))


def _decode_compressed_layers(text: str, budget: int) -> Iterator[DecodedLayer]:
    """Decompress from every known signature, as far as the stream is intact and within budget.

    A corrupt stream may contain the start of another, so its bytes are scanned too. They count
    against the budget. Once they exhaust it, the remaining text is yielded as one `is_cut` layer.
    """
    data = _bytes(text)
    byte_offsets = None
    position = 0
    while signature := _SIGNATURE_PATTERN.search(data, position):
        start = signature.start()
        content, read_end, is_complete = _decompress(data, start, budget)
        end, position = (read_end, read_end) if is_complete else (len(data), start + 1)
        exceeds_budget = len(content) > budget
        wasted_bytes = 0 if is_complete else read_end - start
        budget = (
            budget // 2 if exceeds_budget else budget - max(len(content), wasted_bytes)
        )
        if budget_exhausted := budget < 0:
            content, position = data[start:], len(data)
        is_truncated = exceeds_budget or budget_exhausted
        # Some signatures also occur in plain text, such as "x^2", and may decompress to garbage.
        if not content or not (
            is_complete
            or is_truncated
            or _BINARY_PATTERN.search(_text(data[start:read_end]))
        ):
            continue
        byte_offsets = byte_offsets or _byte_offsets(text)
        region = bisect_left(byte_offsets, start), bisect_left(byte_offsets, end)
        locate = partial(_whole_span, region[1] - region[0])
        decoded = content.decode("latin-1") if is_truncated else _text(content)
        yield DecodedLayer(decoded, "compressed", region, locate, is_cut=is_truncated)


def _decompress(data: bytes, at: int, budget: int) -> tuple[bytearray, int, bool]:
    """Decompress concatenated streams from offset `at`. Return (content, read_end, is_complete)."""
    content = bytearray()
    with suppress(zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
        while signature := _SIGNATURE_PATTERN.match(data, at):
            decompressor = _DECOMPRESSORS[signature[0]]()
            while not decompressor.eof:
                if at == len(data) or len(content) > budget:
                    return content, at, False
                chunk = data[at : at + _FEED_BYTES]
                content += decompressor.decompress(chunk, budget + 1 - len(content))
                at += len(chunk) - len(decompressor.unused_data)
        return content, at, True
    return content, at, False


def _whole_span(size: int, _start: int, _end: int) -> Span:
    return 0, size


class _ZstdDecompressor:
    """Adapter that gives Zstandard the standard library's decompressor interface.

    The maximum length is ignored, so output is bounded only by passing small input chunks.
    """

    def __init__(self) -> None:
        self._stream = zstandard.ZstdDecompressor().decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, data: bytes, _max_length: int) -> bytes:
        content = self._stream.decompress(data)
        self.eof, self.unused_data = self._stream.eof, self._stream.unused_data
        return content


# Decompressors keyed by signature (magic bytes): gzip and zlib, bzip2, xz and Zstandard.
_DECOMPRESSORS = {
    **dict.fromkeys(
        (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"),
        partial(zlib.decompressobj, zlib.MAX_WBITS | 32),
    ),
    b"BZh": bz2.BZ2Decompressor,
    b"\xfd7zXZ": partial(lzma.LZMADecompressor, memlimit=1 << 27),
    b"\x28\xb5\x2f\xfd": _ZstdDecompressor,
}
_SIGNATURE_PATTERN = re.compile(b"|".join(map(re.escape, _DECOMPRESSORS)))


def _text(content: bytes | bytearray) -> str:
    return content.decode("utf-8", "surrogateescape")


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogateescape")
