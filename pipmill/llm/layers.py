"""Decode nested encodings in text and map each decoded character back to its source span.

Memory use stays low without truncating the input. Around each escape, only the span that a secret
could cover is decoded, and decompressed content is streamed in overlapping chunks.
"""

import base64
import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

from pipmill.llm.inflation import BLOCK_BYTES, MAGIC, inflated, is_raw_deflate

Span = tuple[int, int]


class DecodedLayer(NamedTuple):
    """Decoded ``text``, the ``decodings`` applied, and a mapping from its spans to document spans.

    ``text`` is None if the payload could not be fully decoded.
    """

    text: str | None
    decodings: tuple[str, ...]
    locate: Callable[[int, int], Span]


CHUNK_BYTES = 1 << 20
LONGEST_CHUNK = 1 << 25

# One percent-encoded character: a percent sign encoded thousands of times (quadratic to decode
# layer by layer), a UTF-8 lead byte with its continuation bytes, or any single byte.
_PERCENT_ESCAPE = re.compile(
    r"%(?:(?:25){2048,}|[c-fC-F][0-9a-fA-F](?:%[89abAB][0-9a-fA-F]){1,3}|[0-9a-fA-F]{2})"
)
# Form encoding uses a plus sign for a space, but the ``+=`` operator in source code is preserved.
_FORM_ESCAPE = re.compile(rf"{_PERCENT_ESCAPE.pattern}|\+(?!=[^+])")
_URL_VALUE = re.compile(r"[!#-%'-;=?-~]+")
# Backslash escapes, character references, invisible characters, and full-width and styled letters.
# NUL bytes count as invisible, which converts ASCII encoded as UTF-16 or UTF-32 to plain text.
_UNICODE_ESCAPE = re.compile(
    r"""\\(?:u[0-9a-fA-F]{4}|U000[0-9a-fA-F]{5}|u\{[0-9a-fA-F]{1,5}\}|x[0-9a-fA-F]{2}|[\\"'/])"""
    r"|&(?:amp;){2048,}|&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-zA-Z]{2,8});"
    "|\x00+|[\xa0\xad\u200b-\u200d\u2060\u3000\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]"
)
_ESCAPE = re.compile(f"{_PERCENT_ESCAPE.pattern}|{_UNICODE_ESCAPE.pattern}")
_ESCAPE_HINT = re.compile(
    "[%\\\\&\x00\xa0\xad\u200b-\u200d\u2060\u3000\ufeff-\U0010ffff]"
)
# A secret has at most three space-separated tokens (name, operator, value) and contains none of the
# other delimiters below, so this bounds its extent in either direction from inside a token.
_ESCAPE_CONTEXT = re.compile(r"[^\s<>\[\]|`]*+(?: ++[^\s<>\[\]|`]*+){0,2}", re.ASCII)
_BASE64_LINE = re.compile(r"[\w+/-]{16,}={0,2}", re.ASCII)
_BASE64_BLOCK = re.compile(r"(?:[\w+/-]{60,}+\r?\n)++[\w+/-]*={0,2}", re.ASCII)
_BASE64_BLOCK_REVERSED = re.compile(r"(?:\n?\r?[\w+/-]{60,}+)*+", re.ASCII)
_PRINTABLE_RUN = re.compile(rb"(?:[\x20-\x7e]\x00{0,3}){14}")
_CONTROL_CHAR = re.compile("[\x01-\x08\x0e-\x1a]")
_PADDING = re.compile(rb"(?<=\x20)\x20+|(?<=\x00{4})\x00+")


def decode_layers(text: str, allowance: int | None = None) -> Iterator[DecodedLayer]:
    """Yield the original text, then every layer that can be decoded from it.

    The worklist runs until no decoder yields a new layer. Layers are deduplicated by source span
    and content hash, which breaks cycles and merges decodings that produce the same result.
    If ``allowance`` is set, payloads are left unread once the total decoded length exceeds it.
    """
    document = DecodedLayer(text, (), lambda start, end: (start, end))
    yield document
    worklist = [_apply_decoders(document)]
    seen = set()
    decoded_chars = 0
    while worklist:
        layer = next(worklist[-1], None)
        if layer is None:
            worklist.pop()
        elif layer.text is None:
            yield layer
        elif layer.text:
            source_span = layer.locate(0, len(layer.text))
            decoded_chars = decoded_chars + len(layer.text)
            dedup_key = (
                source_span,
                blake2b(layer.text.encode(errors="surrogatepass")).digest(),
            )
            if allowance is not None and decoded_chars > allowance:
                yield DecodedLayer(
                    None, layer.decodings, _constant_span_map(source_span)
                )
                del worklist[1:]
            elif dedup_key not in seen:
                seen.add(dedup_key)
                yield layer
                worklist.append(_apply_decoders(layer))


def _apply_decoders(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    # Decoding percent escapes as characters loses the raw bytes; see ``_decode_binary_url_values``.
    is_byte_exact = layer.decodings[-1:] not in (("url",), ("form",))
    return chain(
        _decode_base64(layer),
        _decode_compressed_streams(layer) if is_byte_exact else (),
        _decode_escapes(layer),
    )


def _constant_span_map(span: Span) -> Callable[[int, int], Span]:
    """Return a span map that always gives ``span``, for payloads that only decode as a whole."""
    return lambda start, end: span


def _decode_escapes(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Yield each span that contains escapes, with one type of escape decoded.

    Percent escapes are decoded first and the rest are deferred to a later layer, so the two nesting
    depths add instead of multiplying. A plus sign is tried as a literal and a form-encoded space.
    """
    for span in _find_escape_spans(layer.text):
        if not _PERCENT_ESCAPE.search(layer.text, *span):
            yield from _substitute_escapes(
                layer, span, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape
            )
            continue
        yield from _decode_binary_url_values(layer, span)
        yield from _substitute_escapes(
            layer, span, "url", _PERCENT_ESCAPE, _decode_url_escape
        )
        if layer.text.find("+", *span) >= 0:
            yield from _substitute_escapes(
                layer, span, "form", _FORM_ESCAPE, _decode_url_escape
            )


def _find_escape_spans(text: str) -> Iterator[Span]:
    """Yield the spans around escapes that a secret could cover, merging overlapping spans."""
    escape = _ESCAPE_HINT.search(text) and _ESCAPE.search(text)
    if not escape:
        return
    reversed_text = text[::-1]

    def find_context_start(position: int) -> int:
        return (
            len(text) - _ESCAPE_CONTEXT.match(reversed_text, len(text) - position).end()
        )

    start = find_context_start(escape.start())
    while escape:
        end = _ESCAPE_CONTEXT.match(text, escape.end()).end()
        # Skip later escapes in the same token, since they cannot extend the span.
        escape = _ESCAPE.search(text, text.find(" ", escape.end(), end) + 1 or end)
        next_start = find_context_start(escape.start()) if escape else len(text) + 1
        if next_start > end:
            yield start, end
            start = next_start


def _decode_url_escape(escape: str) -> str:
    return (
        " "
        if escape == "+"
        else _bytes_to_text(unquote_to_bytes(re.sub(r"\A%(25)+", "%25", escape)))
    )


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape[: escape.index(";") + 1])
    if escape[0] == "\\":
        return escape[1] if len(escape) == 2 else chr(int(escape[2:].strip("{}"), 16))
    is_invisible = unicodedata.category(escape[0]) in ("Cc", "Cf")
    return "" if is_invisible else unicodedata.normalize("NFKC", escape)


def _substitute_escapes(
    layer: DecodedLayer,
    span: Span,
    name: str,
    pattern: re.Pattern,
    replace: Callable[[str], str],
) -> Iterator[DecodedLayer]:
    """Replace the matches of ``pattern`` in ``span``, and yield a new layer if the text changed."""
    parts, source_offsets, decoded_offsets = [], [span[0]], [0]
    for escape in pattern.finditer(layer.text, *span):
        parts += [layer.text[source_offsets[-1] : escape.start()], replace(escape[0])]
        source_offsets += escape.span()
    parts.append(layer.text[source_offsets[-1] : span[1]])
    for part in parts[:-1]:
        decoded_offsets.append(decoded_offsets[-1] + len(part))

    def locate_char(position: int) -> Span:
        part_idx = bisect_right(decoded_offsets, position) - 1
        if part_idx % 2:
            return source_offsets[part_idx], source_offsets[part_idx + 1]
        source_position = (
            source_offsets[part_idx] + position - decoded_offsets[part_idx]
        )
        return source_position, source_position + 1

    def map_to_parent(start: int, end: int) -> Span:
        return locate_char(start)[0], locate_char(end - 1)[1]

    text = "".join(parts)
    del parts
    if text != layer.text[slice(*span)]:
        yield DecodedLayer(
            text, (*layer.decodings, name), _SpanMapChain(map_to_parent, layer.locate)
        )


class _SpanMapChain(NamedTuple):
    """Span maps from the innermost layer outwards, applied iteratively as nesting is unbounded."""

    first: Callable[[int, int], Span]
    rest: Callable[[int, int], Span]

    def __call__(self, start: int, end: int) -> Span:
        span_map = self
        while isinstance(span_map, _SpanMapChain):
            (start, end), span_map = span_map.first(start, end), span_map.rest
        return span_map(start, end)


def _decode_binary_url_values(
    layer: DecodedLayer, span: Span
) -> Iterator[DecodedLayer]:
    """Decode percent-encoded values to raw bytes and decompress any streams they contain."""
    for value in _URL_VALUE.finditer(layer.text, *span):
        variants = (
            {value[0].replace("+", " "): "form", value[0]: "url"}
            if "%" in value[0]
            else {}
        )
        for variant, name in variants.items():
            payload = unquote_to_bytes(variant).decode("latin-1")
            if magic := MAGIC.search(payload):
                prefix_length = re.match(
                    rf"(?:%[0-9a-fA-F]{{2}}|.){{{magic.start()}}}+", variant
                ).end()
                span_map = _constant_span_map(
                    layer.locate(value.start() + prefix_length, value.end())
                )
                binary_layer = DecodedLayer(
                    payload[magic.start() :], (*layer.decodings, name), span_map
                )
                yield from _decode_compressed_streams(binary_layer)


def _decode_base64(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode standard and URL-safe base64, in both single-line runs and line-wrapped blocks."""
    block_end = 0
    decodings = (*layer.decodings, "base64")
    for run in _BASE64_LINE.finditer(layer.text):
        block = run.start() >= block_end and _BASE64_BLOCK.match(
            layer.text, run.start()
        )
        if block:
            block_end = block.end()
        for match in (block, run) if block else (run,):
            span_map = _constant_span_map(
                layer.locate(match.start(), match.start() + len(match[0].rstrip()))
            )
            for data in _decode_base64_alignments(match[0]):
                payload = DecodedLayer(_bytes_to_text(data), decodings, span_map)
                if (
                    _PRINTABLE_RUN.search(data)
                    or len(payload.text) < len(data)
                    or _has_compressed_stream(data)
                ):
                    yield payload
                if is_raw_deflate(data):
                    yield from _decompress_stream(
                        payload._replace(text=data.decode("latin-1")), 0, "deflate"
                    )


def _decode_base64_alignments(encoded: str) -> Iterator[bytes]:
    """Decode base64 at all four alignments, since a path or name may precede the payload."""
    digits = "".join(encoded.split()).rstrip("=").replace("-", "+").replace("_", "/")
    for offset in range(4):
        aligned = digits[offset : len(digits) - ((len(digits) - offset) % 4 == 1)]
        yield base64.b64decode(aligned + "==")


def _bytes_to_text(data: bytes) -> str:
    """Decode as UTF-8, falling back to Latin-1, which preserves every byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1")


def _has_compressed_stream(data: bytes) -> bool:
    return MAGIC.search(data.decode("latin-1")) is not None


def _decode_compressed_streams(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decompress streams found anywhere in a decoded layer, or at the start of a document."""
    for magic in MAGIC.finditer(
        layer.text, 0, len(layer.text) if layer.decodings else 7
    ):
        yield from _decompress_stream(layer, magic.start(), magic.lastgroup)


def _decompress_stream(
    layer: DecodedLayer, start: int, form: str
) -> Iterator[DecodedLayer]:
    text = layer.text
    decodings = (*layer.decodings, form)
    span_map = _constant_span_map(layer.locate(start, len(text)))
    blocks = (
        text[offset : offset + BLOCK_BYTES].encode("latin-1", "replace")
        for offset in range(start, len(text), BLOCK_BYTES)
    )
    try:
        for chunk in _iter_overlapping_chunks(inflated(form, blocks)):
            yield DecodedLayer(
                None if chunk is None else _bytes_to_text(chunk), decodings, span_map
            )
    except MemoryError:
        yield DecodedLayer(None, decodings, span_map)


def _iter_overlapping_chunks(blocks: Iterable[bytes]) -> Iterator[bytes | None]:
    """Yield overlapping chunks, so anything split at a chunk boundary is intact in a later chunk.

    A single run longer than ``LONGEST_CHUNK`` bytes is split anyway, with a small overlap. That
    chunk is followed by None, signalling that nested compressed content may have been missed.
    """
    buffer, flush_threshold = bytearray(), CHUNK_BYTES
    for block in blocks:
        buffer += block
        if len(buffer) < flush_threshold:
            continue
        n_carryover = _carryover_length(buffer.decode("latin-1"))
        if 2 * n_carryover < len(buffer):
            yield bytes(buffer).rstrip(bytes(range(0x80, 0x100)))
            del buffer[: len(buffer) - n_carryover]
        elif not _has_compressed_stream(buffer):
            buffer = bytearray(_PADDING.sub(b"", buffer))
        if len(buffer) > LONGEST_CHUNK:
            yield from (bytes(buffer), None)
            del buffer[:-BLOCK_BYTES]
        flush_threshold = min(
            max(2 * len(buffer), CHUNK_BYTES), LONGEST_CHUNK + CHUNK_BYTES
        )
    yield bytes(buffer)


def _carryover_length(text: str) -> int:
    """Count trailing characters that may belong to an incomplete secret, base64 run or stream."""
    for magic in MAGIC.finditer(text):
        # The two-byte zlib header also occurs in ordinary text.
        if (
            magic.lastgroup != "zlib"
            or magic.start() == 0
            or _CONTROL_CHAR.search(text[-256:])
        ):
            return len(text)
    reversed_text = text[::-1]
    return _BASE64_BLOCK_REVERSED.match(
        reversed_text, _ESCAPE_CONTEXT.match(reversed_text).end()
    ).end()
