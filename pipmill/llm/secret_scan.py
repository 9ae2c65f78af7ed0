"""Find and redact credentials, in plain text and inside arbitrarily nested encodings."""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.llm.batches import (
    SPANS_TYPE,
    apply_chunked_kernel,
    text_or_empty,
    with_expensive_columns,
    with_kernel_columns,
)
from pipmill.llm.layers import Span, decode_layers

# Secret patterns: a value assigned to a sensitive name, a cloud access key and a long hex key.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")
_MIN_VALUE_LENGTH = 8

SECRET_KINDS = ("assign", "access", "hex")

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, decodings: array<string>>>"
)
_FINDING_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int32",
        "end": "int32",
        "decodings": pa.list_(pa.string()),
    }
)
_RESULT_TYPE = pa.struct(
    {
        "secrets": pa.list_(_FINDING_TYPE),
        "unread": pa.list_(pa.struct({"start": "i8", "end": "i8"})),
    }
)


def find_secrets(docs: DataFrame, allowance: int | None = None) -> DataFrame:
    """Add ``secrets``: the findings in each ``text``, sorted by ``start``, then ``SECRET_KINDS``.

    ``start`` and ``end`` (exclusive) are code point offsets into the text. ``decodings`` lists the
    decoding steps applied, outermost first, and is empty for a plaintext secret. An escaped secret
    maps to exactly its escape sequences, and one inside a payload to the whole encoded run. A null
    or empty text has no findings, and rows are independent.

    Texts and payloads are scanned in full, regardless of length or nesting depth. ``unread`` lists
    the spans where a full scan is not guaranteed; they are not findings. These are xz streams that
    need too much memory, and compressed content with a single run longer than ``LONGEST_CHUNK``,
    where only nested compression can be missed. To guard against malicious input, ``allowance``
    caps the decoded characters per text, and anything beyond it is also reported as ``unread``.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_text(text, allowance) for text in texts.to_pylist()], _RESULT_TYPE
        )

    return with_kernel_columns(
        docs,
        kernel,
        {"secrets": _FINDINGS_SCHEMA, "unread": SPANS_TYPE},
        text_or_empty(),
    )


def redact_secrets(scanned: DataFrame, placeholder: str = "<redacted>") -> DataFrame:
    """Redact each span of ``text`` listed in the ``secrets`` column from ``find_secrets``.

    Overlapping findings share one placeholder. Texts without findings, including null ones, are
    unchanged, as are spans that are only ``unread``. Use this when findings are stored or filtered
    before redaction; ``scrub_secrets`` does both steps at once.
    """

    def kernel(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        spans = (
            [(finding["start"], finding["end"]) for finding in findings]
            for findings in secrets.to_pylist()
        )
        rows = zip(texts.to_pylist(), spans, strict=True)
        return pa.array(
            [_redact_spans(text, row_spans, placeholder) for text, row_spans in rows],
            pa.string(),
        )

    has_secrets = F.size("secrets") > 0
    text_to_redact = F.when(has_secrets, text_or_empty()).otherwise("")
    redacted = apply_chunked_kernel(
        lambda: kernel, "string", text_to_redact, F.col("secrets")
    )
    return scanned.withColumn(
        "text", F.when(has_secrets, redacted).otherwise(F.col("text"))
    )


def scrub_secrets(
    docs: DataFrame, placeholder: str = "<redacted>", allowance: int | None = None
) -> DataFrame:
    """Compute the result of ``find_secrets`` followed by ``redact_secrets`` in a single pass.

    Chaining the two keeps two Python workers alive per task, and each worker's memory later grows
    with whatever else the executor runs. This uses one worker, which returns only modified texts.
    """
    result_type = pa.struct([*_RESULT_TYPE, pa.field("text", pa.string())])

    def scrub_text(text: str) -> tuple:
        secrets, unread = _scan_text(text, allowance)
        spans = [(start, end) for _, start, end, _ in secrets]
        return (
            secrets,
            unread,
            _redact_spans(text, spans, placeholder) if spans else None,
        )

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array([scrub_text(text) for text in texts.to_pylist()], result_type)

    schema = f"secrets {_FINDINGS_SCHEMA}, unread {SPANS_TYPE}, text string"
    fields = F.col("_fields")
    scanned = with_expensive_columns(
        docs, _fields=apply_chunked_kernel(lambda: kernel, schema, text_or_empty())
    )
    scan_columns = {name: fields[name] for name in ("secrets", "unread")}
    return scanned.withColumns(
        scan_columns | {"text": F.coalesce(fields["text"], "text")}
    ).drop("_fields")


def _iter_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for match in (
        _ASSIGNMENT_PATTERN.finditer(text) if ":" in text or "=" in text else ()
    ):
        if len(match[2]) >= _MIN_VALUE_LENGTH:
            yield "assign", *match.span()
    yield from (
        ("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)
    )
    yield from (("hex", *match.span()) for match in _HEX_PATTERN.finditer(text))


def _scan_text(text: str, allowance: int | None) -> tuple[list[tuple], list[Span]]:
    """Scan every layer. A secret found in several layers keeps its shortest decoding chain."""
    findings, unread = {}, set()
    for layer in decode_layers(text, allowance):
        if layer.text is None:
            unread.add(layer.locate(0, 0))
            continue
        for kind, start, end in _iter_matches(layer.text):
            key = (kind, *layer.locate(start, end))
            findings[key] = min(
                findings.get(key, layer.decodings), layer.decodings, key=len
            )
    sorted_keys = sorted(
        findings, key=lambda key: (key[1], SECRET_KINDS.index(key[0]), key[2])
    )
    # Decodings of the same encoded secret can end at different offsets; drop the shorter duplicates.
    longest = {key[:2]: key for key in sorted_keys}
    deduped_keys = [
        key for key in sorted_keys if not findings[key] or longest[key[:2]] == key
    ]
    return [(*key, findings[key]) for key in deduped_keys], sorted(unread)


def _redact_spans(text: str, spans: Iterable[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
