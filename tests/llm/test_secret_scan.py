"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import base64
import bz2
import gzip
import json
import lzma
import random
import re
import zlib
from hashlib import sha256
from urllib.parse import quote, quote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pipmill.llm import layers, queries
from pipmill.llm.layers import decode_layers
from pipmill.llm.secret_scan import find_secrets, redact_secrets, scrub_secrets

SECRET_PREFIX = "password = 'made/up+value"
ACCESS_KEY_PREFIX = "AKIA" + "MADEUP012345"


def make_compressed_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "references": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "full width": lambda text: re.sub(
        "[!-~]", lambda match: chr(ord(match[0]) + 0xFEE0), text
    ),
    "base64": make_compressed_encoder(bytes),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "gzip": make_compressed_encoder(gzip.compress),
    "zlib twice": make_compressed_encoder(
        lambda data: zlib.compress(zlib.compress(data))
    ),
    "bzip2": make_compressed_encoder(bz2.compress),
    "xz": make_compressed_encoder(lzma.compress),
    "raw deflate": make_compressed_encoder(lambda data: zlib.compress(data, wbits=-15)),
    "form": quote_plus,
    "percent-encoded gzip": lambda text: quote_plus(
        gzip.compress(text.encode(), mtime=0)
    ),
}


@pytest.fixture
def scan(make_docs, in_order):
    def scan_texts(texts: list[str | None], **options) -> list[list[tuple]]:
        rows = in_order(
            find_secrets(make_docs([(None, text) for text in texts]), **options)
        )
        return [
            [
                (s["kind"], text[s["start"] : s["end"]], s["decodings"])
                for s in row["secrets"]
            ]
            for row, text in zip(rows, texts, strict=True)
        ]

    return scan_texts


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4))
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(encoder_names):
    encoded = SECRET_PREFIX
    for name in encoder_names:
        encoded = ENCODERS[name](encoded)
    spans = {
        layer.locate(*match.span())
        for layer in decode_layers(f"😀 before {encoded} after")
        for match in re.finditer(re.escape(SECRET_PREFIX), layer.text)
    }
    assert (9, 9 + len(encoded)) in spans


def test_unchanged_and_duplicate_layers_are_visited_once():
    texts = [layer.text for layer in decode_layers("&nosuch; %2541+\\u0042")]
    decoded_suffixes = [f"%41{plus}\\u0042" for plus in "+ "]
    decoded_suffixes += [
        f"A{plus}{letter}" for plus in "+ " for letter in ("B", "\\u0042")
    ]
    assert sorted(texts[1:]) == sorted(f"&nosuch; {text}" for text in decoded_suffixes)


def test_decoding_terminates_when_stream_decompresses_to_itself(monkeypatch):
    monkeypatch.setattr(layers, "inflated", lambda codec, blocks: blocks)
    assert len(list(decode_layers("BZh91AY and so on"))) == 2


def test_detects_plaintext_secrets_and_ignores_near_misses(scan):
    near_misses = [
        "token: 1234567",
        ACCESS_KEY_PREFIX[:-1],
        "f" * 31,
        "A" * 32,
        "secret=token: 12345678",
    ]
    assert scan([*near_misses, "paſſword=12345678", None, ""]) == [[]] * 8
    assert scan(["token+=String.fromCharCode(i%26)"]) == [[]]
    assert scan([f'é "API_KEY" : "{"0" * 32}" x{ACCESS_KEY_PREFIX}']) == [
        [
            ("assign", f'API_KEY" : "{"0" * 32}', []),
            ("hex", "0" * 32, []),
            ("access", ACCESS_KEY_PREFIX, []),
        ]
    ]
    assert scan([]) == []


def test_encoded_secrets_report_their_decoding_steps(scan, prose):
    nested = ENCODERS["url"](ENCODERS["gzip"](SECRET_PREFIX))
    attachment = f"{'x' * 50} {ACCESS_KEY_PREFIX} {prose(30)}"
    base64_block = base64.encodebytes(attachment.encode()).decode().strip()
    texts = [
        f"{prose(50_000)} ?q={quote(SECRET_PREFIX)}&more",
        f"data={nested}",
        json.dumps(json.dumps({"token": "madeup123"})),
        f"AK\u200b{ACCESS_KEY_PREFIX[2:]}",
        f"Attachment:\n{base64_block}\n",
        "token%" + "25" * 1500 + "3Dmadeup123",
    ]
    findings = scan(texts)
    assert findings[0] == [("assign", quote(SECRET_PREFIX), ["url"])]
    assert findings[1] == [("assign", nested, ["url", "base64", "gzip"])]
    assert findings[2] == [("assign", r"token\": \"madeup123", ["unicode"])]
    assert findings[3] == [("access", texts[3], ["unicode"])]
    assert findings[4] == [("access", base64_block, ["base64"])]
    assert findings[5][:1] == [("assign", texts[5], ["url"] * 1501)]


@pytest.mark.parametrize("charset", ["utf-16", "utf-16-le", "utf-16-be", "utf-32"])
def test_detects_secrets_in_wide_charsets(scan, charset):
    payload = f"connect {SECRET_PREFIX}".encode(charset)
    encoded, gzipped = (
        base64.b64encode(data).decode() for data in (payload, gzip.compress(payload))
    )
    assert scan(
        [f"run {encoded}", f"run {gzipped}", "\0".join(f"id {ACCESS_KEY_PREFIX} end")]
    ) == [
        [("assign", encoded, ["base64", "unicode"])],
        [("assign", gzipped, ["base64", "gzip", "unicode"])],
        [("access", "\0".join(ACCESS_KEY_PREFIX), ["unicode"])],
    ]


def test_plaintext_secret_is_deduplicated_across_layers(scan):
    assert scan([f"a%20b &amp; \\u0041 {ACCESS_KEY_PREFIX}"]) == [
        [("access", ACCESS_KEY_PREFIX, [])]
    ]


def xz_with_dictionary(text: str, size_code: int) -> str:
    """Return a valid base64-encoded xz stream declaring a 2 ** (size_code / 2 + 12) byte dictionary."""
    stream = bytearray(lzma.compress(text.encode()))
    stream[16] = size_code
    stream[20:24] = zlib.crc32(stream[12:20]).to_bytes(4, "little")
    return base64.b64encode(stream).decode()


def test_long_clean_line_with_deeply_nested_escapes_is_unchanged(make_docs, in_order):
    nested_escapes = f"%{'25' * 11}41&{'amp;' * 11}lt;"
    texts = [
        f"{'so it goes ' * 100_000}{nested_escapes}{' on and on' * 100_000}",
        "x." * 300_000 + nested_escapes,
    ]
    assert (
        sum(len(layer.text) for layer in decode_layers(texts[0])) < len(texts[0]) + 2000
    )
    rows = in_order(redact_secrets(find_secrets(make_docs(list(enumerate(texts))))))
    assert [(row["text"], row["secrets"], row["unread"]) for row in rows] == [
        (text, [], []) for text in texts
    ]


def test_detects_secrets_in_large_corrupt_and_unusual_streams(scan):
    def make_corrupt_payload(compress, offset: int):
        def compress_and_corrupt(data: bytes) -> bytes:
            stream = bytearray(compress(data))
            stream[offset] ^= 0xFF
            return bytes(stream)

        return make_compressed_encoder(compress_and_corrupt)(f"{SECRET_PREFIX}\n")

    decodings_by_payload = {
        ENCODERS["gzip"](" " * 20_000_000 + SECRET_PREFIX): ["base64", "gzip"],
        ENCODERS["gzip"]("so it goes, and " * 200_000 + SECRET_PREFIX): [
            "base64",
            "gzip",
        ],
        make_corrupt_payload(gzip.compress, -6): ["base64", "gzip"],
        make_corrupt_payload(bz2.compress, 11): ["base64", "bzip2"],
        xz_with_dictionary(f"{SECRET_PREFIX} " * 9, 32): ["base64", "xz"],
        ENCODERS["raw deflate"](SECRET_PREFIX): ["base64", "deflate"],
        quote(gzip.compress(SECRET_PREFIX.encode())): ["url", "gzip"],
        quote_plus(SECRET_PREFIX): ["form"],
    }
    # Base64 of highly repetitive data can itself look like a hex key, so ignore plaintext findings.
    findings = scan([f"see ?q={text}&more" for text in decodings_by_payload])
    assert [[secret for secret in secrets if secret[2]] for secrets in findings] == [
        [("assign", text, decodings)]
        for text, decodings in decodings_by_payload.items()
    ]


def test_no_secret_is_lost_at_chunk_boundaries(monkeypatch, prose):
    rng = random.Random(1)
    secrets = [f"token  =  'madeup{n:04}" for n in range(300)]
    encoders = [
        *ENCODERS.values(),
        str,
        lambda text: base64.encodebytes(text.encode()).decode(),
    ]
    encoders += [lambda text: base64.encodebytes(bz2.compress(text.encode())).decode()]
    encoded_texts = [
        rng.choice(encoders)(f"{prose(20)} {secret}") for secret in secrets
    ]
    content = "".join(f"{text} {prose(30)} é " for text in encoded_texts).encode()
    monkeypatch.setattr(layers, "CHUNK_BYTES", 200)
    chunks = list(
        layers._iter_overlapping_chunks(
            content[offset : offset + 7] for offset in range(0, len(content), 7)
        )
    )
    assert len(chunks) > 300
    decoded_text = "\n".join(
        layer.text for chunk in chunks for layer in decode_layers(chunk.decode())
    )
    assert [secret for secret in secrets if secret not in decoded_text] == []


def test_unreadable_payloads_are_reported_but_not_redacted(make_docs, in_order):
    payloads = [
        xz_with_dictionary("harmless " * 9, 38),
        ENCODERS["gzip"]("la " * 2_000_000),
    ]
    docs = make_docs(
        [(1, f"see {payload} {ACCESS_KEY_PREFIX}") for payload in payloads]
    )
    rows = in_order(redact_secrets(find_secrets(docs, allowance=100_000)))
    for row, payload in zip(rows, payloads, strict=True):
        assert row["unread"] == [{"start": 4, "end": 4 + len(payload)}]
        assert row["text"] == f"see {payload} <redacted>"


def test_unbroken_text_over_max_chunk_size_is_scanned_and_reported(monkeypatch):
    monkeypatch.setattr(layers, "CHUNK_BYTES", 1 << 16)
    monkeypatch.setattr(layers, "LONGEST_CHUNK", 1 << 17)
    texts = [
        layer.text
        for layer in decode_layers(ENCODERS["gzip"]("x." * 300_000 + ACCESS_KEY_PREFIX))
    ]
    assert None in texts and any(
        ACCESS_KEY_PREFIX in text for text in filter(None, texts)
    )
    assert max(map(len, filter(None, texts))) <= 1 << 18


def test_rescan_finds_no_secrets_after_redaction(make_docs, in_order):
    texts = [
        f"😀 token={'a' * 40}, {ENCODERS['base64'](SECRET_PREFIX)}.",
        "clean %41",
        None,
    ]
    redacted_df = redact_secrets(find_secrets(make_docs(list(enumerate(texts)))))
    rows = in_order(find_secrets(redacted_df))
    assert [row["text"] for row in rows] == [
        "😀 <redacted>, <redacted>.",
        "clean %41",
        None,
    ]
    assert [row["secrets"] for row in rows] == [[]] * 3


def test_scrub_matches_find_then_redact(make_docs, in_order):
    secret_text = f"😀 token={'a' * 40}, {ENCODERS['base64'](SECRET_PREFIX)}."
    oversized_text = f"{ENCODERS['gzip']('la ' * 200_000)} {ACCESS_KEY_PREFIX}"
    texts = [
        secret_text,
        secret_text,
        oversized_text,
        ACCESS_KEY_PREFIX,
        f"{ACCESS_KEY_PREFIX} é " * 20_000,
        "clean %41",
        "",
        None,
    ]
    docs = make_docs([*enumerate(texts), (None, secret_text)])
    scrubbed_df = scrub_secrets(docs, "", allowance=100_000)
    expected_df = redact_secrets(find_secrets(docs, allowance=100_000), "")
    rows = in_order(scrubbed_df)
    assert (scrubbed_df.dtypes, rows) == (expected_df.dtypes, in_order(expected_df))
    assert [row["text"] for row in rows[3:8]] == [
        "",
        " é " * 20_000,
        "clean %41",
        "",
        None,
    ]
    assert scrub_secrets(make_docs([])).count() == 0


def test_report_matches_reference_regexes(spark, small_archive, sample_docs):
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assign_pattern, 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }

    def build_expected_row(doc_id: int, text: str) -> tuple:
        matches = [
            [
                (m.start(), kind, m.end())
                for m in re.finditer(pattern, text)
                if len(m[1]) >= min_length
            ]
            for kind, (pattern, min_length) in rules.items()
        ]
        spans = sorted(sum(matches, []), key=lambda span: span[0])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        return (
            doc_id,
            *map(len, matches),
            sha256(serialized.encode()).hexdigest(),
            serialized,
            0,
            0,
        )

    expected = [build_expected_row(*doc) for doc in sample_docs]
    assert sorted(queries.secret_findings(spark, small_archive).collect()) == expected
