"""Tests for license detection. The copyright holders and the in-house license are fictional."""

import re
import textwrap
from hashlib import sha256
from importlib import metadata
from pathlib import Path

import pytest

from pipmill.llm import queries
from pipmill.llm.known_licenses import get_known_texts
from pipmill.llm.licenses import scan_licenses

# Location of the official license texts on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
OFFICIAL_LICENSES = {
    "Apache-2.0": "Apache-2.0",
    "CC0-1.0": "CC0-1.0",
    "MPL-2.0": "MPL-2.0",
}
OFFICIAL_LICENSES |= {
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-3": "LGPL-3.0",
    "BSD": "BSD-3-Clause",
}


def shipped_with(package: str) -> str:
    return next(
        file for file in metadata.files(package) if file.name == "LICENSE"
    ).read_text()


def get_license_text(license_id: str) -> str:
    """Return the longest known text of a license that has no title."""
    texts = [
        text
        for name, _, text in get_known_texts()
        if name == license_id and text[0] == "\n"
    ]
    return max(texts, key=len).strip()


def classify_texts(make_docs, texts, catalog=None) -> list[tuple]:
    scanned_df = scan_licenses(make_docs(list(enumerate(texts))), catalog).orderBy(
        "doc_id"
    )
    return [
        (row.whole_text_license, row.licenses, row.category)
        for row in scanned_df.collect()
    ]


def test_matching_ignores_layout_case_copyright_holders_and_spelling(make_docs):
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    british_mit = mit.replace("sublicense", "sub-licence").replace(
        "RIGHT HOLDERS", "RIGHT\nOWNERS"
    )
    variants = [
        f"MIT License\n\nCopyright (c) 2019 Ann Example\n\n{mit}\n",
        "© Example & Sons\r\n" + textwrap.fill(mit.upper(), 31).replace("\n", "\r\n"),
        "/* Copyright Example Ltd, 1999-2004\n" + textwrap.indent(mit, " * ") + " */",
        british_mit.replace(" and this", " & this").replace('"', "“"),
    ]
    bulleted_bsd = bsd.replace("1.", "*").replace("2.", "(b)").replace("3.", "c.")
    actual = classify_texts(
        make_docs,
        [*variants, f"Copyright 2001 Bo\nAll rights reserved.\n{bulleted_bsd}"],
    )
    assert actual[:-1] == [("MIT", ["MIT"], "permissive")] * len(variants)
    assert actual[-1] == ("BSD-3-Clause", ["BSD-3-Clause"], "permissive")


def test_modified_terms_and_mentions_do_not_match(make_docs):
    texts = [
        get_license_text("MIT").replace("without restriction", "with restriction"),
        "This is not released under the MIT License.",
        "Copyright 2020 Ann Example",
    ]
    assert classify_texts(make_docs, texts) == [(None, [], None)] * 3


def test_matches_paragraphs_and_lines_and_reports_strictest_category(make_docs, prose):
    header = textwrap.indent(get_license_text("GPL-3.0"), "# ")
    texts = [
        f"{prose(9)}\n#\n{header}\n#\n{prose(9)}\nReleased under the MIT Licence!",
        f"{prose(100_000)}\nLicensed under CC BY-NC 4.0.",
    ]
    assert classify_texts(make_docs, texts) == [
        (None, ["GPL-3.0", "MIT"], "copyleft"),
        (None, ["CC-BY-NC-4.0"], "restricted"),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="needs the system's licence texts"
)
def test_official_texts_match_standalone_and_embedded(make_docs):
    texts = [(SYSTEM_LICENSES_DIR / name).read_text() for name in OFFICIAL_LICENSES]
    rewrapped = [
        text.replace(" and ", "\nand ").replace("http:", "https:") for text in texts
    ]
    embedded = [f"Third-party notices\n{text}\nThat is all." for text in texts]
    actual = [
        row[:2] for row in classify_texts(make_docs, texts + rewrapped + embedded)
    ]
    names = list(OFFICIAL_LICENSES.values())
    assert actual == [(name, [name]) for name in names * 2] + [
        (None, [name]) for name in names
    ]


def test_detects_multi_paragraph_headers_in_source_code(make_docs):
    custom_bsd = get_license_text("BSD-3-Clause").replace(
        "the copyright holder", "Example, Inc."
    )
    custom_bsd = custom_bsd.replace("THE COPYRIGHT HOLDERS AND", "EXAMPLE AND ITS")
    texts = [
        "#!/bin/sh\n# Copyright 2020 Ann Example\n#\n# All rights reserved.\n#\n"
        + textwrap.indent(body.replace(".\n", ".\n\n"), "# ", lambda line: True)
        + "\necho done\n"
        for body in (
            get_license_text("MIT"),
            custom_bsd,
            custom_bsd.replace("must retain", "may drop"),
        )
    ]
    assert classify_texts(make_docs, texts) == [
        (None, ["All-Rights-Reserved", "MIT"], "permissive"),
        (None, ["All-Rights-Reserved", "BSD-3-Clause"], "permissive"),
        (None, ["All-Rights-Reserved"], None),
    ]


def test_classifies_license_files_of_installed_packages(make_docs):
    actual = classify_texts(
        make_docs, map(shipped_with, ("pandas", "python-dateutil", "pytest"))
    )
    assert [category for _, _, category in actual] == ["permissive"] * 3
    assert {"Apache-2.0", "BSD-3-Clause"} <= {*actual[0][1]} & {*actual[1][1]}
    assert actual[2][0] == "MIT"


def test_digests_match_reference_normalizer(spark, small_archive, sample_docs):
    def compute_digest(text: str) -> str:
        lines = [
            re.sub(r"^\W*(\d\d?|[a-z])[.)]( |$)", "", raw_line)
            for raw_line in text.lower().split("\n")
        ]
        lines = [line for line in lines if not re.match(r"\W*copyright.*\d{4}", line)]
        words = re.findall(r"[^\W_]+", " ".join(lines).replace("&", " and "))
        return sha256(" ".join(words).encode()).hexdigest()

    actual = sorted(
        row[:2] for row in queries.document_licenses(spark, small_archive).collect()
    )
    assert actual == [(doc_id, compute_digest(text)) for doc_id, text in sample_docs]


def test_handles_nulls_duplicates_and_empty_table(make_docs):
    rows = [
        (1, None),
        (2, ""),
        (None, "All rights reserved"),
        (None, "ALL RIGHTS RESERVED."),
    ]
    actual = scan_licenses(make_docs(rows)).orderBy("doc_id").collect()
    assert [(row.doc_id, row.category) for row in actual] == [
        (None, "proprietary"),
        (1, None),
        (2, None),
    ]
    assert scan_licenses(make_docs([])).count() == 0


@pytest.mark.usefixtures("as_if_huge")
def test_handles_catalog_too_large_to_broadcast(spark, make_docs):
    entries = [
        (f"House-{n}", "restricted", f"House terms, edition {n}") for n in range(9)
    ]
    catalog = spark.createDataFrame(
        [*entries, ("Blank", "copyleft", None)],
        "license_id string, category string, text string",
    )
    assert classify_texts(make_docs, ["HOUSE TERMS (edition 4)", ""], catalog) == [
        ("House-4", ["House-4"], "restricted"),
        (None, [], None),
    ]


def test_report_finds_every_notice_without_python_udfs(spark, sample_archive):
    report = queries.document_licenses(spark, sample_archive)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow", "RDD"))
    docs = queries.read_table(spark, sample_archive, "documents")
    expected_df = docs.where(
        docs.text.rlike("(?i)licensed under|released under|rights reserved")
    )
    matched_ids = {row.doc_id for row in report.where("licenses != ''").collect()}
    assert matched_ids and matched_ids == {row.doc_id for row in expected_df.collect()}
