"""Detect licences by hashing their canonical text, using only built-in Spark functions.

Two texts match if they are equal after normalizing case, punctuation, list markers, copyright
lines, holder names and spelling variants, in the spirit of the SPDX matching guidelines. Any other
difference in wording prevents a match, since it may change the terms.

A licence embedded in a longer text, such as a source file header, must span whole lines. To avoid
hashing every line range, a known licence's prefix locates the start and its length gives the end.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.llm.batches import text_or_empty, with_expensive_columns
from pipmill.llm.known_licenses import (
    ALL_RIGHTS_RESERVED,
    get_known_digests,
    get_known_texts,
)
from pipmill.llm.tables import saved
from pipmill.plans.joins import lookup_join
from pipmill.session import get_max_group_rows

# Ordered from least to most restrictive.
CATEGORIES = ("permissive", "copyleft", "restricted", "proprietary")

# Maps each spelling variant to its canonical form.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©]*+"
_COPYRIGHT = (
    r"(?:©|c\) *+\d{4}|copyright\b(?= *+(?:\(c\)|[©<\[{])|.{0,60}\b\d{4}\b)).*+"
    r"(?:\n[^\p{L}\n]*+all rights reserved\b)?"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-z])[.)](?!\S)"

# The phrases that precede and follow the copyright holder's name in a licence.
_HOLDER_DELIMITERS = (
    ("neither the name of", "may be used to endorse"),
    ("software is provided by", "as is"),
    ("in no event shall", "be liable"),
)
# Phrases that indicate a grant of rights, even if the licence is not in the catalog.
_GRANT = r"hereby\sgrant|permission\s(?:to|is\sgranted)|redistribution\sand\suse|licensed\sunder"

_PREFIX_CHARS = 32
_PREFIX_BUCKETS = 1 << 16


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Load the built-in licence catalog. Extend it by a union with ``build_catalog_entries`` output."""

    def to_dataframe(rows: list[tuple], *columns: str) -> DataFrame:
        entries = F.from_json(F.lit(json.dumps(rows)), "array<array<string>>")
        exploded = spark.range(1, numPartitions=1).select(
            F.explode(entries).alias("entry")
        )
        return exploded.select(
            *[F.col("entry")[i].alias(name) for i, name in enumerate(columns)]
        )

    from_texts = build_catalog_entries(
        to_dataframe(get_known_texts(), "license_id", "category", "text")
    )
    precomputed = to_dataframe(get_known_digests(), *from_texts.columns)
    return from_texts.union(
        precomputed.withColumn("length", F.col("length").cast("int"))
    )


def build_catalog_entries(license_texts: DataFrame) -> DataFrame:
    """Build catalog entries from rows of ``license_id``, ``category`` and ``text``.

    Each entry replaces the text with the prefix (``opening``), ``length`` and ``digest`` of its
    canonical form. Texts that are empty after normalization are dropped.
    """
    canonical = _canonicalize_text(
        license_texts.select("license_id", "category", "text")
    )
    text = _join_lines(F.col("text"))
    return canonical.filter(text != "").select(
        "license_id",
        "category",
        F.substring(text, 1, _PREFIX_CHARS).alias("opening"),
        F.length(text).alias("length"),
        F.col("canonical_sha256").alias("digest"),
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and line ranges against the ``catalog``.

    Returns ``doc_id``, the text's ``canonical_sha256``, ``whole_text_license`` if the entire text
    is a licence, the sorted ``licenses`` found anywhere in it, and their most restrictive
    ``category`` from ``CATEGORIES``, or null. "All rights reserved" makes a text proprietary only
    if it grants no rights. A catalog with a ``text`` column is first passed through
    ``build_catalog_entries``.

    Null text is treated as empty and matches nothing. Rows are deduplicated by id (including null)
    and canonical text. If several licences share the same text, all are reported, and
    ``whole_text_license`` is the first by name.
    """
    catalog = load_builtin_catalog(docs.sparkSession) if catalog is None else catalog
    lookup = saved(
        _with_lookup_keys(
            build_catalog_entries(catalog) if "text" in catalog.columns else catalog
        )
    )
    prefix_buckets = F.collect_set(
        F.when(F.col("key") != F.col("digest"), _prefix_bucket(F.col("key")))
    )
    n_lookup_rows, max_length, prefix_buckets = lookup.agg(
        F.count("*"), F.max("length"), prefix_buckets
    ).first()
    probes = _build_probe_keys(
        _canonicalize_text(docs.select("doc_id", "text")),
        prefix_buckets,
        max_length or 0,
    )
    if n_lookup_rows <= get_max_group_rows(docs.sparkSession):
        matched = probes.join(F.broadcast(lookup), "key", "left")
    else:
        matched = lookup_join(probes, lookup, ["key"], "left")

    rest, length = F.col("rest"), F.col("length")
    at_line_end = F.substr(rest, length + 1, F.lit(1)).isin("", "\n")
    is_range_match = at_line_end & (
        _digest(_join_lines(F.left(rest, length))) == F.col("digest")
    )
    is_whole_text = F.col("key") == F.col("canonical_sha256")
    license_id = F.col("license_id")
    category_rank = F.array_position(F.lit(list(CATEGORIES)), F.col("category")).cast(
        "int"
    )
    max_rank = F.coalesce(
        F.max(F.when(license_id != ALL_RIGHTS_RESERVED, category_rank)),
        F.max(F.when(~F.col("grants"), category_rank)),
    )
    return (
        matched.filter(
            is_whole_text | (license_id.isNotNull() & (rest.isNull() | is_range_match))
        )
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.min(F.when(is_whole_text, license_id)).alias("whole_text_license"),
            F.sort_array(F.collect_set(license_id)).alias("licenses"),
            F.get(F.lit(list(CATEGORIES)), max_rank - 1).alias("category"),
        )
    )


def _with_lookup_keys(catalog: DataFrame) -> DataFrame:
    """Explode each entry into one row per join ``key``: its digest and, if full length, its prefix."""
    prefix = F.when(F.col("length") >= _PREFIX_CHARS, F.col("opening"))
    keys = F.explode(F.array_compact(F.array("digest", prefix))).alias("key")
    return catalog.select("license_id", "category", "length", "digest", keys).distinct()


def _prefix_bucket(prefix: Column) -> Column:
    """Hash a prefix into a fixed range, so the bucket set stays small for any catalog size."""
    return F.pmod(F.hash(prefix), _PREFIX_BUCKETS)


def _build_probe_keys(
    texts: DataFrame, prefix_buckets: list[int], max_length: int
) -> DataFrame:
    """Return one row per lookup ``key`` of each text, with a flag for whether it ``grants`` rights.

    The full text, each paragraph and each line are keyed by digest. Where a line may start a known
    licence, the prefix is also a key, and ``rest`` holds enough text from there to cover the
    longest licence.
    """
    text, lines = F.col("text"), F.col("lines")

    def text_from_line(start: Column, parts: Column, n_chars: int) -> Column:
        # A line and its line break take at least two characters.
        return F.substring(
            F.array_join(F.slice(parts, start, n_chars // 2 + 1), "\n"), 1, n_chars
        )

    def prefix_at_line(_: Column, index: Column) -> Column:
        prefix = F.translate(
            text_from_line(index + 1, F.col("heads"), _PREFIX_CHARS), "\n", " "
        )
        return F.struct(prefix.alias("key"), (index + 1).alias("line"))

    def make_probe(key: Column, rest: Column) -> Column:
        return F.struct(key.alias("key"), rest.alias("rest"))

    grants_rights = F.when(text.contains("reserved"), text.rlike(_GRANT)).otherwise(
        False
    )
    texts = with_expensive_columns(
        texts, lines=F.array_remove(F.split(text, "\n"), ""), grants=grants_rights
    )
    texts = with_expensive_columns(
        texts, heads=F.transform(lines, lambda line: line.substr(1, _PREFIX_CHARS))
    )
    paragraphs = F.transform(F.split(text, "\n\n"), _join_lines)
    segments = F.concat(
        F.when(text.contains("\n\n"), paragraphs).otherwise(F.array()), lines
    )
    digests = F.array_prepend(F.transform(segments, _digest), F.col("canonical_sha256"))
    candidates = F.filter(
        F.transform(lines, prefix_at_line),
        lambda x: _prefix_bucket(x["key"]).isin(prefix_buckets),
    )
    probes = F.concat(
        F.transform(
            digests, lambda digest: make_probe(digest, F.lit(None).cast("string"))
        ),
        F.transform(
            candidates,
            lambda x: make_probe(
                x["key"], text_from_line(x["line"], lines, max_length + 1)
            ),
        ),
    )
    return texts.select("doc_id", "canonical_sha256", "grants", F.inline(probes))


def _canonicalize_text(df: DataFrame) -> DataFrame:
    """Normalize ``text`` to lower-case words, single spaces and line breaks, and add its digest."""
    text = F.col("text")
    stripped = F.regexp_replace(
        F.lower(text_or_empty()), f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_MARKER})", ""
    )
    expanded = F.replace(stripped, F.lit("&"), F.lit(" and "))
    alphanumeric = F.regexp_replace(expanded, r"[^\p{L}\p{N}\n]+", " ")
    trimmed = F.array_join(
        F.transform(F.split(alphanumeric, "\n"), lambda line: F.trim(line)), "\n"
    )
    replacements = {
        variant.replace(" ", r"\s"): canonical
        for variant, canonical in _SPELLING_VARIANTS.items()
    }
    for before, after in _HOLDER_DELIMITERS:
        holder_pattern = rf"{before}(?: \S++){{1,24}}? {after}".replace(" ", r"\s++")
        replacements[holder_pattern] = f"{before} the holder {after}"
    normalized = reduce(
        lambda acc, variant: F.regexp_replace(
            acc, rf"(?<!\S){variant}(?!\S)", replacements[variant]
        ),
        replacements,
        text,
    )
    # Few texts contain a variant, so check with a single regex before applying every replacement.
    has_variant = F.concat(F.lit(" "), text).rlike(
        rf"\s(?:{'|'.join(replacements)})(?!\S)"
    )
    for step in (trimmed, F.when(has_variant, normalized).otherwise(text)):
        df = with_expensive_columns(df, text=step)
    return with_expensive_columns(df, canonical_sha256=_digest(_join_lines(text)))


def _join_lines(text: Column) -> Column:
    return F.array_join(F.array_remove(F.split(text, "\n"), ""), " ")


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)
