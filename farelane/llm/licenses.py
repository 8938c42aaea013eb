"""Detect licenses by hashing normalized text, using only built-in DataFrame functions.

Normalization removes differences that do not affect a license: case, punctuation, whitespace, comment markers,
list numbering, copyright lines and spelling variants. Each full text and each of its lines is normalized, hashed
and joined to the digests of known texts. Matching is therefore exact: a license with one word changed does not
match, and a sentence that only mentions a license does not count as a notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane import files
from farelane.functions.sql import (
    with_columns,
    literal,
    aliased_columns,
    select_expressions,
)
from farelane.llm import license_texts
from farelane.llm.scratch import store
from farelane.operators.joins import join_lookup
from farelane.runtime import create_local_df

# Maps spelling variants to their canonical form. Variants match at the start of a word.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https ": "http ",
    "initialis": "initializ",
    "international licen": "licen",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "modelled": "modeled",
    "offence": "offense",
    "optimis": "optimiz",
    "organis": "organiz",
    "practise": "practice",
    "programme ": "program ",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "under a ": "under ",
    "under the ": "under ",
    "utilis": "utiliz",
    "version ": "v ",
    "whilst": "while",
    "wilful": "willful",
}

# Require a symbol or year after "copyright" to avoid matching wrapped license text that starts with that word.
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{]y)|©|\(c\)[ \t]*+\d{4})[^\n]*+"
)
_RIGHTS_RESERVED_LINE = (
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+(?=\n|\z))?"
)
_ITEM_NUMBER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"
_LINE_START = rf"\n[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT_LINE}{_RIGHTS_RESERVED_LINE}|\(?{_ITEM_NUMBER})"
_PUNCTUATION = r"[^a-z \n\p{L}\p{N}]+"


def _with_normalized_text(df: DataFrame) -> DataFrame:
    """Lowercase ``text`` and strip copyright lines, list numbering and punctuation, preserving line breaks."""
    lowercased = r"concat('\n', replace(lower(coalesce(string(text), '')), '\r', ''))"
    stripped = f"replace(regexp_replace({lowercased}, {literal(_LINE_START)}, '\\n'), '&', ' and ')"
    return with_columns(
        df, text=f"regexp_replace({stripped}, {literal(_PUNCTUATION)}, ' ')"
    )


def _with_digest(df: DataFrame) -> DataFrame:
    """Replace ``text`` (from ``_with_normalized_text``, or one line of it) with its ``digest``, or null if empty."""
    df = with_columns(
        df,
        text=r"regexp_replace(concat(' ', replace(text, '\n', ' '), ' '), '  +', ' ')",
    )
    canonical_text = "text"
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        canonical_text = f"replace({canonical_text}, ' {variant}', ' {canonical}')"
    has_variant = f"text RLIKE ' (?:{'|'.join(EQUIVALENT_SPELLINGS)})'"
    df = with_columns(
        df, text=f"replace(if({has_variant}, {canonical_text}, text), ' ', '')"
    )
    return with_columns(df, digest="if(text = '', NULL, sha2(text, 256))").drop("text")


def build_license_catalog(texts: DataFrame) -> DataFrame:
    """Materialize a digest lookup table from ``license_id`` and ``text``, keeping the smallest ID per digest."""
    digests = _with_digest(_with_normalized_text(texts.select("license_id", "text")))
    deduplicated = digests.groupBy("digest").agg(
        *aliased_columns(license_id="min(string(license_id))")
    )
    return store(deduplicated, "license_digests").dropna()


def built_in_texts(spark: SparkSession) -> DataFrame:
    """Return the built-in texts: common short licenses in full, file headers of long ones, and one-line notices."""
    return create_local_df(
        spark, license_texts.known_texts(), "license_id string, text string"
    )


def read_license_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory with one file per license, named by its identifier, such as the SPDX License List."""
    license_files = spark.read.format("binaryFile").load(files.escape_glob(directory))
    return select_expressions(
        license_files,
        license_id="regexp_extract(path, '([^/]*?)([.]txt)?$', 1)",
        text="string(content)",
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Detect licenses in ``text`` and return one row per ``doc_id``. Other input columns are ignored.

    ``digest`` is the SHA-256 of the full normalized text, and ``license_id`` identifies the catalog entry it matches.
    ``notices`` lists the sorted, distinct identifiers matched by single lines, and ``licenses`` is the union of both.
    ``catalog`` comes from ``build_license_catalog`` and defaults to the built-in texts; it is broadcast if small.

    Text that is null or contains only punctuation and copyright lines has a null digest and no licenses. Rows with
    the same ``doc_id``, including null, are merged into one document with all their licenses and the smallest digest.
    """
    catalog = (
        build_license_catalog(built_in_texts(docs.sparkSession))
        if catalog is None
        else catalog
    )
    normalized = _with_normalized_text(docs.select("doc_id", "text"))
    parts = normalized.selectExpr(
        "doc_id", r"posexplode(array_prepend(split(text, '\n'), text)) AS (part, text)"
    )
    matched = join_lookup(_with_digest(parts), catalog, ["digest"]).filter(
        "part = 0 OR license_id IS NOT NULL"
    )
    return matched.groupBy("doc_id").agg(
        *aliased_columns(
            digest="min(digest) FILTER (WHERE part = 0)",
            license_id="min(license_id) FILTER (WHERE part = 0)",
            notices="sort_array(collect_set(license_id) FILTER (WHERE part > 0))",
            licenses="sort_array(collect_set(license_id))",
        )
    )
