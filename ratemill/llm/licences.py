"""Licence detection by matching digests of canonicalized text.

Texts that differ only in case, punctuation, layout, copyright lines, the holder's name or
equivalent spellings get the same digest, loosely following the SPDX matching guidelines. Digests
of each full text, each line and each short run of paragraphs are hash-joined to the digests of
known licences. Any other change in wording changes the digest, so matches are exact, never fuzzy.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lower,
    min_by,
    sort_array,
    struct,
    when,
)

from ratemill.llm.corpus import map_slices, deduplicate_by_key, select_texts
from ratemill.llm.known_licences import (
    ALL_RIGHTS_RESERVED,
    LONG_TEXT_DIGESTS,
    iter_licence_texts,
)
from ratemill.operators.skew import lookup_join
from ratemill.sources.scratch import materialize

# Spelling variants that are equivalent in a licence, mapped to their canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "licences": "licenses",
    "licencing": "licensing",
    "licencor": "licensor",
    "offence": "offense",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
EQUIVALENT_PHRASES = {
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "per cent": "percent",
    "share alike": "sharealike",
    "sub license": "sublicense",
}

# Patterns for the clauses that name the copyright holder, keyed by the phrase that follows them.
_NAME_PATTERN = r"(?:\S+ ){1,24}?"
_HOLDER_FIELD_PATTERNS = {
    "be used to endorse": rf"neither the {_NAME_PATTERN}may |the names? {_NAME_PATTERN}may not ",
    "as is and any express": rf"software is provided (?:by {_NAME_PATTERN})?",
    "all warranties with regard": rf"as is and {_NAME_PATTERN}disclaims? ",
    "be liable for any": rf"in no event shall {_NAME_PATTERN}",
}

# Matches a copyright notice, stopping before any rights statement on the same line.
_COPYRIGHT_PATTERN = re.compile(
    r"[^\w©(]*+(?:copyright\W{0,3}(?:©|\(c\)|\d{4}|yyyy|year)|©|\(c\)\s*\d{4})"
    r".*?(?=all rights reserved|(?:licen[cs]ed|released|distributed) under|$)"
)
_ITEM_NUMBER_PATTERN = re.compile(r"\W*+\d{1,2}[.)]\s+(?=\w)")
_WORD_PATTERN = re.compile(r"[^\W_]+")


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue with columns `licence` and `digest`."""
    entries = [
        (name, canonical_digest(canonicalize_lines(text)))
        for name, text in iter_licence_texts()
    ]
    for name, digests in LONG_TEXT_DIGESTS.items():
        entries += [(name, bytes.fromhex(digest)) for digest in digests]
    return spark.createDataFrame(
        pa.table(list(zip(*entries)), names=["licence", "digest"])
    )


def build_catalogue(licence_texts: DataFrame) -> DataFrame:
    """Build a catalogue from `licence` and `text` columns, dropping rows with nulls or no words."""
    entries = licence_texts.select("licence", "text").dropna()
    return map_slices(
        entries, _compute_catalogue_digests, "licence string, digest binary"
    ).dropna()


def scan_licences(
    docs: DataFrame, catalogue: DataFrame | None = None, *, max_paragraphs: int = 8
) -> DataFrame:
    """Match each document against a `catalogue` of digests, by default `load_known_licences`.

    Returns `doc_id`, the canonical `digest` of its text, all `licences` found, and the `licence` of
    the widest match with its `scope`: 'text', 'paragraph' or 'line'. Ties prefer a licence grant
    over "all rights reserved", then the licence that sorts first. `licence` and `scope` are null if
    nothing matches. A licence embedded in a longer text, such as a source file header, may span up
    to `max_paragraphs` paragraphs.

    Texts that are null or contain no words match nothing, and long texts are never truncated. Null
    and duplicate ids are handled by `deduplicate_by_key`; other columns are ignored.
    """
    catalogue = (
        load_known_licences(docs.sparkSession) if catalogue is None else catalogue
    )
    licence_by_digest = catalogue.groupBy("digest").agg(
        F.min("licence").alias("licence")
    )
    doc_digests = map_slices(
        deduplicate_by_key(select_texts(docs)),
        partial(_compute_text_digests, max_paragraphs),
        "doc_id long, level int, digest binary",
    )
    joined = lookup_join(
        doc_digests,
        materialize(licence_by_digest, "licences"),
        "digest",
        "left",
        split_by=["doc_id"],
    )
    is_all_rights_reserved = col("licence") == ALL_RIGHTS_RESERVED
    match = when(
        col("licence").isNotNull(), struct("level", is_all_rights_reserved, "licence")
    )
    return (
        joined.filter("level = 0 OR licence IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            lower(F.hex(min_by("digest", "level"))).alias("digest"),
            F.min(match).alias("widest"),
            sort_array(collect_set("licence")).alias("licences"),
        )
        .selectExpr(
            "doc_id",
            "digest",
            "widest.licence",
            "get(array('text', 'paragraph', 'line'), widest.level) AS scope",
            "licences",
        )
    )


def canonicalize_lines(text: str) -> list[str]:
    """Normalize each line to case-folded words in canonical spelling, removing copyright notices."""
    lines = []
    for line in (
        unicodedata.normalize("NFKC", text)
        .casefold()
        .replace("&", " and ")
        .splitlines()
    ):
        prefix_match = _COPYRIGHT_PATTERN.match(line) or _ITEM_NUMBER_PATTERN.match(
            line
        )
        words = _WORD_PATTERN.findall(line, prefix_match.end() if prefix_match else 0)
        lines.append(" ".join(map(EQUIVALENT_WORDS.get, words, words)))
    return lines


def canonical_digest(lines: list[str]) -> bytes:
    """Return the 128-bit digest of canonicalized lines, ignoring line breaks."""
    return xxhash.xxh3_128_digest(_canonical_bytes(lines))


def _canonical_bytes(lines: list[str]) -> bytes:
    text = " ".join(filter(None, lines))
    for phrase, replacement in EQUIVALENT_PHRASES.items():
        text = text.replace(phrase, replacement)
    for lookahead, holder_pattern in _HOLDER_FIELD_PATTERNS.items():
        if lookahead in text:
            text = re.sub(f"(?:{holder_pattern})(?={lookahead})", "<holder> ", text)
    return text.encode()


def _iter_paragraph_run_digests(
    lines: list[str], max_paragraphs: int
) -> Iterator[bytes]:
    """Yield the canonical digest of every run of up to `max_paragraphs` consecutive paragraphs."""
    paragraphs = [
        _canonical_bytes(list(group))
        for non_empty, group in groupby(lines, bool)
        if non_empty
    ]
    for start in range(len(paragraphs)):
        hasher = xxhash.xxh3_128()
        for paragraph in paragraphs[start : start + max_paragraphs]:
            hasher.update(paragraph)
            yield hasher.digest()
            hasher.update(b" ")


def _iter_canonical_lines(texts: pa.Array) -> Iterator[list[str]]:
    for raw in texts.cast(pa.large_binary()).to_pylist():
        yield canonicalize_lines(raw.decode(errors="replace"))


def _compute_catalogue_digests(entries: pa.RecordBatch) -> dict:
    digests = [
        canonical_digest(lines) if any(lines) else None
        for lines in _iter_canonical_lines(entries["text"])
    ]
    return {"licence": entries["licence"], "digest": digests}


def _compute_text_digests(max_paragraphs: int, texts: pa.RecordBatch) -> dict:
    """Return each text's distinct digests at their widest `level`: 0 text, 1 paragraph, 2 line."""
    columns = {"doc_id": [], "level": [], "digest": []}
    for doc_id, lines in zip(
        texts["doc_id"].to_pylist(), _iter_canonical_lines(texts["text"])
    ):
        level_by_digest = {canonical_digest([line]): 2 for line in lines if line}
        level_by_digest |= dict.fromkeys(
            _iter_paragraph_run_digests(lines, max_paragraphs), 1
        )
        level_by_digest[canonical_digest(lines)] = 0
        columns["doc_id"] += [doc_id] * len(level_by_digest)
        columns["level"] += level_by_digest.values()
        columns["digest"] += level_by_digest
    return columns
