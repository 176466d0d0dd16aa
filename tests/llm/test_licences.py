"""Test licence detection: which differences the canonical digest must ignore or preserve."""

import re
import textwrap
from pathlib import Path

import pytest

from ratemill.llm import queries
from ratemill.llm.known_licences import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXTS,
    LONG_TEXT_DIGESTS,
)
from ratemill.llm.licences import build_catalogue, load_known_licences, scan_licences
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_sample_texts,
    make_dirty_documents_df,
)

SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")


def test_matches_on_wording_and_ignores_formatting(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    commented = textwrap.indent(textwrap.fill(mit, 31, break_on_hyphens=False), " * ")
    bulleted = (
        bsd.replace("\n1.", "\n*")
        .replace("\n2.", "\n*")
        .replace("HOLDER OR", "OWNER OR")
    )
    texts = {
        10: f"MIT License\r\n\r\nCopyright (c) 2031 A. Nobody\r\n\r\n{mit}",
        11: "/* © Nobody\n"
        + commented.upper().replace("SUBLICENSE", "sub-licence")
        + "\n */",
        12: f"Copyright 1999 Nobody. All rights reserved.\n{bulleted}",
        13: mit.replace("free of charge", "for a fee"),
        14: f"{generate_text(1, 30)}\n\n{FULL_TEXTS['MPL-2.0']}\n\n{generate_text(2, 30)}\nAll rights reserved.",
        15: f"{generate_text(1, 30)}\nreleased under the ＭＩＴ Licence\nLicensed under CC BY-NC 4.0.",
        16: "This is not released under the MIT License.",
    }
    result_df = scan_licences(make_dirty_documents_df(spark, texts | EDGE_CASE_TEXTS))
    assert rows(result_df, "doc_id") == [
        (doc_id,) for doc_id in sorted(texts | EDGE_CASE_TEXTS)
    ]
    assert rows(result_df.filter("size(licences) > 0").drop("digest")) == [
        (10, "MIT", "text", ["MIT"]),
        (11, "MIT", "text", ["MIT"]),
        (12, "BSD-3-Clause", "text", ["BSD-3-Clause", ALL_RIGHTS_RESERVED]),
        (14, "MPL-2.0", "paragraph", [ALL_RIGHTS_RESERVED, "MPL-2.0"]),
        (15, "CC-BY-NC-4.0", "line", ["CC-BY-NC-4.0", "MIT"]),
    ]
    digests = dict(rows(result_df, "doc_id", "digest"))
    assert digests[-3] == digests[0] == digests[1] != digests[2] == digests[3]


def test_accepts_named_copyright_holder_but_rejects_negated_clause(spark):
    bsd, isc = (" ".join(FULL_TEXTS[name].split()) for name in ("BSD-3-Clause", "ISC"))
    bsd = re.sub(r" (?=\d\. )", "\n", bsd)
    third_clause = (
        "Neither the name of the copyright holder nor the names of its contributors may"
    )
    # The copyright holders are fictional.
    texts = {
        1: re.sub("(?i)the copyright holders?", "Nobody & Sons, Inc.", bsd),
        2: bsd.replace(third_clause, "The name of A. Nobody may not"),
        3: isc.replace("THE AUTHOR", "THE NOBODY PROJECT"),
        4: bsd.replace(third_clause, "The name of A. Nobody may"),
        5: bsd.replace("IN NO EVENT", "IN EVERY EVENT"),
    }
    assert rows(
        scan_licences(make_documents_df(spark, texts)), "doc_id", "licence", "scope"
    ) == [
        (1, "BSD-3-Clause", "text"),
        (2, "BSD-3-Clause", "text"),
        (3, "ISC", "text"),
        (4, None, None),
        (5, None, None),
    ]


def test_licence_takes_precedence_over_all_rights_reserved_at_same_scope(spark):
    text = f"{generate_text(1, 30)}\n\nAll rights reserved.\n\n{generate_text(2, 30)}\n\n{FULL_TEXTS['MIT']}"
    actual = rows(
        scan_licences(make_documents_df(spark, {1: text})), "licence", "licences"
    )
    assert actual == [("MIT", [ALL_RIGHTS_RESERVED, "MIT"])]


def test_detects_multi_paragraph_header_in_source_file(spark):
    def make_source_file(licence_text: str) -> str:
        comment = textwrap.indent(
            f"Copyright 2031 A. Nobody\n\n{licence_text}", "# ", bool
        )
        return f"#!/bin/sh\n{comment}\n\necho {generate_text(1, 20)}\n\nexit 0\n"

    # Inserting a fictional clause between the paragraphs makes it a different licence.
    amended = FULL_TEXTS["MIT"].replace(
        "\n\nTHE", "\n\nNever use it on Sundays.\n\nTHE"
    )
    texts = dict(enumerate(map(make_source_file, [*FULL_TEXTS.values(), amended])))
    assert rows(
        scan_licences(make_documents_df(spark, texts)), "doc_id", "scope", "licences"
    ) == [
        *((doc_id, "paragraph", [name]) for doc_id, name in enumerate(FULL_TEXTS)),
        (len(FULL_TEXTS), None, []),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="needs the system's copies of the licences"
)
def test_long_licences_match_with_and_without_appendix(spark):
    cases = []
    for name in LONG_TEXT_DIGESTS:
        filenames = name, name.removesuffix(".0"), name.partition("-")[0]
        text = next(
            filter(Path.exists, map(SYSTEM_LICENCES_DIR.joinpath, filenames))
        ).read_text("utf-8")
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [(name, text), (name, terms.replace("License", "LICENCE"))]
        cases.append((name, terms.removesuffix("END OF TERMS AND CONDITIONS")))
        cases.append((None, text.replace(" not ", " ", 1)))
    names, texts = zip(*cases)
    matched_df = scan_licences(make_documents_df(spark, dict(enumerate(texts)))).filter(
        "scope = 'text'"
    )
    assert rows(matched_df, "doc_id", "licence") == [
        case for case in enumerate(names) if case[1]
    ]


def test_each_digest_maps_to_one_licence(spark):
    pairs = {
        (bytes(digest), name) for name, digest in load_known_licences(spark).collect()
    }
    assert len(pairs) == len(dict(pairs))


def test_custom_catalogue_works_without_broadcast_and_ignores_empty_entries(
    spark, no_broadcasts
):
    entries = [
        ("Own", "Use it & enjoy."),
        ("Blank", "..."),
        ("Null", None),
        (None, "x"),
    ]
    catalogue = build_catalogue(
        spark.createDataFrame(entries, "licence string, text string")
    )
    docs = make_documents_df(spark, {1: "USE IT AND ENJOY", 2: "", 3: "x"})
    actual = rows(scan_licences(docs, catalogue), "doc_id", "licence")
    assert actual == [(1, "Own"), (2, None), (3, None)]
    assert scan_licences(docs.limit(0), catalogue).collect() == []


def test_flags_exactly_the_sample_documents_with_licence_notices(spark, sample_data):
    markers = "icensed under", "Released under", "rights reserved"
    texts = load_sample_texts(sample_data)
    expected_ids = [
        doc_id for doc_id, text in texts.items() if any(map(text.count, markers))
    ]
    matched_df = queries.licence_scan(spark, sample_data).filter("licence IS NOT NULL")
    assert expected_ids and rows(matched_df, "doc_id") == [
        (doc_id,) for doc_id in sorted(expected_ids)
    ]
