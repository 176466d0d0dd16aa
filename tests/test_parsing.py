"""Tests for payload parsing. All malformed records and bodies here are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from ratemill.functions.json_array import array_length
from ratemill.ingest import parsing, queries
from ratemill.sources.tables import read_payloads
from tests.builders import day, make_payload, make_payloads_df, make_record
from tests.compare import column, rows


def record_json(**overrides) -> str:
    return json.dumps(make_record(**overrides))


def record_json_with_members(members: str) -> str:
    """Return a valid record's JSON with extra members appended, which may duplicate its keys."""
    return f"{record_json()[:-1]}, {members}}}"


def record_json_without_key(key: str, **overrides) -> str:
    return json.dumps(
        {name: value for name, value in make_record(**overrides).items() if name != key}
    )


ACCEPTED_CASES = [
    (
        record_json(Rate="6.80", Nominal="10"),
        {"rate": Decimal("6.8"), "rate_per_unit": Decimal(".68")},
    ),
    (
        record_json(Rate="1.23455"),
        {"rate": Decimal("1.2346"), "rate_per_unit": Decimal("1.23455")},
    ),
    (
        record_json(Rate="-0.0000015", Nominal="3"),
        {"rate": 0, "rate_per_unit": Decimal("-0.000001")},
    ),
    (record_json(Rate="0.0000004999999999999999999999"), {"rate_per_unit": 0}),
    (record_json(Rate=f"-14.{'9' * 60}E-7", Nominal="3"), {"rate_per_unit": 0}),
    (record_json(Rate=f"999.{'9' * 16}", Nominal="2000000000"), {"rate_per_unit": 0}),
    (record_json(Rate="0.99999951"), {"rate_per_unit": 1}),
    (
        record_json(Rate="9999e-40", Diff="9999e3"),
        {"rate_per_unit": 0, "diff": 9_999_000},
    ),
    (record_json(Rate="1e3", Diff="+.5"), {"rate": 1000, "diff": Decimal("0.5")}),
    (record_json(Rate="7.", Diff="-25E-2"), {"rate": 7, "diff": Decimal("-0.25")}),
    (record_json(Rate="0e99", Diff="1e-999999999"), {"rate": 0, "diff": 0}),
    (record_json(Rate="5e13", Nominal="100"), {"rate_per_unit": 5 * 10**11}),
    (
        record_json(Rate=12.5, Nominal=10, Code=840),
        {"nominal": 10, "iso_numeric": "840"},
    ),
    (
        record_json_with_members('"Diff": 12345678901234.56785'),
        {"diff": Decimal("12345678901234.5679")},
    ),
    (record_json(Nominal="+01"), {"nominal": 1}),
    (record_json(Date="1.2.2024"), {"rate_date": date(2024, 2, 1)}),
    (record_json(Date="01.01.1900"), {"rate_date": date(1900, 1, 1)}),
    (
        record_json(Ccy="\tusd\xa0", Code=" 050\r\n"),
        {"currency_code": "usd", "iso_numeric": "050"},
    ),
    (record_json(Rate="\N{EM SPACE}2\N{IDEOGRAPHIC SPACE}"), {"rate": 2}),
    (record_json(Ccy="𝒜𝒜𝒜", CcyNm_EN=" "), {"currency_code": "𝒜𝒜𝒜", "name_en": ""}),
    (
        record_json(CcyNm_EN="true", CcyNm_RU='{"a": 1.5}'),
        {"name_en": "true", "name_ru": '{"a": 1.5}'},
    ),
    (
        record_json(CcyNm_UZ="long " * 20_000 + "end"),
        {"name_uz": "long " * 20_000 + "end"},
    ),
    (record_json(Meta={"Rate": "junk", "list": [1, {}]}), {"rate": 100}),
    (record_json_with_members('"Rate": "3", "Extra": {"a": 1, "a": 2}'), {"rate": 3}),
]
REJECTED_CASES = [
    *(
        (text, "not_object")
        for text in ("3", "null", "true", '"n/a"', '""', f"[{record_json()}]")
    ),
    ("{}", "Nominal"),
    ('{"Ccy": "EUR"}', "Nominal"),
    *(
        (record_json(Nominal=value), "Nominal")
        for value in ("0", "-1", "1.0", 1.0, "1e1", 2**31, "١")
    ),
    *(
        (record_json(Rate=value), "Rate")
        for value in ("abc", "NaN", "1_000", "1,5", "7.5d", "", ".")
    ),
    *(
        (record_json(Rate=value), "Rate")
        for value in ("1e15", "5e13", "1e2147483647", None, True, [1])
    ),
    (record_json_without_key("Rate", rATE="1"), "Rate"),
    (record_json(Rate="x", Ccy="LONG", Date="x"), "Rate"),
    *((record_json(Ccy=value), "Ccy") for value in ("LONG", None, [], {})),
    (record_json(Code="0840"), "Code"),
    (record_json(CcyNm_EN=True), "CcyNm_EN"),
    (record_json_with_members('"CcyNm_RU": null'), "CcyNm_RU"),
    (record_json(CcyNm_UZ={"a": "b"}), "CcyNm_UZ"),
    (record_json_without_key("CcyNm_UZC"), "CcyNm_UZC"),
    *(
        (record_json(Diff=value), "Diff")
        for value in ("-", "-1e14", "\N{MINUS SIGN}0.4")
    ),
    *(
        (record_json(Date=value), "Date")
        for value in ("2024-05-22", "not-a-date", "31.02.2024")
    ),
    *(
        (record_json(Date=value), "Date")
        for value in ("1.2.24", "1.2.0000", "01.03.2024 09:00")
    ),
]


@pytest.fixture(scope="module", params=["alone", "in one body"])
def parsed(spark, request):
    """Map each case's JSON to its parsed row. A single body also exercises the slowest JSON reader."""
    texts = [text for text, _ in ACCEPTED_CASES + REJECTED_CASES]
    bodies = texts if request.param == "alone" else [",\n".join(texts)]
    payloads_df = make_payloads_df(
        spark, *(make_payload(n, 0, f"[{body}]") for n, body in enumerate(bodies))
    )
    records = parsing.parse_records(payloads_df, with_raw=True).collect()
    return dict(
        zip(
            texts,
            sorted(records, key=lambda row: (row.batch_seq, row.pos)),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("text", "values"), ACCEPTED_CASES, ids=range(len(ACCEPTED_CASES))
)
def test_valid_edge_case_is_parsed_to_typed_values(parsed, text, values):
    assert parsed[text].reject_reason is None
    assert {name: parsed[text][name] for name in values} == values


@pytest.mark.parametrize(
    ("text", "reason"), REJECTED_CASES, ids=range(len(REJECTED_CASES))
)
def test_malformed_record_is_rejected_with_first_validation_error(parsed, text, reason):
    assert parsed[text].reject_reason == reason
    assert json.loads(parsed[text].raw) == json.loads(text)


def test_valid_record_keeps_position_among_invalid_records(spark):
    body = [
        json.dumps(make_record()),
        None,
        make_record("EUR", when=1, rate="13021.22"),
        {"Ccy": "X"},
    ]
    records_df = parsing.parse_records(
        make_payloads_df(spark, make_payload(9, 2, body, feed_id=4))
    )
    (rate,) = parsing.filter_valid_rates(records_df).collect()
    assert rate.asDict() == {
        "batch_seq": 9,
        "pos": 2,
        "requested_date": day(2),
        "feed_id": 4,
        "currency_code": "EUR",
        "iso_numeric": "007",
        "name_en": "Test Crown",
        "name_ru": "Пробная крона",
        "name_uz": "Sinov kronasi",
        "name_uz_cyrillic": "Синов кронаси",
        "nominal": 1,
        "rate": Decimal("13021.22"),
        "rate_per_unit": Decimal("13021.22"),
        "diff": Decimal("-0.25"),
        "rate_date": day(1),
    }


def test_body_must_be_a_single_valid_json_array(spark):
    valid_body = json.dumps([make_record()])
    bodies = [
        None,
        "",
        "null",
        "<html>",
        record_json(),
        valid_body[:-1],
        '"[]"',
        "[1,]",
        "[NaN]",
        "['a']",
    ]
    bodies += [
        valid_body + ending for ending in ("x", "]", valid_body, f",{valid_body}", "]]")
    ]
    bodies += [
        '[{"Rate": 01.5}]',
        '[{"Rate": 1.}]',
        '[{"Ccy": "a\tb"}]',
        '[{"Ccy": tru}]',
    ]
    payloads_df = make_payloads_df(
        spark, *(make_payload(n, 0, body) for n, body in enumerate(bodies))
    )
    outcomes_df = parsing.classify_payloads(parsing.parse_records(payloads_df))
    assert column(outcomes_df, "outcome", by="batch_seq") == ["bad_body"] * len(bodies)


def test_payload_is_classified_by_first_matching_outcome(spark):
    payloads_df = make_payloads_df(
        spark,
        make_payload(1, 0, [make_record()], fetch_error="timed out"),
        make_payload(2, 0, " [ ]\n"),
        make_payload(3, 0, [3, make_record(Rate="x")]),
        make_payload(4, 5, [make_record(when=4), make_record(when=5, Rate="x")]),
        make_payload(5, 5, [make_record(when=5), make_record(when=6)]),
    )
    records_df = parsing.parse_records(payloads_df)
    assert rows(
        parsing.classify_payloads(records_df).drop("feed_id", "requested_date")
    ) == [
        (1, "fetch_error", 0, 0, None),
        (2, "empty", 0, 0, None),
        (3, "all_rejected", 0, 2, None),
        (4, "repeat", 1, 1, day(4)),
        (5, "fresh", 2, 0, day(6)),
    ]
    assert rows(
        parsing.build_quarantine_rows(records_df), "batch_seq", "pos", "reject_reason"
    ) == [
        (1, None, "fetch_error"),
        (3, 0, "not_object"),
        (3, 1, "Rate"),
        (4, 1, "Rate"),
    ]


def test_quarantined_json_matches_source_element(spark, sample_data):
    bodies = dict(
        read_payloads(spark, sample_data).select("batch_seq", "body").collect()
    )
    rejects = queries.parse_rejects(spark, sample_data).collect()
    assert rejects
    for reject in rejects:
        assert (
            json.loads(reject.raw) == json.loads(bodies[reject.batch_seq])[reject.pos]
        )


@pytest.mark.parametrize(
    "ending", ['],"x":[[1]', '],"x":[', ',null],"x":[[1]', ",[]", '],"arrays":[[]']
)
def test_body_cannot_escape_json_wrapper(spark, ending):
    non_empty_body = f"[{record_json()}]{ending}"
    empty_body = f"[]{ending}"
    payloads_df = make_payloads_df(
        spark, make_payload(1, 0, non_empty_body), make_payload(2, 0, empty_body)
    )
    outcomes_df = parsing.classify_payloads(parsing.parse_records(payloads_df))
    assert rows(outcomes_df, "outcome") == [("bad_body",)] * 2
    assert rows(payloads_df.select(array_length(payloads_df.body))) == [(None,)] * 2


def test_oversized_element_does_not_affect_other_records(spark):
    long_number = "1" * 1200
    deeply_nested = '[{"k":' * 1100 + '"]"' + "}]" * 1100
    long_key = f'"{"k" * 50_001}"'
    rejected = {
        long_number: "not_object",
        deeply_nested: "not_object",
        f"{{{long_key}: 1}}": "Nominal",
    }
    accepted = [
        record_json_with_members(f'{long_key}: {long_number}, "": {deeply_nested}'),
        record_json_with_members(f'"?": [{long_number}]'),
    ]
    bodies = [
        f"[{record_json()}, {element} ,{record_json()}]"
        for element in (*rejected, *accepted)
    ]
    malformed_elements = (
        f"0{long_number}",
        deeply_nested[1:],
        f"{deeply_nested} 1",
        f"{long_key}:1",
    )
    malformed_bodies = [
        f"[{record_json()}, {element}]" for element in malformed_elements
    ]
    payloads_df = make_payloads_df(
        spark,
        *(make_payload(n, 0, body) for n, body in enumerate(bodies + malformed_bodies)),
    )

    records_df = parsing.parse_records(payloads_df, with_raw=True)
    outcomes_df = parsing.classify_payloads(records_df)
    assert column(outcomes_df, "valid_records", by="batch_seq") == [
        2,
        2,
        2,
        3,
        3,
        0,
        0,
        0,
        0,
    ]
    assert (
        dict(rows(parsing.filter_rejected_records(records_df), "raw", "reject_reason"))
        == rejected
    )
    lengths_df = payloads_df.withColumn("length", array_length(payloads_df.body))
    assert column(lengths_df, "length", by="batch_seq") == [3] * 5 + [None] * 4
