"""Generate a small edge-case dataset. All data, including the malformed records, is synthetic."""

import random
from decimal import Decimal
from itertools import count
from pathlib import Path

from tests.builders import (
    make_amount,
    make_currency,
    day,
    make_fact,
    make_payload,
    make_record,
    series,
    staged,
    write_tables,
)

DAYS = 70
# Codes that differ only in case, padding or script, and that sort differently in UTF-8 and UTF-16.
CODES = ["USD", "EUR", "RUB", "GBP", "usd", "US ", "", "ЕUR", "Ｚ", "𝒜"]
EXTREME_PRICES = [
    "0.000001",
    "999999999999.999999",
    "0",
    "-0.000003",
    "200",
    "200.0001",
    "-7",
]
BAD_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "{}",
    '[{"Ccy":',
    "[] []",
    "[]",
    " [ ]\n",
    "[3, null]",
]
RECORD_FAULTS = [
    {"Nominal": "0"},
    {"Nominal": "3"},
    {"Rate": "1e15"},
    {"Rate": 12.5},
    {"Ccy": "LONG"},
    {"CcyNm_RU": None},
    {"CcyNm_EN": True},
    {"CcyNm_EN": "\tRenamed\xa0"},
    {"Diff": "NaN"},
    {"Date": "31.02.2024"},
]
STAGED_FAULTS = [
    {"currency_code": None},
    {"currency_code": "LONG"},
    {"rate_date": None},
    {"name_uz": None},
    {"nominal": 0},
    {"nominal": 3},
    {"name_en": "Renamed"},
    {"rate": Decimal("99999999999999.9999")},
    {"rate": Decimal("99999999999999.9999"), "nominal": 100},
    {"rate": Decimal(0)},
]


def write_edge_case_data(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    facts = _generate_facts(rng)
    fact_keys = sorted({(row["currency_code"], row["feed_id"]) for row in facts})
    dim_keys = [key for key in fact_keys if key not in {("RUB", 1), ("NEW", 2)}] + [
        ("OLD", 1),
        ("USD", 7),
    ]
    return write_tables(
        folder,
        fact_rates=facts,
        dim_currency=[
            make_currency(*key, nominal=rng.choice([1, 1, 1, 3, 0])) for key in dim_keys
        ],
        feeds=_generate_feeds(),
        payloads=_generate_payloads(rng),
        staged_rates=_generate_staged_rates(rng),
        selections=_generate_selections(rng),
        amounts=_generate_amounts(rng),
    )


def _generate_facts(rng: random.Random) -> list[dict]:
    rows = [make_fact("NEW", DAYS + 3, 1, feed_id=2), make_fact("ONE", 5, 2, feed_id=3)]
    for feed_id in (1, 2, -(2**40)):
        market_returns = [rng.gauss(0, 0.01) for _ in range(DAYS)]
        for code in CODES:
            price = 100.0
            noise_stddev = rng.choice([0.001, 0.02])
            for day_offset in range(
                rng.choice([0, 0, 30]), rng.choice([DAYS, DAYS, 45])
            ):
                price *= 1 + market_returns[day_offset] + rng.gauss(0, noise_stddev)
                if day_offset % 7 < 5 and rng.random() < 0.95:
                    rows.append(make_fact(code, day_offset, round(price, 4), feed_id))
        rows += series("CNY", rng.choices(EXTREME_PRICES, k=DAYS - 2), feed_id=feed_id)
        rows += series("PEG", [5] * (DAYS - 2), feed_id=feed_id)
        rows += series("EUR", [90, 91], start=-400, feed_id=feed_id)
    rng.shuffle(rows)
    return rows


def _generate_feeds() -> list[dict]:
    return [
        {
            "feed_id": 1,
            "home_currency": "AAA",
            "backfill_start": day(20),
            "url_template": "{date}",
        },
        {
            "feed_id": 2,
            "home_currency": "AAA",
            "backfill_years": 0,
            "url_template": "x://Ä.b?q",
        },
        {
            "feed_id": 3,
            "home_currency": "ONE",
            "backfill_start": day(9),
            "backfill_end": day(8),
        },
        {"feed_id": 4, "backfill_start": day(60), "url_template": "a/{date}/b/{date}"},
        {"feed_id": 5, "backfill_start": day(30), "url_template": "https://Ä.B/{date}"},
        {"feed_id": 6, "backfill_start": day(66), "url_template": "file:///{date}://c"},
        {"feed_id": -(2**40), "home_currency": "AAA", "backfill_years": -1},
    ]


def _generate_payloads(rng: random.Random) -> list[dict]:
    batch_seqs = iter(rng.sample(range(-(10**7), 10**7), 1000))
    rows = []
    for feed_id in (1, 2, 4, 5):
        for day_offset in range(DAYS - 35, DAYS + 1):
            for _ in range(rng.choice([1, 1, 2, 3])):
                body = [
                    make_record(
                        code,
                        day_offset - rng.choice([0, 0, 0, 1, 30]),
                        rng.randint(98, 101),
                    )
                    | (rng.choice(RECORD_FAULTS) if rng.random() < 0.3 else {})
                    for code in rng.choices(CODES, k=rng.randint(0, 5))
                ]
                row = make_payload(next(batch_seqs), day_offset, body, feed_id)
                if feed_id in (1, 5) and rng.random() < 0.3:
                    row |= rng.choice(
                        [{"body": rng.choice(BAD_BODIES)}, {"fetch_error": ""}]
                    )
                rows.append(row)
    return rows


def _generate_staged_rates(rng: random.Random) -> list[dict]:
    rows = []
    for load_seq in range(-5, 55):
        batch = [
            staged(load_seq, pos, code, rng.randint(50, DAYS + 5), rng.randint(90, 110))
            | {"feed_id": rng.choice([1, 1, 2, 6])}
            | (rng.choice(STAGED_FAULTS) if rng.random() < 0.15 else {})
            for pos, code in enumerate(rng.choices([*CODES, "CNY"], k=6))
        ]
        rows += batch * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_selections(rng: random.Random) -> list[dict]:
    code_lists = [
        None,
        [],
        [None],
        ["USD", "USD", None],
        ["nil"],
        ["CNY"],
        ["PEG"],
        CODES,
    ]
    dates = [None, None, day(-500), day(10), day(44), day(46), day(DAYS - 3), day(500)]
    ids = count()
    return [
        {
            "selection_id": next(ids),
            "feed_id": feed_id,
            "codes": codes,
            "start_date": rng.choice(dates),
            "end_date": rng.choice(dates),
        }
        for feed_id in (1, 1, 1, 2, 2, 3, 9)
        for codes in code_lists
    ]


def _generate_amounts(rng: random.Random) -> list[dict]:
    codes = [*CODES[:6], "CNY", "CNY", "PEG", "AAA", "ONE", "nil", None]
    values = [None, 0, "0.0001", "-0.0003", "1234.5678", -250, "99999999999999.9999"]
    return [
        make_amount(
            amount_id, rng.randint(-40, DAYS + 40), source, rng.choice(values), target
        )
        | {"feed_id": rng.choice([1, 1, 1, 2, 3, 9]), "account_id": rng.randint(1, 12)}
        | ({"amount_date": None} if rng.random() < 0.03 else {})
        for amount_id in range(-5, 600)
        for source, target in [rng.choices(codes, k=2)]
    ]
