"""Fuzz the JSON array parser against Python's `json` module using randomly corrupted bodies."""

import json
import random

from pyspark.sql.functions import col

from ratemill.functions.json_array import array_length, parse_string_records
from ratemill.schemas import build_schema
from tests.builders import make_df

KEYS = ["a", "b"]
VALID_BODIES = [
    '[{"a":"x","b":"y"},{"a":"1"}]',
    '[{"a": 1.50, "b": -2e3, "c": [1, {"a": 2}]}, {"b": 7}]',
    '[{"a":true,"b":{"a":"1"}},3,"{\\"a\\":1}",null,[{"a":"1"}]]',
    '[{"a":"1","a":"2","b":null},false,{"\\u0061":[],"b":"x\\":true"}]',
    '[ {\n "a" : "\\u0416\\n\\\\" ,\t"b" : 12345678901234567890.123 } ]',
    "[[],{},[[]]]",
]
JSON_FRAGMENTS = [*"[]{}\",:\\ \t\n01.-eE+tfnax'/", "null", '""', "],[", '"a":', "\x00"]


def corrupt_body(body: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 3)):
        position = rng.randint(0, len(body))
        fragment = rng.choice(["", rng.choice(JSON_FRAGMENTS)])
        body = body[:position] + fragment + body[position + rng.randint(0, 1) :]
    return body


def reference_parse(body: str) -> list | None:
    def extract_string_fields(element: dict) -> tuple:
        return tuple(
            value if isinstance(value := element.get(key), str) else None
            for key in KEYS
        )

    try:
        elements = json.loads(
            body, parse_int=lambda digits: str(int(digits)), parse_float=str
        )
    except ValueError:
        return None
    if not isinstance(elements, list):
        return None
    return [
        extract_string_fields(element) if isinstance(element, dict) else None
        for element in elements
    ]


def test_parser_matches_python_json(spark):
    rng = random.Random(6)
    bodies = {corrupt_body(body, rng) for body in VALID_BODIES for _ in range(3000)}
    bodies_df = make_df(
        spark, build_schema("body"), [{"body": body} for body in bodies]
    ).repartition(8)
    parsed_df = bodies_df.select(
        "body", parse_string_records(col("body"), KEYS), array_length(col("body"))
    )
    for text, records, length in parsed_df.collect():
        expected = reference_parse(text)
        assert records == expected, text
        assert length == (None if expected is None else len(expected)), text
