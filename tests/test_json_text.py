"""Fuzz tests comparing the JSON parser with Python's on randomly corrupted synthetic documents."""

import json
import random

from pyspark.sql.types import StringType, StructType

from chartstate.functions.json_text import STRING_ARRAY, split_json_array, parse_payload
from tests.support import evaluate

SCALARS = [
    "1.50",
    "-0",
    "-0.0",
    "1e3",
    "2E-400",
    "7",
    "-12",
    "9" * 1_200,
    "true",
    "null",
    '""',
]
SCALARS += [
    '"x"',
    '"[1.0]"',
    '"{"',
    '"\\u005b"',
    '"\\"["',
    '"\\\\"',
    '" \\u0022 "',
    '":1.5,"',
]
SCHEMA = StructType().add("text", StringType()).add("list", STRING_ARRAY)


class RawNumber(str):
    """A JSON number preserved as its original literal text."""


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text, parse_int=RawNumber, parse_float=RawNumber, parse_constant=reject_constant
    )


def compact(value):
    if isinstance(value, list):
        return f"[{','.join(map(compact, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(value[key])}" for key in value)
            + "}"
        )
    return value if isinstance(value, RawNumber) else json.dumps(value)


def random_json_value(rng, depth=0):
    kind = rng.randrange(4 if depth < 2 else 2)
    if kind == 2:
        return f"[{' ,'.join(random_json_value(rng, depth + 1) for _ in range(rng.randrange(4)))}]"
    return (
        f'{{"[k": {random_json_value(rng, depth + 1)}}}'
        if kind == 3
        else rng.choice(SCALARS)
    )


def reference_parse(text):
    try:
        document = parse_strict_json(text)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    value = document.get("text")
    items = document.get("list")
    return {
        "text": value if value is None or isinstance(value, str) else compact(value),
        "list": (
            [item for item in items if type(item) is str]
            if isinstance(items, list)
            else None
        ),
    }


def test_parse_payload_matches_python_on_valid_and_corrupted_json(spark):
    rng, payloads = random.Random(0), []
    for _ in range(1_500):
        first, second, third = (random_json_value(rng) for _ in range(3))
        text = f'{{"text":{first},\n"list" : {second}, "other":{third}}}'
        index = rng.randrange(len(text))
        payloads += [
            text,
            text[:index] + rng.choice(['"', "", *"[]{},:.-0e "]) + text[index + 1 :],
        ]
    actual = evaluate(spark, lambda text: parse_payload(text, SCHEMA), payloads)
    assert actual == {text: reference_parse(text) for text in payloads}


def test_split_json_array_preserves_element_values(spark):
    rng = random.Random(1)
    payloads = [
        f'{{"text": [{random_json_value(rng)}, {random_json_value(rng)}]}}'
        for _ in range(500)
    ]
    actual = evaluate(
        spark,
        lambda text: split_json_array(parse_payload(text, SCHEMA)["text"]),
        payloads,
    )
    assert actual == {
        text: list(map(compact, parse_strict_json(text)["text"])) for text in payloads
    }
