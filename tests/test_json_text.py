"""Test strict JSON parsing against Python's parser. The malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, isnotnull

from kerbside.functions.json_text import (
    is_valid_json,
    on_one_line,
    parse_shape_fields,
    with_json_struct,
    with_json_shape,
)
from kerbside.schema import STRING, layout
from tests.support import make_df, collect_dicts

INVALID = object()
TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
}
EDGE_CASES = [
    *(
        None,
        "",
        " ",
        "null",
        "true",
        "42",
        "-0.5",
        '"ping"',
        "[]",
        "{}",
        " {} \n",
        "[{}]",
        '[{"a": "x"}]',
    ),
    *(
        "{bad",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 007}',
        '{"a": 1,}',
        '{"a": "x\ty"}',
        '{"a": "\\q"}',
        "\ufeff{}",
    ),
    *(
        '{"a": "x"} junk',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"}]',
        "1 2",
        "1,",
        ",1",
        "[1",
    ),
    *(
        '{"a": "x"},{"_seal":"0"}] junk',
        '{"_seal": 1, "a": "x"}',
        '{"a": "x"} // note',
        "[{}",
        '"',
    ),
    *(
        '{"a": "x", "b": 1, "a": null}',
        '{"a": 1, "a": "y"}',
        '{"\\u0061": "x", "A": 1}',
        '{"": "", "q\\"": "\\\\"}',
    ),
    *(
        '{"a": "1.0\u2028\u0085",\r\n "b": 1.0}',
        '{"b": {"a": 1, "a": 2}, "c": "true", "d": "{"}',
    ),
    *(
        '{"a": "x\t, "b": 1}',
        '{"a": "\\q, "b": 1}',
        '{"a": {"c": "\t}, "b": 1}',
        '{}],"entries":[{"a": "x"}',
    ),
    *('{"a": "x"},{}],"other":[1', '{"flaw": 1, "entries": [], "a": "x"}'),
    *(
        '{"a": "x"} }',
        '{"a": "}"}',
        '{"a": "}',
        '{"a": "é"}\n',
        "null }",
        '{"_flaw": 1, "a": "x"}',
        "}",
        "{",
        "1]",
    ),
    '{"b": 1e999, "c": -1e999}',
    json.dumps({"a": 'long "\\\n' * 50_000}),
]


def reject(constant):
    raise ValueError(constant)


def parse_reference_json(text):
    try:
        return json.loads(text, parse_constant=reject)
    except (TypeError, ValueError):
        return INVALID


def generate_mutated_json(rng):
    chars = list(
        '{"a": "x\\"y", "b": [1, 2.5, {"c": null}], "d": true, "e": -3, "f": {"a": "z"}}'
    )
    for _ in range(rng.randint(1, 3)):
        position = rng.randrange(len(chars))
        chars[position : position + rng.randint(0, 2)] = rng.choice(
            ["", *'{}[]",:\\ \n\t1a-.']
        )
    return "".join(chars)


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(1)
    return make_df(
        spark,
        "text string",
        [
            (text,)
            for text in {
                *EDGE_CASES,
                *(generate_mutated_json(rng) for _ in range(20_000)),
            }
        ],
    )


def test_is_valid_json_accepts_exactly_one_value(texts):
    for row in collect_dicts(texts.withColumn("valid", is_valid_json(col("text")))):
        assert row["valid"] is (parse_reference_json(row["text"]) is not INVALID), row


def test_json_struct_is_parsed_only_from_valid_objects(texts):
    parsed_df = with_json_struct(texts, "found", col("text"), layout(a=STRING))
    for row in collect_dicts(
        parsed_df.select("text", "found.a", isnotnull("found").alias("is_object"))
    ):
        value = parse_reference_json(row["text"])
        assert row["is_object"] is isinstance(value, dict), row
        expected = value.get("a") if isinstance(value, dict) else None
        assert (
            row["a"] if isinstance(expected, str | None) else json.loads(row["a"])
        ) == expected, row


def test_json_shape_lists_each_top_level_field_once_with_its_type(texts):
    shapes_df = with_json_shape(texts, "shape", col("text"))
    for row in collect_dicts(
        shapes_df.withColumn("fields", parse_shape_fields(col("shape")))
    ):
        value = parse_reference_json(row["text"])
        if isinstance(value, dict):
            expected = sorted(
                (name, TYPE_NAMES.get(type(field_value), "object"))
                for name, field_value in value.items()
            )
            assert (
                sorted(tuple(field.values()) for field in row["fields"]) == expected
            ), row
        else:
            assert row["fields"] is None, row


def test_single_line_json_preserves_values_and_number_formatting(texts):
    valid_df = texts.filter(is_valid_json(col("text")))
    for row in collect_dicts(valid_df.withColumn("line", on_one_line(col("text")))):
        assert row["line"].splitlines() == [row["line"]]
        assert json.loads(row["line"], parse_float=str) == json.loads(
            row["text"], parse_float=str
        )
