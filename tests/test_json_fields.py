"""The JSON access agrees with Python's parser. All texts, broken ones too, are made up for the test."""

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from scanlane.functions.json_fields import (
    as_json,
    as_string,
    parse_fields,
    parse_members,
    token_column,
)
from tests import awkward_data, brute_force

KEYS = ["a", "end", "modality"]

EDGE_CASE_JSON = [
    *(
        "{}",
        " { } \r\n",
        "",
        " ",
        "}",
        "{",
        "null",
        "[]",
        '"{}"',
        "{}{}",
        "{},",
        "﻿{}",
        "{}\x0c",
    ),
    *(
        '{"a":1} x}',
        '{"a":1}}',
        '{"a":1},"end":true}',
        '{"end":true} {}',
        '{"a":{"b":1}',
        '{"a":1,}',
    ),
    *(
        '{"a":1,"a":null}',
        '{"a":null,"a":1}',
        '{"\\u0061" : null}',
        "{null:1}",
        '{"a":nullnull}',
    ),
    *(
        '{"a":":null"}',
        '{"a":"\\":null"}',
        '{"a":"\\\\","end":null}',
        '{"a":[null,{"b":null,"c":" "}]}',
    ),
    *(
        '{"a":"\\\\u0022"}',
        '{"a":"\\u0022 "}',
        '{"a":"\\x"}',
        '{"b":"\\x","a":1}',
        '{"a":"\t"}',
        "{'a':1}",
    ),
    *(
        '{"a":NaN}',
        '{"a":[-Infinity]}',
        '{"a":+INF}',
        '{"a":-INF}',
        '{"a":+Infinity}',
        '{"a":"+INF"}',
    ),
    *(
        '{"a":1e999}',
        '{"a":-0.0}',
        '{"a":7.0}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":"é𠀋"}',
        '{"a":1/**/}',
    ),
    '{"b":"' + "x" * 300_000 + '","c":[' + '{"d":"e"},' * 20_000 + '1],"a":null}',
]


def assert_parsed_like_python(spark, parse, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    value_columns = (as_json(token_column(key)).alias(key) for key in KEYS)
    for row in (
        parse(df, col("text"), KEYS)
        .select("text", "is_object", *value_columns)
        .collect()
    ):
        expected_object = brute_force.parse_json_object(row.text)
        assert row.is_object == (expected_object is not None), row.text
        expected_fields = {
            key: expected_object[key] for key in KEYS if key in (expected_object or {})
        }
        actual_fields = {
            key: json.loads(row[key]) for key in KEYS if row[key] is not None
        }
        assert json.dumps(actual_fields) == json.dumps(expected_fields), row.text


@pytest.mark.parametrize("parse", [parse_fields, parse_members])
def test_edge_cases_match_python_parser(spark, parse):
    assert_parsed_like_python(spark, parse, [None, *EDGE_CASE_JSON])


@pytest.mark.parametrize("parse", [parse_fields, parse_members])
def test_randomly_mutated_json_matches_python_parser(spark, parse):
    rng = random.Random(1)
    texts = []
    for _ in range(20_000):
        text = awkward_data.generate_json_record(rng)
        position = rng.randrange(len(text) + 1)
        fragment = rng.choice([*'"\\{}[],: \n', "", "null", '\\"', '"end":true'])
        texts.append(text[:position] + fragment + text[position + rng.randrange(2) :])
    assert_parsed_like_python(spark, parse, texts)


JSON_VALUE_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text()
    | st.text('"\\ :nul}'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=5,
)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.dictionaries(st.sampled_from(KEYS), JSON_VALUE_STRATEGY), min_size=20),
    st.booleans(),
)
def test_arbitrary_objects_round_trip(spark, objects, ascii_only):
    texts = [json.dumps(value, ensure_ascii=ascii_only) for value in objects]
    assert_parsed_like_python(spark, parse_fields, texts)


def test_members_are_returned_in_reverse_order_with_duplicate_keys(spark):
    df = spark.createDataFrame([('{"a":1,"":null,"a":"x"}',)], "text string")
    members_df = parse_members(df, col("text")).select(
        transform("key_tokens", as_string), transform("value_tokens", as_json)
    )
    assert tuple(members_df.first()) == (["a", "", "a"], ['"x"', "null", "1"])
