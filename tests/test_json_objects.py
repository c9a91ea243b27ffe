import random

import pytest
from pyspark.sql import functions as F

from tests.json_model import json_type, parse, parse_object
from vecferry.functions import json_objects as js
from vecferry.runtime.frames import create_local_dataframe

# Synthetic JSON samples, including deliberately invalid ones.
VALID_OBJECTS = [
    "{}",
    ' \t{"a" : 1}\r\n',
    '{"a":1,"a":"2","b":{"c":1,"c":[2,{"d":null}]}}',
    '{"":"","a.b":"|","|":"1|","\\u0061":true,"größe":"\\ud83e\\udded"}',
    '{"a":-0.0,"b":1.50,"c":1E+999,"d":123456789012345678901234567890.123456789012345678901}',
    '{"a":["x\\"y","z\\\\",-1e-7,"|",false],"b":"line\\nbreak [1,2] {\\"k\\": 3}"}',
    '{"end":null,"items":[{"end":null}],"broken":"x"}',
    '{"a":"true","b":"null","c":"{}","d":"[]","e":null,"f":[],"g":{}}',
    '{"a":[ 1.50 ,-2e3 ],"b":[[1,2],[3]],"c":[1,\n2],"d":{"e":[0]},"f":[1,"[2]"]}',
]
INVALID_OBJECTS = [
    None,
    "",
    "null",
    "12",
    '"{}"',
    '[{"a":1}]',
    '{"a":1',
    '{"a":1} x',
    '{"a":1}{"b":2}',
    '{"a":1},{"end":null}',
    '{"a":1},{"end":null}]} ',
    '1,{"a":1}',
    '{"a":1}],"x":[2',
    '{"a":1,}',
    "{'a':1}",
    "{a:1}",
    "{1:2}",
    "{[1]:2}",
    '{"a":[1,]}',
    '{"a":[1 2]}',
    '{"a":[01]}',
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1.}',
    '{"a":"x\\1}',
    '{"a":"\\q"}',
    '{"a":"raw\nbreak"}',
    '{"a":{"b":[1,}}',
    '{"a":1} // note',
]


def generate_mutated_json(n):
    rng = random.Random(0)
    for _ in range(n):
        chars = list(rng.choice(VALID_OBJECTS).replace("\\ud83e\\udded", "x"))
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(chars) + 1)
            chars[start : start + rng.randint(0, 2)] = rng.choices(
                '"\\{}[],:|1-e. ', k=1
            )
        yield "".join(chars)


def parse_with_spark(spark, texts):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return df.repartition(2).withColumn("members", js.members("text"))


def test_members_match_python_json_parser(spark):
    parsed_df = parse_with_spark(
        spark, [*VALID_OBJECTS, *INVALID_OBJECTS, *generate_mutated_json(3000)]
    )
    serialized_col = js.format_object(js.format_pairs(F.col("members")))
    rows = parsed_df.select("*", js.is_object("text"), serialized_col).collect()
    assert 300 < sum(row.members is not None for row in rows) < 2700
    for text, members, is_object, serialized in rows:
        expected = parse_object(text)
        assert is_object == (members is not None) == (expected is not None), text
        if expected is not None:
            expected_types = sorted(
                (name, json_type(value)) for name, value in expected.items()
            )
            assert (
                sorted((m.name, m.json_type) for m in members) == expected_types
            ), text
            assert repr(sorted(parse(serialized).items())) == repr(
                sorted(expected.items())
            ), text


def test_parses_long_and_deeply_nested_values_without_truncation(spark):
    long_text = 'ab\\"' * 100_000
    nested_array = "[" * 300 + "1" + "]" * 300
    (row,) = parse_with_spark(
        spark, [f'{{"a":"{long_text}","b":{nested_array}}}']
    ).collect()
    assert [member.value for member in row.members] == ['ab"' * 100_000, nested_array]


def test_parses_long_vector_without_truncation(spark):
    vector = [i / 4 for i in range(40_000)]
    vector_col = js.typed_value(js.get_member("members", "v"), "array<float>")
    assert (
        parse_with_spark(spark, [f'{{"v":{vector}}}']).select(vector_col).first()[0]
        == vector
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("bigint", {"9223372036854775807": 2**63 - 1, "-0": 0}),
        (
            "double",
            {
                "9223372036854775807": 2.0**63,
                "9223372036854775808": 2.0**63,
                "1e1": 10.0,
            },
        ),
        ("string", {'"7"': "7"}),
        ("boolean", {"true": True}),
        (
            "array<float>",
            {"[]": [], "[1, -2.5e0]": [1.0, -2.5], "[ 1,\t2 ]": [1.0, 2.0]},
        ),
    ],
)
def test_typed_value_does_not_coerce_types(spark, data_type, expected):
    values = [
        "9223372036854775807",
        "9223372036854775808",
        "1e1",
        '"7"',
        "true",
        "null",
        "[]",
    ]
    values += ["[1, -2.5e0]", "[1,null]", '["1"]', "[[1]]", *expected]
    df = parse_with_spark(spark, [f'{{"v":{value}}}' for value in values])
    df = df.select("text", js.typed_value(js.get_member("members", "v"), data_type))
    assert {text[5:-1]: v for text, v in df.collect() if v is not None} == expected


def test_objects_exceeding_spark_parser_limits_are_invalid(spark):
    def build_nested_json(depth):
        return '{"a":' * depth + "1" + "}" * depth

    texts = [
        build_nested_json(900),
        f'{{"{"n" * 49_000}":1}}',
        build_nested_json(1100),
        f'{{"{"n" * 60_000}":1}}',
    ]
    df = create_local_dataframe(spark, enumerate(texts), "id int, text string").sort(
        "id"
    )
    assert [row[0] for row in df.select(js.is_object("text")).collect()] == [1, 1, 0, 0]
