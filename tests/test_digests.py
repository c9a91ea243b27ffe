import pytest

from vecferry.functions.digests import digest


def collect_digests(spark, rows):
    df = spark.sql(" UNION ALL ".join(f"SELECT {row}" for row in rows))
    df = df.toDF(*(f"c.{i}" for i in range(len(df.columns))))
    return [row[0] for row in df.select(digest(df, df.columns)).collect()]


@pytest.mark.parametrize(
    "rows",
    [
        ["'a', NULL", "NULL, 'a'", "'a', ''", "'', 'a'", "NULL, NULL"],
        [
            "array(1F, NULL)",
            "array(NULL, 1F)",
            "array(1F)",
            "array(1F, 0F)",
            "array()",
            "NULL",
        ],
        [
            "array('ab', 'c')",
            "array('a', 'bc')",
            "array('c', 'ab')",
            "array('ab', NULL, 'c')",
        ],
        ["array(1), array(2, 3)", "array(1, 2), array(3)"],
        [
            "array(array(1), array(2))",
            "array(array(1, 2), array())",
            "array(array(1, 2), NULL)",
        ],
        ["struct(1, NULL)", "struct(NULL, 1)", "struct(NULL, NULL)", "NULL"],
        [
            "map('a', 1, 'b', 2)",
            "map('a', 2, 'b', 1)",
            "map('a', NULL)",
            "map()",
            "NULL",
        ],
        ["parse_json('1')", "parse_json('\"1\"')", "parse_json('null')", "NULL"],
    ],
)
def test_different_values_have_different_digests(spark, rows):
    assert len(set(collect_digests(spark, rows))) == len(rows)


@pytest.mark.parametrize(
    "rows",
    [
        ["array(float('0.0')), double('0.0')", "array(float('-0.0')), double('-0.0')"],
        ["array(float('nan'), NULL)", "array(float('inf') - float('inf'), NULL)"],
        [
            "map(1, map('a', 1, 'b', 2), 2, NULL)",
            "map(2, NULL, 1, map('b', 2, 'a', 1))",
        ],
    ],
)
def test_equal_values_have_equal_digests(spark, rows):
    assert len(set(collect_digests(spark, rows))) == 1
