"""The seven cleaners on edge cases, and the shape of the cleaning plan."""

import pytest

from feedlake.functions import cleaners
from feedlake.schema import SOURCE_SCHEMA

FOLLOWERS = [
    ("0", 0), ("007", 7), ("25", 25), ("12k", 12000), ("3M", 3000000), ("3000M", 3000000000),
    ("5K", None), ("5m", None), ("1,200", None), ("-5", None), ("5k ", None), ("5\n", None), (" 5k", None),
    ("unknown", None), ("1.5k", None), ("k", None), ("", None), (None, None), ("99999999999999999M", None),
    ("١٢", None), ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
]


def test_follower_count(spark):
    df = spark.createDataFrame(FOLLOWERS, "raw string, expected bigint")
    got = df.select("expected", cleaners.follower_count("raw").alias("got")).collect()
    assert [(r.expected, r.got) for r in got] == [(e, e) for _, e in FOLLOWERS]


def test_flag_to_boolean(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (-1,), (None,)], "d bigint")
    assert [r[0] for r in df.select(cleaners.flag_to_boolean("d")).collect()] == [True, False, None, None, None]


@pytest.mark.parametrize(
    "column,text,expected",
    [
        ("title", "No Title Data Available", None),
        ("title", " No Title Data Available ", " No Title Data Available "),
        ("title", "no title data available", "no title data available"),
        ("title", "", ""),
        ("tag_list", "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e", None),
        ("tag_list", "No Tags Available", "No Tags Available"),
        ("image_src", "Image src error.", None),
        ("image_src", "Image src error", "Image src error"),
        ("description", "No description available Story format", None),
        ("description", "No description available", "No description available"),
        ("title", None, None),
    ],
)
def test_placeholders(spark, column, text, expected):
    df = spark.createDataFrame([(text,)], f"{column} string")
    assert df.select(cleaners.cleaned_columns()[column]).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Local save in /data/art", "/data/art"),
        ("/data/art", "/data/art"),
        ("Local save in /a/Local save in b", "/a/b"),
        ("local save in /x", "local save in /x"),
        (None, None),
    ],
)
def test_strip_save_location(spark, text, expected):
    df = spark.createDataFrame([(text,)], "save_location string")
    assert df.select(cleaners.strip_prefix_everywhere("save_location")).first()[0] == expected


def test_cleaning_keeps_rows_and_duplicates(spark, odd):
    rows = spark.read.schema(SOURCE_SCHEMA).parquet(f"{odd}/pin_rows.parquet")
    doubled = rows.unionByName(rows)
    assert cleaners.clean_pins(doubled).count() == 2 * rows.count()


def test_cleaning_plan_is_native_and_narrow(spark, sf001):
    rows = spark.read.schema(SOURCE_SCHEMA).parquet(f"{sf001}/pin_rows.parquet")
    plan = cleaners.clean_pins(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_follower_projection_prunes_scan(spark, sf001):
    rows = spark.read.schema(SOURCE_SCHEMA).parquet(f"{sf001}/pin_rows.parquet")
    plan = rows.select(cleaners.follower_count("follower_count").alias("f"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<follower_count:string>" in plan
