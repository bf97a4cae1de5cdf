"""Caller-supplied rules and vectorised cleaners agree with the native cleaners."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.functions import cleaners
from feedlake.functions.rules import apply_rule, flag_series, flag_vectorized, follower_count_series, follower_count_vectorized, parse_follower_text
from feedlake.plans import source_rows

texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[0-9]{0,20}[kMKm ]?\Z", fullmatch=True),
    st.text(alphabet="0123456789kM.,- \n١", max_size=8),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_python_and_pandas_parsers_agree(values):
    s = pd.Series(values, dtype="object")
    vec = follower_count_series(s.fillna("").where(s.notna(), None)).tolist()
    one = [parse_follower_text(v) for v in values]
    assert [None if pd.isna(x) else int(x) for x in vec] == one


def test_udfs_agree_with_native_cleaners(spark, odd):
    rows = spark.read.parquet(f"{odd}/pin_rows.parquet")
    out = rows.select(
        cleaners.follower_count("follower_count").alias("native"),
        follower_count_vectorized("follower_count").alias("pandas"),
        cleaners.flag_to_boolean("downloaded").alias("flag"),
        flag_vectorized("downloaded").alias("flag_pandas"),
    )
    out = apply_rule(rows, "follower_count", parse_follower_text, "bigint", output="python").select(
        cleaners.follower_count("follower_count").alias("native"),
        follower_count_vectorized("follower_count").alias("pandas"),
        "python",
        cleaners.flag_to_boolean("downloaded").alias("flag"),
        flag_vectorized("downloaded").alias("flag_pandas"),
    )
    for r in out.collect():
        assert r.native == r.pandas == r.python
        assert r.flag == r.flag_pandas


def test_flag_series():
    assert flag_series(pd.Series([1, 0, 2, None])).tolist() == [True, False, pd.NA, pd.NA]


def test_custom_rule_on_any_column(spark, odd):
    rows = spark.read.parquet(f"{odd}/pin_rows.parquet").select("index", "category")
    out = apply_rule(rows, "category", lambda c: None if c is None else c.upper(), "string", output="upper")
    for r in out.collect():
        assert r.upper == (None if r.category is None else r.category.upper())
    assert out.where(F.col("upper").isNull() != F.col("category").isNull()).count() == 0


def test_vectorised_cleaners_run_as_custom_rules(spark, sf001, odd):
    for data in (sf001, odd):
        cleaned = source_rows.clean_source_rows(spark, data)
        for column, rule, kind in (("follower_count", follower_count_series, "bigint"), ("downloaded", flag_series, "boolean")):
            found = source_rows.custom_rule_udf(spark, data, rule, column, kind, vectorized=True).select("index", "value")
            assert sorted(found.collect()) == sorted(cleaned.select("index", column).collect())
