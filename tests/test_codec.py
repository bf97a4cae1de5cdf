"""Decoding topic messages to records and encoding records as JSON."""

import json

import pytest
from pyspark.sql import functions as F

from feedlake.functions.codec import ascii_json, decode_messages, indented_json
from feedlake.schema import PIN_FIELDS

REC = {"category": "art", "index": 3, "unique_id": "u", "title": "Café 日本 \U0001F600", "description": "d",
       "follower_count": "1k", "tag_list": "a", "is_image_or_video": "image", "image_src": "s", "downloaded": 1,
       "save_location": "x"}


@pytest.mark.parametrize(
    "value,rows",
    [
        (json.dumps(REC), 1),
        (json.dumps([REC, REC]), 2),
        ("[]", 0),
        ("{oops", 0),
        ("7", 0),
        (None, 0),
        ("{}", 1),
        ("[null]", 1),
        ('{"category": "a", "index": "n/a"}', 1),
        ('{"category": "a", "index": 1, "unique_id": "ab', 0),
    ],
)
def test_decoder_cases(spark, value, rows):
    df = spark.createDataFrame([(0, 5, None if value is None else value.encode())], "partition int, offset bigint, value binary")
    assert decode_messages(df).count() == rows


def test_decoder_fields(spark):
    value = json.dumps({"category": "a", "index": "n/a", "title": 5, "is_img_or_video": "image", "Unique_id": "x"})
    df = spark.createDataFrame([(0, 5, value.encode())], "partition int, offset bigint, value binary")
    row = decode_messages(df).first()
    assert (row.element, row.category, row["index"], row.title, row.is_image_or_video, row.unique_id) == (0, "a", None, "5", None, None)


def test_array_elements_in_order(spark):
    value = json.dumps([{**REC, "index": 1}, None, {**REC, "index": 2}])
    df = spark.createDataFrame([(0, 5, value.encode())], "partition int, offset bigint, value binary")
    rows = decode_messages(df).orderBy("element").collect()
    assert [(r.element, r["index"]) for r in rows] == [(0, 1), (1, None), (2, 2)]


def test_ascii_json_round_trip(spark):
    df = spark.createDataFrame([tuple(REC[f] for f in PIN_FIELDS)], ", ".join(f"{f} {'bigint' if f in ('index', 'downloaded') else 'string'}" for f in PIN_FIELDS))
    text = df.select(ascii_json().alias("v")).first().v
    assert text.isascii()
    assert list(json.loads(text)) == list(PIN_FIELDS)
    assert json.loads(text) == REC


def test_indented_json_uses_four_spaces(spark):
    df = spark.createDataFrame([("a\nb", 1, None)], "title string, index bigint, save_location string")
    text = df.select(indented_json(F.struct("title", "index", "save_location")).alias("v")).first().v
    assert text.splitlines() == ["{", '    "title": "a\\nb",', '    "index": 1,', '    "save_location": null', "}"]
    assert json.loads(text) == {"title": "a\nb", "index": 1, "save_location": None}


@pytest.mark.parametrize(
    "text,indexes",
    [
        # Text deliberately broken for the test.
        ('{"index": 1} xyz', []),
        ('{"index": 1}{"index": 2}', []),
        ("{'index': 1}", []),
        ('{"index": NaN}', []),
        (' {"index": 1}\n', [1]),
        ('[{"index": 1}, {"index": 2}]', [1, 2]),
        ('[1, {"index": 2}]', [None, 2]),
        ('["{\\"index\\": 3}", null]', [None, None]),
        ("7", []),
        ("[]", []),
        (None, []),
    ],
)
def test_only_valid_json_gives_records(spark, text, indexes):
    from feedlake.functions.codec import decode_messages

    messages = spark.createDataFrame([(0, 0, text)], "partition int, offset bigint, value string")
    assert [r["index"] for r in decode_messages(messages).orderBy("element").collect()] == indexes


@pytest.mark.parametrize("text,expected", [('{"a": 1, "a": 2}', True), ('{"a": 1} x', False), ("{'a': 1}", False), ('{"a": "x\ny"}', False), ("[]", False), ("", False), (None, False)])
def test_is_json_object(spark, text, expected):
    from feedlake.functions.codec import is_json_object

    assert spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t"))).first()[0] is expected
