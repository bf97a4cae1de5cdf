"""JSON codec for pin records: message bytes to typed rows and rows back to JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schema as S

# Writer options for the wire format: every non-ASCII character escaped, NULL fields written.
ASCII_JSON_OPTIONS = {"writeNonAsciiCharacterAsCodePoint": "true", "ignoreNullFields": "false"}

# Reader options that reject what the JSON standard does.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

RECORDS_SCHEMA = T.ArrayType(S.PIN_SCHEMA)


def value_text(c: Column | str = "value") -> Column:
    """Message value bytes read as UTF-8 text."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def parse_records(text: Column, record_schema: T.StructType = S.PIN_SCHEMA) -> Column:
    """JSON text to an array of records.

    A JSON object gives one record, an array one record per element (a null element an
    all-NULL record). Invalid JSON, a scalar, an empty array and NULL give NULL or an
    empty array. Fields are matched by exact name; a value that does not fit its field
    type is NULL, and a non-string value in a text field keeps its JSON text.
    """
    valid = F.when(is_one_json_value(text), text)
    records = F.from_json(valid, T.ArrayType(record_schema), STRICT_JSON)
    # An array with an element that is no object fails as a whole; then each element is read by itself.
    elements = F.from_json(F.when(valid.rlike(r"\A\s*\["), valid), T.ArrayType(T.VariantType()), STRICT_JSON)
    return F.coalesce(records, F.transform(elements, lambda e: F.from_json(F.to_json(e), record_schema)))


def explode_records(df: DataFrame, records: Column, keep: list[str | Column]) -> DataFrame:
    """One row per record: ``keep`` columns, ``element`` (0-based position) and the record fields."""
    exploded = df.select(*keep, F.posexplode(records).alias("element", "_record"))
    return exploded.select(*[c for c in exploded.columns if c not in ("_record",)], "_record.*")


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Topic messages to typed pin records, one row per record: ``keep``, element and the 11 fields."""
    return explode_records(messages, parse_records(value_text("value")), list(keep))


def record_struct(fields: tuple[str, ...] = S.PIN_FIELDS) -> Column:
    return F.struct(*[F.col(f) for f in fields])


def ascii_json(record: Column | None = None) -> Column:
    """A record as one line of ASCII-only JSON text with NULL fields written as null."""
    return F.to_json(record_struct() if record is None else record, ASCII_JSON_OPTIONS)


def indented_json(record: Column | None = None) -> Column:
    """A flat record as JSON indented by four spaces, one field per line, ASCII-only."""
    pretty = F.to_json(record_struct() if record is None else record, {**ASCII_JSON_OPTIONS, "pretty": "true"})
    # The pretty printer indents fields by two spaces and writes ' : '; string values never
    # hold a raw line break, so every field line starts with the indent and the quoted name.
    return F.regexp_replace(pretty, r'(?m)^  ("(?:[^"\\]|\\.)*") : ', '    $1: ')


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (an empty body, an array or a scalar is not)."""
    strict = F.from_json(text, "_bad string", {**STRICT_JSON, "columnNameOfCorruptRecord": "_bad"})
    return F.coalesce(F.json_object_keys(text).isNotNull() & is_one_json_value(text) & strict["_bad"].isNull(), F.lit(False))


def is_one_json_value(text: Column) -> Column:
    """False when anything but white space follows the first JSON value. Spark's readers stop after that
    value, so the text is read once more inside an array and inside an object, where a rest shows."""
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))) == F.array(F.lit("x"))
    return F.coalesce(in_array & in_object, F.lit(False))
