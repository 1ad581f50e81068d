"""Scalar column functions.

Each function returns a ``Column`` (or a DataFrame for whole-row helpers) made
only of built-in Spark expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim every top-level string column, found from the schema, in one projection."""
    return df.select(
        *[
            trim_spaces(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def simple_lower(c: Column | str) -> Column:
    """Lower-case by Unicode simple case mapping, one code point at a time.

    Spark's ``lower`` follows the JVM's full mapping, which differs from the
    simple mapping in two places: a word-final capital sigma becomes a final
    sigma, and the dotted capital I becomes two code points. Mapping those two
    capitals first makes the result the simple mapping.
    """
    return F.lower(F.translate(_col(c), "Σİ", "σi"))


def first_element_field(array_col: Column | str, field: str) -> Column:
    """``field`` of the first array element; NULL for a NULL or empty array."""
    return F.get(_col(array_col), 0).getField(field)


def decode_payload(c: Column | str) -> Column:
    """Binary payload decoded as UTF-8 text."""
    return _col(c).cast("string")


# JSON types, as Spark names those of a VARIANT value, that a field of a column type may have.
_WHOLE, _NUMBER = r"BIGINT", r"BIGINT|DOUBLE|FLOAT|DECIMAL\(.*"
_JSON_TYPES = {
    T.StringType: "STRING",
    T.BooleanType: "BOOLEAN",
    **dict.fromkeys((T.ByteType, T.ShortType, T.IntegerType, T.LongType), _WHOLE),
    **dict.fromkeys((T.FloatType, T.DoubleType, T.DecimalType), _NUMBER),
}


def parse_json_fields(c: Column | str, schema: T.StructType | str) -> Column:
    """Parse JSON text against a struct; text that is not one JSON object gives a struct of NULLs.

    A missing field, an explicit null or a value of the wrong type gives NULL in
    that field only, and unknown fields are ignored. Text is never read from a
    number, nor a number from text. An object that names a field twice is not
    readable.

    Spark's JSON parser ignores what follows the first value. The text is
    therefore parsed as the first element of an array whose second one is a hash
    of the text: only if that is found behind it was the text read to its end.
    """
    fields = schema.fields if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema).fields
    text = _col(c)
    end = F.xxhash64(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")))
    complete = F.try_variant_get(parsed, "$[1]", "bigint") == end

    def value(field: T.StructField) -> Column:
        mark = '"' if "'" in field.name else "'"
        path = f"$[0][{mark}{field.name}{mark}]"
        found = F.try_variant_get(parsed, path, field.dataType.simpleString())
        allowed = _JSON_TYPES.get(type(field.dataType))
        if allowed:
            kind = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
            return F.when(complete & kind.rlike(f"^({allowed})$"), found).alias(field.name)
        return F.when(complete, found).alias(field.name)

    return F.struct(*[value(f) for f in fields])


def utc_wall_time(ts: Column | str) -> Column:
    """Date and time of an instant in UTC, whatever the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def event_instant(text: Column | str) -> Column:
    """Instant of an ISO-8601 date and time with seconds and an offset or ``Z``; NULL for any other text."""
    iso = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d([.]\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
    return F.when(_col(text).rlike(iso), _col(text)).try_cast("timestamp")


def iso_timestamp_utc(ts: Column | str) -> Column:
    """Instant as ISO-8601 text in UTC with six fractional digits and ``+00:00``.

    The text does not depend on the session time zone.
    """
    return F.concat(F.date_format(utc_wall_time(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def batch_label(n: Column | str) -> Column:
    """Batch folder name: ``batch_`` and the number padded to three digits."""
    return F.format_string("batch_%03d", _col(n))


def batch_number(folder: Column | str) -> Column:
    """Number of a ``batch_N`` folder name with N all digits; NULL otherwise."""
    digits = F.regexp_extract(_col(folder), r"^batch_([0-9]+)$", 1)
    return F.when(digits != "", digits).try_cast("bigint")


def parse_json(df: DataFrame, col: str, schema: T.StructType | str, keep: Sequence[str] = ()) -> DataFrame:
    """Parse a JSON text column against a struct and flatten its fields into columns."""
    parsed = df.select(*keep, parse_json_fields(F.col(col), schema).alias("_json"))
    return parsed.select(*keep, "_json.*")


def encode_events(
    df: DataFrame,
    fields: Sequence[str],
    optional: str | None = None,
    key_col: str | None = None,
    explicit_nulls: bool = False,
) -> DataFrame:
    """Event records as text: a JSON ``value`` object of ``fields`` in order, and a ``key``.

    With ``explicit_nulls`` a NULL field is written as ``null``, otherwise it
    is left out. The ``optional`` field follows the others and is left out
    whenever it is NULL. ``key`` is ``key_col`` as text, or NULL. Publishing
    sends both as UTF-8 bytes.
    """
    opts = {"ignoreNullFields": "false"} if explicit_nulls else {}
    body = F.to_json(F.struct(*[F.col(f) for f in fields]), opts)
    if optional is not None:
        with_optional = F.to_json(F.struct(*[F.col(f) for f in fields], F.col(optional)), opts)
        body = F.when(F.col(optional).isNull(), body).otherwise(with_optional)
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    return df.select(key.alias("key"), body.alias("value"))
