"""Column expressions, all built from Spark's own JVM functions."""

from tierline.functions.scalars import (
    batch_label,
    batch_number,
    decode_payload,
    encode_events,
    event_instant,
    first_element_field,
    iso_timestamp_utc,
    parse_json,
    parse_json_fields,
    simple_lower,
    trim_spaces,
    trim_strings,
    utc_wall_time,
)

__all__ = [
    "batch_label",
    "batch_number",
    "decode_payload",
    "encode_events",
    "event_instant",
    "first_element_field",
    "iso_timestamp_utc",
    "parse_json",
    "parse_json_fields",
    "simple_lower",
    "trim_spaces",
    "trim_strings",
    "utc_wall_time",
]
