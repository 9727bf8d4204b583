"""Column expressions built only from Spark's JVM-side functions (no Python per row)."""

from itemflow.functions.numbers import decimal_text_to_double, integer_text_to_long, is_decimal_text
from itemflow.functions.times import parse_datetime_utc
from itemflow.functions.variants import (
    family_of,
    json_value_text,
    members_of,
    parse_object,
    variant_to_double,
    variant_to_long,
    variant_to_string,
)

__all__ = [
    "decimal_text_to_double",
    "family_of",
    "integer_text_to_long",
    "is_decimal_text",
    "json_value_text",
    "members_of",
    "parse_datetime_utc",
    "parse_object",
    "variant_to_double",
    "variant_to_long",
    "variant_to_string",
]
