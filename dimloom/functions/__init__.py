"""Column expressions used to cleanse, key and type raw HR values.

Every function here takes and returns a ``Column`` and compiles to a
built-in Spark expression, so it runs inside whole-stage code generation.
"""

from dimloom.functions.text import (
    clean_initcap,
    clean_lower,
    clean_trim,
    clean_trim_lower,
    clean_trim_upper,
    clean_upper,
    trim_spaces,
    trim_whitespace,
)
from dimloom.functions.dates import cast_date, date_key, month_start, parse_date_text, wall_clock
from dimloom.functions.keys import hash_key, hash_key_composite
from dimloom.functions.numbers import (
    cast_decimal,
    cast_numeric_safe,
    coalesce_zero,
    net_amount,
    parse_decimal_text,
)

__all__ = [
    "clean_initcap",
    "clean_lower",
    "clean_trim",
    "clean_trim_lower",
    "clean_trim_upper",
    "clean_upper",
    "trim_spaces",
    "trim_whitespace",
    "cast_date",
    "date_key",
    "month_start",
    "parse_date_text",
    "wall_clock",
    "hash_key",
    "hash_key_composite",
    "cast_decimal",
    "cast_numeric_safe",
    "coalesce_zero",
    "net_amount",
    "parse_decimal_text",
]
