"""Column expressions used across the library.

Every function takes and returns ``pyspark.sql.Column`` objects built from
Spark's built-in functions, so they run inside whole-stage code generation.
"""

from ledgerline.functions.dates import date_text, month_start, stamp_date, wall_clock
from ledgerline.functions.keys import user_key, digits_only
from ledgerline.functions.numbers import decimal_comma, integer_text, long_text
from ledgerline.functions.text import (
    fold_accents,
    place_key,
    state_key,
    status_key,
    gender_code,
    strip_whitespace,
)

__all__ = [
    "date_text",
    "month_start",
    "stamp_date",
    "wall_clock",
    "user_key",
    "digits_only",
    "decimal_comma",
    "integer_text",
    "long_text",
    "fold_accents",
    "place_key",
    "state_key",
    "status_key",
    "gender_code",
    "strip_whitespace",
]
