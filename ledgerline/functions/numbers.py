"""Numbers written as text in the source extracts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price is digits with at most one decimal separator, a comma or a dot, and
# no thousands separator: '7,49', '5,9', '9.90', '12'.
DECIMAL_COMMA_PATTERN = r"^[0-9]+([.,][0-9]+)?\z"
# Integer fields: an optional sign followed by digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_comma(text, precision: int = 12, scale: int = 2) -> Column:
    """Exact decimal from text with a decimal comma or dot.

    '7,49' is 7.49, '5,9' is 5.90 and '9.90' is 9.90. Text with both
    separators ('1.234,56'), letters or nothing gives NULL, so a comma is never
    silently read as a thousands separator.
    """
    text = as_column(text)
    return F.when(
        text.rlike(DECIMAL_COMMA_PATTERN),
        F.translate(text, ",", ".").try_cast(f"decimal({precision},{scale})"),
    )


def integer_text(text) -> Column:
    """32-bit integer from text; NULL unless it is an optional sign plus digits."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def long_text(text) -> Column:
    """64-bit integer from text; NULL unless it is an optional sign plus digits."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
