"""User keys.

Subscriptions carry the owner as text (``user_code``) while the user table
keys users by a number. Codes arrive padded with zeros, with stray spaces, or
not numeric at all, so every join between the two goes through ``user_key``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.numbers import as_column

# A code names a user when, without leading and trailing spaces, it is 1 to 18
# decimal digits (18 digits always fit a signed 64-bit integer).
USER_KEY_PATTERN = r"^[0-9]{1,18}\z"


def user_key(code) -> Column:
    """Numeric user key of a text code, or NULL when the code names no number.

    Leading zeros do not matter ('000010000002' and ' 10000002' give
    10000002); signs, decimal points, letters and empty text give NULL. The
    code is never compared as text.
    """
    trimmed = F.trim(as_column(code))
    return F.when(trimmed.rlike(USER_KEY_PATTERN), trimmed.cast("bigint")).cast("bigint")


def digits_only(text) -> Column:
    """The decimal digits of a text, in order; NULL when there are none."""
    digits = F.regexp_replace(as_column(text), r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits)
