"""SQL fragments shared by the plain-SQL statements of the reports.

Beside each report's plan sits a plain SQL statement of the same result over
the raw tables (registered as views under their table names), so tests can
check the Spark plans against an independent engine. The fragments below
are the cleaning rules, written once.
"""

# Numeric user key of a text user code: trimmed of spaces, 1 to 18 digits.
USER_KEY = (
    "CASE WHEN regexp_full_match(trim({col}), '[0-9]{{1,18}}') "
    "THEN CAST(trim({col}) AS BIGINT) END"
)

# Exact price from text with a decimal comma or dot.
PRICE = (
    "CASE WHEN regexp_full_match({col}, '[0-9]+([.,][0-9]+)?') "
    "THEN CAST(replace({col}, ',', '.') AS DECIMAL(12,2)) END"
)

# One row per (product_id, step) with an exact price.
LADDER = (
    "(SELECT product_id, step, any_value(" + PRICE.format(col="price") + ") AS price, "
    "any_value(access_days) AS access_days FROM tariffs GROUP BY product_id, step)"
)

CHARGES = "(SELECT DISTINCT * FROM billing_transactions)"
USERS = "(SELECT DISTINCT * FROM user_accounts)"
UPDATES = "(SELECT DISTINCT * FROM subscription_updates)"

PRICED = (
    "(SELECT c.*, l.price FROM " + CHARGES + " c JOIN " + LADDER + " l "
    "ON c.product_id = l.product_id AND c.step = l.step)"
)


def user_key(col: str) -> str:
    return USER_KEY.format(col=col)
