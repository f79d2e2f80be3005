"""Relational building blocks shared by the reports."""

from ledgerline.operators.pricing import clean_tariffs, price_charges, unpriced_charges
from ledgerline.operators.relational import (
    count_by,
    money,
    count_non_null,
    distinct_of,
    sum_by,
    window_share,
    sort_report,
    sort_lookup_sized,
    top_k,
)
from ledgerline.operators.spread import dealt, spread_join
from ledgerline.operators.subscribers import (
    with_user_key,
    join_subscribers,
    join_price_ladder,
    join_payment_methods,
    users_without_subscription,
)

# Names that tell a step's kind: aggregate or join.
agg_count_by = count_by
agg_count_non_null = count_non_null
agg_distinct = distinct_of
agg_sum_by = sum_by
join_transaction_prices = price_charges
anti_join_subscribers = users_without_subscription

__all__ = [
    "agg_count_by",
    "agg_count_non_null",
    "agg_distinct",
    "agg_sum_by",
    "join_transaction_prices",
    "anti_join_subscribers",
    "clean_tariffs",
    "price_charges",
    "unpriced_charges",
    "count_by",
    "money",
    "count_non_null",
    "distinct_of",
    "dealt",
    "spread_join",
    "sum_by",
    "window_share",
    "sort_report",
    "sort_lookup_sized",
    "top_k",
    "with_user_key",
    "join_subscribers",
    "join_price_ladder",
    "join_payment_methods",
    "users_without_subscription",
]
