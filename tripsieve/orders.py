"""Sales orders dataset. It uses the same jobs as trips and differs only in configuration."""

from __future__ import annotations

from tripsieve.operators.rules import at_least, not_null, within_period
from tripsieve.plans.dataset import Dataset, MonthlyGold
from tripsieve.spec import Contract, Field, Period

ORDER_PERIOD = Period.of("1996-01-01", "2001-01-01")

ORDERS = Dataset(
    contract=Contract(
        (
            Field("o_orderkey", "bigint"),
            Field("o_custkey", "bigint"),
            Field("o_orderstatus", "string"),
            Field("o_totalprice", "double"),
            Field("o_orderdate", "timestamp_ntz"),
            Field("o_orderpriority", "string"),
        )
    ),
    event_time="o_orderdate",
    partition_prefix="order",
    rules=(
        not_null("customer_null", "o_custkey"),
        not_null("order_date_null", "o_orderdate"),
        not_null("total_price_null", "o_totalprice"),
        at_least("total_price_negative", "o_totalprice", 0),
        within_period("order_date_outside_period", "o_orderdate", ORDER_PERIOD),
    ),
    monthly=MonthlyGold(
        table="gold_monthly_price",
        measure="o_totalprice",
        count_as="total_orders",
        mean_as="avg_total_price",
    ),
)
