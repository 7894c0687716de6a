"""Compare return allocation and matching with row-by-row reference implementations."""

from collections import Counter, defaultdict, deque

import pytest

from tallyhouse.analytics.returns import allocate_returns, match_returns
from tallyhouse.models.catalog import LINES, StarSchema
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import collect_rows


@pytest.fixture(scope="module")
def fact(spark_at_scale, odd_dir):
    return Warehouse(spark_at_scale).store(
        LINES, StarSchema.over(spark_at_scale, odd_dir)[LINES]
    )


def get_ordered_events(fact):
    """Yield (group key, line key, row) for account customers' merchandise purchases and returns."""
    is_purchase = "transaction_type = 'sale' and quantity > 0 and unit_price > 0"
    events_df = fact.filter(
        f"is_merchandise and ({is_purchase} or transaction_type = 'return')"
    )
    sort_keys = [
        "invoice_ts",
        fact.transaction_type.desc(),
        "invoice_id",
        "line_number",
    ]
    for row in events_df.filter("customer_id != -1").orderBy(sort_keys).collect():
        yield (row.customer_id, row.stock_code), (row.invoice_id, row.line_number), row


def test_returns_are_allocated_fifo_to_prior_purchases(fact):
    queues, expected = defaultdict(deque), Counter()
    for group_key, line_key, row in get_ordered_events(fact):
        queue = queues[group_key]
        unallocated = -row.quantity
        if row.transaction_type == "sale":
            queue.append((line_key, row.quantity, row.unit_price))
        while unallocated > 0 and queue:
            purchase_key, available, price = queue.popleft()
            allocated = min(available, unallocated)
            expected[
                *line_key, *purchase_key, *group_key, allocated, allocated * price
            ] += 1
            unallocated -= allocated
            if available > allocated:
                queue.appendleft((purchase_key, available - allocated, price))
        if unallocated > 0:
            expected[*line_key, None, None, *group_key, unallocated, None] += 1
    assert Counter(collect_rows(allocate_returns(fact))) == expected


def test_return_matches_latest_purchase_as_of_return_time(fact):
    latest_purchases, expected = {}, []
    for group_key, line_key, row in get_ordered_events(fact):
        if row.transaction_type == "sale":
            latest_purchases[group_key] = line_key
        elif group_key in latest_purchases:
            expected.append((*line_key, *latest_purchases[group_key]))
    key_columns = [
        "invoice_id",
        "line_number",
        "purchase_invoice_id",
        "purchase_line_number",
    ]
    assert collect_rows(match_returns(fact).dropna(), *key_columns) == sorted(expected)
