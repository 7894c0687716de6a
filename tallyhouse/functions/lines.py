"""Shared business rules for invoice lines."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.dates import local_time

GUEST_ID = -1
RETURN_PREFIX = "C"


def signed_amount() -> Column:
    """Multiply quantity by unit price. Returns have negative quantities, so no sign is flipped."""
    return expr("quantity * unit_price")


def is_cancelled_invoice() -> Column:
    return expr(f"startswith(invoice_id, '{RETURN_PREFIX}')")


def has_account() -> Column:
    """Exclude guests, whose customer ID is null in the raw table and `GUEST_ID` in fact tables."""
    return expr(f"customer_id != {GUEST_ID}")


def is_return() -> Column:
    return expr("transaction_type = 'return'")


def is_sale() -> Column:
    return expr("transaction_type = 'sale'")


def is_adjustment() -> Column:
    return expr("transaction_type = 'adjustment'")


def is_purchase() -> Column:
    """Match sales with a positive quantity and unit price."""
    return expr("transaction_type = 'sale' and quantity > 0 and unit_price > 0")


def is_account_purchase() -> Column:
    return is_purchase() & has_account()


def is_goods_return() -> Column:
    """Match merchandise returns with a negative quantity."""
    return expr("transaction_type = 'return' and is_merchandise and quantity < 0")


def loaded_before(cutoff: datetime | None) -> Column:
    """Match lines loaded before `cutoff`, or all lines if it is None."""
    return lit(True) if cutoff is None else col("_loaded_at") < local_time(cutoff)


def loaded_after(watermark: datetime) -> Column:
    return col("_loaded_at") > local_time(watermark)
