"""Money and quantity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"


def line_revenue(subtotal: str = "subtotal", quantity: str = "quantity",
                 unit_price: str = "unit_price") -> Column:
    """Revenue of an order line: its subtotal, else quantity times price."""
    return F.coalesce(F.col(subtotal), F.col(quantity) * F.col(unit_price))


def sum_money(c: Column, precision: int = 20) -> Column:
    """Sum of a money column, typed as decimal(precision, 2)."""
    return F.sum(c).cast(f"decimal({precision},2)")


def zero_money(precision: int = 20) -> Column:
    return F.lit(0).cast(f"decimal({precision},2)")
