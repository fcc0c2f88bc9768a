"""Amount formulas of the sales report.

All arithmetic is exact decimal arithmetic: literals are ``Decimal`` so no
value passes through a double. Integer report amounts truncate toward zero;
the net amount rounds half away from zero to a multiple of ten.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,4)"
NET_FACTOR = Decimal("1.20")   # net amount = unit cost x 1.20, to the nearest ten
PRICE_OFFSET = Decimal("700")  # fixed amount taken once from each reported line total


def quantity_sold() -> Column:
    return F.col("quantity").cast("int")


def net_amount_exact(factor: Decimal = NET_FACTOR) -> Column:
    return F.round(F.col("unit_cost") * F.lit(factor), -1)


def net_amount(factor: Decimal = NET_FACTOR) -> Column:
    return net_amount_exact(factor).cast("int")


def amount_incl_tax(offset: Decimal = PRICE_OFFSET) -> Column:
    return (F.col("line_total") - F.lit(offset)).cast("int")


def sale_value() -> Column:
    """Unit price times quantity."""
    return F.col("unit_price") * F.col("quantity")


def normal_sales_price(offset: Decimal = PRICE_OFFSET) -> Column:
    return (sale_value() - F.lit(offset)).cast("int")


def extended_prices(df: DataFrame) -> DataFrame:
    """Add ``theoretical_price`` (net unit price x quantity) and ``sale_price``
    (unit price x quantity), exact to four decimals."""
    return df.withColumns({
        "theoretical_price": as_amount(F.col("unit_net_price") * F.col("quantity")),
        "sale_price": as_amount(sale_value()),
    })


def as_amount(col: Column) -> Column:
    return col.cast(AMOUNT_TYPE)


def month_start(column: str = "doc_date") -> Column:
    return F.trunc(F.col(column), "month")
