"""Row predicates of the retail model.

Codes are compared exactly, as the source system stores them: ``'ffo '`` is
not a till receipt and ``'x '`` is not a cancellation. A NULL code never
passes a test: the predicates keep SQL semantics (NULL counts as false in
``where`` and ``when``), which lets Spark push them into the Parquet scan.
Use :func:`holds` to get a non-NULL boolean before negating one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TILL_RECEIPT = "FFO"          # document type of a till receipt
CUSTOMER = "CLI"              # party kind of a customer account
FLAG_SET = "X"                # value of a set flag (cancelled, closed, retired)
NON_SALE_LINES = ("COM", "TOT")  # comment and total lines carry no sale
REPORTED_STATUSES = ("UNI", "DIM")  # article statuses that appear in stock reports


def holds(cond: Column) -> Column:
    """The condition as a non-NULL boolean (NULL becomes false)."""
    return F.coalesce(cond, F.lit(False))


def flag_clear(column: str) -> Column:
    """Flag is given and not set."""
    return F.col(column) != FLAG_SET


def is_doc_type(kind: str = TILL_RECEIPT) -> Column:
    return F.col("doc_type") == kind


def line_type_not_in(exclude=NON_SALE_LINES) -> Column:
    """Line type given and none of ``exclude`` (each tested with ``<>``)."""
    cond = F.col("line_type").isNotNull()
    for code in exclude:
        cond = cond & (F.col("line_type") != code)
    return cond


def is_party_kind(kind: str = CUSTOMER) -> Column:
    return F.col("party_kind") == kind


def not_cancelled() -> Column:
    return flag_clear("cancelled_flag")


def discounted() -> Column:
    return F.col("discount") > 0


def article_status_in(statuses=REPORTED_STATUSES) -> Column:
    return F.col("status").isin(*statuses)


def positive_stock() -> Column:
    return F.col("on_hand") > 0


def not_closed_or_retired() -> Column:
    return flag_clear("closed_flag") & flag_clear("retired_flag")


def valid_sales_line() -> Column:
    """A till-receipt line of a customer sale that was not cancelled."""
    return is_doc_type() & line_type_not_in() & is_party_kind() & not_cancelled()


def open_stock() -> Column:
    """Stock record that is not closed and carries a quantity."""
    return flag_clear("closed_flag") & F.col("on_hand").isNotNull()


def reportable_stock() -> Column:
    """Stock record as the stock report counts it (after the article join)."""
    return article_status_in() & positive_stock() & not_closed_or_retired()


def normalized(column: str) -> Column:
    """Code with surrounding blanks removed and upper-cased."""
    return F.upper(F.trim(F.col(column)))
