"""Row filters of the sales and stock reports as DataFrame operators.

Each takes and returns a DataFrame, so they chain with ``DataFrame.transform``;
Spark merges consecutive filters into one and pushes them into the scan.
Codes compare exactly and a NULL never passes (see
:mod:`vitrine.functions.predicates`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import predicates as P


def filter_business_day(df: DataFrame, day: dt.date, column: str = "doc_date") -> DataFrame:
    """Keep one business day."""
    return df.where(F.col(column) == F.lit(day))


def filter_after_date(df: DataFrame, day: dt.date, column: str = "doc_date") -> DataFrame:
    """Keep days strictly after ``day``."""
    return df.where(F.col(column) > F.lit(day))


def filter_doc_type(df: DataFrame, kind: str = P.TILL_RECEIPT) -> DataFrame:
    """Keep one document type, till receipts by default."""
    return df.where(P.is_doc_type(kind))


def filter_line_types(df: DataFrame, exclude: Sequence[str] = P.NON_SALE_LINES) -> DataFrame:
    """Drop comment and total lines (and lines without a type)."""
    return df.where(P.line_type_not_in(exclude))


def filter_location(df: DataFrame, column: str, ids: Sequence[str]) -> DataFrame:
    """Keep chosen stores or depots."""
    return df.where(F.col(column).isin(list(ids)))


def filter_party_kind(df: DataFrame, kind: str = P.CUSTOMER) -> DataFrame:
    """Keep lines whose party is a customer account."""
    return df.where(P.is_party_kind(kind))


def filter_not_cancelled(df: DataFrame) -> DataFrame:
    """Drop cancelled tickets (and tickets without a cancellation flag)."""
    return df.where(P.not_cancelled())


def filter_discounted(df: DataFrame) -> DataFrame:
    """Keep lines with a positive discount."""
    return df.where(P.discounted())


def filter_article_status(df: DataFrame, statuses: Sequence[str] = P.REPORTED_STATUSES) -> DataFrame:
    """Keep articles of the given statuses; stock without an article drops out."""
    return df.where(P.article_status_in(statuses))


def filter_positive_stock(df: DataFrame) -> DataFrame:
    """Keep positive stock records, before any summing."""
    return df.where(P.positive_stock())


def filter_open_stock(df: DataFrame) -> DataFrame:
    """Drop closed records and retired articles."""
    return df.where(P.not_closed_or_retired())


def filter_valid_sales_lines(df: DataFrame) -> DataFrame:
    """Customer sale lines of till receipts that were not cancelled."""
    return (df.transform(filter_doc_type).transform(filter_line_types)
            .transform(filter_party_kind).transform(filter_not_cancelled))


def filter_reportable_stock(df: DataFrame) -> DataFrame:
    """Stock records the stock report counts (after the article join)."""
    return df.transform(filter_article_status).transform(filter_positive_stock).transform(filter_open_stock)
