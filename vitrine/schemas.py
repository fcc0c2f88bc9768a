"""Explicit schemas of the input tables. Reading never infers types."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RECEIPT_LINES = _schema(
    ("ticket_no", T.LongType()),
    ("line_no", T.IntegerType()),
    ("doc_type", T.StringType()),
    ("doc_date", T.DateType()),
    ("store_id", T.StringType()),
    ("till_id", T.StringType()),
    ("line_type", T.StringType()),
    ("article_id", T.StringType()),
    ("article_code", T.StringType()),
    ("party_id", T.StringType()),
    ("party_name", T.StringType()),
    ("party_kind", T.StringType()),
    ("cancelled_flag", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("currency", T.StringType()),
    ("quantity", AMOUNT),
    ("unit_price", AMOUNT),
    ("unit_cost", AMOUNT),
    ("discount", AMOUNT),
    ("unit_net_price", AMOUNT),
    ("line_amount", AMOUNT),
    ("line_total", AMOUNT),
    ("loaded_at", T.TimestampNTZType()),
)

STOCK_RECORDS = _schema(
    ("article_id", T.StringType()),
    ("depot_id", T.StringType()),
    ("on_hand", AMOUNT),
    ("closed_flag", T.StringType()),
    ("updated_at", T.TimestampNTZType()),
)

ARTICLES = _schema(
    ("article_id", T.StringType()),
    ("barcode", T.StringType()),
    ("status", T.StringType()),
    ("retired_flag", T.StringType()),
    ("description", T.StringType()),
    ("list_price", AMOUNT),
)

ARTICLE_FAMILIES = _schema(
    ("article_id", T.StringType()),
    ("family_code", T.StringType()),
)

CODE_LABELS = _schema(
    ("code_type", T.StringType()),
    ("code", T.StringType()),
    ("label", T.StringType()),
)

STORES = _schema(
    ("store_id", T.StringType()),
    ("store_name", T.StringType()),
    ("gln", T.StringType()),
    ("city", T.StringType()),
)

REPORT_INBOX = _schema(
    ("file_name", T.StringType()),
    ("kind", T.StringType()),
    ("received_at", T.TimestampNTZType()),
    ("body", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "receipt_lines": RECEIPT_LINES,
    "stock_records": STOCK_RECORDS,
    "articles": ARTICLES,
    "article_families": ARTICLE_FAMILIES,
    "code_labels": CODE_LABELS,
    "stores": STORES,
    "report_inbox": REPORT_INBOX,
}

RECEIPT_COLUMNS = [f.name for f in RECEIPT_LINES.fields]
