"""Sales line extracts: the daily sales report query, the sales history and
the discount audit.

All three start from the valid till-receipt lines (customer sales, not
cancelled, no comment or total lines) joined to the article dimension for
barcode, product family and family label. Missing master data leaves NULLs;
the sale itself is kept. Repeated input rows stay repeated.

The store master is not joined: its key is unique and none of its columns
are used, so the join could not change a result, only cost a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import measures as M
from vitrine.functions.text import date_text, time_text
from vitrine.operators.enrich import with_articles
from vitrine.operators.filters import (
    filter_after_date,
    filter_business_day,
    filter_discounted,
    filter_location,
    filter_valid_sales_lines,
)
from vitrine.operators.numbering import number_within_groups
from vitrine.session import new_run_dir
from vitrine.sources.tables import RetailTables

HISTORY_DISCOUNT_AFTER = dt.date(2018, 12, 1)
# Order of the original extract: store, till, line number; ties broken by ticket.
EXTRACT_ORDER = ("store_id", "till_id", "line_no", "ticket_no")


def valid_lines(t: RetailTables, day: dt.date | None = None,
                stores: Sequence[str] | None = None,
                after: dt.date | None = None) -> DataFrame:
    """Valid sales lines, optionally for one day, some stores, or after a day."""
    lines = filter_valid_sales_lines(t.receipt_lines)
    if day is not None:
        lines = filter_business_day(lines, day)
    if after is not None:
        lines = filter_after_date(lines, after)
    if stores is not None:
        lines = filter_location(lines, "store_id", stores)
    return lines


def enriched_lines(t: RetailTables, **filters) -> DataFrame:
    """Valid lines with barcode, family_code and family label attached."""
    return with_articles(valid_lines(t, **filters), t)


def sort_sales_lines(df: DataFrame) -> DataFrame:
    """Global sort of the original extract: store, till, line number, then ticket.

    A total sort is a range shuffle of the whole result; the report jobs do not
    need it (they order lines inside each document instead).
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in EXTRACT_ORDER])


def _sorted(df: DataFrame, ordered: bool) -> DataFrame:
    return sort_sales_lines(df) if ordered else df


def project_sales_columns(lines: DataFrame, factor: Decimal = M.NET_FACTOR,
                          offset: Decimal = M.PRICE_OFFSET, extra: Sequence[str] = ()) -> DataFrame:
    """The 15 columns of the daily sales extract (plus store_id and ``extra`` ones),
    with the integer report amounts."""
    return lines.select(
        "store_id", *extra,
        "doc_type",
        date_text("doc_date").alias("sales_date"),
        "ticket_no",
        "label",
        "article_code",
        "party_id",
        "party_name",
        "barcode",
        M.quantity_sold().alias("quantity_sold"),
        M.net_amount(factor).alias("net_amount"),
        M.amount_incl_tax(offset).alias("amount_incl_tax"),
        M.normal_sales_price(offset).alias("normal_sales_price"),
        "discount",
        "currency",
        time_text("created_at").alias("sales_time"),
    )


def daily_sales(t: RetailTables, day: dt.date | None = None,
                stores: Sequence[str] | None = None,
                factor: Decimal = M.NET_FACTOR, offset: Decimal = M.PRICE_OFFSET,
                ordered: bool = False) -> DataFrame:
    """Daily sales extract with the integer amounts of the sales report."""
    lines = _sorted(enriched_lines(t, day=day, stores=stores), ordered)
    return project_sales_columns(lines, factor, offset)


def sales_history(t: RetailTables, stores: Sequence[str] | None = None,
                  factor: Decimal = M.NET_FACTOR, ordered: bool = False) -> DataFrame:
    """All valid lines of the chosen stores with exact decimal amounts.

    As the history extract defines them, ``amount_incl_tax`` is unit price
    times quantity and ``normal_sales_price`` the line total (the reverse of
    the daily report).
    """
    lines = _sorted(enriched_lines(t, stores=stores), ordered)
    return lines.select(
        "store_id",
        "doc_type",
        date_text("doc_date").alias("sales_date"),
        "ticket_no",
        "label",
        "article_code",
        "party_id",
        "party_name",
        "barcode",
        "quantity",
        M.as_amount(M.net_amount_exact(factor)).alias("net_amount"),
        M.as_amount(M.sale_value()).alias("amount_incl_tax"),
        F.col("line_total").alias("normal_sales_price"),
        "discount",
        "currency",
        time_text("created_at").alias("sales_time"),
    )


def sorted_sales_extract(t: RetailTables, path: str | None = None, files: int | None = None) -> DataFrame:
    """Write the daily extract of all stores and days as text files in one total order, and
    return its rows with their position.

    Rows are in the order of the original extract, store, till, line number and ticket, and
    then of every other column, NULLs first. So the files only depend on the rows, not on how
    these are stored. Read in the order of their names, the files give positions 1, 2, 3 and
    so on. They are CSV without a header; NULL is an empty field and empty text is quoted.
    Without a ``path`` they go to a new folder below the work folder.
    """
    lines = enriched_lines(t)
    extract = project_sales_columns(lines, extra=("till_id", "line_no"))
    columns = [*EXTRACT_ORDER, *[c for c in extract.columns if c not in EXTRACT_ORDER]]
    numbered = number_within_groups(extract.select(*columns), [], columns, "position", kind="long").select("position", *columns)
    path = path or new_run_dir(numbered.sparkSession, "sales-extract")
    parts = files or int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (numbered.repartitionByRange(parts, "position").sortWithinPartitions("position")
     .write.option("escape", '"').option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return numbered


REPORT_SENT_AT = dt.time(6)


def sales_report_corrections(t: RetailTables, sent_at: dt.time = REPORT_SENT_AT, offset: Decimal = M.PRICE_OFFSET) -> DataFrame:
    """What the report of each store and day lacked when it was sent, per barcode.

    A report goes out on the following day at ``sent_at`` with the lines loaded before then.
    Both states of the sales table are summed in one pass, by article first, since several
    articles may share a barcode. Only barcodes with lines that came too late are returned.
    """
    cutoff = F.expr("CAST(date_add(doc_date, 1) AS TIMESTAMP_NTZ)") + F.lit(dt.timedelta(hours=sent_at.hour, minutes=sent_at.minute, seconds=sent_at.second))
    late = F.coalesce(F.col("loaded_at") >= cutoff, F.lit(True))
    values = {"lines": F.lit(1).cast("long"), "quantity": F.col("quantity").cast("long"), "amount": (F.col("line_total") - offset).cast("long")}
    sums = [F.sum(F.when(~late, value)).alias(f"sent_{name}") for name, value in values.items()]
    sums += [F.sum(value).alias(f"full_{name}") for name, value in values.items()]
    by_article = valid_lines(t).groupBy("store_id", "doc_date", "article_id").agg(*sums)
    columns = [f"{state}_{name}" for name in values for state in ("sent", "full")]
    return (by_article.join(t.articles.select("article_id", "barcode"), "article_id", "left").groupBy("store_id", "doc_date", "barcode")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns]).where("full_lines > sent_lines"))


AUDIT_COLUMNS = [
    "ticket_no", "line_no", "store_id", "till_id", "doc_date", "article_id", "barcode",
    "family_code", "label", "party_id", "party_name", "currency",
]


def project_audit_columns(lines: DataFrame) -> DataFrame:
    """Eight price and quantity columns side by side, then each joined column once."""
    return M.extended_prices(lines).select(
        "line_total", "unit_net_price", "theoretical_price", "unit_price", "sale_price",
        "line_amount", "discount", "quantity", *AUDIT_COLUMNS,
    )


def discount_audit(t: RetailTables, after: dt.date = HISTORY_DISCOUNT_AFTER,
                   stores: Sequence[str] | None = None, ordered: bool = False) -> DataFrame:
    """Discounted valid lines after a day: list, net and charged amounts side by side."""
    lines = filter_discounted(enriched_lines(t, after=after, stores=stores))
    return project_audit_columns(_sorted(lines, ordered))


def daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales(RetailTables.load(spark, root))


def sales_history_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_history(RetailTables.load(spark, root))


def sorted_sales_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return sorted_sales_extract(RetailTables.load(spark, root))


def sales_report_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_report_corrections(RetailTables.load(spark, root))


def discount_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return discount_audit(RetailTables.load(spark, root))


# Reference SQL (DuckDB) for the three extracts, used by the tests.
VALID_ENRICHED_LINES_SQL = """
SELECT r.*, a.barcode, f.family_code, l.label
FROM receipt_lines r
LEFT JOIN articles a ON r.article_id = a.article_id
LEFT JOIN article_families f ON r.article_id = f.article_id
LEFT JOIN code_labels l ON l.code_type = 'FN4' AND f.family_code = l.code
WHERE r.doc_type = 'FFO' AND r.line_type <> 'COM' AND r.line_type <> 'TOT'
  AND r.party_kind = 'CLI' AND r.cancelled_flag <> 'X'
"""

DAILY_SALES_SQL = f"""
SELECT store_id, doc_type, strftime(doc_date, '%Y-%m-%d') AS sales_date, ticket_no, label,
       article_code, party_id, party_name, barcode,
       CAST(trunc(quantity) AS INTEGER) AS quantity_sold,
       CAST(round(unit_cost * 1.20, -1) AS INTEGER) AS net_amount,
       CAST(trunc(line_total - 700) AS INTEGER) AS amount_incl_tax,
       CAST(trunc(unit_price * quantity - 700) AS INTEGER) AS normal_sales_price,
       discount, currency, strftime(created_at, '%Y-%m-%d-%H-%M-%S') AS sales_time
FROM ({VALID_ENRICHED_LINES_SQL}) v
"""

SALES_HISTORY_SQL = f"""
SELECT store_id, doc_type, strftime(doc_date, '%Y-%m-%d') AS sales_date, ticket_no, label,
       article_code, party_id, party_name, barcode, quantity,
       CAST(round(unit_cost * 1.20, -1) AS DECIMAL(18,4)) AS net_amount,
       CAST(unit_price * quantity AS DECIMAL(18,4)) AS amount_incl_tax,
       line_total AS normal_sales_price,
       discount, currency, strftime(created_at, '%Y-%m-%d-%H-%M-%S') AS sales_time
FROM ({VALID_ENRICHED_LINES_SQL}) v
"""

DISCOUNT_AUDIT_SQL = f"""
SELECT line_total, unit_net_price,
       CAST(unit_net_price * quantity AS DECIMAL(18,4)) AS theoretical_price,
       unit_price, CAST(unit_price * quantity AS DECIMAL(18,4)) AS sale_price,
       line_amount, discount, quantity,
       ticket_no, line_no, store_id, till_id, doc_date, article_id, barcode, family_code,
       label, party_id, party_name, currency
FROM ({VALID_ENRICHED_LINES_SQL}) v
WHERE doc_date > DATE '2018-12-01' AND discount > 0
"""

SORTED_SALES_EXTRACT_SQL = f"""
SELECT row_number() OVER (ORDER BY {", ".join(c + " NULLS FIRST" for c in (
    *EXTRACT_ORDER, "doc_type", "sales_date", "label", "article_code", "party_id", "party_name", "barcode", "quantity_sold",
    "net_amount", "amount_incl_tax", "normal_sales_price", "discount", "currency", "sales_time"))}) AS position,
       store_id, till_id, line_no, ticket_no, doc_type, sales_date, label, article_code, party_id, party_name, barcode,
       quantity_sold, net_amount, amount_incl_tax, normal_sales_price, discount, currency, sales_time
FROM ({DAILY_SALES_SQL.replace("SELECT store_id,", "SELECT store_id, till_id, line_no,", 1)}) e
"""

SALES_REPORT_CORRECTIONS_SQL = f"""
SELECT store_id, doc_date, barcode,
       count(*) FILTER (sent) AS sent_lines, count(*) AS full_lines,
       CAST(coalesce(sum(trunc(quantity)) FILTER (sent), 0) AS BIGINT) AS sent_quantity, CAST(coalesce(sum(trunc(quantity)), 0) AS BIGINT) AS full_quantity,
       CAST(coalesce(sum(trunc(line_total - 700)) FILTER (sent), 0) AS BIGINT) AS sent_amount,
       CAST(coalesce(sum(trunc(line_total - 700)), 0) AS BIGINT) AS full_amount
FROM (SELECT *, loaded_at < doc_date + INTERVAL 30 HOUR AS sent FROM ({VALID_ENRICHED_LINES_SQL}) e) v
GROUP BY store_id, doc_date, barcode HAVING count(*) > count(*) FILTER (sent)
"""
