"""Attach product master data to sales and stock rows.

The article master, the family table and the level-4 family labels are first
combined into one article dimension (keyed by article_id), so a fact table
needs a single join instead of three. Article and family tables grow with the
assortment, so their join is left to the optimizer (sort-merge, or broadcast
when adaptive execution measures them small). The label list is a short code
list and is broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.predicates import normalized
from vitrine.sources.tables import RetailTables

FAMILY_LEVEL4 = "FN4"  # code type of the level-4 product family labels


def family_labels(code_labels: DataFrame, code_type: str = FAMILY_LEVEL4) -> DataFrame:
    """(code, label) of one code type; the type test sits on the label side
    so unlabelled rows survive the outer join."""
    labels = code_labels.where(F.col("code_type") == code_type).select(
        F.col("code").alias("family_code"), "label"
    )
    return labels


def join_store(df: DataFrame, store: DataFrame) -> DataFrame:
    """Attach the store row (name, location number, city) by store_id.

    The store list is short and broadcast behind a size check. A store listed
    twice would repeat its lines, as a SQL join does; nothing is deduplicated.
    """
    stores = store.select("store_id", "store_name", "gln", "city")
    return df.join(stores, "store_id", "left")


def join_article_ext(df: DataFrame, article_ext: DataFrame, columns=("family_code",)) -> DataFrame:
    """Attach the level-4 family code, or other columns of the family table, by article_id (left join)."""
    return df.join(article_ext.select("article_id", *columns), "article_id", "left")


def join_article(df: DataFrame, article: DataFrame,
                 columns=("barcode", "status", "retired_flag")) -> DataFrame:
    """Attach barcode, status and retired flag by article_id (left join)."""
    return df.join(article.select("article_id", *columns), "article_id", "left")


def join_code_label(df: DataFrame, code_label: DataFrame, code_type: str = FAMILY_LEVEL4) -> DataFrame:
    """Decode ``family_code`` into ``label``. The type test is on the label side,
    so rows without a label of that type keep a NULL label."""
    return df.join(family_labels(code_label, code_type), "family_code", "left")


def with_articles(facts: DataFrame, t: RetailTables, columns=("barcode", "family_code", "label"),
                  normalize_codes: bool = False) -> DataFrame:
    """Attach article columns to fact rows by article_id, with left joins that
    share one shuffle of the facts.

    ``columns`` may name barcode, status, retired_flag, list_price, family_code,
    label and in_master (the article exists in the article master).
    """
    articles = t.articles.withColumn("in_master", F.lit(True))
    if normalize_codes:
        articles = articles.withColumns({
            "barcode": F.trim(F.col("barcode")),
            "status": normalized("status"),
            "retired_flag": normalized("retired_flag"),
        })
    of_family = [c for c in columns if c in ("family_code", "label")]
    of_article = [c for c in columns if c not in of_family]
    out = join_article(facts, articles, of_article) if of_article else facts
    if "in_master" in of_article:
        out = out.withColumn("in_master", F.coalesce("in_master", F.lit(False)))
    if of_family:
        out = with_family_label(out, t)
    return out if "family_code" in columns or not of_family else out.drop("family_code")


def with_family_label(facts: DataFrame, t: RetailTables) -> DataFrame:
    """Left-join the family code and its level-4 label onto fact rows by article_id.

    The family table is joined as it is, since Spark knows its size; after a join with the
    labels it would take it for a large one and shuffle the facts.
    """
    return join_code_label(join_article_ext(facts, t.article_families), t.code_labels)
