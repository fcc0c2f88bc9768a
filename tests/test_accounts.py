import datetime as dt
import random
from decimal import Decimal

import pytest

from vitrine import schemas
from vitrine.operators.latest import with_last_value
from vitrine.operators.similar import similar_pairs
from vitrine.plans.accounts import duplicate_customer_accounts, returns_matched_to_sales
from vitrine.sources.tables import RetailTables


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rnd, text, edits):
    """``text`` with some random typing errors, made up for the test."""
    for _ in range(edits):
        at = rnd.randrange(len(text) + 1)
        text = rnd.choice([text[:at] + rnd.choice("ABC") + text[at:], text[:at] + text[at + 1:],
                           text[:at] + rnd.choice("ABC") + text[at + 1:]])
    return text


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_similar_pairs_equal_all_comparisons(spark, edits):
    rnd = random.Random(edits)
    texts = {"", "A", "B", "AB", "CABA", "ÉAÉ", "É" * 300, "É" * 299 + "A"}
    for _ in range(25):
        text = "".join(rnd.choice("ABC") for _ in range(rnd.choice([1, 3, 6, 9, 14, 30])))
        texts |= {text, *(edited(rnd, text, rnd.randint(1, 4)) for _ in range(6))}
    ordered = sorted(texts - {""})
    expected = {(a, b): d for i, a in enumerate(ordered) for b in ordered[i + 1:] if (d := distance(a, b)) <= edits}
    df = spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "name string")
    rows = similar_pairs(df, "name", edits).collect()
    assert {tuple(sorted((r.a, r.b))): r.distance for r in rows} == expected and len(rows) == len(expected)


def receipts(spark, rows) -> RetailTables:
    """Tables whose receipt lines are valid sales but for the given columns."""
    usual = {"doc_type": "FFO", "line_type": "ART", "party_kind": "CLI", "cancelled_flag": "-", "ticket_no": 1, "line_no": 1,
             "till_id": "1", "doc_date": dt.date(2019, 1, 3), "loaded_at": dt.datetime(2019, 1, 4)}
    names = schemas.TABLES["receipt_lines"].fieldNames()
    lines = spark.createDataFrame([tuple({**usual, **row}.get(n) for n in names) for row in rows], schemas.TABLES["receipt_lines"])
    return RetailTables(**{n: lines if n == "receipt_lines" else None for n in schemas.TABLES})


def test_duplicate_accounts(spark):
    accounts = [("1", "Éva Müller"), ("2", "EVA-MULLER"), ("3", "Ewa Mueller"), ("4", "Otto"), ("4", "eva muller"), ("5", "..."),
                ("6", None), (None, "Eva Muller"), ("7", "Eva Muller"), ("7", "Eva Muller")]
    t = receipts(spark, [{"party_id": p, "party_name": n} for p, n in accounts])
    got = {(r.party_a, r.party_b): r.distance for r in duplicate_customer_accounts(t).collect()}
    same = {("1", "2"): 0, ("1", "4"): 0, ("1", "7"): 0, ("2", "4"): 0, ("2", "7"): 0, ("4", "7"): 0}
    assert got == {**same, **{tuple(sorted((p, "3"))): 2 for p in "1247"}}


def test_returns_of_one_large_account(spark):
    rnd = random.Random(3)
    start = dt.datetime(2019, 1, 1)
    rows = [{"party_id": rnd.choice(["0", "0", "0", "9", None]), "article_id": rnd.choice(["a", "a", "a", "b", None]), "ticket_no": k // 3,
             "line_no": k % 3, "quantity": Decimal(rnd.choice([-1, 0, 1, 2])), "unit_net_price": rnd.choice([None, Decimal(k % 7)]),
             "created_at": rnd.choice([None, *[start + dt.timedelta(minutes=rnd.randrange(200))] * 9])} for k in range(600)]
    expected = []
    for r in (r for r in rows if r["quantity"] < 0):
        sales = [s for s in rows if s["quantity"] > 0 and None not in (r["party_id"], r["article_id"], r["created_at"], s["created_at"])
                 and (s["party_id"], s["article_id"]) == (r["party_id"], r["article_id"]) and s["created_at"] < r["created_at"]]
        price = lambda s: -1 if s["unit_net_price"] is None else s["unit_net_price"]
        best = max(sales, key=lambda s: (s["created_at"], s["ticket_no"], s["line_no"], price(s)), default={})
        prices = r["unit_net_price"], best.get("unit_net_price")
        expected.append((r["ticket_no"], r["line_no"], best.get("ticket_no"), best.get("created_at"), None if None in prices else prices[0] - prices[1]))
    got = returns_matched_to_sales(receipts(spark, [*rows, *rows[:50]])).select("ticket_no", "line_no", "sale_ticket_no", "sold_at", "excess").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(a, b, c, d, None if e is None else e.quantize(Decimal("0.0001"))) for a, b, c, d, e in expected], key=str)


def test_last_value_goes_on_from_task_to_task(spark):
    from pyspark.sql import functions as F

    df = spark.range(2000).select("id", F.when(F.col("id") % 700 == 3, F.col("id")).alias("v"), F.lit(None).cast("string").alias("g"))
    rows = with_last_value(df, ["g"], [F.col("id").asc()], "v", "seen", partitions=16).collect()
    assert all(r.seen == (None if r.id < 3 else (r.id - 3) // 700 * 700 + 3) for r in rows) and len(rows) == 2000
