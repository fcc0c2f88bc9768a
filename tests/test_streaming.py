"""Streams over receipt-line files arriving in several files, with a restart in
the middle, must end in the same state as the batch jobs."""

import glob
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from vitrine.sources.tables import RetailTables
from vitrine.streaming import stockouts

PARTS = 4


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """The receipt lines of sf0.001 split into files in arrival (loaded_at) order,
    half of them present at first, the rest added before the restart."""
    root = tempfile.mkdtemp(prefix="landing-")
    lines = RetailTables.load(spark, sf0001).receipt_lines
    ordered = lines.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("loaded_at", "ticket_no", "line_no")))
    for i in range(1, PARTS + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{root}/part{i}")
    return root


def _feed(landing_root, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i in range(1, upto + 1):
        src = f"{landing_root}/part{i}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                target = f"{folder}/part{i}-{name}"
                if not os.path.exists(target):
                    os.link(f"{src}/{name}", target)


def _xml_files(out):
    found = []
    for dirpath, _, names in os.walk(f"{out}/sales"):
        found += [os.path.join(dirpath, n) for n in names if n.endswith(".txt")]
    return found


def _made_up_line(ticket, store, at, qty):
    import datetime as dt
    from decimal import Decimal

    from vitrine.schemas import RECEIPT_LINES

    row = {f.name: None for f in RECEIPT_LINES.fields}
    row.update(ticket_no=ticket, line_no=1, doc_type="FFO", doc_date=at.date(), store_id=store, till_id="1",
               line_type="ART", article_id="A", party_kind="CLI", cancelled_flag="-", created_at=at,
               quantity=Decimal(qty), line_total=Decimal(qty), loaded_at=at + dt.timedelta(minutes=1))
    return tuple(row[f.name] for f in RECEIPT_LINES.fields)


def test_alerts_of_any_split_into_batches():
    """Sales and returns of one made-up position, in every split into two or three batches."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    sales = [(1, 4), (2, 3), (2, 4), (2, -3), (3, 1), (3, 2), (4, -9), (5, 20)]
    for a in range(len(sales) + 1):
        for b in range(a, len(sales) + 1):
            state, alert = State(), None
            for part in (sales[:a], sales[a:b], sales[b:]):
                if part:
                    frame = pd.DataFrame({"stock": 9, "at": [x for x, _ in part], "units": [y for _, y in part]})
                    for out in stockouts._follow(("1", "a"), iter([frame]), state):
                        alert = out["at"][0], out["sold"][0]
            assert alert == (3, 11), (a, b)


def test_a_position_is_followed_without_a_table_operation_for_each_step(monkeypatch):
    class State:
        exists = False

        def update(self, value):
            self.get = value

    frame = pd.DataFrame({"stock": 50, "at": [1, 2, 2], "units": [4, 3, 4]})

    def refuse(*_, **__):
        raise AssertionError("a position has few lines, so grouping and joining tables costs more than the sums")

    for name in ("groupby", "add"):
        monkeypatch.setattr(pd.Series, name, refuse)
    state = State()
    assert list(stockouts._follow(("1", "a"), iter([frame]), state)) == []
    assert state.get == (4, 2, 7, False)
