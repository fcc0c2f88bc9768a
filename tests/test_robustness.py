"""Tables in other layouts, places and time zones, and tables that can't be read."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest

from tests.test_forecast import _line
from vitrine.plans import approx
from vitrine.plans.forecast import weekly_demand_forecast
from vitrine.schemas import RECEIPT_LINES
from vitrine.sources.tables import RetailTables


def test_audit_sample_does_not_depend_on_the_folder(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        shutil.copy(os.path.join(sf0001, name), tmp_path)
    a, b = (sorted(map(str, approx.audit_sample_per_store(RetailTables.load(spark, root), k=5).collect())) for root in (sf0001, str(tmp_path)))
    assert a == b


def test_half_finished_week_does_not_lower_the_level(spark, sf0001):
    # Made-up sales of one unit a day that end on a Thursday.
    last = dt.date(2019, 1, 31)
    lines = spark.createDataFrame([_line(last - dt.timedelta(days=k), Decimal(1)) for k in range(56)], RECEIPT_LINES)
    t = RetailTables.load(spark, sf0001).replace(receipt_lines=lines)
    assert {r.forecast_units for r in weekly_demand_forecast(t, dt.date(2019, 2, 4)).collect()} == {7.0}
