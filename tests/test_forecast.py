"""The demand forecast against a hand computation on a few made-up lines, and its
accuracy on held-out weeks of the sales history."""

import datetime as dt

from vitrine.plans.forecast import weekly_demand_forecast
from vitrine.schemas import RECEIPT_LINES, STOCK_RECORDS
from vitrine.sources.tables import RetailTables


def _line(day, qty):
    row = {f.name: None for f in RECEIPT_LINES.fields}
    row.update(ticket_no=1, line_no=1, doc_type="FFO", doc_date=day, store_id="001", till_id="1",
               line_type="ART", article_id="A", party_kind="CLI", cancelled_flag="-", quantity=qty,
               loaded_at=dt.datetime(2019, 2, 1))
    return tuple(row[f.name] for f in RECEIPT_LINES.fields)


def _made_up_history(spark, sf0001, start):
    from decimal import Decimal
    # Made-up history: 8 units in the 4 weeks before the start, 4 in the 4 weeks before those.
    rows = [_line(start - dt.timedelta(days=3), Decimal(8)), _line(start - dt.timedelta(days=40), Decimal(4)),
            _line(start - dt.timedelta(days=80), Decimal(100))]
    lines = spark.createDataFrame(rows, RECEIPT_LINES)
    stock = spark.createDataFrame([("A", "001", Decimal(6), "-", dt.datetime(2019, 2, 1))], STOCK_RECORDS)
    return RetailTables.load(spark, sf0001).replace(receipt_lines=lines, stock_records=stock)


def test_level_and_damped_trend(spark, sf0001):
    start = dt.date(2019, 2, 4)
    t = _made_up_history(spark, sf0001, start)
    level, trend = 8 / 4, (8 - 4) / 16
    for damping in (0.5, 1.0):
        got = sorted((r.horizon, r.forecast_units, r.weeks_of_cover)
                     for r in weekly_demand_forecast(t, start, damping=damping).collect())
        assert [h for h, _, _ in got] == [1, 2, 3, 4]
        for h, units, cover in got:
            steps = sum(damping ** i for i in range(1, h + 1))
            assert abs(units - (level + steps * trend)) < 1e-9
            assert abs(cover - 6 / level) < 1e-9


def test_held_out_weeks_beat_no_forecast_and_the_undamped_trend(spark, sf001):
    """Forecast from several origins, then compare with the units actually sold
    in the three weeks after each origin (cells without sales count as zero)."""
    import duckdb

    path = f"{sf001}/receipt_lines.parquet"
    con = duckdb.connect()
    actual = {}
    for store, article, week, units in con.execute(f"""
        SELECT store_id, article_id, CAST(date_trunc('week', doc_date) AS DATE), sum(quantity)::DOUBLE
        FROM read_parquet('{path}')
        WHERE doc_type = 'FFO' AND line_type <> 'COM' AND line_type <> 'TOT' AND party_kind = 'CLI'
          AND cancelled_flag <> 'X' AND store_id IS NOT NULL AND article_id IS NOT NULL
        GROUP BY ALL""").fetchall():
        actual[(store, article, week)] = units
    t = RetailTables.load(spark, sf001)

    def rmse(start, damping):
        weeks = {start + dt.timedelta(days=7 * k) for k in range(3)}
        cells = {k: 0.0 for k in actual if k[2] in weeks}
        for r in weekly_demand_forecast(t, start, horizon=3, damping=damping).collect():
            cells[(r.store_id, r.article_id, r.week)] = r.forecast_units
        errors = [(f - actual.get(k, 0.0)) ** 2 for k, f in cells.items()]
        zero = [actual.get(k, 0.0) ** 2 for k in cells]
        return (sum(errors) / len(errors)) ** 0.5, (sum(zero) / len(zero)) ** 0.5

    damped, undamped = [], []
    for start in (dt.date(2018, 12, 10), dt.date(2018, 12, 17), dt.date(2018, 12, 24), dt.date(2018, 12, 31)):
        err, none = rmse(start, 0.5)
        assert err < none, start
        damped.append(err)
        undamped.append(rmse(start, 1.0)[0])
    assert sum(damped) < sum(undamped)
