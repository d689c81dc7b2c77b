"""Running values along time, against joins and range frames in SQL.

With few rows per slice, customers are cut into many slices of time; nothing may change.
"""

import datetime as dt

import pytest

from salesflow import schemas
from salesflow.operators import timeline
from salesflow.plans import timeline as jobs
from salesflow.sources.tables import read_table
from tests.helpers import assert_matches_sql

JOBS = {
    "last sale": (jobs.last_sale_before_prediction, timeline.LAST_SALE_BEFORE_PREDICTION_SQL),
    "purchases": (jobs.purchases_after_prediction, timeline.PURCHASES_AFTER_PREDICTION_SQL),
    "rolling": (jobs.rolling_customer_spend, timeline.ROLLING_CUSTOMER_SPEND_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, duck, name):
    job, sql = JOBS[name]
    assert_matches_sql(job(spark, sf001), duck, sql)


@pytest.mark.parametrize("rows_per_slice", [2_000_000, 7])
@pytest.mark.parametrize("name", JOBS)
def test_odd_rows_in_slices(spark, odd_dir, duck_odd, name, rows_per_slice):
    sales, predictions = (read_table(spark, odd_dir, t) for t in ("phone_sales", "prediction_log"))
    found = {
        "last sale": lambda: timeline.last_sale_before(sales, predictions, rows_per_slice),
        "purchases": lambda: timeline.purchases_after(sales, predictions, rows_per_slice=rows_per_slice),
        "rolling": lambda: timeline.rolling_spend(sales, rows_per_slice=rows_per_slice),
    }[name]()
    assert_matches_sql(found, duck_odd, JOBS[name][1])


def test_edges_of_the_period(spark):
    """A sale exactly 30 days back has left; sales of one instant see each other; a return takes spend back."""
    day = lambda d, us=0: dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=d, microseconds=us)
    made = [(1, day(0), 10.1), (2, day(0, 1), 20.2), (3, day(30), float("nan")), (4, day(30), -5.0), (5, day(90), None)]
    rows = [(i, at, at, 0, None, 7, None, None, "M", 1, price, None, None) for i, at, price in made]
    sales = spark.createDataFrame(rows, schemas.SALES)
    got = {r.sale_id: (r.sales_30d, r.spend_30d) for r in timeline.rolling_spend(sales).collect()}
    assert got == {1: (1, 10.1), 2: (2, 30.3), 3: (3, 15.2), 4: (3, 15.2), 5: (1, 0.0)}

    asked = [(n, 7, "v1", at, 0.5, 1, None) for n, at in enumerate([day(0), day(0, 1), day(0, -1), day(60), day(61)])]
    predictions = spark.createDataFrame(asked, schemas.PREDICTION_LOG)
    last = {r.prediction_id: r.last_sale_id for r in timeline.last_sale_before(sales, predictions).collect()}
    assert last == {0: None, 1: 1, 2: None, 3: 4, 4: 4}
    row = timeline.purchases_after(sales, predictions).first()
    # Of the predictions at days 0, 0, 0 and 60, the first sees sales 2, 3 and 4, the second 3 and 4, the third 1 and 2.
    assert (row.predictions, row.converted, row.purchases) == (4, 4, 8)


def test_busy_customer_beside_ids_beyond_32_bits(spark):
    # Made-up events: customer 1 is cut into slices of time, the other has an id of more than 32 bits.
    events = spark.createDataFrame([(c, at, 1) for c in (1, 3_000_000_000) for at in range(40 if c == 1 else 3)], "c long, at long, n long")
    found = timeline.running_values(events, "c", ["at"], sums=("n",), rows_per_slice=5).collect()
    assert len(found) == 43 and all(r.n == r.at + 1 for r in found)


WIDE_IDS = {
    "last sale": timeline.last_sale_before,
    "purchases": timeline.purchases_after,
    "rolling": lambda sales, _, rows_per_slice: timeline.rolling_spend(sales, rows_per_slice=rows_per_slice),
}


@pytest.mark.parametrize("name", WIDE_IDS)
def test_slices_change_nothing_beside_ids_beyond_32_bits(spark, name):
    # Made-up sales and predictions: customer 1 is busy, the other has an id of more than 32 bits.
    day = lambda d: dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=d)
    who = [1] * 60 + [3_000_000_000] * 3
    sold = [(i, day(i), day(i), 0, None, c, None, None, "M", 1, 5.0, None, None) for i, c in enumerate(who)]
    asked = [(i, c, "v1", day(i - 0.5), 0.5, 1, None) for i, c in enumerate(who)]
    tables = spark.createDataFrame(sold, schemas.SALES), spark.createDataFrame(asked, schemas.PREDICTION_LOG)
    whole, cut = (sorted(WIDE_IDS[name](*tables, rows_per_slice=n).collect()) for n in (2_000_000, 7))
    assert whole == cut and whole


def test_first_purchases_beside_ids_beyond_32_bits(spark):
    # Made-up times: customer 1 is busy, the other has an id of more than 32 bits.
    day, who = timeline.DAY, [1] * 60 + [3_000_000_000] * 3
    asked = spark.createDataFrame([(c, i, i * day) for i, c in enumerate(who)], "customer_id long, prediction_id long, at long")
    sold = spark.createDataFrame([(c, i * day + 5, i * day + 6) for i, c in enumerate(who)], "customer_id long, at long, ingested long")
    found = timeline.label_by_purchases(asked, sold, rows_per_slice=7).collect()
    assert sorted((r.prediction_id, r.first_purchase) for r in found) == [(i, i * day + 5) for i in range(63)]


def test_empty_tables(spark):
    sales, predictions = (spark.createDataFrame([], s) for s in (schemas.SALES, schemas.PREDICTION_LOG))
    assert timeline.last_sale_before(sales, predictions).isEmpty()
    assert timeline.purchases_after(sales, predictions).isEmpty()
    assert timeline.rolling_spend(sales).isEmpty()
