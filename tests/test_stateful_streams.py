"""Streams with state: the same results however the sales are cut into batches, also after a restart."""

import random

import pytest
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.operators.timeline import DAY, label_by_purchases
from salesflow.plans import streams
from salesflow.sources.tables import read_table
from salesflow.streaming import jobs, stateful
from tests.helpers import assert_matches_sql, assert_same_bag, spark_rows


def landed_in_parts(spark, folder, target, parts, first=0, table="phone_sales", time="ingested_at"):
    """Append the rows of a table to ``target`` in the order of ``time``, one file per part, from part ``first`` on."""
    sales = read_table(spark, folder, table)
    cuts = sales.select(F.unix_micros(time).alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.001)
    for nth in range(first, parts):
        low = cuts[nth - 1] if nth else float("-inf")
        high = cuts[nth] if nth < parts - 1 else float("inf")
        at = F.unix_micros(time)
        sales.where((at > low) & (at <= high)).coalesce(1).write.mode("append").parquet(target)
        yield nth


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_batch_matches_reference_sql(spark, data_root, duck_small, duck_odd, folder):
    con = duck_small if folder == "sf0.001" else duck_odd
    path = f"{data_root}/{folder}"
    assert_matches_sql(streams.stream_store_daily_revenue(spark, path), con, stateful.STORE_DAILY_REVENUE_SQL)
    assert_matches_sql(streams.stream_sale_changes(spark, path), con, stateful.SALE_CHANGES_SQL)
    assert_matches_sql(streams.stream_prediction_labels(spark, path), con, stateful.PREDICTION_LABELS_SQL)


def test_daily_revenue_in_parts(spark, sf0001, duck_small, scratch):
    """Three runs over five files; days counted and rows set aside together are all rows."""
    days, late = f"{scratch}/days", f"{scratch}/late"
    for nth in landed_in_parts(spark, sf0001, f"{scratch}/in", 5):
        if nth in (1, 2, 4):
            stateful.stream_store_daily_revenue(spark, f"{scratch}/in", days, late, f"{scratch}/check", max_files_per_trigger=1)
    found = stateful.read_daily_revenue(spark, days)
    assert_matches_sql(found, duck_small, stateful.STORE_DAILY_REVENUE_SQL)
    set_aside = jobs.read_batched(spark, late, schemas.SALES)
    rule = "sold_at IS NULL OR ingested_at >= date_trunc('day', sold_at) + INTERVAL 72 HOURS"
    assert_same_bag(spark_rows(set_aside), spark_rows(read_table(spark, sf0001, "phone_sales").where(rule)))
    assert set_aside.count() + found.agg(F.sum("transactions")).first()[0] == read_table(spark, sf0001, "phone_sales").count()


def test_sale_changes_in_parts_and_after_a_stop(spark, sf0001, duck_small, scratch, monkeypatch):
    """A batch that wrote its changes but was not committed is repeated without giving them out twice."""
    run = lambda: stateful.stream_sale_changes(
        spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/check", max_files_per_trigger=1
    )
    written = stateful._write_batch

    def stop_after_writing(*args):
        written(*args)
        raise RuntimeError("stopped for the test")

    for nth in landed_in_parts(spark, sf0001, f"{scratch}/in", 4):
        if nth == 1:
            with monkeypatch.context() as patched:
                patched.setattr(stateful, "_write_batch", stop_after_writing)
                with pytest.raises(Exception, match="stopped for the test"):
                    run()
        elif nth > 1:
            run()
    assert_matches_sql(stateful.read_sale_changes(spark, f"{scratch}/out"), duck_small, stateful.SALE_CHANGES_SQL)


@pytest.mark.parametrize("lead", ["sales", "predictions", "neither"])
def test_labels_in_parts_and_after_a_stop(spark, odd_dir, duck_odd, scratch, monkeypatch, lead):
    """Whichever stream runs ahead, and after a batch that wrote its labels but not its memory, each label is given once."""
    asked, sold = f"{scratch}/predictions", f"{scratch}/sales"
    run = lambda: stateful.stream_prediction_labels(
        spark, asked, sold, f"{scratch}/out", f"{scratch}/check", max_files_per_trigger=1
    )
    scored = landed_in_parts(spark, odd_dir, asked, 3, table="prediction_log", time="scored_at")
    ingested = landed_in_parts(spark, odd_dir, sold, 3)
    order = {"sales": "sspsppr", "predictions": "ppspssr", "neither": "psrpsrpsr"}[lead]
    next(scored), next(ingested)
    run()

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        next(scored if order[0] == "p" else ingested)
        patched.setattr(stateful, "_remember", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            run()
    for step in order[1:]:
        run() if step == "r" else next(scored if step == "p" else ingested, None)
    assert_matches_sql(stateful.read_prediction_labels(spark, f"{scratch}/out"), duck_odd, stateful.PREDICTION_LABELS_SQL)


@pytest.mark.parametrize("rows_per_slice", [2_000_000, 3])
def test_labels_with_many_late_sales(spark, rows_per_slice):
    """Made-up purchases with delays of up to 70 days, against a search through all pairs."""
    rng = random.Random(5)
    asked = [(i, rng.choice([1, 1, 2, 3]), rng.randrange(200) * DAY // 2) for i in range(150)]
    sold = [(rng.choice([1, 1, 1, 2]), at, at + rng.choice([0, 29, 30, 31, 45, 59, 60, 70]) * DAY + rng.randrange(2))
            for at in (rng.randrange(260) * DAY // 2 for _ in range(200))]
    expected = {
        i: min((t for c, t, came in sold if c == customer and at < t <= at + 30 * DAY and came <= at + 60 * DAY), default=None)
        for i, customer, at in asked
    }
    found = label_by_purchases(
        spark.createDataFrame(asked, "prediction_id long, customer_id long, at long"),
        spark.createDataFrame(sold, "customer_id long, at long, ingested long"),
        rows_per_slice=rows_per_slice,
    )
    rows = found.collect()
    assert len(rows) == len(asked) and {r.prediction_id: r.first_purchase for r in rows} == expected


def test_labels_sort_the_events_once(spark):
    """Repeated purchases, a prediction without a customer and one without purchases; the labels start from stored events."""
    asked = spark.createDataFrame([(1, 7, 0), (2, None, 0), (3, 8, 0), (4, 7, 5 * DAY)], "prediction_id long, customer_id long, at long")
    sold = [(7, 5 * DAY, 5 * DAY), (7, 9 * DAY, 9 * DAY), (7, 3 * DAY, 50 * DAY), (7, 3 * DAY, 61 * DAY), (8, 31 * DAY, 31 * DAY)]
    bought = spark.createDataFrame(sold * 2, "customer_id long, at long, ingested long")
    found = label_by_purchases(asked, bought)
    assert "Window" not in found._jdf.queryExecution().toString()
    assert {r.prediction_id: r.first_purchase for r in found.collect()} == {1: 3 * DAY, 2: None, 3: None, 4: 9 * DAY}
    assert found.count() == 4
    assert label_by_purchases(asked.limit(0), bought).count() == 0
    assert label_by_purchases(asked, bought.limit(0)).where("first_purchase IS NULL").count() == 4
