"""Cases that whole tables seldom show: empty inputs, gaps in logs, other time zones and shared load numbers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.operators import features, training, unified
from salesflow.plans import ingest, silver
from salesflow.sources import bronze, csv_lines, history, tables
from tests.helpers import assert_same_bag, duck_rows, spark_rows

UTC = dt.timezone.utc


def sale(sale_id, load_id, day=1, **values):
    """A made-up sales row."""
    at = dt.datetime(2024, 1, day, tzinfo=UTC)
    row = dict(sale_id=sale_id, sold_at=at, ingested_at=at, load_id=load_id, customer_id=1, mobile_model="M1", units_sold=1, price=10.0)
    return tuple((row | values).get(c) for c in schemas.SALES_COLUMNS)


def test_every_labelled_customer_is_assembled(spark, sf001):
    from salesflow.plans import training as jobs

    labelled = training.training_set(tables.read_table(spark, sf001, "phone_sales"))
    ids = lambda df: sorted(r[0] for r in df.select("customer_id").collect())
    assert ids(jobs.assemble_features(spark, sf001)) == ids(labelled)


def test_months_do_not_follow_the_session(spark, sf0001, duck_small):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = spark_rows(silver.monthly_brand_sales(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_bag(rows, duck_rows(duck_small, unified.MONTHLY_BRAND_SALES_SQL))


def test_partitioned_copy_of_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], schemas.SALES)
    copy = tables.partitioned_write(empty, f"{scratch}/copy", "customer_gender")
    assert copy.schema.names == schemas.SALES_COLUMNS and copy.isEmpty()
    assert tables.read_partition(spark, f"{scratch}/copy", schemas.SALES, "customer_gender", "Male").isEmpty()


@pytest.mark.parametrize("field", ["sale_ref", "units", "price", "sold_at"])
def test_line_break_inside_a_value_is_quarantined(spark, field):
    """A made-up export line whose value carries a carriage return."""
    good = dict(sale_ref="1", sold_at="2025-01-02 03:04:05", store_id="1", customer_id="1", customer_name="a", gender="b")
    good |= dict(mobile_model="c", units="2", price="1.5", payment="x")
    line = ",".join(v + "\r" * (k == field) for k, v in good.items())
    parsed, bad = csv_lines.parse_sale_lines(spark.createDataFrame([(1, "f", 1, line)], schemas.SALE_CSV_LINES))
    assert parsed.isEmpty() and bad.count() == 1


def test_daily_runs_log_every_source(spark, sf0001, scratch):
    """Later runs reuse load numbers of other sources; each keeps its own entry."""
    latest = history.latest_load(tables.read_table(spark, sf0001, "sales_loads"))
    for k in (latest - 2, latest - 1, latest):
        ingest.daily_ingest_job(spark, sf0001, load_id=k, warehouse=scratch)
    path = f"{scratch}/bronze_sales"
    logged = bronze.read_audit(spark, bronze.audit_path_for(path)).select("load_id", "source_path").collect()
    assert len(logged) == len(set(logged)) == 9


def snapshots_by_replay(feed, loads):
    """The sales and versions after each load, from the changes alone."""
    state, after = {}, {}
    for k in sorted(loads):
        for r in [r for r in feed if r.load_id == k]:
            assert (r.change == "insert") == (r.sale_id not in state)
            if r.change == "delete":
                del state[r.sale_id]
            else:
                state[r.sale_id] = r.ingested_at
        after[k] = dict(state)
    return after


def test_changes_replay_to_each_snapshot_with_gaps_in_the_log(spark):
    """Loads 1, 4 and 6 are missing from the log; their rows count from the next logged load of the same base."""
    rows = [sale(1, 0), sale(2, 1, 2), sale(1, 2, 3), sale(1, 4, 4), sale(3, 5, 1), sale(3, 6, 5), sale(4, 7, 5), sale(5, 9, 6)]
    log = [(0, 0), (2, 0), (5, 5), (7, 5), (8, 8)]
    at = dt.datetime(2024, 1, 9, tzinfo=UTC)
    loads = spark.createDataFrame([(k, "append", base, at, "") for k, base in log], schemas.SALES_LOADS)
    sales = spark.createDataFrame(rows, schemas.SALES)
    after = snapshots_by_replay(history.load_change_feed(sales, loads).collect(), [k for k, _ in log])
    for k, _ in log:
        held = history.snapshot_as_of(sales, loads, k).groupBy("sale_id").agg(F.max("ingested_at")).collect()
        assert after[k] == {r[0]: r[1] for r in held}, k
