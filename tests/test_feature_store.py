"""Incremental customer features: equal to a full computation, whatever the steps that led there."""

import datetime as dt

import pytest

from salesflow import schemas
from salesflow.sources import feature_store
from salesflow.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_bag, spark_rows


@pytest.mark.parametrize("folder, stops", [("odd", [3, 40, 41, 59]), ("sf0.001", [36, 59, 20])])
def test_equals_full_computation_at_every_stop(spark, data_root, duck_small, duck_odd, scratch, folder, stops):
    """Loads 0 and 36 overwrite the table; the last stop of the second case goes back in time."""
    con = duck_odd if folder == "odd" else duck_small
    rows, loads = (read_table(spark, f"{data_root}/{folder}", t) for t in ("phone_sales", "sales_loads"))
    for version in stops:
        found = feature_store.refresh_features(spark, scratch, rows, loads, version)
        assert_matches_sql(found, con, feature_store.features_at_sql(str(version)))


def test_corrections_leave_no_trace(spark, scratch):
    """A NaN price, a model and a customer that later versions replace are gone; a second run does nothing."""
    day = lambda d: dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=d)
    sale = lambda i, load, customer, model, units, price: (
        i, day(0), day(load), load, None, customer, None, None, model, units, price, None, None
    )
    made = [
        sale(1, 0, 7, "A", 1, float("nan")), sale(2, 0, 7, "B", 2, 0.1), sale(3, 0, 8, "A", None, None),
        sale(1, 1, 7, "B", 1, 0.2), sale(3, 1, 9, "A", None, None), sale(None, 1, None, "C", 1, 5.0), sale(None, 1, None, "C", 1, 5.0),
    ]
    rows = spark.createDataFrame(made, schemas.SALES)
    loads = spark.createDataFrame([(0, "overwrite", 0, day(0), ""), (1, "append", 0, day(1), "")], schemas.SALES_LOADS)
    first = {r[0]: tuple(r)[1:] for r in feature_store.refresh_features(spark, scratch, rows, loads, 0).collect()}
    assert first[7][2] != first[7][2] and first[7][4] == 2 and first[8] == (1, None, None, None, 1)
    for _ in range(2):
        found = {r[0]: tuple(r)[1:] for r in feature_store.refresh_features(spark, scratch, rows, loads).collect()}
        assert found == {7: (2, 3, 0.3, 0.15, 1), 9: (1, None, None, None, 1), None: (2, 2, 10.0, 5.0, 1)}
    assert feature_store._last_run(spark, scratch).run == 2


@pytest.mark.parametrize("step", ["features_from_totals", "_log_run"])
def test_repeated_after_a_stop(spark, sf0001, duck_small, scratch, monkeypatch, step):
    """A run that stops before or after its sales are merged changes nothing, and the next one is right."""
    rows, loads = (read_table(spark, sf0001, t) for t in ("phone_sales", "sales_loads"))
    before = spark_rows(feature_store.refresh_features(spark, scratch, rows, loads, 50))

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(feature_store, step, stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            feature_store.refresh_features(spark, scratch, rows, loads)
    assert_same_bag(spark_rows(feature_store.refresh_features(spark, scratch, rows, loads, 50)), before)
    assert_matches_sql(
        feature_store.refresh_features(spark, scratch, rows, loads), duck_small, feature_store.INCREMENTAL_REFRESH_SQL
    )


def test_unknown_load_is_an_error(spark, sf0001, scratch):
    rows, loads = (read_table(spark, sf0001, t) for t in ("phone_sales", "sales_loads"))
    with pytest.raises(ValueError, match="load 999"):
        feature_store.refresh_features(spark, scratch, rows, loads, 999)
