import math

import pytest
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.operators import conformance, features, quality, unified
from salesflow.plans import reports as report_jobs
from salesflow.plans import silver as silver_jobs
from tests.helpers import assert_matches_sql, spark_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (silver_jobs.customer_features, features.CUSTOMER_FEATURES_SQL),
        (silver_jobs.gender_features, features.GENDER_FEATURES_SQL),
        (silver_jobs.clean_sales, quality.CLEAN_SALES_SQL),
        (silver_jobs.latest_sale_versions, quality.LATEST_SALE_VERSIONS_SQL),
        (silver_jobs.silver_quality_checks, quality.SILVER_QUALITY_CHECKS_SQL),
        (report_jobs.canonical_models, conformance.CANONICAL_MODELS_SQL),
        (silver_jobs.unified_sales, unified.UNIFIED_SALES_SQL),
        (silver_jobs.monthly_brand_sales, unified.MONTHLY_BRAND_SALES_SQL),
    ],
)
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_matches_sql(job(spark, sf001), duck, sql)


@pytest.mark.parametrize(
    "job, sql",
    [
        (silver_jobs.customer_features, features.CUSTOMER_FEATURES_SQL),
        (silver_jobs.latest_sale_versions, quality.LATEST_SALE_VERSIONS_SQL),
        (silver_jobs.unified_sales, unified.UNIFIED_SALES_SQL),
        (silver_jobs.monthly_brand_sales, unified.MONTHLY_BRAND_SALES_SQL),
    ],
)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)


def _edge_sales(spark):
    # Small hand-built rows: repeated pairs, a NULL key, NULL units and price,
    # a NaN price, a price exactly on the bound, and an exact duplicate.
    rows = [
        ("a", "X", "p1", 1, 30000.00),
        ("a", "X", "p1", 2, 20000.00),
        ("b", "X", "p2", 3, 50000.01),
        ("b", "X", None, None, 100.00),
        ("c", "Y", "p3", 0, None),
        (None, "Y", "p2", 5, 90000.00),
        ("d", "Y", "p1", 2, 50000.00),
        ("d", "Y", "p1", 2, 50000.00),
        ("e", "Z", "p4", 1, float("nan")),
    ]
    return spark.createDataFrame(
        rows, "customer string, customer_gender string, mobile_model string, units_sold bigint, price double"
    )


def test_features_edge_cases(spark):
    got = {r["customer"]: r for r in features.purchase_features(_edge_sales(spark), key="customer").collect()}
    assert got["a"]["total_transactions"] == 2 and got["a"]["total_quantity"] == 3
    assert got["a"]["total_spent"] == pytest.approx(50000.0)
    assert got["a"]["avg_price"] == pytest.approx(25000.0)
    assert got["b"]["total_spent"] == pytest.approx(50100.01)
    assert got["b"]["unique_models_purchased"] == 1
    assert got["c"]["total_spent"] is None and got["c"]["avg_price"] is None
    assert got["c"]["total_quantity"] == 0
    assert got["d"]["total_transactions"] == 2 and got["d"]["total_spent"] == pytest.approx(100000.0)
    assert got[None]["total_spent"] == pytest.approx(90000.0)
    assert math.isnan(got["e"]["total_spent"]) and math.isnan(got["e"]["avg_price"])


def test_high_value_filter_reaches_scan(spark, sf001):
    plan = report_jobs.high_value_sales(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,50000.0)]" in plan


def test_revenue_scan_reads_two_columns(spark, sf001):
    plan = report_jobs.revenue_by_segment(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_gender:string,price:double>" in plan


def test_clean_sales_rule_and_dedupe(spark):
    df = _edge_sales(spark).withColumnRenamed("customer", "customer_id")
    kept = quality.clean_sales(df, ("customer_id", "mobile_model", "units_sold", "price"))
    assert sorted(r["customer_id"] for r in kept.collect()) == ["a", "a", "b", "d", "d"]
    deduped = quality.clean_sales(df, ("customer_id", "mobile_model", "units_sold", "price"), dedupe=True)
    assert deduped.count() == 4


def test_latest_versions_idempotent_and_ignores_older(spark, sf0001):
    from salesflow.sources.tables import read_table

    sales = read_table(spark, sf0001, "phone_sales")
    once = quality.latest_sale_versions(sales)
    twice = quality.latest_sale_versions(once)
    a, b = spark_rows(once), spark_rows(twice)
    assert len(a) == len(b) == sales.select("sale_id").distinct().count()
    older = once.withColumn("ingested_at", F.col("ingested_at") - F.expr("INTERVAL 1 DAY")).withColumn(
        "price", F.lit(-1.0)
    )
    again = quality.latest_sale_versions(once.unionByName(older))
    assert again.where(F.col("price") == -1.0).count() == once.where(F.col("price") == -1.0).count()
    assert set(once.columns) == set(schemas.SALES_COLUMNS)


def test_shared_scan_reports_consistent(spark, sf0001):
    out = {(r["report"], r["group_key"], r["metric"]): r["value"] for r in report_jobs.shared_scan_reports(spark, sf0001).collect()}
    rows = out[("row_count", None, "rows")]
    from salesflow.sources.tables import read_table

    assert rows == read_table(spark, sf0001, "phone_sales").count()


def test_approx_features_within_tolerance(spark, sf001):
    from salesflow.sources.tables import read_table

    approx = {r["customer_id"]: r for r in silver_jobs.approx_customer_features(spark, sf001).collect()}
    truth = features.customer_features(read_table(spark, sf001, "phone_sales")).collect()
    assert len(approx) == len(truth)
    for r in truth:
        got = approx[r["customer_id"]]
        assert got["total_transactions"] == r["total_transactions"]
        true = r["unique_models_purchased"]
        est = got["unique_models_purchased"]
        assert abs(est - true) <= round(0.05 * true)
        if true > 0:
            assert est >= 1


def test_model_key_folds_case_and_spaces(spark):
    # Made-up spellings of one catalog name.
    typed = ["Tessane T10", "  tessane t10", "TESSANE\u00a0T10 ", "Tessane  T10", "Tessane T1"]
    df = spark.createDataFrame([(t,) for t in typed], "m string")
    keys = [r.k for r in df.select(conformance.model_key("m").alias("k")).collect()]
    assert keys[:4] == ["tessane t10"] * 4 and keys[4] == "tessane t1"


def test_enforce_unique_keys_fails_on_repeats(spark):
    good = spark.createDataFrame([(1, 1, 1, 1.0, 1.0, 1), (None, 1, 1, 1.0, 1.0, 1)],
                                 "customer_id long, total_transactions long, total_quantity long, total_spent double, "
                                 "avg_price double, unique_models_purchased long")
    assert quality.enforce_unique_keys(good).first().total_rows == 2
    with pytest.raises(ValueError):
        quality.enforce_unique_keys(good.unionByName(good.limit(1)))
