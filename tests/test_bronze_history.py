import os

import pytest
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.operators import features
from salesflow.operators.quality import latest_sale_versions
from salesflow.plans import bronze as bronze_jobs
from salesflow.plans import history as history_jobs
from salesflow.sources import bronze as bronze_table
from salesflow.sources import history, tables, upsert
from salesflow.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_bag, spark_rows

RAW = "SELECT * FROM phone_sales"


def test_bronze_load_equals_raw_and_rerun_is_stable(spark, sf001, duck, scratch):
    target = f"{scratch}/bronze"
    assert_matches_sql(bronze_jobs.bronze_load(spark, sf001, bronze=target), duck, RAW)
    again = bronze_jobs.bronze_load(spark, sf001, bronze=target)
    assert_matches_sql(again, duck, RAW)
    assert again.schema == schemas.SALES


def test_bronze_writers_gather_the_rows_of_a_load(spark, sf0001, scratch):
    mixed = read_table(spark, sf0001, "phone_sales").where("load_id < 5").repartition(6)
    for name, write in (("loaded", bronze_table.load_bronze), ("created", bronze_table.create_bronze_if_absent)):
        assert_same_bag(spark_rows(write(mixed, f"{scratch}/{name}")), spark_rows(mixed))
        loads = mixed.select("load_id").distinct().count()
        assert tables.data_file_row_counts(spark, f"{scratch}/{name}").count() == loads  # one file each, not one per task


def test_bronze_create_if_absent_leaves_existing_table(spark, sf001, sf0001, duck, scratch):
    target = f"{scratch}/bronze"
    assert_matches_sql(bronze_jobs.bronze_create_if_absent(spark, sf001, bronze=target), duck, RAW)
    before = spark_rows(bronze_table.read_bronze(spark, target))
    after = bronze_jobs.bronze_create_if_absent(spark, sf0001, bronze=target)
    assert_same_bag(spark_rows(after), before)


def test_manual_entries_append_matches_sql(spark, sf001, duck):
    assert_matches_sql(bronze_jobs.manual_entries_append(spark, sf001), duck, bronze_table.MANUAL_ENTRIES_APPEND_SQL)


def test_manual_entries_reject_unknown_columns(spark, sf0001):
    entries = read_table(spark, sf0001, "manual_entries").withColumn("surprise", F.lit(1))
    with pytest.raises(ValueError):
        bronze_table.conform_manual_entries(entries, 7)


def test_append_load_is_restart_safe(spark, sf0001, scratch):
    rows = read_table(spark, sf0001, "phone_sales")
    target = f"{scratch}/bronze"
    bronze_table.append_load(spark, target, rows.where("load_id = 0"), 0, "overwrite")
    bronze_table.append_load(spark, target, rows.where("load_id = 1"), 1, "append")
    once = spark_rows(bronze_table.read_bronze(spark, target))
    bronze_table.append_load(spark, target, rows.where("load_id = 1"), 1, "append")
    assert_same_bag(spark_rows(bronze_table.read_bronze(spark, target)), once)
    expected = spark_rows(rows.where("load_id <= 1"))
    assert_same_bag(once, expected)
    audit = bronze_table.read_audit(spark, bronze_table.audit_path_for(target)).collect()
    assert sorted((r.load_id, r.operation, r.base_load_id) for r in audit) == [(0, "overwrite", 0), (1, "append", 0)]


def test_layer_refresh(spark, sf001, duck, scratch):
    wh = f"{scratch}/wh"
    with pytest.raises(ValueError):
        bronze_jobs.layer_refresh(spark, sf001, layer="silver", warehouse=wh)
    with pytest.raises(ValueError):
        bronze_jobs.layer_refresh(spark, sf001, layer="Bronze", warehouse=wh)
    assert not os.path.exists(wh)
    assert_matches_sql(bronze_jobs.layer_refresh(spark, sf001, warehouse=wh), duck, bronze_jobs.LAYER_REFRESH_SQL)
    silver = bronze_jobs.layer_refresh(spark, sf001, layer="silver", warehouse=wh).first()
    expected = duck.execute(
        "SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM phone_sales"
    ).fetchone()[0]
    assert silver["row_count"] == expected


def test_partitioned_copy_round_trips_awkward_values(spark, scratch):
    # Made-up rows whose partition values differ only by case, blanks, or NULL.
    values = ["Male", "male", " Female", "", None, "a/b=c", "null"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, g string")
    back = tables.partitioned_write(df, f"{scratch}/copy", "g")
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
    folders = [p for p in os.listdir(f"{scratch}/copy") if p.startswith("g__part=")]
    assert len(folders) == len(values)
    for v in values:
        got = tables.read_partition(spark, f"{scratch}/copy", df.schema, "g", v).collect()
        assert [r.g for r in got] == ([] if v is None else [v])


def test_partitioned_copy_and_pruned_read(spark, sf001, duck, scratch):
    copy = f"{scratch}/by_gender"
    assert_matches_sql(bronze_jobs.partitioned_sales_copy(spark, sf001, target=copy), duck, RAW)
    read = bronze_jobs.partition_pruned_read(spark, sf001, copy=copy)
    assert_matches_sql(read, duck, bronze_jobs.PARTITION_PRUNED_READ_SQL)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(customer_gender__part" in plan
    assert "customer_gender__part#" in plan and "= vMale)" in plan


def test_coalesce_and_repartition(spark, sf001, duck):
    out = bronze_jobs.coalesce_partitions(spark, sf001, n=2)
    assert out.rdd.getNumPartitions() <= 2
    assert_matches_sql(out, duck, RAW)
    rep = bronze_jobs.repartition_by_key(spark, sf001, n=5)
    per_key = rep.groupBy("customer_id").agg(F.countDistinct("partition_id").alias("parts"))
    assert per_key.where("parts > 1").count() == 0
    bounds = rep.agg(F.min("partition_id"), F.max("partition_id")).first()
    assert bounds[0] >= 0 and bounds[1] < 5
    assert_matches_sql(rep.drop("partition_id"), duck, RAW)


def test_repartition_keeps_other_keys_away_from_a_large_one(spark):
    keys = F.when(F.col("id") < 1000, 7).when(F.col("id") < 1050, None).otherwise(F.col("id") % 900 + 100)
    df = spark.range(10_000).select(keys.alias("k"), F.col("id").cast("string").alias("v"))
    out = tables.repartition_by_key(df, 16, ["k"])
    assert out.rdd.getNumPartitions() == 16
    assert sorted(map(str, out.select("k", "v").collect())) == sorted(map(str, df.collect()))
    assert out.groupBy("k").agg(F.countDistinct("partition_id").alias("parts")).where("parts > 1").count() == 0
    sizes = sorted(r["count"] for r in out.groupBy("partition_id").count().collect())
    assert sizes[-1] <= 1050 and sizes[-2] <= 700  # 1,000 rows of one key, 600 in each other partition


def test_compact_many_small_files(spark, sf001, duck, scratch):
    src = f"{scratch}/small"
    read_table(spark, sf001, "phone_sales").repartition(40).write.parquet(src)
    n_src = len([f for f in os.listdir(src) if f.endswith(".parquet")])
    out = bronze_jobs.compact_sales_files(spark, sf001, rows_per_file=10_000, source=src, target=f"{scratch}/big")
    assert_matches_sql(out, duck, RAW)
    counts = [r["count"] for r in tables.data_file_row_counts(spark, f"{scratch}/big").collect()]
    assert max(counts) <= 10_000
    assert len(counts) <= n_src
    assert len(counts) <= 2 * -(-sum(counts) // 10_000)


def test_compact_with_many_read_partitions(spark, sf001, duck, scratch):
    src = f"{scratch}/small"
    read_table(spark, sf001, "phone_sales").repartition(64).write.parquet(src)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        df = tables.read_path(spark, src, schemas.SALES)
        assert df.rdd.getNumPartitions() >= 8
        out = tables.compact_table(df, f"{scratch}/big", rows_per_file=10_000)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert_matches_sql(out.select(schemas.SALES_COLUMNS), duck, RAW)
    counts = [r["count"] for r in tables.data_file_row_counts(spark, f"{scratch}/big").collect()]
    assert max(counts) <= 10_000 and len(counts) == -(-sum(counts) // 10_000)


def test_snapshot_queries_match_sql(spark, sf001, duck):
    assert_matches_sql(history_jobs.snapshot_as_of(spark, sf001), duck, history.SNAPSHOT_AS_OF_SQL)
    assert_matches_sql(history_jobs.load_history_report(spark, sf001), duck, history.LOAD_HISTORY_REPORT_SQL)
    assert_matches_sql(history_jobs.snapshot_row_delta(spark, sf001), duck, history.SNAPSHOT_ROW_DELTA_SQL)
    assert_matches_sql(
        history_jobs.customer_features_as_of(spark, sf001), duck, history_jobs.CUSTOMER_FEATURES_AS_OF_SQL
    )


def test_snapshot_laws(spark, sf001):
    rows, loads = read_table(spark, sf001, "phone_sales"), read_table(spark, sf001, "sales_loads")
    with pytest.raises(ValueError):
        history.snapshot_as_of(rows, loads, 999)
    assert history.snapshot_as_of(rows, loads, 36).count() == rows.where("load_id = 36").count()
    assert history.snapshot_as_of(rows, loads, 37).count() == rows.where("load_id between 36 and 37").count()
    fwd = history.snapshot_row_delta(rows, loads, 35, 36).first()
    back = history.snapshot_row_delta(rows, loads, 36, 35).first()
    assert fwd["row_delta"] == -back["row_delta"] < 0


def test_restore_keeps_history(spark, sf0001, scratch):
    rows, loads = read_table(spark, sf0001, "phone_sales"), read_table(spark, sf0001, "sales_loads")
    store = f"{scratch}/store"
    history.write_loads(spark, store, rows, loads)
    latest_before = spark_rows(history.current(spark, store).drop("load_id"))
    restored = history.restore_snapshot(spark, store, 0)
    assert_same_bag(spark_rows(restored.drop("load_id")), spark_rows(rows.where("load_id = 0").drop("load_id")))
    new_loads = history.read_loads(spark, store)
    assert history.latest_load(new_loads) == 60
    row60 = new_loads.where("load_id = 60").first()
    assert (row60.operation, row60.base_load_id) == ("restore", 60)
    old = history.snapshot_as_of(history.read_rows(spark, store), new_loads, 59)
    assert_same_bag(spark_rows(old.drop("load_id")), latest_before)
    with pytest.raises(ValueError):
        history.restore_snapshot(spark, store, 12345)


def test_upsert_merge_idempotent(spark, sf0001, scratch):
    rows = read_table(spark, sf0001, "phone_sales")
    path = f"{scratch}/silver_sales"
    upsert.upsert_load(spark, path, rows.where("load_id between 36 and 40"), replace=True, bucket_width=40)
    once = spark_rows(upsert.upsert_load(spark, path, rows.where("load_id = 41"), bucket_width=40))
    twice = spark_rows(upsert.upsert_load(spark, path, rows.where("load_id = 41"), bucket_width=40))
    ranges = [p for merge in os.listdir(f"{path}/rows") for p in os.listdir(f"{path}/rows/{merge}")]
    assert len({p for p in ranges if p.startswith("sale_bucket=")}) > 3
    assert_same_bag(twice, once)
    assert_same_bag(once, spark_rows(latest_sale_versions(rows.where("load_id between 36 and 41"))))


def test_stored_sales_are_not_shuffled_to_find_their_ranges(spark, sf0001, scratch):
    path = f"{scratch}/silver"
    upsert.upsert_load(spark, path, read_table(spark, sf0001, "phone_sales"), bucket_width=40)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were too large to send around
    try:
        plan = upsert.read_silver_sales(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_upsert_survives_a_stop_before_its_log_entry(spark, sf0001, scratch, monkeypatch):
    rows = read_table(spark, sf0001, "phone_sales")
    path, load = f"{scratch}/silver_sales", rows.where("load_id = 41")
    before = spark_rows(upsert.upsert_load(spark, path, rows.where("load_id between 36 and 40"), bucket_width=40))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(upsert, "_log_merge", stop)
        upsert.upsert_load(spark, path, load, bucket_width=40)
    assert_same_bag(spark_rows(upsert.read_silver_sales(spark, path)), before)
    merged = spark_rows(upsert.upsert_load(spark, path, load, bucket_width=40))
    assert_same_bag(merged, spark_rows(latest_sale_versions(rows.where("load_id between 36 and 41"))))
    assert_same_bag(spark_rows(upsert.upsert_load(spark, path, load.limit(0))), merged)


def test_upsert_keeps_every_row_without_a_sale_id(spark, sf0001, scratch):
    sales = read_table(spark, sf0001, "phone_sales")
    entries = bronze_table.conform_manual_entries(read_table(spark, sf0001, "manual_entries"), 61)
    path = f"{scratch}/silver_sales"
    upsert.upsert_load(spark, path, sales.where("load_id = 36"))
    for _ in range(2):
        table = upsert.upsert_load(spark, path, entries)
        assert table.where("sale_id IS NULL").count() == entries.count() > 1
    upsert.upsert_load(spark, path, entries.withColumn("load_id", F.lit(62).cast("bigint")))
    assert upsert.read_silver_sales(spark, path).where("sale_id IS NULL").count() == 2 * entries.count()


def test_load_change_feed(spark, sf0001, duck_small):
    assert_matches_sql(history_jobs.load_change_feed(spark, sf0001), duck_small, history.LOAD_CHANGE_FEED_SQL)


def test_features_as_of_latest_equals_features_of_snapshot(spark, sf0001):
    rows, loads = read_table(spark, sf0001, "phone_sales"), read_table(spark, sf0001, "sales_loads")
    a = history_jobs.customer_features_as_of(spark, sf0001, 50)
    b = features.customer_features(history.snapshot_as_of(rows, loads, 50))
    assert_same_bag(spark_rows(a), spark_rows(b))


def test_conform_and_append_records(spark, scratch):
    from pyspark.sql import types as T

    target = f"{scratch}/sales"
    schema = T.StructType(
        [
            T.StructField("customer_gender", T.StringType()),
            T.StructField("mobile_model", T.StringType()),
            T.StructField("units_sold", T.LongType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("notes", T.StringType()),
        ]
    )
    # Made-up hand-keyed rows in the other column vocabulary.
    records = [
        {"customer_gender": "other", "Mobile_Model": "Nimbus 4 Lite", "Price": 7450, "Quantity": 3},
        {"customer_gender": None, "Mobile_Model": "Arbor Fold", "Price": 51999, "Quantity": 5},
    ]
    renames = {"Mobile_Model": "mobile_model", "Quantity": "units_sold", "Price": "price"}
    out = tables.append_records(spark, records, target, schema, renames)
    again = tables.append_records(spark, records, target, schema, renames)
    rows = sorted((r.mobile_model, r.units_sold, r.price, r.notes) for r in again.collect())
    assert rows == [("Arbor Fold", 5, 51999.0, None)] * 2 + [("Nimbus 4 Lite", 3, 7450.0, None)] * 2
    assert out.schema == schema
    with pytest.raises(ValueError):
        tables.conform_schema(spark.createDataFrame([{"surprise": 1}]), schema)


def test_limit_rows_total_order(spark):
    df = spark.range(100).select((F.col("id") * 7 % 100).alias("v")).repartition(5)
    assert [r.v for r in tables.limit_rows(df, 3, ["v"]).collect()] == [0, 1, 2]
    assert tables.limit_rows(df, 3).count() == 3


def test_store_snapshot_prunes_load_folders(spark, sf0001, scratch):
    rows, loads = read_table(spark, sf0001, "phone_sales"), read_table(spark, sf0001, "sales_loads")
    store = f"{scratch}/store"
    history.write_loads(spark, store, rows, loads)
    snap = history.snapshot_as_of(history.read_rows(spark, store), history.read_loads(spark, store), 40)
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_id" in plan and "(load_id#" in plan and ">= 36)" in plan
    assert snap.count() == rows.where("load_id between 36 and 40").count()


def test_full_overwrites_replace_everything_in_a_dynamic_session(spark, sf0001, scratch):
    rows = read_table(spark, sf0001, "phone_sales")
    few = rows.where("load_id = 3")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        bronze_table.load_bronze(rows, f"{scratch}/bronze")
        assert bronze_table.load_bronze(few, f"{scratch}/bronze").count() == few.count()
        bronze_table.load_bronze(rows, f"{scratch}/bronze")
        assert bronze_table.append_load(spark, f"{scratch}/bronze", few, 3, "overwrite").count() == few.count()
        tables.partitioned_write(rows, f"{scratch}/copy", "customer_gender")
        males = rows.where("customer_gender = 'Male'")
        assert tables.partitioned_write(males, f"{scratch}/copy", "customer_gender").count() == males.count()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_pruned_read_of_boolean_and_double_values(spark, scratch):
    # Made-up values that Python and Spark write differently.
    rows = spark.createDataFrame([(True, 1e20), (False, 0.5), (None, None)], "flag boolean, amount double")
    for column, value in (("flag", True), ("amount", 1e20)):
        tables.partitioned_write(rows, f"{scratch}/{column}", column)
        found = tables.read_partition(spark, f"{scratch}/{column}", rows.schema, column, value)
        assert [r[column] for r in found.collect()] == [value]


def test_manual_entries_leave_rows_of_the_same_load(spark, sf0001, scratch):
    rows, entries = read_table(spark, sf0001, "phone_sales"), read_table(spark, sf0001, "manual_entries")
    before = bronze_table.load_bronze(rows, f"{scratch}/bronze").count()
    added = bronze_table.append_manual_entries(spark, f"{scratch}/bronze", entries, 5).count()
    assert added == entries.count()
    assert bronze_table.read_bronze(spark, f"{scratch}/bronze").count() == before + added
