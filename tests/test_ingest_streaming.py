import os

import pytest
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.operators import quality
from salesflow.plans import ingest, streams
from salesflow.sources import bronze as bronze_table
from salesflow.sources import csv_lines
from salesflow.sources.tables import read_path, read_table
from salesflow.streaming import jobs
from tests.helpers import Rows, assert_matches_sql, assert_same_bag, spark_rows

HEADER = csv_lines.HEADER


def _split_strict(text):
    """Independent CSV splitter: None when quoting is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            fields.append("".join(buf))
            if i < n and text[i] != ",":
                return None
        else:
            j = i
            while j < n and text[j] != ",":
                if text[j] == '"':
                    return None
                j += 1
            fields.append(text[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def _reference_parse(rows):
    import datetime as dt
    import re

    good, bad = [], []
    for line_id, file_name, line_no, line in rows:
        text = line[1:] if line.startswith("﻿") else line
        text = text.rstrip("\r")
        if text == "" or text == HEADER:
            continue
        fields = _split_strict(text)

        def reject(why):
            bad.append((line_id, file_name, line_no, line, why))

        if fields is None or len(fields) != 10:
            reject("shape")
            continue
        v = [f if f != "" else None for f in fields]
        def as_int(s):
            return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None

        sale_ref, units = as_int(v[0]), as_int(v[7])
        price = float(v[8]) if v[8] is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v[8]) else None
        sold_at = None
        if v[1] is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}", v[1]):
            try:
                sold_at = dt.datetime.strptime(v[1].replace("T", " "), "%Y-%m-%d %H:%M:%S")
            except ValueError:
                sold_at = None
        store = as_int(v[2])
        cust = as_int(v[3])
        if None in (sale_ref, units, price, sold_at) or (v[2] is not None and store is None) or (
            v[3] is not None and cust is None
        ):
            reject("value")
            continue
        good.append((line_id, sale_ref, sold_at, store, cust, v[4], v[5], v[6], units, price, v[9]))
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_parse_matches_independent_parser(spark, data_root, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "sale_csv_lines")
    good, bad = csv_lines.parse_sale_lines(lines)
    exp_good, exp_bad = _reference_parse([tuple(r) for r in lines.collect()])
    assert_same_bag(spark_rows(good), Rows(good.columns, exp_good))
    assert sorted(r.line_id for r in bad.collect()) == sorted(r[0] for r in exp_bad)


def test_csv_edge_lines(spark):
    # Made-up export lines: BOM, CR, repeated header, blank, quoted comma and
    # quote, decimal comma, impossible date, stray quote, empty ids.
    ok = '1,2025-01-02T03:04:05,,7,"Doe, ""J""",F,M1,2,10.50,upi'
    rows = [
        (1, "f", 1, "﻿" + HEADER),
        (2, "f", 2, ok + "\r\r"),
        (3, "f", 3, ""),
        (4, "f", 4, HEADER),
        (5, "f", 5, "2,2025-02-30 01:00:00,1,1,a,b,c,1,1.0,x"),
        (6, "f", 6, '3,2025-01-02 03:04:05,1,1,a,b,c,1,"1,5",x'),
        (7, "f", 7, '4,2025-01-02 03:04:05,1,1,a"b,b,c,1,1.5,x'),
        (8, "f", 8, "5,2025-01-02 03:04:05,x,1,a,b,c,1,1.5,x"),
        (9, "f", 9, "\r"),
        (10, "f", 10, ",2025-01-02 03:04:05,1,1,a,b,c,1,1.5,x"),
        (11, "f", 11, "6,2025-01-02 03:04:05,1,1,,,,1,1.5,"),
    ]
    df = spark.createDataFrame(rows, schemas.SALE_CSV_LINES)
    good, bad = csv_lines.parse_sale_lines(df)
    g = good.collect()
    assert len(g) == 2
    first = next(r for r in g if r.line_id == 2)
    assert first.customer_name == 'Doe, "J"' and first.store_id is None and first.price == 10.5
    empties = next(r for r in g if r.line_id == 11)
    assert (empties.customer_name, empties.gender, empties.mobile_model, empties.payment) == (None,) * 4
    reasons = {r.line_id: r.reason for r in bad.collect()}
    assert set(reasons) == {5, 6, 7, 8, 10}
    assert "store_id" in reasons[8] and "sold_at" in reasons[5] and "sale_ref" in reasons[10]


def test_csv_ingest_job_writes_both_tables(spark, sf001, scratch):
    target = f"{scratch}/csv"
    good = ingest.csv_sales_ingest(spark, sf001, target=target)
    q = read_path(spark, f"{target}_quarantine")
    lines = read_table(spark, sf001, "sale_csv_lines")
    skipped = lines.count() - good.count() - q.count()
    assert good.count() > 0 and q.count() > 0 and skipped > 0
    assert set(q.columns) == {"line_id", "file_name", "line_no", "line", "reason"}


def test_daily_ingest_report(spark, sf001, scratch):
    rows = {r.source: r for r in ingest.daily_ingest_job(spark, sf001, warehouse=f"{scratch}/wh").collect()}
    sales = read_table(spark, sf001, "phone_sales")
    assert rows["till"].rows_landed == sales.where("load_id = 59").count()
    assert rows["manual_entries"].rows_landed == read_table(spark, sf001, "manual_entries").count()
    assert rows["store_csv"].rows_quarantined > 0


def _land(sales, folder, loads):
    for k in loads:
        sales.where(F.col("load_id") == k).coalesce(1).write.mode("overwrite").parquet(f"{folder}/load={k:05d}")


def test_stream_copy_rerun_and_resume(spark, sf0001, scratch):
    sales = read_table(spark, sf0001, "phone_sales")
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    source = f"{landing}/*/*.parquet"
    _land(sales, landing, range(0, 10))
    jobs.stream_table_copy(spark, source, sink, ckpt, max_files_per_trigger=3)
    first = spark_rows(read_path(spark, sink, schemas.SALES).select(schemas.SALES_COLUMNS))
    assert_same_bag(first, spark_rows(sales.where("load_id < 10")))
    jobs.stream_table_copy(spark, source, sink, ckpt)
    assert_same_bag(spark_rows(read_path(spark, sink, schemas.SALES).select(schemas.SALES_COLUMNS)), first)
    _land(sales, landing, range(10, 20))
    jobs.stream_table_copy(spark, source, sink, ckpt, max_files_per_trigger=4)
    after = read_path(spark, sink, schemas.SALES).select(schemas.SALES_COLUMNS)
    assert_same_bag(spark_rows(after), spark_rows(sales.where("load_id < 20")))


def test_stream_clean_ingest_restart(spark, sf0001, scratch):
    sales = read_table(spark, sf0001, "phone_sales")
    landing = f"{scratch}/landing"
    source = f"{landing}/*/*.parquet"
    args = (f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/ckpt")
    _land(sales, landing, range(0, 30))
    jobs.stream_validated_ingest(spark, source, *args, max_files_per_trigger=7)
    _land(sales, landing, range(30, 60))
    jobs.stream_validated_ingest(spark, source, *args, max_files_per_trigger=9)
    jobs.stream_validated_ingest(spark, source, *args)
    clean = jobs.read_batched(spark, args[0], schemas.SALES)
    bad = jobs.read_batched(spark, args[1], schemas.SALES)
    assert_same_bag(spark_rows(clean), spark_rows(quality.clean_sales(sales)))
    assert_same_bag(spark_rows(clean.unionByName(bad)), spark_rows(sales))


def test_stream_csv_ingest_any_batching(spark, sf001, scratch):
    lines = read_table(spark, sf001, "sale_csv_lines")
    landing = f"{scratch}/landing"
    lines.repartitionByRange(9, "line_id").write.parquet(landing)
    n_files = len([f for f in os.listdir(landing) if f.endswith(".parquet")])
    assert n_files > 1
    args = (f"{scratch}/good", f"{scratch}/bad", f"{scratch}/ckpt")
    jobs.stream_csv_ingest(spark, landing, *args, max_files_per_trigger=2)
    good, bad = csv_lines.parse_sale_lines(lines)
    assert_same_bag(spark_rows(jobs.read_batched(spark, args[0], schemas.CSV_SALES)), spark_rows(good))
    assert_same_bag(spark_rows(jobs.read_batched(spark, args[1], schemas.CSV_QUARANTINE)), spark_rows(bad))


def _forget_last_commit(checkpoint):
    # Simulates a stop after the batch's output was written but before the
    # checkpoint recorded the batch as committed.
    commits = sorted((int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()))
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    return commits[-1]


def test_copy_survives_stop_before_commit(spark, sf0001, scratch):
    sales = read_table(spark, sf0001, "phone_sales")
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    source = f"{landing}/*/*.parquet"
    _land(sales, landing, range(0, 12))
    jobs.stream_table_copy(spark, source, sink, ckpt, max_files_per_trigger=5)
    _forget_last_commit(ckpt)
    _land(sales, landing, range(12, 20))
    jobs.stream_table_copy(spark, source, sink, ckpt, max_files_per_trigger=5)
    got = read_path(spark, sink, schemas.SALES).select(schemas.SALES_COLUMNS)
    assert_same_bag(spark_rows(got), spark_rows(sales.where("load_id < 20")))


def test_split_sinks_survive_stop_before_commit(spark, sf0001, scratch):
    sales = read_table(spark, sf0001, "phone_sales")
    landing = f"{scratch}/landing"
    source = f"{landing}/*/*.parquet"
    args = (f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/ckpt")
    _land(sales, landing, range(0, 15))
    jobs.stream_validated_ingest(spark, source, *args, max_files_per_trigger=4)
    _forget_last_commit(args[2])
    jobs.stream_validated_ingest(spark, source, *args, max_files_per_trigger=4)
    clean = jobs.read_batched(spark, args[0], schemas.SALES)
    bad = jobs.read_batched(spark, args[1], schemas.SALES)
    assert_same_bag(spark_rows(clean.unionByName(bad)), spark_rows(sales.where("load_id < 15")))


def test_daily_ingest_rerun_adds_nothing(spark, sf0001, scratch):
    import datetime as dt


    wh = f"{scratch}/wh"
    at = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    first = {r.source: r.rows_landed for r in ingest.daily_ingest_job(spark, sf0001, warehouse=wh, run_at=at).collect()}
    before = spark_rows(bronze_table.read_bronze(spark, f"{wh}/bronze_sales"))
    again = {r.source: r.rows_landed for r in ingest.daily_ingest_job(spark, sf0001, warehouse=wh, run_at=at).collect()}
    assert first == again
    assert_same_bag(spark_rows(bronze_table.read_bronze(spark, f"{wh}/bronze_sales")), before)
    audit = bronze_table.read_audit(spark, f"{wh}/bronze_sales_loads")
    assert audit.count() == audit.select("load_id").distinct().count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_ingest_matches_reference_sql(spark, data_root, duck, duck_odd, folder):
    con = duck if folder == "sf0.01" else duck_odd
    good = ingest.csv_sales_ingest(spark, f"{data_root}/{folder}")
    assert_matches_sql(good, con, csv_lines.CSV_SALES_INGEST_SQL)
    assert_matches_sql(streams.stream_csv_ingest(spark, f"{data_root}/{folder}"), con, csv_lines.CSV_SALES_INGEST_SQL)


def test_daily_ingest_matches_reference_sql(spark, sf001, duck, scratch):
    assert_matches_sql(ingest.daily_ingest_job(spark, sf001, warehouse=f"{scratch}/wh"), duck, ingest.DAILY_INGEST_JOB_SQL)


def test_daily_runs_land_every_row_once(spark, sf0001, scratch):
    wh = f"{scratch}/warehouse"
    for load_id in (57, 58, 59, 58):
        ingest.daily_ingest_job(spark, sf0001, load_id=load_id, warehouse=wh)
    landed = bronze_table.read_landed(spark, f"{wh}/bronze_sales").groupBy("landed_from").count()
    counts = {r["landed_from"]: r["count"] for r in landed.collect()}
    good, _ = csv_lines.parse_sale_lines(read_table(spark, sf0001, "sale_csv_lines"))
    assert counts["till"] == read_table(spark, sf0001, "phone_sales").where("load_id in (57, 58, 59)").count()
    assert counts["store_csv"] == good.count()
    assert counts["manual_entries"] == read_table(spark, sf0001, "manual_entries").count()


def test_csv_fields_of_any_length_and_line_breaks(spark):
    # Made-up export lines: very long fields, many commas and line-break characters inside quotes.
    name = "a\u2028b\rc\u0085d" + "x" * 100_000 + '""' * 20_000
    good_line = f'9001,2024-05-01T10:00:00,1,2,"{name}",F,M1,1,10.5,card'
    lines = [(1, "f", 1, csv_lines.HEADER), (2, "f", 2, good_line), (3, "f", 3, "," * 100_000)]
    table = spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")
    good, bad = csv_lines.parse_sale_lines(table)
    assert [r["customer_name"] for r in good.collect()] == [name.replace('""', '"')]
    assert bad.count() == 1
