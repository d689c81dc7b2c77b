"""Subtotals against SQL, summaries against exact figures, and name matching against all pairs."""

import bisect
import itertools
import random
import re
import unicodedata
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.operators import names, subtotals, summaries
from salesflow.plans import silver
from salesflow.sources.tables import read_table
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subtotals(spark, data_root, duck, duck_odd, folder):
    con = duck if folder == "sf0.01" else duck_odd
    assert_matches_sql(silver.sales_subtotals(spark, f"{data_root}/{folder}"), con, subtotals.SALES_SUBTOTALS_SQL)


def test_subtotals_do_not_repeat_rows_per_grouping(spark):
    sales = spark.createDataFrame(
        [(1, 1, datetime(2024, 1, 5), 7, 10.0), (1, 2, datetime(2024, 2, 5), 7, 5.0), (2, 1, None, 8, 1.0), (None, 1, datetime(2024, 1, 9), None, 2.0)],
        "store_id long, model_id long, sold_at timestamp, customer_id long, price double",
    )
    stores = spark.createDataFrame([(1, "North"), (2, "South")], "store_id long, region string")
    catalog = spark.createDataFrame([(1, "Aurelo"), (2, "Norvik")], "model_id long, brand string")
    found = subtotals.sales_subtotals(sales, stores, catalog)
    assert "Expand" not in found._jdf.queryExecution().toString()
    rows = {tuple(r)[:6]: (r.revenue, r.customers) for r in found.collect()}
    assert rows[None, None, None, True, True, True] == (18.0, 2)
    assert rows["North", None, None, False, True, True] == (15.0, 1)
    assert rows[None, None, None, False, True, True] == (2.0, 0)
    assert subtotals.sales_subtotals(sales.limit(0), stores, catalog).count() == 0


def test_subtotals_count_each_customer_once_per_group(spark):
    """Made-up sales, some without a customer, store, model or time, against sets of customers."""
    rng = random.Random(3)
    rows = [
        (rng.choice([1, 2, 3, 9, None]), rng.choice([1, 2, 3, 9, None]), rng.choice([None, datetime(2024, 1, 5), datetime(2024, 2, 5)]),
         rng.choice([None, *range(12), 2**40]), rng.choice([None, float("nan"), 1.25, -3.0]))
        for _ in range(300)
    ]
    regions, brands = {1: "North", 2: "South", 3: None}, {1: "Aurelo", 2: "Norvik", 3: "Aurelo"}
    found = subtotals.sales_subtotals(
        spark.createDataFrame(rows * 2, "store_id long, model_id long, sold_at timestamp, customer_id long, price double"),
        spark.createDataFrame(list(regions.items()), "store_id long, region string"),
        spark.createDataFrame(list(brands.items()), "model_id long, brand string"),
    )
    expected = defaultdict(lambda: [0.0, set()])
    for store, model, sold_at, customer, price in rows:
        place = (regions.get(store), brands.get(model), sold_at and f"{sold_at:%Y-%m}")
        for summed in itertools.product([False, True], repeat=3):
            group = expected[(*(None if s else p for p, s in zip(place, summed)), *summed)]
            group[0] += 2 * price if price and price == price else 0
            group[1] |= {customer} - {None}
    assert {tuple(r)[:6]: tuple(r)[6:] for r in found.collect()} == {k: (v, len(c)) for k, (v, c) in expected.items()}
    # The groupings are made from sums, without moving the customers again.
    assert "customer_id" not in found._jdf.queryExecution().toString()


def test_range_profiles_are_close_to_exact(spark, sf001):
    sales = read_table(spark, sf001, "phone_sales").select("load_id", "customer_id", "price").toPandas()
    rows = silver.load_range_profile(spark, sf001).collect()
    assert len(rows) == 60
    for r in rows:
        part = sales[sales.load_id.between(r.first_load_id, r.last_load_id)]
        assert r.customers == pytest.approx(part.customer_id.nunique(), rel=0.05)
        prices = sorted(part.price.dropna())
        for column, q in summaries.QUANTILES.items():
            below, at_most = bisect.bisect_left(prices, r[column]), bisect.bisect_right(prices, r[column])
            assert below <= (q + 0.02) * len(prices) and at_most >= (q - 0.02) * len(prices)


def test_new_loads_leave_stored_summaries_alone(spark, sf0001, scratch):
    sales, loads = read_table(spark, sf0001, "phone_sales"), read_table(spark, sf0001, "sales_loads")
    summaries.add_summaries(sales, loads.where("load_id < 20"), f"{scratch}/held")
    first = summaries.read_summaries(spark, f"{scratch}/held").collect()
    changed = sales.where("load_id >= 20")  # earlier loads can no longer be read
    held = summaries.add_summaries(changed, loads, f"{scratch}/held")
    assert held.count() == 60 and {r.load_id: r for r in first} == {r.load_id: r for r in held.where("load_id < 20").collect()}
    ranges = spark.createDataFrame([(0, 59), (70, 71)], "first_load_id long, last_load_id long")
    got = {r.first_load_id: r for r in summaries.profile_ranges(held, ranges).collect()}
    exact = sales.agg(F.count_distinct("customer_id")).first()[0]
    assert got[0].customers == pytest.approx(exact, rel=0.05)
    assert (got[70].customers, got[70].price_p50) == (0, None)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def fold(name):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name)).strip().lower()


def matched_by_all_pairs(entries, shoppers):
    known = defaultdict(set)
    for shopper_id, name in shoppers:
        known[fold(name)].add(shopper_id)
    found, seen = {}, {}
    for entry_id, typed in entries:
        name = fold(typed or "")
        if name not in seen:
            at = defaultdict(set)
            for other, ids in known.items() if name else ():
                if abs(len(name) - len(other)) <= 2:
                    at[distance(name, other)] |= ids
            nearest = min(at, default=9)
            ids = at[nearest] if nearest <= 2 else set()
            seen[name] = (nearest, len(ids), min(ids) if len(ids) == 1 else None) if ids else (None, 0, None)
        found[entry_id] = seen[name]
    return found


def test_names_match_as_all_pairs_do(spark, sf0001):
    """Registered names of the data, and typed ones with made-up errors."""
    shoppers = read_table(spark, sf0001, "shoppers").limit(300)
    people = [(r.shopper_id, r.full_name) for r in shoppers.collect()]
    typed = [None, " ", "Nobody At All", "x", "ab"]
    for nth, (_, name) in enumerate(people[:120]):
        cut = nth % len(name)
        typed += [name.upper() + " ", name[:cut] + name[cut + 1 :], name[:cut] + "qq" + name[cut:], "zz" + name[:-1]]
    typed += [unicodedata.normalize("NFD", "Zoë Øster"), people[0][1]]
    rows = [(i, None, t, None, None, None, None, None, "clerk") for i, t in enumerate(typed)]
    entries = spark.createDataFrame(rows, schemas.MANUAL_ENTRIES)
    got = names.match_shopper_names(entries, spark.createDataFrame(shoppers.collect() * 2, schemas.SHOPPERS)).collect()
    assert {r.entry_id: (r.distance, r.candidates, r.shopper_id) for r in got} == matched_by_all_pairs(enumerate(typed), people)
    assert len(got) == len(typed)
