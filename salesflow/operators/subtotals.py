"""Sales by region, brand and month, with every subtotal and the grand total."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.expressions import utc_month
from salesflow.operators.unified import UNIFIED_SALES_SQL
from salesflow.session import checkpointed

DIMENSIONS = {"region": "all_regions", "brand": "all_brands", "month": "all_months"}
# Orders to sort by, each with the groupings it serves: those that keep its first n dimensions.
SORTED_GROUPINGS = {
    ("region", "brand", "month"): (0, 1, 2),
    ("brand", "month", "region"): (1, 2),
    ("month", "region", "brand"): (1, 2),
}


def _customers(kept: tuple[str, ...]) -> str:
    """Column with the customers counted for the grouping that keeps these dimensions."""
    return "_".join(["customers", *(d for d in DIMENSIONS if d in kept)])


def _group_sums(per_customer: DataFrame) -> DataFrame:
    """Per region, brand and month, figures that add up to those of every grouping.

    For each grouping, only the first of a customer's rows in a group counts the customer, so sums count nobody
    twice. ``per_customer`` is read again for each order, which keeps every task to one sort.
    """
    in_all = F.count("customer_id").alias(_customers(tuple(DIMENSIONS)))
    sums = [per_customer.groupBy(*DIMENSIONS).agg(F.sum("revenue").alias("revenue"), in_all)]
    for order, sizes in SORTED_GROUPINGS.items():
        marked = per_customer.where("customer_id IS NOT NULL").select("customer_id", *order)
        for n in sizes:
            in_group = Window.partitionBy("customer_id", *order[:n]).orderBy(*order[n:])
            marked = marked.withColumn(_customers(order[:n]), F.row_number().over(in_group) == 1)
        columns = [_customers(order[:n]) for n in sizes]
        sums.append(marked.groupBy(*DIMENSIONS).agg(*[F.count_if(c).alias(c) for c in columns]))
    return reduce(lambda some, more: some.unionByName(more, allowMissingColumns=True), sums)


def sales_subtotals(sales: DataFrame, stores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue and distinct customers for each subset of region, brand and UTC month.

    Sales are summed per customer, region, brand and month, so a large customer has no more rows than the report has
    groups. These rows are then held by customer: all groupings find a customer's rows in one place, and only
    small sums are moved for them. A total has NULL and a true ``all_`` flag where a sale without
    a region, brand or month has NULL and false.
    """
    regions = stores.groupBy("store_id").agg(F.min("region").alias("region"))
    brands = catalog.groupBy("model_id").agg(F.min("brand").alias("brand"))
    placed = sales.join(regions, "store_id", "left").join(brands, "model_id", "left")
    per_customer = placed.groupBy("region", "brand", utc_month(sales, "sold_at").alias("month"), "customer_id").agg(
        F.sum(F.col("price").try_cast("decimal(18,2)")).alias("revenue")
    )
    held = per_customer.repartition("customer_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = checkpointed(_group_sums(held))
    finally:
        held.unpersist()

    def totals(kept: tuple[str, ...]) -> DataFrame:
        keys = [(F.col(d) if d in kept else F.lit(None).cast(sums.schema[d].dataType)).alias(d) for d in DIMENSIONS]
        flags = [F.lit(d not in kept).alias(flag) for d, flag in DIMENSIONS.items()]
        return sums.groupBy(*keys, *flags).agg(
            F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum(_customers(kept)), F.lit(0)).alias("customers"),
        )

    return reduce(DataFrame.union, [totals(kept) for size in range(4) for kept in combinations(DIMENSIONS, size)])


# Reference SQL: the eight groupings of the silver sales table.
SALES_SUBTOTALS_SQL = f"""
WITH u AS (SELECT s.*, t.region, m.brand, strftime(s.sold_at, '%Y-%m') AS month
           FROM ({UNIFIED_SALES_SQL}) s LEFT JOIN stores t USING (store_id) LEFT JOIN phone_models m USING (model_id))
SELECT region, brand, month, grouping(region) = 1 AS all_regions, grouping(brand) = 1 AS all_brands,
       grouping(month) = 1 AS all_months,
       CAST(coalesce(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(18, 2)) END), 0) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM u GROUP BY CUBE (region, brand, month)
"""
