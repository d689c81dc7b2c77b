"""One sales table from tills, store CSV exports and hand-keyed entries.

Each source repeats sales in its own way: tills re-send corrected versions, exports
repeat lines, and entries are keyed in twice. Every real sale is kept once, with
the catalog model that its typed model names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.expressions import utc_wall_clock
from salesflow.operators.conformance import key_sql, model_key
from salesflow.operators.quality import LATEST_SALE_VERSIONS_SQL, latest_sale_versions
from salesflow.sources.csv_lines import CSV_SALES_INGEST_SQL

COLUMNS = ["source", "source_id", "sold_at", "store_id", "customer_id", "model_id", "units", "price"]


def unified_sales(till: DataFrame, exported: DataFrame, entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per sale: the latest till version, the first export line, the first of equal entries.

    Repeats collapse in aggregates, which combine before the shuffle. A model that
    matches no catalog entry gives a NULL ``model_id``; other values stay as they are.
    """
    latest = latest_sale_versions(till).select(
        F.lit("till").alias("source"), F.col("sale_id").alias("source_id"), "sold_at", "store_id", "customer_id",
        "mobile_model", F.col("units_sold").alias("units"), "price",
    )
    line = F.struct("line_id", "sold_at", "store_id", "customer_id", "mobile_model", "units", "price")
    first_lines = exported.groupBy("sale_ref").agg(F.min(line).alias("line")).select(
        F.lit("csv").alias("source"), F.col("sale_ref").alias("source_id"), "line.*"
    )
    typed_in = entries.groupBy([c for c in entries.columns if c != "entry_id"]).agg(F.min("entry_id").alias("source_id"))
    keyed = typed_in.select(
        F.lit("manual").alias("source"), "source_id", F.col("entered_at").alias("sold_at"), "store_id",
        F.lit(None).cast("bigint").alias("customer_id"), F.col("model").alias("mobile_model"),
        F.col("quantity").alias("units"), F.col("price").cast("double").alias("price"),
    )
    sales = latest.unionByName(first_lines.drop("line_id")).unionByName(keyed)
    models = catalog.groupBy(model_key("model_name").alias("model_key")).agg(
        F.min(F.struct("model_name", "model_id"))["model_id"].alias("model_id")
    )
    return sales.withColumn("model_key", model_key("mobile_model")).join(models, "model_key", "left").select(COLUMNS)


def monthly_brand_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue, units, share of the month and growth over the month before, per UTC month and brand.

    Sales are summed per month and model before the catalog is joined. Revenue is
    summed in decimals, so it is exact to the cent; NULL and NaN prices are left out.
    """
    month = F.trunc(utc_wall_clock(sales, "sold_at"), "month")
    per_model = sales.where(F.col("sold_at").isNotNull()).groupBy(month.alias("first_day"), "model_id").agg(
        F.sum(F.col("price").try_cast("decimal(18,2)")).alias("revenue"), F.sum("units").alias("units")
    )
    brands = catalog.groupBy("model_id").agg(F.min("brand").alias("brand"))
    per_brand = per_model.join(brands, "model_id", "left").groupBy("first_day", "brand").agg(
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("revenue").alias("exact"),
    )
    in_month = F.sum("exact").over(Window.partitionBy("first_day")).cast("double")
    by_month = Window.partitionBy("brand").orderBy("first_day")
    follows = F.lag("first_day").over(by_month) == F.add_months("first_day", -1)
    before = F.when(follows, F.lag("revenue").over(by_month))
    return per_brand.select(
        F.date_format("first_day", "yyyy-MM").alias("month"),
        "brand",
        "revenue",
        "units",
        F.try_divide("revenue", in_month).alias("revenue_share"),
        (F.try_divide("revenue", before) - 1).alias("revenue_growth"),
    )


# Reference SQL: every sale of the three sources once, with its catalog model.
UNIFIED_SALES_SQL = f"""
WITH csv AS (SELECT * FROM ({CSV_SALES_INGEST_SQL})
             QUALIFY row_number() OVER (PARTITION BY sale_ref ORDER BY line_id) = 1),
manual AS (SELECT min(entry_id) AS entry_id, * EXCLUDE (entry_id) FROM manual_entries GROUP BY ALL),
s AS (
  SELECT 'till' AS source, sale_id AS source_id, sold_at, store_id, customer_id, mobile_model, units_sold AS units, price
  FROM ({LATEST_SALE_VERSIONS_SQL})
  UNION ALL SELECT 'csv', sale_ref, sold_at, store_id, customer_id, mobile_model, units, price FROM csv
  UNION ALL SELECT 'manual', entry_id, entered_at, store_id, NULL, model, quantity, CAST(price AS DOUBLE) FROM manual),
m AS (SELECT {key_sql('model_name')} AS k, arg_min(model_id, model_name) AS model_id FROM phone_models GROUP BY 1)
SELECT source, source_id, sold_at, store_id, customer_id, model_id, units, price
FROM s LEFT JOIN m ON {key_sql('mobile_model')} = m.k
"""

# Reference SQL: monthly sales per brand.
MONTHLY_BRAND_SALES_SQL = f"""
WITH b AS (
  SELECT date_trunc('month', sold_at) AS first_day, brand,
         coalesce(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(18, 2)) END), 0) AS revenue,
         CAST(coalesce(sum(units), 0) AS BIGINT) AS units
  FROM ({UNIFIED_SALES_SQL}) LEFT JOIN phone_models USING (model_id)
  WHERE sold_at IS NOT NULL GROUP BY 1, 2)
SELECT strftime(b.first_day, '%Y-%m') AS month, b.brand, CAST(b.revenue AS DOUBLE) AS revenue, b.units,
       CAST(b.revenue AS DOUBLE) / nullif(CAST(sum(b.revenue) OVER (PARTITION BY b.first_day) AS DOUBLE), 0) AS revenue_share,
       CAST(b.revenue AS DOUBLE) / nullif(CAST(p.revenue AS DOUBLE), 0) - 1 AS revenue_growth
FROM b LEFT JOIN b AS p ON p.first_day = b.first_day - INTERVAL 1 MONTH AND p.brand IS NOT DISTINCT FROM b.brand
"""
