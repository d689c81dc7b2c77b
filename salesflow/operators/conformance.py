"""Conforming typed values to reference tables.

Tills type model names freely: case, leading, trailing and repeated white
space (including no-break spaces) vary. ``model_key`` folds those
differences away, and ``canonical_models`` maps every typed spelling to its
catalog entry through that key, listing spellings that match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as typed at the tills: ASCII white space and the no-break spaces.
_SPACE = "[\\s\\u00A0\\u2007\\u202F]+"


def model_key(column: str) -> Column:
    """Case-folded model text with white space runs collapsed and trimmed."""
    collapsed = F.regexp_replace(F.col(column), _SPACE, " ")
    return F.lower(F.regexp_replace(collapsed, "^ | $", ""))


def canonical_models(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct typed model: its catalog name, brand and tier, or NULLs.

    Typed spellings are aggregated first (one row per spelling, counted
    map-side), so the join with the catalog is between two small tables.
    Columns: mobile_model, model_name, brand, tier, matched, sale_rows.
    """
    typed = (
        sales.where(F.col("mobile_model").isNotNull())
        .groupBy("mobile_model")
        .agg(F.count(F.lit(1)).alias("sale_rows"))
        .withColumn("_key", model_key("mobile_model"))
    )
    keyed = catalog.withColumn("_key", model_key("model_name")).groupBy("_key").agg(
        F.min(F.struct("model_name", "brand", "tier")).alias("_c")
    )
    return typed.join(keyed, "_key", "left").select(
        "mobile_model",
        F.col("_c.model_name").alias("model_name"),
        F.col("_c.brand").alias("brand"),
        F.col("_c.tier").alias("tier"),
        F.col("_c").isNotNull().alias("matched"),
        "sale_rows",
    )


def key_sql(column: str) -> str:
    """``model_key`` as DuckDB SQL."""
    collapsed = f"regexp_replace({column}, '[\\s\\x{{00A0}}\\x{{2007}}\\x{{202F}}]+', ' ', 'g')"
    return f"lower(regexp_replace({collapsed}, '^ | $', '', 'g'))"


# Reference SQL: every typed model spelling with its catalog entry.
CANONICAL_MODELS_SQL = f"""
WITH t AS (SELECT mobile_model, count(*) AS sale_rows, {key_sql('mobile_model')} AS k
           FROM phone_sales WHERE mobile_model IS NOT NULL GROUP BY mobile_model),
     c AS (SELECT {key_sql('model_name')} AS k, min(model_name) AS model_name FROM phone_models GROUP BY 1),
     c2 AS (SELECT c.k, c.model_name, p.brand, p.tier FROM c JOIN phone_models p ON p.model_name = c.model_name)
SELECT t.mobile_model, c2.model_name, c2.brand, c2.tier, c2.model_name IS NOT NULL AS matched,
       CAST(t.sale_rows AS BIGINT) AS sale_rows
FROM t LEFT JOIN c2 ON t.k = c2.k
"""
