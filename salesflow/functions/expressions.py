"""Column expressions shared by the jobs; all JVM-side built-ins."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.linalg import VectorUDT


def utc_wall_clock(df: DataFrame, column: str) -> Column:
    """A timestamp column as its UTC wall-clock time (``timestamp_ntz``).

    Casting to ``timestamp_ntz`` gives the wall clock in the session time
    zone; converting from that zone to UTC makes the result independent of
    the session setting.
    """
    session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), F.col(column).cast("timestamp_ntz"))


def utc_month(df: DataFrame, column: str) -> Column:
    """Calendar month (UTC) of a timestamp as ``YYYY-MM``."""
    return F.date_format(utc_wall_clock(df, column), "yyyy-MM")


def quantity_rating(units: str = "units_sold") -> Column:
    """Rating from units bought: 3 for three or more, 2 for two, else 1.

    NULL, zero and negative quantities rate 1.
    """
    u = F.col(units)
    return F.when(u >= 3, 3).when(u == 2, 2).otherwise(1).cast("int")


def strictly_above(value: Column, bound: float) -> Column:
    """``value > bound`` where NULL and NaN are never above; never NULL."""
    return F.coalesce((value > F.lit(bound)) & ~F.isnan(value), F.lit(False))


def hash_unit_interval(seed: int, *cols: str) -> Column:
    """A reproducible pseudo-random number in [0, 1) from a seed and key columns.

    It depends only on the row's own key values, never on partitioning or
    row order.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1_000_000)).cast("double") / F.lit(1_000_000.0)


def as_double_array(df: DataFrame, column: str) -> Column:
    """An ML vector or numeric array column as ``array<double>``."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, VectorUDT):
        return vector_to_array(F.col(column))
    if isinstance(dtype, T.ArrayType):
        return F.col(column).cast("array<double>")
    raise TypeError(f"{column} is neither a vector nor an array")


def positive_class_probability(df: DataFrame, column: str = "probability") -> Column:
    """Element 1 (the positive class) of a probability vector, as a double.

    NULL when the vector is NULL or has fewer than two elements.
    """
    return F.get(as_double_array(df, column), 1)
