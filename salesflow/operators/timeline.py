"""Sales and predictions of each customer, put on one line of time.

A question such as "which sale came last before this prediction" or "how much was spent in
the 30 days up to this sale" would pair every row of a customer with many others. Here both
sides become events, sorted once per customer, and a running value along the
line answers them all:

* what enters a period adds its value when it enters and takes it back when it leaves;
* what is asked for reads the running value at its own time.

Work therefore grows with the rows, not with the pairs. A customer with very many rows
(the walk-in account) is cut into slices of time that run as separate tasks, and each slice
starts from what the slices before it add up to.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.joins import ROWS_PER_TASK, hot_keys, value_per_key
from salesflow.operators.quality import LATEST_SALE_VERSIONS_SQL, latest_sale_versions
from salesflow.session import checkpointed

DAY = 86_400_000_000  # microseconds; days here always have 24 hours


def time_slices(events: DataFrame, key: str, at: str, rows_per_slice: int = ROWS_PER_TASK) -> tuple[Column, bool]:
    """Number of the time slice of an event, and whether any key has more than one.

    Only keys with at least a hundredth of all rows are counted out, so at most a hundred are cut.
    """
    many = {k: math.ceil(n / rows_per_slice) for k, n in hot_keys(events, key).items() if n > rows_per_slice}
    if not many:
        return F.lit(0).cast("bigint"), False
    first, last = events.agg(F.min(at), F.max(at)).first()
    width = value_per_key(events, key, {k: max(1, (last - first) // n) for k, n in many.items()})
    return F.coalesce(F.floor((F.col(at) - F.lit(first)) / width), F.lit(0)).cast("bigint"), True


def running_values(
    events: DataFrame,
    key: str,
    order: list[str],
    sums: tuple[str, ...] = (),
    latest: tuple[str, ...] = (),
    rows_per_slice: int = ROWS_PER_TASK,
) -> DataFrame:
    """``events`` with running values per key in place of its value columns.

    ``order`` names the time (an integer) and further columns that order events of one
    time. Each event sees those before it and those equal to it in ``order``.
    ``sums`` are added up. Columns in ``latest`` are times, or structs that begin with their time; the
    latest one so far is kept.
    """
    at = order[0]
    number, cut = time_slices(events, key, at, rows_per_slice)
    sliced = events.withColumn("_slice", number)
    total = {c: F.sum(c) for c in sums} | {c: F.max(c) for c in latest}
    so_far = Window.partitionBy(key, "_slice").orderBy(*order)
    running = sliced.withColumns({c: value.over(so_far) for c, value in total.items()})
    if not cut:
        return running.drop("_slice")
    # One row per slice of a large key, and one per other key.
    slices = sliced.groupBy(key, "_slice").agg(*[value.alias(c) for c, value in total.items()])
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(key, "_slice", *[value.over(earlier).alias(f"_before_{c}") for c, value in total.items()])
    carried = carried.where(" OR ".join(f"_before_{c} IS NOT NULL" for c in total))
    joined = running.join(carried, [key, "_slice"], "left")
    added = {c: F.coalesce(F.col(c) + F.col(f"_before_{c}"), F.col(c), F.col(f"_before_{c}")) for c in sums}
    kept = {c: F.coalesce(c, f"_before_{c}") for c in latest}
    return joined.withColumns(added | kept).drop("_slice", *[f"_before_{c}" for c in total])


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """Each logged prediction once; rows with one ``prediction_id`` are copies."""
    return predictions.dropDuplicates(["prediction_id"])


def last_sale_before(sales: DataFrame, predictions: DataFrame, rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """Each prediction with the customer's last sale strictly before it, or NULLs.

    Of sales at one time the greatest ``sale_id`` is the last. Returns count as sales.
    """
    sale = F.struct("sold_at", "sale_id", "mobile_model", "price")
    logged = F.struct("prediction_id", "scored_at", "score")
    known = latest_sale_versions(sales).where("customer_id IS NOT NULL AND sold_at IS NOT NULL")
    sold = known.select("customer_id", F.unix_micros("sold_at").alias("at"), sale.alias("sale"))
    asked = distinct_predictions(predictions).select(
        F.col("shopper_id").alias("customer_id"), F.unix_micros("scored_at").alias("at"), logged.alias("asked")
    )
    events = checkpointed(sold.unionByName(asked, allowMissingColumns=True).withColumn("is_sale", F.col("asked").isNull()))
    # At one time predictions come first, so they don't see that time's sales.
    seen = running_values(events, "customer_id", ["at", "is_sale"], latest=("sale",), rows_per_slice=rows_per_slice)
    return seen.where("NOT is_sale").select(
        "asked.prediction_id",
        F.col("customer_id").alias("shopper_id"),
        "asked.scored_at",
        "asked.score",
        F.col("sale.sale_id").alias("last_sale_id"),
        F.col("sale.sold_at").alias("last_sold_at"),
        F.col("sale.mobile_model").alias("last_model"),
        F.col("sale.price").alias("last_price"),
    )


def purchases_after(
    sales: DataFrame, predictions: DataFrame, days: int = 30, rows_per_slice: int = ROWS_PER_TASK
) -> DataFrame:
    """Per model version and predicted class: predictions, and purchases in the ``days`` after them.

    A purchase counts for predictions made up to ``days`` before it, so it enters the line
    that early and leaves at its own time. Predictions whose period isn't over by the latest sale are left out.
    """
    period = days * DAY
    sold = checkpointed(latest_sale_versions(sales).select("customer_id", F.unix_micros("sold_at").alias("at"), "units_sold"))
    end = sold.agg(F.max("at")).first()[0]
    steps = F.inline(F.array(
        F.struct((F.col("at") - period).alias("at"), F.lit(1).cast("bigint").alias("purchases")),
        F.struct("at", F.lit(-1).cast("bigint").alias("purchases")),
    ))
    bought = sold.where("customer_id IS NOT NULL AND at IS NOT NULL AND units_sold > 0").select("customer_id", steps)
    asked = distinct_predictions(predictions).select(
        F.col("shopper_id").alias("customer_id"),
        F.unix_micros("scored_at").alias("at"),
        F.struct("model_version", "predicted").alias("asked"),
    )
    complete = asked.where(F.col("at") + period <= F.lit(end))
    events = checkpointed(bought.unionByName(complete, allowMissingColumns=True))
    counted = running_values(events, "customer_id", ["at"], sums=("purchases",), rows_per_slice=rows_per_slice)
    followed = counted.where("asked IS NOT NULL").select("asked.*", F.coalesce("purchases", F.lit(0)).alias("purchases"))
    return followed.groupBy("model_version", "predicted").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("purchases") > 0).alias("converted"),
        F.sum("purchases").alias("purchases"),
        (F.count_if(F.col("purchases") > 0) / F.count(F.lit(1))).alias("conversion_rate"),
    )


def rolling_spend(sales: DataFrame, days: int = 30, rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """At every sale, the customer's number of sales and spend in the ``days`` up to it, itself included.

    Spend is summed in decimals, exact to the cent, so taking back what leaves the period leaves no trace.
    """
    known = latest_sale_versions(sales).where("customer_id IS NOT NULL AND sold_at IS NOT NULL")
    price = F.coalesce(F.col("price").try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    at, one = F.unix_micros("sold_at"), F.lit(1).cast("bigint")
    steps = F.inline(F.array(
        F.struct(at.alias("at"), one.alias("sales"), price.alias("spend"), F.lit(True).alias("entered")),
        F.struct((at + days * DAY).alias("at"), (-one).alias("sales"), (-price).alias("spend"), F.lit(False).alias("entered")),
    ))
    events = checkpointed(known.select("sale_id", "customer_id", "sold_at", steps))
    held = running_values(events, "customer_id", ["at"], sums=("sales", "spend"), rows_per_slice=rows_per_slice)
    return held.where("entered").select(
        "sale_id",
        "customer_id",
        "sold_at",
        F.col("sales").alias(f"sales_{days}d"),
        F.col("spend").cast("double").alias(f"spend_{days}d"),
    )


def label_by_purchases(
    predictions: DataFrame, purchases: DataFrame, days: int = 30, wait_days: int = 60, rows_per_slice: int = ROWS_PER_TASK
) -> DataFrame:
    """``predictions`` with ``first_purchase``, the time of the first sale in the ``days`` after each, or NULL.

    ``predictions`` has customer_id, prediction_id and ``at``; ``purchases`` has customer_id, ``at`` and
    ``ingested``; times are in microseconds. A sale counts for a prediction only if it was
    ingested within ``wait_days`` of it.

    Prompt sales, ingested so soon that this always holds, need no pairs: only the next one matters.
    Of the few others, those before a prediction's next prompt sale can still come first. They
    meet the prediction in a join on that next sale, so a busy customer's rows spread over many small groups.
    """
    period, wait = days * DAY, wait_days * DAY
    # The line runs backwards in time, so the latest value so far is the next sale.
    back, prompt = (-F.col("at")).alias("back"), F.col("ingested") - F.col("at") <= wait - period
    sold = purchases.where(F.col("ingested") - F.col("at") < wait).select(
        "customer_id", back, F.when(~prompt, F.col("ingested")).alias("ingested"), F.when(prompt, back).alias("next"),
        F.when(prompt, 1).otherwise(2).alias("kind"),
    )
    details = F.struct(*[c for c in predictions.columns if c not in ("customer_id", "at")])
    asked = predictions.select("customer_id", back, details.alias("asked"), F.lit(0).alias("kind"))
    events = checkpointed(sold.unionByName(asked, allowMissingColumns=True))
    # At one time predictions come first, so they don't see that time's sales.
    seen = running_values(events, "customer_id", ["back", "kind"], latest=("next",), rows_per_slice=rows_per_slice)
    next_at = F.coalesce(-F.col("next"), F.lit(2**63 - 1)).alias("next_at")
    # Prompt sales have done their part. The rest is read three times, so it is stored instead of sorting all events again.
    rest = checkpointed(seen.where("kind <> 1").select("customer_id", next_at, "back", "ingested", "asked"))
    late = rest.where("asked IS NULL").select("customer_id", "next_at", (-F.col("back")).alias("late_at"), "ingested")
    waiting = rest.where("asked IS NOT NULL").select("customer_id", "next_at", (-F.col("back")).alias("at"), "asked.*")
    at = F.col("at")
    in_time = (F.col("late_at") > at) & (F.col("late_at") - period <= at) & (F.col("ingested") - wait <= at)
    came_late = (
        waiting.join(late, ["customer_id", "next_at"]).where(in_time)
        .groupBy("prediction_id").agg(F.min("late_at").alias("late_at"))
    )
    next_in_period = F.when(F.col("next_at") - period <= at, F.col("next_at"))
    found = waiting.withColumn("next_at", next_in_period).join(came_late, "prediction_id", "left")
    return found.select(*predictions.columns, F.least("next_at", "late_at").alias("first_purchase"))


# Reference SQL: each prediction with the last sale before it.
LAST_SALE_BEFORE_PREDICTION_SQL = f"""
WITH s AS (SELECT customer_id, sold_at, max({{'id': sale_id, 'model': mobile_model, 'price': price}}) AS last
           FROM ({LATEST_SALE_VERSIONS_SQL}) WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL)
SELECT p.prediction_id, p.shopper_id, p.scored_at, p.score, s.last['id'] AS last_sale_id, s.sold_at AS last_sold_at,
       s.last['model'] AS last_model, s.last['price'] AS last_price
FROM (SELECT DISTINCT * FROM prediction_log) p
ASOF LEFT JOIN s ON p.shopper_id = s.customer_id AND p.scored_at > s.sold_at
"""

# Reference SQL: purchases within 30 days after predictions.
PURCHASES_AFTER_PREDICTION_SQL = f"""
WITH s AS ({LATEST_SALE_VERSIONS_SQL}),
f AS (SELECT p.prediction_id, p.model_version, p.predicted, count(s.sale_id) AS n
      FROM (SELECT DISTINCT * FROM prediction_log) p
      LEFT JOIN s ON s.customer_id = p.shopper_id AND s.units_sold > 0 AND s.sold_at > p.scored_at
                 AND s.sold_at <= p.scored_at + INTERVAL 720 HOURS
      WHERE p.scored_at + INTERVAL 720 HOURS <= (SELECT max(sold_at) FROM s)
      GROUP BY ALL)
SELECT model_version, predicted, count(*) AS predictions, count(*) FILTER (n > 0) AS converted,
       CAST(sum(n) AS BIGINT) AS purchases, count(*) FILTER (n > 0) / count(*) AS conversion_rate
FROM f GROUP BY ALL
"""

# Reference SQL: sales and spend of each customer over the 30 days up to every sale.
ROLLING_CUSTOMER_SPEND_SQL = f"""
SELECT sale_id, customer_id, sold_at, count(*) OVER w AS sales_30d,
       CAST(coalesce(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(18, 2)) END) OVER w, 0) AS DOUBLE) AS spend_30d
FROM ({LATEST_SALE_VERSIONS_SQL}) WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY epoch_us(sold_at)
             RANGE BETWEEN 30 * 86400000000 - 1 PRECEDING AND CURRENT ROW)
"""
