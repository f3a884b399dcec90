"""Checks and repairs over computed and served metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter.functions.calendar import hour_start
from bytemeter.operators.keys import null_safe_match
from bytemeter.schemas import (
    DIMENSION_OF_LABEL, HOURLY_ANTENNA, HOURLY_APP, HOURLY_USER, WINDOW_MICROS,
)


def dimension_totals(keyed_hourly: DataFrame) -> DataFrame:
    """Per hour: event count and the user, antenna and app byte sums.

    ``keyed_hourly`` is an hourly aggregate with (timestamp, type, value, events)
    where ``events`` counts the rows behind each key; every event has exactly
    one user key, so the user rows' counts add up to the hour's events.
    """
    def total(label):
        """Sum of the values of one label's rows."""
        return F.sum(F.when(F.col("type") == label, F.col("value")))

    return (keyed_hourly.groupBy("timestamp")
            .agg(F.sum(F.when(F.col("type") == HOURLY_USER, F.col("events"))).cast("long").alias("events"),
                 total(HOURLY_USER).alias("user_bytes"),
                 total(HOURLY_ANTENNA).alias("antenna_bytes"),
                 total(HOURLY_APP).alias("app_bytes")))


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Metric keys (grain, timestamp, type, id) stored more than once.

    ``tables`` maps a grain name to its metric table.  row_count counts the
    rows of the key, value_count its distinct non-null values; a key is
    conflicting when it holds more than one value.
    """
    union = None
    for grain, df in tables.items():
        part = df.select(F.lit(grain).alias("grain"), "timestamp", "type", "id", "value")
        union = part if union is None else union.unionByName(part)
    return (union.groupBy("grain", "timestamp", "type", "id")
                 .agg(F.count(F.lit(1)).alias("row_count"),
                      F.countDistinct("value").alias("value_count"))
                 .where(F.col("row_count") > 1)
                 .withColumn("conflicting", F.col("value_count") > 1))


def subscriber_conflicts(users: DataFrame) -> DataFrame:
    """Subscriber ids stored more than once, and whether their quotas disagree.

    Disagreement is more than one distinct quota, or a null beside a value.
    """
    return (users.groupBy("id")
                 .agg(F.count(F.lit(1)).alias("row_count"),
                      F.countDistinct("quota").alias("quota_count"),
                      F.max(F.col("quota").isNull().cast("int")).alias("has_null"),
                      F.max(F.col("quota").isNotNull().cast("int")).alias("has_value"))
                 .where(F.col("row_count") > 1)
                 .select("id", "row_count", "quota_count",
                         ((F.col("quota_count") > 1)
                          | ((F.col("has_null") == 1) & (F.col("has_value") == 1))).alias("conflicting")))


def truncate_to_hour(served: DataFrame) -> DataFrame:
    """Restamp every metric row with the start of its UTC hour; nothing merged or dropped."""
    return served.select(hour_start("timestamp").alias("timestamp"), "id", "value", "type")


def reconcile(computed: DataFrame, served: DataFrame) -> DataFrame:
    """Compare computed metric rows with served ones, key by key.

    Served rows are restamped to their hour and exact copies kept once; if a
    served key still has several values the greatest is compared.  status is
    ``missing`` (not served), ``extra`` (served, not computed), ``equal``
    (values match, null equal to null) or ``differs``.  Keys are matched
    null-safely with a full outer equi-join.
    """
    keys = ["timestamp", "type", "id"]
    served_keys = (truncate_to_hour(served).distinct()
                   .groupBy(*keys).agg(F.max("value").alias("served_value"))
                   .withColumn("_served", F.lit(True)))
    comp = computed.select(*keys, F.col("value").alias("computed_value"), F.lit(True).alias("_computed"))
    joined = comp.join(served_keys, null_safe_match(comp, served_keys, keys), "full_outer")
    status = (F.when(served_keys["_served"].isNull(), F.lit("missing"))
               .when(comp["_computed"].isNull(), F.lit("extra"))
               .when(F.col("computed_value").eqNullSafe(F.col("served_value")), F.lit("equal"))
               .otherwise(F.lit("differs")))
    return joined.select(*[F.coalesce(comp[k], served_keys[k]).alias(k) for k in keys],
                         "computed_value", "served_value", status.alias("status"))


def unified_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    """One long view over metric tables of several grains, naming each row's dimension.

    The dimension hides the two label spellings; an unknown or null label
    gives a null dimension.  Every row is kept.
    """
    dimension = None
    for name in dict.fromkeys(DIMENSION_OF_LABEL.values()):
        labels = [label for label, dim in DIMENSION_OF_LABEL.items() if dim == name]
        dimension = (F.when(F.col("type").isin(*labels), F.lit(name)) if dimension is None
                     else dimension.when(F.col("type").isin(*labels), F.lit(name)))
    union = None
    for grain, df in tables.items():
        part = df.select("timestamp", F.lit(grain).alias("grain"), dimension.alias("dimension"),
                         "id", "value", "type")
        union = part if union is None else union.unionByName(part)
    return union


def stream_vs_batch(streamed: DataFrame, batch: DataFrame, watermark_micros) -> DataFrame:
    """Compare streamed closed windows with batch windows over the same events.

    status ``equal`` when both rows exist with the same value, ``open`` when
    only the batch row exists and its window is not closed, else ``mismatch``.
    """
    keys = ["timestamp", "type", "id"]
    s = streamed.select(*keys, F.col("value").alias("stream_value"), F.lit(True).alias("_s"))
    b = batch.select(*keys, F.col("value").alias("batch_value"), F.lit(True).alias("_b"))
    joined = s.join(b, null_safe_match(s, b, keys), "full_outer")
    ts = F.coalesce(s["timestamp"], b["timestamp"])
    closed = (F.unix_micros(ts) + F.lit(WINDOW_MICROS)) <= watermark_micros
    status = (F.when(s["_s"].isNotNull() & b["_b"].isNotNull()
                     & F.col("stream_value").eqNullSafe(F.col("batch_value")), F.lit("equal"))
               .when(s["_s"].isNull() & ~F.coalesce(closed, F.lit(False)), F.lit("open"))
               .otherwise(F.lit("mismatch")))
    return joined.select(ts.alias("timestamp"), F.coalesce(s["type"], b["type"]).alias("type"),
                         F.coalesce(s["id"], b["id"]).alias("id"),
                         "stream_value", "batch_value", status.alias("status"))
