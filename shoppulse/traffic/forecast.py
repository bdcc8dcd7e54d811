"""A day-ahead forecast of hourly page views per category."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    lit,
    posexplode,
    unix_date,
)

from shoppulse.functions.time import HOUR, hour_of_day, time_bucket_start, utc_day
from shoppulse.plans.lineage import materialize
from shoppulse.shoppers.events import views

_HOURS = range(24)


def forecast_views(
    behaviors: DataFrame, day: date | None = None, decay: float = 0.25
) -> DataFrame:
    """Forecast hourly views for ``day`` (default: the latest day with views) from earlier days.

    The forecast is the shop's daily level times the category's share times the hour's share. Each
    share is computed over the full history to smooth out the noise of a single category and hour.
    The level is an exponentially weighted mean over days with views, where each calendar day has
    ``decay`` times the weight of the next.
    """
    counts = materialize(
        views(behaviors, "category_id", "ts")
        .groupBy(
            "category_id", utc_day("ts").alias("day"), hour_of_day("ts").alias("hour")
        )
        .agg(count("*").alias("pv"))
    )
    target_day = lit(day or counts.agg(F.max("day")).first()[0]).cast("date")
    history = counts.filter(col("day") < target_day)

    age = date_diff(history.select(F.max("day")).scalar(), "day")
    daily_views = (
        history.groupBy("day")
        .agg(F.sum("pv").alias("pv"))
        .withColumn("weight", F.pow(decay, age))
    )
    level = (
        daily_views.agg(F.sum(col("weight") * col("pv")) / F.sum("weight")).first()[0]
        or 0.0
    )
    views_by_hour = dict(history.groupBy("hour").sum("pv").collect())
    total_views = sum(views_by_hour.values()) or 1
    hour_levels = [level * views_by_hour.get(hour, 0) / total_views for hour in _HOURS]

    return (
        history.groupBy("category_id")
        .agg((F.sum("pv") / total_views).alias("share"))
        .select("*", posexplode(lit(hour_levels)).alias("hour", "hour_level"))
        .join(counts.filter(col("day") == target_day), ["category_id", "hour"], "left")
        .select(
            "category_id",
            time_bucket_start(unix_date(target_day) * 24 + col("hour") + 1, HOUR).alias(
                "window_end"
            ),
            (col("share") * col("hour_level")).alias("forecast_pv"),
            coalesce("pv", lit(0)).alias("actual_pv"),
        )
    )
