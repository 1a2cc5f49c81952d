"""Forecast hourly log volume from daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.times import HOUR, to_epoch_micros, to_micros, utc_day
from logweir.operators.aggregate import time_histogram
from logweir.operators.search import filter_time

# Hourly counts are clipped to the slot median plus this many Poisson standard deviations.
_SURGE_DEVIATIONS = 3
# Entry count at which a slot's own mean and the centered moving average are weighted equally.
_SMOOTHING_ENTRIES = 50


def forecast_hourly_volume(
    entries_df: DataFrame, start: datetime, train_end: datetime, end: datetime
) -> DataFrame:
    """Train on ``[start, train_end)`` and forecast hourly log volume for ``[train_end, end)``.

    The model estimates a seasonal level for each *slot*: an hour of the day on either weekdays or
    weekends. Spikes are clipped first so that attacks do not distort the baseline. Sparse slots are
    smoothed toward adjacent hours, which only matters for small networks. Entries are aggregated by
    hour in a single pass, so all later steps process only a few hundred rows.
    """
    hour_micros = to_micros(HOUR)
    counts_df = time_histogram(filter_time(entries_df, start, end), HOUR)
    hour_start = F.timestamp_micros("id")
    hourly_df = (
        entries_df.sparkSession.range(
            to_epoch_micros(start), to_epoch_micros(end), hour_micros, 1
        )
        .join(counts_df, hour_start == F.col("bucket_start"), "left")
        .select(
            hour_start.alias("hour_start"),
            F.zeroifnull("n_entries").alias("n_actual"),
            (F.weekday(utc_day(hour_start)) >= 5).alias("weekend"),
            F.pmod(F.col("id") / hour_micros, F.lit(24)).cast("int").alias("hour"),
            (F.col("id") < to_epoch_micros(train_end)).alias("known"),
        )
    )

    median = F.median("n_actual").over(Window.partitionBy("weekend", "hour"))
    clipped = F.least("n_actual", median + _SURGE_DEVIATIONS * F.sqrt(median + 1))
    moving_avg = F.avg("level").over(
        Window.partitionBy("weekend").orderBy("hour").rangeBetween(-1, 1)
    )
    slot_weight = F.col("n_seen") / (F.col("n_seen") + _SMOOTHING_ENTRIES)
    slot_levels_df = (
        hourly_df.filter("known")
        .withColumn("clipped", clipped)
        .groupBy("weekend", "hour")
        .agg(F.avg("clipped").alias("level"), F.sum("clipped").alias("n_seen"))
        .withColumn(
            "level", slot_weight * F.col("level") + (1 - slot_weight) * moving_avg
        )
    )
    # If the training data lacks weekdays or weekends, fall back to the other day type's level.
    levels_by_hour_df = slot_levels_df.groupBy("hour").agg(
        F.max(F.when(F.col("weekend"), F.col("level"))).alias("on_weekends"),
        F.max(F.when(~F.col("weekend"), F.col("level"))).alias("on_workdays"),
    )
    weekend_level = F.when(F.col("weekend"), F.col("on_weekends"))
    forecast = F.coalesce(weekend_level, "on_workdays", "on_weekends", F.lit(0.0))
    return (
        hourly_df.filter(~F.col("known"))
        .join(levels_by_hour_df, "hour", "left")
        .select("hour_start", "n_actual", forecast.alias("forecast"))
    )
