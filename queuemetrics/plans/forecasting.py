"""Staffing forecast of daily offered calls per line of business.

The model is multiplicative: a LOB's recent level (its mean daily offered
calls over the last ``level_weeks`` weeks) times a weekday index (mean offered
on that weekday over the last ``season_weeks`` weeks, divided by the mean of
all days in that span). The long span keeps the weekday shape stable; the short
one follows the current volume. Every LOB's series runs to the fact's last
day, so a LOB that has gone quiet is forecast from its recent zeros. All steps
are group-bys over the dense daily series (LOBs x days), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fact_reports import daily_offered_series

HORIZON_DAYS = 28
LEVEL_WEEKS = 8
SEASON_WEEKS = 52


def _same_lob(left: DataFrame, right: DataFrame) -> Column:
    return left["lob"].eqNullSafe(right["_lob"])


def forecast_inputs(series: DataFrame, last_day: Column, level_weeks: int = LEVEL_WEEKS, season_weeks: int = SEASON_WEEKS) -> DataFrame:
    """Per LOB and weekday: the weekday index, the LOB's recent level and the days of history behind them."""
    season = series.where(F.col("row_date") > F.date_sub(last_day, 7 * season_weeks))
    by_lob = season.groupBy(F.col("lob").alias("_lob")).agg(
        F.avg("offered").alias("_season_mean"),
        F.avg(F.when(F.col("row_date") > F.date_sub(last_day, 7 * level_weeks), F.col("offered"))).alias("level"),
    )
    by_weekday = season.groupBy("lob", F.weekday("row_date").alias("weekday")).agg(
        F.avg("offered").alias("_weekday_mean"), F.count(F.lit(1)).alias("history_days")
    )
    joined = by_weekday.join(by_lob, _same_lob(by_weekday, by_lob)).drop("_lob")
    index = F.when(F.col("_season_mean") > 0, F.col("_weekday_mean") / F.col("_season_mean")).otherwise(F.lit(1.0))
    return joined.select("lob", "weekday", index.alias("weekday_index"), "level", "history_days")


def forecast_daily_offered(
    fact: DataFrame, horizon: int = HORIZON_DAYS, level_weeks: int = LEVEL_WEEKS, season_weeks: int = SEASON_WEEKS
) -> DataFrame:
    """Forecast offered calls per LOB for the ``horizon`` days after the fact's last day."""
    last_day = fact.select(F.max("row_date")).scalar()
    series = daily_offered_series(fact, through=last_day)
    inputs = forecast_inputs(series, last_day, level_weeks, season_weeks)
    future = (
        inputs.select(F.col("lob").alias("_lob"))
        .distinct()
        .select("_lob", F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, horizon))).alias("row_date"))
        .withColumn("_weekday", F.weekday("row_date"))
    )
    joined = future.join(inputs, _same_lob(inputs, future) & (future["_weekday"] == inputs["weekday"]), "left")
    return joined.select(
        F.col("_lob").alias("lob"),
        "row_date",
        F.datediff("row_date", last_day).alias("horizon"),
        (F.coalesce(F.col("level"), F.lit(0.0)) * F.coalesce(F.col("weekday_index"), F.lit(1.0))).alias("offered_forecast"),
        F.coalesce(F.col("history_days"), F.lit(0)).cast("long").alias("history_days"),
    )
