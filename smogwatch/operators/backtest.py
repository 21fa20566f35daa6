"""How far the six-hour forecasts were off, replayed over all history.

Time is cut into six-hour windows that end at ``as_of``.  The readings of one
window are the history of the forecast made at its end, and the next window's
readings are what that forecast is scored on.  So every reading is fitted once
and scored once, and all forecasts of all cities are made side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from smogwatch.functions.timefn import MICROS_PER_HOUR, hours_between, timestamp_lit, to_micros
from smogwatch.operators.forecast import (
    FORECAST_STEPS, MIN_ROWS, Z_80, fit_lines, fit_trend_models, line_at, trend_at,
)

KEYS = ("city", "origin")


def forecast_backtest(clean: DataFrame, as_of, min_rows: int = MIN_ROWS) -> DataFrame:
    """Per city and hour ahead: mean absolute errors and the share of readings within the 80% bands.

    A forecast needs ``min_rows`` readings, a null AQI included, and times that
    define a line.  Null and NaN values are neither fitted nor scored; repeated
    readings count.  A trend model that could not be fitted leaves the model
    columns to the others.
    """
    width = FORECAST_STEPS * MICROS_PER_HOUR
    time = F.unix_micros("recorded_at")
    readings = clean.where(F.col("city").isNotNull() & (F.col("recorded_at") < timestamp_lit(as_of))).select(
        "city", F.col("recorded_at").alias("ds"), F.when(~F.isnan("aqi_value"), F.col("aqi_value")).alias("y"),
        hours_between(timestamp_lit(as_of), F.col("recorded_at")).alias("x"),
        (time - F.pmod(time - F.lit(to_micros(as_of)), F.lit(width))).alias("origin"))
    history = readings.withColumn("origin", F.col("origin") + F.lit(width))
    lines = fit_lines(history, *KEYS).where(F.col("usable") & (F.col("row_count") >= min_rows)).drop("x_last")
    fitted = history.where("y is not null").join(lines.select(*KEYS), list(KEYS), "left_semi")
    # The last reading of a history can be almost six hours older than its forecast.
    models = fit_trend_models(fitted, as_of, 2 * FORECAST_STEPS, KEYS).drop("n_rows", "message")

    scored = readings.where("y is not null").join(lines.join(models, list(KEYS), "left"), list(KEYS))
    x, y = F.col("x"), F.col("y")
    line, half = line_at(x)
    model, noise = trend_at(x), F.lit(Z_80) * F.col("sigma") * F.col("y_scale")
    # The model's band is known at every full hour after the last reading; between them it is a straight line.
    ahead = x - F.col("x_last")
    hour = F.floor(ahead).cast("int")

    def bound(column: str, at_last: Column) -> Column:
        hours = F.concat(F.array(at_last), F.col(column))
        return F.get(hours, hour) + (ahead - hour) * (F.get(hours, hour + 1) - F.get(hours, hour))

    last = trend_at(F.col("x_last"))
    in_model = y.between(bound("future_lower", last - noise), bound("future_upper", last + noise))
    step = F.floor((F.unix_micros("ds") - F.col("origin")) / F.lit(MICROS_PER_HOUR)).cast("int") + 1
    return scored.groupBy("city", step.alias("step")).agg(
        F.count("*").alias("readings"), F.avg(F.abs(y - model)).alias("model_mae"),
        F.avg(F.abs(y - line)).alias("linear_mae"), F.avg(F.abs(y - F.col("mean_y"))).alias("mean_mae"),
        F.avg(in_model.cast("double")).alias("model_coverage"),
        F.avg(y.between(line - half, line + half).cast("double")).alias("linear_coverage"))
