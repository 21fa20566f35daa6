"""Short-range AQI forecasts for every eligible city at once.

A city is eligible when it has at least ``min_rows`` recent readings.  Its
series is the recent (ds, y) pairs with a non-null AQI, and it is forecast
on its own history times plus ``steps`` hourly points after its last one.

Two methods share that grid:

* ``forecast_aqi_linear``: ordinary least squares per city from Spark's
  ``regr_*`` aggregates, with a normal-approximation 80% prediction band.
  It is a pure aggregation, partial per task, so a city of any size costs
  one small row per task.

* ``fit_trend_models`` / ``forecast_trend``: an additive piecewise-linear
  trend with L1-penalised changepoints, fitted per city by maximum a
  posteriori estimation (normal priors on slope and offset, Laplace prior
  on the slope changes, half-normal prior on the noise).  With only hours
  of history no seasonal term applies, so this is the whole additive model.
  The fit does not see raw rows: each city's readings are first reduced
  in Spark to per-minute sufficient statistics (n, sums of x, x^2, y, xy,
  y^2).  Changepoints sit on minute boundaries, so the squared loss over
  those statistics equals the loss over the rows exactly, and the grouped
  pandas step receives at most one row per minute of the window, whatever
  the number of readings.  Future uncertainty is simulated as in Taylor
  and Letham, "Forecasting at Scale" (2018): new changepoints at the
  historical rate with Laplace-distributed changes, plus observation noise.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, LongType, StringType, StructField, StructType,
)

from smogwatch.functions.timefn import MICROS_PER_HOUR, floor_to_seconds, hours_between, timestamp_lit
from smogwatch.operators.ranking import dense_rank_by_time
from smogwatch.operators.recent import RECENT_WINDOW, recent_readings

# The dashboard forecasts a city with at least 10 recent rows, 6 hourly steps ahead.
MIN_ROWS = 10
FORECAST_STEPS = 6
# Two-sided 80% band: the 10% and 90% quantiles of a normal distribution.
INTERVAL_WIDTH = 0.8
Z_80 = 1.2816

# Trend-model settings: the defaults of the additive model of Taylor and Letham (2018).
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR_SCALE = 0.05
SLOPE_PRIOR_SD = 5.0
OFFSET_PRIOR_SD = 5.0
NOISE_PRIOR_SD = 0.5
UNCERTAINTY_SAMPLES = 1000
# Width of the sufficient-statistics bins, in seconds.
BIN_SECONDS = 60

# The grouped fit runs in Python workers; shipping this module's functions by
# value lets executors run it without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def recent_of_city(clean: DataFrame, as_of, window, city: str | None) -> DataFrame:
    """Recent readings of ``city``, or of every non-null city."""
    wanted = F.col("city").isNotNull() if city is None else F.col("city") == city
    return recent_readings(clean, as_of, window).where(wanted)


def forecast_eligibility(clean: DataFrame, as_of, window=RECENT_WINDOW, min_rows: int = MIN_ROWS,
                         city: str | None = None) -> DataFrame:
    """Per recent non-null city: its row count (NULL AQI and copies included) and eligibility."""
    recent = recent_of_city(clean, as_of, window, city)
    counts = recent.groupBy("city").agg(F.count("*").alias("row_count"))
    return counts.select("city", "row_count", (F.col("row_count") >= min_rows).alias("eligible"))


def city_series(clean: DataFrame, as_of, window=RECENT_WINDOW, city: str | None = None) -> DataFrame:
    """Every recent reading of a non-null city as (ds, y), ranked by time within the city."""
    recent = recent_of_city(clean, as_of, window, city)
    series = recent.select("city", F.col("recorded_at").alias("ds"), F.col("aqi_value").alias("y"))
    return dense_rank_by_time(series, "ds", "ds_rank", partition_by=("city",)).select(
        "city", "ds", "y", "ds_rank")


def recent_points(clean: DataFrame, as_of, window, city: str | None) -> DataFrame:
    """Recent readings as (city, ds, y) with x, the hours from ``as_of`` to ds; y may be null."""
    return recent_of_city(clean, as_of, window, city).select(
        "city", F.col("recorded_at").alias("ds"), F.col("aqi_value").alias("y"),
        hours_between(timestamp_lit(as_of), F.col("recorded_at")).alias("x"))


def grid_of_cities(points: DataFrame, cities: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """Distinct history times of ``cities`` and ``steps`` hourly points after each city's last one.

    ``cities`` has one row per city, with the ``x_last`` of its last time and
    any columns to keep.  The future grows out of the last history row, so the
    readings are scanned once here and once for ``cities``.
    """
    history = points.where("y is not null").select("city", "ds", "x").distinct()
    ahead = F.when(F.col("x") == F.col("x_last"), F.sequence(F.lit(0), F.lit(steps))).otherwise(F.array(F.lit(0)))
    passed = F.col("step").cast("long") * F.lit(MICROS_PER_HOUR)
    return (history.join(cities, "city").withColumn("step", F.explode(ahead))
            .withColumn("ds", F.timestamp_micros(F.unix_micros("ds") + passed))
            .withColumn("x", F.col("x") + F.col("step")).withColumn("is_future", F.col("step") > 0))


def forecast_grid(clean: DataFrame, as_of, window=RECENT_WINDOW, min_rows: int = MIN_ROWS,
                  steps: int = FORECAST_STEPS, city: str | None = None) -> DataFrame:
    """Time points each eligible city is forecast at."""
    points = recent_points(clean, as_of, window, city)
    cities = points.groupBy("city").agg(
        F.count("*").alias("row_count"), F.max(F.when(F.col("y").isNotNull(), F.col("x"))).alias("x_last"))
    return grid_of_cities(points, cities.where(F.col("row_count") >= min_rows), steps).select(
        "city", "ds", "is_future")


def fit_lines(points: DataFrame, *keys: str) -> DataFrame:
    """The least-squares line of y over x for every key, its residual error, and the rows behind it."""
    fits = points.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.avg("y").alias("mean_y"),
        F.max(F.when(F.col("y").isNotNull(), F.col("x"))).alias("x_last"),
        F.regr_count("y", "x").alias("n"), F.regr_avgx("y", "x").alias("xbar"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"), F.regr_slope("y", "x").alias("b"),
        F.regr_intercept("y", "x").alias("a"))
    usable = (F.col("n") >= 3) & (F.col("sxx") > 0)
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return fits.withColumn("s", F.when(usable, F.sqrt(sse / (F.col("n") - 2)))).withColumn(
        "usable", usable).drop("syy", "sxy")


def line_at(x: Column) -> tuple[Column, Column]:
    """A fitted line's value at ``x`` and half the width of its 80% prediction band."""
    distance = x - F.col("xbar")
    return F.col("a") + F.col("b") * x, F.lit(Z_80) * F.col("s") * F.sqrt(
        1 + 1 / F.col("n") + distance * distance / F.col("sxx"))


def forecast_aqi_linear(clean: DataFrame, as_of, window=RECENT_WINDOW, min_rows: int = MIN_ROWS,
                        steps: int = FORECAST_STEPS, city: str | None = None) -> DataFrame:
    """Least-squares line per eligible city, x = hours from ``as_of``, with an 80% band.

    yhat = a + b x; the band is yhat -/+ 1.2816 s sqrt(1 + 1/n + (x - mean x)^2 / Sxx)
    with s the residual standard error.  Cities with fewer than 3 points or
    a single distinct time get NULL predictions.  Nothing is clamped.
    """
    points = recent_points(clean, as_of, window, city)
    fits = fit_lines(points, "city").where(F.col("row_count") >= min_rows)
    yhat, half = line_at(F.col("x"))
    ok = F.col("usable")
    return grid_of_cities(points, fits, steps).select(
        "city", "ds", F.when(ok, yhat).alias("yhat"),
        F.when(ok, yhat - half).alias("yhat_lower"), F.when(ok, yhat + half).alias("yhat_upper"))


# ---------------------------------------------------------------- trend model

def trend_statistics(series: DataFrame, as_of, bin_seconds: int = BIN_SECONDS,
                     keys: tuple[str, ...] = ("city",)) -> DataFrame:
    """Per series and minute bin: count and sums of x, x^2, y, xy, y^2, with x in hours from ``as_of``.

    They leave out rows whose y is null; ``row_count`` counts these too.
    """
    origin = timestamp_lit(as_of)
    y = F.col("y")
    x = F.when(y.isNotNull(), hours_between(origin, F.col("ds")))
    binned = series.select(*keys, floor_to_seconds(F.col("ds"), bin_seconds).alias("bin"),
                           x.alias("x"), y.alias("y"))
    return binned.groupBy(*keys, "bin").agg(
        F.count("*").alias("row_count"), F.count("y").alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"), F.min("x").alias("xmin"), F.max("x").alias("xmax"),
        F.max(F.abs("y")).alias("yabs"),
    ).withColumn("bin_x", hours_between(origin, F.col("bin"))).drop("bin")


TREND_MODEL_SCHEMA = StructType([
    StructField("city", StringType()),
    StructField("status", StringType()),
    StructField("message", StringType()),
    StructField("n_rows", LongType()),
    StructField("x0", DoubleType()),
    StructField("span", DoubleType()),
    StructField("y_scale", DoubleType()),
    StructField("k", DoubleType()),
    StructField("m", DoubleType()),
    StructField("changepoints", ArrayType(DoubleType())),
    StructField("deltas", ArrayType(DoubleType())),
    StructField("sigma", DoubleType()),
    StructField("x_last", DoubleType()),
    StructField("future_lower", ArrayType(DoubleType())),
    StructField("future_upper", ArrayType(DoubleType())),
])


def solve_penalised(A: np.ndarray, b: np.ndarray, penalty: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """The theta that minimises theta'A theta - b'theta + penalty'|theta|, from a start value.

    Solves for the coefficients that are not zero directly, given their signs.
    A coefficient whose sign would change stops at zero; then the zero whose
    slope exceeds its penalty most joins in, until there is none.  A result
    that misses this optimality test raises an error.
    """
    theta = theta.copy()
    free = penalty == 0
    sign = np.sign(theta)
    tolerance = 1e-8 * max(1.0, float(np.abs(b).max()))

    def cost(t: np.ndarray) -> float:
        return float(t @ A @ t - b @ t + penalty @ np.abs(t))

    for _ in range(50 * len(b)):
        active = free | (sign != 0)
        target = np.zeros(len(b))
        target[active] = np.linalg.lstsq(2 * A[np.ix_(active, active)], (b - penalty * sign)[active], rcond=1e-13)[0]
        turned = active & ~free & (target * sign < 0)
        if turned.any():
            # The best point on the way: the solution itself or where a coefficient reaches zero.
            steps = [1.0, *(theta[turned] / (theta[turned] - target[turned]))]
            points = []
            for step in steps:
                point = theta + step * (target - theta)
                point[turned & (np.abs(point) <= 1e-12 * (1 + np.abs(theta)))] = 0.0
                points.append(point)
            theta = min(points, key=cost)
            sign = np.where(free, 0.0, np.sign(theta))
            continue
        theta = target
        slope = 2 * A @ theta - b
        excess = np.where(active, 0.0, np.abs(slope) - penalty)
        worst = int(excess.argmax())
        if excess[worst] <= tolerance:
            if np.abs(slope + penalty * sign)[active].max(initial=0.0) > 1e3 * tolerance:
                break
            return theta
        sign[worst] = -np.sign(slope[worst])
    raise ArithmeticError("the trend's coefficients miss their optimality test")


def _fit_map(H: np.ndarray, g: np.ndarray, C: float, n: float, n_deltas: int) -> tuple[np.ndarray, float]:
    """MAP estimate of theta = (k, m, deltas) and the noise sd for the quadratic loss.

    loss(theta) = theta' H theta - 2 g' theta + C.  Alternates a closed-form
    noise update with coordinate descent on the L1-penalised quadratic,
    each until it stops moving.
    """
    p = H.shape[0]
    ridge = np.diag([1.0 / (2 * SLOPE_PRIOR_SD ** 2), 1.0 / (2 * OFFSET_PRIOR_SD ** 2)] + [0.0] * n_deltas)
    lam = np.array([0.0, 0.0] + [1.0 / CHANGEPOINT_PRIOR_SCALE] * n_deltas)
    theta = np.linalg.lstsq(H + 1e-9 * np.eye(p), g, rcond=None)[0]
    theta[2:] = 0.0

    def noise_variance(t: np.ndarray) -> float:
        loss = max(float(t @ H @ t - 2 * g @ t + C), 0.0)
        return max((-n + np.sqrt(n * n + 16.0 * loss)) / 8.0, 1e-12)

    sigma2 = noise_variance(theta)
    for _ in range(100):
        A = H / (2 * sigma2) + ridge
        b = g / sigma2
        theta = solve_penalised(A, b, lam, theta)
        updated = noise_variance(theta)
        converged = abs(updated - sigma2) <= 1e-12 * max(1.0, sigma2)
        sigma2 = updated
        if converged:
            return theta, float(np.sqrt(sigma2))
    raise ArithmeticError("the noise variance of the trend did not settle")


def _trend(t: np.ndarray, k: float, m: float, cps: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    hinge = np.maximum(t[..., None] - cps, 0.0) if len(cps) else np.zeros(t.shape + (0,))
    return k * t + m + hinge @ deltas


def trend_design(bins: pd.DataFrame) -> dict:
    """Scaled quadratic form of the trend model's squared loss, from minute-bin statistics.

    With theta = (k, m, deltas) and t = (x - x0) / span, the model is
    k t + m + sum_j deltas_j max(t - c_j, 0) on y / y_scale; inside one bin
    it is linear because changepoints sit on bin starts, so
    sum over rows of (y - model)^2 = theta' H theta - 2 g' theta + C exactly.
    """
    bins = bins.sort_values("bin_x").reset_index(drop=True)
    cnt = bins["n"].to_numpy(dtype=float)
    n = float(cnt.sum())
    x0 = float(bins["xmin"].min())
    x_last = float(bins["xmax"].max())
    span = x_last - x0
    if not span > 0:
        span = 1.0
    y_scale = float(bins["yabs"].max())
    if not y_scale > 0:
        y_scale = 1.0
    sx, sxx = bins["sx"].to_numpy(float), bins["sxx"].to_numpy(float)
    sy, sxy, syy = bins["sy"].to_numpy(float), bins["sxy"].to_numpy(float), bins["syy"].to_numpy(float)
    # Statistics in scaled units: t = (x - x0) / span in [0, 1], y / y_scale.
    st = (sx - cnt * x0) / span
    stt = (sxx - 2 * x0 * sx + cnt * x0 * x0) / (span * span)
    sy_s = sy / y_scale
    sty = (sxy - x0 * sy) / (span * y_scale)
    syy_s = syy / (y_scale * y_scale)
    starts = np.maximum((bins["bin_x"].to_numpy(float) - x0) / span, 0.0)

    # Changepoints at row quantiles of the first 80% of the history, moved to bin starts.
    hist_size = int(np.floor(n * CHANGEPOINT_RANGE))
    n_cp = min(N_CHANGEPOINTS, hist_size - 1)
    cps = np.zeros(0)
    if n_cp > 0:
        rows = np.linspace(0, hist_size - 1, n_cp + 1).round().astype(int)[1:]
        owner = np.searchsorted(np.cumsum(cnt), rows, side="right")
        cps = np.unique(starts[owner[owner > 0]])
    p = 2 + len(cps)
    H = np.zeros((p, p))
    g = np.zeros(p)
    for b in range(len(bins)):
        active = (cps <= starts[b] + 1e-12).astype(float)
        a_vec = np.concatenate(([0.0, 1.0], -cps * active))
        c_vec = np.concatenate(([1.0, 0.0], active))
        H += cnt[b] * np.outer(a_vec, a_vec) + st[b] * (np.outer(a_vec, c_vec) + np.outer(c_vec, a_vec)) \
            + stt[b] * np.outer(c_vec, c_vec)
        g += sy_s[b] * a_vec + sty[b] * c_vec
    return {"H": H, "g": g, "C": float(syy_s.sum()), "n": n, "cps": cps, "x0": x0, "x_last": x_last,
            "span": span, "y_scale": y_scale, "starts": starts, "xmax": bins["xmax"].to_numpy(float)}


def fit_city_trend(bins: pd.DataFrame, steps: int = FORECAST_STEPS) -> dict:
    """Fit the trend model of one city from its minute-bin statistics."""
    design = trend_design(bins)
    H, g, n, cps = design["H"], design["g"], design["n"], design["cps"]
    x0, x_last, span, y_scale = design["x0"], design["x_last"], design["span"], design["y_scale"]
    starts = design["starts"]
    J = len(cps)
    theta, sigma = _fit_map(H, g, design["C"], n, J)
    k, m, deltas = float(theta[0]), float(theta[1]), theta[2:]

    # Future band: simulated trend changes at the historical rate plus noise.
    t_future = (x_last + np.arange(1, steps + 1) - x0) / span
    rng = np.random.default_rng(zlib.crc32(str(bins.attrs.get("city", "")).encode()))
    T = float(t_future.max())
    gaps = np.diff(np.unique(np.concatenate(([0.0], starts, (design["xmax"] - x0) / span))))
    gaps = gaps[gaps > 0]
    dt = float(gaps.min()) if len(gaps) else 1.0
    scale = float(np.mean(np.abs(deltas))) + 1e-8 if J else 1e-8
    periods = max(int(np.ceil((T - 1) / dt)), 1)
    prob = min(1.0, (J * (T - 1)) / periods) if T > 1 else 0.0
    # All samples at once: padded new changepoints with zero change beyond each sample's count.
    n_new = rng.binomial(periods, prob, size=UNCERTAINTY_SAMPLES) if prob > 0 else np.zeros(
        UNCERTAINTY_SAMPLES, dtype=int)
    base = _trend(t_future, k, m, cps, deltas)
    widest = int(n_new.max()) if len(n_new) else 0
    extra = np.zeros((UNCERTAINTY_SAMPLES, steps))
    if widest:
        new_cps = rng.uniform(1, T, size=(UNCERTAINTY_SAMPLES, widest))
        new_deltas = rng.laplace(0, scale, size=(UNCERTAINTY_SAMPLES, widest))
        new_deltas = np.where(np.arange(widest)[None, :] < n_new[:, None], new_deltas, 0.0)
        hinge = np.maximum(t_future[None, :, None] - new_cps[:, None, :], 0.0)
        extra = (hinge * new_deltas[:, None, :]).sum(axis=-1)
    samples = base[None, :] + extra + rng.normal(0, sigma, size=(UNCERTAINTY_SAMPLES, steps))
    lower_q, upper_q = (1 - INTERVAL_WIDTH) / 2, 1 - (1 - INTERVAL_WIDTH) / 2
    lower = np.quantile(samples, lower_q, axis=0) * y_scale
    upper = np.quantile(samples, upper_q, axis=0) * y_scale
    return {
        "status": "ok", "message": None, "n_rows": int(n), "x0": x0, "span": span, "y_scale": y_scale,
        "k": k, "m": m, "changepoints": cps.tolist(), "deltas": [float(d) for d in deltas],
        "sigma": sigma, "x_last": x_last, "future_lower": lower.tolist(), "future_upper": upper.tolist(),
    }


def _fit_group(key, bins: pd.DataFrame, steps: int, min_rows: int = 0) -> pd.DataFrame:
    city = key[0]
    enough = not min_rows or bins["row_count"].sum() >= min_rows
    bins = bins[bins["n"] > 0]
    if bins.empty or not enough:
        return pd.DataFrame(columns=TREND_MODEL_SCHEMA.fieldNames())
    bins.attrs["city"] = city
    try:
        row = fit_city_trend(bins, steps)
    except Exception as error:  # a failed fit stays with its city
        row = {name: None for name in TREND_MODEL_SCHEMA.fieldNames()}
        row.update(status="failed", message=f"{type(error).__name__}: {error}",
                   n_rows=int(bins["n"].sum()), x_last=float(bins["xmax"].max()))
    row["city"] = city
    return pd.DataFrame([row], columns=TREND_MODEL_SCHEMA.fieldNames())


def fit_trend_models(series: DataFrame, as_of, steps: int = FORECAST_STEPS,
                     keys: tuple[str, ...] = ("city",), min_rows: int = 0) -> DataFrame:
    """One fitted trend model per city of ``series`` (city, ds, y) with ``min_rows`` rows, null y included.

    ``keys`` can name more columns after the city, for several series of a
    city.  The statistics are hashed by key over the session's default
    parallelism first: they are tiny, so adaptive execution would otherwise
    merge them into one task and fit every city in a single Python worker.
    """
    stats = trend_statistics(series, as_of, keys=keys)
    spread = stats.repartition(series.sparkSession.sparkContext.defaultParallelism, *keys)
    schema = StructType([*TREND_MODEL_SCHEMA.fields, *(series.schema[name] for name in keys[1:])])
    return spread.groupBy(*keys).applyInPandas(
        lambda key, pdf: _fit_group(key, pdf, steps, min_rows).assign(**dict(zip(keys[1:], key[1:]))), schema=schema)


def trend_at(x: Column) -> Column:
    """A fitted trend model's value at ``x`` hours."""
    t = (x - F.col("x0")) / F.col("span")
    hinge = F.aggregate(
        F.zip_with("changepoints", "deltas", lambda c, d: d * F.greatest(t - c, F.lit(0.0))),
        F.lit(0.0), lambda acc, v: acc + v)
    return (F.col("k") * t + F.col("m") + hinge) * F.col("y_scale")


def forecast_trend(clean: DataFrame, as_of, window=RECENT_WINDOW, min_rows: int = MIN_ROWS,
                   steps: int = FORECAST_STEPS, city: str | None = None) -> DataFrame:
    """Trend-model predictions with an 80% band on every eligible city's forecast grid.

    History points get yhat -/+ 1.2816 sigma (the noise band); future points
    the simulated quantiles.  A city whose fit failed keeps its grid rows
    with NULL predictions and the failure in ``status``/``message``.
    """
    points = recent_points(clean, as_of, window, city)
    grid = grid_of_cities(points, fit_trend_models(points, as_of, steps, min_rows=min_rows), steps)
    yhat = trend_at(F.col("x"))
    noise = F.lit(Z_80) * F.col("sigma") * F.col("y_scale")
    lower = F.when(F.col("is_future"), F.get("future_lower", F.col("step") - 1)).otherwise(yhat - noise)
    upper = F.when(F.col("is_future"), F.get("future_upper", F.col("step") - 1)).otherwise(yhat + noise)
    ok = F.col("status") == "ok"
    return grid.select(
        "city", "ds", "is_future", F.when(ok, yhat).alias("yhat"),
        F.when(ok, lower).alias("yhat_lower"), F.when(ok, upper).alias("yhat_upper"), "status", "message")
