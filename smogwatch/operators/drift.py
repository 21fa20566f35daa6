"""When low-cost devices drifted: periods of steady bias against their city's stations."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from smogwatch.functions.timefn import utc_date
from smogwatch.operators.calibration import paired_hours

# Squared µg/m³ that a change of bias must save to count.
DRIFT_PENALTY = 10_000.0

# Lets executors run the split without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def steady_periods(counts: np.ndarray, sums: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of the cheapest split start, for days with ``counts`` values adding up to ``sums``.

    A split costs the squared distance of every day's mean from its period's
    mean, times the day's count, plus ``penalty`` for each change.  Equal
    costs go to fewer changes, then to earlier ones.  A start that is already
    dearer than the best split up to a day can't win on any later day, so it
    is given up; this keeps the work near linear for devices that drift often.
    """
    n, total = np.append(0, counts.cumsum()), np.append(0, sums.cumsum())
    squares = np.append(0, (sums ** 2 / counts).cumsum())
    slack = 1e-9 * max(1.0, squares[-1])
    best = np.zeros(len(n))
    best[0] = -penalty
    splits: list[tuple[int, ...]] = [()]
    starts = np.array([0])
    for day in range(1, len(n)):
        spread = squares[day] - squares[starts] - (total[day] - total[starts]) ** 2 / (n[day] - n[starts])
        cost = best[starts] + np.maximum(spread, 0.0)
        best[day] = cost.min() + penalty
        equal = starts[cost <= cost.min() + slack]
        splits.append(min(((*splits[start], int(start)) for start in equal), key=lambda split: (len(split), split)))
        starts = np.append(starts[cost <= best[day] + slack], day)
    return list(splits[-1])


def device_drift_changes(devices: DataFrame, raw: DataFrame, penalty: float = DRIFT_PENALTY) -> DataFrame:
    """Each device's periods of steady bias: first and last day, paired hours and mean difference.

    Spark reduces the hours to one row per device and day before the split,
    so a task holds a device's days, never its readings.  Devices without a
    common hour with their city have no row.
    """
    days = paired_hours(devices, raw).groupBy("device_id", utc_date(F.col("hour")).alias("day")).agg(
        F.count("*").alias("hours"), F.sum(F.col("device") - F.col("reference")).alias("difference"))

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = steady_periods(days["hours"].to_numpy(float), days["difference"].to_numpy(), penalty)
        period = np.searchsorted(starts, days.index, side="right")
        found = days.groupby(period).agg(
            device_id=("device_id", "first"), first_day=("day", "first"), last_day=("day", "last"),
            paired_hours=("hours", "sum"), difference=("difference", "sum"))
        return found.assign(bias=found["difference"] / found["paired_hours"]).drop(columns="difference")

    return days.groupBy("device_id").applyInPandas(
        split, "device_id long, first_day date, last_day date, paired_hours long, bias double")
