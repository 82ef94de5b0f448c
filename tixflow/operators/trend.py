"""Daily forecast from a trend that may bend, plus a weekday effect.

The slope may change every ``BEND_DAYS`` days, and each change costs a penalty, so the trend bends only where the
series does. How much a bend costs is learned from the series itself: at every day, the penalty with the least error in
all forecasts that could be checked by then is used. Each series is solved by itself; its rows are bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 7
BEND_DAYS = 28
#: From no bends at all to easy ones.
PENALTIES = (1e9, 1000.0, 100.0, 30.0)


def rolling_forecasts(y: np.ndarray, used: np.ndarray, weekday: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts of the next seven days from every day of a series, and the deviation of the fit's residuals.

    Only days that are ``used`` shape the fit. Later days never affect an earlier forecast.
    """
    days = np.arange(len(y) + HORIZON)
    bends = np.arange(BEND_DAYS, len(y), BEND_DAYS)
    weekdays = (weekday[0] + days[:, None]) % 7 == np.arange(7)
    x = np.column_stack([np.ones(len(days)), days / BEND_DAYS, np.maximum(days[:, None] - bends, 0) / BEND_DAYS, weekdays]).astype(float)
    products, sums, squares, n = np.zeros((x.shape[1],) * 2), np.zeros(x.shape[1]), 0.0, 0
    made, missed = np.zeros((len(PENALTIES), len(y), HORIZON)), np.zeros(len(PENALTIES))
    out, deviation = np.zeros((len(y), HORIZON)), np.zeros(len(y))
    for day in range(len(y)):
        if used[day]:
            products += np.outer(x[day], x[day])
            sums += x[day] * y[day]
            squares, n = squares + y[day] ** 2, n + 1
        if day >= HORIZON:
            known = slice(day - HORIZON + 1, day + 1)
            missed += (np.abs(made[:, day - HORIZON] - y[known]) * used[known]).sum(axis=1)
        weights = []
        for k, penalty in enumerate(PENALTIES):
            # a bend in the last week has nothing to show for it yet
            costs = np.concatenate([[1e-6, 1e-6], np.where(bends + HORIZON > day, PENALTIES[0], penalty), np.ones(7)])
            weights.append(np.linalg.solve(products + np.diag(costs), sums))
            made[k, day] = x[day + 1:day + 1 + HORIZON] @ weights[k]
        best = int(missed.argmin())
        out[day], w = made[best, day], weights[best]
        deviation[day] = np.sqrt(max(squares - 2 * w @ sums + w @ products @ w, 0) / max(n - 1, 1))
    return out, deviation


def trend_forecasts(series: DataFrame, starts: DataFrame, min_rows: int, z: float, excluded_days: DataFrame | None = None) -> DataFrame:
    """Seven forecast rows with an interval for every origin of every series that has at least ``min_rows`` days before it.

    ``starts`` gives the day from which each series is fitted. ``excluded_days`` (serie, ds) are left out of the fit.
    """
    rows = series.select("serie", "ds", F.col("y").cast("double").alias("y")).join(starts.select("serie", "inicio"), "serie").filter("ds >= inicio")
    if excluded_days is None:
        rows = rows.withColumn("used", F.lit(True))
    else:
        out = excluded_days.select("serie", "ds").distinct().withColumn("out", F.lit(True))
        rows = rows.join(out, ["serie", "ds"], "left").withColumn("used", F.col("out").isNull())

    def run(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("ds", ignore_index=True)
        dates = pd.to_datetime(days["ds"])
        found, deviation = rolling_forecasts(days["y"].to_numpy(), days["used"].to_numpy(dtype=bool), dates.dt.weekday.to_numpy())
        known = np.flatnonzero(days["used"].cumsum() >= min_rows)
        return pd.DataFrame({"serie": days["serie"].iloc[0], "origem": np.repeat(days["ds"].to_numpy()[known], HORIZON),
                             "h": np.tile(np.arange(1, HORIZON + 1), len(known)), "bruto": found[known].ravel(), "desvio": np.repeat(deviation[known], HORIZON)})

    found = rows.select("serie", "ds", "y", "used").groupBy("serie").applyInPandas(run, "serie string, origem date, h int, bruto double, desvio double")
    half = z * F.col("desvio")
    return found.select("serie", "origem", "h", F.date_add("origem", F.col("h")).alias("ds"),
                        *(F.greatest(value, F.lit(0.0)).alias(name) for name, value in
                          (("yhat", F.col("bruto")), ("lo", F.col("bruto") - half), ("hi", F.col("bruto") + half))),
                        (F.col("bruto") < 0).alias("negativo_bruto"))
