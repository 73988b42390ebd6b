"""Periods of steady sales: where a region's daily level shifted lastingly.

A region's series has one row per calendar day, so one task can split it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def best_split(values: np.ndarray, min_days: int) -> list[int]:
    """First days of the periods into which a series falls at least cost.

    A period costs the squared distances of its days from their mean, plus a
    penalty that grows with the series' day-to-day changes. Of splits of equal
    cost, one with the fewest periods is taken.
    """
    n = len(values)
    if n < 2 * min_days:
        return [0]
    penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    equal = 1e-10 * squares[-1]  # costs this close differ by rounding only
    cost, periods, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(min_days, n + 1):
        first = np.arange(end - min_days + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = cost[first] + np.maximum(spread, 0) + penalty
        near = np.flatnonzero(total <= total.min() + equal)
        start[end] = near[np.argmin(periods[near])]
        cost[end], periods[end] = total[start[end]], periods[start[end]] + 1
    cuts = [int(start[n])]
    while cuts[-1]:
        cuts.append(int(start[cuts[-1]]))
    return cuts[::-1]


def steady_periods(series: DataFrame, min_days: int = 7) -> DataFrame:
    """Split every region's ``gmv`` per ``order_date`` into periods of at least ``min_days`` days.

    ``series`` has no gaps. One row per period: its first and last day, its mean
    and the change from the region's period before, NULL for the first.
    """
    if min_days < 1:
        raise ValueError("a period has at least one day")

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("order_date", ignore_index=True)
        values = days["gmv"].to_numpy()
        starts = best_split(values, min_days)
        ends = [*starts[1:], len(values)]
        means = pd.Series([values[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        return pd.DataFrame(
            {
                "region": days["region"][0],
                "start_date": days["order_date"][starts].to_numpy(),
                "end_date": days["order_date"][[end - 1 for end in ends]].to_numpy(),
                "mean_gmv": means,
                "change": means.diff(),
            }
        )

    return series.select("region", "order_date", "gmv").groupBy("region").applyInPandas(
        split, "region string, start_date date, end_date date, mean_gmv double, change double"
    )
