"""Cutting short series into periods of one level each."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Totals that differ by less than this share count as equal.
ROUNDING = 1e-10


def best_starts(series: np.ndarray, shortest: int) -> list[list[int]]:
    """First positions of the best periods of each row of ``series``, all rows at once.

    Smallest is the sum of squared differences from each period's mean plus a penalty
    per period: 2 ln(n) times the variance that neighbouring values suggest. Of equal
    totals the fewest periods win, then the earlier start of the first period that differs.
    """
    rows, n = series.shape
    if not rows:
        return []
    centred = series - series.mean(axis=1, keepdims=True)
    sums, squares = (np.concatenate((np.zeros((rows, 1)), np.cumsum(x, axis=1)), axis=1)
                     for x in (centred, centred ** 2))
    penalty = 2 * np.log(n) * (np.diff(series, axis=1) ** 2).sum(axis=1) / (2 * (n - 1)) if n > 1 else np.zeros(rows)
    slack = (ROUNDING * (squares[:, -1] + penalty))[:, None]
    # The best way to cut what follows position i: its total, number of periods, and where its second one starts.
    total, periods = np.zeros((rows, n + 1)), np.zeros((rows, n + 1), dtype=int)
    following = np.full((rows, n + 1), n)
    for i in range(n - 1, -1, -1):
        ends = np.array([j for j in range(i + shortest, n + 1) if j == n or n - j >= shortest], dtype=int)
        if not len(ends):
            if i:
                continue
            ends = np.array([n])  # shorter than one period: a single one
        own = squares[:, ends] - squares[:, [i]] - (sums[:, ends] - sums[:, [i]]) ** 2 / (ends - i)
        whole = own + penalty[:, None] + total[:, ends]
        near = whole <= whole.min(axis=1, keepdims=True) + slack
        count = np.where(near, periods[:, ends], n + 1)
        best = (count == count.min(axis=1, keepdims=True)).argmax(axis=1)
        each = np.arange(rows)
        total[:, i], periods[:, i], following[:, i] = whole[each, best], count[each, best] + 1, ends[best]
    found = []
    for row in following.tolist():
        starts = [0]
        while row[starts[-1]] < n:
            starts.append(row[starts[-1]])
        found.append(starts)
    return found


def period_starts(series: Column, shortest: int) -> Column:
    """Positions, from 0, at which the periods of an array column begin. All arrays have one length."""

    @F.pandas_udf("array<int>")
    def starts(values: pd.Series) -> pd.Series:
        return pd.Series(best_starts(np.array(values.tolist(), dtype=float).reshape(len(values), -1), shortest),
                         dtype=object)
    return starts(series)
