"""Fixed intervals and lasting levels in what a device asks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsight.functions import timeutil as tu

_DAY = 86400


def repeated_share(active: np.ndarray, max_period: int) -> np.ndarray:
    """For each k up to ``max_period``: the share of active seconds with another k seconds before."""
    total = np.count_nonzero(active)
    return np.array([0.0] + [np.count_nonzero(active[k:] & active[:-k]) / total for k in range(1, max_period + 1)])


def find_period(active: np.ndarray, max_period: int, min_strength: float) -> tuple[float, int | None]:
    """The strongest interval's strength, and the shortest interval that is strong enough.

    An interval is strong if seconds repeat after it but not after half of it. Traffic
    that is dense throughout repeats after any time and so has no strong interval.
    """
    share = repeated_share(active, max_period)
    periods = np.arange(2, max_period + 1)
    strength = share[periods] - share[periods // 2]
    strong = np.flatnonzero(strength >= min_strength - 1e-9)
    return float(strength.max()), int(periods[strong[0]]) if len(strong) else None


def periodic_traffic(
    v: DataFrame, max_period: int = 600, min_seconds: int = 100, min_strength: float = 0.3
) -> DataFrame:
    """Per device and date, the fixed interval at which it calls out, if there is one.

    A day's active seconds are gathered as 1440 minutes of 60 bits, partly before the
    shuffle. However many queries a device makes, its day stays that small.
    """
    second = tu.wall_seconds("date_time")
    minutes = (
        v.where("friendly_name is not null")
        .select(
            F.col("friendly_name").alias("device"), tu.local_date("date_time").alias("date"),
            F.floor(F.pmod(second, F.lit(_DAY)) / 60).cast("int").alias("minute"), F.pmod(second, F.lit(60)).cast("int").alias("s"),
        )
        .groupBy("device", "date", "minute")
        .agg(F.expr("bit_or(shiftleft(1L, s))").alias("bits"))
    )
    days = (
        minutes.groupBy("device", "date")
        .agg(F.sum(F.bit_count("bits")).alias("active_seconds"), F.collect_list(F.struct("minute", "bits")).alias("minutes"))
        .where(F.col("active_seconds") >= min_seconds)
        .select("device", "date", "active_seconds", "minutes.minute", "minutes.bits")
    )

    def periods(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for minute, bits in zip(frame.pop("minute"), frame.pop("bits")):
                active = np.zeros((_DAY // 60, 60), bool)
                active[minute] = np.asarray(bits)[:, None] >> np.arange(60) & 1
                found.append(find_period(active.ravel(), max_period, min_strength))
            frame["peak_strength"] = [strength for strength, _ in found]
            frame["period_sec"] = pd.array([period for _, period in found], "Int64")
            yield frame

    return days.mapInPandas(
        periods, "device string, date date, active_seconds long, peak_strength double, period_sec long"
    )


def cut_levels(values: np.ndarray, min_length: int, penalty: float) -> list[int]:
    """Where to cut a series into levels: the first position of each, the first being 0.

    The cut costs the squared differences from each level's mean, and ``penalty`` for
    each level after the first. It is found by working back from the end: the best
    cut of a rest doesn't depend on what lies before it. Of equally good cuts the one
    with the fewest levels is taken, then the one whose levels begin earliest.
    """
    n = len(values)
    if n < 2 * min_length:
        return [0]
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values - values.mean(), (values - values.mean()) ** 2))

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        return np.maximum(squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start), 0)

    end = np.array([n])
    # rest[k][i]: the least cost of cutting what follows i into k + 1 levels.
    rest = [np.array([spread(i, end)[0] if n - i >= min_length else np.inf for i in range(n + 1)])]
    while len(rest) < n // min_length and len(rest) * penalty <= min(r[0] for r in rest):
        longer = np.full(n + 1, np.inf)
        for i in range(n - (len(rest) + 1) * min_length + 1):
            ends = np.arange(i + min_length, n - len(rest) * min_length + 1)
            longer[i] = (spread(i, ends) + penalty + rest[-1][ends]).min()
        rest.append(longer)
    limit = min(r[0] for r in rest) + 1e-9
    levels = next(k for k, r in enumerate(rest) if r[0] <= limit)
    starts, paid = [0], 0.0
    for k in range(levels - 1, -1, -1):
        ends = np.arange(starts[-1] + min_length, n - (k + 1) * min_length + 1)
        cost = paid + spread(starts[-1], ends) + penalty
        chosen = np.flatnonzero(cost + rest[k][ends] <= limit)[0]
        paid = cost[chosen]
        starts.append(int(ends[chosen]))
    return starts


def volume_levels(daily: DataFrame, min_days: int = 7, penalty: float = 5.0) -> DataFrame:
    """The lasting levels of each device's daily volume, from rows ``device, date, num_queries``.

    Levels are told apart by the logarithms of the counts, so a rise from 10 to 20
    weighs as much as one from 1000 to 2000. One device has one row for each day.
    """

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        logs = np.log(days["num_queries"].to_numpy(float))
        starts = cut_levels(logs, min_days, penalty)
        ends = [*starts[1:], len(days)]
        means = np.array([logs[start:end].mean() for start, end in zip(starts, ends)])
        return pd.DataFrame({
            "device": days["device"].iloc[0],
            "level_no": range(1, len(starts) + 1),
            "start_date": days["date"].iloc[starts].to_list(),
            "end_date": days["date"].iloc[[end - 1 for end in ends]].to_list(),
            "active_days": [end - start for start, end in zip(starts, ends)],
            "typical_count": np.exp(means),
            "ratio": [None, *np.exp(np.diff(means))],
        })

    schema = """device string, level_no long, start_date date, end_date date, active_days long,
        typical_count double, ratio double"""
    return daily.groupBy("device").applyInPandas(levels, schema)
