"""Days on which a service's share shifted lastingly, by optimal segmentation of its series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 3
# Costs this close are equal.
SAME_COST = 1e-9


def cheapest_cuts(series: np.ndarray, penalty: float) -> np.ndarray:
    """For many series of one length, whether each place begins a new segment.

    The best segmentation from place ``i`` on is found from the last place to
    the first: its cost, its number of cuts and where its second segment begins.
    """
    m, n = series.shape
    sums = np.concatenate([np.zeros((m, 1)), np.cumsum(series, axis=1)], axis=1)
    squares = np.concatenate([np.zeros((m, 1)), np.cumsum(series**2, axis=1)], axis=1)
    spread = lambda i, j: np.maximum(squares[:, j] - squares[:, i] - (sums[:, j] - sums[:, i]) ** 2 / (j - i), 0)
    cost, cuts, following = np.full((m, n + 1), np.inf), np.zeros((m, n + 1), int), np.full((m, n + 1), n)
    for i in range(n - SHORTEST, -1, -1):
        cost[:, i] = spread(i, n)
        # Earlier cuts are tried first and only give way to better ones.
        for j in range(i + SHORTEST, n - SHORTEST + 1):
            new, more = spread(i, j) + penalty + cost[:, j], cuts[:, j] + 1
            better = (new < cost[:, i] - SAME_COST) | (new <= cost[:, i] + SAME_COST) & (more < cuts[:, i])
            cost[better, i], cuts[better, i], following[better, i] = new[better], more[better], j
    begins, at = np.zeros((m, n + 1), bool), following[:, 0]
    while (at < n).any():
        begins[np.arange(m), at] = True
        at = following[np.arange(m), at]
    return begins[:, :n]


def share_change_points(shares: DataFrame, penalty: float = 0.1) -> DataFrame:
    """One row per lasting shift: its first day and the mean shares just before and after it.

    ``shares`` has ``hit`` and ``total`` per ``service_name`` and ``stat_time``;
    days without a total are skipped.  Each series is cut into segments of at
    least three days so that the squared distances from the segments' means,
    plus ``penalty`` per cut, are smallest; of equally cheap ways the one with
    the fewest and then the earliest cuts is taken.  Series of equal length are
    cut together.  One row holds a service's days, a number per day.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("days").value_lengths().to_numpy()
            for n in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == n)
                part = batch.take(pa.array(rows))
                series = part.column("shares").flatten().to_numpy().reshape(-1, n)
                begins = cheapest_cuts(series, penalty)
                segment = np.cumsum(begins, axis=1) + np.arange(len(rows))[:, None] * n
                means = np.bincount(segment.ravel(), series.ravel()) / np.maximum(np.bincount(segment.ravel()), 1)
                service, day = np.nonzero(begins)
                after = segment[service, day]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("service_name").take(pa.array(service)),
                        part.column("days").flatten().take(pa.array(service * n + day)),
                        pa.array(means[after - 1], pa.float64()), pa.array(means[after], pa.float64()),
                    ],
                    ["service_name", "change_day", "share_before", "share_after"],
                )

    by_day = F.sort_array(F.collect_list(F.struct("stat_time", (F.col("hit") / F.col("total")).alias("share"))))
    return (
        shares.where("total > 0").groupBy("service_name").agg(by_day.alias("series"))
        .where(F.size("series") >= 2 * SHORTEST)
        .select("service_name", F.col("series.stat_time").alias("days"), F.col("series.share").alias("shares"))
        .mapInArrow(cut, "service_name string, change_day date, share_before double, share_after double")
    )
