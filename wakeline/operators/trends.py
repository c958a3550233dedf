"""How vessels change over time: quartiles of the last days, and days on which a habit changed."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import missing_as_null, to_timestamp_ntz
from wakeline.schemas import MEASURES

#: Size of a sketch. Ranks are off by about 0.3% of the values at this size.
SKETCH_SIZE = 1024


def daily_sketches(feed: DataFrame, features: Sequence[str] = MEASURES, size: int = SKETCH_SIZE) -> DataFrame:
    """One quantile sketch per vessel, feature and UTC day: ship_name, feature, day, n, sketch.

    Names are compared as they are. Rows without a name or without a positive, representable time are left out, as are
    values that are NULL or NaN. Sketches of the same day may be added later, and all reports merge them.
    """
    value = lambda f: F.struct(F.lit(f).alias("feature"), missing_as_null(F.col(f).cast("double")).alias("value"))
    t = missing_as_null(F.col("time").cast("double"))
    rows = feed.filter(F.col("ship_name").isNotNull() & (t > 0)).select(
        "ship_name", F.to_date(to_timestamp_ntz(t)).alias("day"), F.inline(F.array(*map(value, features)))
    )
    rows = rows.filter(F.col("day").isNotNull() & F.col("value").isNotNull())
    return rows.groupBy("ship_name", "feature", "day").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", F.lit(size)).alias("sketch"))


def rolling_quartiles(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Quartiles of each vessel and feature over the ``days`` days that end with each day on which it has a value.

    Answered from ``daily_sketches`` alone, whatever the number of readings. ``n`` is exact; a quartile is one of the
    values, with a rank within 1% of ``n`` of the true one.
    """
    keys = ["ship_name", "feature", "day"]
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    spans = sketches.select("ship_name", "feature", reached, "n", "sketch").join(sketches.select(keys).distinct(), keys, "left_semi")
    merged = spans.groupBy(keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    quartile = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
    return merged.select(*keys, "n", quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3"))


def change_points(values: np.ndarray) -> tuple[int, ...]:
    """Where to cut a series so that its stretches are as even as possible, at the least number of cuts that pay off.

    The cost of a set of cuts is the squared distance of all values from the mean of their stretch plus, for each cut,
    2 ln(n) times half the mean squared step between neighbours. The least cost is found exactly; among equal
    ones the fewest cuts count, then the earlier ones. A cut is the index of the first value after it.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    if noise == 0:
        return ()
    price = 2 * np.log(n) * noise
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    rounding = 1e-12 * (squares[-1] + price)
    best, cuts = np.zeros(n + 1), [()]
    best[0] = -price
    for end in range(1, n + 1):
        start = np.arange(end)
        uneven = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        costs = best[:end] + price + np.maximum(uneven, 0)
        best[end] = costs.min()
        equal = np.flatnonzero(costs <= best[end] + rounding)
        cuts.append(min((cuts[i] + ((int(i),) if i else ()) for i in equal), key=lambda c: (len(c), c)))
    return cuts[-1]


def speed_habit_changes(curated: DataFrame) -> DataFrame:
    """Days on which a vessel's usual speed changed for good: ship_name, day, mean_before, mean_after.

    Works on the mean speed of each day that has one, so a vessel's series is as long as its days at sea. The means
    are those of the stretches of days before and after the change.
    """
    daily = curated.filter(F.col("sog").isNotNull()).groupBy("ship_name", F.to_date("time_ts").alias("day")).agg(F.avg("sog").alias("sog"))

    def changes(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        speeds = series["sog"].to_numpy()
        cuts = change_points(speeds)
        means = [part.mean() for part in np.split(speeds, cuts)]
        return series.iloc[list(cuts)][["ship_name", "day"]].assign(mean_before=means[:-1], mean_after=means[1:])

    return daily.groupBy("ship_name").applyInPandas(changes, "ship_name string, day date, mean_before double, mean_after double")
