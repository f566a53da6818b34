"""Quantiles over any range of days from small stored summaries, one for each day.

A summary is a KLL sketch: a few thousand of the day's values, chosen so that ranks stay nearly right. Sketches of
several days merge into one with the same error, whatever the number of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values kept at the top level of a sketch. With 2,000, ranks are off by about 0.2% of all values.
SKETCH_SIZE = 2_000


def daily_sketches(rows: DataFrame, value: str, day: str = "day", size: int = SKETCH_SIZE) -> DataFrame:
    """``day``, ``rows``, ``n`` and ``sketch`` of each day: its rows, those with a value, and the summary of these values.

    NULL and NaN are no values; a day without any has a null sketch.
    """
    known = F.when(~F.isnan(value), F.col(value))
    return rows.groupBy(F.col(day).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(known).alias("n"),
        F.when(F.count(known) > 0, F.kll_sketch_agg_double(known, F.lit(size))).alias("sketch"))


def quantiles_of_ranges(sketches: DataFrame, ranges: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """``first``, ``last``, ``percentile``, ``n`` and ``value`` for each range of days that has values.

    ``ranges`` has distinct ``first`` and ``last`` days, both included; only the sketches are read.
    """
    days = ranges.select("first", "last", F.explode(F.sequence("first", "last")).alias("day"))
    merged = (days.join(sketches.where("n > 0"), "day").groupBy("first", "last")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")))
    found = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(p / 100) for p in percentiles]))
    values = F.arrays_zip(F.array(*[F.lit(p) for p in percentiles]).alias("percentile"), found.alias("value"))
    return merged.select("first", "last", "n", F.inline(values)).select("first", "last", "percentile", "n", "value")
