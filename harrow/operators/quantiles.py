"""Quantiles of a column, without sorting the table: exact ones, and close ones in a single pass.

The quantile ``p`` of ``n`` values is the value of 1-based ascending rank
``ceil(p * n)`` (rank 1 when ``p * n`` is 0), repeats counted.  NULL and NaN
are not values.

All probabilities are searched together.  Each pass draws a random sample of
bounded size from the interval that is known to hold a wanted rank, takes two
sample values that most likely enclose the rank, and counts the column's values
below, at and between them.  The counts are exact, so an unlucky sample only
costs another pass.  An interval with no more values than a sample is read whole
and settles the answer.

Every pass is one aggregate or one bounded sample, at every table size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values drawn per probability and pass, about.
SAMPLE = 20_000
# Close quantiles are at most one position in this many away from the exact rank.
ACCURACY = 20_000


def target_rank(p: float, n: int) -> int:
    """``ceil(p * n)``, at least 1, with ``p`` taken as the decimal it is written as."""
    return max(1, math.ceil(Fraction(str(p)) * n))


@dataclass
class Search:
    """The open interval (low, high) of ``rows`` values that holds the wanted ``rank``, counted inside it."""

    rank: int
    rows: int
    low: float | None = None
    high: float | None = None
    found: float | None = None

    def holds(self, v: Column) -> Column:
        above = F.lit(True) if self.low is None else v > self.low
        return above if self.high is None else above & (v < self.high)

    def share(self, sample: int) -> float:
        return min(1.0, sample / self.rows)

    def enclose(self, drawn: list[float]) -> tuple[float, float]:
        """Two sample values that most likely enclose the rank: four standard deviations to each side."""
        place = self.rank / self.rows * len(drawn)
        margin = 2 * math.sqrt(len(drawn)) + 1
        last = len(drawn) - 1
        return drawn[min(last, max(0, int(place - margin)))], drawn[max(0, min(last, int(place + margin)))]

    def narrow(self, a: float, b: float, below: int, at_a: int, between: int, at_b: int) -> None:
        """Move to the part that holds the rank, given exact counts (``at_b`` is 0 when a equals b)."""
        parts = [(below, self.low, a), (at_a, a, None), (between, a, b), (at_b, b, None)]
        for i, (rows, low, high) in enumerate(parts):
            if self.rank <= rows:
                if i in (1, 3):
                    self.found = low
                else:
                    self.rows, self.low, self.high = rows, low, high
                return
            self.rank -= rows
        self.rows, self.low = self.rows - sum(p[0] for p in parts), b


def close_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], accuracy: int = ACCURACY
) -> tuple[int, list[float | None]]:
    """Number of values and a value near each quantile, from one aggregate.

    Every task summarises its values; the summaries, whose size depends on
    ``accuracy`` and hardly on the rows, are merged.  Each result is a value of
    the column whose rank is at most ``n / accuracy`` away from the exact one.
    """
    v = F.col(f"`{column}`").cast("double")
    value = F.when(~F.isnan(v), v)
    row = df.agg(F.count(value).alias("n"), F.percentile_approx(value, list(probabilities), accuracy).alias("q")).first()
    return row["n"], list(row["q"] or [None for _ in probabilities])


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], sample: int = SAMPLE
) -> tuple[int, list[float | None]]:
    """Number of values and the exact quantile for each probability (None when there are no values).

    Persist ``df`` first when it is costly to recompute: it is read three times
    while it has fewer values than ``sample`` squared, and twice more for every
    further factor of about a hundred.
    """
    v = F.col("v")
    values = df.select(F.col(f"`{column}`").cast("double").alias("v")).where(v.isNotNull() & ~F.isnan(v))
    n = values.count()
    if n == 0:
        return 0, [None for _ in probabilities]
    searches = [Search(target_rank(p, n), n) for p in probabilities]
    passes = 0
    while open_ := [s for s in searches if s.found is None]:
        passes += 1
        wanted = [s.holds(v) & (F.col("u") < s.share(sample)) for s in open_]
        marked = values.withColumn("u", F.rand(passes)).select("v", *[w.alias(f"s{i}") for i, w in enumerate(wanted)])
        drawn = marked.where(reduce(lambda a, b: a | b, [F.col(f"s{i}") for i in range(len(open_))])).collect()
        counted = []
        for i, s in enumerate(open_):
            mine = sorted(r["v"] for r in drawn if r[f"s{i}"])
            if s.rows <= sample:
                s.found = mine[s.rank - 1]
            elif mine:
                counted.append((s, *s.enclose(mine)))
        if not counted:
            continue
        tests = [
            F.count_if(s.holds(v) & part)
            for s, a, b in counted
            for part in (v < a, v == a, (v > a) & (v < b), (v == b) & F.lit(a != b))
        ]
        counts = values.agg(*[t.alias(f"c{i}") for i, t in enumerate(tests)]).first()
        for i, (s, a, b) in enumerate(counted):
            s.narrow(a, b, *counts[4 * i : 4 * i + 4])
    return n, [s.found for s in searches]
