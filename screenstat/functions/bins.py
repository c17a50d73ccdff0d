"""Declared value bins, closed on the right, the first also closed on the left.

A bin spec is a list of edges and one label per interval.  ``open_top`` makes
the last bin unbounded above.  Values outside every bin get a null label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenstat.functions.text import col_of


@dataclass(frozen=True)
class BinSpec:
    edges: tuple[float, ...]
    labels: tuple[str, ...]
    open_top: bool = False

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("a bin spec needs one more edge than labels")

    def label(self, c: Column | str) -> Column:
        v = col_of(c)
        expr = None
        for i, name in enumerate(self.labels):
            lo, hi = self.edges[i], self.edges[i + 1]
            lower = (v >= lo) if i == 0 else (v > lo)
            last = i == len(self.labels) - 1
            cond = lower if (last and self.open_top) else lower & (v <= hi)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        return expr

    def ordinal(self, c: Column | str) -> Column:
        """Position of a label in the spec, 0-based; unknown labels sort last."""
        expr = None
        v = col_of(c)
        for i, name in enumerate(self.labels):
            expr = F.when(v == name, F.lit(i)) if expr is None else expr.when(v == name, F.lit(i))
        return expr.otherwise(F.lit(len(self.labels)))

    def all_labels(self) -> Column:
        """The labels as an array literal, to generate one row per bin."""
        return F.array(*[F.lit(x) for x in self.labels])


# Market runtime bins, in minutes; the top bin ends at 9999.
MARKET_RUNTIME_BINS = BinSpec(
    edges=(0, 60, 90, 120, 150, 180, 240, 9999),
    labels=("0-60", "61-90", "91-120", "121-150", "151-180", "181-240", "241+"),
)

# Top-list runtime bins: the same edges with an open top.
TOP_RUNTIME_BINS = BinSpec(
    edges=(0, 60, 90, 120, 150, 180, 240, float("inf")),
    labels=("0-60", "61-90", "91-120", "121-150", "151-180", "181-240", "241+"),
    open_top=True,
)

# Market vote-count bins.
MARKET_VOTES_BINS = BinSpec(
    edges=(0, 10, 50, 100, 500, 1000, 5000, 10000, 50000, 100000, 500000, 999999999),
    labels=(
        "0-10", "11-50", "51-100", "101-500", "501-1k", "1k-5k",
        "5k-10k", "10k-50k", "50k-100k", "100k-500k", "500k+",
    ),
)

# Top-list vote-count bins, open at the top.
TOP_VOTES_BINS = BinSpec(
    edges=(0, 1000, 10000, 50000, 100000, 500000, float("inf")),
    labels=("0-1K", "1K-10K", "10K-50K", "50K-100K", "100K-500K", "500K+"),
    open_top=True,
)
