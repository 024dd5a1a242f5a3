"""Percent ranks and equal-frequency binning for continuous features.

Throughout this module, null sorts first, NaN sorts last, and equal values share a rank and a bin.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from coppice.functions.columns import (
    branching_sql,
    feature_name,
    number_literal_sql,
    quote,
)
from coppice.plans.bounded import MAX_SMALL_ROWS, create_local_dataframe
from coppice.plans.joins import lookup_join
from coppice.plans.long_form import approximate_quantiles, melt, with_interval
from coppice.plans.running import running_totals

# Margin on each side of a bin boundary, as a fraction of the rows, within which rows are counted per distinct value.
BOUNDARY_MARGIN = 0.0005

# If the margins of all features hold more than MAX_MARGIN_ROWS rows in total, an extra pass subdivides each margin.
MAX_MARGIN_ROWS = 50_000_000
MARGIN_SUBDIVISIONS = 128


def with_percent_rank(
    df: DataFrame, feature: str, output_col: str = "pct_rank"
) -> DataFrame:
    """Add each row's global percent rank: the fraction of the other rows that have a smaller value.

    Ranks are computed once per distinct value and joined back, so no single task processes the whole table.
    """
    counts = df.groupBy(quote(feature)).agg(F.expr("count(*) as _n"))
    ranks = running_totals(counts, [], [quote(feature)], ["_n"]).selectExpr(
        quote(feature),
        f"(running__n - _n) / greatest(total__n - 1, 1) as {quote(output_col)}",
    )
    return lookup_join(df, ranks, feature, match_null=True)


@dataclass(frozen=True)
class Bin:
    """A non-empty bin. ``low`` and ``high`` ignore null and NaN; ``start`` ignores only null."""

    bin_no: int
    n_rows: int
    start: float | None
    low: float | None
    high: float | None


@dataclass(frozen=True)
class EqualFrequencyBins:
    """Fitted equal-frequency bins for each feature, in ascending order."""

    bins: dict[str, list[Bin]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        num_bins: int = 10,
        clamp: bool = True,
    ) -> EqualFrequencyBins:
        """Fit exact bins in two passes over ``df``, without sorting it.

        A value greater than ``b`` of the ``n`` rows goes in bin ``floor(num_bins * b / (n - 1))``. This puts a
        unique maximum in an extra bin of its own, which ``clamp`` merges into the last bin.

        The first pass estimates the boundaries with a quantile sketch. The second counts rows per distinct value
        near a boundary and per interval elsewhere, so only a small fraction of the values is shuffled. If the
        exact counts show that an aggregated interval spans a boundary, the fit falls back to counting every
        distinct value. On very large tables, an intermediate pass narrows the margins further.
        """
        if num_bins < 1:
            raise ValueError(f"num_bins must be at least 1, not {num_bins}")
        last_bin = num_bins - 1 if clamp else num_bins
        long_df = melt(df, features)
        margins, n_rows = _estimate_boundary_margins(
            long_df, len(features), [n / num_bins for n in range(1, num_bins + 1)]
        )
        has_few_ranges = n_rows * 2 * num_bins * BOUNDARY_MARGIN <= MAX_SMALL_ROWS
        bin_stats = _count_bins(
            with_interval(long_df, margins), num_bins, last_bin, has_few_ranges
        )
        if any(row.straddles for row in bin_stats):
            bin_stats = _count_bins(
                long_df.selectExpr("*", "1 as interval_no"), num_bins, last_bin
            )

        bins = {name: [] for name in features}
        for row in sorted(bin_stats, key=lambda row: row.bin_no):
            bins[features[row.feature_no]].append(
                Bin(row.bin_no, row.n_rows, row.start, row.low, row.high)
            )
        return cls(bins)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_bin``: the bin of the largest fitted value at or below the row's value, or 0 if none."""
        n_branches = sum(map(len, self.bins.values()))
        bin_exprs = {
            f"{name}_bin": branching_sql(self._bin_sql(name), n_branches)
            for name in self.bins
        }
        return df.withColumns({name: F.expr(expr) for name, expr in bin_exprs.items()})

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature and bin, with its row count and its minimum and maximum values."""
        records = (
            (
                name,
                bin_.bin_no,
                bin_.n_rows,
                *(
                    None if bound is None else float(bound)
                    for bound in (bin_.low, bin_.high)
                ),
            )
            for name, bins in self.bins.items()
            for bin_ in bins
        )
        return create_local_dataframe(
            spark,
            records,
            "feature string, bin_no int, n_rows bigint, low double, high double",
        )

    def _bin_sql(self, feature: str) -> str:
        def binary_search_sql(bins: Sequence[Bin], default_bin_no: int) -> str:
            if not bins:
                return str(default_bin_no)
            mid = len(bins) // 2
            upper_sql = binary_search_sql(bins[mid + 1 :], bins[mid].bin_no)
            lower_sql = binary_search_sql(bins[:mid], default_bin_no)
            return f"if({quote(feature)} >= {number_literal_sql(bins[mid].start)}, {upper_sql}, {lower_sql})"

        return binary_search_sql(
            [bin_ for bin_ in self.bins[feature] if bin_.bin_no > 0], 0
        )


def approximate_edges(
    df: DataFrame, features: Sequence[str], num_bins: int
) -> DataFrame:
    """Estimate the inner edges of equal-frequency bins in one pass, ignoring null and NaN.

    Each ``edge`` is an observed value whose rank is within 0.001 of ``edge_no / num_bins``.
    """
    ranks = [edge_no / num_bins for edge_no in range(1, num_bins)]
    return (
        approximate_quantiles(melt(df, features, as_type="double"), ranks)
        .select(
            feature_name(features),
            "n_values",
            posexplode("quantiles").alias("position", "edge"),
        )
        .selectExpr("feature", "position + 1 as edge_no", "n_values", "edge")
    )


def _estimate_boundary_margins(
    long_df: DataFrame, n_features: int, ranks: Sequence[float]
) -> tuple[list[list[float]], int]:
    """Return each feature's ascending edges, whose odd-numbered intervals surround ``ranks``, and the row count."""
    ordered = long_df.selectExpr(
        "feature_no",
        "coalesce(nanvl(double(value), double('inf')), double('-inf')) as value",
    )
    margin_ranks = [
        min(max(rank + sign * BOUNDARY_MARGIN, 0), 1)
        for rank in ranks
        for sign in (-1, 1)
    ]
    margins = [[] for _ in range(n_features)]
    n_rows = 0
    for row in approximate_quantiles(ordered, margin_ranks).collect():
        edges = (
            edge if i % 2 else math.nextafter(edge, -math.inf)
            for i, edge in enumerate(row.quantiles)
        )
        margins[row.feature_no], n_rows = list(accumulate(edges, max)), row.n_values
    needs_narrowing = (
        n_rows * n_features * len(margin_ranks) * BOUNDARY_MARGIN > MAX_MARGIN_ROWS
    )
    return (
        _narrow_margins(ordered, margins, ranks) if needs_narrowing else margins
    ), n_rows


def _narrow_margins(
    ordered: DataFrame, margins: Sequence[Sequence[float]], ranks: Sequence[float]
) -> list[list[float]]:
    """Build an equal-width histogram of each margin and keep only the buckets that contain its boundary rows."""
    margin_edges = np.clip(margins, -1e300, 1e300)
    edges = np.sort(
        np.linspace(
            margin_edges[:, ::2], margin_edges[:, 1::2], MARGIN_SUBDIVISIONS + 1, axis=2
        ).reshape(len(margin_edges), -1)
    )
    histogram = (
        with_interval(ordered, edges.tolist())
        .groupBy("feature_no", "interval_no")
        .count()
        .toArrow()
    )
    counts = np.zeros((len(edges), edges.shape[1] + 1), dtype=np.int64)
    counts[histogram["feature_no"].to_numpy(), histogram["interval_no"].to_numpy()] = (
        histogram["count"].to_numpy()
    )
    narrowed = []
    for feature_edges, cum_counts in zip(edges, counts.cumsum(axis=1)):
        boundaries = np.multiply(ranks, cum_counts[-1] - 1)
        first, last = cum_counts.searchsorted(
            [boundaries - 1, np.minimum(boundaries + 2, cum_counts[-1])]
        )
        bounds = np.concatenate([[-np.inf], feature_edges, [np.inf]])[
            np.column_stack([first, last + 1])
        ]
        narrowed.append(np.maximum.accumulate(bounds.ravel()).tolist())
    return narrowed


def _count_bins(
    placed: DataFrame, num_bins: int, last_bin: int, few_stretches: bool = False
) -> list:
    """Collect statistics per feature and bin, grouping by distinct value only in the odd-numbered intervals."""

    def bin_sql(rank_sql: str) -> str:
        return f"int(least(({rank_sql}) * {num_bins} div greatest(total_n - 1, 1), {last_bin}))"

    range_counts = placed.groupBy(
        "feature_no",
        F.expr("if(value is null, -1, interval_no) as interval_no"),
        F.expr("if(interval_no & 1 = 1 or isnan(value), value, null) as single_value"),
    ).agg(
        F.expr("count(*) as n"),
        F.expr("min(value) as low"),
        F.expr("max(value) as high"),
    )
    return (
        running_totals(
            range_counts,
            ["feature_no"],
            ["interval_no", "single_value"],
            ["n"],
            few_stretches,
        )
        .selectExpr("*", f"{bin_sql('running_n - n')} as bin_no")
        .groupBy("feature_no", "bin_no")
        .agg(
            F.expr("sum(n) as n_rows"),
            F.expr("min(low) as start"),
            F.expr("min(low) filter (where not isnan(low)) as low"),
            F.expr("max(high) filter (where not isnan(high)) as high"),
            F.expr(
                f"any(low < high and {bin_sql('running_n - 1')} > bin_no) as straddles"
            ),
        )
        .collect()
    )
