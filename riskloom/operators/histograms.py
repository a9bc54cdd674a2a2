"""Equal-width histograms for multiple columns, using one scan for ranges and one for counts."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, posexplode, try_divide

from riskloom import policy
from riskloom.functions.outcomes import loans_and_defaults
from riskloom.functions.sqltext import as_number
from riskloom.operators.bucketing import BinLookup, apply_bin_lookups
from riskloom.operators.frames import create_local_df, window_total, fill_missing_counts


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count values in `bins[column]` equal-width bins between each column's minimum and maximum.

    Each bin covers `lo <= value < hi`, and the last bin also includes the maximum. Empty bins are
    included. Null and NaN are ignored, and a column with no values produces no rows.
    """
    edges = {}
    for name, (low, high) in _get_column_ranges(df, list(bins)).items():
        margin = 0.5 if low == high else 0.0
        edges[name] = _equal_width_edges(low - margin, high + margin, bins[name])

    rows = [
        (position, name, *bin_row)
        for position, (name, column_edges) in enumerate(edges.items())
        for bin_row in _enumerate_bins(column_edges)
    ]
    schema = "position int, feature string, bin_no int, lo double, hi double"
    bins_df = create_local_df(df.sparkSession, rows, schema)

    lookups = {
        f"_bin{i}": _build_bin_lookup(name, edges[name][1:-1])
        for i, name in enumerate(edges)
    }
    keys = ["position", "bin_no"]
    counts = (
        apply_bin_lookups(df, lookups, "int")
        .select(posexplode(array(*lookups).cast("array<int>")).alias(*keys))
        .groupBy(*keys)
        .agg(count("*").alias("loans"))
    )
    return (
        fill_missing_counts(bins_df, counts, keys)
        .orderBy(*keys)
        .select(*bins_df.columns[1:], "loans")
    )


def with_density(counts: DataFrame) -> DataFrame:
    """Add a `density` column, normalised so that the area under each histogram is 1."""
    area = window_total("loans", "feature") * (col("hi") - col("lo"))
    return counts.withColumn("density", try_divide("loans", area))


def default_rate_by_band(
    loans: DataFrame, column: str, num_bands: int = 15, label: str = policy.LABEL
) -> DataFrame:
    """Compute the default rate in equal-width bands of a column, each covering `lo < value <= hi`.

    The first edge is lowered by 0.1% of the range so that the minimum is included.
    """
    edges = []
    for low, high in _get_column_ranges(loans, [column]).values():
        if low == high:
            margin = 0.001 * abs(low) or 0.001
            edges = _equal_width_edges(low - margin, high + margin, num_bands)
        else:
            edges = [
                low - 0.001 * (high - low),
                *_equal_width_edges(low, high, num_bands)[1:],
            ]

    # Shift each cut to the next float so that a value equal to an edge falls in the lower band.
    lookup = _build_bin_lookup(
        column, [math.nextafter(edge, math.inf) for edge in edges[1:-1]]
    )
    banded = apply_bin_lookups(loans, {"band_no": lookup}, "int")
    counts = banded.groupBy("band_no").agg(*loans_and_defaults(label))
    schema = "band_no int, lo double, hi double"
    bands_df = create_local_df(loans.sparkSession, _enumerate_bins(edges), schema)
    return (
        fill_missing_counts(bands_df, counts, ["band_no"])
        .withColumn("default_rate", try_divide("defaults", "loans"))
        .orderBy("band_no")
    )


def _get_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum of each column, omitting columns with no values."""
    if not columns:
        return {}
    range_exprs = (
        f"array(min({as_number(name)}), max({as_number(name)}))" for name in columns
    )
    ranges = zip(columns, df.selectExpr(*range_exprs).first())
    return {name: (low, high) for name, (low, high) in ranges if low is not None}


def _equal_width_edges(low: float, high: float, num_bins: int) -> list[float]:
    step = (high - low) / num_bins
    return [*(low + k * step for k in range(num_bins)), high]


def _enumerate_bins(edges: Sequence[float]) -> list[tuple[int, float, float]]:
    return [
        (bin_no, lo, hi) for bin_no, (lo, hi) in enumerate(pairwise(edges), start=1)
    ]


def _build_bin_lookup(column: str, cuts: Sequence[float]) -> BinLookup:
    """Build a lookup of 1-based bin numbers. Missing values map to 0, which matches no bin."""
    return BinLookup(column, cuts, range(1, len(cuts) + 2), missing=0)
