"""Exact and bounded-rank-error quantiles, computed without sorting or shuffling input rows.

Spark's `percentile` and `median` collect every distinct value of a group in one task. Here, one
scan builds a histogram of narrow cells for every column. Later scans split only the cells that
contain a target rank, until each has one distinct value. Scans use map-side aggregation and return
a bounded number of cells regardless of table size. Two or three scans are typical.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, floor, lit, when

from riskloom.errors import TooManyRowsError
from riskloom.operators.frames import create_local_df, melt_numbers
from riskloom.operators.ordering import running_totals

# Approximate upper bound on the number of cells returned by a refinement scan.
CELLS_PER_SCAN = 2**18
MIN_PARTS_PER_CELL = 16

# Hard limit on cells per scan (40 bytes each). Any single column fits at a resolution of 1024.
MAX_CELLS = 2**22

# Bounds on the natural logarithm of any positive double.
LOG_FLOOR, LOG_CEILING = -745, 710
MISSING_BAND = -(2**31)


@dataclass(frozen=True)
class Distribution:
    """Histogram of one column: sorted, disjoint cells with `lo`, `hi`, `rows` and `bads`."""

    cells: pd.DataFrame
    missing: int
    missing_bads: int

    @property
    def count(self) -> int:
        """The number of non-missing values."""
        return int(self.cells["rows"].sum())

    def holding(self, ranks: Iterable[int]) -> pd.DataFrame:
        """Return the cell containing each 1-based rank, with the cell's highest rank as `last`."""
        cum_rows = self.cells["rows"].cumsum()
        return self.cells.assign(last=cum_rows).iloc[
            np.searchsorted(cum_rows, list(ranks))
        ]

    def filled(self, value: float) -> "Distribution":
        """Impute missing values with `value`, which must not fall inside a multi-value cell."""
        if not self.missing or math.isnan(value):
            return self
        imputed_cell = {
            "lo": value,
            "hi": value,
            "rows": self.missing,
            "bads": self.missing_bads,
        }
        cells = pd.concat([self.cells, self.cells.head(1).assign(**imputed_cell)])
        return Distribution(cells.sort_values("lo", ignore_index=True), 0, 0)


class Distributions:
    """Histograms of several numeric columns, scanned and refined together.

    The first scan uses logarithmic bands, `resolution` per factor of e, so it needs no prior
    statistics and is robust to outliers. `df` must return the same rows on every scan.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        label: str | None = None,
        resolution: int = 128,
    ) -> None:
        self._rows = df.withColumn("_bad", col(label) if label else lit(0))
        self._resolution = resolution
        self._columns: dict[str, Distribution] = {}
        if not columns:
            return
        cells = _count_cells(self._values(columns))
        for position, column in enumerate(columns):
            column_cells = cells[cells["position"] == position]
            missing_cells = column_cells[column_cells["band"] == MISSING_BAND]
            self._columns[column] = Distribution(
                column_cells.drop(missing_cells.index).sort_values(
                    "lo", ignore_index=True
                ),
                int(missing_cells["rows"].sum()),
                int(missing_cells["bads"].sum()),
            )

    def __getitem__(self, column: str) -> Distribution:
        return self._columns[column]

    def refine(self, select_cells: Callable[[str, Distribution], pd.DataFrame]) -> None:
        """Split the cells returned by `select_cells` until it returns only single-value cells."""
        while True:
            selected = {
                name: select_cells(name, dist) for name, dist in self._columns.items()
            }
            cells_to_split = {
                name: cells[(cells["lo"] < cells["hi"]) & ~cells.index.duplicated()]
                for name, cells in selected.items()
            }
            cells_to_split = {
                name: cells for name, cells in cells_to_split.items() if len(cells)
            }
            if not cells_to_split:
                return
            self._split(cells_to_split)

    def locate(
        self, ranks: Mapping[str, Sequence[int]], tolerance: float = 0.0
    ) -> dict[str, pd.DataFrame]:
        """Return the cell containing each rank, refined so that `lo` is the value at that rank.

        `tolerance` saves scans by allowing a rank error of that fraction of the non-missing count.
        """

        def select_coarse_cells(column: str, dist: Distribution) -> pd.DataFrame:
            cells = dist.holding(ranks.get(column, ()))
            return cells[cells["rows"] > tolerance * dist.count]

        self.refine(select_coarse_cells)
        return {
            column: self[column].holding(targets) for column, targets in ranks.items()
        }

    def quantiles(
        self, columns: Iterable[str], levels: Sequence[float]
    ) -> dict[str, list[float | None]]:
        """Return exact quantiles interpolated at `level * (n - 1)`, or None for empty columns."""
        indices = {
            name: [q * (self[name].count - 1) for q in levels] for name in columns
        }
        ranks = {
            name: [rank for index in column_indices for rank in _bounding_ranks(index)]
            for name, column_indices in indices.items()
            if self[name].count
        }
        result: dict[str, list[float | None]] = {
            name: [None] * len(levels) for name in indices
        }
        for name, cells in self.locate(ranks).items():
            values = cells["lo"].tolist()
            result[name] = list(
                map(_interpolate, indices[name], values[::2], values[1::2])
            )
        return result

    def fill_with_medians(
        self, columns: Sequence[str], prefetch_levels: Mapping[str, float]
    ) -> dict[str, float | None]:
        """Impute each histogram's missing values with its exact median, and return the medians.

        `prefetch_levels` maps imputed columns to a level that will be requested from `quantiles`
        later. These are refined together with the medians, so they need no additional scans.
        """
        ranks = {
            c: _bounding_ranks((self[c].count - 1) / 2)
            for c in columns
            if self[c].count
        }
        for name in ranks.keys() & prefetch_levels.keys():
            count = self[name].count
            missing_count = self[name].missing
            # Imputation shifts values above the median up by one rank per missing value.
            for rank in _bounding_ranks(
                prefetch_levels[name] * (count + missing_count - 1)
            ):
                ranks[name] += [min(rank, count), max(rank - missing_count, 1)]
        self.locate(ranks)

        medians = {
            name: median for name, (median,) in self.quantiles(columns, [0.5]).items()
        }
        self._columns |= {name: self[name].filled(medians[name]) for name in ranks}
        return medians

    def _values(self, columns: Sequence[str]) -> DataFrame:
        # ln(0) is null and `least` skips nulls, so zero gets band 0 from its sign.
        magnitude = f"(least(ln(abs(value)), {LOG_CEILING}) - ({LOG_FLOOR})) * {self._resolution}"
        band = f"coalesce(int(signum(value) * ceil({magnitude})), {MISSING_BAND})"
        return melt_numbers(self._rows, columns, ["_bad"]).withColumn(
            "band", expr(band)
        )

    def _split(self, cells_to_split: Mapping[str, pd.DataFrame]) -> None:
        """Split the given cells into narrower ones in a single scan of the affected columns."""
        bounds = [
            (position, cell.band, cell.lo, cell.hi)
            for position, cells in enumerate(cells_to_split.values())
            for cell in cells.itertuples()
        ]
        if (
            sum(cells["rows"].sum() for cells in cells_to_split.values())
            <= CELLS_PER_SCAN
        ):
            key = "value"
        else:
            num_parts = max(CELLS_PER_SCAN // len(bounds), MIN_PARTS_PER_CELL)
            key = f"floor((value - start) / (stop - start) * {num_parts})"

        ddl = "position int, band int, start double, stop double"
        bounds_df = broadcast(create_local_df(self._rows.sparkSession, bounds, ddl))
        joined = self._values(list(cells_to_split)).join(
            bounds_df, ["position", "band"]
        )
        refined = _count_cells(
            joined.where("value BETWEEN start AND stop"), "start", expr(key)
        )
        for position, (column, parents) in enumerate(cells_to_split.items()):
            cells = [
                self[column].cells.drop(parents.index),
                refined[refined["position"] == position],
            ]
            merged = pd.concat(cells).sort_values("lo", ignore_index=True)
            self._columns[column] = replace(self[column], cells=merged)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact interpolated quantiles per column, ignoring null and NaN."""
    return Distributions(df, columns).quantiles(columns, levels)


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    tolerance: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per column with a relative rank error of at most `tolerance`.

    Unlike a merged sketch, the estimate does not depend on how the rows are partitioned.
    """
    distributions = Distributions(df, columns, resolution=512)
    ranks = {
        name: [
            max(1, math.ceil(distributions[name].count * p / 100)) for p in percentiles
        ]
        for name in columns
        if distributions[name].count
    }
    # The nearest bound is at most half a cell away, so cells may span twice the tolerance.
    estimates = {name: [None] * len(percentiles) for name in columns}
    for name, cells in distributions.locate(ranks, 2 * tolerance).items():
        is_closer_to_hi = cells["last"] - ranks[name] < cells["rows"] / 2
        estimates[name] = np.where(is_closer_to_hi, cells["hi"], cells["lo"]).tolist()
    rows = [
        (name, percentile, distributions[name].count, estimate)
        for name in columns
        for percentile, estimate in zip(percentiles, estimates[name])
    ]
    ddl = "column_name string, percentile int, n bigint, estimate double"
    return create_local_df(df.sparkSession, rows, ddl)


def grouped_quantiles(
    df: DataFrame, by: Sequence[str], specs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Compute exact interpolated quantiles per group.

    `specs` maps output names to `(column, level)`. Nothing is collected to the driver, so there is
    no limit on the number or size of groups. Groups with only missing values are omitted.
    """
    columns = list(dict.fromkeys(column for column, _ in specs.values()))
    values = melt_numbers(df, columns, by).where(col("value").isNotNull())
    counts = values.groupBy(*by, "position", "value").agg(F.count("*").alias("n"))
    ranked = running_totals(counts, ["value"], ["n"], [*by, "position"])

    def quantile(column: str, level: float) -> Column:
        matches_column = col("position") == columns.index(column)
        index = level * (col("total_n") - 1)
        low, high = (
            F.min(when(matches_column & (col("cum_n") > round_fn(index)), col("value")))
            for round_fn in (floor, ceil)
        )
        return low + F.max(when(matches_column, index - floor(index))) * (high - low)

    return ranked.groupBy(*by).agg(
        *(quantile(*spec).alias(name) for name, spec in specs.items())
    )


def _count_cells(values: DataFrame, *finer: Column | str) -> pd.DataFrame:
    agg_exprs = (
        "min(value) AS lo",
        "max(value) AS hi",
        "count(*) AS rows",
        "sum(_bad) AS bads",
    )
    cells = values.groupBy("position", "band", *finer).agg(*map(expr, agg_exprs))
    limited_df = cells.select("position", "band", "lo", "hi", "rows", "bads").limit(
        MAX_CELLS + 1
    )
    table = limited_df.toArrow()
    if table.num_rows > MAX_CELLS:
        raise TooManyRowsError(
            f"Over {MAX_CELLS:,} cells of values; take fewer columns at a time."
        )
    return table.to_pandas()


def _bounding_ranks(spot: float) -> list[int]:
    return [math.floor(spot) + 1, math.ceil(spot) + 1]


def _interpolate(spot: float, low: float, high: float) -> float:
    fraction = spot % 1
    if low == high:
        return low
    return (low + high) / 2 if fraction == 0.5 else low + fraction * (high - low)
