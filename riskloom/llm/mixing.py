"""Resample sources to target mixture weights using entropy balancing.

The sampling rates `r` that stay closest to 1 in relative entropy while meeting each source's token
target are exponential tilts, `r = exp(tilt * size)`, capped at `max_copies`. The tilts minimise a
convex dual whose gradient is each target's residual and whose Hessian is diagonal, so a full Newton
step needs only one aggregation over the data. The rates are then rounded to integer copy counts.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    signum,
    struct,
    when,
    xxhash64,
)

from riskloom.errors import RiskloomError
from riskloom.llm.columns import (
    join_on_key,
    column,
    hash_inputs,
    temp_column_name,
    text_or_empty,
)
from riskloom.llm.groups import map_groups
from riskloom.operators.frames import collect_small, create_local_df
from riskloom.session import cut_lineage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-7
MAX_NEWTON_STEPS = 100
ROUNDING_BATCH_SIZE = 4096

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    keep_lengths: bool = False,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Adds `size`, `source_size`, `target` (per source), `rate`, `copies` and `taken`, which is
    `copies * size`. Size is the number of words split on ASCII whitespace, unless `size` supplies
    a token count. The token budget, `budget` times the corpus total, is allocated by `weights`:
    either a mapping (missing sources get weight 0) or a function of the source names, sorted by
    code point with null last. Each target is capped at `max_copies` times the source size, and the
    excess is redistributed to the other sources.

    Tilting by size makes a downsampled source drop its long documents first. With `keep_lengths`,
    entropy is measured per token instead of per document, so the rate is uniform within a source.

    A null source is treated as a separate source. Null or empty text has size 0, is not tilted and
    gets one copy, unless its source has weight 0. Ids only seed the rounding and may be null or
    duplicated; duplicate rows get the same copy count. The result is deterministic, and empty
    input produces empty output.
    """
    text = text_or_empty(text_col)
    source = column(source_col).cast("string")
    key_cols = [column(id_col), source, text, *([] if size is None else [size])]
    hash_cols = [lit(seed), *hash_inputs(key_cols)]
    join_key = struct(
        xxhash64(*hash_cols).alias("draw"), F.hash(*hash_cols[::-1]).alias("check")
    )
    tokens = (
        regexp_count(text, lit(WORD_PATTERN))
        if size is None
        else greatest(size, lit(0))
    )
    sizes_df = docs.select(
        join_key.alias("key"), source.alias("source"), tokens.cast("long").alias("size")
    )
    sizes_df = cut_lineage(
        sizes_df.groupBy("key", "source", "size").agg(F.count("*").alias("rows"))
    )

    count_aggs = F.sum("rows").alias("rows"), F.count("*").alias("units")
    histogram_df = cut_lineage(sizes_df.groupBy("source", "size").agg(*count_aggs))
    problem = _MixtureDualProblem(histogram_df, max_copies, keep_lengths)
    sources_df = problem.solve(weights, budget)

    rates_df = sizes_df.join(
        broadcast(sources_df), sizes_df["source"].eqNullSafe(sources_df["name"])
    )
    batch_id = pmod(col("key.check"), col("lots")).alias("lot")
    rates_df = rates_df.select(
        "number", batch_id, "key.*", "size", "rows", problem.rate.alias("rate")
    )
    schema = "number int, draw long, check int, size long, rate double, copies int"
    rounded_df = map_groups(rates_df, ["number", "lot"], _round_batch_rates, schema)
    plan_df = rounded_df.join(broadcast(sources_df), "number").select(
        struct("draw", "check").alias("key"),
        *("size", "source_size", "target", "rate", "copies"),
        (col("copies") * col("size")).alias("taken"),
    )
    return join_on_key(docs, join_key, plan_df)


def repeat_documents(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of the `plan_mixture` output `copies` times."""
    copy_col = temp_column_name(plan_df, "copy")
    return plan_df.withColumn(copy_col, explode(array_repeat(lit(0), "copies"))).drop(
        copy_col
    )


def capped_targets(limits: np.ndarray, weights: np.ndarray, total: float) -> np.ndarray:
    """Allocate `total` by weight up to `limits`, redistributing any excess to uncapped entries."""
    is_capped = np.zeros(len(limits), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        allocations = (
            (total - limits[is_capped].sum()) * weights / (uncapped_weight or 1)
        )
        exceeds_limit = ~is_capped & (allocations > limits)
        if not exceeds_limit.any():
            return np.where(is_capped, limits, allocations)
        is_capped |= exceeds_limit


class _MixtureDualProblem:
    """The entropy balancing dual over `cells`, a histogram of row counts by source and size."""

    def __init__(self, cells: DataFrame, max_copies: int, keep_lengths: bool):
        self.cells, self.max_copies = cells, max_copies
        self.feature = signum("size") if keep_lengths else col("size").cast("double")
        capped_rate = least(exp(col("tilt") * self.feature), lit(float(max_copies)))
        self.rate = when(col("wanted"), capped_rate).otherwise(0.0)

    def solve(self, weights: Weights, budget: float) -> DataFrame:
        """Return one row per source with its size, token target and the tilt that meets it."""
        tokens = F.sum(col("size") * col("rows"))
        source_stats = collect_small(
            self.cells.groupBy("source").agg(tokens, F.sum("units")), "sources"
        )
        source_stats.sort(key=lambda row: (row.source is None, row.source))
        names, sizes, distinct_counts = (
            [row[field] for row in source_stats] for field in range(3)
        )
        shares = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        shares = np.array(shares, float)
        limits = self.max_copies * np.array(sizes, float)
        if budget <= 0 or self.max_copies < 1 or not np.all(shares >= 0):
            raise ValueError(
                "The budget and the copies must be positive and no weight negative."
            )

        targets = capped_targets(limits, shares, budget * sum(sizes))
        tilts = self._newton(names, targets, limits).tolist()
        batch_counts = [count // ROUNDING_BATCH_SIZE + 1 for count in distinct_counts]
        columns = (
            range(len(names)),
            names,
            sizes,
            targets.tolist(),
            (shares > 0).tolist(),
        )
        return create_local_df(
            self.cells.sparkSession,
            zip(*columns, tilts, batch_counts),
            "number int, name string, source_size long, target double, wanted boolean, "
            "tilt double, lots long",
        )

    def _newton(
        self, names: list, targets: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find the tilts at which the dual's gradient is zero, using Newton's method.

        Steps use the log of the token count, which is nearly linear in the tilt. The `max_copies`
        cap breaks that linearity, so a step that leaves the bracket falls back to bisection.
        """
        # At this tilt even a single-token document reaches `max_copies`.
        max_tilt = math.log(self.max_copies) + 1
        tilts = np.where(targets >= limits, max_tilt, 0.0)
        low = np.full(len(names), -np.inf)
        high = np.full(len(names), max_tilt)
        unconverged = (targets > 0) & (targets < limits)
        for _ in range(MAX_NEWTON_STEPS):
            expected_tokens, curvature = self._moments(names, tilts)
            unconverged &= np.abs(expected_tokens - targets) > TOLERANCE * targets
            if not unconverged.any():
                return tilts
            low = np.where(expected_tokens < targets, tilts, low)
            high = np.where(expected_tokens > targets, tilts, high)
            with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
                next_tilts = (
                    tilts
                    - np.log(expected_tokens / targets) * expected_tokens / curvature
                )
            bisected = np.where(np.isfinite(low), (low + high) / 2, high - 1)
            next_tilts = np.where(
                (low < next_tilts) & (next_tilts < high), next_tilts, bisected
            )
            tilts = np.where(unconverged, next_tilts, tilts)
        raise RiskloomError("The rates of the mixture did not converge.")

    def _moments(self, names: list, tilts: np.ndarray) -> np.ndarray:
        """Return each source's expected token count and its derivative with respect to the tilt."""
        rows = zip(range(len(names)), names, tilts.tolist())
        tilts_df = create_local_df(
            self.cells.sparkSession, rows, "number int, name string, tilt double"
        )
        tilts_df = broadcast(tilts_df.withColumn("wanted", lit(True)))
        expected_tokens = self.rate * col("size") * col("rows")
        is_uncapped = col("tilt") * self.feature <= math.log(self.max_copies)
        slope = when(is_uncapped, expected_tokens * self.feature).otherwise(0.0)
        joined_df = self.cells.join(tilts_df, col("source").eqNullSafe(col("name")))
        moments = sorted(
            joined_df.groupBy("number")
            .agg(F.sum(expected_tokens), F.sum(slope))
            .collect()
        )
        return np.array(moments, float).reshape(-1, 3)[:, 1:].T


def _round_batch_rates(lot: pa.RecordBatch) -> dict:
    """Round the rates in a single-source batch to copy counts, preserving its token total.

    Uses randomised rounding, longest document first. Each document's rounding error adjusts the
    probabilities of the shorter ones, and a choice they could not compensate for is avoided.
    """
    order = np.lexsort(
        (lot["draw"].to_numpy(), -lot["size"].to_numpy() * lot["rows"].to_numpy())
    )
    columns = {name: lot[name].to_numpy()[order] for name in lot.schema.names}
    fractions, copies = np.modf(columns["rate"])
    tokens = columns["size"] * columns["rows"] * (fractions > 0)
    draws = columns["draw"].view(np.uint64) / 2**64

    residual = expected = float(fractions @ tokens)
    remaining_tokens = int(tokens.sum())
    for idx in np.flatnonzero(tokens).tolist():
        size = int(tokens[idx])
        fraction = float(fractions[idx])
        remaining_tokens -= size
        excess = size - residual
        shortfall = residual - remaining_tokens
        if max(excess, shortfall) > 0:
            round_up = excess < shortfall
        else:
            round_up = draws[idx] * expected < fraction * residual
        copies[idx] += round_up
        residual = residual - size * round_up
        expected = expected - size * fraction
    return {**columns, "copies": copies.astype(np.int32)}
