"""Weight of Evidence (WoE) encoding and Information Value (IV) for bins and categories."""

from collections.abc import Sequence
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    grouping,
    lit,
    posexplode,
    try_divide,
    when,
)

from riskloom import policy
from riskloom.functions.evidence import (
    information_value,
    jensen_shannon,
    weight_of_evidence,
)
from riskloom.functions.numbers import ratio_or_zero
from riskloom.functions.outcomes import class_counts
from riskloom.operators.bins import FeatureBins
from riskloom.operators.bucketing import BinLookup, apply_bin_lookups
from riskloom.operators.features import (
    DERIVED_FEATURES,
    coerce_numbers,
    derive_features,
)
from riskloom.operators.frames import (
    create_local_df,
    melt_text,
    name_at,
    window_rank,
    window_total,
    require_columns,
    fill_missing_counts,
)
from riskloom.session import cut_lineage

MISSING_BIN_INDEX = -1


def with_features(loans: DataFrame, bins: Sequence[FeatureBins]) -> DataFrame:
    """Coerce each binned feature to a numeric type, deriving absent features where possible."""
    features = [binning.feature for binning in bins]
    derivable = [
        name
        for name in features
        if name in DERIVED_FEATURES.keys() - set(loans.columns)
    ]
    loans = derive_features(loans, derivable)
    require_columns(loans, features)
    return coerce_numbers(loans, features)


def encode(loans: DataFrame, bins: Sequence[FeatureBins]) -> DataFrame:
    """Add `<feature>_woe` per feature: the WoE of the value's bin, or 0 for a missing value."""
    lookups = {b.encoded_column: BinLookup(b.feature, b.cuts, b.woes, 0) for b in bins}
    return apply_bin_lookups(with_features(loans, bins), lookups, "double")


def melt_bins(
    loans: DataFrame, bins: Sequence[FeatureBins], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per loan and feature, with `position` in `bins` and bin index `slot`."""
    lookups = {
        f"_slot{i}": BinLookup(b.feature, b.cuts, range(len(b.woes)), MISSING_BIN_INDEX)
        for i, b in enumerate(bins)
    }
    bin_indices = posexplode(array(*lookups).cast("array<int>")).alias(
        "position", "slot"
    )
    return apply_bin_lookups(with_features(loans, bins), lookups, "int").select(
        *keep, bin_indices
    )


def fill_empty_bins(counts: DataFrame, bins: Sequence[FeatureBins]) -> DataFrame:
    """Add empty bins and bin metadata to counts aggregated from `melt_bins` output.

    Each feature gets an extra row for missing values, with a null `bin_no`.
    """
    rows = []
    for position, b in enumerate(bins):
        bin_metadata = zip(
            b.numbers or count(1), pairwise([None, *b.cuts, None]), b.woes
        )
        rows += [
            (position, bin_index, b.feature, bin_no, lo, hi, woe)
            for bin_index, (bin_no, (lo, hi), woe) in enumerate(bin_metadata)
        ]
        rows.append((position, MISSING_BIN_INDEX, b.feature, None, None, None, 0.0))
    ddl = """position int, slot int, feature string, bin_no int, lo double, hi double,
        encoding double"""
    keys = ["position", "slot"]
    return fill_missing_counts(
        create_local_df(counts.sparkSession, rows, ddl), counts, keys
    ).drop("slot")


def compute_bin_woe(
    loans: DataFrame, bins: Sequence[FeatureBins], label: str = policy.LABEL
) -> DataFrame:
    """Recompute class counts, WoE and IV on `loans` for every bin, including empty bins."""
    return _with_woe(fill_empty_bins(_count_bins(loans, bins, label), bins), "feature")


def binning_table(
    loans: DataFrame, bins: Sequence[FeatureBins], label: str = policy.LABEL
) -> DataFrame:
    """Build the binning table for model documentation: each bin, then 'Missing' and 'Totals'.

    `lo` and `hi` are null for unbounded edges and in the 'Missing' and 'Totals' rows.
    """
    is_total = grouping("bin_no") == 1
    bin_label = coalesce(col("bin_no").cast("string"), lit("Missing"))
    loan_count = F.sum(col("goods") + col("bads"))
    total_loans = window_total("goods", "feature") + window_total("bads", "feature")
    return (
        compute_bin_woe(loans, bins, label)
        .withColumn("all_loans", total_loans)
        .groupingSets([["feature", "bin_no"], ["feature"]], "feature", "bin_no")
        .agg(
            when(is_total, "Totals").otherwise(bin_label).alias("bin_label"),
            *(when(~is_total, F.max(edge)).alias(edge) for edge in ("lo", "hi")),
            loan_count.alias("loans"),
            F.sum("goods").alias("goods"),
            F.sum("bads").alias("bads"),
            ratio_or_zero(loan_count, F.max("all_loans")).alias("share"),
            ratio_or_zero(F.sum("bads"), loan_count).alias("event_rate"),
            when(~is_total, F.sum("woe")).alias("woe"),
            F.sum("iv_term").alias("iv"),
            F.sum("js_term").alias("js"),
        )
        .orderBy("feature", asc_nulls_last("bin_no"), "bin_label")
        .drop("bin_no")
    )


def feature_iv(
    loans: DataFrame, bins: Sequence[FeatureBins], label: str = policy.LABEL
) -> DataFrame:
    """Compute each binned feature's IV on `loans`, as `(feature, iv)` rows."""
    return (
        compute_bin_woe(loans, bins, label)
        .groupBy("feature")
        .agg(F.sum("iv_term").alias("iv"))
    )


def feature_importance(
    iv_summary: DataFrame, iv_floor: float = policy.IV_FLOOR
) -> DataFrame:
    """Filter a `(feature, iv)` table to rows above `iv_floor` and rank them by descending IV."""
    return iv_summary.filter(col("iv") > iv_floor).select(
        "feature",
        col("iv").alias("information_value"),
        window_rank("iv").alias("sort_rank"),
    )


def top_feature_bins(
    loans: DataFrame,
    bins: Sequence[FeatureBins],
    top: int = 3,
    label: str = policy.LABEL,
) -> DataFrame:
    """Return per-bin WoE for the `top` features by IV, excluding the missing-value bin."""
    iv_window = Window.orderBy(desc("feature_iv"), "feature")
    return (
        compute_bin_woe(loans, bins, label)
        .withColumn("iv_rank", dense_rank().over(iv_window))
        .filter((col("iv_rank") <= top) & col("bin_no").isNotNull())
        .selectExpr(
            "feature", "bin_no", "iv_rank", "feature_iv", "goods + bads AS loans", "woe"
        )
        .orderBy("iv_rank", "bin_no")
    )


def iv_by_group(
    loans: DataFrame,
    bins: Sequence[FeatureBins],
    by: Sequence[str],
    label: str = policy.LABEL,
) -> DataFrame:
    """Compute each feature's IV per group to check the stability of its predictive power."""
    return (
        _with_woe(_count_bins(loans, bins, label, by), "position", *by)
        .groupBy("position", *by)
        .agg(
            F.sum(col("goods") + col("bads")).alias("loans"),
            F.sum("bads").alias("defaults"),
            F.sum("iv_term").alias("iv"),
        )
        .select(name_at([binning.feature for binning in bins]).alias("feature"), "*")
        .drop("position")
    )


def category_woe(
    loans: DataFrame, features: Sequence[str], label: str = policy.LABEL
) -> DataFrame:
    """Compute WoE and IV for categorical columns, treating each value (including null) as a bin.

    Supports high-cardinality columns: totals are broadcast-joined back as one row per feature.
    """
    counts = cut_lineage(
        melt_text(loans, features, [label])
        .groupBy("position", col("value").alias("category"))
        .agg(*class_counts(label))
    )

    def join_totals(df: DataFrame, **columns_by_alias: str) -> DataFrame:
        sums = (F.sum(column).alias(name) for name, column in columns_by_alias.items())
        return df.join(broadcast(df.groupBy("position").agg(*sums)), "position")

    counts_with_totals = join_totals(counts, all_goods="goods", all_bads="bads")
    woe_df = _with_woe_from_totals(
        counts_with_totals, col("all_goods"), col("all_bads")
    )
    return join_totals(woe_df, feature_iv="iv_term").select(
        name_at(features).alias("feature"),
        "category",
        "goods",
        "bads",
        "woe",
        "iv_term",
        "feature_iv",
    )


def _count_bins(
    loans: DataFrame, bins: Sequence[FeatureBins], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count goods and bads per feature and non-empty bin in a single scan."""
    melted = melt_bins(loans, bins, [*by, label])
    return melted.groupBy(*by, "position", "slot").agg(*class_counts(label))


def _with_woe(counts: DataFrame, *partition_by: str) -> DataFrame:
    """Add WoE and IV columns, using the class totals of each `partition_by` group."""
    totals = (window_total(name, *partition_by) for name in ("goods", "bads"))
    woe_df = _with_woe_from_totals(counts, *totals)
    return woe_df.withColumn("feature_iv", window_total("iv_term", *partition_by))


def _with_woe_from_totals(
    counts: DataFrame, total_goods: Column, total_bads: Column
) -> DataFrame:
    good_share = col("good_share")
    bad_share = col("bad_share")
    shares = {
        "good_share": try_divide("goods", total_goods),
        "bad_share": try_divide("bads", total_bads),
    }
    metrics = {
        "woe": weight_of_evidence(good_share, bad_share),
        "iv_term": information_value(good_share, bad_share),
        "js_term": jensen_shannon(good_share, bad_share),
    }
    return counts.withColumns(shares).withColumns(metrics)
