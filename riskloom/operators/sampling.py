"""Seeded, exact-size sampling for the train/test split and detail views.

Each row's key is hashed with the seed, and the rows with the lowest hashes are sampled. Only the
hash threshold has to be computed, so sampling is a simple comparison with no sort or shuffle of the
rows. The result is deterministic regardless of storage layout or task retries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from riskloom import policy
from riskloom.operators.ordering import with_row_number
from riskloom.operators.quantiles import Distributions

TRAIN, TEST = "train", "test"

# Hashes are truncated to the number of bits that a double can represent exactly.
SAMPLE_HASH_BITS = 53


def stratified_split(
    loans: DataFrame,
    key: Sequence[str] = (policy.KEY,),
    label: str = policy.LABEL,
    test_share: float = policy.TEST_SHARE,
    seed: int = policy.SEED,
) -> DataFrame:
    """Add a `split` column, stratified by label, with exactly `ceil(test_share * n)` test rows.

    If ids can repeat, include enough columns in `key` to make rows with equal keys interchangeable.
    """
    return fit_split(loans, key, label, test_share, seed)(loans)


def fit_split(
    loans: DataFrame,
    key: Sequence[str] = (policy.KEY,),
    label: str = policy.LABEL,
    test_share: float = policy.TEST_SHARE,
    seed: int = policy.SEED,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that reproduces `stratified_split` on any DataFrame of the same loans."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")

    def allocate_quotas(sizes: Mapping[str, int]) -> dict[str, int]:
        total = sizes["goods"] + sizes["bads"]
        test_size = math.ceil(Fraction(str(test_share)) * total)
        test_bads = math.floor(
            Fraction(test_size * sizes["bads"], total or 1) + Fraction(1, 2)
        )
        return {"goods": test_size - test_bads, "bads": test_bads}

    strata = {"goods": col(label) == 0, "bads": col(label) == 1}
    add_sample_flag = _fit_stratified_sampler(loans, strata, allocate_quotas, key, seed)
    split = when(col("_drawn"), TEST).otherwise(TRAIN)
    return lambda df: add_sample_flag(df).withColumn("split", split).drop("_drawn")


def split_summary(loans: DataFrame, label: str = policy.LABEL) -> DataFrame:
    """Return the loan count, default count and default rate per split."""
    return loans.groupBy("split").agg(
        count("*").alias("loans"),
        F.sum(label).alias("defaults"),
        avg(label).alias("default_rate"),
    )


def exact_sample(
    df: DataFrame,
    size: int,
    key: Sequence[str] = (policy.KEY,),
    seed: int = policy.SEED,
) -> DataFrame:
    """Return a uniform sample of exactly `size` rows, or all rows if `df` has fewer."""
    sampler = _fit_stratified_sampler(
        df, {"rows": lit(True)}, lambda _: {"rows": size}, key, seed
    )
    return sampler(df).filter("_drawn").drop("_drawn")


def _fit_stratified_sampler(
    df: DataFrame,
    strata: Mapping[str, Column],
    allocate_quotas: Callable[[Mapping[str, int]], Mapping[str, int]],
    key: Sequence[str],
    seed: int,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that flags each stratum's allocated number of rows as `_drawn`."""
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *key), 64 - SAMPLE_HASH_BITS)
    hashes = Distributions(
        df.select(
            *(
                when(condition, row_hash).alias(name)
                for name, condition in strata.items()
            )
        ),
        list(strata),
    )
    quotas = allocate_quotas({name: hashes[name].count for name in strata})

    is_sampled = lit(False)
    for name, quota in quotas.items():
        if quota >= hashes[name].count:
            is_sampled |= strata[name]

    ties = []
    ranks = {
        name: [quota]
        for name, quota in quotas.items()
        if 0 < quota < hashes[name].count
    }
    for name, cell in hashes.locate(ranks).items():
        threshold = int(cell["lo"].item())
        is_sampled |= strata[name] & (row_hash <= threshold)
        excess = cell["last"].item() - quotas[name]
        if excess:
            # Duplicate rows tie at the hash threshold, and only some fit within the quota.
            ties.append(
                ((strata[name] & (row_hash == threshold)).eqNullSafe(True), excess)
            )

    def add_sample_flag(rows: DataFrame) -> DataFrame:
        tie_dfs = []
        for is_tied, excess in ties:
            duplicates = with_row_number(rows.filter(is_tied), "_copy")
            tie_dfs.append(
                duplicates.withColumn("_drawn", col("_copy") > excess).drop("_copy")
            )
            rows = rows.filter(~is_tied)
        return reduce(
            DataFrame.unionByName, tie_dfs, rows.withColumn("_drawn", is_sampled)
        )

    return add_sample_flag
