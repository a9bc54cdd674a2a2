"""Weight of Evidence (WoE) and Information Value (IV) of a bin.

The arguments are the bin's shares of all good loans and of all bad loans. A bin that is missing
either class would have infinite WoE, so its metrics are set to 0.
"""

from pyspark.sql import Column
from pyspark.sql.functions import log, try_divide, when


def weight_of_evidence(good_share: Column, bad_share: Column) -> Column:
    """Compute a bin's WoE: positive if it is safer than the portfolio, negative if riskier."""
    return _zero_unless_both_classes(
        good_share, bad_share, log(try_divide(good_share, bad_share))
    )


def information_value(good_share: Column, bad_share: Column) -> Column:
    """Compute a bin's non-negative contribution to its feature's IV."""
    contribution = (good_share - bad_share) * log(try_divide(good_share, bad_share))
    return _zero_unless_both_classes(good_share, bad_share, contribution)


def jensen_shannon(good_share: Column, bad_share: Column) -> Column:
    """Compute a bin's contribution to the Jensen-Shannon divergence between the two classes."""
    mean_share = (good_share + bad_share) / 2
    good_term, bad_term = (
        share * log(try_divide(share, mean_share)) for share in (good_share, bad_share)
    )
    return _zero_unless_both_classes(good_share, bad_share, (good_term + bad_term) / 2)


def iv_strength(iv: Column) -> Column:
    """Map an IV to its conventional strength label. 'Suspicious' usually means target leakage."""
    return (
        when(iv < 0.02, "Not useful")
        .when(iv <= 0.10, "Weak")
        .when(iv <= 0.30, "Medium")
        .when(iv <= 0.50, "Strong")
        .when(iv > 0.50, "Suspicious")
    )


def _zero_unless_both_classes(
    good_share: Column, bad_share: Column, value: Column
) -> Column:
    return when((good_share > 0) & (bad_share > 0), value).otherwise(0.0)
