"""Load and score the loans in a raw export, then build the ledger analyses."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskloom.operators import ledger
from riskloom.operators.frames import conform_to_schema
from riskloom.operators.scorecard import Scorecard
from riskloom.plans.loading import load_loans, score_new_loans
from riskloom.session import run_concurrently
from riskloom.sources.stages import StageFolder

# The overview schema shared by all analyses, and the mapping from their column names to it.
OVERVIEW_SCHEMA = {
    "analysis": "string",
    "group_label": "string",
    "loans": "bigint",
    "defaults": "bigint",
    "pct": "decimal(5,2)",
    "avg_credit_score": "decimal(5,1)",
}
OVERVIEW_COLUMN_MAPPING = {
    **dict.fromkeys(["total_loans", "tier_count"], "loans"),
    **dict.fromkeys(
        ["default_rate_pct", "avg_default_prob_pct", "pct_of_total"], "pct"
    ),
}


def refresh_ledger(raw: DataFrame, scorecard: Scorecard, data_dir: str) -> DataFrame:
    """Load and score new loans in `data_dir`, overwrite the analyses, and return their union.

    Loading and scoring only append missing rows, so the job is safe to rerun after any failure.
    """
    loans = load_loans(raw, data_dir)
    scores = score_new_loans(loans, scorecard, data_dir)
    analyses = {
        "default_by_income_band": ledger.default_by_income_band(loans),
        "default_by_purpose": ledger.default_by_purpose(loans),
        "monthly_default_trend": ledger.monthly_default_trend(loans),
        "score_by_employment": ledger.score_by_employment(scores, loans),
        "tier_concentration": ledger.tier_concentration(scores),
    }
    output = StageFolder(raw.sparkSession, f"{data_dir}/analyses")

    def publish(name: str) -> DataFrame:
        saved = output.save(name, analyses[name])
        renamed = saved.withColumnsRenamed(
            {saved.columns[0]: "group_label", **OVERVIEW_COLUMN_MAPPING}
        )
        return conform_to_schema(
            renamed.withColumn("analysis", lit(name)), OVERVIEW_SCHEMA
        )

    published = run_concurrently(
        raw.sparkSession, *(partial(publish, name) for name in analyses)
    )
    return reduce(DataFrame.union, published)
