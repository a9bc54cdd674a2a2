"""Build model reports from the saved artifacts of a training run.

Reports reuse the run's bins and train/test split, so they describe the same model that scored the
run's loans. Each report is saved in the run's folder.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrays_zip,
    broadcast,
    col,
    expr,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    when,
    zeroifnull,
)

from riskloom import policy
from riskloom.functions.outcomes import class_counts
from riskloom.operators import decisions, discrimination, woe
from riskloom.operators.correlation import correlation_matrix
from riskloom.operators.frames import create_local_df
from riskloom.operators.logistic import LogisticModel, count_patterns, fit_logistic
from riskloom.operators.sampling import TEST, TRAIN
from riskloom.plans.training import TrainingRun
from riskloom.session import run_concurrently
from riskloom.sources.models import save_scorecard

# Conventional lower bounds for weak, medium, strong and suspicious Information Value (IV).
IV_FLOORS = (0.02, 0.10, 0.30, 0.50)


def holdout_report(run: TrainingRun) -> DataFrame:
    """Report precision, recall, F1, the confusion matrix and AUC on the run's test set."""
    test = run.table("scored").filter(col("split") == TEST)
    counts = decisions.confusion_counts(test)
    matrix = decisions.confusion_matrix(counts).withColumnRenamed("actual", "label")
    auc = discrimination.ranking_metrics(discrimination.class_curve(test)).select("auc")
    report = decisions.classification_report(counts).join(
        broadcast(matrix), "label", "left"
    )
    return run.folder.save("holdout_report", report.withColumn("auc", auc.scalar()))


def binning_table(run: TrainingRun) -> DataFrame:
    """Report the fitted bins of all candidate features, selected or not, ranked by feature IV."""
    bins = [counts.encoding() for counts in run.binned()]
    table = woe.binning_table(run.table("features"), bins)
    rank = array_position(lit([b.feature for b in bins]), col("feature")).cast("int")
    ranked = table.select(*table.columns[:2], rank.alias("iv_rank"), *table.columns[2:])
    return run.folder.save("binning_table", ranked)


def woe_correlation(run: TrainingRun) -> DataFrame:
    """Report correlations between the selected WoE-encoded features, with their cut points."""
    encoded = run.table("woe")
    candidate_bins = (counts.encoding() for counts in run.binned())
    selected_bins = [b for b in candidate_bins if b.encoded_column in encoded.columns]
    features = [b.feature for b in selected_bins]
    woe_values = encoded.select(*(b.encoded_column for b in selected_bins)).toDF(
        *features
    )
    column_mapping = {"column_a": "feature_a", "column_b": "feature_b"}
    matrix = correlation_matrix(woe_values, features).withColumnsRenamed(column_mapping)

    all_cuts = array(*(lit(list(b.cuts)).cast("array<double>") for b in selected_bins))
    cuts_by_feature = map_from_arrays(lit(features), all_cuts)
    cut_cols = (
        cuts_by_feature[col(f"feature_{side}")].alias(f"cuts_{side}") for side in "ab"
    )
    saved = run.folder.save("woe_correlation", matrix)
    return saved.select(*column_mapping.values(), *cut_cols, "pairs", "correlation")


def export_scorecard(run: TrainingRun, data_dir: str) -> DataFrame:
    """Write the run's model to the scorecard tables in `data_dir` and return them joined.

    Each bin row includes its feature's coefficient. Other model parameters have `bin_no` 0.
    """
    model = run.model()
    run.folder.save("coefficients", model.coefficient_table(run.spark))
    bins, params = save_scorecard(run.spark, model.scorecard, data_dir)
    edges = (
        when(F.abs(edge) < float("inf"), col(edge)).alias(edge) for edge in ("lo", "hi")
    )
    return (
        params.join(bins.withColumnRenamed("feature", "param"), "param", "left")
        .select(
            "param", zeroifnull("bin_no").alias("bin_no"), "param_value", *edges, "woe"
        )
        .orderBy(col("bin_no") > 0, "param", "bin_no")
    )


def iv_floor_sweep(
    run: TrainingRun, thresholds: Sequence[float] = IV_FLOORS
) -> DataFrame:
    """Report test metrics for a model at each IV threshold, with and without repayment features.

    All models use the run's bins and train/test split. Configurations that select the same features
    share one fitted model. The saved table has one row per configuration and coefficient.
    """
    binned = [counts for counts in run.binned() if counts.iv > min(thresholds)]
    exclusions_by_pool = {"all": (), "origination": policy.REPAYMENT_COLUMNS}
    bins_by_config = {
        (pool, Decimal(str(threshold))): tuple(
            b.encoding()
            for b in binned
            if b.iv > threshold and b.feature not in excluded
        )
        for pool, excluded in exclusions_by_pool.items()
        for threshold in thresholds
    }
    encoded = woe.encode(run.table("scored"), [counts.encoding() for counts in binned])
    feature_sets = list(dict.fromkeys(filter(None, bins_by_config.values())))
    jobs = (
        partial(_fit_on_train, encoded, [b.encoded_column for b in fs])
        for fs in feature_sets
    )
    models = run_concurrently(run.spark, *jobs)

    rows = []
    for config, bins in bins_by_config.items():
        index = feature_sets.index(bins) if bins else None
        terms = (
            [*models[index].coefficients.values(), models[index].intercept]
            if bins
            else []
        )
        rows.append((*config, [b.feature for b in bins], index, terms))
    ddl = """candidates string, iv_floor decimal(3,2), features array<string>, model int,
        coefficients array<double>"""
    test_metrics = broadcast(_evaluate_on_test(encoded, models))
    results = create_local_df(run.spark, rows, ddl).join(test_metrics, "model", "left")
    results = results.withColumn("test_loans", lit(run.test_loans()).cast("bigint"))
    results = run.spark.createDataFrame(results.toArrow())

    metric_cols = ("test_loans", "auc", "gini", "ks")
    term_names = array_append("features", "intercept").alias("term")
    terms = inline(arrays_zip(term_names, col("coefficients").alias("coefficient")))
    run.folder.save(
        "iv_floor_sweep", results.select("candidates", "iv_floor", *metric_cols, terms)
    )
    return results.select("candidates", "iv_floor", "features", *metric_cols)


def _fit_on_train(encoded: DataFrame, columns: Sequence[str]) -> LogisticModel:
    train = encoded.filter(col("split") == TRAIN)
    return fit_logistic(count_patterns(train, [*columns, policy.LABEL]), columns)


def _evaluate_on_test(encoded: DataFrame, models: Sequence[LogisticModel]) -> DataFrame:
    """Compute exact AUC and Gini and grid-based KS for all models at once, by `model` index."""
    probabilities = array(*(model.probability() for model in models)).cast(
        "array<double>"
    )
    predictions = encoded.filter(col("split") == TEST).select(
        policy.LABEL, posexplode(probabilities).alias("model", "predicted_proba")
    )
    keys = ["model"]
    ranking = discrimination.ranking_metrics(
        discrimination.class_curve(predictions, keys), keys
    )
    point = discrimination.grid_point(col("predicted_proba")).alias("point_no")
    grid = discrimination.grid_curve(
        predictions.groupBy(*keys, point).agg(*class_counts()), keys
    )
    ks_by_model = grid.groupBy(*keys).agg(
        F.max(expr(discrimination.KS_GAP_SQL)).alias("ks")
    )
    return ranking.select(*keys, "auc", "gini").join(ks_by_model, keys)
