"""Train, apply and monitor credit scorecards on Spark."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskloom import policy
from riskloom.errors import RiskloomError
from riskloom.operators.merging import TREND_CHOICES
from riskloom.operators.selection import PREBINNERS
from riskloom.plans import model_reports
from riskloom.plans.dashboard import publish_dashboard
from riskloom.plans.intake import clean_delivery, publish_profile
from riskloom.plans.scoring import score_open_loans
from riskloom.plans.training import TrainingRun, TrainingSettings
from riskloom.queries.catalog import QUERIES
from riskloom.session import get_session
from riskloom.sources.deliveries import read_lines
from riskloom.sources.raw_loans import read_raw_loans
from riskloom.sources.stages import WRITERS, StageFolder
from riskloom.sources.tables import register_views

POSITIONAL_ARG_HELP = {
    "raw": "raw loans: a Parquet table, or headed CSV as a file or a folder",
    "files": "delivered CSV files, each with a header of its own",
    "run_dir": "the folder that holds a training run's tables",
    "data_dir": "the folder that holds the lender's tables as <name>.parquet",
    "output_dir": "the folder to write to",
    "model": "the model.json of a training run",
    "statement": "one Spark SQL statement",
}


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all five stages, from raw loans to scores, metrics and a saved model."""
    return _create_training_run(spark, args).run(args.raw, args.multiline)


def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Finish a run, keeping the stages that it has already saved."""
    return _create_training_run(spark, args).resume()


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 1: label the closed loans, drop sparse columns and fill gaps."""
    run = _create_training_run(spark, args)
    return run.clean(read_raw_loans(spark, args.raw, run.folder, args.multiline))


def intake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 1 from CSV files of differing layouts; unreadable lines are set aside."""
    return clean_delivery(
        read_lines(spark, args.files), _create_training_run(spark, args)
    )


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile CSV files at full width: their size, first records and the gaps of every column."""
    columns = publish_profile(
        read_lines(spark, args.files), StageFolder(spark, args.output_dir)
    )
    return columns.orderBy(columns["missing_share"].desc(), "file_name", "column_no")


def engineer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 2: parse text fields, cap outliers and derive features."""
    return _create_training_run(spark, args).engineer()


def encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 3: bin the features, and encode those with enough Information Value."""
    run = _create_training_run(spark, args)
    run.encode()
    return run.iv_summary()


def fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 4: fit the model and score every loan."""
    return _create_training_run(spark, args).score()


def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 5: measure the saved scores and save the diagnostic tables."""
    return _create_training_run(spark, args).evaluate()


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a run's binning table, WoE correlations and test-side report, and show the last."""
    run = _create_training_run(spark, args)
    model_reports.binning_table(run)
    model_reports.woe_correlation(run)
    return model_reports.holdout_report(run)


def sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refit a run's model at several IV floors and compare the results on its test side."""
    return model_reports.iv_floor_sweep(_create_training_run(spark, args))


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Make a run's model the saved scorecard of a data folder."""
    return model_reports.export_scorecard(
        _create_training_run(spark, args), args.data_dir
    )


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a run's scored loans as the dashboard's CSV datasets."""
    run = TrainingRun(spark, args.run_dir)
    return publish_dashboard(run.table("scored"), run.iv_summary(), args.output_dir)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the running loans with a saved model."""
    output = StageFolder(spark, args.output_dir)
    raw = read_raw_loans(spark, args.raw, output, args.multiline)
    return score_open_loans(raw, args.model, output)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    function = QUERIES[args.name]
    if "output_dir" in inspect.signature(function).parameters:
        return _save_if_requested(function(spark, args.data_dir, args.output_dir), args)
    return _save_if_requested(function(spark, args.data_dir), args)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the tables of a data folder."""
    register_views(spark, args.data_dir)
    return _save_if_requested(spark.sql(args.statement), args)


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each sets `job` to the function that carries it out."""
    parser = ArgumentParser(prog="riskloom", description=__doc__)
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add(job: Callable, *operands: str) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in operands:
            command.add_argument(name, help=POSITIONAL_ARG_HELP[name])
        if "raw" in operands:
            command.add_argument(
                "--multiline", action="store_true", help="CSV values span lines"
            )
        command.add_argument(
            "--rows", type=int, default=20, help="result rows to print"
        )
        command.add_argument(
            "--spark-log", default="ERROR", help="the level of Spark's own log"
        )
        return command

    for job, source in ((train, "raw"), (clean, "raw"), (intake, "files")):
        _add_settings_arguments(add(job, source, "run_dir"))
    for job in (engineer, encode, fit, evaluate, resume, report, sweep):
        _add_settings_arguments(add(job, "run_dir"))
    _add_settings_arguments(add(export, "run_dir", "data_dir"))
    add(profile, "files", "output_dir")
    add(dashboard, "run_dir", "output_dir")
    add(score, "raw", "model", "output_dir")

    named = add(query, "data_dir")
    named.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'list'"
    )
    named.add_argument(
        "--output-dir", help="where a query that writes tables keeps them"
    )
    for command in (named, add(sql, "data_dir", "statement")):
        command.add_argument(
            "--save", metavar="PATH", help="save the whole result in this folder"
        )
        command.add_argument(
            "--format", choices=WRITERS, default="parquet", help="for --save"
        )
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        job=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.job is None:
        for name, function in QUERIES.items():
            print(f"{name:31}{function.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    spark.sparkContext.setLogLevel(args.spark_log)
    try:
        args.job(spark, args).show(args.rows, truncate=40)
    except (RiskloomError, AnalysisException) as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 1
    return 0


def _save_if_requested(result: DataFrame, args: Namespace) -> DataFrame:
    return WRITERS[args.format](result, args.save) if args.save else result


def _add_settings_arguments(command: ArgumentParser) -> None:
    usual = TrainingSettings()
    add = command.add_argument
    add(
        "--origination",
        action="store_true",
        help="use only what is known when a loan is granted",
    )
    add(
        "--prebins",
        choices=PREBINNERS,
        default=usual.prebins,
        help="how candidate cuts are found",
    )
    add(
        "--trend",
        choices=TREND_CHOICES,
        default=usual.trend,
        help="of the bins' default rates",
    )
    add(
        "--iv-floor",
        type=float,
        default=usual.iv_floor,
        help="the IV that a kept feature exceeds",
    )
    add(
        "--test-share",
        type=float,
        default=usual.test_share,
        help="the share of loans held out",
    )
    add("--seed", type=int, default=usual.seed, help="of the train/test split")
    add(
        "--format",
        choices=WRITERS,
        default=usual.file_format,
        help="of the tables written",
    )


def _create_training_run(spark: SparkSession, args: Namespace) -> TrainingRun:
    settings = TrainingSettings(
        candidates=(
            policy.ORIGINATION_FEATURES
            if args.origination
            else policy.CANDIDATE_FEATURES
        ),
        prebins=args.prebins,
        trend=args.trend,
        iv_floor=args.iv_floor,
        test_share=args.test_share,
        seed=args.seed,
        file_format=args.format,
    )
    return TrainingRun(spark, args.run_dir, settings)
