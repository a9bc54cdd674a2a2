"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last preserve the input
columns. Every stage returns empty output for empty input, and handles nulls, very long texts
and duplicate rows the same way as its underlying operator.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.llm.decontamination import find_contamination
from riskloom.llm.mixing import plan_mixture, repeat_documents
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.queries import SHARDS, rotating_weights, toxicity_model
from riskloom.llm.sharding import assign_shards
from riskloom.session import get_session, resolve_output_folder
from riskloom.sources.tables import read_table, save_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below their language's toxicity threshold. Null texts are scored."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return _filter_preserving_schema(
        docs, lambda df: model.apply(df).filter(~col("rejected"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item. Those with no words are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    is_clean = ~col("contaminated")
    return _filter_preserving_schema(
        docs, lambda df: find_contamination(df, benchmark).filter(is_clean)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match source weights, or once if it has no words."""
    return _filter_preserving_schema(
        docs, lambda df: repeat_documents(plan_mixture(df, rotating_weights))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, overwriting existing columns with those names."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output under `out_dir` for the next to read."""
    output_root = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_parquet(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


def _filter_preserving_schema(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_fn` and return its rows with exactly the columns of `docs`.

    Pass-through columns are temporarily renamed so that result columns cannot overwrite them.
    """
    input_cols = [
        name for name in ("doc_id", "text", "lang", "source") if name in docs.columns
    ]
    aliased_cols = [
        name if name in input_cols else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return filter_fn(docs.toDF(*aliased_cols)).select(aliased_cols).toDF(*docs.columns)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="the folder in which each stage is saved")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir, arguments.out_dir)
