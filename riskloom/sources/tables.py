"""Batch and streaming I/O for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.scores import risk_tier
from riskloom.functions.sqltext import quoted
from riskloom.sources import storage

# By default Spark skips files over a week older than the newest, such as restored or moved files.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`. The table may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name))


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the Parquet table at `path`. Passing `schema` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(storage.require(spark, path))


def save_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back from storage."""
    df.write.parquet(storage.validate_overwrite_path(path, by=df), mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream existing and new files from the table at `path`, using its current schema.

    A large backlog is split into several micro-batches so that a failure does not lose all progress.
    """
    schema = read_parquet(spark, path).schema
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table in `data_dir` as a temp view, adding `risk_tier` to scored tables."""
    for path in storage.glob_paths(
        spark, storage.require(spark, table_path(data_dir, "*"))
    ):
        df = spark.read.parquet(path)
        if "credit_score" in df.columns and "risk_tier" not in df.columns:
            df = df.withColumn("risk_tier", risk_tier(df["credit_score"]))
        df.createOrReplaceTempView(
            quoted(path.rpartition("/")[2].removesuffix(".parquet"))
        )
