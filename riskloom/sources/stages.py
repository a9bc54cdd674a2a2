"""Store the output tables of a multi-stage run and track which stages are complete."""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.sources import storage
from riskloom.sources.csv_files import read_saved_csv, save_csv
from riskloom.sources.tables import read_parquet, save_parquet

WRITERS = {"parquet": save_parquet, "csv": save_csv}
READERS = {"parquet": read_parquet, "csv": read_saved_csv}


@dataclass(frozen=True)
class StageManifest:
    """Completion record for a stage, holding its file format, schema and computed metadata.

    `source` is the `stamp` of the upstream stage and is used to detect stale output.
    """

    stamp: str
    source: str | None
    file_format: str
    schema: dict
    facts: dict


class StageFolder:
    """Named stage tables stored under one directory.

    A stage's manifest is written last, inside its table directory. Overwriting the table deletes
    the manifest first, so an interrupted stage is never treated as complete.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._file_format = file_format

    def path(self, name: str) -> str:
        """Return the path of the named table or file."""
        return f"{self._folder}/{name}"

    def save(self, name: str, table: DataFrame) -> DataFrame:
        """Overwrite the named table and read it back from storage."""
        return WRITERS[self._file_format](table, self.path(name))

    def finish(
        self, stage: str, table: DataFrame, source: StageManifest | None, **facts
    ) -> None:
        """Mark a saved stage as complete by writing its manifest."""
        stamp = uuid.uuid4().hex
        source_stamp = source.stamp if source else None
        manifest = StageManifest(
            stamp, source_stamp, self._file_format, table.schema.jsonValue(), facts
        )
        storage.write_text(
            self._spark, self._receipt_path(stage), json.dumps(asdict(manifest))
        )

    def receipt(self, stage: str) -> StageManifest | None:
        """Return the stage's manifest, or None if the stage is missing or incomplete."""
        try:
            return StageManifest(
                **json.loads(storage.read_text(self._spark, self._receipt_path(stage)))
            )
        except (MissingInputError, json.JSONDecodeError):
            return None

    def require(self, stage: str) -> StageManifest:
        """Return the stage's manifest, raising `MissingInputError` unless the stage is complete."""
        manifest = self.receipt(stage)
        if manifest is None:
            raise MissingInputError(
                f"The '{stage}' stage in {self._folder} is missing or unfinished. Run it first."
            )
        return manifest

    def read(self, stage: str) -> tuple[DataFrame, StageManifest]:
        """Read a completed stage with its saved schema and return the DataFrame and manifest."""
        manifest = self.require(stage)
        schema = StructType.fromJson(manifest.schema)
        return (
            READERS[manifest.file_format](self._spark, self.path(stage), schema),
            manifest,
        )

    def _receipt_path(self, stage: str) -> str:
        return self.path(f"{stage}/_receipt.json")
