"""An idempotent Parquet sink for micro-batch upserts.

Batch `n` writes the directory `n-changes` (a delta), `n-gathered` (all deltas since the last
snapshot, compacted) or `n-full` (a snapshot). A directory is committed once Spark writes its
`_SUCCESS` marker. A replayed batch overwrites its own directories, so a restart neither loses nor
duplicates rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, max_by, struct

from riskloom.errors import MissingInputError
from riskloom.sources import storage
from riskloom.sources.tables import save_parquet

MAX_BROADCAST_KEYS = 1_000_000


def build_key_filter(
    batch_df: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the rows whose key appears in the batch.

    The keys of a small batch are broadcast to avoid shuffling the DataFrame being filtered.
    """
    keys_df = batch_df.select(*key)
    keys_df = (
        broadcast(keys_df)
        if keys_df.count() <= MAX_BROADCAST_KEYS
        else keys_df.distinct()
    )
    return lambda df: df.join(keys_df, list(key), "left_semi")


class KeyedTable:
    """A merge-on-read table with one row per `key`.

    An upsert writes only the changed rows, so its cost scales with the batch rather than the table.
    A new snapshot is written once the deltas reach `rewrite_share` of the current snapshot's size in
    bytes, after which older directories may be expired. Until then, deltas are compacted into one
    directory whenever `max_layers` of them accumulate.
    """

    def __init__(
        self,
        folder: str,
        key: Sequence[str],
        rewrite_share: float = 1.0,
        max_layers: int = 20,
    ) -> None:
        self._folder = folder
        self._key = list(key)
        self._rewrite_share = rewrite_share
        self._max_layers = max_layers

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write `rows` as a full snapshot and read it back from storage."""
        return save_parquet(rows, self._path(batch_id, "full"))

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and replace stored rows with matching keys.

        `changes_df` is evaluated exactly once, as required for the output of a stateful stream.
        """
        spark = changes_df.sparkSession
        layers = self._layers(spark, batch_id)
        if not layers:
            self.replace(changes_df, batch_id)
            return
        snapshot_path, *delta_paths = *layers, self._path(batch_id, "changes")
        save_parquet(changes_df.withColumn("_batch", lit(batch_id)), delta_paths[-1])
        delta_bytes = sum(storage.file_size(spark, path) for path in delta_paths)
        if delta_bytes >= self._rewrite_share * storage.file_size(spark, snapshot_path):
            self.replace(self._merged(spark, [snapshot_path, *delta_paths]), batch_id)
        elif len(delta_paths) >= self._max_layers:
            compacted_df = self._newest(spark.read.parquet(*delta_paths))
            save_parquet(compacted_df, self._path(batch_id, "gathered"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the latest committed batch."""
        batch_ids = self._batches(spark, "*")
        if not batch_ids:
            raise MissingInputError(f"No batch has been written to {self._folder} yet.")
        return self.before(spark, max(batch_ids) + 1)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Return the table as it was before `batch_id`, even on replay, or None if it did not exist."""
        layers = self._layers(spark, batch_id)
        return self._merged(spark, layers) if layers else None

    def touched_by(self, batch_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Like `before`, but return only the rows whose key appears in the batch.

        Each layer is filtered to these keys before the layers are merged.
        """
        spark = batch_df.sparkSession
        layers = self._layers(spark, batch_id)
        return (
            self._merged(spark, layers, build_key_filter(batch_df, self._key))
            if layers
            else None
        )

    def _path(self, batch_id: int, kind: str) -> str:
        return f"{self._folder}/{batch_id:010}-{kind}"

    def _batches(self, spark: SparkSession, kind: str) -> list[int]:
        """List the IDs of batches that have a committed directory of the given kind."""
        markers = storage.glob_paths(spark, f"{self._folder}/*-{kind}/_SUCCESS")
        return [int(marker.split("/")[-2].partition("-")[0]) for marker in markers]

    def _layers(self, spark: SparkSession, before: int) -> list[str]:
        """List the paths of the latest snapshot and subsequent deltas preceding batch `before`."""
        delta_paths: list[str] = []
        for batch_id in reversed(range(before)):
            snapshot_path = self._path(batch_id, "full")
            compacted_path = self._path(batch_id, "gathered")
            if storage.exists(spark, f"{snapshot_path}/_SUCCESS"):
                return [snapshot_path, *delta_paths]
            if storage.exists(spark, f"{compacted_path}/_SUCCESS"):
                snapshot_id = max(
                    n for n in self._batches(spark, "full") if n < batch_id
                )
                return [self._path(snapshot_id, "full"), compacted_path, *delta_paths]
            delta_paths.append(self._path(batch_id, "changes"))
            storage.require(spark, f"{delta_paths[-1]}/_SUCCESS")
        return []

    def _merged(
        self,
        spark: SparkSession,
        layers: Sequence[str],
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        snapshot_path, *delta_paths = layers
        snapshot_df = narrow(spark.read.parquet(snapshot_path))
        if not delta_paths:
            return snapshot_df
        latest_df = self._newest(narrow(spark.read.parquet(*delta_paths))).drop(
            "_batch"
        )
        return snapshot_df.join(latest_df, self._key, "left_anti").unionByName(
            latest_df
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_row = max_by(
            struct(*changes_df.drop(*self._key).columns), "_batch"
        ).alias("row")
        return (
            changes_df.groupBy(*self._key).agg(latest_row).select(*self._key, "row.*")
        )
