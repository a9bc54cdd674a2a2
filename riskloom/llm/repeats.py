"""Cross-document duplicate detection for operators that emit many records per document.

Tens of records per hundred words are too many to shuffle as rows. Each task therefore buffers them
in arrays, resolves local duplicates on the map side, and shuffles the rest as one packed payload
per bucket. However often a passage occurs, its bucket receives it about once per task. The results
are joined back to each document as a list of integers, called its marks.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from riskloom.llm.arrays import to_list_array, offsets, concat_ranges, find_runs, mix64
from riskloom.llm.columns import (
    join_on_key,
    column,
    temp_column_name,
    text_or_empty,
    with_fields,
)
from riskloom.llm.text import text_slices

BUCKET_TEXT_BYTES = 6 * 2**20
RECORD_BUFFER_BYTES = 16 * 2**20
MAX_ID = 2**63 - 1

MARK_FIELDS = [("id", "<i8"), ("variant", "<i8"), ("mark", "<i8")]
_PAYLOAD_SCHEMA = "bucket int, settled boolean, parcel binary"
_ANCHOR_DTYPE = np.dtype([*MARK_FIELDS, ("route", "<u4"), ("check", "<u4")])


@dataclass(frozen=True)
class Corpus:
    """Documents with an ordering key and a bucket count derived from their total size.

    The key is `(id, variant)`, with null ids ordered last. If ids are not unique, `variant` is a
    text hash that distinguishes the rows; otherwise it is zero and adds no shuffle cost.
    """

    docs: DataFrame
    key: Column
    text: Column
    total_bytes: int
    buckets: int

    @classmethod
    def measure(cls, docs: DataFrame, id_col: str, text_col: str) -> "Corpus":
        doc_id = coalesce(column(id_col).cast("long"), lit(MAX_ID))
        text = text_or_empty(text_col)
        total_bytes, has_unique_ids = docs.agg(
            coalesce(F.sum(octet_length(text)), lit(0)),
            F.count("*") == count_distinct(doc_id),
        ).first()
        variant = lit(0).cast("long") if has_unique_ids else xxhash64(text)
        num_partitions = _num_shuffle_partitions(docs)
        buckets = num_partitions * (
            total_bytes // (num_partitions * BUCKET_TEXT_BYTES) + 1
        )
        return cls(
            docs,
            struct(doc_id.alias("id"), variant.alias("variant")),
            text,
            total_bytes,
            buckets,
        )

    def texts(self, marks_df: DataFrame | None = None) -> DataFrame:
        """Return `(id, variant, text)` for each document.

        If `marks_df` is given, return only the marked documents and include their `marks`.
        """
        doc_cols = [
            *(self.key[field].alias(field) for field in ("id", "variant")),
            self.text.alias("text"),
        ]
        if marks_df is None:
            return self.docs.select(doc_cols)
        marks_col = temp_column_name(self.docs, "marks")
        joined = join_on_key(
            self.docs, self.key, marks_df.toDF("key", marks_col), "inner"
        )
        return joined.select(*doc_cols, col(marks_col).alias("marks"))

    def rewrite(
        self, marks_df: DataFrame, transform: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Return all documents with the fields of `transform(text, marks)` added as columns."""
        marks_col = temp_column_name(self.docs, "marks")
        joined = join_on_key(self.docs, self.key, marks_df.toDF("key", marks_col))
        marks = coalesce(col(marks_col), array().cast("array<long>"))
        return with_fields(joined, transform(self.text, marks)).drop(marks_col)


def new_records(batch: pa.RecordBatch, rows: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed record for each index in `rows` and fill in its document key."""
    records = np.zeros(len(rows), dtype)
    for field in ("id", "variant"):
        records[field] = batch[field].to_numpy()[rows]
    return records


def pack(records: np.ndarray) -> bytes:
    """Serialize records in byte-plane order for better compression."""
    return (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
        .T.tobytes()
    )


def unpack(parcels: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Deserialize payloads written by `pack` into a single record array."""
    width = np.dtype(dtype).itemsize
    planes = [
        np.frombuffer(payload, np.uint8).reshape(width, -1).T for payload in parcels
    ]
    rows = np.concatenate([np.empty((0, width), np.uint8), *planes])
    return np.ascontiguousarray(rows).reshape(-1).view(dtype)


def shuffle_and_mark(
    texts: DataFrame,
    buckets: int,
    extract: Callable[[pa.RecordBatch], np.ndarray],
    settle: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    resolve: Callable[[list[bytes]], np.ndarray],
    encode: Callable[[np.ndarray], bytes] = pack,
) -> DataFrame:
    """Shuffle records by `route` and return `(key, marks)` for each marked document.

    `extract` builds records from a batch of texts. `settle` splits a task's records into marks
    resolved on the map side and records that must be compared across tasks. The latter keep their
    order and are serialized by `encode`. `resolve` reduces the payloads of one bucket to marks.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deduplicated = map(_deduplicate_batch, batches)
        extracted = (
            extract(batch[rows])
            for batch in deduplicated
            for rows in text_slices(batch["text"])
        )
        for records in _buffer_records(extracted):
            marks, unresolved = settle(records)
            yield partition_by_document(marks)
            bucket = unresolved["route"] % buckets
            unresolved["route"] = 0
            yield _encode_payloads(unresolved, bucket, encode, settled=False)

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        marks = unpack(
            bucket["parcel"].filter(bucket["settled"]).to_pylist(), MARK_FIELDS
        )
        if (
            unresolved := bucket["parcel"]
            .filter(pc.invert(bucket["settled"]))
            .to_pylist()
        ):
            marks = np.concatenate([marks, _as_marks(resolve(unresolved))])
        return pa.table(partition_by_document(marks))

    def partition_by_document(marks: np.ndarray) -> pa.RecordBatch:
        doc_bucket = mix64((marks["id"] ^ marks["variant"]).view(np.uint64)) % buckets
        return _encode_payloads(_as_marks(marks), doc_bucket, pack, settled=True)

    # Map-side results depend on row order, so sort to keep task retries deterministic.
    mapped = texts.sortWithinPartitions("id", "variant").mapInArrow(
        map_partition, _PAYLOAD_SCHEMA
    )
    resolved = _group_by_bucket(mapped).applyInArrow(reduce_bucket, _PAYLOAD_SCHEMA)
    marks_df = _group_by_bucket(resolved).applyInArrow(
        _group_marks_by_document, "id long, variant long, marks array<long>"
    )
    return marks_df.select(struct("id", "variant").alias("key"), "marks")


def mark_shared_anchors(
    corpus: Corpus, hash_anchors: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Mark anchors whose hash occurs under multiple ids, by their index within the document.

    `hash_anchors` returns the row index and 64-bit hash of each anchor in a batch, in text order.
    Only half of each hash is shuffled, which allows a few false positives but no false negatives.
    """

    def extract(batch: pa.RecordBatch) -> np.ndarray:
        rows, hashes = hash_anchors(batch["text"])
        records = new_records(batch, rows, _ANCHOR_DTYPE)
        records["mark"] = concat_ranges(0, np.bincount(rows))
        records["route"], records["check"] = hashes >> 32, hashes.astype(np.uint32)
        return records

    def resolve_locally(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_shared, is_first = _shared_and_first_masks(records)
        return records.compress(is_shared), records.compress(is_first | ~is_shared)

    def resolve(parcels: list[bytes]) -> np.ndarray:
        records = unpack(parcels, _ANCHOR_DTYPE)
        return records.compress(_shared_and_first_masks(records)[0])

    return shuffle_and_mark(
        corpus.texts(), corpus.buckets, extract, resolve_locally, resolve
    )


def marked_anchor_mask(batch: pa.RecordBatch, anchor_rows: np.ndarray) -> np.ndarray:
    """Return a mask of the anchors marked by `mark_shared_anchors`, given their row indices."""
    row_offsets = offsets(np.bincount(anchor_rows, minlength=batch.num_rows))[:-1]
    marks = batch["marks"]
    is_marked = np.zeros(len(anchor_rows), bool)
    is_marked[
        np.repeat(row_offsets, marks.value_lengths().to_numpy())
        + marks.flatten().to_numpy()
    ] = True
    return is_marked


def _shared_and_first_masks(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for anchors sharing a hash across ids, and for one representative per hash."""
    hashes = records["route"].astype(np.uint64) << 32 | records["check"]
    order = np.argsort(hashes)
    starts, counts = find_runs(hashes[order])
    ids = records["id"][order]
    has_multiple_ids = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(
        ids, starts
    )
    is_shared, is_first = np.zeros((2, len(records)), bool)
    is_shared[order] = np.repeat(has_multiple_ids, counts)
    is_first[order[starts]] = True
    return is_shared, is_first


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _group_by_bucket(parcels: DataFrame) -> GroupedData:
    """Group by bucket, assigning buckets round-robin. Hashing so few keys would cause skew."""
    return parcels.repartitionById(_num_shuffle_partitions(parcels), "bucket").groupBy(
        "bucket"
    )


def _group_marks_by_document(bucket: pa.Table) -> pa.Table:
    """Unpack a bucket's payloads into one row of sorted marks per document."""
    marks = unpack(bucket["parcel"].to_pylist(), MARK_FIELDS)
    order = np.lexsort((marks["mark"], marks["variant"], marks["id"]))
    ids, variants, values = (marks[name][order] for name, _ in MARK_FIELDS)
    starts, counts = find_runs(ids, variants)
    mark_lists = to_list_array(values, counts)
    return pa.table(
        {"id": ids[starts], "variant": variants[starts], "marks": mark_lists}
    )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a sorted batch by document key. Marks are later joined to all rows of a key."""
    first_rows, _ = find_runs(batch["id"].to_numpy(), batch["variant"].to_numpy())
    return batch if len(first_rows) == batch.num_rows else batch.take(first_rows)


def _buffer_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= RECORD_BUFFER_BYTES:
            records = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield records
    if buffered_bytes:
        yield np.concatenate(buffer)


def _as_marks(records: np.ndarray) -> np.ndarray:
    return records[[name for name, _ in MARK_FIELDS]].astype(MARK_FIELDS)


def _encode_payloads(
    records: np.ndarray,
    bucket: np.ndarray,
    encode: Callable[[np.ndarray], bytes],
    settled: bool,
) -> pa.RecordBatch:
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts, counts = find_runs(bucket[order])
    payloads = [
        encode(records.take(order[start : start + count]))
        for start, count in zip(starts, counts)
    ]
    return pa.record_batch(
        {
            "bucket": bucket[order[starts]].astype(np.int32),
            "settled": np.full(len(starts), settled),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )
