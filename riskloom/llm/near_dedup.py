"""Group near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Identical texts collapse into one node. Nodes whose signatures match across a whole band share a
bucket and become candidates, and candidates whose exact similarity meets the threshold are joined
by an edge. Groups are the connected components, computed without materialising the candidate pairs:

- A pre-clustering pass compares each node only within one block of each of its two largest buckets.
  This takes linear time and, because the blocks overlap, merges most of any large duplicate group.
- A final exhaustive pass compares, tile by tile, all candidates still in different groups. It skips
  only the pairs within a bucket's largest group, which are already connected.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    get,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.columns import (
    join_on_key,
    column,
    row_hash,
    temp_column_name,
    text_digest,
    text_or_empty,
)
from riskloom.llm.groups import (
    TILE_KEYS,
    node_block_id,
    connected_components,
    replicate_to_tiles,
    map_groups,
    multi_node_buckets,
)
from riskloom.llm.probminhash import Shingles
from riskloom.llm.text import text_slices
from riskloom.session import cut_lineage

# A node uses one slot in a block, plus one more per this many bytes of text.
BYTES_PER_BLOCK_SLOT = 8 * 2**10
# Skip verification if the estimated similarity is this many standard errors below the threshold.
PRUNING_STD_ERRORS = 7
ROUNDING_TOLERANCE = 1e-9
# Repeat pre-clustering while it helps and a bucket has over this many blocks outside its largest group.
HOT_BUCKET_BLOCKS = 4

LINKS_SCHEMA = "group long, joins long"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity `s` is missed with probability `(1 - s ** band_rows) ** bands`, which is
    3 in a million at the default threshold. `block` limits the number of documents per task and
    does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.bands < 128:
            raise ValueError(
                "The threshold must lie in (0, 1] and the bands number 1 to 127."
            )


def label_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `group_id` (the smallest id in the document's group), `group_size` and `kept`.

    Similarity is the probability Jaccard of word shingles weighted by frequency. It is scale
    invariant, so a text is a near duplicate of itself repeated. Words are split on ASCII whitespace
    with A-Z lowercased, and a text shorter than the shingle length forms a single shingle.

    Null text is treated as empty, and a text with no words is grouped only with identical texts.
    Texts are never truncated. The kept document has the smallest id, with nulls last and ties
    broken by text digest. Exact duplicates of the kept row are also marked as kept. Empty input
    produces empty output.
    """
    groups_df = _text_groups(docs, rule, id_col, text_col)
    canonical_col = temp_column_name(docs, "keeper")
    lookup_df = groups_df.select(
        col("digest").alias("key"), col("keeper").alias(canonical_col), "group_size"
    )
    is_kept = col(canonical_col) == _rank(id_col, text_col)
    labelled_df = join_on_key(docs, text_digest(text_col), lookup_df)
    return labelled_df.withColumns(
        {"group_id": col(canonical_col)["id"], "kept": is_kept}
    ).drop(canonical_col)


def drop_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one row per `label_near_duplicates` group, even if rows are duplicated."""
    key_col = temp_column_name(docs, "rank")
    row_num_col = temp_column_name(docs, "repeat")
    groups_df = _text_groups(docs, rule, id_col, text_col)
    canonical_df = groups_df.filter("keeper.digest = digest").select(
        col("keeper").alias(key_col)
    )
    # Drop exact duplicates first, which Spark also does map-side. The join reuses that shuffle.
    row_num = row_number().over(
        Window.partitionBy(key_col).orderBy(row_hash(docs, text_col))
    )
    ranked_df = docs.withColumn(key_col, _rank(id_col, text_col)).withColumn(
        row_num_col, row_num
    )
    return (
        ranked_df.filter(col(row_num_col) == 1)
        .join(canonical_df, key_col)
        .drop(key_col, row_num_col)
    )


def _rank(id_col: str, text_col: str) -> Column:
    """Build the key that identifies a document and orders it within its group."""
    doc_id = column(id_col)
    digest = text_digest(text_col)
    return struct(
        doc_id.isNull().alias("last"), doc_id.alias("id"), digest.alias("digest")
    )


def _text_groups(
    docs: DataFrame, rule: NearDuplicateConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return `digest`, `keeper` (the kept document's sort key) and `group_size` per distinct text."""
    ranked_df = docs.select(
        _rank(id_col, text_col).alias("rank"), text_or_empty(text_col).alias("text")
    )
    nodes_df = cut_lineage(
        ranked_df.select(
            "rank", "rank.digest", _make_signature_fn(rule)("text").alias("signed")
        )
        .groupBy("digest")
        .agg(
            F.min("rank").alias("rank"),
            F.count("*").alias("copies"),
            first("signed").alias("signed"),
        )
        .select(
            monotonically_increasing_id().alias("node"), "rank", "copies", "signed.*"
        )
    )
    banded_df = nodes_df.filter(col("signature").isNotNull()).select(
        "node", "places", _lsh_buckets(rule)
    )
    # Every node starts as a singleton group, so no bucket has a largest group yet.
    buckets_df = multi_node_buckets(banded_df, col("places")).selectExpr(
        "bucket", "size AS load", "-1L AS major", "0L AS major_load"
    )
    candidates_df = _with_buckets(banded_df.drop("places"), buckets_df).join(
        nodes_df, "node"
    )
    candidates_df = cut_lineage(candidates_df.withColumn("group", col("node")))
    texts_df = ranked_df.join(candidates_df, "rank").select("node", "signature", "text")
    labels_df = _verified_groups(
        candidates_df, cut_lineage(texts_df.dropDuplicates(["node"])), rule
    )

    group_aggs = F.min("rank").alias("keeper"), F.sum("copies").alias("group_size")
    summary_df = cut_lineage(labels_df.groupBy("group").agg(*group_aggs))
    node_groups_df = labels_df.select("node", "group").join(summary_df, "group")
    return nodes_df.join(node_groups_df, "node", "left").select(
        "rank.digest",
        coalesce("keeper", "rank").alias("keeper"),
        coalesce("group_size", "copies").alias("group_size"),
    )


def _make_signature_fn(rule: NearDuplicateConfig):
    """Build a UDF returning a text's signature (null if it has no words) and block slot count."""

    @arrow_udf("signature binary, places long")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = []
        for chunk in text_slices(texts, 2**18):
            shingles = Shingles.of(texts[chunk], rule.shingle_words)
            with_counts = zip(
                shingles.signatures(rule.bands * rule.band_rows), shingles.counts
            )
            signatures += [
                sig.tobytes() if n_shingles else None for sig, n_shingles in with_counts
            ]
        slots = (
            1
            + pc.binary_length(texts).to_numpy().astype(np.int64)
            // BYTES_PER_BLOCK_SLOT
        )
        fields = [pa.array(signatures, pa.binary()), pa.array(slots)]
        return pa.StructArray.from_arrays(fields, ["signature", "places"])

    return compute_signatures


def _lsh_buckets(rule: NearDuplicateConfig) -> Column:
    """Explode a signature into one `bucket` key per band. The keys sort by band."""
    band_bytes = 2 * rule.band_rows
    key_exprs = (
        f"shiftleft({band}L, 56) | "
        f"shiftrightunsigned(xxhash64(substring(signature, {band * band_bytes + 1}, {band_bytes})), 8)"
        for band in range(rule.bands)
    )
    return explode(array(*map(expr, key_exprs))).alias("bucket")


def _with_buckets(members_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Return one row per node of `members_df` with its buckets from `buckets_df`, largest first.

    A node has at most one bucket per band.
    """
    bucket_list = collect_list(struct("load", "bucket", "major", "major_load"))
    per_node = members_df.join(buckets_df, "bucket").groupBy(
        *members_df.drop("bucket").columns
    )
    return per_node.agg(sort_array(bucket_list, asc=False).alias("buckets"))


def _verified_groups(
    candidates_df: DataFrame, texts_df: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Label each candidate with its final `group`, the smallest node id in its component."""
    labels_df = candidates_df.drop("signature")
    pending_df = candidates_df
    hot_load = math.inf
    for iteration in count():
        preclustering = hot_load > 0
        nodes_df = pending_df.select("node", "group", "buckets").join(texts_df, "node")
        tiles_df = (
            _assign_two_blocks(nodes_df, rule, iteration)
            if preclustering
            else _exhaustive_tiles(nodes_df, rule)
        )
        tiles_df = tiles_df.select(*TILE_KEYS, "block", "group", "signature", "text")
        edges_df = map_groups(
            tiles_df,
            TILE_KEYS,
            partial(_link_tile, rule, not preclustering),
            LINKS_SCHEMA,
        )
        labels_df = labels_df.join(
            connected_components(edges_df).toDF("group", "root"), "group", "left"
        )
        labels_df = cut_lineage(
            labels_df.withColumn("group", coalesce("root", "group")).drop("root")
        )
        if not preclustering:
            return labels_df

        members_df = labels_df.selectExpr(
            "node", "group", "places", "explode(buckets.bucket) AS bucket"
        )
        buckets_df = cut_lineage(_multi_group_buckets(members_df))
        pending_df = _with_buckets(members_df, buckets_df)
        minor_load = col("load") - col("major_load")
        new_hot_load = (
            buckets_df.filter(minor_load > HOT_BUCKET_BLOCKS * rule.block)
            .agg(F.sum(minor_load))
            .first()[0]
            or 0
        )
        hot_load = new_hot_load if new_hot_load < hot_load / 2 else 0


def _multi_group_buckets(members_df: DataFrame) -> DataFrame:
    """Return the buckets that contain multiple groups, with their load and largest group."""
    group_loads_df = members_df.groupBy("bucket", "group").agg(
        F.sum("places").alias("load")
    )
    buckets_df = group_loads_df.groupBy("bucket").agg(
        F.sum("load").alias("load"),
        max_by("group", "load").alias("major"),
        F.max("load").alias("major_load"),
    )
    return buckets_df.filter("major_load < load")


def _assign_two_blocks(
    nodes_df: DataFrame, rule: NearDuplicateConfig, iteration: int
) -> DataFrame:
    """Assign each node to a random block in each of its two largest buckets.

    A node with only one bucket is assigned to up to two blocks of that bucket.
    """
    assignments = []
    for bucket_idx in (0, 1):
        bucket = coalesce(get("buckets", bucket_idx), get("buckets", 0))
        node_hash = xxhash64("node", lit(iteration), lit(bucket_idx))
        block = pmod(node_hash, ceil(bucket["load"] / rule.block))
        assignments.append(
            struct(bucket["bucket"].alias("bucket"), block.alias("block"))
        )
    assigned_df = nodes_df.select("*", inline(array_distinct(array(*assignments))))
    return assigned_df.withColumns({"low": col("block"), "high": col("block")})


def _exhaustive_tiles(nodes_df: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Build tiles pairing each node outside a bucket's largest group with the whole bucket."""
    minor_blocks = ceil((col("load") - col("major_load")) / rule.block)
    is_large = col("load") > rule.block
    major_blocks = when(is_large, ceil(col("major_load") / rule.block)).otherwise(0)
    in_major_block = (col("group") == col("major")) & is_large
    block = when(in_major_block, minor_blocks + node_block_id(major_blocks)).otherwise(
        node_block_id(minor_blocks)
    )
    paired_blocks = when(in_major_block, minor_blocks).otherwise(
        minor_blocks + major_blocks
    )
    return replicate_to_tiles(
        nodes_df.select("*", inline("buckets")).withColumn("block", block),
        paired_blocks,
    )


def _link_tile(
    rule: NearDuplicateConfig, first_band_only: bool, tile: pa.RecordBatch
) -> dict:
    """Verify a tile's candidate pairs and map each merged group to its new, smaller group id.

    With `first_band_only`, a pair is verified only in the first bucket it shares.
    """
    bucket, low, high = (tile[name][0].as_py() for name in TILE_KEYS)
    old_groups = tile["group"].to_numpy()
    blocks = tile["block"].to_numpy()
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint16)
    signatures = signatures.reshape(-1, rule.bands, rule.band_rows)
    std_error = np.sqrt(rule.threshold * (1 - rule.threshold) / signatures[0].size)
    cutoff = rule.threshold - ROUNDING_TOLERANCE

    groups, shingles = old_groups.copy(), None
    for row in range(1, len(groups)):
        should_compare = (groups[:row] != groups[row]) & (
            (blocks[:row] != blocks[row]) | (low == high)
        )
        candidates = np.flatnonzero(should_compare)
        matches = signatures[candidates] == signatures[row]
        band_matches = matches.all(axis=2)
        eligible = band_matches.any(axis=1) & (
            matches.mean(axis=(1, 2)) >= cutoff - PRUNING_STD_ERRORS * std_error
        )
        candidates = candidates[
            (
                eligible & (band_matches.argmax(axis=1) == bucket >> 56)
                if first_band_only
                else eligible
            )
        ]
        if not len(candidates):
            continue
        shingles = shingles or Shingles.of(tile["text"], rule.shingle_words)
        # Verify the first candidate alone: among near duplicates, one merge usually covers the rest.
        for batch in (candidates[:1], candidates[1:]):
            batch = batch[groups[batch] != groups[row]]
            if len(batch) > 1:
                batch = batch[shingles.similarity_bounds(row, batch) >= cutoff]
            for other in batch:
                if (
                    groups[other] != groups[row]
                    and shingles.similarity(row, other) >= cutoff
                ):
                    smaller_id, larger_id = sorted((groups[other], groups[row]))
                    groups[groups == larger_id] = smaller_id

    _, first_rows = np.unique(old_groups, return_index=True)
    merged_rows = first_rows[old_groups[first_rows] != groups[first_rows]]
    return {"group": old_groups[merged_rows], "joins": groups[merged_rows]}
