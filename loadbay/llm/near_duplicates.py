"""Detect near-duplicate documents using SimHash and a Gray-order hierarchical index.

Only distinct fingerprints are indexed, so exact duplicates share one entry. Fingerprints are bucketed in several
tables, each keyed on a different combination of bit blocks, so any two within the Hamming radius share a bucket in
at least one table. Spark sorts each bucket by Gray rank and splits it into size-bounded runs. A tree is built over
each bucket's runs, with each node storing the masked bit pattern common to its subtree. Joins traverse the tree
level by level, pruning a pair of subtrees once their patterns differ by more than the radius. This spreads a
skewed bucket across many tasks without missing any pair. Tasks then search the candidate run pairs
(see `gray_index`) and return a spanning forest instead of all pairs.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.arrays import bounded_ranges, map_texts
from loadbay.llm.corpus import (
    read_corpus_table,
    row_key,
    temp_column_name,
    sanitize_text,
)
from loadbay.llm.gray_index import GRAY_SHIFTS, GrayForest, label_components
from loadbay.operators.graphs import connected_components
from loadbay.operators.joins import skew_join
from loadbay.session import materialize, temporary_folder

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Use more tables with longer keys once the expected bucket size for unrelated fingerprints exceeds this.
BUCKET_FINGERPRINTS = 4_096
MAX_KEY_BLOCKS = 4
RUN_FINGERPRINTS = 16_384
NODE_CHILDREN = 16
FINGERPRINT_BATCH_SIZE = 1 << 16


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(HASH_SEED)
    )
    bit_votes = np.zeros(64, np.int64)
    while len(
        chunk := np.fromiter(itertools.islice(hashes, np.iinfo(np.int16).max), "<u8")
    ):
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(chunk)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of `text` as a long: the bits set in over half of the XXH64 hashes of its word shingles.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text shorter than a shingle yields a single
    shingle, and text with no words hashes to zero. The text must not be null.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_texts(text.cast("binary"), compute_fingerprints, "long")


def table_masks(n_fingerprints: int, max_bits: int) -> list[int]:
    """Return the key bitmask of each table as a long.

    `max_bits` differing bits affect at most `max_bits` blocks, so at least one table's key still matches.
    """
    for key_blocks in range(1, MAX_KEY_BLOCKS + 1):
        n_blocks = max_bits + key_blocks
        if n_fingerprints <= BUCKET_FINGERPRINTS * 2 ** (64 * key_blocks / n_blocks):
            break
    block_masks = [
        (1 << 64 * (i + 1) // n_blocks) - (1 << 64 * i // n_blocks)
        for i in range(n_blocks)
    ]
    return (
        np.array(
            list(map(sum, itertools.combinations(block_masks, key_blocks))), np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_gray_runs(
    fingerprints: DataFrame, masks: list[int], run_fingerprints: int
) -> DataFrame:
    """Split each `bucket` into Gray-ordered runs, with their `members` and masks of their common `ones` and `zeros`."""
    entries = fingerprints.withColumn(
        "mask", F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks)))
    )
    rank = functools.reduce(
        lambda code, shift: code.bitwiseXOR(F.shiftrightunsigned(code, shift)),
        GRAY_SHIFTS,
        F.col("fingerprint"),
    )
    keyed = entries.select(
        "fingerprint", "mask", F.expr("fingerprint & mask AS key"), rank.alias("rank")
    )
    ordered = keyed.repartitionByRange("mask", "key", "rank").sortWithinPartitions(
        "mask", "key", "rank"
    )
    with_run_ids = ordered.selectExpr(
        "fingerprint",
        "struct(mask, key) AS bucket",
        f"monotonically_increasing_id() div {run_fingerprints:d} AS run",
    )
    return with_run_ids.groupBy("bucket", "run").agg(
        F.bit_and("fingerprint").alias("ones"),
        F.bitwise_not(F.bit_or("fingerprint")).alias("zeros"),
        F.collect_list("fingerprint").alias("members"),
    )


def _build_upper_levels(runs: DataFrame, work_dir: str) -> list[DataFrame]:
    """Build the tree levels, roots first, for buckets with multiple `runs`. A node's id is its first `run`."""
    bucket_window = Window.partitionBy("bucket")
    position_cols = {
        "place": F.row_number().over(bucket_window.orderBy("run")) - 1,
        "n_runs": F.count("*").over(bucket_window),
    }
    nodes = materialize(
        runs.drop("members").withColumns(position_cols).filter("n_runs > 1"), work_dir
    )
    max_runs = nodes.agg(F.max("n_runs")).first()[0] or 0
    levels = []
    while not levels or NODE_CHILDREN ** len(levels) < max_runs:
        nodes = nodes.groupBy(
            "bucket", F.expr(f"place div {NODE_CHILDREN} AS place")
        ).agg(
            F.collect_list(F.struct("run", "ones", "zeros")).alias("children"),
            F.min("run").alias("run"),
            F.bit_and("ones").alias("ones"),
            F.bit_and("zeros").alias("zeros"),
        )
        levels.insert(0, nodes)
    return levels


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, content: Column) -> DataFrame:
    """Replace the `earlier` and `later` node ids of each pair with the `content` of those nodes."""
    for side in ("earlier", "later"):
        lookup = nodes.select(
            "bucket", F.col("run").alias(side), content.alias("content")
        )
        pairs = (
            pairs.join(lookup, ["bucket", side])
            .drop(side)
            .withColumnRenamed("content", side)
        )
    return pairs


def find_candidate_run_pairs(
    runs: DataFrame, max_bits: int, work_dir: str
) -> DataFrame:
    """Return all (`earlier`, `later`) run pairs in each `bucket` whose patterns differ by at most `max_bits` bits.

    Children are compared only if their parents are also within `max_bits`. The result reads from files in `work_dir`.
    """
    levels = _build_upper_levels(runs, work_dir)
    pairs = levels[0].selectExpr("bucket", "run AS earlier", "run AS later")
    min_distance = (
        "bit_count((earlier.ones & later.zeros) | (earlier.zeros & later.ones))"
    )
    for nodes in levels:
        child_pairs = _join_pair_nodes(pairs, nodes, F.explode("children"))
        candidates = child_pairs.filter(
            f"earlier.run <= later.run AND {min_distance} <= {max_bits:d}"
        )
        pairs = candidates.selectExpr(
            "bucket", "earlier.run AS earlier", "later.run AS later"
        )
    return pairs.filter("earlier < later")


def _build_search_groups(runs: DataFrame, max_bits: int, work_dir: str) -> DataFrame:
    """Return the groups of `runs` to search: each run on its own, plus each pair from `find_candidate_run_pairs`."""
    pairs = _join_pair_nodes(
        find_candidate_run_pairs(runs, max_bits, work_dir), runs, F.col("members")
    )
    single_runs = runs.filter("size(members) > 1").selectExpr("array(members) AS runs")
    return single_runs.union(pairs.selectExpr("array(earlier, later)"))


def _find_spanning_edges(search_groups: pa.ListArray, max_bits: int) -> pa.RecordBatch:
    runs = search_groups.flatten()
    fingerprints = runs.flatten().to_numpy()
    forest = GrayForest(fingerprints.view(np.uint64), runs.value_lengths().to_numpy())
    group_offsets = search_groups.offsets.to_numpy() - search_groups.offsets[0].as_py()
    pairs = forest.near_pairs(group_offsets[:-1], group_offsets[1:] - 1, max_bits)
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    targets = nodes[
        label_components(
            len(nodes), ((node_ids[left], node_ids[right]) for left, right in pairs)
        )
    ]
    return pa.record_batch(
        {"node": nodes[nodes != targets], "target": targets[nodes != targets]}
    )


def fingerprint_components(
    df: DataFrame, max_bits: int = MAX_BITS, run_fingerprints: int = RUN_FINGERPRINTS
) -> DataFrame:
    """Assign a connected `component` to each `fingerprint` within `max_bits` of another. `df` must be materialized."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_range in bounded_ranges(
                batch["size"].to_numpy(), FINGERPRINT_BATCH_SIZE
            ):
                yield _find_spanning_edges(batch["runs"][row_range], max_bits)

    masks = table_masks(df.count(), max_bits)
    with temporary_folder(df.sparkSession) as work_dir:
        runs = materialize(
            _build_gray_runs(
                df.select("fingerprint").distinct(), masks, run_fingerprints
            ),
            work_dir,
        )
        search_groups = _build_search_groups(runs, max_bits, work_dir).withColumn(
            "size", F.size(F.flatten("runs"))
        )
        edges = search_groups.mapInArrow(generate_edges, "node long, target long")
        return connected_components(edges).toDF("fingerprint", "component")


def _assign_components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    fingerprints = materialize(
        docs.select(
            row_key().alias("row"),
            simhash(sanitize_text(), shingle_words).alias("fingerprint"),
        )
    )
    joined = skew_join(
        fingerprints,
        fingerprint_components(fingerprints, max_bits),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_bits`. Null and empty texts have fingerprint
    zero and are clustered like any other, and long texts are not truncated. Duplicate rows are preserved. Rows with a
    null `doc_id` are clustered too, but `component_id` is null only if every id in the cluster is null. An empty
    table yields no rows, and other columns are ignored.
    """
    clustered = _assign_components(docs, shingle_words, max_bits).select(
        "row.doc_id", "fingerprint", "component"
    )
    component_ids = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(clustered, component_ids, ["component"]).drop("component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep one row, with all its columns, per near-duplicate cluster (see `cluster_near_duplicates`).

    The row with the smallest `doc_id` is kept. Null ids sort last, and ties are broken by a hash of the text.
    Texts are shuffled once, after map-side deduplication of identical rows.
    """
    key_col = temp_column_name(docs)
    first_row = F.expr("min_by(row, struct(row.doc_id IS NULL, row))").alias(key_col)
    canonical_keys = (
        _assign_components(docs, shingle_words, max_bits)
        .groupBy("component")
        .agg(first_row)
        .select(key_col)
    )
    # Match the key types exactly so the join can reuse the window's partitioning.
    keyed = docs.withColumn(
        key_col, row_key().cast(canonical_keys.schema[key_col].dataType)
    )
    row_num_col = temp_column_name(keyed)
    numbered = keyed.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        numbered.filter(F.col(row_num_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, row_num_col)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `cluster_near_duplicates` on all documents and format the fingerprints as 16-digit hex strings."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
