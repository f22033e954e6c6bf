import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadbay.llm.numbering import exclusive_prefix_sum
from loadbay.llm.sharding import (
    Permutation,
    assign_shards,
    document_shards,
    write_shards,
)
from loadbay.session import using_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_rows, get_executed_plan, create_df, collect_rows


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 26, 100, 1_001, 4_097])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=7)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    ids, positions, restored_ids = zip(
        *collect_rows(
            permuted_df.withColumn("back", permutation.backward(F.col("position")))
        )
    )
    assert sorted(positions) == list(range(size)) and restored_ids == ids


def test_permutation_round_trips_for_trillions_of_rows(spark):
    permutation = Permutation(3 * 10**12 + 7)
    position = permutation.forward(F.col("id"))
    is_valid = position.between(0, permutation.size - 1) & (
        permutation.backward(position) == F.col("id")
    )
    assert spark.range(0, permutation.size, 10**9).where(~is_valid).isEmpty()


def test_exclusive_prefix_sum_spans_all_key_ranges(spark):
    keys = [None, 1 - 2**63, *range(0, 900, 3), 2**63 - 2, 2**63 - 1]
    df = create_df(
        spark,
        [(key, index % 5) for index, key in enumerate(keys)],
        "key long, weight long",
    )
    prefix_sum, total = exclusive_prefix_sum(df, "key", F.col("weight"))
    *expected, expected_total = itertools.accumulate(
        (index % 5 for index in range(len(keys))), initial=0
    )
    assert_rows(df.select("key", prefix_sum), zip(keys, expected))
    assert total == expected_total


def test_skewed_keys_are_numbered_across_multiple_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "decode(id % 3, 0, 7L, 1, NULL, id) AS doc_id", "string(id) AS text"
    )
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        doc_ids, _, shards, slots, partition_ids = zip(
            *collect_rows(assign_shards(df).withColumn("task", F.spark_partition_id()))
        )
    assert sorted(zip(slots, shards)) == [
        divmod(position, 16) for position in range(30_000)
    ]
    assert max(Counter(zip(doc_ids, partition_ids)).values()) < 4_000


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    df = spark.range(3_000).toDF("doc_id")
    sharded_df = assign_shards(df, 7)
    assignments = sorted(collect_rows(sharded_df))
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Join",
        plan := get_executed_plan(sharded_df),
    )
    assert plan.count("Exchange ") == 1
    with using_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(assign_shards(df.repartition(5), 7), assignments)
    assert len(set(collect_rows(assign_shards(df, 7, seed=2))) & set(assignments)) < 10
    ids, shards, slots = np.array(assignments).T
    assert (
        abs(np.corrcoef(ids, slots)[0, 1]) < 0.06
        and abs((shards[1:] == shards[:-1]).mean() - 1 / 7) < 0.03
    )


def test_edge_case_documents_are_sharded_evenly(spark, odd_corpus, empty_corpus):
    result_df = document_shards(spark, odd_corpus)
    texts = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_rows(result_df.drop("shard", "slot"), expected)
    assert_rows(
        result_df.select("slot", "shard"),
        [divmod(position, 16) for position in range(len(texts))],
    )
    assert collect_rows(document_shards(spark, empty_corpus)) == []


def test_assign_shards_preserves_other_columns(spark):
    docs_df = create_documents_df(
        spark, EDGE_CASE_TEXTS, clashing=["slot", "SHARD", "a.b"]
    )
    sharded_df = assign_shards(
        docs_df.withColumn("tags", F.create_map(F.lit(1), F.lit(2))), 4
    )
    assert_rows(
        sharded_df.drop("tags", "shard", "slot"),
        collect_rows(docs_df.drop("shard", "slot")),
    )
    assert_rows(
        sharded_df.select("slot", "shard"),
        [divmod(position, 4) for position in range(len(EDGE_CASE_TEXTS))],
    )


def test_write_shards_maps_slots_to_deterministic_files_and_offsets(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(301).toDF("doc_id"), 3),
        str(tmp_path / "shards"),
        slots_per_file=30,
    )
    for (shard, n_rows), block in itertools.product(
        enumerate([101, 100, 100]), range(4)
    ):
        (file,) = tmp_path.glob(f"shards/shard={shard}/block={block}/*.parquet")
        assert (
            pq.ParquetFile(file).read()["slot"].to_pylist()
            == list(range(n_rows))[30 * block : 30 * block + 30]
        )
