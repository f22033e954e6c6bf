"""Tests for physical plan properties that affect scalability."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadbay.operators.joins import broadcast_if_small, salted_join, skew_join
from loadbay.operators.linear import linear_step
from loadbay.plans import text_steps
from loadbay.quality.posts import orphan_post_check
from loadbay.reports import scores, users
from loadbay.schemas import schema_from_pairs
from loadbay.session import using_settings
from loadbay.sources.csv import read_csv
from loadbay.sources.lines import read_lines
from tests.support import (
    make_answer,
    assert_rows,
    require_data_folder,
    get_executed_plan,
    make_question,
    collect_rows,
    write_datasets,
    write_files,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_score_report_prunes_columns_and_shuffles_once(spark):
    plan = get_executed_plan(
        scores.user_year_scores(spark, require_data_folder("sf0.001"))
    )
    assert (
        plan.count(
            "ReadSchema: struct<owneruserid:string,creationdate:string,score:string>"
        )
        == 2
    )
    assert plan.count("Exchange") == 1
    assert "partial_avg" in plan and "Join" not in plan


def test_top_users_applies_window_group_limit_before_shuffle(spark):
    plan = get_executed_plan(
        users.top_users_per_year(spark, require_data_folder("sf0.001"))
    )
    assert "row_number(), 10, Partial" in plan
    assert "body" not in plan


@pytest.mark.parametrize(
    "query", [text_steps.name_records, text_steps.people_documents]
)
def test_lines_are_parsed_in_jvm_without_shuffle(spark, query):
    plan = get_executed_plan(query(spark, require_data_folder("sf0.001")))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("split(") == 1


def test_read_lines_skips_headers_during_scan_without_shuffle(spark, tmp_path):
    plan = get_executed_plan(
        read_lines(spark, write_files(tmp_path, {"a.csv": "h\nx\n"}), skip_header=True)
    )
    post_scan_plan, _ = plan.split("MapInArrow")
    assert "Exchange" not in post_scan_plan and "Python" not in post_scan_plan


def test_small_file_listing_does_not_cause_broadcast_of_file_contents(spark, tmp_path):
    path = (
        write_files(
            tmp_path, {"a.csv": "id\n" + "".join(f"{i}\n" for i in range(20_000))}
        )
        + "/a.csv"
    )
    right_df = spark.range(100_000).selectExpr("string(id) AS value")
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        for contents_df in (
            read_lines(spark, path),
            read_csv(spark, path, schema_from_pairs("value:STRING")),
        ):
            assert "Broadcast" not in get_executed_plan(
                contents_df.join(right_df, "value")
            )


def test_linear_step_does_not_reshuffle_partitioned_terms(spark):
    terms_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS node", "id AS target", "2D weight", "1D offset"
    )
    with linear_step(terms_df) as step:
        result_df = step(
            spark.range(3_000).selectExpr("id AS node", "double(id) AS value")
        )
        assert_rows(
            result_df, [(id, 2.0 * id + 1 if id % 3 else 1.0) for id in range(3_000)]
        )
        assert get_executed_plan(result_df).count("ENSURE_REQUIREMENTS") <= 2


def test_skew_join_splits_skewed_partition_when_plain_join_does_not(spark):
    facts_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "sha2(string(id), 256) AS load"
    )
    lookup_df = spark.range(1000).groupBy(F.expr("id % 500 AS k")).count()
    settings = NO_AUTOMATIC_BROADCAST | {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    agg_exprs = [F.max("load"), F.max("count")]
    with using_settings(spark, settings):
        assert "skew=true" not in get_executed_plan(
            facts_df.join(lookup_df, "k").groupBy("k").agg(*agg_exprs)
        )
        assert "skew=true" in get_executed_plan(
            skew_join(facts_df, lookup_df, ["k"]).groupBy("k").agg(*agg_exprs)
        )


def test_salted_join_distributes_hot_and_null_keys_without_aqe(spark):
    facts_df = spark.range(60_000).selectExpr(
        "id", "decode(id % 3, 0, 7L, 1, NULL, id) AS k"
    )
    lookup_df = spark.range(2000).selectExpr("id % 1000 AS k", "id AS v")
    with using_settings(
        spark, NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(
            facts_df, lookup_df, "k", "id", facts_df.select("k"), "left"
        )
        assert_rows(joined_df, collect_rows(facts_df.join(lookup_df, "k", "left")))
        rows_per_partition = Counter(
            collect_rows(joined_df.select(F.spark_partition_id()))
        )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


def test_broadcast_if_small_broadcasts_only_below_size_threshold(spark):
    with using_settings(spark, NO_AUTOMATIC_BROADCAST):
        small_join_df, large_join_df = (
            spark.range(9).join(broadcast_if_small(spark.range(n), 1000), "id")
            for n in (10, 100)
        )
        assert "BroadcastHashJoin" in get_executed_plan(small_join_df)
        assert "BroadcastHashJoin" not in get_executed_plan(large_join_df)


def test_orphan_tag_anti_join_runs_in_separate_stage(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path,
        answers=[make_answer(10, parent=1), make_answer(11, parent=3)],
        questions=[
            make_question(1),
            make_question(1),
            make_question(2),
            make_question(None),
        ],
        question_tags=[(1, "a"), (4, "a"), (4, "b"), (None, "a")],
    )
    with using_settings(spark, NO_AUTOMATIC_BROADCAST):
        orphans_df = orphan_post_check(spark, data_dir)
        orphan_tags = [("unknown_tagged_question", id, id) for id in (4, None)]
        assert_rows(orphans_df, [("unknown_parent", 11, 3), *orphan_tags])
        plan_nodes = re.findall(
            "Union|Exchange|Aggregate|FileScan|LeftAnti", get_executed_plan(orphans_df)
        )
    join_index = plan_nodes.index("LeftAnti")
    assert plan_nodes[join_index - 1 : join_index + 2] == [
        "Exchange",
        "LeftAnti",
        "Exchange",
    ]
