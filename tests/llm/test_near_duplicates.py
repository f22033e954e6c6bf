import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from loadbay.llm import near_duplicates
from loadbay.llm.gray_index import GrayForest, gray_rank
from loadbay.session import materialize, using_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows, get_executed_plan, create_df, collect_rows


def compute_simhash_reference(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_near_duplicates_reference(fingerprints, max_distance):
    groups = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any(
                (fingerprint ^ member).bit_count() <= max_distance for member in group
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            frozenset({fingerprint}.union(*matching_groups))
        ]
    return set(groups)


def flip_random_bits(fingerprint, n_bits, rng, bit_positions=range(64)):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


def test_index_finds_all_near_pairs_and_prunes_most_comparisons():
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = np.array(
        [
            flip_random_bits(rng.choice(centres), rng.randint(0, 4), rng)
            for _ in range(4_001)
        ],
        np.uint64,
    )
    forest = GrayForest(fingerprints, np.array([3_000, 1, 1_000]))
    pair_batches = forest.near_pairs(
        np.array([0, 0, 0, 1, 1, 2]), np.array([0, 1, 2, 1, 2, 2]), 4
    )
    actual_pairs = sorted(
        sorted(pair)
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist())
    )
    assert (
        actual_pairs
        == np.argwhere(
            np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4, 1)
        ).tolist()
    )
    assert forest.n_compared < 0.1 * len(fingerprints) ** 2 / 2


@pytest.mark.parametrize(
    "n_fingerprints, n_tables", [(0, 5), (10**9, 15), (10**11, 35)]
)
def test_near_fingerprints_share_bucket_key_at_any_corpus_size(
    n_fingerprints, n_tables
):
    rng = random.Random(2)
    masks = near_duplicates.table_masks(n_fingerprints, 4)
    assert len(masks) == n_tables
    assert all(
        any(not mask & flipped_bits for mask in masks)
        for flipped_bits in (flip_random_bits(0, 4, rng) for _ in range(5_000))
    )


@pytest.mark.parametrize("n_runs", [1, 16, 17, 300])
def test_candidate_run_pairs_match_brute_force(spark, tmp_path, n_runs):
    codes = [rank ^ rank >> 1 for rank in range(0, 13 * n_runs, 13)]
    runs = [(0, 7 * index, code, ~code & 0xFFF) for index, code in enumerate(codes)] + [
        (1, 0, 0, 0)
    ]
    runs_df = create_df(spark, runs, "bucket long, run long, ones long, zeros long")
    expected = [
        (0, 7 * left, 7 * right)
        for left, right in itertools.combinations(range(n_runs), 2)
        if (codes[left] ^ codes[right]).bit_count() <= 2
    ]
    assert_rows(
        near_duplicates.find_candidate_run_pairs(runs_df, 2, str(tmp_path)), expected
    )


@pytest.mark.parametrize("run_fingerprints", [16, near_duplicates.RUN_FINGERPRINTS])
def test_components_match_reference_for_chains_and_skewed_buckets(
    spark, run_fingerprints
):
    rng = random.Random(3)
    chain = [rng.getrandbits(64)]
    for step in range(120):
        chain.append(flip_random_bits(chain[-1], 5 if step % 40 == 0 else 4, rng))
    hot_bucket = [
        flip_random_bits(2**64 - 1, rng.randint(0, 7), rng, range(30, 64))
        for _ in range(500)
    ]
    fingerprints = np.array(
        chain + hot_bucket + [rng.getrandbits(64) for _ in range(200)], np.uint64
    )
    fingerprints_df = create_df(
        spark, zip(fingerprints.view(np.int64).tolist()), "fingerprint long"
    )

    labels = collect_rows(
        near_duplicates.fingerprint_components(fingerprints_df, 4, run_fingerprints)
    )
    groups = {
        frozenset(
            fingerprint % 2**64
            for fingerprint, label in labels
            if label == component_id
        )
        for _, component_id in labels
    }
    assert groups == {
        group
        for group in group_near_duplicates_reference(fingerprints.tolist(), 4)
        if len(group) > 1
    }


def test_simhash_components_handles_edge_cases_and_near_duplicates(spark, tmp_path):
    original = generate_text(3_000, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        (23, original),
        (21, original + " Appended."),
        (22, original.replace(" ", "\x0b ").title()),
    ]
    fingerprints = [(doc_id, compute_simhash_reference(text)) for doc_id, text in texts]
    groups = group_near_duplicates_reference(
        [fingerprint for _, fingerprint in fingerprints], 4
    )
    component_ids = {
        member: min(
            (
                doc_id
                for doc_id, fingerprint in fingerprints
                if fingerprint in group and doc_id is not None
            ),
            default=None,
        )
        for group in groups
        for member in group
    }
    assert component_ids[compute_simhash_reference(original)] == 21
    result_df = near_duplicates.simhash_components(spark, write_corpus(tmp_path, texts))
    assert_rows(
        result_df,
        [
            (doc_id, f"{fingerprint:016x}", component_ids[fingerprint])
            for doc_id, fingerprint in fingerprints
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, (None, "one")],
        clashing=["fingerprint", "row", "component", "_work_0"],
    )
    duplicates = [(2, ""), EDGE_CASE_TEXTS[2], (8, generate_text(80, 7)), (None, "one")]
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = near_duplicates.drop_near_duplicates(materialize(docs_df))
        assert_rows(
            deduplicated_df,
            {row for row in collect_rows(docs_df) if row[:2] not in duplicates},
        )
        assert "Exchange" not in get_executed_plan(deduplicated_df).partition("Join")[0]


def test_identical_rows_are_partially_deduplicated_before_shuffle(spark):
    docs_df = materialize(
        create_documents_df(
            spark, [(None, generate_text(30, 1))] * 3_000 + [(1, generate_text(30, 2))]
        )
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
        plan_operators = re.findall(
            r"Exchange|Partial\b",
            get_executed_plan(deduplicated_df).partition("FileScan")[0],
        )
    assert_rows(deduplicated_df, set(collect_rows(docs_df)))
    assert plan_operators == ["Exchange", "Partial"]


def test_empty_corpus(spark, empty_corpus):
    assert collect_rows(near_duplicates.simhash_components(spark, empty_corpus)) == []
