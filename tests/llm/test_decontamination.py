import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadbay.llm import decontamination
from loadbay.llm.decontamination import (
    WINDOW_STRIDES,
    contamination_report,
    decontaminate,
    find_leaks,
)
from loadbay.session import materialize, using_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, words
from tests.support import assert_rows, require_data_folder, create_df, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("largest", WINDOW_STRIDES)
def test_window_fingerprints_match_reference_simhash(spark, largest):
    rng = random.Random(largest)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(70)]
    windows = [
        (size, offset)
        for size in WINDOW_STRIDES
        if size <= largest
        for offset in range(0, 71 - size, 3)
    ]

    def compute_simhash(values):
        return to_signed_int64(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(value >> bit & 1 for value in values) > len(values)
            )
        )

    windows_df = create_df(
        spark,
        [(hashes, *window) for window in windows],
        "hashes array<long>, size int, at int",
    )
    expected = [
        (size, offset, compute_simhash(hashes[offset : offset + size]))
        for size, offset in windows
    ]
    assert_rows(decontamination.window_fingerprints(windows_df, largest), expected)


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_multi_index_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    probes = {
        code ^ sum(1 << bit for bit in rng.sample(range(64), n % 12))
        for code in indexed
        for n in range(60)
    }
    schema = "size int, fingerprint long"
    input_dfs = (
        create_df(spark, [(5, to_signed_int64(code)) for code in codes], schema)
        for codes in (probes, indexed)
    )
    expected = {
        (5, to_signed_int64(a), to_signed_int64(b))
        for a in probes
        for b in indexed
        if (a ^ b).bit_count() <= radius
    }
    assert_rows(decontamination.join_within_radius(*input_dfs, radius), expected)


@pytest.mark.parametrize(
    "max_index_entries", [decontamination.MAX_INDEX_ENTRIES, 120_000]
)
def test_detects_copies_of_any_length_at_any_offset(spark, max_index_entries):
    items = {
        n_words: [f"q{n_words}", *words(n_words - 1, n_words)]
        for n_words in [*range(1, 74), 400]
    }
    cases = [(n_words, offset) for n_words in items for offset in range(11)]
    texts = [
        (
            doc_id,
            " ".join(
                [
                    *words(offset, doc_id),
                    ",\n".join(items[n_words]).upper(),
                    *words(offset % 3, doc_id),
                ]
            ),
        )
        for doc_id, (n_words, offset) in enumerate(cases, 1_000)
    ]
    benchmark_df = create_df(
        spark,
        [(n_words, " ".join(item)) for n_words, item in items.items()],
        BENCHMARK_SCHEMA,
    )
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        benchmark_df,
        max_index_entries=max_index_entries,
    )
    actual_df = leaks_df.select("row.doc_id", "item_id", "first_word", "similarity")
    assert_rows(
        actual_df, [(doc_id, *case, 1.0) for doc_id, case in enumerate(cases, 1_000)]
    )


def test_detects_edited_copies_but_not_reversed_copies_or_fragments(spark):
    items = [words(60, seed) for seed in range(40)]
    edits = [
        lambda item: [*item[:20], "other", *item[21:]],
        lambda item: [*item[:45], "extra", *item[45:]],
        lambda item: item[:10] + item[11:],
        lambda item: item[::-1],
        lambda item: item[:30],
    ]
    texts = [
        (
            100 * edit_index + item_id,
            f"{generate_text(item_id, -1)} {' '.join(edit(item))} {generate_text(50, 999)}",
        )
        for edit_index, edit in enumerate(edits)
        for item_id, item in enumerate(items)
    ]
    benchmark_df = create_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    detected_ids = {
        leak.row.doc_id
        for leak in find_leaks(
            create_documents_df(spark, texts), benchmark_df
        ).collect()
    }
    assert max(detected_ids) < 300 and len(detected_ids) >= 0.95 * 120


def compute_max_similarities(texts, items, shingle_size):
    """Yield the maximum similarity per overlapping (text, item) pair by brute-force search of item-sized spans."""

    def get_shingles(tokens):
        return [
            tuple(tokens[offset : offset + shingle_size])
            for offset in range(len(tokens) - shingle_size + 1)
        ]

    item_counts = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )
    shingles_by_doc = list(map(get_shingles, texts))
    for item_id, item_shingles in enumerate(map(get_shingles, items)):
        weights = {
            shingle: math.ceil(1000 * math.log1p(len(items) / item_counts[shingle]))
            for shingle in item_shingles
        }
        for doc_id, doc_shingles in enumerate(shingles_by_doc):
            if not weights.keys().isdisjoint(doc_shingles):
                spans = (
                    doc_shingles[max(end - len(item_shingles), 0) : end]
                    for end in range(len(doc_shingles) + 1)
                )
                max_overlap = max(
                    sum(map(weights.get, weights.keys() & span)) for span in spans
                )
                yield doc_id, item_id, max_overlap / sum(weights.values())


def generate_edited_copies(item, rng):
    middle = len(item) // 2
    n_trimmed = (len(item) - 4) // 5
    yield from (
        item[n_trimmed:],
        item[:-n_trimmed],
        item[n_trimmed + 1 :],
        item[-20:],
        item[:middle] * 2,
    )
    yield [*item[:middle], "other", *item[middle + 1 :]]
    yield ["other" if offset % 26 == 25 else word for offset, word in enumerate(item)]
    for n_edits in (1, 1, 2, 3):
        edited = list(item)
        for offset in rng.sample(range(len(item)), n_edits):
            edited[offset : offset + rng.randint(0, 2)] = ["extra"] * rng.randint(0, 2)
        yield edited


@pytest.mark.parametrize(("min_similarity", "shingle_words"), [(0.8, 5), (0.5, 4)])
def test_edited_and_truncated_copies_match_brute_force_at_any_offset(
    spark, min_similarity, shingle_words
):
    rng = random.Random(3)
    items = [words(n_words, n_words) for n_words in [*range(15, 61, 3), 150]]
    items += [words(40, 1) + words(12, seed) for seed in range(200, 206)]
    items += [words(6, 2) * 5, rng.choices(["yes", "no"], k=30)]
    copies = [copy for item in items for copy in generate_edited_copies(item, rng)]
    texts = [
        [*words(offset, 300), *copy, *words(offset % 3 * 7, 301)]
        for copy in copies
        for offset in range(10)
    ]

    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = create_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    leaks_df = find_leaks(docs_df, benchmark_df, min_similarity, shingle_words)
    expected = [
        match
        for match in compute_max_similarities(texts, items, shingle_words)
        if match[2] >= min_similarity
    ]
    assert_rows(
        leaks_df.groupBy("row.doc_id", "item_id").agg(F.max("similarity")), expected
    )


def test_truncated_copy_is_reported_once_at_implied_item_start(spark):
    item = words(100, 1)
    texts = [
        item[15:],
        words(30, 2) + item[:85] + words(30, 3),
        item[:90] + words(20, 4) + item[10:],
        item * 2,
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(
        docs_df, create_df(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    )
    assert_rows(
        leaks_df.select("row.doc_id", "first_word"),
        [(0, -15), (1, 30), (2, 0), (2, 100), (3, 0), (3, 100)],
    )


def test_instruction_shared_by_all_items_is_downweighted(spark):
    instruction = " ".join(words(50, 1))
    benchmark_df = create_df(
        spark,
        [(n, f"{instruction} {' '.join(words(8, n))}") for n in range(2, 42)],
        BENCHMARK_SCHEMA,
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, f"{instruction} {generate_text(20, 77)}"),
            (2, f"{instruction} {' '.join(words(8, 5))}"),
        ],
    )
    assert_rows(
        find_leaks(docs_df, benchmark_df).select("row.doc_id", "item_id").distinct(),
        [(2, 5)],
    )


def test_edge_case_rows_are_flagged_by_text_not_id(spark):
    tail_excerpt = " ".join(re.findall(r"\w+", EDGE_CASE_TEXTS[5][1])[-40:-10])
    items = [
        (1, generate_text(45, 12)),
        (1, generate_text(45, 12)),
        (None, generate_text(50, 9)),
        (2, tail_excerpt),
        (3, None),
        (4, " ?"),
    ]
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA).withColumn(
        "words", F.lit("clash")
    )
    docs_df = create_documents_df(
        spark, EDGE_CASE_TEXTS, clashing=["row", "words", "size", "_work_0"]
    )
    leaks_df = find_leaks(docs_df, benchmark_df)

    leaked_texts = [EDGE_CASE_TEXTS[5][1], generate_text(45, 12), generate_text(50, 9)]
    assert_rows(
        decontaminate(docs_df, leaks_df),
        [row for row in collect_rows(docs_df) if row[1] not in leaked_texts],
    )
    clean_rows = [
        (doc_id, False, 0, 0.0, "")
        for doc_id, text in EDGE_CASE_TEXTS
        if text not in leaked_texts
    ]
    flagged_rows = [
        (6, True, 1, 1.0, "2"),
        (None, True, 1, 1.0, "1"),
        (9, True, 0, 1.0, ""),
    ]
    assert_rows(contamination_report(docs_df, leaks_df), clean_rows + flagged_rows)


@pytest.mark.parametrize("threshold", [decontamination.MIN_SIMILARITY, 1.0])
def test_scan_is_native_and_within_jit_method_size_limit(
    spark, odd_corpus, monkeypatch, capsys, threshold
):
    def explain_and_materialize(df):
        df.explain("codegen")
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", explain_and_materialize)
    benchmark_df = create_df(
        spark,
        [(n_words, generate_text(n_words, 1)) for n_words in range(1, 80)],
        BENCHMARK_SCHEMA,
    )
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        find_leaks(
            spark.read.parquet(f"{odd_corpus}/documents.parquet").filter("doc_id <> 6"),
            benchmark_df,
            threshold,
        )
    codegen_output = capsys.readouterr().out
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8_000
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", codegen_output)


def test_empty_tables(spark, odd_corpus, empty_corpus):
    assert (
        collect_rows(decontamination.benchmark_contamination(spark, empty_corpus)) == []
    )
    assert (
        decontamination.benchmark_contamination(spark, odd_corpus)
        .filter("contaminated")
        .isEmpty()
    )


def test_corpus_report_matches_substring_search(spark):
    data_dir = require_data_folder("sf0.01")

    def read_normalized_texts(table_name):
        rows = collect_rows(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))
        return {
            row[0]: " ".join(["", *re.findall(r"[^\W_]+", row[1].lower()), ""])
            for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents").items()
    ]
    assert_rows(
        decontamination.benchmark_contamination(spark, data_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
