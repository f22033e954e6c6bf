import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loadbay.llm.token_counts import TokenCountStore, count_tokens
from loadbay.llm.tokens import BYTE_LEVEL_VOCAB_FILE, WORD_LEVEL_VOCAB_FILE
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, library_ids
from tests.support import assert_rows, create_df, collect_rows

COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"


def sum_counts_by_group(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1:4]].append(row[4:])
    return [
        (*group_key, *map(sum, zip(*measures)))
        for group_key, measures in groups.items()
    ]


def test_counts_each_distinct_edge_case_document_once_per_tokenizer(
    spark, byte_tokenizer, word_tokenizer
):
    docs_df = create_documents_df(
        spark, EDGE_CASE_TEXTS, clashing=["tokenizer", "n_tokens", "doc"]
    )
    tokenizers = {
        BYTE_LEVEL_VOCAB_FILE: byte_tokenizer,
        WORD_LEVEL_VOCAB_FILE: word_tokenizer,
    }
    texts_by_id = defaultdict(set)
    for doc_id, text in EDGE_CASE_TEXTS:
        texts_by_id[doc_id].add(text or "")
    source_lang_by_id = {1: (None, None)}

    def compute_counts(vocab_file, texts):
        return (
            len(texts),
            len("".join(texts).encode()),
            sum(len(library_ids(vocab_file, text)) for text in texts),
        )

    expected = [
        (
            doc_id,
            *source_lang_by_id.get(doc_id, ("web", "en")),
            tokenizer.version,
            *compute_counts(vocab_file, texts),
        )
        for doc_id, texts in texts_by_id.items()
        for vocab_file, tokenizer in tokenizers.items()
    ]
    assert_rows(count_tokens(docs_df, list(tokenizers.values())), expected)
    assert collect_rows(count_tokens(docs_df.limit(0), [byte_tokenizer])) == []


def test_totals_reflect_upserts_and_deletes_and_ignore_replays(spark, tmp_path):
    rng = random.Random(5)
    doc_ids = [None, *range(25)]
    expected_by_key, batches = {}, []
    for batch_index in range(4):
        keys = rng.sample(
            [(doc_id, version) for doc_id in doc_ids for version in ("v1", "v2")], 20
        )
        upserts = [
            (
                doc_id,
                rng.choice(["a", "b", None]),
                rng.choice(["en", None]),
                version,
                1,
                batch_index,
                rng.randint(0, 99),
            )
            for doc_id, version in keys
        ]
        deleted_ids = rng.choices([*doc_ids, 404], k=12)
        expected_by_key = {
            key: row
            for key, row in expected_by_key.items()
            if key[0] not in deleted_ids
        } | dict(zip(keys, upserts))
        batches.append(
            (
                f"day {batch_index}",
                create_df(spark, upserts, COUNTS_SCHEMA),
                create_df(spark, zip(deleted_ids), "doc_id long"),
            )
        )

        store = TokenCountStore(spark, str(tmp_path))
        assert store.apply(*batches[-1]) and not store.apply(*rng.choice(batches))
        assert_rows(store.totals(), sum_counts_by_group(expected_by_key.values()))
    assert_rows(store.counts(), expected_by_key.values())

    store.apply("purge", deleted=create_df(spark, zip(doc_ids), "doc_id long"))
    assert (
        store.apply("nothing")
        and collect_rows(store.totals()) == collect_rows(store.counts()) == []
    )


def test_upserts_and_deletes_apply_to_all_documents_with_shared_or_null_id(
    spark, tmp_path, word_tokenizer
):
    def create_counts_df(docs):
        return count_tokens(
            create_df(
                spark, docs, "doc_id long, source string, lang string, text string"
            ),
            tokenizers,
        )

    def compute_expected_totals(docs):
        version = word_tokenizer.version
        return sum_counts_by_group(
            (
                *metadata,
                version,
                1,
                len(text),
                len(library_ids(WORD_LEVEL_VOCAB_FILE, text)),
            )
            for *metadata, text in docs
        )

    store = TokenCountStore(spark, str(tmp_path))
    tokenizers = [word_tokenizer]
    rows = [
        ("a", "en", "one"),
        ("a", "en", "two"),
        ("b", "en", "one"),
        (None, None, "three more words"),
    ]
    null_id_docs, shared_id_docs = (
        [(doc_id, *row) for row in rows] for doc_id in (None, 7)
    )
    store.apply("load", create_counts_df(null_id_docs + shared_id_docs * 2))
    assert_rows(store.totals(), compute_expected_totals(null_id_docs + shared_id_docs))

    updated_docs = [(7, "a", "en", "four"), (7, "c", "de", "vier")]
    store.apply("revise", create_counts_df(updated_docs))
    assert_rows(store.totals(), compute_expected_totals(null_id_docs + updated_docs))

    store.apply("delete", deleted=create_df(spark, [(None,)], "doc_id long"))
    assert_rows(store.totals(), compute_expected_totals(updated_docs))
    assert_rows(
        store.counts(), [(7, *total) for total in compute_expected_totals(updated_docs)]
    )


def test_failed_batch_leaves_store_unchanged_and_can_be_retried(spark, tmp_path):
    store = TokenCountStore(spark, str(tmp_path))
    counts_df = create_df(spark, [(1, "a", "en", "v1", 1, 10, 3)], COUNTS_SCHEMA)
    with pytest.raises(Exception, match="lost"):
        store.apply(
            "first",
            counts_df.withColumn("n_tokens", F.raise_error("lost").cast("long")),
        )
    assert collect_rows(store.totals()) == []
    assert store.apply("first", counts_df)
    assert_rows(store.totals(), [("a", "en", "v1", 1, 10, 3)])
