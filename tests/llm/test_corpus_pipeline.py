import pytest

import corpus_pipeline
from loadbay.llm.tokens import WORD_LEVEL_VOCAB_FILE
from loadbay.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    serialize_token_ids,
    library_ids,
    generate_text,
    write_corpus,
)
from tests.llm.test_quality import LABELS, TEXTS
from tests.support import assert_rows, get_executed_plan, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("word_tokenizer")


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    benchmark_text = generate_text(27, 1)
    long_text = generate_text(900, 2)
    injected_texts = {
        1: long_text,
        2: long_text + " Appended.",
        3: f"{generate_text(45, 3)} {benchmark_text} {generate_text(45, 4)}",
        4: f"{generate_text(90, 5)} Ask ann@example.org now.",
    }
    data_dir = write_corpus(
        tmp_path,
        [*TEXTS, *injected_texts.items()],
        labels=LABELS,
        benchmark=[(1, benchmark_text)],
    )
    expected_docs = [pair for pair, (_, label) in zip(TEXTS, LABELS) if label]
    expected_docs += [
        (1, long_text),
        (4, injected_texts[4].replace("ann@example.org", "[EMAIL]")),
    ]

    tokens_by_doc = dict.fromkeys(dict(expected_docs), b"")
    for segment in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc[segment.doc_id] += segment.ids
    assert tokens_by_doc == {
        doc_id: serialize_token_ids(library_ids(WORD_LEVEL_VOCAB_FILE, text) + [2])
        for doc_id, text in expected_docs
    }


def test_stages_preserve_schema_for_edge_case_documents(spark, odd_corpus):
    texts = [*EDGE_CASE_TEXTS, (10, "Made up: ann@example.org")]
    input_df = docs_df = create_documents_df(
        spark,
        texts,
        clashing=["score", "row", "fingerprint", "spans", "_work_0", "ids"],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
        assert docs_df.dtypes == input_df.dtypes
    expected_docs = {pair for pair in EDGE_CASE_TEXTS if pair[0] not in (2, 3, 8)} | {
        (10, "Made up: [EMAIL]")
    }
    assert_rows(
        docs_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, text and len(text)) for doc_id, text in expected_docs],
    )
    assert corpus_pipeline.pack_sequences(spark, docs_df, odd_corpus).filter(
        "start = 0"
    ).count() == len(expected_docs)


def test_masking_leaves_rows_without_pii_unchanged(spark, empty_corpus):
    rows = [(1, "Clean.", None), (2, "Clean.", 99), (3, "Made up: ann@example.org", 99)]
    docs_df = create_df(spark, rows, "doc_id long, text string, n_chars long")
    masked_df = corpus_pipeline.mask_personal_data(spark, docs_df, empty_corpus)
    assert_rows(masked_df, [*rows[:2], (3, "Made up: [EMAIL]", 16)])
    assert get_executed_plan(masked_df).count("ArrowEvalPython") == 1


def test_empty_corpus(spark, empty_corpus):
    assert collect_rows(corpus_pipeline.run(spark, empty_corpus)) == []
