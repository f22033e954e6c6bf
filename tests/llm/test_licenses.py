import random
import re

import pytest

from loadbay.llm.license_templates import NOTICES, Template
from loadbay.llm.licenses import license_report, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows, get_executed_plan, collect_rows

LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def scan_base_reference(doc_id, text):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    labels_by_offset = {
        offset: label
        for phrase, label in LICENSE_PHRASES.items()
        for offset in range(len(words))
        if tuple(words[offset : offset + len(phrase)]) == phrase
    }
    labels = ",".join(sorted(set(labels_by_offset.values())))
    return (
        doc_id,
        len(words),
        len(labels_by_offset),
        min(labels_by_offset, default=None),
        max(labels_by_offset, default=None),
        labels,
    )


def find_notice_spans(spark, texts):
    scanned_df = scan_licenses(
        create_documents_df(
            spark, enumerate(texts), clashing=["row", "words", "template", "hash"]
        )
    )
    return [
        [span for span in row.spans if not span.base]
        for row in scanned_df.orderBy("doc_id").collect()
    ]


def test_base_phrases_match_reference_scan(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "MIT ",
        "mit_",
        "License ",
        "LICENSE\n",
        "Apache-",
        "general\x00public ",
        "public ",
        "mİt ",
        "é",
        " ",
    ]
    texts = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 14))))
        for doc_id in range(100, 500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        (50, generate_text(50_000, 2) + " MIT license"),
        (51, "mit license " * 3_000),
    ]
    report_df = license_report(spark, write_corpus(tmp_path, texts))
    assert_rows(
        report_df.drop("labels", "score"),
        [scan_base_reference(*pair) for pair in set(texts)],
    )
    assert report_df.filter("labels <> base_labels OR score <> sign(n_base)").isEmpty()
    plan = get_executed_plan(report_df)
    assert (
        plan.count("FileScan") == plan.count("Exchange hash") == 1
        and "Python" not in plan
    )


def test_each_notice_matches_only_its_own_label(spark):
    spans_by_doc = find_notice_spans(
        spark,
        [
            f"{generate_text(7, 1)} {notice.text} {generate_text(5, 2)}"
            for notice in NOTICES
        ],
    )
    expected = [[(7, notice.label, 1.0)] for notice in NOTICES]
    assert [
        [(span.first_word, span.label, span.score) for span in spans]
        for spans in spans_by_doc
    ] == expected


def test_merges_matches_shifted_to_adjacent_diagonals_by_edits(spark):
    mit_words = re.findall(r"\w+", NOTICES[0].text)
    variants = [
        [
            *mit_words[:12],
            "x",
            "y",
            *mit_words[12:24],
            *mit_words[25:36],
            "z",
            *mit_words[37:],
        ],
        mit_words + mit_words,
        mit_words[:25],
        mit_words[25:] + mit_words[:25],
        re.findall(r"\w+", NOTICES[1].text.replace("Apache", "Example")),
    ]
    edited_spans, repeated_spans, *rejected = find_notice_spans(
        spark, list(map(" ".join, variants))
    )
    assert edited_spans == [
        (
            0,
            len(mit_words) + 1,
            "mit",
            False,
            pytest.approx((len(mit_words) - 2) / (len(mit_words) + 1)),
        )
    ]
    assert [(span.first_word, span.score) for span in repeated_spans] == [
        (0, 1.0),
        (len(mit_words), 1.0),
    ]
    assert rejected == [[], [], []]


def test_custom_templates_and_empty_tables(spark, empty_corpus):
    docs_df = create_documents_df(spark, [(1, "Ours is WTFPL.")])
    assert scan_licenses(docs_df, [Template("own", "wtfpl")]).first().spans == [
        (2, 3, "own", False, 1.0)
    ]
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(docs_df, [Template("own", "...")])
    assert collect_rows(license_report(spark, empty_corpus)) == []
