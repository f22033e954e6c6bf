"""Tests for PII detection and masking. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import pii
from loadbay.llm.pii_spans import BASE_KINDS, find_base_spans, find_candidate_spans
from loadbay.llm.weak_labels import PRIOR_RELIABILITY, fit_classifier, fit_label_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FUZZ_FRAGMENTS = [
    *"@.-+_ (é0a",
    "@b.c",
    "1.",
    "25.",
    "256",
    "007.",
    "+49",
    "4111111111111111",
    "5550",
]
MASKING_CASES = {
    "Write to ann.b@mail.example.org today.": "Write to [EMAIL] today.",
    "🙂 from 203.0.113.7, card 4111 1111 1111 1111.": "🙂 from [IP], card [CARD].",
    "Call +1 (202) 555-0147 or +4111111111119.": "Call [PHONE] or [PHONE].",
    "Reach ann [at] example [dot] org.": "Reach [MAILBOX].",
    "The SSN is 000-12-3456, phone (202) 555-0147.": "The SSN is [NUMBER], phone [NUMBER].",
    "IBAN DE89 3704 0044 0532 0130 00 please.": "IBAN [IBAN] please.",
    "Its MAC address is 00:00:5e:00:53:af.": "Its MAC address is [DEVICE].",
    'Use token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" and password=hunter2x9': (
        'Use token = "[SECRET]" and password=[SECRET]'
    ),
    "We met Maria Garcia at 12 Elm Street.": "We met [NAME] at [ADDRESS].",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 of 2019-2024.",
    "Order 4111 1111 1111 1112 cost 1 250 000, and pi is 3.14159265.",
    "Hosts 999.1.1.1 and ann@localhost; password=${FROM_VAULT}",
    "The Kalomi Rusto river.",
]


def find_base_spans_reference(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_sum = sum(
                sum(map(int, str(digit * (1 + index % 2))))
                for index, digit in enumerate(digits[::-1])
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_base_spans_match_reference_patterns(fragments):
    assert find_base_spans("".join(fragments)) == find_base_spans_reference(
        "".join(fragments)
    )


@pytest.mark.parametrize(
    "run",
    [
        "a",
        "7",
        "7.",
        "7 ",
        "+7(",
        "@b.c ",
        "a@",
        "Ab ",
        "key=",
        "a dot ",
        "x (at) ",
        "0:",
    ],
)
def test_span_detection_takes_linear_time_on_repetitive_input(run):
    text = run * 100_000 + "x 1"
    start_time = time.process_time()
    find_candidate_spans(text, find_base_spans(text))
    assert time.process_time() - start_time < 5


def test_label_model_recovers_reliabilities_and_classifier_handles_abstentions():
    rng = np.random.default_rng(4)
    reliabilities = np.array([0.95, 0.8, 0.7, 0.55, 0.55])
    true_labels = np.where(rng.random(20_000) < 0.3, 1, -1)
    is_correct = rng.random((20_000, 5)) < reliabilities
    has_vote = rng.random((20_000, 5)) < 0.7
    votes = true_labels[:, None] * np.where(is_correct, 1, -1) * has_vote
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    groups = np.zeros(len(votes), int)

    model = fit_label_model(vote_patterns, groups[: len(vote_patterns)], counts, 1)
    assert (
        np.abs(model.reliabilities - reliabilities).max() < 0.03
        and abs(model.shares[0] - 0.3) < 0.03
    )
    majority_vote_accuracy = ((votes.sum(axis=1) > 0) == (true_labels > 0)).mean()
    assert (
        (model.probability(votes, groups) > 0.5) == (true_labels > 0)
    ).mean() > majority_vote_accuracy + 0.03

    classifier = fit_classifier(
        model,
        votes[:2_000],
        groups[:2_000],
        np.where(true_labels[:2_000, None] > 0, 11, 22),
    )
    assert classifier.accepts([0] * 5, [11]) and not classifier.accepts([0] * 5, [22])


def test_masks_pii_and_preserves_other_content(spark):
    texts = EDGE_CASE_TEXTS + list(enumerate([*MASKING_CASES, *NON_PII_TEXTS], 100))
    docs_df = create_documents_df(spark, texts, clashing=["kind", "votes", "spans"])
    model = pii.fit_pii_model(docs_df)
    assert_rows(
        pii.mask_pii(docs_df, model),
        [
            (doc_id, MASKING_CASES.get(text, text), *rest)
            for doc_id, text, *rest in collect_rows(docs_df)
        ],
    )
    assert model.reliabilities["canonical_form"] > PRIOR_RELIABILITY


def test_obfuscated_email_masking_is_case_insensitive(spark):
    addresses = [
        "jane at gmail dot com",
        "jane AT gmail DOT com",
        "Jane At Gmail Dot Com",
        "JANE AT GMAIL DOT COM",
    ]
    docs_df = create_documents_df(
        spark, enumerate(f"Reach {address} today." for address in addresses)
    )
    masked_df = pii.mask_pii(docs_df, pii.fit_pii_model(docs_df))
    assert_rows(
        masked_df.select("text"), [("Reach [MAILBOX] today.",)] * len(addresses)
    )


def test_report_counts_base_spans_and_lists_all_spans(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + list(
        enumerate(
            [
                *MASKING_CASES,
                *NON_PII_TEXTS,
                generate_text(50_000, 1) + " z@example.org",
            ],
            100,
        )
    )
    report_df = pii.personal_data_report(spark, write_corpus(tmp_path, texts))

    def build_expected_row(doc_id, text):
        spans = find_base_spans_reference(text or "")
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
            digest,
        )

    assert_rows(report_df.drop("spans"), [build_expected_row(*doc) for doc in texts])
    spans_by_id = dict(collect_rows(report_df.select("doc_id", "spans")))
    assert (spans_by_id[1], spans_by_id[101], spans_by_id[108]) == (
        "",
        "ip:7:18,card:25:44",
        "name:7:19,address:23:36",
    )
    assert spans_by_id[102] == "phone:5:22,phone:26:40,card:27:40"


def test_empty_corpus(spark, empty_corpus):
    assert collect_rows(pii.personal_data_report(spark, empty_corpus)) == []
