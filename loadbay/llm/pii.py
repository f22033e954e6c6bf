"""Detect and mask personally identifiable information (PII) using weak supervision.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are always treated as PII. In addition,
loose patterns generate candidate spans (`pii_spans`) and labelers vote on them (`pii_labelers`). One pass over the
corpus counts the votes, which are used to estimate each labeler's reliability and train a span classifier
(`weak_labels`). Inference maps over the texts and needs no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.arrays import map_texts
from loadbay.llm.corpus import read_corpus_table, sanitize_text
from loadbay.llm.pii_labelers import (
    LABELERS,
    N_FEATURES,
    Candidate,
    features,
    apply_labelers,
)
from loadbay.llm.pii_spans import (
    BASE_KINDS,
    KINDS,
    Span,
    find_base_spans,
    sort_spans,
    find_candidate_spans,
)
from loadbay.llm.weak_labels import (
    Classifier,
    LabelModel,
    fit_classifier,
    fit_label_model,
)
from loadbay.operators.ranking import top_per_group
from loadbay.session import materialize, temporary_folder

EXAMPLES_PER_VOTE_PATTERN = 200
MAX_TRAINING_SPANS = 100_000

_CANDIDATE_TYPE = pa.struct(
    {"kind": pa.int32(), "votes": pa.list_(pa.int8()), "features": pa.list_(pa.int32())}
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class PiiModel(NamedTuple):
    """A fitted label model and the span classifier trained from it."""

    labels: LabelModel
    classifier: Classifier

    @property
    def reliabilities(self) -> dict[str, float]:
        """The estimated accuracy of each labeler when it does not abstain."""
        return {
            labeler.__name__: value
            for labeler, value in zip(LABELERS, self.labels.reliabilities.tolist())
        }

    def spans(self, text: str) -> list[Span]:
        """Return the base spans in `text` and the candidate spans accepted by the classifier."""
        base_spans = find_base_spans(text)
        candidates = (
            (span, Candidate.at(text, span))
            for span in find_candidate_spans(text, base_spans)
        )
        accepted = [
            span
            for span, candidate in candidates
            if self.classifier.accepts(apply_labelers(candidate), features(candidate))
        ]
        return sort_spans(base_spans + accepted)

    def mask(self, text: str) -> str:
        """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans share one."""
        parts, cursor = [], 0
        for span in self.spans(text):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])


def _ballots(text: str) -> list[tuple]:
    base_spans = find_base_spans(text)
    candidates = (
        Candidate.at(text, span)
        for span in base_spans + find_candidate_spans(text, base_spans)
    )
    return [
        (KINDS.index(candidate.kind), apply_labelers(candidate), features(candidate))
        for candidate in candidates
    ]


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def fit_pii_model(
    docs: DataFrame,
    examples_per_pattern: int = EXAMPLES_PER_VOTE_PATTERN,
    max_spans: int = MAX_TRAINING_SPANS,
) -> PiiModel:
    """Fit a PII model on the unlabelled `text` column of `docs`.

    Reliabilities are estimated from every candidate span in the corpus, but only counts per kind and vote
    pattern are collected. The classifier is trained on a stratified sample of up to `examples_per_pattern`
    spans per group, so that rare patterns are represented, and at most `max_spans` in total.

    Null and empty texts contribute nothing, long texts are not truncated, and duplicate rows each count. If there
    are no candidates, all labelers keep their prior reliability. Other columns are ignored.
    """
    candidates = map_texts(
        sanitize_text(),
        lambda texts: pa.array(
            map(_ballots, texts.to_pylist()), pa.list_(_CANDIDATE_TYPE)
        ),
        "array<struct<kind: int, votes: array<tinyint>, features: array<int>>>",
    )
    with temporary_folder(docs.sparkSession) as temp_dir:
        spans_df = materialize(
            docs.select(F.inline(candidates)).filter(
                "exists(votes, vote -> vote <> 0)"
            ),
            temp_dir,
        )
        pattern_counts = (
            spans_df.groupBy("kind", "votes").count().orderBy("kind", "votes").toArrow()
        )
        stratified_df = top_per_group(
            spans_df, ["kind", "votes"], [F.xxhash64("features")], examples_per_pattern
        )
        sample = (
            stratified_df.orderBy("place", "kind", "votes").limit(max_spans).toArrow()
        )
    vote_patterns, sampled_votes = (
        _to_matrix(table["votes"], len(LABELERS)) for table in (pattern_counts, sample)
    )
    label_model = fit_label_model(
        vote_patterns,
        pattern_counts["kind"].to_numpy(),
        pattern_counts["count"].to_numpy(),
        len(KINDS),
    )
    sampled_features = _to_matrix(sample["features"], N_FEATURES)
    return PiiModel(
        label_model,
        fit_classifier(
            label_model, sampled_votes, sample["kind"].to_numpy(), sampled_features
        ),
    )


def detect_pii_spans(model: PiiModel) -> Column:
    """Return the PII spans in `text` as structs of `kind`, `start` and `end`. Null or empty text has no spans.

    Spans are sorted by start, with ties broken by kind in `KINDS` order.
    """
    return map_texts(
        sanitize_text(),
        lambda texts: pa.array(
            map(model.spans, texts.to_pylist()), pa.list_(_SPAN_TYPE)
        ),
        "array<struct<kind: string, start: long, end: long>>",
    )


def mask_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Mask PII in the `text` column, preserving all rows and columns of `docs`. Null text stays null."""
    masked = map_texts(
        sanitize_text(),
        lambda texts: pa.array(map(model.mask, texts.to_pylist()), pa.string()),
        "string",
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, base span digest, and all spans as ``kind:start:end``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", detect_pii_spans(fit_pii_model(docs)).alias("spans")
    ).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )
