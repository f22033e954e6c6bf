"""A learned quality filter that scores document statistics using an additive model with pairwise interactions.

The features are language-agnostic and depend only on the text. The model is fitted on the features of a
bounded sample of labelled documents. Scoring maps over the corpus and needs no shuffle.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.additive_model import AdditiveModel, fit_additive_model
from loadbay.llm.arrays import map_texts
from loadbay.llm.corpus import read_corpus_table, sanitize_text

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.3
HOLDOUT_MODULUS = 5

# UTF-8 byte classes. The fraction of a text's bytes in each class is a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "beyond_ascii": bytes(range(0x80, 0x100)),
    "full_stops": b".?",
    "commas": b",;:",
    "exclamations": b"!",
    "separators": b"|/\\_-",
    "symbols": b"#$%&*+@^~",
    "markup": b"<>{}[]=",
}
FEATURES = (
    *(f"share_of_{name}" for name in BYTE_CLASSES),
    "log_words",
    "bytes_per_word",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
    "log_words_per_line",
    "distinct_lines",
    "finished_lines",
)

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES.values()],
    float,
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')


def extract_text_features(text: bytes) -> list[float]:
    """Compute `FEATURES` over the full text. All features are zero for empty text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *_BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1),
        math.log1p(len(words)),
        len(text) / n_words,
        len(counts) / n_words,
        max(counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(set(zip(words, words[1:]))) / n_words,
        math.log1p(len(words) / n_lines),
        len(set(lines)) / n_lines,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
    ]


def _map_features(func: Callable[[np.ndarray], Sequence], result_type: str) -> Column:
    """Return a column computed by applying `func` to the feature matrix of each batch of texts."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            func(np.array([extract_text_features(text) for text in texts.to_pylist()]))
        )

    return map_texts(sanitize_text().cast("binary"), process_batch, result_type)


def is_held_out() -> Column:
    """Return whether a row is in the holdout set: one in five `doc_id` values by checksum, plus null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0, F.lit(True)
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a model predicting `labels.quality` (0 or 1) from the text of at most `max_rows` documents, sampled by id hash.

    Sampling bounds the data broadcast and collected. Labels that are null, held out or have no matching document
    are skipped; conflicting labels resolve to 0. Null text is treated as empty, and rows are deduplicated by
    `doc_id`. With no training data, the model scores every text 0.5. Other columns of both tables are ignored.
    """
    train_labels_df = labels.filter(
        F.col("quality").isNotNull() & ~is_held_out()
    ).select("doc_id", "quality")
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sample_df = (
        train_labels_df.filter(
            sample_key <= 2 * max_rows / max(train_labels_df.count(), 1)
        )
        .orderBy(sample_key, "quality")
        .limit(max_rows)
    )
    features = _map_features(list, "array<double>")
    labelled_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .withColumn("features", features)
    )
    examples_df = labelled_df.groupBy("doc_id").agg(
        F.min("features").alias("features"), F.min("quality").alias("quality")
    )
    table = examples_df.toArrow().sort_by("doc_id")
    feature_matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, table["quality"].to_numpy().astype(float))


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability, from 0 to 1, that `text` is of good quality.

    Null text is treated as empty, long texts are not truncated, and identical texts get the same score.
    """
    return _map_features(model.probability, "double")


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`, preserving all columns and duplicate rows."""
    return docs.filter(quality_score(model) >= min_score)


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Fit a quality model on the `documents` and `labels` tables in `data_dir`."""
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score`, `predicted` label and `held_out` flag."""
    score = quality_score(fit_corpus_quality_model(spark, data_dir)).alias("score")
    scored_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
