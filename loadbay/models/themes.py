"""Unsupervised topic modelling of question text, without using tags.

Each question is assumed to draw its words from one topic, mixed with a background distribution shared by all
questions. The mixture is fitted by expectation maximisation (EM): tasks compute topic posteriors for their
questions and Spark aggregates the expected word counts. Feature hashing bounds the size of the model.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.posts import question_words
from loadbay.operators.posts import get_latest_posts
from loadbay.operators.ranking import top_per_group
from loadbay.session import materialize
from loadbay.sources.datasets import read_dataset

N_FEATURES = 1 << 16
# Mixture weight of the background word distribution. It also smooths rare words.
COMMON_SHARE = 0.5
# EM stops when an iteration reassigns less than this fraction of all word counts between topics.
CONVERGENCE_TOLERANCE = 0.01
# Every question has this extra feature exactly once, so its counts give the topic priors.
_PRIOR_FEATURE = N_FEATURES


class TopicModel(NamedTuple):
    """The observed `features` in sorted order, and their log probabilities under each topic."""

    features: np.ndarray
    log_odds: np.ndarray


def _build_topic_model(features: np.ndarray, counts: np.ndarray) -> TopicModel:
    word_counts = counts[:-1] + 1e-9
    topic_sizes = counts[-1:] + 1
    background_probs = word_counts.sum(axis=1, keepdims=True) / max(
        word_counts.sum(), 1e-9
    )
    word_probs = (1 - COMMON_SHARE) * word_counts / word_counts.sum(
        axis=0
    ) + COMMON_SHARE * background_probs
    return TopicModel(
        features, np.log(np.vstack([word_probs, topic_sizes / topic_sizes.sum()]))
    )


def _compute_posteriors(
    model: TopicModel, questions: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each question's topic posteriors, plus the question index and model row of each feature occurrence."""
    question_idx = np.repeat(
        np.arange(len(questions)), pc.list_value_length(questions).to_numpy()
    )
    feature_idx = np.searchsorted(model.features, questions.flatten().to_numpy())
    scores = np.column_stack(
        [
            np.bincount(question_idx, log_probs[feature_idx], len(questions))
            for log_probs in model.log_odds.T
        ]
    )
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True), question_idx, feature_idx


def _compute_expected_counts(questions: DataFrame, model: TopicModel) -> np.ndarray:
    """Run the E-step: count each feature per topic, weighting every question by its topic posteriors."""
    topic_columns = [f"theme_{topic}" for topic in range(model.log_odds.shape[1])]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(model.log_odds.T)
        for batch in batches:
            posteriors, question_idx, feature_idx = _compute_posteriors(
                model, batch["features"]
            )
            counts += [
                np.bincount(feature_idx, posterior[question_idx], len(model.features))
                for posterior in posteriors.T
            ]
        yield pa.record_batch(
            [model.features, *counts], names=["feature", *topic_columns]
        )

    schema = ", ".join(["feature int", *(f"{name} double" for name in topic_columns)])
    totals = (
        questions.select("features")
        .mapInArrow(count_partition, schema)
        .groupBy("feature")
        .sum(*topic_columns)
    )
    return np.column_stack(totals.toArrow().sort_by("feature").columns[1:])


def assign_topics(questions: DataFrame, n_themes: int, seed: int = 1) -> DataFrame:
    """Fit a topic model on each question's distinct `words` and add its most likely zero-based `topic`."""
    hashed_features = F.expr(
        f"transform(words, word -> pmod(hash(word), {N_FEATURES})) || array({_PRIOR_FEATURE})"
    )
    questions = materialize(questions.withColumn("features", hashed_features))
    feature_counts = (
        questions.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    if not len(feature_counts):
        return questions.withColumn("topic", F.lit(0)).drop("features")

    features, frequencies = (
        column.to_numpy() for column in feature_counts.sort_by("feature").columns
    )
    counts = frequencies[:, None] * np.random.default_rng(seed).dirichlet(
        np.ones(n_themes), len(features)
    )
    while True:
        prev_counts = counts
        counts = _compute_expected_counts(
            questions, _build_topic_model(features, counts)
        )
        if (
            np.abs(counts - prev_counts).sum() / 2
            < CONVERGENCE_TOLERANCE * frequencies.sum()
        ):
            break
    model = _build_topic_model(features, counts)

    def predict_topic(features: pa.Array) -> pa.Array:
        return pa.array(
            _compute_posteriors(model, features)[0].argmax(axis=1), pa.int32()
        )

    return questions.withColumn(
        "topic", F.arrow_udf(predict_topic, "int")("features")
    ).drop("features")


def describe_topics(questions: DataFrame, n_words: int = 6) -> DataFrame:
    """Return the `top_words` of each `topic`: those most overrepresented relative to its share of all words."""
    word_counts = (
        questions.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    topic_sizes = dict(questions.groupBy("topic").agg(F.sum(F.size("words"))).collect())
    topic_shares = [
        topic_sizes.get(topic, 0) / max(sum(topic_sizes.values()), 1)
        for topic in range(max(topic_sizes, default=0) + 1)
    ]
    expected_count = F.expr("sum(count) OVER (PARTITION BY word)") * F.get(
        F.lit(topic_shares), "topic"
    )
    scored = word_counts.withColumn(
        "surplus", F.col("count") * F.log(F.col("count") / expected_count)
    )
    top_words = top_per_group(scored, ["topic"], [F.desc("surplus"), "word"], n_words)
    return top_words.groupBy("topic").agg(
        F.expr("listagg(word, ' ') WITHIN GROUP (ORDER BY place) AS top_words")
    )


def question_topics(
    spark: SparkSession, data_dir: str, n_themes: int = 12
) -> DataFrame:
    """Return each topic's top words, with its question count and mean valid score per year.

    Only the latest version of each question is used. Those without a four-digit year are grouped under ``other``.
    """
    latest = get_latest_posts(read_dataset(spark, data_dir, "questions"))
    questions = materialize(
        assign_topics(
            latest.select("year", "score", question_words().alias("words")), n_themes
        )
    )
    yearly_stats = (
        questions.fillna("other", ["year"])
        .groupBy("topic", "year")
        .agg(F.count("*").alias("n_questions"), F.avg("score").alias("mean_score"))
    )
    with_top_words = yearly_stats.join(describe_topics(questions), "topic", "left")
    return with_top_words.select(
        "topic", "top_words", "year", "n_questions", "mean_score"
    )
