"""Suggest tags for new questions from word-tag co-occurrence in tagged questions.

A tag's score starts at its prior, the fraction of training questions that have it. Each word that co-occurs
with it more often than chance adds its gain over that prior. Few words pass this test, so the model is a
sparse table, and scoring is a join on the word with partial aggregation before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.columns import union_all
from loadbay.operators.joins import broadcast_if_small, skew_join
from loadbay.operators.posts import get_first_seen_questions, normalize_tags
from loadbay.operators.ranking import top_per_group
from loadbay.session import materialize
from loadbay.sources.datasets import read_dataset

# Keep a word-tag pair only if its co-occurrence count is this many standard deviations above chance.
SIGNIFICANCE_THRESHOLD = 3.0
# Pseudo-count added to each word's frequency, which shrinks the gains of rare words towards zero.
SMOOTHING = 10


def fit_tag_model(training: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the `gain` of each significant (`word`, `tag`) pair. A row with a null word holds the tag's prior.

    Only the `tags` (`id`, `tag`) of the `training` questions (`id`, `words`) are used.
    """
    labelled = skew_join(tags, training.select("id", "words"), ["id"])
    priors = labelled.groupBy("tag").agg(
        (F.count("*") / max(training.count(), 1)).alias("share")
    )
    cooccurrences = (
        labelled.select("tag", F.explode("words").alias("word"))
        .groupBy("word", "tag")
        .count()
    )
    word_counts = (
        training.select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n_uses"))
    )
    gains = (
        skew_join(
            skew_join(cooccurrences.filter("count > 1"), word_counts, ["word"]),
            priors,
            ["tag"],
        )
        .filter(f"2 * (sqrt(count) - sqrt(n_uses * share)) >= {SIGNIFICANCE_THRESHOLD}")
        .selectExpr(
            "word", "tag", f"(count - n_uses * share) / (n_uses + {SMOOTHING}) AS gain"
        )
    )
    return materialize(union_all([gains, priors.withColumnRenamed("share", "gain")]))


def suggest_tags(model: DataFrame, questions: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` of all tags in `model`, ranked by `place`, for each of the `questions` (`id`, `words`).

    Gains are positive, so a tag associated with none of a question's words can reach its top `k` only if it
    is one of the `k` most frequent tags. Other unassociated tags are not scored.
    """
    priors = model.filter("word IS NULL").selectExpr("tag", "gain AS share")
    fallback_tags = (
        priors.orderBy(F.desc("share"), "tag").limit(k).selectExpr("tag", "0D AS gain")
    )
    gains = union_all([model.filter("word IS NOT NULL"), fallback_tags])
    words = questions.selectExpr("id", "explode(array_append(words, NULL)) AS word")
    matched_gains = skew_join(
        words, broadcast_if_small(skew_join(gains, priors, ["tag"])), ["word"]
    )
    scores = matched_gains.groupBy("id", "tag").agg(
        F.expr("sum(gain) + max(share) AS score")
    )
    return top_per_group(scores, ["id"], [F.desc("score"), "tag"], k).select(
        "id", "place", "tag"
    )


def question_tag_suggestions(
    spark: SparkSession, data_dir: str, cutoff: str = "2019-01-01"
) -> DataFrame:
    """Train on the questions first seen before `cutoff`, and suggest three tags for each later question."""
    questions = materialize(
        get_first_seen_questions(read_dataset(spark, data_dir, "questions"), cutoff)
    )
    tags = normalize_tags(
        read_dataset(spark, data_dir, "question_tags")
    ).withColumnRenamed("questionid", "id")
    return suggest_tags(
        fit_tag_model(questions.filter("trains"), tags), questions.filter("NOT trains")
    )
