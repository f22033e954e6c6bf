"""User models: scores adjusted for thread effects, next-year score forecasts and segmentation.

Posts are deduplicated to their latest version, and only real accounts and valid scores are used.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.joins import skew_join
from loadbay.operators.linear import solve_conjugate_gradient, linear_step
from loadbay.operators.posts import union_posts, get_latest_posts
from loadbay.session import materialize
from loadbay.sources.datasets import read_dataset, read_posts

# A score counts as an outlier beyond this many standard deviations on a logarithmic scale.
OUTLIER_DEVIATIONS = 2.5
MAX_ITERATIONS = 2**31 - 1
SEGMENT_FEATURES = (
    "n_answers",
    "n_questions",
    "mean_answer_score",
    "mean_question_score",
)


def user_adjusted_scores(
    spark: SparkSession, data_dir: str, penalty: float = 5.0
) -> DataFrame:
    """Return each user's mean answer score, both raw and adjusted for thread effects.

    Scores are fitted as global mean + user effect + thread effect by ridge regression, with `penalty` as
    the L2 weight on the effects. Thread effects are determined by the user effects, so eliminating them
    leaves one equation per user. That system is solved by the conjugate gradient method.
    """
    answers = get_latest_posts(read_dataset(spark, data_dir, "answers")).dropna(
        subset=["userid", "parentid", "score"]
    )
    user_threads = materialize(
        answers.groupBy("userid", "parentid").agg(
            F.count("*").alias("n"), F.sum("score").alias("total")
        )
    )
    global_mean = user_threads.selectExpr("sum(total) / sum(n)").first()[0] or 0.0
    user_threads = user_threads.withColumn(
        "excess", F.col("total") - F.col("n") * global_mean
    )
    threads = user_threads.groupBy("parentid").agg(
        (F.sum("n") + penalty).alias("size"), F.sum("excess").alias("surplus")
    )
    user_threads = materialize(
        skew_join(user_threads, threads, ["parentid"]).withColumn(
            "share", F.expr("n / size")
        )
    )
    users = user_threads.groupBy(F.col("userid").alias("node")).agg(
        F.expr("sum(n) AS n_answers"),
        F.expr("sum(total) / sum(n) AS mean_score"),
        (F.sum("n") + penalty).alias("own"),
        (F.expr("sum(n * (1 - share))") + penalty).alias("diagonal"),
        F.expr("sum(excess - share * surplus) AS given"),
    )
    user_to_thread_terms = user_threads.selectExpr(
        "userid AS node", "parentid AS target", "share AS weight", "0D AS offset"
    )
    thread_to_user_terms = user_threads.selectExpr(
        "parentid AS node", "userid AS target", "n AS weight", "0D AS offset"
    )
    with linear_step(user_to_thread_terms) as map_to_threads, linear_step(
        thread_to_user_terms
    ) as map_to_users:
        effects = solve_conjugate_gradient(
            users, lambda vector: map_to_users(map_to_threads(vector))
        )
    adjusted_score = (F.col("value") + global_mean).alias("adjusted_score")
    return users.join(effects, "node").select(
        F.col("node").alias("userid"), "n_answers", "mean_score", adjusted_score
    )


def _signed_log(column: str) -> str:
    """Return SQL for a signed log transform that stays finite for overflowing scores."""
    return f"nanvl(signum({column}), 0) * log1p(least(abs({column}), 1e18))"


def _clip_outliers(score_counts: DataFrame) -> DataFrame:
    """Clip outlier scores so that a single extreme answer does not dominate a user's mean."""
    log_scores = score_counts.selectExpr("n", f"{_signed_log('score')} AS x")
    mean, mean_square = (
        log_scores.selectExpr("sum(n * x) / sum(n)", "sum(n * x * x) / sum(n)")
        .fillna(0.0)
        .first()
    )
    max_deviation = OUTLIER_DEVIATIONS * math.sqrt(max(mean_square - mean**2, 0.0))
    lower, upper = (
        math.copysign(math.expm1(abs(x)), x)
        for x in (mean - max_deviation, mean + max_deviation)
    )
    return score_counts.withColumn(
        "score", F.least(F.greatest("score", F.lit(lower)), F.lit(upper))
    )


def _variance_components(user_stats: DataFrame) -> tuple[float, float, float]:
    """Return the global mean score, the between-user variance and the within-user variance."""
    sum_terms = ("1", "n", "n * double(n)", "total", "squares", "total * total / n")
    n_users, n, sum_n_squared, total, sum_squares, explained_ss = user_stats.selectExpr(
        *(f"sum({x})" for x in sum_terms)
    ).first()
    if not n_users:
        return 0.0, 0.0, 0.0
    within_var = max(sum_squares - explained_ss, 0.0) / max(n - n_users, 1)
    excess_ss = explained_ss - total**2 / n - (n_users - 1) * within_var
    return total / n, max(excess_ss, 0.0) / max(n - sum_n_squared / n, 1), within_var


def user_score_forecast(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Forecast each returning user's mean answer score in `year` from earlier years, alongside the actual mean.

    The forecast shrinks the user's historical mean towards the global mean (empirical Bayes). The weight of
    a user's history depends on its length and on the estimated between-user and within-user variances.
    """
    answers = get_latest_posts(read_dataset(spark, data_dir, "answers")).dropna(
        subset=["userid", "score"]
    )
    grouped = answers.filter(f"year <= '{year:04d}'").groupBy(
        "userid", F.expr(f"year < '{year:04d}' AS past"), "score"
    )
    score_counts = materialize(grouped.agg(F.count("*").alias("n")))
    user_stats = (
        _clip_outliers(score_counts.filter("past"))
        .groupBy("userid")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * score) AS total"),
            F.expr("sum(n * score * score) AS squares"),
        )
    )
    global_mean, between_var, within_var = _variance_components(user_stats)
    history_weight = F.zeroifnull(
        F.try_divide(F.lit(between_var), between_var + within_var / F.col("n"))
    )
    forecasts = user_stats.select(
        "userid",
        (
            global_mean + history_weight * (F.col("total") / F.col("n") - global_mean)
        ).alias("forecast"),
    )
    actuals = (
        score_counts.filter("NOT past")
        .groupBy("userid")
        .agg(
            F.expr("sum(n) AS n_answers"),
            F.expr("sum(n * score) / sum(n) AS actual_mean"),
        )
    )
    return actuals.join(forecasts, "userid")


def user_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster users with k-means on the log-scaled counts and mean scores of their questions and answers."""
    posts = get_latest_posts(union_posts(*read_posts(spark, data_dir))).dropna(
        subset=["userid", "score"]
    )
    users = materialize(
        posts.groupBy("userid").agg(
            F.expr("count_if(source = 'answers') AS n_answers"),
            F.expr("count_if(source = 'questions') AS n_questions"),
            F.expr(
                "zeroifnull(avg(score) FILTER (WHERE source = 'answers')) AS mean_answer_score"
            ),
            F.expr(
                "zeroifnull(avg(score) FILTER (WHERE source = 'questions')) AS mean_question_score"
            ),
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    feature_array = F.array(*(F.expr(_signed_log(name)) for name in SEGMENT_FEATURES))
    user_features = users.withColumn("features", array_to_vector(feature_array))
    model = KMeans(
        k=n_segments,
        predictionCol="segment",
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=5e-3,
    ).fit(user_features)
    return model.transform(user_features).drop("features")
