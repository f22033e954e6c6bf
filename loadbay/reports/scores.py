"""The score report: mean answer score and mean question score per user and year.

Downstream consumers rely on these rules. Every ingested version of a post is counted. Owner and year are
unvalidated strings, so ``NA`` counts as a user and ``03/14/2018`` as a year. Rows with a null owner or date
are averaged, but answer and question rows are never matched on a null key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.casts import to_float64
from loadbay.functions.dates import year_prefix
from loadbay.functions.posts import landed_before
from loadbay.operators.posts import union_posts
from loadbay.sinks.state import TableSpec
from loadbay.sources.datasets import read_posts

# The published column names are swapped ("preguntas" means questions), and downstream consumers expect that.
ANSWER_MEAN = "scoring_avg_preguntas"
QUESTION_MEAN = "scoring_avg_respuestas"

REPORT_COLUMNS = ("userid", "year", ANSWER_MEAN, QUESTION_MEAN)
REPORT_SCHEMA = (
    f"userid string, year string, {ANSWER_MEAN} double, {QUESTION_MEAN} double"
)
REPORT_TABLE = TableSpec(
    f"{REPORT_SCHEMA}, unpaired string", key=["userid", "year", "unpaired"]
)
CHANGE_TOLERANCE = 1e-9


def prepare_report_inputs(
    answers: DataFrame, questions: DataFrame, strict: bool = False
) -> DataFrame:
    """Union answers and questions, deriving `userid`, `year` and a numeric `score` (null if invalid)."""
    return union_posts(answers, questions).withColumns(
        {
            "userid": F.col("owneruserid"),
            "year": year_prefix("creationdate"),
            "score": to_float64(F.col("score"), strict),
        }
    )


def report_key() -> list[Column | str]:
    """Return the report's grouping key. `unpaired` separates answers from questions when user or year is null."""
    return [
        "userid",
        "year",
        F.expr("if(userid IS NULL OR year IS NULL, source, NULL) AS unpaired"),
    ]


def aggregate_scores(inputs: DataFrame) -> DataFrame:
    """Aggregate `prepare_report_inputs` rows into means and counts per `report_key`, in batch or streaming mode.

    Aggregating the union is equivalent to a full outer join of two per-table aggregations, but needs only
    one shuffle of pre-aggregated rows and no join.
    """
    totals = inputs.groupBy(*report_key()).agg(
        F.expr(f"avg(score) FILTER (WHERE source = 'answers') AS {ANSWER_MEAN}"),
        F.expr(f"avg(score) FILTER (WHERE source = 'questions') AS {QUESTION_MEAN}"),
        F.expr("count(score) FILTER (WHERE source = 'answers') AS n_answers"),
        F.expr("count(score) FILTER (WHERE source = 'questions') AS n_questions"),
    )
    return totals.filter("n_answers + n_questions > 0")


def build_score_report(
    answers: DataFrame, questions: DataFrame, strict: bool = False
) -> DataFrame:
    """Build the report, excluding invalid scores. With `strict`, an invalid score containing a digit fails the job."""
    return aggregate_scores(prepare_report_inputs(answers, questions, strict)).select(
        *REPORT_COLUMNS
    )


def user_year_scores(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the score report from all ingested answers and questions."""
    return build_score_report(*read_posts(spark, data_dir), strict)


def user_year_presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score report with counts and flags showing whether a user had answers or questions in a year."""
    totals = aggregate_scores(prepare_report_inputs(*read_posts(spark, data_dir))).drop(
        "unpaired"
    )
    return totals.selectExpr(
        "*", "n_answers > 0 AS has_answers", "n_questions > 0 AS has_questions"
    )


def report_change_diff(
    spark: SparkSession, data_dir: str, previous_cutoff: str = "2020-01-01"
) -> DataFrame:
    """Return the means added, removed or changed by rows ingested at or after `previous_cutoff`.

    The old and new snapshots each use only their latest version of a post. Both come from a single scan,
    and grouping them together matches null keys without a join.
    """
    version = F.struct("userid", "year", "score")
    snapshots = (
        prepare_report_inputs(*read_posts(spark, data_dir))
        .groupBy("id", "source")
        .agg(
            F.max_by(
                version, F.when(landed_before(previous_cutoff), F.col("landed_at"))
            ).alias("old"),
            F.max_by(version, "landed_at").alias("new"),
        )
        .selectExpr("source", "stack(2, 'old', old, 'new', new) AS (state, post)")
        .select("source", "state", "post.*")
    )
    means = snapshots.groupBy("source", "userid", "year").agg(
        F.expr("avg(score) FILTER (WHERE state = 'old') AS old_mean"),
        F.expr("avg(score) FILTER (WHERE state = 'new') AS new_mean"),
    )
    change_kind_expr = f"""
        CASE WHEN old_mean <=> new_mean THEN NULL
             WHEN old_mean IS NULL THEN 'added'
             WHEN new_mean IS NULL THEN 'removed'
             WHEN abs(new_mean - old_mean) > {CHANGE_TOLERANCE} THEN 'changed' END AS change_kind"""
    changes = means.selectExpr(
        "source", "userid", "year", change_kind_expr, "old_mean", "new_mean"
    )
    return changes.filter("change_kind IS NOT NULL")


USER_YEAR_SCORES_SQL = (
    f"SELECT * EXCLUDE (n_answers, n_questions) FROM {sql.score_report()}"
)

USER_YEAR_PRESENCE_FLAGS_SQL = f"""
SELECT *, n_answers > 0 AS has_answers, n_questions > 0 AS has_questions FROM {sql.score_report()}"""

REPORT_CHANGE_DIFF_SQL = f"""
WITH states AS (
    SELECT 'old' AS state, * FROM {sql.POSTS} WHERE landed_at < '2020-01-01' QUALIFY {sql.IS_LATEST}
    UNION ALL SELECT 'new', * FROM {sql.POSTS} QUALIFY {sql.IS_LATEST}),
means AS (
    SELECT state, [source, owneruserid, {sql.YEAR_PREFIX}] AS k, avg({sql.SCORE}) AS mean
    FROM states WHERE {sql.IS_VALID_SCORE} GROUP BY ALL)
SELECT k[1] AS source, k[2] AS userid, k[3] AS year,
       CASE WHEN o.mean IS NULL THEN 'added' WHEN n.mean IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       o.mean AS old_mean, n.mean AS new_mean
FROM (FROM means WHERE state = 'old') o FULL JOIN (FROM means WHERE state = 'new') n USING (k)
WHERE coalesce(abs(o.mean - n.mean) > 1e-9, true)"""
