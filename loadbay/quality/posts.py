"""Data quality checks on the loaded answers, questions and tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.casts import has_digit, is_number
from loadbay.functions.dates import calendar_year, format_iso_date, seconds_between
from loadbay.functions.posts import has_value
from loadbay.operators.joins import skew_join
from loadbay.operators.posts import (
    union_posts,
    get_latest_posts,
    join_threads,
    parse_posts,
)
from loadbay.operators.versions import earliest_per_key
from loadbay.session import materialize
from loadbay.sources.datasets import read_dataset, read_posts

LATE_AFTER_SECONDS = 86_400
REPORTED_FIELDS = ("owneruserid", "creationdate", "score")


def score_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose score contains a digit but is not numeric. These fail the report in strict mode."""
    score = F.col("score")
    posts = union_posts(*read_posts(spark, data_dir))
    return posts.filter(~is_number(score) & has_digit(score)).select(
        "source", "id", "score", "landed_at"
    )


def report_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the score report's valid, dropped and duplicate input rows per source and year."""
    score = F.col("score")
    score_status = (
        F.when(score.isNull(), "null_score")
        .when(is_number(score), "valid")
        .when(has_digit(score), "unparsable")
        .otherwise("no_digit")
    )
    classified_posts = union_posts(*read_posts(spark, data_dir)).withColumns(
        {
            "year": F.coalesce(calendar_year("creationdate"), F.lit("other")),
            "verdict": score_status,
        }
    )
    statuses = ("valid", "null_score", "no_digit", "unparsable")
    return classified_posts.groupBy("source", "year").agg(
        F.count("*").alias("n_rows"),
        *(
            F.expr(f"count_if(verdict = '{status}') AS n_{status}")
            for status in statuses
        ),
        F.count_if(~has_value(F.col("owneruserid"))).alias("n_no_user"),
        F.expr("count(*) - count(DISTINCT id) AS n_repeats"),
    )


def orphan_post_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers and tags with no matching question, and answers that predate their question."""
    answers, questions = read_posts(spark, data_dir)
    parents = get_latest_posts(questions).selectExpr(
        "id AS questionid", "posted_at AS asked_at", "true AS known"
    )
    problem_expr = """
        CASE WHEN questionid IS NULL THEN 'no_parent'
             WHEN known IS NULL THEN 'unknown_parent'
             WHEN posted_at < asked_at THEN 'before_question' END AS problem"""
    invalid_answers = (
        join_threads(answers, parents, "left")
        .selectExpr(problem_expr, "id", "questionid")
        .filter("problem IS NOT NULL")
    )
    tagged_ids = (
        read_dataset(spark, data_dir, "question_tags").select("questionid").distinct()
    )
    # Union branches share a stage's tasks by compressed size, so the id-only branch would run in a single task.
    # Shuffling before and after the join isolates it in its own stage, with no aggregation hash table in memory.
    orphan_tags = skew_join(
        tagged_ids, parents.select("questionid").dropna(), ["questionid"], "anti"
    ).hint("rebalance")
    return invalid_answers.union(
        orphan_tags.selectExpr("'unknown_tagged_question'", "questionid", "questionid")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from post creation to first ingestion, to decide when to finalize a year's report."""
    first_seen = earliest_per_key(
        parse_posts(union_posts(*read_posts(spark, data_dir))), ["id", "source"]
    )
    landed_at = F.col("landed_at")
    delays = first_seen.withColumn(
        "delay", seconds_between(F.col("posted_at"), landed_at)
    )
    return delays.groupBy(
        "source", F.substring(format_iso_date(landed_at), 1, 7).alias("landed_month")
    ).agg(
        F.expr("count(*) AS n_posts"),
        F.expr("count_if(posted_at IS NULL) AS n_untimed"),
        F.expr(f"count_if(delay > {LATE_AFTER_SECONDS}) AS n_late"),
        F.expr("count_if(year(posted_at) < year(landed_at)) AS n_earlier_year"),
        F.expr("max(delay) AS max_delay_seconds"),
    )


def post_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each field used by the score report, count the posts whose first and latest versions differ.

    `max_seconds` is the longest interval between the first and last ingestion of a changed post.
    """
    change_flags = (
        F.expr(
            f"NOT (min_by({name}, landed_at) <=> max_by({name}, landed_at)) AS {name}"
        )
        for name in REPORTED_FIELDS
    )
    ingestion_span = seconds_between(F.min("landed_at"), F.max("landed_at")).alias(
        "seconds"
    )
    posts = (
        union_posts(*read_posts(spark, data_dir))
        .groupBy("id", "source")
        .agg(ingestion_span, *change_flags)
    )
    field_changes = posts.unpivot(
        ["source", "seconds"], list(REPORTED_FIELDS), "field_name", "changed"
    )
    return field_changes.groupBy("source", "field_name").agg(
        F.expr("count(*) AS n_posts"),
        F.expr("count_if(changed) AS n_changed"),
        F.expr("max(seconds) FILTER (WHERE changed) AS max_seconds"),
    )


def owner_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-canonical owner ids such as ``' 123'`` and ``123.0``, which the score report treats as separate users.

    `userid` is the canonical id, and `n_plain_rows` counts the rows that use it.
    """
    posts = union_posts(*read_posts(spark, data_dir))
    owner_counts = materialize(
        posts.groupBy("owneruserid").agg(F.count("*").alias("n_rows"))
    )
    canonical_id = F.regexp_extract("owneruserid", r"\A\s*+0*(\d++)(?:\.0*+)?\s*+\z", 1)
    variants = owner_counts.withColumn("userid", canonical_id).filter(
        "userid NOT IN ('', owneruserid)"
    )
    return skew_join(
        variants, owner_counts.toDF("userid", "n_plain_rows"), ["userid"], "left"
    ).selectExpr(
        "userid",
        "owneruserid AS spelling",
        "n_rows",
        "zeroifnull(n_plain_rows) AS n_plain_rows",
    )


SCORE_CAST_FAILURES_SQL = f"""
SELECT source, id, score, landed_at FROM {sql.POSTS}
WHERE regexp_matches(score, '[0-9]') AND NOT {sql.IS_VALID_SCORE}"""

REPORT_INPUT_AUDIT_SQL = f"""
SELECT source, coalesce({sql.YEAR}, 'other') AS year, count(*) AS n_rows,
       count(*) FILTER ({sql.IS_VALID_SCORE}) AS n_valid,
       count(*) FILTER (score IS NULL) AS n_null_score,
       count(*) FILTER (NOT regexp_matches(score, '[0-9]')) AS n_no_digit,
       count(*) FILTER (regexp_matches(score, '[0-9]') AND NOT {sql.IS_VALID_SCORE}) AS n_unparsable,
       count(*) FILTER ({sql.USER} IS NULL) AS n_no_user, count(*) - count(DISTINCT id) AS n_repeats
FROM {sql.POSTS} GROUP BY ALL"""

ORPHAN_POST_CHECK_SQL = f"""
WITH a AS {sql.CURRENT_ANSWERS}, q AS {sql.CURRENT_QUESTIONS}
SELECT 'no_parent' AS problem, id, parentid AS questionid FROM a WHERE parentid IS NULL
UNION ALL SELECT 'unknown_parent', id, parentid FROM a
          WHERE parentid IS NOT NULL AND parentid NOT IN (SELECT id FROM q)
UNION ALL SELECT 'before_question', a.id, q.id FROM a JOIN q ON a.parentid = q.id AND a.posted_at < q.posted_at
UNION ALL SELECT DISTINCT 'unknown_tagged_question', questionid, questionid FROM question_tags
          WHERE questionid NOT IN (SELECT id FROM q)"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH first_seen AS (
    SELECT *, floor((epoch_us(landed_at) - epoch_us(posted_at)) / 1e6)::BIGINT AS delay FROM {sql.TYPED_POSTS}
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY landed_at) = 1)
SELECT source, strftime(landed_at, '%Y-%m') AS landed_month, count(*) AS n_posts,
       count(*) FILTER (posted_at IS NULL) AS n_untimed, count(*) FILTER (delay > 86400) AS n_late,
       count(*) FILTER (year(posted_at) < year(landed_at)) AS n_earlier_year, max(delay) AS max_delay_seconds
FROM first_seen GROUP BY ALL"""

POST_CORRECTION_REPORT_SQL = f"""
WITH histories AS (
    SELECT source, field_name, list(content ORDER BY landed_at) AS contents,
           floor(epoch(max(landed_at) - min(landed_at)))::BIGINT AS seconds
    FROM {sql.POSTS} UNPIVOT INCLUDE NULLS (content FOR field_name IN (owneruserid, creationdate, score))
    GROUP BY source, field_name, id)
SELECT source, field_name, count(*) AS n_posts, count(*) FILTER (changed) AS n_changed,
       max(seconds) FILTER (changed) AS max_seconds
FROM (SELECT *, contents[1] IS DISTINCT FROM contents[-1] AS changed FROM histories) GROUP BY ALL"""

OWNER_SPELLING_VARIANTS_SQL = rf"""
WITH spellings AS (SELECT owneruserid AS spelling, count(*) AS n_rows FROM {sql.POSTS} GROUP BY ALL),
numbers AS (
    SELECT regexp_extract(spelling, '0*(\d+)', 1) AS userid, * FROM spellings
    WHERE regexp_full_match(spelling, '[[:space:]]*\d+(\.0*)?[[:space:]]*'))
SELECT *, sum(if(spelling = userid, n_rows, 0)) OVER (PARTITION BY userid)::BIGINT AS n_plain_rows
FROM numbers QUALIFY spelling <> userid"""
