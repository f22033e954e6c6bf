"""Coffee preferences, from raw lines of location, name, age, color and coffee."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import sql_fragments as sql
from loadbay.functions.casts import to_count
from loadbay.functions.text import drop_trailing_cr
from loadbay.operators.joins import skew_join
from loadbay.operators.lines import to_records
from loadbay.session import materialize
from loadbay.sources.datasets import PEOPLE_FIELDS, read_dataset


def people_coffee_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per location and coffee, with their share of the location total and their mean age."""
    lines = read_dataset(spark, data_dir, "people_lines").select(
        drop_trailing_cr("line_text").alias("value")
    )
    people = to_records(lines, PEOPLE_FIELDS, strip_quotes=False)
    coffee_stats = materialize(
        people.selectExpr(
            "trim(location) AS location", "lower(trim(coffee)) AS coffee", "age"
        )
        .filter("location <> '' AND coffee <> ''")
        .groupBy("location", "coffee")
        .agg(
            F.count("*").alias("n_people"),
            F.avg(to_count(F.col("age"), max_digits=3)).alias("mean_age"),
        )
    )
    location_totals = coffee_stats.groupBy("location").agg(
        F.sum("n_people").alias("n_residents")
    )
    return skew_join(coffee_stats, location_totals, ["location"]).selectExpr(
        "location", "coffee", "n_people", "n_people / n_residents AS share", "mean_age"
    )


PEOPLE_COFFEE_BY_LOCATION_SQL = rf"""
SELECT trim(fields[1], ' ') AS location, lower(trim(fields[5], ' ')) AS coffee, count(*) AS n_people,
       count(*) / sum(count(*)) OVER (PARTITION BY location) AS share,
       avg(CASE WHEN regexp_full_match(fields[3], '\d{{1,3}}') THEN fields[3]::INT END) AS mean_age
FROM (SELECT string_split({sql.LINE}, ',') AS fields FROM people_lines)
WHERE location <> '' AND coffee <> '' GROUP BY location, coffee"""
