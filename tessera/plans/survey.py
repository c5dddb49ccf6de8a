"""Jobs over ``health_survey``: 27 text answers per respondent, as submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import parse_int, parse_long
from tessera.operators import ordering, relational
from tessera.operators.skew import balanced_join
from tessera.operators.text import date_part_count
from tessera.session import fresh_dir
from tessera.sources.files import skip_header_lines
from tessera.sources.parsing import parse_records
from tessera.sources.sinks import csv_sink, read_csv_text, text_sink
from tessera.sources.tables import read_table

SURVEY_COLUMNS = [
    "Timestamp", "Age", "Gender", "Country", "state", "self_employed", "family_history", "treatment",
    "work_interfere", "no_employees", "remote_work", "tech_company", "benefits", "care_options",
    "wellness_program", "seek_help", "anonymity", "leave", "mental_health_consequence",
    "phys_health_consequence", "coworkers", "supervisor", "mental_health_interview",
    "phys_health_interview", "mental_vs_physical", "obs_consequence", "comments",
]
PROFILE = ["Age", "Country", "Gender", "state", "family_history", "benefits"]


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "health_survey").select(*SURVEY_COLUMNS)


def _benefits(df: DataFrame, prefix: str) -> DataFrame:
    return df.where(F.startswith(F.col("benefits"), F.lit(prefix)))


def survey_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saves the survey as CSV with a header (replacing earlier output) and reads it back."""
    path = csv_sink(_survey(spark, data_dir), out_dir or fresh_dir(spark, "survey-csv"), mode="overwrite")
    return read_csv_text(spark, path).select(*SURVEY_COLUMNS)


def survey_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and distinct rows (all 27 columns, NULLs equal)."""
    return relational.row_counts(_survey(spark, data_dir))


def survey_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows submitted more than once, with their count ``n``."""
    return relational.duplicate_rows(_survey(spark, data_dir), "n")


def survey_benefits_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents whose benefits answer starts with N, then Y, sorted by country."""
    df = _survey(spark, data_dir).select(*PROFILE)
    both = relational.union_all(_benefits(df, "N"), _benefits(df, "Y"))
    return both.orderBy(F.col("Country").asc_nulls_first())


def survey_treatment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents per treatment answer."""
    return relational.group_count(_survey(spark, data_dir).select("treatment"), ["treatment"], "n")


def survey_age_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (without benefits, with benefits) pair of respondents sharing the age text.

    The output is the product per age by definition; the pairs of a common age
    are spread over many tasks.
    """
    df = _survey(spark, data_dir).select(*PROFILE)
    no, yes = (_benefits(df, answer).select("Age", *[F.col(c).alias(f"{side}_{c.lower()}") for c in PROFILE])
               for answer, side in (("N", "no"), ("Y", "yes")))
    return balanced_join(no, yes, "Age").drop("Age")


def survey_country_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents and mean integer age per country among N and Y benefits answers."""
    df = _survey(spark, data_dir).select("Country", "Age", "benefits")
    both = relational.union_all(_benefits(df, "N"), _benefits(df, "Y"))
    return (both.withColumn("age", parse_int("Age"))
            .groupBy("Country").agg(F.count(F.lit(1)).alias("n"), F.avg("age").alias("mean_age")))


def survey_nth_row(spark: SparkSession, data_dir: str, n: int = 13) -> DataFrame:
    """The ``n``-th row ordered by all columns (Timestamp first), NULLs first."""
    df = _survey(spark, data_dir)
    return ordering.nth_row(df, [F.col(c).asc_nulls_first() for c in SURVEY_COLUMNS], n)


def survey_teen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents whose age parses and lies in 13..20, with gender, country and state."""
    df = _survey(spark, data_dir).select(parse_long("Age").alias("age"), F.col("Gender").alias("gender"),
                                         F.col("Country").alias("country"), "state")
    return relational.filter_between(df.where(F.col("age").isNotNull()), "age", 13, 20)


def line_records(spark: SparkSession, path: str, rejected_dir: str | None = None) -> DataFrame:
    """``(age, gender, country, state)`` of raw comma-separated survey lines, by position.

    The first line of each file is its header.  Lines whose age is no whole number are written, whole, to
    ``rejected_dir``.
    """
    lines = skip_header_lines(spark, path).select("value")
    age = parse_long(F.get(F.split("value", ","), F.lit(1)))
    text_sink(lines.where(age.isNull()), rejected_dir or fresh_dir(spark, "survey-rejected"))
    fields = [("answered", "string"), ("age", "bigint"), ("gender", "string"), ("country", "string"), ("state", "string")]
    return parse_records(lines.where(age.isNotNull()), ",", fields).drop("answered")


def survey_gender_age_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation and sample covariance of integer age and the gender frequency index."""
    df = (_survey(spark, data_dir).select(parse_long("Age").alias("age"), "Gender")
          .where(F.col("age").isNotNull() & F.col("Gender").isNotNull()))
    indexed = df.join(relational.string_index(df, "Gender", "gender_index"), "Gender")
    x, y = F.col("age").cast("double"), F.col("gender_index")
    return indexed.agg(
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("pearson"),
        F.covar_samp(x, y).alias("covariance"),
    ).select(F.when(F.col("pearson").isNaN(), None).otherwise(F.col("pearson")).alias("pearson"),
             F.when(F.col("covariance").isNaN(), None).otherwise(F.col("covariance")).alias("covariance"))


def survey_distinct_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (year, Country) among treated respondents, numbered by year then country."""
    df = _survey(spark, data_dir).where(F.col("treatment") == "Yes").select(
        F.substring("Timestamp", 1, 4).try_cast("int").alias("year"), "Country").distinct()
    ranked = ordering.with_global_position(df, [F.col("year").asc_nulls_first(),
                                                F.col("Country").asc_nulls_first()])
    return ranked.select("pos", "year", "Country")


def survey_date_part_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the hyphen-separated pieces of the survey dates."""
    return date_part_count(_survey(spark, data_dir).select("Timestamp"), "Timestamp")


_ALL = ", ".join(f'"{c}"' for c in SURVEY_COLUMNS)
_PROFILE = ", ".join(PROFILE)

SURVEY_ROWS_SQL = f"SELECT {_ALL} FROM health_survey"

SURVEY_ROW_COUNTS_SQL = f"""
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM health_survey)) AS n_distinct
FROM health_survey
"""

SURVEY_DUPLICATE_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS n FROM health_survey GROUP BY ALL HAVING count(*) > 1
"""

SURVEY_BENEFITS_UNION_SQL = f"""
SELECT {_PROFILE} FROM health_survey WHERE starts_with(benefits, 'N')
UNION ALL SELECT {_PROFILE} FROM health_survey WHERE starts_with(benefits, 'Y')
"""

SURVEY_TREATMENT_COUNTS_SQL = "SELECT treatment, count(*) AS n FROM health_survey GROUP BY 1"

SURVEY_AGE_JOIN_SQL = """
WITH a AS (SELECT * FROM health_survey WHERE starts_with(benefits, 'N')),
     b AS (SELECT * FROM health_survey WHERE starts_with(benefits, 'Y'))
SELECT a.Age AS no_age, a.Country AS no_country, a.Gender AS no_gender, a.state AS no_state,
       a.family_history AS no_family_history, a.benefits AS no_benefits,
       b.Age AS yes_age, b.Country AS yes_country, b.Gender AS yes_gender, b.state AS yes_state,
       b.family_history AS yes_family_history, b.benefits AS yes_benefits
FROM a JOIN b ON a.Age = b.Age
"""

SURVEY_COUNTRY_AGE_SQL = """
SELECT Country, count(*) AS n, avg(TRY_CAST(trim(Age) AS INTEGER)) AS mean_age
FROM health_survey WHERE starts_with(benefits, 'N') OR starts_with(benefits, 'Y') GROUP BY 1
"""

SURVEY_NTH_ROW_SQL = f"""
SELECT {_ALL} FROM health_survey ORDER BY {", ".join(f'"{c}" ASC NULLS FIRST' for c in SURVEY_COLUMNS)}
LIMIT 1 OFFSET 12
"""

SURVEY_TEEN_FILTER_SQL = """
SELECT TRY_CAST(trim(Age) AS BIGINT) AS age, Gender AS gender, Country AS country, state
FROM health_survey WHERE TRY_CAST(trim(Age) AS BIGINT) BETWEEN 13 AND 20
"""

SURVEY_GENDER_AGE_CORRELATION_SQL = """
WITH r AS (SELECT TRY_CAST(trim(Age) AS BIGINT) AS age, Gender FROM health_survey
           WHERE TRY_CAST(trim(Age) AS BIGINT) IS NOT NULL AND Gender IS NOT NULL),
g AS (SELECT Gender, row_number() OVER (ORDER BY count(*) DESC, Gender) - 1 AS gi FROM r GROUP BY Gender),
j AS (SELECT CAST(age AS DOUBLE) AS x, CAST(gi AS DOUBLE) AS y FROM r JOIN g USING (Gender))
SELECT covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS pearson, covar_samp(x, y) AS covariance
FROM j
"""

SURVEY_DISTINCT_COUNTRY_YEAR_SQL = """
WITH d AS (SELECT DISTINCT TRY_CAST(substr(Timestamp, 1, 4) AS INTEGER) AS year, Country
           FROM health_survey WHERE treatment = 'Yes')
SELECT row_number() OVER (ORDER BY year ASC NULLS FIRST, Country ASC NULLS FIRST) AS pos, year, Country FROM d
"""

SURVEY_DATE_PART_COUNT_SQL = """
SELECT token, count(*) AS n FROM (
  SELECT unnest(string_split(split_part(Timestamp, ' ', 1), '-')) AS token
  FROM health_survey WHERE Timestamp IS NOT NULL) GROUP BY 1
"""
