"""Salary statistics over a table of salary rows.

``salaries`` has one row per employee: ``id``, ``experience_level``, ``job_title``,
``salary`` (local currency), ``salary_in_usd`` and ``employee_residence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.operators.relational import first_per_key, with_group_agg, with_row_ids
from tessera.sinks.files import read_csv, write_csv

# Experience level codes given names; every other level becomes NULL.
LEVEL_NAMES = {"MI": "middle", "SE": "senior"}

TOP_EARNER_FILE_SCHEMA = StructType(
    [
        StructField("experience_level", StringType()),
        StructField("biggest_salary", LongType()),
        StructField("employee_residence", StringType()),
    ]
)


def job_titles(salaries: DataFrame) -> DataFrame:
    """Distinct job titles (NULL once if present)."""
    return salaries.select("job_title").distinct()


def salary_stats_ranked(salaries: DataFrame) -> DataFrame:
    """``row_id, job_title, avg_salary, min_salary, max_salary`` in USD, numbered 0.. by mean descending.

    The numbering window runs over one row per title, after the aggregation.
    """
    stats = salaries.groupBy("job_title").agg(
        F.avg("salary_in_usd").alias("avg_salary"),
        F.min("salary_in_usd").alias("min_salary"),
        F.max("salary_in_usd").alias("max_salary"),
    )
    return with_row_ids(stats, [F.col("avg_salary").desc_nulls_last(), F.col("job_title").asc_nulls_last()])


def salary_level_max(salaries: DataFrame) -> DataFrame:
    """Every row with ``biggest_salary``, the largest USD salary of its experience level."""
    with_max = with_group_agg(salaries, ["experience_level"], F.max("salary_in_usd"), "biggest_salary")
    return with_max.select("id", "experience_level", "salary", "salary_in_usd", "biggest_salary")


def salary_top_earners(salaries: DataFrame, match: str = "salary") -> DataFrame:
    """Per level, the smallest-id row whose ``match`` column equals the level's USD maximum.

    ``match="salary"`` compares the local-currency salary, ``"salary_in_usd"`` the USD one.
    """
    with_max = with_group_agg(salaries, ["experience_level"], F.max("salary_in_usd"), "biggest_salary")
    hits = with_max.where(F.col(match) == F.col("biggest_salary")).select(
        "id", "experience_level", "biggest_salary", "employee_residence"
    )
    return first_per_key(hits, ["experience_level"], ["id"]).select(
        "id", "experience_level", "biggest_salary", "employee_residence"
    )


def recode_levels(df: DataFrame, names: dict[str, str] = LEVEL_NAMES) -> DataFrame:
    """Replace level codes by their names; unknown levels (and NULL) become NULL."""
    level = None
    for code, name in names.items():
        cond = F.col("experience_level") == code
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return df.withColumn("experience_level", level)


def salary_named_levels(
    spark: SparkSession, top_earners: DataFrame, csv_path: str, names: dict[str, str] = LEVEL_NAMES
) -> DataFrame:
    """Recode the top earners' levels, round-trip them through CSV, drop unnamed levels and
    report the highest salary left (``salary_in_usd``, NULL when none is left)."""
    renamed = recode_levels(top_earners, names).select("experience_level", "biggest_salary", "employee_residence")
    write_csv(renamed, csv_path)
    back = read_csv(spark, csv_path, TOP_EARNER_FILE_SCHEMA).dropna(subset=["experience_level"])
    return back.agg(F.max("biggest_salary").alias("salary_in_usd"))
