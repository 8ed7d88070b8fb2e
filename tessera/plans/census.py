"""Census income questions over a table of people.

``people`` has one row per person with the census attributes used here: ``age``,
``sex``, ``salary`` ('>50K' or '<=50K'), ``country``, ``education``, ``marital``,
``race``, ``hours`` (weekly hours worked) and ``occupation``, plus an id column.
Group keys that are NULL are left out, as in the original pandas analysis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import compare_values, filter_groups

HIGH = ">50K"
LOW = "<=50K"
# The six higher degrees of the education question.
DEGREES = ["Bachelors", "Masters", "Doctorate", "Prof-school", "Assoc-acdm", "Assoc-voc"]
# Marital statuses that count as married.
MARRIED = ["Married-civ-spouse", "Married-spouse-absent", "Married-AF-spouse"]
# Right-closed age bins: (16, 35] young, (35, 70] adult, (70, 100] retiree.
AGE_GROUPS = [("young", 16, 35), ("adult", 35, 70), ("retiree", 70, 100)]


def _is_high() -> F.Column:
    return F.coalesce(F.col("salary") == HIGH, F.lit(False))


def sex_counts(people: DataFrame) -> DataFrame:
    """``sex, people``: persons per sex, largest first (ties by sex)."""
    return (
        people.where(F.col("sex").isNotNull())
        .groupBy("sex")
        .agg(F.count("*").alias("people"))
        .orderBy(F.desc("people"), F.asc("sex"))
    )


def mean_age(people: DataFrame, sex: str = "Male") -> DataFrame:
    """``mean_age`` of the persons of one sex (NULL when there are none)."""
    return people.agg(F.avg(F.when(F.col("sex") == sex, F.col("age"))).alias("mean_age"))


def country_share(people: DataFrame, country: str) -> DataFrame:
    """``share``: persons from ``country`` among those whose country is known."""
    return people.agg(
        F.try_divide(F.count_if(F.col("country") == country), F.count("country")).cast("double").alias("share")
    )


def age_by_income(people: DataFrame) -> DataFrame:
    """``salary, mean_age, std_age`` (sample standard deviation) per salary class."""
    return (
        people.where(F.col("salary").isNotNull())
        .groupBy("salary")
        .agg(F.avg("age").alias("mean_age"), F.stddev_samp("age").alias("std_age"))
    )


def education_check(people: DataFrame, degrees: Sequence[str] = DEGREES) -> DataFrame:
    """``is_equal, is_subset``: how the high earners' education levels relate to ``degrees``."""
    return compare_values(people.where(_is_high()), "education", degrees)


def age_profile(people: DataFrame, by: str = "race") -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of age per group.

    ``percentile`` is exact and interpolates linearly between ranks, as pandas does;
    it keeps a count per distinct value, so its state is bounded by the number of
    distinct ages, not the number of people.
    """
    return (
        people.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count("*").alias("n"),
            F.avg("age").alias("mean"),
            F.stddev_samp("age").alias("std"),
            F.min("age").alias("min"),
            F.percentile("age", 0.25).alias("q25"),
            F.percentile("age", 0.5).alias("q50"),
            F.percentile("age", 0.75).alias("q75"),
            F.max("age").alias("max"),
        )
    )


def age_quartiles_approx(people: DataFrame, by: str = "race", accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group with rank error at most ``1/accuracy`` of the group size.

    A mergeable quantile sketch: fixed-size state per group, whatever the input size.
    Results are ages that occur in the group; there is no interpolation.
    """
    qs = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (
        people.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count("*").alias("n"), qs.alias("_q"))
        .select(by, "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
    )


def marriage_income(people: DataFrame, married: Sequence[str] = MARRIED, sex: str | None = None) -> DataFrame:
    """High-earner rate of married persons against everyone else, the difference and a verdict.

    ``sex`` restricts the comparison to persons of one sex; by default everyone counts.
    """
    if sex is not None:
        people = people.where(F.col("sex") == sex)
    is_married = F.coalesce(F.col("marital").isin(list(married)), F.lit(False))
    rates = people.agg(
        F.try_divide(F.count_if(is_married & _is_high()), F.count_if(is_married)).cast("double").alias("married_rate"),
        F.try_divide(F.count_if(~is_married & _is_high()), F.count_if(~is_married)).cast("double").alias("other_rate"),
    )
    diff = F.col("married_rate") - F.col("other_rate")
    verdict = (
        F.when(diff > 0, F.lit("married people earn over 50K more often"))
        .when(diff < 0, F.lit("married people earn over 50K less often"))
        .when(diff == 0, F.lit("married and other people earn over 50K equally often"))
    )
    return rates.select("married_rate", "other_rate", diff.alias("difference"), verdict.alias("verdict"))


def longest_hours(people: DataFrame) -> DataFrame:
    """``max_hours, workers, rich_percent`` for the largest weekly hours worked.

    Aggregates per distinct hours value first, then keeps the top one: no global sort
    of people and no scalar pulled to the driver.
    """
    per_hours = people.where(F.col("hours").isNotNull()).groupBy("hours").agg(
        F.count("*").alias("workers"), F.count_if(_is_high()).alias("_rich")
    )
    top = per_hours.orderBy(F.desc("hours")).limit(1)
    return top.select(
        F.col("hours").alias("max_hours"),
        "workers",
        (F.lit(100.0) * F.col("_rich") / F.col("workers")).alias("rich_percent"),
    )


def hours_by_country(people: DataFrame) -> DataFrame:
    """``country, salary, mean_hours`` over persons with both known."""
    return (
        people.where(F.col("country").isNotNull() & F.col("salary").isNotNull())
        .groupBy("country", "salary")
        .agg(F.avg("hours").alias("mean_hours"))
    )


def age_group(age: F.Column, include_lowest: bool = False) -> F.Column:
    """Right-closed bins: 16 < age <= 35 young, <= 70 adult, <= 100 retiree, else NULL.

    With ``include_lowest`` the first bin also takes its lower edge (age 16 is young).
    """
    out = None
    for i, (label, low, high) in enumerate(AGE_GROUPS):
        above = (age >= low) if (include_lowest and i == 0) else (age > low)
        cond = above & (age <= high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def age_groups(people: DataFrame, id_col: str = "person_id", include_lowest: bool = False) -> DataFrame:
    """``<id>, age, AgeGroup`` for every person."""
    return people.select(id_col, "age", age_group(F.col("age"), include_lowest).alias("AgeGroup"))


def top_age_group(people: DataFrame) -> DataFrame:
    """Per age group (all three, even when empty): people, high earners, rate and the top group.

    The top group has the most high earners; ties go to the first of young, adult,
    retiree. The three labels are a fixed dimension left-joined to the counts.
    """
    spark = people.sparkSession
    labels = spark.createDataFrame([(g, i) for i, (g, _, _) in enumerate(AGE_GROUPS)], "AgeGroup string, _ord int")
    counts = (
        people.select(age_group(F.col("age")).alias("AgeGroup"), _is_high().alias("_high"))
        .where(F.col("AgeGroup").isNotNull())
        .groupBy("AgeGroup")
        .agg(F.count("*").alias("people"), F.count_if("_high").alias("high_earners"))
    )
    joined = labels.join(F.broadcast(counts), "AgeGroup", "left").select(
        "AgeGroup",
        "_ord",
        F.coalesce("people", F.lit(0)).cast("bigint").alias("people"),
        F.coalesce("high_earners", F.lit(0)).cast("bigint").alias("high_earners"),
    )
    first = F.row_number().over(Window.orderBy(F.desc("high_earners"), F.asc("_ord"))) == 1
    return joined.select(
        "AgeGroup",
        "people",
        "high_earners",
        F.try_divide(F.col("high_earners"), F.col("people")).cast("double").alias("rate"),
        first.alias("is_top"),
    )


def occupation_filter(
    people: DataFrame, id_col: str = "person_id", min_mean_age: float = 40, min_hours: int = 5
) -> DataFrame:
    """Every person of an occupation whose mean age is above ``min_mean_age`` and whose
    smallest weekly hours is above ``min_hours``."""
    condition = (F.avg("age") > min_mean_age) & (F.min("hours") > min_hours)
    kept = filter_groups(people.where(F.col("occupation").isNotNull()), ["occupation"], condition)
    return kept.select(id_col, "occupation", "age", "hours")
