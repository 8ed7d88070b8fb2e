"""Rich-list report: parse net worth text, recode countries, join, and add an archive.

``people`` rows are ``rank, name, net_worth, bday, age, nationality`` with the worth as
text like ``$63.5 Billion``; ``countries`` lists country names in ``country``. The
archive is the same people table stored partitioned by nationality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tessera.sinks.files import read_csv, write_csv

PEOPLE_SCHEMA = StructType(
    [
        StructField("rank", LongType()),
        StructField("name", StringType()),
        StructField("net_worth", StringType()),
        StructField("bday", StringType()),
        StructField("age", IntegerType()),
        StructField("nationality", StringType()),
    ]
)
PEOPLE_COLUMNS = PEOPLE_SCHEMA.fieldNames()
# Spellings in the rich list that differ from the country list.
COUNTRY_ALIASES = {"United States of America": "United States", "French": "France", "England": "United Kingdom"}


def leading_amount(text: Column) -> Column:
    """The digits right after a leading ``$`` as an integer: ``$25.9 Billion`` gives 25, no digits NULL."""
    return F.regexp_extract(text, r"^\$(\d+)", 1).try_cast("int")


def recode(col: Column, mapping: dict[str, str]) -> Column:
    """Mapped values replaced, others passed through."""
    out = col
    for old, new in mapping.items():
        out = F.when(col == old, F.lit(new)).otherwise(out)
    return out


def rich_people(people: DataFrame, countries: DataFrame, min_worth: int = 60) -> DataFrame:
    """People worth more than ``min_worth`` billion with a known age from a listed country.

    The country list is a small dimension applied as a semi join; the worth becomes
    the parsed integer as text.
    """
    worth = leading_amount(F.col("net_worth"))
    kept = (
        people.withColumn("_worth", worth)
        .where((F.col("_worth") > min_worth) & F.col("age").isNotNull())
        .withColumn("nationality", recode(F.col("nationality"), COUNTRY_ALIASES))
    )
    listed = countries.select(F.col("country").alias("nationality")).distinct()
    return kept.join(listed, "nationality", "left_semi").select(
        "rank", "name", F.col("_worth").cast("string").alias("net_worth"), "bday", "age", "nationality"
    )


def archived_people(spark: SparkSession, archive_path: str, nationality: str) -> DataFrame:
    """One nationality's partition of the archive; the filter prunes the other partitions."""
    return spark.read.schema(PEOPLE_SCHEMA).parquet(archive_path).where(F.col("nationality") == nationality)


def wealth_report(
    spark: SparkSession,
    people: DataFrame,
    countries: DataFrame,
    archive_path: str,
    out_path: str,
    nationality: str = "RUSSIA",
    min_worth: int = 60,
) -> DataFrame:
    """Rich people plus the archived people of ``nationality`` (union all, copies kept),
    written as CSV with a header (overwriting) and returned as read back."""
    rich = rich_people(people, countries, min_worth).select(*PEOPLE_COLUMNS)
    archived = archived_people(spark, archive_path, nationality).select(*PEOPLE_COLUMNS)
    write_csv(rich.unionByName(archived), out_path)
    return read_csv(spark, out_path, PEOPLE_SCHEMA)
