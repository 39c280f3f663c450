"""Country rankings by launch count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc

from launchyard.functions.outcomes import is_completed, is_failed, launch_year
from launchyard.model import LAUNCHES, LOCATIONS
from launchyard.operators.skew import lookup
from launchyard.sources.tables import read_tables


def count_launches_by_country_year(
    launches: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count completed launches at known locations by year and country.

    Returns `(year, country_code, country_launches, failures)`.
    """
    completed = launches.where(is_completed())
    countries = locations.select("location_id", "country_code")
    return (
        lookup(completed, countries, ["location_id"], "inner", spread_by="launch_id")
        .groupBy(launch_year(), "country_code")
        .agg(
            count("*").alias("country_launches"),
            count_if(is_failed()).alias("failures"),
        )
    )


def get_yearly_leaders(counts: DataFrame) -> DataFrame:
    """Return the countries with the most `country_launches` in each year, including ties."""
    rank = F.rank().over(Window.partitionBy("year").orderBy(desc("country_launches")))
    leaders = counts.withColumn("place", rank).where("place = 1")
    return leaders.select("year", "country_code", "country_launches")


def leading_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country or countries with the most completed launches in each year."""
    counts = count_launches_by_country_year(
        *read_tables(spark, data_dir, LAUNCHES, LOCATIONS)
    )
    return get_yearly_leaders(counts).orderBy(asc_nulls_last("year"), "country_code")


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive years in which a country ranked first."""
    counts = count_launches_by_country_year(
        *read_tables(spark, data_dir, LAUNCHES, LOCATIONS)
    )
    # Gaps and islands: year minus row number is constant across consecutive years.
    row_number = F.row_number().over(Window.partitionBy("country_code").orderBy("year"))
    return (
        get_yearly_leaders(counts.where("year IS NOT NULL"))
        .withColumn("spell", col("year") - row_number)
        .groupBy("country_code", "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").cast("int").alias("years"),
            F.sum("country_launches").alias("launches"),
        )
        .drop("spell")
    )
