"""Reports that count proposals by referee address attributes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import or_empty
from martwright.loans.places import build_place_lookup
from martwright.loans.referees import ADDRESS_NO, referee_name
from martwright.loans.sources import LoanSources
from martwright.operators.reach import count_reached

# The source uses 0 as a sentinel for a missing mobile number.
HAS_MOBILE = "i_mobileno != 0"


def get_referees_with_address(sources: LoanSources) -> DataFrame:
    """Return referee rows with non-null proposal and address numbers."""
    referees = sources.transactions("bureau_references")
    return referees.filter(F.isnotnull("propno") & F.isnotnull(ADDRESS_NO))


def referee_geography_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count proposals and referee addresses by state and city, using the current city name."""
    sources = LoanSources(spark, source)
    city_key = ["sz_state", "sz_city"]
    totals = _count_by_address(
        sources,
        sources.table("address_details").withColumn("group", F.struct(*city_key)),
        {"proposals": F.col("propno"), "addresses": F.col(ADDRESS_NO)},
    )
    return (
        totals.select("group.*", "proposals", "addresses")
        .join(build_place_lookup(sources.table("masters"), "city"), city_key, "left")
        .withColumn("city", or_empty("city"))
        .selectExpr(
            "sz_state AS state",
            "sz_city AS city_code",
            "city",
            "proposals",
            "addresses",
        )
    )


def shared_referee_mobiles(spark: SparkSession, source: str) -> DataFrame:
    """Find referee mobile numbers shared across proposals, which may indicate agents or fraud."""
    sources = LoanSources(spark, source)
    count_columns = {
        "proposals": F.col("propno"),
        "addresses": F.col(ADDRESS_NO),
        "spellings": referee_name(),
    }
    addresses = sources.table("address_details").filter(HAS_MOBILE)
    return (
        _count_by_address(
            sources, addresses.withColumn("group", F.col("i_mobileno")), count_columns
        )
        .filter("proposals > 1")
        .selectExpr(
            "group AS mobile", *count_columns, "least_proposals AS first_propno"
        )
    )


def _count_by_address(
    sources: LoanSources, addresses: DataFrame, count_columns: Mapping[str, Column]
) -> DataFrame:
    """Return the distinct count and minimum of each given referee column per address ``group``."""
    join_key = F.col(ADDRESS_NO).alias("via")
    groups = addresses.filter(F.isnotnull(ADDRESS_NO)).select("group", join_key)
    values = [value.cast("string").alias(name) for name, value in count_columns.items()]
    return count_reached(
        groups, get_referees_with_address(sources).select(join_key, *values)
    )
