"""Current names of cities, taluks (sub-districts) and towns, from their versioned code lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import or_empty, truncate_to_width
from martwright.loans.masters import join_master_lookup
from martwright.loans.sources import LoanSources
from martwright.operators.aggregates import max_per_key
from martwright.operators.joins import Sized

PINCODE_WIDTH = 6

# Join keys for each place type, aliased from code list columns to address columns.
_ADDRESS_KEYS = {
    "city": ("state_code AS sz_state", "code AS sz_city"),
    "taluk": ("state_code AS sz_state", "code AS sz_talukcode"),
    "town": (
        "state_code AS sz_state",
        "taluk_code AS sz_talukcode",
        "code AS sz_towncode",
    ),
}


def get_latest_places(masters: DataFrame) -> DataFrame:
    """Return the latest version of each place.

    A null ``changed_at`` ranks as the latest, matching the source warehouse. Ties are broken by
    the maximum description.
    """
    versions = masters.filter(F.col("master").isin(*_ADDRESS_KEYS)).withColumns(
        {
            "taluk_code": F.when(F.col("master") == "town", F.col("taluk_code")),
            "undated": F.isnull("changed_at"),
        }
    )
    place_key = ["master", "state_code", "taluk_code", "code"]
    latest = max_per_key(versions, place_key, ["undated", "changed_at", "description"])
    return latest.select(*place_key, "description", "changed_at")


def build_place_lookup(masters: DataFrame, place_type: str) -> DataFrame:
    """Build a lookup from address codes to the current place name, aliased to ``place_type``."""
    places = get_latest_places(masters).filter(F.col("master") == place_type)
    return places.selectExpr(*_ADDRESS_KEYS[place_type], f"description AS {place_type}")


def with_place_names(
    addresses: DataFrame, masters: Sized, town_in_any_state: bool
) -> DataFrame:
    """Add ``city``, ``taluk`` and ``town`` to addresses, using an empty string when unknown.

    If ``town_in_any_state`` is true, state is dropped from the town join key, so an address fans
    out to one row per state with matching taluk and town codes.
    """
    for place_type in _ADDRESS_KEYS:
        lookup = build_place_lookup(masters.rows, place_type)
        if place_type == "town" and town_in_any_state:
            lookup = lookup.drop("sz_state")
        addresses = join_master_lookup(
            addresses, masters, lookup, *lookup.drop(place_type).columns
        )
    return addresses.withColumns(
        {place_type: or_empty(place_type) for place_type in _ADDRESS_KEYS}
    )


def pincode() -> Column:
    """Return the postal code truncated to its output width."""
    return truncate_to_width("sz_postal_code", PINCODE_WIDTH).alias("pincode")


def latest_place_names(spark: SparkSession, source: str) -> DataFrame:
    """Return the city, taluk and town code lists, deduplicated to the latest row per place."""
    return get_latest_places(LoanSources(spark, source).table("masters"))


def address_place_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Return every address with current place names, matched within its own state.

    ``towns_in_any_state`` counts the matching towns when state is ignored, as in the referee
    refresh. A count above 1 means the address fans out in that refresh.
    """
    sources = LoanSources(spark, source)
    masters = sources.masters
    addresses = with_place_names(
        sources.table("address_details"), masters, town_in_any_state=False
    )
    join_keys = ["sz_talukcode", "sz_towncode"]
    town_counts = build_place_lookup(masters.rows, "town").groupBy(*join_keys).count()
    return join_master_lookup(addresses, masters, town_counts, *join_keys).select(
        F.col("i_address_sr_no").alias("address_no"),
        F.col("sz_state").alias("state"),
        "city",
        "taluk",
        "town",
        pincode(),
        F.zeroifnull("count").alias("towns_in_any_state"),
    )
