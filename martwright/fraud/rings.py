"""Graph analysis of proposals whose referees share a mobile number.

An agent's number can appear on a large share of all proposals, so pairs are never enumerated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.loans.referee_reports import HAS_MOBILE, get_referees_with_address
from martwright.loans.referees import ADDRESS_NO
from martwright.loans.sources import LoanSources
from martwright.operators.aggregates import union_by_name
from martwright.operators.graphs import (
    connected_components,
    nearest_origins,
    filter_shared_links,
    star_edges,
)
from martwright.operators.joins import lookup_join, materialize_sized, salted_join
from martwright.operators.reach import find_hot_keys
from martwright.sources.scratch import materialize, releases_scratch

# The risk unit's decision code for a fraudulent submission.
FRAUD_DECISION = "FR"


@releases_scratch
def referee_rings(spark: SparkSession, source: str) -> DataFrame:
    """Assign each proposal to a ring: a connected component over shared mobile numbers.

    The ring id is the lowest proposal number in the component.
    """
    sources = LoanSources(spark, source)
    referees, phones = _address_links(sources)
    # Linking an address's proposals to its lowest mobile, and its mobiles to its lowest proposal,
    # yields the same components as their full cross product.
    representatives = materialize_sized(
        union_by_name([referees, phones])
        .groupBy(ADDRESS_NO)
        .agg(F.min("propno").alias("node"), F.min("i_mobileno").alias("group"))
        .dropna()
    )
    members = lookup_join(
        union_by_name([referees, phones]), representatives, [ADDRESS_NO], "inner"
    ).selectExpr(
        "coalesce(propno, node) AS node", "coalesce(i_mobileno, group) AS group"
    )
    rings = connected_components(star_edges(materialize(members.distinct())))
    return (
        _distinct_proposals(sources)
        .join(rings.withColumnRenamed("node", "propno"), "propno", "left")
        .selectExpr(
            "propno",
            "coalesce(component, propno) AS ring_id",
            "coalesce(size, 1) AS ring_size",
        )
    )


@releases_scratch
def fraud_link_distance(spark: SparkSession, source: str) -> DataFrame:
    """For each proposal, return the nearest proposal flagged as fraud and the hop count to it."""
    sources = LoanSources(spark, source)
    referees, phones = _address_links(sources)
    if find_hot_keys(phones, ADDRESS_NO).isEmpty():
        # No address is a hot key, so join proposals directly to mobiles to halve the search steps.
        direct_edges = salted_join(referees, phones, [ADDRESS_NO], "inner").select(
            "propno", "i_mobileno"
        )
        edge_tables = [
            filter_shared_links(materialize(direct_edges.distinct()), "i_mobileno")
        ]
    else:
        edge_tables = [referees.distinct(), phones.distinct()]
    flagged = sources.transactions("document_remarks").filter(
        F.col("sz_rcudec") == FRAUD_DECISION
    )
    distances = nearest_origins(flagged.select("propno").dropna(), edge_tables)
    return _distinct_proposals(sources).join(
        distances.selectExpr("node AS propno", "hops", "origin AS nearest_flagged"),
        "propno",
        "left",
    )


def _distinct_proposals(sources: LoanSources) -> DataFrame:
    return (
        sources.transactions("bureau_references").select("propno").dropna().distinct()
    )


def _address_links(sources: LoanSources) -> tuple[DataFrame, DataFrame]:
    """Return the proposal-to-address and address-to-mobile edges."""
    phones = (
        sources.table("address_details")
        .filter(HAS_MOBILE)
        .filter(F.isnotnull(ADDRESS_NO))
    )
    return (
        get_referees_with_address(sources).select("propno", ADDRESS_NO),
        phones.select(ADDRESS_NO, "i_mobileno"),
    )
