"""Referee snapshot: each proposal's referees, with serial numbers, addresses and place names."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_literal
from martwright.functions.text import full_name
from martwright.loans.masters import join_master_lookup
from martwright.loans.places import pincode, build_place_lookup, with_place_names
from martwright.loans.prospects import LIST_STAGE
from martwright.loans.snapshots import RefreshRun, SnapshotSpec
from martwright.loans.sources import DEFAULT_RUN_TIME, LoanSources
from martwright.operators.aggregates import max_per_key, union_by_name, sum_or_zero
from martwright.operators.joins import (
    Sized,
    lookup_join,
    materialize_sized,
    salted_join,
)
from martwright.operators.refresh import filter_by_keys
from martwright.operators.sequences import add_row_numbers, repeat_rows, running_totals

ADDRESS_NO = "i_address_sr_no"

# Identifies a referee's slot on the application form. Not unique in the source.
_SLOT_KEY = ["propno", "ref_type", "srl_no"]

# Output columns from the referee and address records. Also the sort order for serial numbers.
_DETAIL_COLUMNS = (
    "propno",
    "ref_type",
    "ref_name",
    "relation",
    "sz_address_1 AS address1",
    "sz_address_2 AS address2",
    "sz_landmark AS landmark",
    "sz_state AS state",
    "city",
    "taluk",
    "town",
    "pincode",
    "sz_land_line_no AS contact1",
    "CAST(i_mobileno AS string) AS mobile1",
    "sz_email AS email",
)
_PLACEHOLDER_COLUMNS = ("address3", "contact2", "email2")


def referee_name() -> Column:
    """Concatenate a referee's first, middle and last names."""
    return full_name("sz_first_name", "sz_middle_name", "sz_last_name").alias(
        "ref_name"
    )


def referee_rows(due: DataFrame, sources: LoanSources, run_time: datetime) -> DataFrame:
    """Build referee rows with the nightly refresh's legacy fan-out, numbered from 1 per stage.

    Each referee yields one row per combination of: proposal entry in the stage's key list, person
    in the same form slot, matching address row, and matching town in any state. The first two only
    produce exact duplicates, so they are counted instead of joined. Rows are replicated last, after
    a running total assigns each one its serial number range. For prospects, slot counts come from
    the applicant references, if the source provides them.
    """
    referees = _with_duplicate_counts(due, sources)
    with_addresses = lookup_join(
        _prefilter_addresses(referees, sources), referees, [ADDRESS_NO], "inner"
    )
    with_places = with_place_names(
        with_addresses, sources.masters, town_in_any_state=True
    )
    details = with_places.withColumn("pincode", pincode()).selectExpr(
        "stage", "copies", *_DETAIL_COLUMNS
    )
    order_by = _deterministic_order(details.drop("stage", "copies"))
    with_totals = running_totals(
        details, order_by, {"last": F.col("copies")}, ["stage"]
    )
    numbered = repeat_rows(with_totals, "copies").withColumn(
        "slno", F.expr("last - copies + copy")
    )
    return _with_placeholders_and_timestamp(numbered, run_time)


def single_referee_rows(
    due: DataFrame, sources: LoanSources, run_time: datetime
) -> DataFrame:
    """Build one row per distinct referee with their most complete address, numbered from 1."""
    versions = sources.table("address_details")
    fields = versions.drop(ADDRESS_NO).columns
    versions = versions.withColumn(
        "filled", sum(F.isnotnull(name).cast("int") for name in fields)
    )
    addresses = max_per_key(versions, [ADDRESS_NO], ["filled", *fields])
    with_addresses = salted_join(
        _select_referee_columns(due).distinct(), addresses, [ADDRESS_NO], "left"
    )
    with_places = with_place_names(
        with_addresses, sources.masters, town_in_any_state=False
    )
    details = with_places.withColumn("pincode", pincode()).selectExpr(*_DETAIL_COLUMNS)
    return _with_placeholders_and_timestamp(_with_row_numbers(details), run_time)


REFEREES = SnapshotSpec(
    name="referee",
    source_table="bureau_references",
    build=referee_rows,
    flow="bureau",
    lookup_tables=("address_details", "masters"),
    numbered=True,
)
DEDUPLICATED_REFEREES = replace(REFEREES, build=single_referee_rows)


def customer_reference_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    multiply: bool = True,
) -> DataFrame:
    """Incrementally refresh and publish the referees of listed proposals and bureau prospects.

    If ``multiply`` is false, refreshed rows are deduplicated as in ``referee_full_rebuild``.
    """
    snapshot = REFEREES if multiply else DEDUPLICATED_REFEREES
    return RefreshRun(spark, source, target, run_time).refresh(snapshot).read()


def referee_full_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild and publish the full snapshot, with one row per distinct referee.

    Referees with no matching address are retained. Each address is deduplicated to the version with
    the most non-null fields, with ties broken by the highest field values. Towns are matched within
    the address's own state, and ``slno`` is unique across the table.
    """
    return RefreshRun(spark, source, target, run_time).rebuild(DEDUPLICATED_REFEREES)


def referee_fanout_forecast(
    spark: SparkSession, source: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute the next refresh's output row count per proposal without building the rows.

    Fan-out is quadratic in the number of referees sharing a form slot. Use this report to find and
    correct proposals that would overload the refresh before it runs.
    """
    run = RefreshRun(spark, source, None, run_time)
    masters = run.sources.masters
    join_keys = ["sz_talukcode", "sz_towncode"]
    town_counts = build_place_lookup(masters.rows, "town").groupBy(*join_keys).count()
    addresses = run.sources.table("address_details").select(ADDRESS_NO, *join_keys)
    rows_per_address = (
        join_master_lookup(addresses, masters, town_counts, *join_keys)
        .groupBy(ADDRESS_NO)
        .agg(F.sum(F.coalesce("count", F.lit(1))).alias("address_rows"))
    )
    referees = _with_duplicate_counts(
        run.due(REFEREES, run.keys(REFEREES)), run.sources
    ).rows
    return (
        salted_join(referees, rows_per_address, [ADDRESS_NO], "left")
        .groupBy("propno", "stage")
        .agg(
            F.sum("referees").alias("referees"),
            sum_or_zero(F.col("copies") * F.col("address_rows")).alias(
                "published_rows"
            ),
        )
    )


def reference_serial_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Assign every referee row a gapless, deterministic serial number across the whole table."""
    order_by = [*_SLOT_KEY, "ref_name"]
    referees = _select_referee_columns(
        LoanSources(spark, source).transactions(REFEREES.source_table)
    )
    return _with_row_numbers(referees.select(*order_by)).select("slno", *order_by)


def _select_referee_columns(referees: DataFrame, *extra_columns: str) -> DataFrame:
    return referees.select(
        "propno",
        F.col("sz_ref_type").alias("ref_type"),
        F.col("i_srl_no").alias("srl_no"),
        referee_name(),
        F.col("sz_relationship").alias("relation"),
        ADDRESS_NO,
        *extra_columns,
    )


def _with_duplicate_counts(due: DataFrame, sources: LoanSources) -> Sized:
    """Deduplicate referees, adding source row (``referees``) and replication (``copies``) counts.

    Rows with an incomplete slot key are dropped. Most slots have exactly one referee, so only the
    counts for the other slots are joined back, usually with a broadcast join.
    """
    valid_rows = _select_referee_columns(due, "stage", "entries").filter(
        "ref_type IS NOT NULL AND srl_no IS NOT NULL"
    )
    referees = materialize_sized(
        valid_rows.groupBy(*valid_rows.columns).agg(F.count("*").alias("referees"))
    )
    slot_counts = _count_people_by_slot(referees.rows, sources.applicant_references())
    non_singleton_slots = materialize_sized(slot_counts.filter("in_slot != 1"))
    return referees.reduced_to(
        lookup_join(referees.rows, non_singleton_slots, _SLOT_KEY, "left")
        .withColumn("copies", F.expr("referees * entries * coalesce(in_slot, 1)"))
        .filter("copies > 0")
        .drop("srl_no", "entries", "in_slot")
    )


def _prefilter_addresses(referees: Sized, sources: LoanSources) -> DataFrame:
    """Return addresses, filtered to those of ``referees`` only if that reduces shuffled data."""
    addresses = sources.table("address_details")
    if referees.can_be_broadcast:
        return addresses
    address_keys = materialize_sized(referees.rows.select(ADDRESS_NO))
    return (
        filter_by_keys(addresses, address_keys, ADDRESS_NO)
        if address_keys.can_be_broadcast
        else addresses
    )


def _count_people_by_slot(
    referees: DataFrame, applicant_refs: DataFrame | None
) -> DataFrame:
    """Count rows per slot as ``in_slot``, which is null for slots only in ``applicant_refs``."""
    if applicant_refs is None:
        return referees.groupBy(*_SLOT_KEY).agg(F.sum("referees").alias("in_slot"))
    is_listed = F.max("stage") == LIST_STAGE
    row_count = F.when(is_listed, F.sum("referees")).when(
        ~is_listed, F.count_if(F.isnull("stage"))
    )
    slots = union_by_name([referees, applicant_refs.toDF(*_SLOT_KEY)]).groupBy(
        *_SLOT_KEY
    )
    return slots.agg(row_count.alias("in_slot"))


def _with_row_numbers(df: DataFrame) -> DataFrame:
    return add_row_numbers(df, _deterministic_order(df), "slno")


def _deterministic_order(df: DataFrame) -> list[Column]:
    """Return a sort order over all columns, so row numbers are stable across reruns."""
    return [F.asc_nulls_last(name) for name in df.columns]


def _with_placeholders_and_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    null_columns = dict.fromkeys(_PLACEHOLDER_COLUMNS, F.lit(None).cast("string"))
    return df.withColumns({**null_columns, "update_on": timestamp_literal(run_time)})
