"""Entity resolution for referees whose names are spelled differently across proposals.

Two records resolve to the same person if they share a contact and their names match, directly or
transitively. A contact is an address number, street address, mobile, landline or email address.
Names are compared part by part, ignoring case, accents and punctuation. Two parts match if one is
missing, is a prefix of the other (an initial or short form), or is within edit distance 1 of it.

Blocking avoids pairwise comparison. Records are blocked on a contact and part of the name, and each
is compared once with the most complete name in its block. A block with any mismatch produces no
links, which keeps family members separate: "A. Rao" matches "Anil Rao" at the same address, unless
"Asha Rao" lives there too. The same check is then applied to each connected component. If "A. Rao"
would link Anil at one contact to Asha at another, only records with identical names stay linked.

Contacts shared by more than a few surnames, such as an agent's mobile, are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import or_empty
from martwright.loans.referee_reports import HAS_MOBILE
from martwright.loans.referees import ADDRESS_NO, referee_name
from martwright.loans.sources import LoanSources
from martwright.operators.graphs import connected_components, star_edges
from martwright.operators.joins import (
    Sized,
    lookup_join,
    materialize_sized,
    salted_join,
)
from martwright.sources.scratch import materialize, releases_scratch

_NAME_PARTS = {
    "first": "sz_first_name",
    "middle": "sz_middle_name",
    "last": "sz_last_name",
}

# Accented Latin letters and their ASCII equivalents.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"

# Below this length, a one-letter difference means a different name rather than a typo.
_MIN_LENGTH_FOR_TYPO = 5

# A contact with more surnames than this is assumed to belong to an agent or an office. Only
# prefixes are compared, so that short forms and most typos do not count as distinct surnames.
_MAX_FAMILIES = 4
_FAMILY_PREFIX_LENGTH = 3

# Name expressions that are combined with a contact to form blocking keys, from coarse to fine. The
# finer blocks still link a person's records when other people cause conflicts in the coarser ones.
_BLOCKING_KEY_EXPRS = (
    "concat(nullif(first, ''), '//')",
    "concat('//', nullif(last, ''))",
    "concat(nullif(first, ''), '//', left(nullif(last, ''), 1), '.')",
    "concat(left(nullif(first, ''), 1), './/', nullif(last, ''))",
    "concat(first, '/', left(middle, 1), './', last)",
)


def referee_identity_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Return each referee row with its person id, most complete name and proposal count."""
    sources = LoanSources(spark, source)
    return resolve_referees(
        sources.transactions("bureau_references"), sources.table("address_details")
    )


@releases_scratch
def resolve_referees(referees: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add ``person_id``, ``person_name`` and ``person_proposals`` to each row of ``referees``.

    The id is deterministic for the same input records, regardless of row order.
    """
    mentions = materialize(_normalize_referees(referees))
    records = mentions.filter("first != '' OR last != ''").select(
        "node", ADDRESS_NO, *_NAME_PARTS
    )
    contacts = materialize(_explode_contacts(records.distinct(), addresses))
    components = _resolve_entities(
        _assign_blocks(_filter_informative_contacts(contacts))
    )

    resolved = lookup_join(
        mentions, materialize_sized(components), ["node"], "left"
    ).withColumn("person_id", F.coalesce("component", "node"))
    name = F.trim(F.regexp_replace("ref_name", r"\s+", " "))
    name_sort_key = F.struct(F.length(F.concat(*_NAME_PARTS)), name.alias("name"))
    persons = resolved.groupBy("person_id").agg(
        F.max(name_sort_key)["name"].alias("person_name"),
        F.count_distinct("propno").alias("person_proposals"),
    )
    return salted_join(resolved, persons, ["person_id"], "left").selectExpr(
        "propno",
        "ref_type",
        "srl_no",
        "ref_name",
        f"{ADDRESS_NO} AS address_no",
        *persons.columns,
    )


def _normalize_text(text: Column | str) -> Column:
    """Lowercase text and strip accents, whitespace and punctuation. Null becomes empty."""
    unaccented = F.translate(F.lower(or_empty(text)), _ACCENTED, _UNACCENTED)
    return F.regexp_replace(
        unaccented, r"[^\p{L}\p{M}\p{N}]|\p{InCombiningDiacriticalMarks}", ""
    )


def _normalize_referees(referees: DataFrame) -> DataFrame:
    """Normalize the name parts and add ``node``, a hash of the name and address number.

    If the name or address is missing, the row's key is hashed too so that it gets its own node.
    """
    normalized = referees.select(
        "propno",
        F.col("sz_ref_type").alias("ref_type"),
        F.col("i_srl_no").alias("srl_no"),
        referee_name(),
        ADDRESS_NO,
        *(_normalize_text(column).alias(part) for part, column in _NAME_PARTS.items()),
    )
    is_incomplete = F.isnull(ADDRESS_NO) | F.expr("first = '' AND last = ''")
    row_key = F.when(is_incomplete, F.struct("propno", "ref_type", "srl_no")).alias(
        "slot"
    )
    return normalized.withColumn(
        "node", F.md5(F.to_json(F.struct(ADDRESS_NO, *_NAME_PARTS, row_key)))
    )


def _explode_contacts(records: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per record and ``contact``, skipping values that conflict for an address."""
    street, phone = (
        F.nullif(_normalize_text(name), F.lit(""))
        for name in ("sz_address_1", "sz_land_line_no")
    )
    contact_exprs = {
        "street": F.concat(street, F.lit(" "), or_empty("sz_state")),
        "mobile": F.when(F.expr(HAS_MOBILE), F.col("i_mobileno").cast("string")),
        "phone": phone,
        "email": F.when(F.col("sz_email").contains("@"), F.lower(F.trim("sz_email"))),
    }
    consistent_contacts = [
        F.when(F.min(kind) == F.max(kind), F.concat(F.lit(f"{kind} "), F.min(kind)))
        for kind in contact_exprs
    ]
    contacts_by_address = (
        addresses.withColumns(contact_exprs)
        .groupBy(ADDRESS_NO)
        .agg(F.array(*consistent_contacts).alias("known"))
    )
    address_contact = F.array(
        F.concat(F.lit("address "), F.col(ADDRESS_NO).cast("string"))
    )
    contact = F.explode(
        F.concat(address_contact, F.coalesce("known", F.array()))
    ).alias("contact")
    joined = salted_join(records, contacts_by_address, [ADDRESS_NO], "left")
    return joined.select("node", *_NAME_PARTS, contact).filter("contact IS NOT NULL")


def _filter_informative_contacts(contacts: DataFrame) -> DataFrame:
    """Keep contacts shared by multiple records but at most ``_MAX_FAMILIES`` surname prefixes."""
    surname_prefix = F.left(F.nullif("last", F.lit("")), F.lit(_FAMILY_PREFIX_LENGTH))
    is_informative = (F.count("*") > 1) & (
        F.count_distinct(surname_prefix) <= _MAX_FAMILIES
    )
    contact_flags = contacts.groupBy("contact").agg(is_informative.alias("telling"))
    informative_contacts = materialize_sized(
        contact_flags.filter("telling").select("contact")
    )
    return lookup_join(contacts, informative_contacts, ["contact"], "left_semi")


def _assign_blocks(contacts: DataFrame) -> DataFrame:
    """Return one row per record and blocking key."""
    return (
        materialize(contacts)
        .withColumn("names", F.explode(F.array(*map(F.expr, _BLOCKING_KEY_EXPRS))))
        .filter("names IS NOT NULL")
        .select(
            F.concat_ws(" ", "names", "contact").alias("block"), "node", *_NAME_PARTS
        )
    )


def _resolve_entities(members: DataFrame) -> DataFrame:
    """Return the ``component`` of each linked record, splitting components with name conflicts."""
    comparisons, conflicts = _compare_within_blocks(members)
    edges = lookup_join(comparisons, conflicts, ["block"], "left_anti")
    components = materialize_sized(
        connected_components(edges).select("node", "component")
    )

    component_members = lookup_join(members, components, ["node"], "inner")
    _, conflicts = _compare_within_blocks(
        component_members.selectExpr("component AS block", "node", *_NAME_PARTS)
    )
    conflicts = conflicts.reduced_to(conflicts.rows.toDF("component"))
    if conflicts.is_empty:
        return components.rows
    exact_name_groups = lookup_join(
        component_members, conflicts, ["component"], "left_semi"
    ).select("node", F.concat_ws("/", *_NAME_PARTS, "block").alias("group"))
    split_components = connected_components(
        star_edges(materialize(exact_name_groups))
    ).select("node", "component")
    return lookup_join(
        components.rows, conflicts, ["component"], "left_anti"
    ).unionByName(split_components)


def _compare_within_blocks(members: DataFrame) -> tuple[DataFrame, Sized]:
    """Return edges (a, b) from each block's lowest node to its members, and conflicting blocks."""
    longest_parts = [
        F.max(F.struct(F.length(part), part))[part].alias(f"full_{part}")
        for part in _NAME_PARTS
    ]
    blocks = members.groupBy("block").agg(
        F.min("node").alias("a"), F.count("*").alias("entries"), *longest_parts
    )
    candidate_blocks = materialize_sized(blocks.filter("entries > 1").drop("entries"))
    is_match = (
        _name_part_matches("first")
        & _name_part_matches("middle")
        & _name_part_matches("last")
    )
    comparisons = materialize(
        lookup_join(members, candidate_blocks, ["block"], "inner").select(
            "block", "a", F.col("node").alias("b"), is_match.alias("agrees")
        )
    )
    return comparisons, materialize_sized(
        comparisons.filter("NOT agrees").select("block").distinct()
    )


def _name_part_matches(part: str) -> Column:
    longest = F.col(f"full_{part}")
    is_typo = (F.length(part) >= _MIN_LENGTH_FOR_TYPO) & (
        F.levenshtein(part, longest, 1) >= 0
    )
    return longest.startswith(F.col(part)) | is_typo
