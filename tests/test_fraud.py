"""Tests for referee rings and identity resolution. All personal data is synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from martwright.fraud.identity import referee_identity_resolution
from martwright.jobs import JOBS
from martwright.plain_sql import load_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, to_multiset, run_duckdb_query


def make_referee_tables(records):
    """Build a proposal, referee and address for each (first, middle, last, address fields)."""
    return {
        "bureau_references": [
            (f"P{index}", "TRADE", index, *name, None, index)
            for index, (*name, _) in enumerate(records)
        ],
        "address_details": [
            {"i_address_sr_no": index, **fields}
            for index, (*_, fields) in enumerate(records)
        ],
    }


def test_merges_name_variants_but_not_distinct_people_sharing_contacts(
    spark, make_source
):
    mobile = {"i_mobileno": 1001}
    address = {"sz_address_1": "4, Mill Lane"}
    persons = [
        [
            ("Renée", "Dunbar", "Halvorsen", mobile),
            ("RENEE ", "D.", "Halv", mobile),
            ("R", None, "Halvorsen", mobile),
            (None, None, "Halvorsen", mobile),
            ("Renee", None, "Halvorson", {**mobile, "sz_email": "rh@mail.example"}),
            ("Renee", None, None, {"sz_email": " RH@Mail.Example"}),
        ],
        [("Tavo", None, "Quill", mobile)],
        [("Renee", None, "Halvorsen", {"i_mobileno": 0})],
        [("Renee", None, "Halvorsen", {"i_mobileno": 0})],
        [
            ("Anil", None, "Rao", address),
            ("Anil", "K", "Rao", {"sz_address_1": "4 mill lane"}),
        ],
        [("Asha", None, "Rao", address)],
        [("A", None, "Rao", address)],
        [(None, None, None, address)],
    ]
    source = make_source(
        **make_referee_tables([record for person in persons for record in person])
    )
    clusters = defaultdict(list)
    for row in sorted(
        referee_identity_resolution(spark, source).collect(), key=lambda r: r.srl_no
    ):
        clusters[row.person_id, row.person_name, row.person_proposals].append(
            row.srl_no
        )

    assert list(clusters.values()) == [
        [0, 1, 2, 3, 4, 5],
        [6],
        [7],
        [8],
        [9, 10],
        [11],
        [12],
        [13],
    ]
    assert next(iter(clusters))[1:] == ("Renée Dunbar Halvorsen", 6)


def test_ambiguous_initial_or_agent_mobile_does_not_merge_identities(
    spark, make_source
):
    address = {"sz_address_1": "4, Mill Lane"}
    mobile = {"i_mobileno": 7}
    agent = {"i_mobileno": 8}
    records = [
        ("Anil", None, "Rao", address),
        ("Anil", None, "Rao", address),
        ("A", None, "Rao", {**address, **mobile}),
        ("Asha", None, "Rao", mobile),
        ("R", None, "Shah", agent),
        ("Ravi", None, "Shah", agent),
        *(("Ivo", None, last, agent) for last in ("Tav", "Sol", "Kor", "Mev")),
    ]
    clusters = defaultdict(list)
    resolved_df = referee_identity_resolution(
        spark, make_source(**make_referee_tables(records))
    )
    for row in resolved_df.orderBy("srl_no").collect():
        clusters[row.person_id].append(row.srl_no)
    assert list(clusters.values()) == [[0, 1], *([index] for index in range(2, 10))]


def test_identity_resolution_precision_and_recall_with_shared_agent_mobile(
    spark, make_source
):
    rng = random.Random(5)
    syllables = [
        "ba",
        "dre",
        "kor",
        "mev",
        "sol",
        "tav",
        "wen",
        "zel",
        "ivo",
        "pra",
        "gu",
        "hal",
    ]
    records, true_labels = [], []
    for person in range(400):
        first, middle, last = (
            "".join(rng.choices(syllables, k=3)).title() for _ in range(3)
        )
        for _ in range(rng.randint(1, 5)):
            contacts = {
                "i_mobileno": rng.choice([5000 + person, 5000 + person, 1]),
                "sz_address_1": f"{person}, Long Road" if rng.random() < 0.9 else None,
            }
            name_variant = (
                rng.choice([first, first, first.upper(), first[0]]),
                rng.choice([middle, middle[0], None]),
                rng.choice([last] * 8 + [last[:4], last[:-1] + "x"]),
            )
            records.append((*name_variant, contacts))
            true_labels.append(person)
    rows = referee_identity_resolution(
        spark, make_source(**make_referee_tables(records))
    ).collect()

    def count_pairs(labels):
        return sum(size * (size - 1) for size in Counter(labels).values())

    true_positives = count_pairs(
        (row.person_id, true_labels[row.srl_no]) for row in rows
    )
    assert true_positives / count_pairs(row.person_id for row in rows) > 0.97
    assert true_positives / count_pairs(true_labels) > 0.85


def test_identity_resolution_is_complete_and_order_independent(
    spark, awkward, make_source
):
    resolved_df = referee_identity_resolution(spark, awkward)
    expected_keys = run_duckdb_query(
        awkward,
        "SELECT sz_application_no, sz_ref_type, i_srl_no FROM bureau_references",
    )
    assert to_multiset(resolved_df, "propno", "ref_type", "srl_no") == to_multiset(
        expected_keys
    )
    assert resolved_df.filter("person_id IS NULL").isEmpty()
    reversed_source = make_source(
        **{
            table: rows[::-1]
            for table, rows in generate_edge_case_tables(seed=7).items()
        }
    )
    assert to_multiset(
        referee_identity_resolution(spark, reversed_source)
    ) == to_multiset(resolved_df)


@pytest.mark.parametrize(
    "name",
    [
        "referee_rings",
        "fraud_link_distance",
        "shared_referee_mobiles",
        "referee_geography_totals",
    ],
)
def test_job_matches_sql_with_skewed_address_key(spark, make_source, name):
    tables = generate_edge_case_tables(seed=3)
    tables["address_details"] += [
        {
            "i_address_sr_no": 999,
            "i_mobileno": 55 + n,
            "sz_city": chr(65 + n),
            "sz_state": "A",
        }
        for n in range(50)
    ]
    tables["bureau_references"] += [
        {"sz_application_no": f"P{20 + n}", "i_address_sr_no": 999} for n in range(50)
    ]
    source = make_source(**tables)
    assert_matches_sql(JOBS[name](spark, source), source, load_sql(name))
