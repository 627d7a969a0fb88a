"""Tests for declarative data quality checks."""

import pytest

from martwright.quality import data_tests
from martwright.quality.data_tests import DataTest, run_tests, find_violations
from martwright.shop.quality import SHOP_TESTS
from tests.support import assert_rows, make_df

UNIQUE = DataTest("pets", "owner", "unique")
UNIQUE_PAIR = DataTest("pets", "owner, kind", "unique")
NOT_NULL = DataTest("pets", "owner", "not_null")
ACCEPTED = DataTest("pets", "kind", "accepted_values", {"values": ["cat", "dog"]})
RELATIONSHIPS = DataTest(
    "pets", "owner", "relationships", {"to": "people", "field": "id"}
)


@pytest.fixture
def models(spark):
    pets = [
        (1, "cat"),
        (1, "Cat"),
        (9, "Cat"),
        (9, None),
        (9, None),
        (None, "dog"),
        (None, "dog"),
    ]
    return {
        "pets": make_df(spark, "owner bigint, kind string", pets),
        "people": make_df(spark, "id bigint", [(1,), (1,), (None,)]),
    }


@pytest.mark.parametrize(
    ("test", "expected"),
    [
        (UNIQUE, [(1, 2), (9, 3)]),
        (UNIQUE_PAIR, []),
        (NOT_NULL, [(None, "dog"), (None, "dog")]),
        (ACCEPTED, [("Cat", 2)]),
        (RELATIONSHIPS, [(9, "Cat"), (9, None), (9, None)]),
    ],
)
def test_violations_are_listed_and_counted(spark, models, test, expected):
    assert_rows(find_violations(test, models), expected)
    run = run_tests(spark, [test], models)
    assert_rows(run.report, [(len(expected), not expected)], "failures", "passed")
    assert run.passed == (not expected)


def test_invalid_test_fails_without_aborting_run(spark, models):
    tests = [
        DataTest("pets", "age", "not_null"),
        DataTest("cars", "id", "unique"),
        UNIQUE_PAIR,
    ]
    run = run_tests(spark, tests, models)
    expected = [("age", None, False), ("id", None, False), ("owner, kind", 0, True)]
    assert_rows(run.report, expected, "column_name", "failures", "passed")
    assert not run.passed


def test_query_execution_error_does_not_abort_run(spark, models):
    wrong_type_test = DataTest("pets", "kind", "accepted_values", {"values": [1, 2]})
    report_df = run_tests(spark, [wrong_type_test, UNIQUE], models).report
    assert_rows(
        report_df, [("accepted_values", None), ("unique", 2)], "test", "failures"
    )


def test_parses_declarations_with_and_without_arguments():
    config = {
        "pets": {
            "owner": ["unique", {"relationships": {"to": "people", "field": "id"}}]
        }
    }
    assert data_tests.parse_test_declarations(config) == [UNIQUE, RELATIONSHIPS]


@pytest.mark.parametrize("kind", ["positive", "accepted_values"])
def test_rejects_unknown_kind_or_missing_argument(kind):
    with pytest.raises(ValueError, match=kind):
        DataTest("pets", "kind", kind)


def test_shop_declares_twenty_distinct_tests():
    assert len({(test.model, test.column, test.kind) for test in SHOP_TESTS}) == 20
