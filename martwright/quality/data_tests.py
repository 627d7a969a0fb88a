"""Declarative data tests: unique, not_null, accepted_values and relationships.

Each test queries for violations and passes when the result is empty. All tests except not_null
ignore nulls.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.aggregates import (
    aggregate_to_rows,
    count_unmatched,
    union_by_name,
    sum_or_zero,
)
from martwright.operators.joins import lookup_join, materialize_sized
from martwright.sources.scratch import materialize

log = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]

# Supported test kinds and their required arguments.
REQUIRED_ARGUMENTS = {
    "unique": set(),
    "not_null": set(),
    "accepted_values": {"values"},
    "relationships": {"to", "field"},
}

# The standard SQLSTATE class for data exceptions, such as a failed cast.
_DATA_ERROR = "SQLSTATE: 22"


@dataclass(frozen=True)
class DataTest:
    """A data test on one column. A unique test also accepts a comma-separated composite key."""

    model: str
    column: str
    kind: str
    arguments: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if self.kind not in REQUIRED_ARGUMENTS:
            raise ValueError(f"unknown kind of test {self.kind!r}")
        if set(self.arguments) != REQUIRED_ARGUMENTS[self.kind]:
            raise ValueError(
                f"a {self.kind} test takes {sorted(REQUIRED_ARGUMENTS[self.kind])}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of the tested columns."""
        return tuple(name.strip() for name in self.column.split(","))

    def labels(self) -> list[Column]:
        """Return ``model`` and ``column_name`` literals that identify the test in a combined report."""
        return [
            F.lit(self.model).alias("model"),
            F.lit(self.column).alias("column_name"),
        ]


@dataclass(frozen=True)
class DataTestRun:
    """Test suite results: model, column_name, test, failures and passed for each test."""

    report: DataFrame

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return self.report.filter("NOT passed").isEmpty()


def run_tests(
    spark: SparkSession, tests: Sequence[DataTest], models: Models
) -> DataTestRun:
    """Run all ``tests`` in a single Spark query, falling back to one query per test if it fails.

    The fallback keeps one broken test from blocking the others. A test that cannot run, e.g. due to
    a missing column or a type mismatch, is reported as not passed with a null failure count. Errors
    unrelated to the test or its data, such as an unreadable file or a full disk, are re-raised.
    """
    if not tests:
        raise ValueError("no tests are declared")
    try:
        counts_df = materialize(_count_failures(tests, models))
    except (KeyError, PySparkException, Py4JJavaError) as error:
        if not isinstance(
            error, KeyError | AnalysisException
        ) and _DATA_ERROR not in str(error):
            raise
        if len(tests) > 1:
            return DataTestRun(
                union_by_name(run_tests(spark, [test], models).report for test in tests)
            )
        log.error("cannot run %s: %s", tests[0], error)
        counts_df = _build_report_rows(spark.range(1), [(tests[0], F.lit(None))])
    return DataTestRun(counts_df.withColumn("passed", F.col("failures").eqNullSafe(0)))


def find_violations(test: DataTest, models: Models) -> DataFrame:
    """Return the values or rows that violate ``test``.

    For unique and accepted_values, return each failing value with its row count as ``n_records``.
    For not_null and relationships, return the failing rows with all columns.
    """
    df = models[test.model]
    if test.kind == "unique":
        return _value_counts(df, test.columns).filter("n_records > 1")
    if test.kind == "accepted_values":
        return _value_counts(df.filter(_is_unaccepted_value(test)), test.columns)
    if test.kind == "not_null":
        return df.filter(F.isnull(test.column))
    orphan_keys = materialize_sized(_count_orphans(test, models).select(test.column))
    return lookup_join(df, orphan_keys, [test.column], "left_semi").select(*df.columns)


def parse_test_declarations(
    declaration: Mapping[str, Mapping[str, Sequence]],
) -> list[DataTest]:
    """Parse ``{model: {column: [test, ...]}}``, where a test is a kind or ``{kind: arguments}``."""
    return [
        DataTest(model, column, kind, arguments)
        for model, columns in declaration.items()
        for column, entries in columns.items()
        for entry in entries
        for kind, arguments in (
            {entry: {}} if isinstance(entry, str) else entry
        ).items()
    ]


def _count_failures(tests: Sequence[DataTest], models: Models) -> DataFrame:
    """Return one failure count per test. Single-model tests share one scan per model."""
    report_dfs, tests_by_model = [], defaultdict(list)
    for test in tests:
        if test.kind == "relationships":
            orphans_df = _count_orphans(test, models)
            report_dfs.append(
                _build_report_rows(orphans_df, [(test, sum_or_zero("count"))])
            )
        else:
            tests_by_model[test.model].append(test)
    return union_by_name(
        [
            *report_dfs,
            *(
                _count_model_failures(models[name], model_tests)
                for name, model_tests in tests_by_model.items()
            ),
        ]
    )


def _count_model_failures(rows: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Count nulls and other failures in one scan, with a grouping set per key or accepted_values column."""
    grouping_sets = list(
        dict.fromkeys(frozenset(t.columns) for t in tests if t.kind != "not_null")
    )
    null_checks = {t.column: F.isnull(t.column) for t in tests if t.kind == "not_null"}
    if not grouping_sets:
        return _build_report_rows(
            rows, [(test, F.count_if(null_checks[test.column])) for test in tests]
        )
    group_columns = sorted(frozenset.union(*grouping_sets))
    grouped_df = rows.groupingSets(
        [sorted(key) for key in grouping_sets], *group_columns
    ).agg(
        F.grouping_id().alias("_set"),
        F.count("*").alias("_rows"),
        *(
            F.count_if(is_null).alias(f"_null_{name}")
            for name, is_null in null_checks.items()
        ),
    )

    def is_grouped_by(key: Collection[str]) -> Column:
        return F.col("_set") == int(
            "".join(str(int(name not in key)) for name in group_columns), 2
        )

    def count_test_failures(test: DataTest) -> Column:
        if test.kind == "not_null":
            return sum_or_zero(
                F.when(is_grouped_by(grouping_sets[0]), F.col(f"_null_{test.column}"))
            )
        is_violation = (
            F.col("_rows") > 1 if test.kind == "unique" else _is_unaccepted_value(test)
        )
        conditions = [
            is_grouped_by(test.columns),
            is_violation,
            *map(F.isnotnull, test.columns),
        ]
        return F.count_if(reduce(and_, conditions))

    return _build_report_rows(
        grouped_df, [(test, count_test_failures(test)) for test in tests]
    )


def _is_unaccepted_value(test: DataTest) -> Column:
    return ~F.col(test.column).isin(list(test.arguments["values"]))


def _build_report_rows(
    rows: DataFrame, counted: Sequence[tuple[DataTest, Column]]
) -> DataFrame:
    row_exprs = [
        {
            "model": F.lit(test.model),
            "column_name": F.lit(test.column),
            "test": F.lit(test.kind),
            "failures": failure_count.cast("bigint"),
        }
        for test, failure_count in counted
    ]
    return aggregate_to_rows(rows, row_exprs)


def _value_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    for name in key:
        rows = rows.filter(F.isnotnull(name))
    return rows.groupBy(*key).agg(F.count("*").alias("n_records"))


def _count_orphans(test: DataTest, models: Models) -> DataFrame:
    parent_df = models[test.arguments["to"]].select(
        F.col(test.arguments["field"]).alias(test.column)
    )
    child_df = models[test.model].filter(F.isnotnull(test.column))
    return count_unmatched(child_df, test.column, parent_df)
