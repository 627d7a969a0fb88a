"""End-to-end shop pipeline: load the CSV seeds, build views and marts, then run data tests."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import total
from martwright.operators.aggregates import union_by_name
from martwright.plans.builds import Model, build_models
from martwright.quality.data_tests import run_tests
from martwright.shop.marts import build_customers, build_orders, publish_mart
from martwright.shop.quality import SHOP_TESTS
from martwright.shop.seeds import SHOP_SEEDS
from martwright.shop.staging import STAGING_VIEWS
from martwright.sources.files import join_path
from martwright.sources.seeds import load_seed
from martwright.sources.tables import publish_view

# The amount column used to reconcile totals, for each relation with monetary values.
_DOLLAR_COLUMNS = {
    "stg_payments": "amount",
    "orders": "amount",
    "customers": "customer_lifetime_value",
}


def seed_models(
    spark: SparkSession, seeds_dir: str, target: str, multiline: bool
) -> list[Model]:
    """Return models that load raw tables from ``<seeds_dir>/<table>.csv`` (a file or directory)."""
    return [
        Model(
            s.name,
            "seed",
            partial(load_seed, spark, s, join_path(seeds_dir, f"{s.name}.csv"), target),
        )
        for s in (replace(seed, multiline=multiline) for seed in SHOP_SEEDS)
    ]


def mart_models(spark: SparkSession, target: str) -> list[Model]:
    """Return models that build both marts from the staging views and publish them to ``target``."""

    def make_mart_model(
        name: str, build: Callable[..., DataFrame], *upstream: str
    ) -> Model:
        return Model(
            name,
            "table",
            lambda *views: publish_mart(build(*views), target, name),
            upstream,
        )

    return [
        make_mart_model(
            "customers", build_customers, "stg_customers", "stg_orders", "stg_payments"
        ),
        make_mart_model("orders", build_orders, "stg_orders", "stg_payments"),
    ]


def build_shop(
    spark: SparkSession, seeds_dir: str, target: str, multiline: bool = True
) -> DataFrame:
    """Build and test the shop from the CSV files in ``seeds_dir``, and summarize each relation.

    Failed data tests are counted in the report and do not roll back the tables. With ``multiline``
    disabled, fields cannot contain line breaks, and large files are split across tasks.
    """
    view_models = [
        Model(view, "view", partial(_stage, view), (raw_table,))
        for view, (raw_table, _) in STAGING_VIEWS.items()
    ]
    models = [
        *seed_models(spark, seeds_dir, target, multiline),
        *view_models,
        *mart_models(spark, target),
    ]
    result = build_models(spark, models)
    result.raise_failures()

    test_counts_df = (
        run_tests(spark, SHOP_TESTS, result.published)
        .report.groupBy(F.col("model").alias("relation"))
        .agg(
            F.count("*").alias("tests_run"),
            F.count_if(~F.col("passed")).alias("tests_failed"),
        )
    )
    summary_df = union_by_name(
        _summarize_model(model, result.published[model.name]) for model in models
    )
    return summary_df.join(test_counts_df, "relation", "left").fillna(
        0, ["tests_run", "tests_failed"]
    )


def _stage(view: str, raw: DataFrame) -> DataFrame:
    _, transform = STAGING_VIEWS[view]
    return publish_view(transform(raw), view)


def _summarize_model(model: Model, df: DataFrame) -> DataFrame:
    amount = (
        F.col(_DOLLAR_COLUMNS[model.name])
        if model.name in _DOLLAR_COLUMNS
        else F.lit(None)
    )
    return df.agg(
        F.lit(model.name).alias("relation"),
        F.lit(model.kind).alias("kind"),
        F.count("*").alias("row_count"),
        total(amount).alias("dollars"),
    )
