"""Build models in dependency order, so that a failure only affects downstream models."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_Result = TypeVar("_Result")


@dataclass(frozen=True)
class Model:
    """A 'seed', 'view' or 'table' that ``build`` publishes from the upstream models in ``reads``."""

    name: str
    kind: str
    build: Callable[..., DataFrame]
    reads: tuple[str, ...] = ()


@dataclass
class BuildResult:
    """The build outcome of each model. Failed and skipped models keep their existing tables."""

    published: dict[str, DataFrame] = field(default_factory=dict)
    failed: dict[str, Exception] = field(default_factory=dict)
    skipped: set[str] = field(default_factory=set)

    def raise_failures(self) -> None:
        """Raise an ``ExceptionGroup`` of all build errors if any model failed."""
        if self.failed:
            summary = (
                f"models failed: {sorted(self.failed)}; skipped: {sorted(self.skipped)}"
            )
            raise ExceptionGroup(summary, list(self.failed.values()))


def build_models(
    spark: SparkSession, models: Sequence[Model], threads: int = 4
) -> BuildResult:
    """Build models in topological order, running independent models concurrently."""
    models_by_name = {model.name: model for model in models}
    build_order = TopologicalSorter(
        {model.name: model.reads for model in models}
    ).static_order()
    result = BuildResult()
    futures: dict[str, Future] = {}

    def build_model(model: Model) -> None:
        for name in model.reads:
            futures[name].result()
        if any(name not in result.published for name in model.reads):
            log.warning("skipped model %s", model.name)
            result.skipped.add(model.name)
            return
        try:
            inputs = [result.published[name] for name in model.reads]
            result.published[model.name] = model.build(*inputs)
        except Exception as error:
            log.exception("model %s failed", model.name)
            result.failed[model.name] = error

    with ThreadPoolExecutor(threads) as pool:
        for model in [models_by_name[name] for name in build_order]:
            futures[model.name] = pool.submit(
                inheritable_thread_target(spark)(build_model), model
            )
    return result


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent ``steps`` concurrently to use idle cores, and return their results.

    Waits for all steps to finish before raising the error of the first failed step.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
