"""Intermediate tables in the cluster's shared checkpoint directory.

Results that a job reuses, or that end an iteration, are materialized there as Parquet. This
truncates lineage, tolerates executor loss and gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache, wraps
from pathlib import Path
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.session import is_local
from martwright.sources.catalog import create_database
from martwright.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_Arguments = ParamSpec("_Arguments")

# Scratch tables written within the innermost active ``releases_scratch`` call.
_steps: ContextVar[list[tuple[TemporaryFolder, str]]] = ContextVar("steps")

_cached_temp_folder = cache(TemporaryFolder)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``. It lasts as long as the application."""
    return _get_scratch_root(spark).new_path(prefix)


def scratch_database(spark: SparkSession) -> str:
    """Create a catalog database backed by a scratch directory and return its name."""
    name = f"scratch_{uuid4().hex}"
    create_database(spark, name, scratch_folder(spark, "database"))
    return name


def target_or_scratch(spark: SparkSession, target: str | None) -> str:
    """Return the output location: ``target``, or a new scratch directory if it is None."""
    if target == "":
        raise ValueError("the target folder must not be empty")
    return target or scratch_folder(spark, "target")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once."""
    spark = df.sparkSession
    scratch_root = _get_scratch_root(spark)
    path = scratch_root.new_path("step")
    _steps.get([]).append((scratch_root, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def releases_scratch(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate ``job`` to delete its scratch tables on return, except those its result reads.

    Use only on functions whose result is the only DataFrame that outlives the call.
    """

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        scratch_tables: list[tuple[TemporaryFolder, str]] = []
        token = _steps.set(scratch_tables)
        try:
            result = job(*args, **kwargs)
        finally:
            _steps.reset(token)
        referenced_dirs = {file.split("/")[-2] for file in result.inputFiles()}
        for scratch_root, path in scratch_tables:
            if path.split("/")[-1] in referenced_dirs:
                _steps.get([]).append((scratch_root, path))
            else:
                scratch_root.release(path)
        return result

    return wrapper


def _get_scratch_root(spark: SparkSession) -> TemporaryFolder:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = Path(tempfile.gettempdir()).as_uri()
    return _cached_temp_folder(sc, checkpoint_dir)
