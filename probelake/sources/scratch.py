"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from probelake.sources.filesystem import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below ``spark.checkpoint.dir``, kept until its scope or the application ends."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), f"probelake-{purpose}")
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they do not accumulate in long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to scratch storage and reading it back, in ``session`` if given."""
    spark = session or df.sparkSession
    path = f"{scratch_folder(spark, 'rows')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with the value of the aggregate ``metric``."""
    # An Observation would save a small job, but in Spark 4.1 it leaves the session unable to run some MLlib models.
    materialized_df = materialize(df)
    return materialized_df, materialized_df.select(metric).first()[0]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
