"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tenorline.errors import InputError
from tenorline.runtime.folders import Folder

Materializer = Callable[[DataFrame, str], DataFrame]

_application_folders: dict[str, Folder] = {}
_creation_lock = Lock()
_job_folder: ContextVar[Folder | None] = ContextVar("job_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return f"{_get_application_folder(spark).path}/{label}-{uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise InputError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss, supports column pruning and gives the optimizer accurate
    size statistics, so downstream joins broadcast it only if it is small.
    """
    folder = _job_folder.get() or _get_application_folder(df.sparkSession)
    return _write_and_read_back(df, f"{folder.path}/{label}-{uuid4().hex}")


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Use for jobs that return only persisted outputs."""
    with _get_application_folder(spark).temporary("job") as folder:
        token = _job_folder.set(folder)
        try:
            yield
        finally:
            _job_folder.reset(token)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` variant whose tables are deleted on exit, so micro-batches do not leak scratch data."""
    with _get_application_folder(spark).temporary("batch") as folder:
        yield lambda df, label: _write_and_read_back(df, f"{folder.path}/{label}")


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> Folder:
    app_id = spark.sparkContext.applicationId
    with _creation_lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = Folder(
                spark, get_shared_folder(spark)
            ).new_temporary("tenorline")
    return _application_folders[app_id]
