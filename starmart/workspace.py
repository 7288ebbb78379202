"""Scratch tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet there. A written table outlives any executor and, unlike a
checkpointed plan, tells the optimizer its true size, so later joins are planned on facts.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmart.file_system import get_fs_and_path
from starmart.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Longer runs between stores save writes, but take longer to plan and to redo for a lost executor.
CHECKPOINT_INTERVAL = 4

# The scratch tables that this process has made and not yet removed.
_scratch_folders: set[str] = set()

# Those of them that the innermost running ``leaves_one_table`` function has made.
_working_folders: ContextVar[list[str]] = ContextVar("working_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach. Only local mode may fall back on a temporary one."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder, grouped by application so that it is easy to expire."""
    application = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/starmart/{application}/{purpose}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A ``new_folder`` that ``remove_scratch_tables`` will remove."""
    folder = new_folder(spark, purpose)
    _scratch_folders.add(folder)
    _working_folders.get([]).append(folder)
    return folder


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Compute ``frame`` once into a new scratch table and return that table."""
    return _materialize(frame, new_scratch_folder(frame.sparkSession, purpose))


def materialize_measured(
    frame: DataFrame, purpose: str, measure: Column
) -> tuple[DataFrame, Any]:
    """Like ``materialize``, and also return the aggregate ``measure``, taken in the same pass."""
    return _store_measured(
        frame, new_scratch_folder(frame.sparkSession, purpose), measure
    )


def leaves_one_table(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function so that its result is stored and the scratch tables it made are removed."""

    @wraps(build)
    def run(*args, **kwargs) -> DataFrame:
        working: list[str] = []
        outer = _working_folders.set(working)
        try:
            result = build(*args, **kwargs)
        finally:
            _working_folders.reset(outer)
        stored = materialize(result, build.__name__.strip("_"))
        for folder in working:
            _remove_scratch_folder(result.sparkSession, folder)
        return stored

    return run


class LoopState:
    """The state of an iterative job. Storing a new state removes the table of the one before."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._own_folders: list[str] = []

    def store(self, frame: DataFrame) -> DataFrame:
        stored = _materialize(frame, self._next_folder())
        self._remove_superseded()
        return stored

    def store_measured(
        self, frame: DataFrame, measure: Column
    ) -> tuple[DataFrame, Any]:
        stored = _store_measured(frame, self._next_folder(), measure)
        self._remove_superseded()
        return stored

    def _next_folder(self) -> str:
        self._own_folders.append(new_scratch_folder(self._spark, self._purpose))
        return self._own_folders[-1]

    def _remove_superseded(self) -> None:
        while len(self._own_folders) > 1:
            _remove_scratch_folder(self._spark, self._own_folders.pop(0))


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], times: int, purpose: str
) -> DataFrame:
    """Apply a ``step`` that reads its state once, storing the state after every few steps and the last."""
    stored = LoopState(state.sparkSession, purpose)
    for remaining in reversed(range(times)):
        state = step(state)
        if remaining % CHECKPOINT_INTERVAL == 0:
            state = stored.store(state)
    return state


def remove_scratch_tables(spark: SparkSession) -> None:
    """Remove the scratch tables that this process made. Results not yet saved may still need them."""
    for folder in list(_scratch_folders):
        _remove_scratch_folder(spark, folder)


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    if folder in _scratch_folders:
        file_system, path = get_fs_and_path(spark, folder)
        file_system.delete(path, True)
        _scratch_folders.discard(folder)


def _materialize(frame: DataFrame, folder: str) -> DataFrame:
    # Nobody else reads a scratch table, so it needs no marker that says it is complete.
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _store_measured(
    frame: DataFrame, folder: str, measure: Column
) -> tuple[DataFrame, Any]:
    observation = Observation()
    stored = _materialize(frame.observe(observation, measure.alias("measure")), folder)
    return stored, observation.get["measure"]
