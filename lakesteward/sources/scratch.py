"""Intermediate results stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lakesteward.sources.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakesteward-"))
    return sc.getCheckpointDir()


class ScratchFolder(SharedPath):
    """A directory under the shared root, uniquely named to isolate it from other runs."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{shared_root(spark).rstrip('/')}/lakesteward-{uuid4().hex}"
        )

    def discard(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)


_scopes: ContextVar[tuple[list[ScratchFolder], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch directory as Parquet and read it back.

    This truncates the lineage, so side effects and sampling aren't repeated when the result is reused or an
    executor is lost. Unlike `checkpoint()`, it gives downstream steps column pruning and accurate size statistics.
    """
    folder = ScratchFolder(df.sparkSession)
    if scopes := _scopes.get():
        scopes[-1].append(folder)
    df.write.parquet(folder.uri)
    return df.sparkSession.read.schema(df.schema).parquet(folder.uri)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the directories that `materialize` created inside the block or decorated function."""
    created_folders: list[ScratchFolder] = []
    token = _scopes.set((*_scopes.get(), created_folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize_in_parent_scope(df: DataFrame) -> DataFrame:
    """Materialize `df` in the parent `scratch_scope`, so that it outlives the current one."""
    token = _scopes.set(_scopes.get()[:-1])
    try:
        return materialize(df)
    finally:
        _scopes.reset(token)
