"""Materialize intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shoppulse import files
from shoppulse.session import default_settings

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoppulse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/shoppulse-{uuid.uuid4().hex}"


@dataclass
class Scratch:
    """Tracks the tables written by :func:`materialize` within one :func:`scratch_scope`."""

    outer: "Scratch | None"
    made: list[str] = field(default_factory=list)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the enclosing scope so that the result outlives this one."""
        return _written(rows, self.outer)


_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Scratch]:
    """Track the tables materialized inside the block and delete them on exit."""
    scratch = Scratch(_scratch.get())
    token = _scratch.set(scratch)
    try:
        yield scratch
    finally:
        _scratch.reset(token)
        for table_path in scratch.made:
            file_system, path = files.locate(spark, table_path)
            file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the checkpoint directory and reading them back.

    Unlike a checkpoint, the Parquet table has accurate size statistics, so Spark broadcasts it
    only if it is small.
    """
    return _written(rows, _scratch.get())


def _written(rows: DataFrame, owner: Scratch | None) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    if owner is not None:
        owner.made.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist them on exit."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
