"""Upserts on plain Parquet, for results that later input may update.

Parquet files are immutable, so a job appends to a change log and readers take the latest row per
key (merge-on-read). The changes of one micro-batch or delivery form a transaction called a *step*.
They are written to the partition ``step=N`` of each table and become visible only once the step's
commit marker exists. This makes restarts safe: an interrupted step stays invisible, all tables of a
job are updated atomically, and a committed step is identified by its label. Steps are compacted as
they accumulate, so a reader opens few of them. Data files are never modified or deleted.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from shoppulse import files
from shoppulse.functions.time import utc_day
from shoppulse.plans.lineage import materialize, scratch_scope
from shoppulse.plans.periods import Periods
from shoppulse.sinks.tables import list_day_partitions, read_partitions

# Compaction fan-in: the number of equal-sized steps that are merged into one.
_FOLDED_TOGETHER = 8
_MARKERS_PER_FOLDER = 1000


@dataclass(frozen=True)
class Table:
    """The definition of a table in a job's output directory.

    A table without a ``key`` is append-only. With a ``time`` column the table is partitioned by
    its UTC day; rows with the same key must have the same value in that column.
    """

    name: str
    schema: str = field(compare=False)
    key: tuple[str, ...] = field(default=(), compare=False)
    time: str | None = field(default=None, compare=False)

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.fields.names


class Store:
    """The tables in one job's output directory. Supports a single writer and multiple readers.

    ``progress`` holds a few JSON values, such as the event-time clock, committed with every step.
    With ``as_of``, reads use the snapshot committed by the step with that label.
    """

    def __init__(self, spark: SparkSession, path: str, as_of: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._load(as_of)

    def __contains__(self, table: Table) -> bool:
        return table in self._steps_of

    @property
    def tables(self) -> dict[str, Table]:
        """The tables written so far, by name."""
        return {table.name: table for table in self._steps_of}

    def is_done(self, label: str) -> bool:
        """Return whether a step with this label has been committed."""
        return bool(self._markers_labelled(label))

    @contextmanager
    def step(self, label: str) -> Iterator[None]:
        """Commit the writes inside the block atomically.

        Intermediate DataFrames materialized inside the block are released on exit.
        """
        self._step += 1
        self.written = []
        marker = f"{self.path}/_steps/{self._step // _MARKERS_PER_FOLDER:09d}/{self._step:012d}"
        files.write_text(self.spark, f"{marker}.open", "")
        try:
            with scratch_scope(self.spark):
                yield
            tables = [
                (*astuple(table), steps) for table, steps in self._steps_of.items()
            ]
            state = json.dumps({"progress": self.progress, "tables": tables})
            files.write_text(self.spark, f"{marker}.open", state, overwrite=True)
            files.rename(self.spark, f"{marker}.open", f"{marker}.done.{label}")
        except BaseException:
            self._load()
            raise

    def tidy(self) -> None:
        """Run size-tiered compaction on each table that has enough recent steps of equal size.

        This keeps both read and write amplification logarithmic.
        """
        for table in list(self._steps_of):
            while (
                len(recent := self._steps_of[table][-_FOLDED_TOGETHER:])
                == _FOLDED_TOGETHER
            ):
                if recent[0][1] != recent[-1][1]:
                    break
                self.compact(table, since=recent[0][0])

    def compact(self, table: Table, since: int = 0) -> None:
        """Compact a table's steps from ``since`` onward into one, without changing its contents."""
        older_steps = [entry for entry in self._steps_of[table] if entry[0] < since]
        total_size = sum(size for _, size in self._steps_of[table][len(older_steps) :])
        log_df = _get_latest_rows(table, self.changes(table, since=since))
        log_df = log_df if older_steps else log_df.filter(~col("deleted"))
        clustered_df = log_df.orderBy(table.time or table.columns[0])
        with self.step("compaction"):
            self._write(table, clustered_df, col("deleted"))
            self._steps_of[table] = [*older_steps, (self._step, total_size)]

    def keep_settings(self, **settings: object) -> None:
        """Record the settings on first use, and raise ``ValueError`` if they later differ."""
        current = {name: str(value) for name, value in settings.items()}
        stored = self.progress.setdefault("settings", current)
        if stored != current:
            raise ValueError(
                f"{self.path} was written with {stored}; use a new output folder"
            )

    def changes(
        self, table: Table, periods: Periods | None = None, since: int = 0
    ) -> DataFrame:
        """Read the change log from step ``since`` onward, including ``step`` and ``deleted``."""
        steps = ",".join(
            str(step) for step, _ in self._steps_of.get(table, []) if step >= since
        )
        root = f"{self.path}/{table.name}"
        partition_dirs = []
        if steps and not table.time:
            partition_dirs = files.list_matching(self.spark, root, f"step={{{steps}}}")
        elif steps and (
            days := ",".join(list_day_partitions(self.spark, root, periods))
        ):
            partition_dirs = files.list_matching(
                self.spark, root, f"{{{days}}}/step={{{steps}}}"
            )
        log_df = read_partitions(
            self.spark,
            root,
            partition_dirs,
            f"{table.schema}, deleted boolean, step long",
        )
        return log_df if periods is None else log_df.filter(periods.hold(table.time))

    def latest_changes(self, table: Table) -> DataFrame:
        """Read the change log of the most recent step."""
        return self.changes(table, since=self._step)

    def read(
        self,
        table: Table,
        periods: Periods | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``periods`` and ``keys``.

        Rows are filtered before any shuffle, provided that Spark estimates ``keys`` to be small
        enough to broadcast. A step sees its own uncommitted writes.
        """
        log_df = self.changes(table, periods)
        if keys is not None:
            log_df = null_safe_semi_join(log_df, keys)
        if len(self._steps_of.get(table, [])) > 1:
            log_df = _get_latest_rows(table, log_df)
        return log_df.filter(~col("deleted")).select(table.columns)

    def with_stored(
        self, table: Table, df: DataFrame, periods: Periods | None = None
    ) -> DataFrame:
        """Add a ``stored`` struct column to ``df``: the current row with the same key, or null."""
        if table not in self:
            return df.withColumn("stored", lit(None).cast(table.fields))
        df = materialize(df)
        stored_df = self.read(table, periods, df.select(*table.key))
        join_condition = [
            col(name).eqNullSafe(col("stored")[name]) for name in table.key
        ]
        return df.join(
            stored_df.select(struct("*").alias("stored")), join_condition, "left"
        )

    def last_step_effect(self, table: Table) -> DataFrame:
        """Return the latest values of each key present before or after the most recent step.

        ``before`` is the row as it was before that step, or null for a new key. ``changed`` and
        ``deleted`` flag whether the step wrote or deleted the key.
        """
        is_last_step = col("step") == self._step
        row = struct(*table.columns, "deleted")
        return (
            self.changes(table)
            .groupBy(*table.key)
            .agg(
                max_by(row, "step").alias("row"),
                max_by(row, when(~is_last_step, col("step"))).alias("before"),
                bool_or(is_last_step).alias("changed"),
            )
            .withColumn("before", when(~col("before.deleted"), col("before")))
            .select("row.*", "before", "changed")
            .filter(~col("deleted") | col("before").isNotNull())
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table without a key."""
        self._write(table, df, lit(False))

    def upsert(
        self, table: Table, df: DataFrame, deleted: Column | None = None
    ) -> None:
        """Insert or update rows by key. Where ``deleted`` is true, delete the key instead."""
        deleted = lit(False) if deleted is None else deleted
        if table not in self:
            df = df.filter(~deleted)
        self._write(table, df, deleted)

    def add(
        self, table: Table, counts_df: DataFrame, periods: Periods | None = None
    ) -> None:
        """Increment stored counts by ``counts_df``, one row per key. ``periods`` must cover it."""
        sums = {
            name: col(name) + coalesce(col("stored")[name], lit(0))
            for name in table.columns
            if name not in table.key
        }
        self.upsert(
            table, self.with_stored(table, counts_df, periods).withColumns(sums)
        )

    def revise(self, table: Table, df: DataFrame, periods: Periods) -> None:
        """Replace the rows within ``periods`` with those of ``df``, writing only the changes."""
        self.swap(table, self.read(table, periods), df.filter(periods.hold(table.time)))

    def swap(self, table: Table, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the changes."""
        changed_df = (
            _to_keyed_structs(table, new_df, "new")
            .join(_to_keyed_structs(table, old_df, "old"), "key", "full")
            .filter(~col("new").eqNullSafe(col("old")))
            .select(
                coalesce("new", "old").alias("row"), col("new").isNull().alias("_gone")
            )
        )
        self.upsert(table, changed_df.select("row.*", "_gone"), deleted=col("_gone"))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. The files of earlier steps are no longer read."""
        self._write(table, df, lit(False))
        self._steps_of[table] = [(self._step, 1)]

    def _write(self, table: Table, df: DataFrame, deleted: Column) -> None:
        if table in self.written:
            raise ValueError(f"{table.name} was already written in this step")
        partition_cols = {"day": utc_day(table.time)} if table.time else {}
        partition_cols["step"] = lit(self._step)
        log_schema = StructType(list(table.fields)).add("deleted", "boolean")
        log_df = (
            df.withColumn("deleted", deleted).to(log_schema).withColumns(partition_cols)
        )
        log_df.write.mode("append").partitionBy(*partition_cols).parquet(
            f"{self.path}/{table.name}"
        )
        self._steps_of.setdefault(table, []).append((self._step, 1))
        self.written.append(table)

    def _load(self, as_of: str | None = None) -> None:
        state, self._step = {"progress": {}, "tables": []}, 0
        for marker in (
            self._markers_labelled(as_of) if as_of else self._newest_markers()
        ):
            step_id, status, *_ = marker.partition("/")[2].split(".")
            self._step = self._step or int(step_id)
            if status == "done":
                state = json.loads(
                    files.read_text(self.spark, f"{self.path}/_steps/{marker}")
                )
                break
        self.progress: dict = state["progress"]
        self.written: list[Table] = []
        # The steps to read, oldest first, each with the number of steps compacted into it.
        self._steps_of: dict[Table, list[tuple[int, int]]] = {
            Table(name, schema, tuple(key), time): steps
            for name, schema, key, time, steps in state["tables"]
        }

    def _newest_markers(self) -> Iterator[str]:
        for directory in reversed(files.list_names(self.spark, f"{self.path}/_steps")):
            for name in reversed(
                files.list_names(self.spark, f"{self.path}/_steps/{directory}")
            ):
                yield f"{directory}/{name}"

    def _markers_labelled(self, label: str) -> list[str]:
        return files.list_matching(
            self.spark, f"{self.path}/_steps", f"*/*.done.{label}"
        )


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` with ``keys`` on all columns of ``keys``, using null-safe equality."""
    aliased_keys_df = keys.toDF(*(f"_wanted_{name}" for name in keys.columns))
    join_condition = [
        col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys.columns
    ]
    return df.join(aliased_keys_df, join_condition, "left_semi")


def _get_latest_rows(table: Table, log_df: DataFrame) -> DataFrame:
    if not table.key:
        return log_df
    latest_row = max_by(struct(*table.columns, "deleted"), "step")
    return log_df.groupBy(*table.key).agg(latest_row.alias("row")).select("row.*")


def _to_keyed_structs(table: Table, df: DataFrame, row_alias: str) -> DataFrame:
    """Pack each row into a key struct and a row struct, so that key comparisons are null-safe."""
    return df.to(table.fields).select(
        struct(*table.key).alias("key"), struct(*table.columns).alias(row_alias)
    )
