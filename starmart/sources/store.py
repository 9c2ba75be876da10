"""Warehouse tables kept as immutable Parquet versions.

Plain Parquet cannot replace a table that the same job is reading: an
overwrite deletes the input first.  Each write therefore goes to a fresh
folder, and a small append-only commit log names the current folder of
every table.  A commit appends one log file listing all tables written
together, so a star load (three dimensions and the fact) or a mart refresh
becomes visible at once or not at all, and a job that dies between the
data write and the commit leaves the previous state intact.

Existing tables (for example the ones another system delivered) are
attached by path and never modified.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_LOG = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("last_id", T.LongType(), True),
    ]
)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``, or else a folder in the warehouse
    directory; a job must not fall back to a machine-local folder, since
    executors on other hosts could not see it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoints at ``spark.checkpoint.dir`` when it has none yet."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{ensure_checkpoint_dir(spark)}/starmart/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def new_folder_name() -> str:
    """A name that no other write uses."""
    return uuid.uuid4().hex[:12]


# Columns shrink so much in a shuffle that a partition of Spark's usual size holds millions of
# rows, which take gigabytes once a task sorts them.  Spark joins partitions that are smaller
# than needed but splits few that are larger, so each shuffle starts with many.
SMALL_TASKS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "600",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "32m",
}


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for what runs meanwhile."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_new(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder, in tasks whose memory doesn't grow with the table."""
    with session_conf(df.sparkSession, SMALL_TASKS):
        df.write.mode("errorifexists").parquet(path)


def at_once(spark: SparkSession, steps: list[Callable[[], object]]) -> list:
    """The results of ``steps`` that don't need each other, run at the same time.

    A step of many small jobs keeps few cores busy.  The settings that writes make for the
    session hold throughout, so that no step ends them for another.
    """
    with session_conf(spark, SMALL_TASKS), ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in running]


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps then start from files every executor can reach, so losing an
    executor repeats tasks instead of the whole lineage.  The files are compressed
    columns, and ``df`` is computed once; a checkpoint computes its last stage twice
    and stores plain rows.  The order of the rows is not kept.
    """
    path = new_run_folder(df.sparkSession, label)
    write_new(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """Named Parquet tables under ``root`` with atomic multi-table commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_path = f"{self.root}/_commits"
        self._staged: dict[str, str] = {}
        self._staged_ids: dict[str, int] = {}
        self._current: dict[str, tuple[int, str]] = {}
        self._last_ids: dict[str, int] = {}
        self._batches: dict[str, int] = {}
        self._schemas: dict[str, T.StructType] = {}
        self.refresh()

    # -- reading ---------------------------------------------------------
    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_LOG).parquet(self._log_path)
        except AnalysisException:
            return None

    def refresh(self) -> None:
        """Reload the current version of every table from the commit log."""
        log = self._log()
        self._current = {}
        self._batches = {}
        if log is None:
            return
        latest = log.groupBy("table_name").agg(
            F.max("version").alias("version"), F.max_by("path", "version").alias("path"),
            F.max_by("last_id", "version").alias("last_id"),
        )
        self._last_ids = {}
        for row in latest.collect():
            self._current[row.table_name] = (row.version, row.path)
            if row.last_id is not None:
                self._last_ids[row.table_name] = row.last_id
        # Tags are "<query>:<batch id>"; only the last batch per query is kept.
        tagged = log.where(F.col("tag").isNotNull()).select(
            F.substring_index("tag", ":", 1).alias("query"),
            F.substring_index("tag", ":", -1).cast("bigint").alias("batch"),
        )
        for row in tagged.groupBy("query").agg(F.max("batch").alias("batch")).collect():
            self._batches[row.query] = row.batch

    def exists(self, name: str) -> bool:
        return name in self._current

    def tables(self) -> list[str]:
        return sorted(self._current)

    def path(self, name: str) -> str:
        if name not in self._current:
            raise KeyError(f"table {name} does not exist in {self.root}")
        return self._current[name][1]

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Current committed state of table ``name``."""
        df = self._open(self.path(name))
        if schema is not None:
            from starmart.sources.tables import conform

            df = conform(df, schema, name)
        return df

    def _open(self, path: str) -> DataFrame:
        """The files at ``path``, which are asked for their columns only once: that takes a job."""
        if path not in self._schemas:
            self._schemas[path] = self.spark.read.parquet(path).schema
        return self.spark.read.schema(self._schemas[path]).parquet(path)

    def last_batch(self, query: str) -> int | None:
        """The last micro-batch id of streaming ``query`` whose writes were committed."""
        return self._batches.get(query)

    def has_batch(self, query: str, batch_id: int) -> bool:
        """Whether micro-batch ``batch_id`` of ``query`` (or a later one) was committed."""
        last = self._batches.get(query)
        return last is not None and batch_id <= last

    # -- writing ---------------------------------------------------------
    def last_id(self, name: str) -> int | None:
        """The largest surrogate id ever handed out for ``name``, if it was recorded."""
        return self._last_ids.get(name)

    def stage(self, name: str, df: DataFrame, last_id: int | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` without publishing it.

        ``last_id`` records the largest surrogate id handed out so far, so the
        next load need not scan the table for it.  Returns the written data
        read back, so later steps start from the stored files instead of
        repeating the lineage.
        """
        if last_id is not None:
            self._staged_ids[name] = last_id
        version = self._current.get(name, (0, ""))[0] + 1
        path = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        write_new(df, path)
        self._staged[name] = path
        self._schemas[path] = df.schema
        return self._open(path)

    def commit(self, tag: str | None = None) -> None:
        """Publish every staged table in one commit-log file.

        ``tag`` marks the commit of a streaming micro-batch as
        ``"<query>:<batch id>"``.
        """
        if not self._staged:
            return
        now = dt.datetime.now(dt.timezone.utc)
        rows = [
            (name, self._current.get(name, (0, ""))[0] + 1, path, tag, now, self._staged_ids.get(name))
            for name, path in sorted(self._staged.items())
        ]
        self.spark.createDataFrame(rows, COMMIT_LOG).coalesce(1).write.mode("append").parquet(self._log_path)
        for name, version, path, _, _, last in rows:
            self._current[name] = (version, path)
            if last is not None:
                self._last_ids[name] = last
            else:
                self._last_ids.pop(name, None)
        if tag is not None:
            query, batch = tag.rsplit(":", 1)
            self._batches[query] = max(int(batch), self._batches.get(query, -1))
        self._staged = {}
        self._staged_ids = {}

    def abort(self) -> None:
        """Forget staged writes; their folders stay unreferenced."""
        self._staged = {}
        self._staged_ids = {}

    def write(self, name: str, df: DataFrame, tag: str | None = None, last_id: int | None = None) -> DataFrame:
        """Stage and commit a single table."""
        out = self.stage(name, df, last_id)
        self.commit(tag)
        return out

    def attach(self, paths: dict[str, str]) -> None:
        """Register existing Parquet tables (name to path) as current, in one commit.

        The files are read in place and never modified; the next write of a
        table goes to a new folder under ``root``.
        """
        self._staged.update(paths)
        self.commit()

    def create(self, name: str, schema: T.StructType, reset: bool = False) -> bool:
        """Create ``name`` empty with ``schema`` if missing (or always with ``reset``).

        Returns whether a table was written.
        """
        if self.exists(name) and not reset:
            return False
        self.write(name, self.spark.createDataFrame([], schema))
        return True
