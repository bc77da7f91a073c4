"""Versioned Parquet storage with an append-only commit log.

Parquet tables cannot be updated in place, and a half-written directory must
never be read. Every write therefore goes to a fresh attempt directory
``<table>/<part>/<attempt>/`` and becomes visible only when an entry naming
it is added to the table's log (small JSON files, each made visible by a
rename, as table formats with a transaction log do). Readers
take, per part, the latest logged attempt. A crashed or repeated step leaves
unlogged attempts behind, which readers ignore, so retries never delete data
and never show a partial result.

The store root normally lies under the shared checkpoint folder the cluster
names in ``spark.checkpoint.dir``; see :func:`work_root`.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("part", T.StringType(), False),
    T.StructField("attempt", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), True),
    T.StructField("max_id", T.LongType(), True),
    T.StructField("committed_at", T.StringType(), False),
])

#: While steps are written, Spark removes the shuffle files of a query when it ends, and a task that writes
#: rows of several parts keeps a file open for each, up to this many, instead of sorting its rows by part.
WHILE_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                 "spark.sql.maxConcurrentOutputFileWriters": "16"}
#: Bytes that an open file gathers before it writes them.
BLOCK_BYTES = 32 << 20
#: The settings as they were, then one entry for each write under way.
_writes: list[dict[str, str] | None] = []
_writes_lock = threading.Lock()


def checkpoint_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster the setting is required, since a machine-local folder would not
    be seen by the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
        import tempfile

        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession, name: str = "cardscreen") -> str:
    """A fresh store root for one run under the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_folder(spark))
    return f"{checkpoint_folder(spark).rstrip('/')}/{name}/run-{uuid.uuid4().hex}"


@contextmanager
def _writing(spark: SparkSession) -> Iterator[None]:
    """The settings of ``WHILE_WRITING`` hold for queries that start meanwhile; threads may overlap."""
    with _writes_lock:
        if not _writes:
            _writes.append({name: spark.conf.get(name) for name in WHILE_WRITING})
        _writes.append(None)
        for name, value in WHILE_WRITING.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _writes_lock:
            _writes.pop()
            if len(_writes) == 1:
                for name, value in _writes.pop().items():
                    spark.conf.set(name, value)


def materialize(df: DataFrame, label: str = "step", apart: Sequence[str] = ()) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    Rows that differ in a column of ``apart`` go to different files.

    This cuts the lineage in a single job: the frame is computed once and
    written, and later actions (and retries after a lost executor) read the
    files instead of recomputing the plan. Nothing reads the step's shuffle files
    after that, so they are freed at once rather than when the session tidies up.
    """
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark).rstrip('/')}/cardscreen-steps/{label}-{uuid.uuid4().hex}"
    with _writing(spark):
        df.write.option("parquet.block.size", BLOCK_BYTES).partitionBy(*apart).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def _part_name(part) -> str:
    return part.isoformat() if isinstance(part, (dt.date, dt.datetime)) else str(part)


class VersionedTable:
    """A table made of independently replaceable parts (e.g. one per batch day)."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.name = name
        self.schema = schema
        self._cached_log: list | None = None

    @property
    def _log_path(self) -> str:
        return f"{self.path}/_log"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def log(self) -> list:
        """The latest logged attempt of every part, as driver-side rows (metadata only).

        Log entries are small JSON files under ``_log``; the folder is listed
        once per table object, and this process's own commits are added to
        that copy as they are made.
        """
        if self._cached_log is None:
            self._cached_log = self._latest(self._read_entries())
        return self._cached_log

    def _read_entries(self) -> list:
        folder, fs = self._fs(self._log_path)
        if not fs.exists(folder):
            return []
        jvm = self.spark.sparkContext._jvm
        rows = []
        for status in sorted(fs.listStatus(folder), key=lambda st: st.getPath().getName()):
            name = status.getPath().getName()
            if name.startswith(".") or not name.endswith(".json"):
                continue
            stream = fs.open(status.getPath())
            try:
                text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            for e in json.loads(text):
                rows.append(T.Row(**{k: e.get(k) for k in LOG_SCHEMA.fieldNames()}))
        return rows

    @staticmethod
    def _latest(rows) -> list:
        latest: dict[str, object] = {}
        for r in sorted(rows, key=lambda r: r.committed_at):
            latest[r.part] = r
        return sorted(latest.values(), key=lambda r: r.part)

    def parts(self) -> list[str]:
        return [r.part for r in self.log()]

    def write(self, df: DataFrame, part, max_id: int | None = None) -> int:
        """Write one part to a fresh attempt directory and log it; returns its row count.

        The count is observed while writing, so it costs no second pass.
        """
        part = _part_name(part)
        attempt = uuid.uuid4().hex
        target = f"{self.path}/part={part}/attempt={attempt}"
        observed = Observation(f"{self.name}-{attempt}")
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(target)
        rows = int(observed.get["rows"])
        self._log_rows([(part, attempt, target, rows, max_id)])
        return rows

    def write_parts(self, df: DataFrame, part_col: str, max_ids: dict | None = None,
                    counts: dict | None = None) -> list[str]:
        """Write a frame holding several parts in one job, one directory per part.

        Each part is logged separately (with its row count when ``counts``
        gives it, and the largest id it holds when ``max_ids`` does), so each
        stays independently replaceable. The parts present are observed while
        writing. Returns them.
        """
        attempt = uuid.uuid4().hex
        target = f"{self.path}/attempt={attempt}"
        observed = Observation(f"{self.name}-{attempt}")
        part = F.col(part_col).cast("string")
        with _writing(self.spark):
            df.withColumn("_part", part).observe(observed, F.collect_set(part).alias("parts")) \
                .write.option("parquet.block.size", BLOCK_BYTES).partitionBy("_part").mode("errorifexists") \
                .parquet(target, compression="zstd")
        parts = sorted(observed.get["parts"] or [])
        self._log_rows([
            (p, attempt, f"{target}/_part={p}", (counts or {}).get(p), (max_ids or {}).get(p))
            for p in parts])
        return parts

    def _log_rows(self, entries: list[tuple]) -> None:
        """Commit entries with one small file: written under a hidden name, then renamed.

        The rename makes the entries of one commit (for example every part of
        a multi-part write) appear together. No Spark job is needed.
        """
        if not entries:
            return
        stamp = f"{time.time_ns():020d}"
        rows = [dict(part=p, attempt=a, path=path, rows=None if n is None else int(n),
                     max_id=None if m is None else int(m), committed_at=stamp)
                for p, a, path, n, m in entries]
        current = self.log()
        folder, fs = self._fs(self._log_path)
        fs.mkdirs(folder)
        name = f"{stamp}-{entries[0][1]}.json"
        jvm = self.spark.sparkContext._jvm
        hidden = jvm.org.apache.hadoop.fs.Path(folder, "." + name)
        out = fs.create(hidden, False)
        try:
            out.write(bytearray(json.dumps(rows).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(hidden, jvm.org.apache.hadoop.fs.Path(folder, name)):
            raise OSError(f"could not commit {name} in {self._log_path}")
        self._cached_log = self._latest(list(current) + [T.Row(**r) for r in rows])

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The latest committed attempt of the given parts (all parts by default)."""
        log = self.log()
        wanted = None if parts is None else {_part_name(p) for p in parts}
        paths = [r.path for r in log if wanted is None or r.part in wanted]
        if not paths:
            if self.schema is None:
                raise ValueError(f"table {self.name} has no committed part")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    def max_id(self, upto: str | None = None) -> int:
        ids = [r.max_id or 0 for r in self.log() if upto is None or r.part <= upto]
        return max(ids, default=0)
