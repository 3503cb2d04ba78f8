"""Session helpers: shared work folders, the Hadoop file system, and time zones.

Everything that must survive the loss of an executor (staged rewrites, ledger
appends, lineage cuts) is written below ``spark.checkpoint.dir``, the shared
folder a cluster names for that purpose. A session without one gets a fresh
local folder, which is only suitable for local runs and tests.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

CHECKPOINT_CONF = "spark.checkpoint.dir"
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 64
LISTING_JOB_CONF = "spark.sql.sources.parallelPartitionDiscovery.threshold"
# Subfolders of a local folder up to which listing them one by one takes less time than a Spark job.
LOCAL_SUBFOLDERS = 2000
# A frame known to have no more rows than this is kept in memory instead of in files.
ROWS_IN_MEMORY = 5000
# For writes of very many files: tasks move their own files into place, not Spark's driver one by one.
_CONF_LOCK = threading.Lock()
MOVED_BY_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def local_session(app: str = "sluice", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting a local one only if none is set."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        current = current.get() if current.isDefined() else None
    if not current:
        current = "file://" + tempfile.mkdtemp(prefix="sluice-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one piece of work."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def session_tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def utc_date(spark: SparkSession, ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, session_tz(spark)))


# --- Hadoop file system access (driver-side metadata operations only) -----------------


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def hadoop_path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def hadoop_fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path(spark, path).getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(hadoop_fs(spark, path).exists(hadoop_path(spark, path)))


def hidden_name(name: str) -> bool:
    """Names Spark's file listing skips: a leading dot, or a leading underscore outside
    ``key=value`` partition folders."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Full paths of the visible files below a folder at any depth; none if it is absent.

    Folders are listed one by one: a recursive listing also asks for the permissions of each file,
    for which Hadoop starts a process per local file.
    """
    fs = hadoop_fs(spark, path)
    p = hadoop_path(spark, path)

    def below(folder) -> Iterator[str]:
        for found in fs.listStatus(folder):
            child = found.getPath()
            if hidden_name(child.getName()):
                continue
            if found.isDirectory():
                yield from below(child)
            else:
                yield str(child.toString())

    if fs.exists(p):
        yield from below(p)


def load_listed(spark: SparkSession, reader: DataFrameReader, path: str | list[str]) -> DataFrame:
    """``reader.load(path)`` for a folder with many subfolders, or for many files.

    Spark would start one task for each of them, which takes far longer than the listing itself. Here a few
    tasks list them, or none where they are local.
    """
    wanted = {LISTING_TASKS_CONF: str(LISTING_TASKS)}
    if hadoop_fs(spark, path if isinstance(path, str) else path[0]).getUri().getScheme() == "file":
        wanted[LISTING_JOB_CONF] = str(LOCAL_SUBFOLDERS)
    with _CONF_LOCK:
        before = {name: spark.conf.get(name) for name in wanted}
        for name, value in wanted.items():
            spark.conf.set(name, value)
        try:
            return reader.load(path)
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)


def listed_files(spark: SparkSession, path: str) -> DataFrame:
    """The ``path`` of every visible file below a folder at any depth."""
    return load_listed(spark, spark.read.format("binaryFile").option("recursiveFileLookup", "true"), path).select("path")


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a folder holds at least one visible file at any depth."""
    return next(data_files(spark, path), None) is not None


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs = hadoop_fs(spark, path)
    out = fs.create(hadoop_path(spark, path), True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created during the current run (staging, markers)."""
    fs = hadoop_fs(spark, path)
    p = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs = hadoop_fs(spark, path)
    p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def local_frame(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A small frame of given rows, whose size Spark knows and for which it starts no Python workers."""
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct)
    arrays = [pa.array(values, to_arrow_type(f.dataType)) for values, f in zip(columns, struct)]
    return spark.createDataFrame(pa.Table.from_arrays(arrays, names=struct.names), struct)


def together(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that don't need each other at the same time, and wait for all of them.

    Small Spark jobs spend most of their time in planning, which uses one core each.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


def materialize(df, purpose: str = "stage", most_rows: int | None = None):
    """Write a frame once to a new folder below the shared checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()`` but computes the frame in a single pass (an
    eager checkpoint of an unpersisted plan computes it twice), and the files survive the
    loss of any executor. A frame that can have only a few rows, as ``most_rows`` tells, is kept in
    memory: writing and reading files would take most of the time of a small load.
    """
    spark = df.sparkSession
    if most_rows is not None and most_rows <= ROWS_IN_MEMORY:
        return spark.createDataFrame(df.toArrow(), df.schema)
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
