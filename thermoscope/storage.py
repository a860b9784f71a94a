"""Where jobs keep what they write: the cluster's shared folder.

Jobs store tables and streaming checkpoints under the folder the session names in
``spark.checkpoint.dir`` (a shared file system on a cluster). Each run takes a fresh
sub-folder, so runs never overwrite each other's intermediate output. Only folders that
this process took are ever removed again.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_lock = threading.RLock()
_taken: list[str] = []
_stored: dict[tuple, tuple[tuple, str]] = {}
_building: dict[tuple, threading.RLock] = {}
_copies: dict[tuple, list[str]] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder; raises when the session names none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that store tables")
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    path = f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
    with _lock:
        _taken.append(path)
    return path


def files(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path as it takes it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = files(spark, path)
    return fs.exists(jpath)


def discard(spark: SparkSession, path: str) -> bool:
    """Remove ``path`` if it lies in a folder that this process took with :func:`run_dir`; else leave it."""
    with _lock:
        own = any(path == base or path.startswith(f"{base}/") for base in _taken)
    if own:
        fs, jpath = files(spark, path)
        fs.delete(jpath, True)
    return own


def replace_copy(spark: SparkSession, name: str, source: str, path: str) -> str:
    """Note ``path`` as the newest copy of a table built from ``source``; drop those that nobody reads any more.

    The copy before the newest stays, for queries that are still reading it.
    """
    with _lock:
        copies = _copies.setdefault((shared_dir(spark), name, source), [])
        copies.append(path)
        old, copies[:] = copies[:-2], copies[-2:]
    for one in old:
        discard(spark, one)
    return path


def input_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Sizes and modification times of the files under ``path`` (metadata only)."""
    fs, root = files(spark, path)
    found = fs.listFiles(root, True)
    out = []
    while found.hasNext():
        f = found.next()
        out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def stored_once(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], str]) -> str:
    """Path of a table that ``build`` stores; built on first use and again when a file of ``inputs`` changes.

    Only callers of the same table wait while it is built: a stream's batches run in a thread of their
    own and take folders with :func:`run_dir` meanwhile.
    """
    key = (shared_dir(spark), name, *inputs)
    state = tuple(input_fingerprint(spark, path) for path in inputs)
    with _lock:
        building = _building.setdefault(key, threading.RLock())
    with building:
        known, path = _stored.get(key, (None, None))
        if known != state or not path_exists(spark, path):
            path = build()
            _stored[key] = (state, path)
        return path


def write_by(rows: DataFrame, column: str, path: str) -> None:
    """Store rows partitioned by a text column, replacing earlier output at ``path``.

    Partition folders can't tell empty text from null, so the files carry the text too.
    """
    (rows.withColumn(f"{column}_text", F.col(column)).write.mode("overwrite").partitionBy(column).parquet(path))


def read_by(spark: SparkSession, schema: T.StructType, column: str, *paths: str, base: str | None = None) -> DataFrame:
    """Rows stored by :func:`write_by`; a filter on ``column`` still reads only that value's folder.

    Several ``paths`` are folders of ``base``.
    """
    text = f"{column}_text"
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField(text, T.StringType())]))
    stored = (reader.option("basePath", base) if base else reader).parquet(*paths)
    named = stored.where(F.col(column).isNotNull()).drop(text)
    unnamed = stored.where(F.col(column).isNull()).drop(column).withColumnRenamed(text, column)
    return named.unionByName(unnamed)
