"""Where jobs keep the tables and models they write, and how they resume.

Jobs write their intermediate and final tables under one shared folder, by
default ``<spark.checkpoint.dir>/censuskit`` (override with the runtime setting
``censuskit.workdir``).  Every step writes into a fresh ``attempt=<id>`` folder
and counts as done once Spark's ``_SUCCESS`` marker (or our ``_DONE`` marker
for models) is there.  A rerun after a stop reads the finished attempt instead
of recomputing it; a half-written attempt is simply ignored.  Nothing is ever
deleted or overwritten, so a retried step can never destroy finished work.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit import __version__

WORKDIR_SETTING = "censuskit.workdir"
SUCCESS = "_SUCCESS"
DONE = "_DONE"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, taken from the session's settings."""
    root = spark.conf.get(WORKDIR_SETTING, None)
    if root:
        return root
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getCheckpointDir()
        if ckpt:
            ckpt = ckpt.rstrip("/").rsplit("/", 1)[0]
    if not ckpt:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared work folder: set spark.checkpoint.dir (or censuskit.workdir) "
                "to a folder every executor can reach."
            )
        # A local session runs on one machine, so a private temporary folder is shared
        # by all its tasks; it is made once per session.
        root = tempfile.mkdtemp(prefix="censuskit-")
        spark.conf.set(WORKDIR_SETTING, root)
        return root
    return ckpt.rstrip("/") + "/censuskit"


def fingerprint(*parts: object) -> str:
    text = "|".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def input_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of files under ``path`` and a checksum of their names, sizes and modification times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.coalesce(F.bit_xor(mark), F.lit(0))).first())


def source_key(source: str | DataFrame, read: Callable | None = None, key: str | None = None) -> str:
    """Name under which the work on ``source``, read by ``read``, is saved and found again.

    A table, or a reader without a name of its own such as a lambda, shares no saved
    work unless the caller names it with ``key``.
    """
    name = f"{getattr(read, '__module__', '')}.{getattr(read, '__qualname__', '<>')}"
    return key or (uuid.uuid4().hex if isinstance(source, DataFrame) or "<" in name else name)


def job_dir(spark: SparkSession, job: str, source: str | DataFrame, *settings: object) -> str:
    """Folder of one job over one input, e.g. ``<root>/features/<hash of source>``.

    A table as source is known by the settings alone (see ``source_key``).

    The hash covers the state of the input files, so changed data is computed
    anew, and the library version, so tables written by another version of the
    jobs are never mistaken for finished steps.
    """
    if isinstance(source, DataFrame):
        return f"{work_root(spark)}/{job}/{fingerprint(__version__, *settings)}"
    path = os.path.abspath(source) if os.path.exists(source) else source
    return f"{work_root(spark)}/{job}/{fingerprint(__version__, path, *input_state(spark, path), *settings)}"


def lasting_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of a table that grows with its input: the same whatever has landed at ``source`` since."""
    path = os.path.abspath(source) if os.path.exists(source) else source
    return f"{work_root(spark)}/{job}/{fingerprint(__version__, path)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first finished ``attempt=*`` folder under ``folder``, if any."""
    for name in list_children(spark, folder):
        if not name.startswith("attempt="):
            continue
        path = f"{folder}/{name}"
        if exists(spark, f"{path}/{SUCCESS}") or exists(spark, f"{path}/{DONE}"):
            return path
    return None


def new_attempt(folder: str) -> str:
    return f"{folder}/attempt={uuid.uuid4().hex}"


def write_once(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into a new attempt under ``folder`` unless one is done."""
    spark = df.sparkSession
    done = committed_attempt(spark, folder)
    if done is not None:
        return done
    target = new_attempt(folder)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def step(spark: SparkSession, folder: str, build: Callable[[], DataFrame],
         partition_by: list[str] | None = None) -> DataFrame:
    """Resumable step: return the finished table at ``folder`` or build and write it."""
    done = committed_attempt(spark, folder)
    if done is None:
        done = write_once(build(), folder, partition_by)
    return spark.read.parquet(done)


def save_model_once(spark: SparkSession, folder: str, fit: Callable[[], object]) -> str:
    """Fit and save an MLlib model under ``folder`` unless a finished one is there."""
    done = committed_attempt(spark, folder)
    if done is not None:
        return done
    target = new_attempt(folder)
    model = fit()
    model.write().save(target)
    touch(spark, f"{target}/{DONE}")
    return target
