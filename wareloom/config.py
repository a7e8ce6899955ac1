"""Session settings and shared storage locations.

All durable state (published warehouse snapshots, the quarantine, audit rows,
the run ledger, stream checkpoints) lives below the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``.  The folder is read from the
session; :func:`ensure_checkpoint_dir` only sets one when none is configured,
which is the case in local tests.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Settings the library relies on: UTC rendering of timestamps, ANSI casts that
# fail on bad text, adaptive execution for partition coalescing and skew joins.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators assume."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    Raises when the session has none; callers that run on a developer machine
    use :func:`ensure_checkpoint_dir` first.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root.rstrip("/")


def new_area(spark: SparkSession, kind: str) -> str:
    """A fresh folder below the shared checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/wareloom/{kind}/{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` names, and the path on it.

    A path without a scheme lies on the default file system, for writers and
    readers alike.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, for workers that open it themselves."""
    fs, hpath = file_system(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Arrow's file system and path for a qualified path (see :func:`qualified`)."""
    scheme, _, rest = uri.partition(":")
    names = {"s3a": "s3", "s3n": "s3"}
    path = rest.removeprefix("//")
    return FileSystem.from_uri(f"{names.get(scheme, scheme)}://{path}")


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def files_below(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of a file, or of all files below it."""
    fs, hpath = file_system(spark, path)
    found, listed = [], fs.listFiles(hpath, True)
    while listed.hasNext():
        status = listed.next()
        found.append((str(status.getPath().toString()), status.getLen(), status.getModificationTime()))
    return sorted(found)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file."""
    fs, hpath = file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str, replace: bool = True) -> bool:
    """Write a small metadata file: under a temporary name, then renamed over.

    With ``replace`` off, an existing file stays and the result is False, so of
    several processes that write the same file only one succeeds.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs, hpath = file_system(spark, path)
    folder, name = path.rsplit("/", 1)
    temporary = hadoop.Path(f"{folder}/_{name}.{uuid.uuid4().hex}.tmp")
    out = fs.create(temporary, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE if replace else rename.NONE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(temporary), fs.makeQualified(hpath), how)
    except Py4JJavaError:
        if replace or not fs.exists(hpath):
            raise
        fs.delete(temporary, False)
        return False
    return True
