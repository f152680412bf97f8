"""Where jobs keep checkpoints and tables they write for themselves.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``.
It is read from the session. Only a local session (tests, a laptop) without
that setting gets a fresh folder of its own, made here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job-written tables."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext._jsc.sc().conf().get(_CONF_KEY, "")
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared "
            "folder for its checkpoints and tables"
        )
    root = tempfile.mkdtemp(prefix="zonepulse-")
    spark.conf.set(_CONF_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and the file system (local, HDFS, object store) that holds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder on its file system."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``."""
    hadoop_path, fs = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder that the job has made; the folder above ``target`` is made if missing."""
    (old, fs), (new, _) = _file_system(spark, source), _file_system(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file once, for good; readers see all of it or nothing."""
    if path_exists(spark, path):
        return
    hadoop_path, fs = _file_system(spark, f"{path}.part")
    stream = fs.create(hadoop_path, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    move(spark, f"{path}.part", path)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text that :func:`write_note` left at ``path``; None if there is none."""
    hadoop_path, fs = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
