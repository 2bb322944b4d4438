"""Folders for job output, quarantine tables and stream state.

Jobs that write files put them under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor and a restarted driver see the
same files. Each run gets a fresh sub-folder; nothing here ever deletes a path.
File-system checks go through Hadoop's FileSystem so that any cluster file
system URI works, not only local paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, under the shared root (not created yet)."""
    return f"{shared_root(spark)}/voltaframe/{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at the path."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete_output(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to the folder finished (it holds the _SUCCESS marker), and
    for a plain file, which appears under its name when it is whole."""
    fs, path = _fs_path(spark, folder)
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS") or (fs.exists(path) and fs.getFileStatus(path).isFile())


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def remove_own_empty_folder(spark: SparkSession, folder: str) -> bool:
    """Remove a folder this run created once it is empty (never anything else)."""
    fs, hpath = _fs_path(spark, folder)
    if fs.exists(hpath) and len(fs.listStatus(hpath)) == 0:
        return bool(fs.delete(hpath, False))
    return False


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically move a folder this run wrote to its final name."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    return bool(fs.rename(s, d))


def write_one_file(lines: DataFrame, path: str) -> None:
    """Write the one partition of ``lines`` as a plain text file, replacing an earlier one.

    The text is written to a new folder beside the target and renamed, so readers see
    the earlier file or the new one, never a part of it.
    """
    spark = lines.sparkSession
    folder = f"{path}.{uuid.uuid4().hex[:12]}"
    lines.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(folder)
    (part,) = (name for name in list_children(spark, folder) if name.startswith("part-"))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    target = hadoop.Path(path)
    files = hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(hadoop.Path(f"{folder}/{part}"), target, replace)
    remove_own_empty_folder(spark, folder)


def input_state(spark: SparkSession, path: str) -> DataFrame:
    """One row that changes when any file under the path does; no file content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("state"),
    )
