"""Session settings the jobs rely on, and the shared folder for materialised state."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Folder of each table that this application has stored.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming state under it, so it must be on
    storage every executor can reach.  It is never invented here: a session
    without it fails loudly rather than fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created)."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps read the files instead of computing ``df`` again, also after
    an executor is lost, and the plan and its size estimates start afresh.
    The folder is deleted when the application ends; ``drop_stored`` does it sooner.
    ``compression`` names another codec than the session's.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    table = _written(df, path, compression)
    fs, folder = _hadoop_path(spark, path)
    fs.deleteOnExit(folder)
    return table


def stored_for_replay(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as an earlier attempt stored it under ``folder``; if none finished, stored there now.

    Unlike the tables of ``stored`` it outlives the application until
    ``drop_stored``, so an attempt that was stopped while publishing the rows
    can be repeated with the same ones.
    """
    spark = df.sparkSession
    fs, finished = _hadoop_path(spark, f"{folder}/*/_SUCCESS")
    if found := fs.globStatus(finished):
        return spark.read.schema(df.schema).parquet(found[0].getPath().getParent().toString())
    return _written(df, f"{folder}/{uuid.uuid4().hex}")


def _written(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    df.write.parquet(path, compression=compression)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def stored_here(table: DataFrame) -> bool:
    """Whether this application stored ``table`` and hasn't dropped it."""
    return table in _folders


def drop_stored(*tables: DataFrame) -> None:
    """Delete the files of tables that this application stored and nothing will read again.

    Any other table is refused.
    """
    for table in tables:
        path = _folders.pop(table, None)
        if path is None:
            raise ValueError("not a table that this application stored, or already dropped")
        fs, folder = _hadoop_path(table.sparkSession, path)
        fs.delete(folder, True)


def _hadoop_path(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder
