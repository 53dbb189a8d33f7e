"""Intermediate tables and binary files in the folder that all executors share."""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame

from tripworks.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    The table cuts the lineage, survives the loss of executors, and tells the
    planner its true size.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def one_by_one(files: DataFrame) -> DataFrame:
    """``files(path)`` dealt over as many tasks as a shuffle has; left to itself, Spark puts such small rows in one task."""
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")


def filesystem(uri: str):
    """The pyarrow file system and path of a folder that Spark names by a URI or a plain path."""
    from pyarrow import fs

    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(uri)


def write_whole(store, path: str, write) -> None:
    """Let ``write`` fill a new file under a private name, then give it its name.

    A repeated or speculative attempt of the same task replaces the file by
    one of equal content, and a lost one leaves no half-written file behind
    that a reader could meet.
    """
    private = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(private, compression=None) as out:
        write(out)
    store.move(private, path)
