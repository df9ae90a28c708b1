"""Intermediate tables of the corpus jobs, kept in the shared checkpoint folder."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import run_folder

_made: list[list[str]] = []


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Writes `frame` as Parquet under the shared checkpoint folder and reads it back.

    This ends the lineage in files that every executor can read, so a lost executor costs no
    earlier step, and it gives the planner the true size of the table for its later joins.
    """
    spark = frame.sparkSession
    folder = run_folder(spark, name)
    for made in _made:
        made.append(folder)
    path = os.path.join(folder, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def own_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that `saved` makes in this block when it ends; write what reads them before that."""
    made: list[str] = []
    _made.append(made)
    try:
        yield
    finally:
        _made.remove(made)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
