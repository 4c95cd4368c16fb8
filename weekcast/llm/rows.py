"""Readers and small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.session import new_output_dir

#: White space of the corpus: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "pages.parquet"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "labels.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared folder and return a scan of it.

    What follows reads the table instead of computing ``df`` again, also after
    an executor is lost.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def only_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose doc_id is in the one-column ``ids``; a null doc_id matches a null.

    The ids grow with the corpus, so they are merged, never broadcast.
    """
    key = unused_name(df, "wanted_id")
    wanted = ids.toDF(key).hint("merge")
    return df.join(wanted, df["doc_id"].eqNullSafe(wanted[key]), "left_semi")


def text_slices(batch: pa.RecordBatch, max_bytes: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each (one row at least)."""
    sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)
