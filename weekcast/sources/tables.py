"""Declared schemas of the raw input tables and their readers.

Each reader reads a Parquet table with an explicit schema, so no file is
sampled to infer types and a drifted file fails loudly.  Column pruning and
filters reach the Parquet scan because the readers return the scan itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DAILY_SALES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("units", T.DoubleType()),
    T.StructField("class_code", T.StringType()),
    T.StructField("dept_code", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("woy", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

ITEM_MASTER = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("class_code", T.StringType()),
    T.StructField("subdept_code", T.StringType()),
    T.StructField("dept_code", T.StringType()),
    T.StructField("division_code", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("launch_date", T.DateType()),
    T.StructField("retire_date", T.DateType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

STORE_EXPORT = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("item", T.StringType()),
    T.StructField("cls", T.StringType()),
    T.StructField("subdept", T.StringType()),
    T.StructField("dept", T.StringType()),
    T.StructField("div", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("sls_unt", T.DoubleType()),
])

WEB_INVOICES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

FORECAST_SUBMISSIONS = T.StructType([
    T.StructField("sub_id", T.LongType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("week_end", T.DateType()),
    T.StructField("predictor", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("run_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "daily_sales": DAILY_SALES,
    "item_master": ITEM_MASTER,
    "store_export": STORE_EXPORT,
    "web_invoices": WEB_INVOICES,
    "forecast_submissions": FORECAST_SUBMISSIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_sales")


def item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_master")


def store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_export")


def web_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_invoices")


def forecast_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_submissions")
