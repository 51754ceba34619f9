"""Readers for the Parquet tables the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packet_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "packet_log")


def frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "frames")


def capture_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "capture_files")


def feature_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_csv")


def model_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_manifests")


def threat_classes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "threat_classes")
