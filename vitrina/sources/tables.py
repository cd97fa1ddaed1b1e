"""Readers for the stored catalog tables and the raw crawl inputs.

Each table is a Parquet dataset named after the table inside one folder.
Reading is lazy: Catalyst prunes columns and pushes filters into the scan,
so a job that needs two columns of the review table reads only those two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Stored tables: the shop's catalog as exported from its store.
STORED_TABLES = (
    "catalog_products", "memory_specs", "gpu_specs", "star_counts",
    "product_reviews", "review_sentiments", "cluster_assignments",
)
# Raw inputs: what the crawl and the extraction steps deliver.
RAW_TABLES = (
    "listing_entries", "detail_records", "gpu_records", "fetched_pages",
    "product_questions",
)

MEMORY = "memoria_ram"
GPU = "tarjeta_grafica"
CATEGORIES = (MEMORY, GPU)
# Product and review ids start with the category prefix.
CATEGORY_PREFIXES = (("ram_", MEMORY), ("gpu_", GPU))


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_jdbc(spark: SparkSession, url: str, table: str, *,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None,
              properties: dict | None = None) -> DataFrame:
    """A table of an external database, read in parallel slices.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries at once instead of one query through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


class Tables:
    """Lazy access to every table of one folder: ``Tables(spark, d).product_reviews``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def register_views(self, names=STORED_TABLES + RAW_TABLES) -> None:
        """Register tables as temporary views for ``spark.sql``."""
        for name in names:
            getattr(self, name).createOrReplaceTempView(name)
