"""File sources and sinks: crawl snapshot documents, JSON record files, stored pages.

Every reader keeps the position of each record in its file, because list
order carries meaning (it numbers products and reviews and decides which
duplicate wins), and the file it came from.  Writers publish a dataset under
``<zone>/<slug>/``, replacing what was there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

ZONES = ("brutos", "procesados")


def read_snapshots(spark: SparkSession, path: str, product_schema: StructType,
                   error_schema: StructType | None = None) -> dict[str, DataFrame]:
    """Snapshot documents ``{metadata, productos[], errores[]}`` to product and error rows.

    Each document is one JSON value per file (multi-line).  Products and
    errors keep their 1-based position in the document and the file path.
    A missing path is an error, as Spark raises it.
    """
    fields = [("productos", ArrayType(product_schema))]
    if error_schema is not None:
        fields.append(("errores", ArrayType(error_schema)))
    schema = StructType().add("metadata", MapType(StringType(), StringType()))
    for name, kind in fields:
        schema = schema.add(name, kind)
    docs = (spark.read.schema(schema).option("multiLine", True).json(path)
            .withColumn("archivo", F.col("_metadata.file_path")))
    out = {"metadata": docs.select("archivo", F.explode_outer("metadata").alias("clave", "valor"))}
    for name, _ in fields:
        out[name] = (docs.select("archivo", F.posexplode(name).alias("pos", "r"))
                     .select("archivo", (F.col("pos") + 1).alias("posicion"), "r.*"))
    return out


def read_records(spark: SparkSession, path: str, schema: StructType,
                 json_lines: bool = False) -> DataFrame:
    """Files holding one top-level JSON array of records (or JSON Lines) to rows.

    Array files are read whole (``wholetext``) and parsed with the declared
    schema; each record gets its 1-based position in its file.  One file is
    one task, so large datasets should be split into many files.
    """
    if json_lines:
        return (spark.read.schema(schema).json(path)
                .withColumn("archivo", F.col("_metadata.file_path")))
    docs = (spark.read.option("wholetext", True).text(path)
            .select(F.col("_metadata.file_path").alias("archivo"),
                    F.from_json("value", ArrayType(schema)).alias("records")))
    return (docs.select("archivo", F.posexplode("records").alias("pos", "r"))
            .select("archivo", (F.col("pos") + 1).alias("posicion"), "r.*"))


def read_pages(spark: SparkSession, folder: str, glob: str = "*.html") -> DataFrame:
    """A folder of stored UTF-8 pages to ``(page_id, url, status, html, fetched_at)``.

    The file path stands for the URL and a stored page counts as fetched
    with status 200; ``page_id`` is a stable hash of the path.
    """
    pages = spark.read.option("wholetext", True).option("pathGlobFilter", glob).text(folder)
    return pages.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
        F.col("_metadata.file_path").alias("url"),
        F.lit(200).alias("status"),
        F.col("value").alias("html"),
        F.col("_metadata.file_modification_time").alias("fetched_at"))


def zone_path(root: str, zone: str, slug: str) -> str:
    if zone not in ZONES:
        raise ValueError(f"zone must be one of {ZONES}")
    return os.path.join(root.rstrip("/"), zone, slug)


def write_zone(datasets: dict[str, DataFrame], root: str, zone: str, slug: str,
               fmt: str = "parquet") -> dict[str, str]:
    """Publish datasets under ``<root>/<zone>/<slug>/<name>``, replacing earlier ones.

    JSON output keeps null fields, so a reader sees every column.
    """
    base = zone_path(root, zone, slug)
    out = {}
    for name, df in datasets.items():
        path = os.path.join(base, name)
        writer = df.write.mode("overwrite")
        if fmt == "json":
            writer = writer.option("ignoreNullFields", False)
        writer.format(fmt).save(path)
        out[name] = path
    return out
