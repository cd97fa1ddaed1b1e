"""Jobs: listing crawl snapshots, crawl summaries, capped dedupe, pending URLs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import listing as ops
from vitrina.session import job_dir
from vitrina.sources.tables import Tables

SNAPSHOT_COLUMNS = ("crawl_id", "url", "producto_id", "nombre", "sku", "precio_listado",
                    "valoracion_listado", "num_opiniones_listado", "pagina_origen",
                    "posicion_listado")


def write_listing_snapshots(listing: DataFrame, out_dir: str) -> str:
    """Write one snapshot per crawl, replacing only the crawls present in ``listing``.

    ``snapshot/crawl_id=N`` holds the numbered cards; ``metadata/crawl_id=N``
    the pages seen, cards found and kept per page and the extraction time.
    Dynamic partition overwrite replaces exactly the crawls being written, so
    a rerun of one crawl leaves the others alone.
    """
    snapshot = ops.listing_snapshot(listing)
    summary = ops.crawl_summary(listing, snapshot).withColumn(
        "extraido_en", F.current_timestamp())
    snap_path = os.path.join(out_dir, "snapshot")
    meta_path = os.path.join(out_dir, "metadata")
    (snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("crawl_id").parquet(snap_path))
    (summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("crawl_id").json(meta_path))
    return snap_path


def build_listing_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, numbered listing snapshot per crawl, written to the shared folder."""
    listing = Tables(spark, tables_dir).listing_entries
    path = write_listing_snapshots(listing, job_dir(spark, "listing_snapshot", tables_dir))
    return (spark.read.parquet(path).withColumn("crawl_id", F.col("crawl_id").cast("long"))
            .select(*SNAPSHOT_COLUMNS))


BUILD_LISTING_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT * FROM listing_entries WHERE url IS NOT NULL AND url <> ''),
k AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY pagina_origen,
    posicion_listado NULLS LAST, nombre NULLS FIRST, sku NULLS FIRST,
    precio_listado NULLS FIRST, valoracion_listado NULLS FIRST,
    num_opiniones_listado NULLS FIRST, categoria NULLS FIRST, crawled_at NULLS FIRST,
    source_key NULLS FIRST) AS n FROM d) WHERE n = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY crawl_id ORDER BY pagina_origen,
        posicion_listado NULLS LAST, url) AS numero,
        count(*) OVER (PARTITION BY crawl_id) AS total FROM k)
SELECT crawl_id, url,
       'ram_' || lpad(numero::VARCHAR, greatest(4, length(total::VARCHAR))::INTEGER, '0') AS producto_id,
       nombre, sku, precio_listado, valoracion_listado, num_opiniones_listado, pagina_origen,
       posicion_listado
FROM r
"""


def listing_crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards found and kept per crawl page, with a total row per crawl."""
    listing = Tables(spark, tables_dir).listing_entries
    return ops.crawl_summary(listing, ops.first_card_per_url(listing))


LISTING_CRAWL_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM listing_entries),
k AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY pagina_origen,
    posicion_listado NULLS LAST) AS n FROM d WHERE url IS NOT NULL AND url <> '') WHERE n = 1),
f AS (SELECT crawl_id, pagina_origen, count(*) AS encontrados FROM d GROUP BY 1, 2),
g AS (SELECT crawl_id, pagina_origen, count(*) AS guardados FROM k GROUP BY 1, 2),
p AS (SELECT f.crawl_id, f.pagina_origen, f.encontrados, coalesce(g.guardados, 0) AS guardados
      FROM f LEFT JOIN g ON f.crawl_id = g.crawl_id AND f.pagina_origen = g.pagina_origen)
SELECT crawl_id, pagina_origen::INTEGER AS pagina_origen, encontrados::BIGINT AS encontrados,
       guardados::BIGINT AS guardados FROM p
UNION ALL
SELECT crawl_id, NULL, sum(encontrados)::BIGINT, sum(guardados)::BIGINT FROM p GROUP BY crawl_id
"""


def dedupe_listing_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl, at most 30 new URLs per listing page, walking pages in order."""
    return ops.dedupe_capped(Tables(spark, tables_dir).listing_entries, job_dir(spark, "capped_listing", tables_dir), 30)


def pending_detail_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed URLs of each crawl that still lack a successful detail record."""
    t = Tables(spark, tables_dir)
    return ops.pending_urls(t.listing_entries, t.detail_records)


PENDING_DETAIL_URLS_SQL = """
SELECT DISTINCT l.crawl_id, l.url FROM listing_entries l
WHERE l.url IS NOT NULL AND l.url <> ''
  AND NOT EXISTS (SELECT 1 FROM detail_records d WHERE d.error IS NULL
                  AND d.crawl_id = l.crawl_id AND d.url = l.url)
"""
