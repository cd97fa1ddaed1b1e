"""Jobs: a memory crawl's snapshots to validated catalog tables, and detail assembly."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.encoding import MOJIBAKE_MARKERS
from vitrina.functions.memory import capacity_allowed
from vitrina.operators import clean, extract, listing
from vitrina.session import job_dir
from vitrina.sources.tables import GPU, MEMORY, Tables


def cleaned_memory_batch(t: Tables) -> dict[str, DataFrame]:
    """Products, specs, star counts and reviews of every memory crawl (column ``crawl_id``)."""
    snapshot = listing.listing_snapshot(t.listing_entries)
    details = clean.latest_detail_per_id(t.detail_records)
    return {
        "catalog_products": clean.memory_products(snapshot, details),
        "memory_specs": clean.memory_specs(details),
        "star_counts": clean.memory_star_counts(details),
        "product_reviews": clean.memory_reviews(details),
    }


def _rule_rows(df: DataFrame, by: str, rules: dict) -> DataFrame:
    """One aggregation of per-row rules over a table, unpivoted to (by, regla, violaciones)."""
    counts = df.groupBy(by).agg(*[F.count_if(pred).alias(name) for name, pred in rules.items()])
    return counts.select(by, F.inline(F.array(*[
        F.struct(F.lit(name).alias("regla"), F.col(name).cast("long").alias("violaciones"))
        for name in rules])))


def _repeats(df: DataFrame, by: str, col: str, rule: str) -> DataFrame:
    """Rows sharing a value of ``col`` with another row of the same ``by`` group."""
    dup = (df.where(F.col(col).isNotNull()).groupBy(by, col).agg(F.count(F.lit(1)).alias("n"))
           .groupBy(by).agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0))
                            .cast("long").alias("violaciones")))
    return dup.select(by, F.lit(rule).alias("regla"), "violaciones")


def validate_batch_tables(batch: dict[str, DataFrame], by: str = "crawl_id") -> DataFrame:
    """Violation counts per rule (and per crawl) of a cleaned batch; 0 everywhere passes.

    Per-row rules of a table share one aggregation; the two uniqueness rules
    need a grouped count each.  Mojibake is looked for in every text column.
    """
    p = batch["catalog_products"]

    def mojibake(df: DataFrame):
        texts = [f.name for f in df.schema.fields
                 if f.dataType.simpleString() == "string" and f.name != by]
        found = F.lit(False)
        for c in texts:
            found = found | F.coalesce(F.col(c).rlike(MOJIBAKE_MARKERS), F.lit(False))
        return found

    parts = [
        _rule_rows(p, by, {
            "id_presente": F.col("producto_id").isNull(),
            "nombre_presente": F.col("nombre").isNull() | (F.col("nombre") == ""),
            "precio_presente": F.col("precio").isNull(),
            "sin_mojibake_catalog_products": mojibake(p)}),
        _repeats(p, by, "producto_id", "id_unico"),
        _repeats(p, by, "url", "url_unica"),
    ]
    s = batch["memory_specs"]
    parts.append(_rule_rows(s, by, {
        "capacidad_permitida": F.col("capacidad_gb").isNotNull()
        & ~capacity_allowed(F.col("capacidad_gb")),
        "sin_mojibake_memory_specs": mojibake(s)}))
    for name in ("star_counts", "product_reviews"):
        parts.append(_rule_rows(batch[name], by, {f"sin_mojibake_{name}": mojibake(batch[name])}))
    return reduce(DataFrame.unionByName, parts)


def validate_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate of every cleaned batch before loading: one row per batch and rule.

    A batch (``lote``) is a memory crawl, named by its number, or a
    graphics-card file, named by its key.  0 violations everywhere passes.
    """
    t = Tables(spark, tables_dir)
    staging = os.path.join(job_dir(spark, "validation", tables_dir), uuid.uuid4().hex)
    batch = {}
    for name, df in cleaned_memory_batch(t).items():  # every rule reads them, so they are cleaned once
        df.write.parquet(os.path.join(staging, name))
        batch[name] = spark.read.parquet(os.path.join(staging, name))
    memory = validate_batch_tables(batch).select(F.lit(MEMORY).alias("categoria"), F.col("crawl_id").cast("string").alias("lote"),
                                                 "regla", "violaciones")
    rules = {"id_unico": "ids_repetidos", "url_unica": "urls_repetidas", "nombre_presente": "sin_nombre", "precio_presente": "sin_precio"}
    graphics = clean.gpu_file_gate(t.gpu_records).select(
        F.lit(GPU).alias("categoria"), F.col("source_key").alias("lote"),
        F.inline(F.array(*[F.struct(F.lit(rule).alias("regla"), F.col(c).cast("long").alias("violaciones")) for rule, c in rules.items()])))
    return memory.unionByName(graphics)


def clean_memory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean each memory crawl into four tables, validate and write the processed zone.

    The cleaned tables are written once to a staging folder (which also cuts
    the lineage), the gate reads them back, and only crawls with no
    violation are copied to the processed zone, replacing their earlier
    version (one partition per crawl).  Returns the gate report: one row per
    crawl and rule, with whether the crawl was published.
    """
    root = job_dir(spark, "processed", tables_dir)
    staging = os.path.join(root, "staging", "ram")
    out = os.path.join(root, "ram")
    for name, df in cleaned_memory_batch(Tables(spark, tables_dir)).items():
        df.write.mode("overwrite").partitionBy("crawl_id").parquet(os.path.join(staging, name))
    staged = {name: spark.read.parquet(os.path.join(staging, name))
              for name in ("catalog_products", "memory_specs", "star_counts", "product_reviews")}
    report_path = os.path.join(root, "validacion", "ram")
    problems = validate_batch_tables(staged)
    rejected = problems.where(F.col("violaciones") > 0).select("crawl_id").distinct()
    report = (problems.join(rejected.withColumn("rechazado", F.lit(True)), "crawl_id", "left")
              .select("crawl_id", "regla", "violaciones",
                      F.col("rechazado").isNull().alias("publicado")))
    report.write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    passed = report.groupBy("crawl_id").agg(F.min("publicado").alias("ok")).where("ok")
    for name, df in staged.items():
        (df.join(passed.select("crawl_id"), "crawl_id", "left_semi").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("crawl_id")
         .parquet(os.path.join(out, name)))
    return report


def assemble_product_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested detail record per listed product from its fetched page, or an error row.

    Listed cards (every crawl's snapshot) join the latest page of their url
    that is not blocked and has a Product, reviews or a rating count.  Page
    name, SKU and price override the listing's.  Without such a page, the
    error says what is wrong with the latest one.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    t = Tables(spark, tables_dir)
    has_content = F.col("con_producto") | (F.size("resenas") > 0) | (F.coalesce("valoraciones.total_opiniones", F.lit(0)) > 0)
    facts = extract.page_facts(t.fetched_pages).withColumn("motivo", F.coalesce(
        "motivo", F.when(~F.coalesce(has_content, F.lit(False)), "ficha sin producto, resenas ni valoraciones")))
    # A usable page always goes before one that is not, however late that came.
    page = F.struct(*[c for c in facts.columns if c != "url"])
    pages = facts.groupBy("url").agg(F.max_by(page, F.struct(F.col("motivo").isNull(), "fetched_at", "page_id")).alias("p"))
    j = listing.listing_snapshot(t.listing_entries).join(pages, "url", "left")
    ok = F.col("p").isNotNull() & F.col("p.motivo").isNull()
    ratings = ("total_opiniones", "total_resenas_con_texto", "valoracion_media", "porcentaje_recomendacion",
               "recomendaciones", "fuente_desglose")
    stars = F.struct(*[F.col(f"p.valoraciones.estrellas_{k}") for k in (5, 4, 3, 2, 1)])
    return j.select(
        "crawl_id", F.col("producto_id").alias("id"), "url",
        *[F.when(ok, F.coalesce(f"p.oferta.{new}", old)).alias(new)
          for new, old in (("nombre", "nombre"), ("sku", "sku"), ("precio", "precio_listado"))],
        F.when(ok, F.struct(*[F.col(f"p.valoraciones.{c}") for c in ratings], stars.alias("desglose_estrellas"))).alias("opiniones"),
        F.when(ok, F.col("p.resenas")).alias("resenas"),
        F.when(F.col("p").isNull(), "pagina no descargada").otherwise(F.col("p.motivo")).alias("error"))
