"""Load on arrival: snapshot files stream in, wait for their counterpart, and are loaded.

A memory crawl arrives as two files, its listing and its details, in either
order.  The stream's state remembers what has arrived of each crawl; when both
files are there, the crawl is loaded.  A graphics-card dataset is loaded on its
own.  Every file gets a status.  The checkpoint records which files were read,
so a restart resumes after the last committed batch and a replay changes
nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.plans.loads import load_into
from vitrina.session import job_dir
from vitrina.sources.store import VersionedStore
from vitrina.sources.tables import Tables
from vitrina.streaming.arrivals import route_keys
from vitrina.streaming.jobs import file_stream

# The snapshot files of a batch of data, each a column of the stream's state.
KINDS = ("listado", "detalle", "graficas")
WAITING = {"listado": "falta el detalle", "detalle": "falta el listado"}


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl or dataset file (``lote``), the object keys that have arrived so far."""
    sources = {"listado": ("listing_entries", F.col("crawl_id").cast("string")),
               "detalle": ("detail_records", F.col("crawl_id").cast("string")), "graficas": ("gpu_records", F.col("source_key"))}
    events = None
    for kind, (table, batch) in sources.items():
        own = file_stream(spark, tables_dir, table).select(
            batch.alias("lote"), *[(F.col("source_key") if k == kind else F.lit(None).cast("string")).alias(k) for k in KINDS])
        events = own if events is None else events.unionByName(own)
    return events.groupBy("lote").agg(*[F.max(k).alias(k) for k in KINDS])


def judged(arrived: DataFrame) -> DataFrame:
    """One row per arrived file: its routing, and whether its batch can be loaded.

    A batch is loaded when the file that triggers a load is there, and for a
    memory crawl the listing too.
    """
    files = arrived.select("lote", *KINDS, F.explode(F.array(*[
        F.struct(F.lit(k).alias("tipo"), F.col(k).alias("source_key")) for k in KINDS])).alias("f")).select(
            "lote", *KINDS, "f.*").where(F.col("source_key").isNotNull())
    routed = route_keys(files.select("source_key").distinct())
    files = files.join(routed, "source_key")
    ready = F.col("dispara_carga") & (F.col("graficas").isNotNull() | F.col("listado").isNotNull())
    batches = files.groupBy("lote").agg(F.max(ready).alias("listo"))
    waits = F.create_map(*[F.lit(x) for pair in WAITING.items() for x in pair])[F.col("tipo")]
    taken = F.col("estado") == "aceptado"
    alone = F.col("listado").isNull() | F.col("detalle").isNull()
    return files.join(batches, "lote").select(
        "lote", "source_key", "tipo", "zona", "categoria",
        F.when(taken & F.col("listo"), "cargado").when(taken & alone & waits.isNotNull(), "en espera")
        .otherwise(F.col("estado")).alias("estado"),
        F.when(taken & ~F.col("listo") & alone, waits).otherwise(F.col("motivo")).alias("motivo"), "dispara_carga")


def ingest_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw snapshot files as they arrive; one status row per file.

    The status is ``cargado`` (with the store version), ``en espera`` (for the
    other file of its crawl), ``aceptado`` (known, but loads nothing) or
    ``omitido``.  Values for which rows were rejected stand in the store's table
    ``rechazados``.
    """
    root = job_dir(spark, "ingest_on_arrival", tables_dir)
    tables, status_path = Tables(spark, tables_dir), os.path.join(root, "status")
    store = VersionedStore(spark, os.path.join(root, "store"), tables_dir)

    def handle(changed: DataFrame, batch_id: int) -> None:
        files_path = os.path.join(root, "files", str(batch_id))
        judged(changed).write.mode("overwrite").parquet(files_path)
        files = spark.read.parquet(files_path)
        loaded = files.where("estado = 'cargado'")
        version = None
        if not loaded.isEmpty():
            crawls = loaded.where("tipo <> 'graficas'").select(F.col("lote").cast("long").alias("crawl_id")).distinct()
            datasets = loaded.where("tipo = 'graficas'").select("source_key")
            version, _ = load_into(
                store, tables.listing_entries.join(crawls, "crawl_id", "left_semi"),
                tables.detail_records.join(crawls, "crawl_id", "left_semi"),
                tables.gpu_records.join(datasets, "source_key", "left_semi"), os.path.join(root, "staging"))
        (files.drop("lote", "tipo").withColumns({
            "version": F.when(F.col("estado") == "cargado", F.lit(version)).cast("int")})
         .write.mode("overwrite").parquet(os.path.join(status_path, f"entrega={batch_id}")))

    query = (arrivals(spark, tables_dir).writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    status = spark.read.parquet(status_path)
    return status.groupBy("source_key").agg(
        F.max_by(F.struct(*[c for c in status.columns if c not in ("source_key", "entrega")]), "entrega").alias("s")
    ).select("source_key", "s.*")
