"""Structured Streaming jobs with checkpoints: running counts, listing snapshots, answers.

Each job reads a Parquet folder as a file stream, keeps its state in the
checkpoint under the shared folder and writes through ``foreachBatch`` into
a table it owns.  A restart resumes from the checkpoint; a file already
processed is never read again, so a replay changes nothing.  Runs use
``availableNow`` triggers: process what has arrived, then stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import listing as listing_ops
from vitrina.operators import reports
from vitrina.session import job_dir
from vitrina.sources.tables import Tables


def file_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream, in arrival order.

    ``<folder>/<table>.parquet`` may be one file or a folder that files keep
    arriving in; each file is read once, in order of arrival.  A micro-batch
    takes all files that have arrived, or at most ``max_files``.
    """
    path = os.path.join(folder, f"{table}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", "*.parquet").parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def review_counts(spark: SparkSession, reviews: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running review count, rated count and mean rating per product.

    The sums live in the streaming state store (keyed by product, spread
    over the shuffle partitions); each batch writes the changed products'
    totals, and the result table keeps the latest row per product.
    """
    agg = (reviews.groupBy("producto_id")
           .agg(F.count(F.lit(1)).alias("resenas"), F.count("valoracion").alias("valoradas"),
                F.sum(F.col("valoracion").cast("double")).alias("suma")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("lote", F.lit(batch_id)).write.mode("append").parquet(out)

    _run(agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(merge).trigger(availableNow=True).start())
    latest = (spark.read.parquet(out).groupBy("producto_id")
              .agg(F.max_by(F.struct("resenas", "valoradas", "suma"), "lote").alias("r")))
    return latest.select("producto_id", F.col("r.resenas").alias("resenas"),
                         F.col("r.valoradas").alias("valoradas"),
                         (F.col("r.suma") / F.col("r.valoradas")).alias("valoracion_media"))


def stream_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running review count and mean rating per product over the review stream."""
    root = job_dir(spark, "stream_review_counts", tables_dir)
    stream = file_stream(spark, tables_dir, "product_reviews")
    return review_counts(spark, stream, os.path.join(root, "out"),
                         os.path.join(root, "checkpoint"))


STREAM_REVIEW_COUNTS_SQL = """
SELECT producto_id, count(*) AS resenas, count(valoracion) AS valoradas,
       avg(valoracion::DOUBLE) AS valoracion_media
FROM product_reviews GROUP BY producto_id
"""


def listing_snapshots(spark: SparkSession, cards: DataFrame, out: str,
                      checkpoint: str) -> DataFrame:
    """Per-crawl deduplicated snapshot kept current as listing cards stream in.

    The state holds, per (crawl, url), the first card by page then position
    (a struct minimum, so arrival order and exact repeats do not matter).
    """
    key = listing_ops.listing_order("nombre", "precio_listado")
    best = (cards.where(listing_ops.has_url(F.col("url")))
            .groupBy("crawl_id", "url").agg(F.min(key).alias("k")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("lote", F.lit(batch_id)).write.mode("append").parquet(out)

    _run(best.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(merge).trigger(availableNow=True).start())
    latest = (spark.read.parquet(out).groupBy("crawl_id", "url")
              .agg(F.max_by("k", "lote").alias("k")))
    return latest.select("crawl_id", "url", F.col("k.pagina_origen").alias("pagina_origen"),
                         F.col("k.posicion_listado").alias("posicion_listado"),
                         F.col("k.nombre").alias("nombre"),
                         F.col("k.precio_listado").alias("precio_listado"))


def stream_listing_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-crawl deduplicated listing snapshot over the listing-card stream."""
    root = job_dir(spark, "stream_listing_snapshots", tables_dir)
    stream = file_stream(spark, tables_dir, "listing_entries")
    return listing_snapshots(spark, stream, os.path.join(root, "out"),
                             os.path.join(root, "checkpoint"))


STREAM_LISTING_SNAPSHOTS_SQL = """
SELECT crawl_id, url, pagina_origen, posicion_listado, nombre, precio_listado FROM (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY pagina_origen,
            posicion_listado NULLS LAST, nombre NULLS FIRST, precio_listado NULLS FIRST) AS n
  FROM listing_entries WHERE url IS NOT NULL AND url <> '') WHERE n = 1
"""


def stream_question_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer product questions as they arrive, with the batch routing and templates.

    The per-product context (report, keywords, alternatives) is computed
    once per micro-batch from the stored tables and joined to the batch's
    questions; answers are appended to the output table.
    """
    root = job_dir(spark, "stream_question_answers", tables_dir)
    out = os.path.join(root, "out")
    t = Tables(spark, tables_dir)
    questions = file_stream(spark, tables_dir, "product_questions")

    def answer(batch: DataFrame, batch_id: int) -> None:
        scored = reports.scored_reviews(t.product_reviews, t.review_sentiments)
        (reports.answer_questions(batch, t.catalog_products, t.cluster_assignments, scored)
         .withColumn("lote", F.lit(batch_id)).write.mode("append").parquet(out))

    _run(questions.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
         .foreachBatch(answer).trigger(availableNow=True).start())
    answers = spark.read.parquet(out)
    return (answers.groupBy("question_id").agg(F.max_by(F.struct(*[
        c for c in answers.columns if c not in ("question_id", "lote")]), "lote").alias("a"))
        .select("question_id", "a.*"))
