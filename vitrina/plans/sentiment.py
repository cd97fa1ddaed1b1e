"""Jobs: train and apply the review scorer; score pending reviews batch by batch."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import sentiment as ops
from vitrina.session import job_dir
from vitrina.sources.store import Merge, VersionedStore
from vitrina.sources.tables import Tables

SENTIMENT_COLUMNS = ("resena_id", "estrellas_predichas", "sentimiento", "confianza", "modelo")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def trained_scorer(spark: SparkSession, tables_dir: str, refit: bool = False) -> PipelineModel:
    """The saved scorer for a tables folder, trained (and saved) when missing."""
    path = os.path.join(job_dir(spark, "sentiment", tables_dir), "model")
    if refit or not _exists(spark, path):
        model = ops.train_scorer(Tables(spark, tables_dir).product_reviews)
        model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score_review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the scorer on rated reviews, score every review, report agreement."""
    root = job_dir(spark, "sentiment", tables_dir)
    reviews = Tables(spark, tables_dir).product_reviews
    model = trained_scorer(spark, tables_dir, refit=True)
    out = os.path.join(root, "scores")
    ops.score(model, reviews).write.mode("overwrite").parquet(out)
    scores = spark.read.parquet(out)
    ops.agreement(reviews, scores).write.mode("overwrite").parquet(os.path.join(root, "acuerdo"))
    return scores


def score_pending_reviews(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Score reviews without a stored sentiment and add them to the stored table.

    What is pending is read from the stored table as it stands, so reviews that
    arrive later are scored by the next run.  Each of ``batches`` parts is
    published on its own: a stopped run goes on with what is still unscored.
    Parts are cut like the store's buckets, so once the table lies in buckets a
    part rewrites only its own (``batches`` should divide their number).
    Returns the stored sentiments.
    """
    reviews = Tables(spark, tables_dir).product_reviews
    store = VersionedStore(spark, os.path.join(job_dir(spark, "pending_sentiment", tables_dir), "store"), tables_dir)
    stored = store.read("review_sentiments").select(*SENTIMENT_COLUMNS)
    # Parts share no review, so one comparison with the stored table serves them all.
    pending = (reviews.select("resena_id", "texto_resena", "pros", "contras",
                              F.pmod(F.xxhash64("resena_id"), F.lit(batches)).alias("parte"))
               .join(stored.select("resena_id"), "resena_id", "left_anti").persist(StorageLevel.DISK_ONLY))
    parts = sorted(r.parte for r in pending.select("parte").distinct().collect())
    model = trained_scorer(spark, tables_dir) if parts else None
    for part in parts:
        scored = ops.score(model, pending.where(F.col("parte") == part)).select(
            *[F.col(c).cast(stored.schema[c].dataType) for c in SENTIMENT_COLUMNS])
        store.publish({}, {"review_sentiments": Merge(scored, "resena_id")})
    pending.unpersist()
    return store.read("review_sentiments").select(*SENTIMENT_COLUMNS)
