"""Streaming jobs: a restart after new files arrive equals one batch run over all of them."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.oracle import compare
from vitrina.plans import streams
from vitrina.streaming import jobs


def _split_table(src_dir: str, table: str, dst_dir: str, parts: int):
    """Copy a table as a folder of ``parts`` files; return the file paths in order."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder)
    step = (data.num_rows + parts - 1) // parts
    staged = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"{table}-{i}.tmp")
        pq.write_table(data.slice(i * step, step), path)
        staged.append((path, os.path.join(folder, f"part-{i}.parquet")))
    return staged


def test_review_counts_resume_after_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="vitrina-stream-")
    tables = os.path.join(work, "tables")
    os.makedirs(tables)
    staged = _split_table(odd, "product_reviews", tables, 3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    shutil.move(*staged[0])
    first = jobs.review_counts(spark, jobs.file_stream(spark, tables, "product_reviews"), out, ckpt)
    assert first.count() > 0
    for src, dst in staged[1:]:
        shutil.move(src, dst)
    resumed = jobs.review_counts(spark, jobs.file_stream(spark, tables, "product_reviews"), out,
                                 ckpt)
    again = jobs.review_counts(spark, jobs.file_stream(spark, tables, "product_reviews"), out, ckpt)
    batch = (spark.read.parquet(os.path.join(tables, "product_reviews.parquet"))
             .groupBy("producto_id")
             .agg(F.count(F.lit(1)).alias("resenas"), F.count("valoracion").alias("valoradas"),
                  F.avg(F.col("valoracion").cast("double")).alias("valoracion_media")))
    key = "producto_id"
    assert sorted(map(tuple, resumed.orderBy(key).collect())) == \
        sorted(map(tuple, batch.orderBy(key).collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, resumed.collect()))


def test_listing_snapshots_stream_equals_batch(spark, odd):
    compare(streams.stream_listing_snapshots(spark, odd), odd,
            streams.STREAM_LISTING_SNAPSHOTS_SQL)
