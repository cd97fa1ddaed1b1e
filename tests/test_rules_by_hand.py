"""Rules of the cleaning, extraction and loading jobs on rows written for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vitrina.functions.encoding import repair_encoding
from vitrina.functions.memory import title_capacity, title_frequency
from vitrina.operators import catalog, features
from vitrina.plans import sentiment


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "nombre string").select(column.alias("x")).first().x


@pytest.mark.parametrize("broken, right", [  # deliberately mis-encoded, made up for the test
    ("SeÃ±or rÃ¡pido", "Señor rápido"), ("Señor rÃ¡pido", "Señor rápido"), ("sin fallos", "sin fallos"), (None, None)])
def test_repair_encoding(spark, broken, right):
    assert one(spark, broken, repair_encoding(F.col("nombre"))) == right


@pytest.mark.parametrize("title, mhz, gb", [
    ("Kit DDR5 6000MHz 2x16GB CL30", 6000, 32.0), ("DDR4 3200 MHz 8 GB", 3200, 8.0), ("Memoria 700MHz 7GB", None, None),
    ("DDR5/5600/32GB", 5600, 32.0), (None, None, None)])
def test_numbers_read_from_titles(spark, title, mhz, gb):
    assert one(spark, title, title_frequency("nombre")) == mhz
    assert one(spark, title, title_capacity("nombre")) == gb


def pages(spark, *html, pad=0):
    return spark.createDataFrame([(i, f"u{i}", 200, h + " " * pad) for i, h in enumerate(html)],
                                 "page_id long, url string, status int, html string")


def test_brand_means_round_from_the_exact_value(spark):
    prices = [("a", "1.00")] * 1_000_002 + [("a", "2.00")] * 5_000
    rows = spark.createDataFrame(prices, "marca string, precio string").withColumn("precio", F.col("precio").cast("decimal(10,2)"))
    assert catalog.brand_price_stats(rows).first().precio_medio == 1.0


def test_many_memory_types(spark):
    rows = spark.range(1200).select(F.concat(F.lit("t"), F.col("id")).alias("tipo_memoria"))
    assert len(features.fit_levels(rows)) == 1200


def test_reviews_that_arrive_later_are_scored(spark, sf001, tmp_path):
    for name in ("product_reviews", "review_sentiments"):
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "product_reviews":
            later = df.limit(30).withColumn("resena_id", F.concat(F.lit("nueva_"), "resena_id")).cache()
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    sentiment.score_pending_reviews(spark, str(tmp_path))
    later.write.mode("append").parquet(str(tmp_path / "product_reviews.parquet"))
    scored = sentiment.score_pending_reviews(spark, str(tmp_path))
    reviews = spark.read.parquet(str(tmp_path / "product_reviews.parquet"))
    assert reviews.join(scored, "resena_id", "left_anti").count() == 0


def test_all_batches_share_one_comparison_with_the_stored_sentiments(spark, tmp_path, monkeypatch):
    made = [(f"r{i}", 1.0 + i % 5, ["malo", "flojo", "normal", "bueno", "genial"][i % 5], None, "x") for i in range(60)]
    spark.createDataFrame(made, "resena_id string, valoracion double, texto_resena string, pros string, contras string").write.parquet(
        str(tmp_path / "product_reviews.parquet"))
    spark.createDataFrame([("r7", 1, "negativo", 0.5, "m")], (
        "resena_id string, estrellas_predichas int, sentimiento string, confianza double, modelo string")).write.parquet(
        str(tmp_path / "review_sentiments.parquet"))
    frames, compared = type(spark.range(1)), []
    join = frames.join

    def counted(self, other, on=None, how=None):
        compared.extend([how] if how == "left_anti" else [])
        return join(self, other, on, how)

    monkeypatch.setattr(frames, "join", counted)
    found = {r.resena_id: r for r in sentiment.score_pending_reviews(spark, str(tmp_path)).collect()}
    assert len(compared) == 1
    assert set(found) == {row[0] for row in made} and found["r7"].modelo == "m"
    assert all(found[row[0]].estrellas_predichas == row[1] for row in made if row[0] != "r7")
