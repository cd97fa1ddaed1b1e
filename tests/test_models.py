"""Fitted models: planted clusters are recovered, a reloaded model agrees, PCA matches numpy."""

from __future__ import annotations

import os
import random
import tempfile
import time

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vitrina.operators import clustering as cl
from vitrina.operators import features as fx
from vitrina.operators import sentiment
from vitrina.operators.text_stats import label_by_rating
from vitrina.sources.tables import MEMORY


def _planted(spark):
    rng = random.Random(3)
    centers = {0: (40.0, 8, 3200, 16, "DDR4"), 1: (120.0, 32, 6000, 30, "DDR5"),
               2: (400.0, 128, 6400, 32, "DDR5")}
    rows = []
    for g, (price, cap, mhz, cl_, kind) in centers.items():
        for i in range(30):
            rows.append((f"ram_{g}{i:03d}", price * rng.uniform(0.95, 1.05), float(cap),
                         float(mhz + rng.randint(-50, 50)), float(cl_), kind, g))
    rows.append(("ram_9999", None, None, 3200.0, None, None, 0))  # missing values on purpose
    return spark.createDataFrame(rows, "producto_id string, precio double, capacidad_gb double, "
                                       "frecuencia_mhz double, latencia_cl double, "
                                       "tipo_memoria string, planted int")


def test_planted_clusters_are_recovered_and_reload_agrees(spark):
    rows = _planted(spark)
    model, cost = cl.fit_kmeans(rows.drop("planted"), fx.MEMORY_RECIPE, n_init=4)
    assert cost >= 0
    assigned = model.transform(rows).select("producto_id", "planted", "grupo")
    pairs = {(r.planted, r.grupo) for r in assigned.where("producto_id <> 'ram_9999'").collect()}
    # Every planted group maps to exactly one fitted group, and the map is one-to-one.
    assert len(pairs) == 3 and len({g for _, g in pairs}) == 3
    names = cl.cluster_names(model.transform(rows), MEMORY)
    path = tempfile.mkdtemp(prefix="vitrina-model-")
    cl.save_model(model, names, path)
    again = cl.assign_with_saved(rows.drop("planted"), path, MEMORY)
    got = {r.producto_id: r.grupo for r in again.collect()}
    assert got == {r.producto_id: r.grupo for r in assigned.collect()}
    by_name = {r.nombre_grupo for r in again.collect()}
    assert by_name == {"RAM básica", "DDR5 estándar", "DDR5 de alta capacidad"}


def test_pca_matches_numpy(spark, sf001):
    products = spark.read.parquet(os.path.join(sf001, "catalog_products.parquet"))
    specs = spark.read.parquet(os.path.join(sf001, "memory_specs.parquet"))
    rows = fx.category_rows(products, specs, specs, MEMORY)
    got = {r.producto_id: (r.pc1, r.pc2)
           for r in cl.pca_coordinates(rows, fx.MEMORY_RECIPE).collect()}

    cat = pq.read_table(os.path.join(sf001, "catalog_products.parquet")).to_pandas()
    spec = pq.read_table(os.path.join(sf001, "memory_specs.parquet")).to_pandas()
    df = cat[cat.categoria == MEMORY][["producto_id", "precio"]].merge(spec, on="producto_id")
    cols = ["precio", "capacidad_gb", "frecuencia_mhz", "latencia_cl"]
    x = df[cols].astype(float)
    x = x.fillna(x.median()).fillna(0.0)
    kinds = df.tipo_memoria.fillna("Sin identificar")
    levels = sorted(kinds.unique())
    onehot = np.stack([(kinds == lv).astype(float).to_numpy() for lv in levels], axis=1)
    m = np.concatenate([x.to_numpy(), onehot], axis=1)
    sd = m.std(axis=0)
    z = np.where(sd > 0, (m - m.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] *= -1
    want = dict(zip(df.producto_id, np.round(z @ top, 4).tolist()))
    assert set(got) == set(want)
    for pid, (a, b) in got.items():
        assert abs(a - want[pid][0]) < 2e-4 and abs(b - want[pid][1]) < 2e-4


def test_scorer_learns_from_ratings(spark):
    # Made-up reviews: clearly positive and clearly negative wording.
    good = ["excelente rendimiento muy rapida", "funciona perfecta excelente compra",
            "rapida estable excelente"]
    bad = ["fallo terrible devuelta", "no funciona fallo pantallazos", "terrible calidad fallo"]
    rows = [(f"ram_0001_{i}", "ram_0001", 5.0 if i % 2 == 0 else 1.0,
             (good if i % 2 == 0 else bad)[i % 3], None, None) for i in range(60)]
    reviews = spark.createDataFrame(rows, "resena_id string, producto_id string, "
                                          "valoracion double, texto_resena string, pros string, "
                                          "contras string")
    model = sentiment.train_scorer(reviews)
    test = spark.createDataFrame(
        [("a", "ram_0002", None, "excelente y rapida", None, None),
         ("b", "ram_0002", None, "terrible fallo", None, None),
         ("c", "ram_0002", None, "", None, None)],
        "resena_id string, producto_id string, valoracion double, texto_resena string, "
        "pros string, contras string")
    got = {r.resena_id: r for r in sentiment.score(model, test).collect()}
    assert got["a"].sentimiento == "positivo" and got["b"].sentimiento == "negativo"
    assert all(0 <= float(r.confianza) <= 1 and 1 <= r.estrellas_predichas <= 5
               for r in got.values())
    report = sentiment.agreement(reviews, sentiment.score(model, reviews))
    assert {r.clase: r.porcentaje for r in report.collect()} == {"negativo": 100.0,
                                                                 "positivo": 100.0}


def test_scorer_splits_texts_into_words_fast(spark):
    made = [(5.0, "¡Óptimo! Va a 3200MHz, año-luz", None, "x"), (1.0, "K\u212Ailo; e", "Ñu", "çava 7 10")]
    rated = spark.createDataFrame(made, "valoracion double, texto_resena string, pros string, contras string")
    tokenizer = sentiment.train_scorer(rated).stages[0]
    found = tokenizer.transform(sentiment.review_text(rated)).select("tokens").collect()
    assert [r.tokens for r in found] == [["óptimo", "va", "3200mhz", "año", "luz"], ["kkilo", "ñu", "ava", "10"]]

    texts = spark.range(0, 120_000, 1, 4).select(F.concat_ws(
        " ", "id", F.lit("Funciona perfectamente desde el primer día. " * 6)).alias("texto_modelo")).cache()
    texts.count()

    def seconds(df):
        runs = []
        for _ in range(3):
            start = time.perf_counter()
            df.write.format("noop").mode("overwrite").save()
            runs.append(time.perf_counter() - start)
        return min(runs)

    assert seconds(tokenizer.transform(texts)) < 3 * seconds(texts.select(F.split(F.lower("texto_modelo"), "[ .]+")))


def test_scorer_held_out_agreement(spark, sf001):
    reviews = spark.read.parquet(os.path.join(sf001, "product_reviews.parquet"))
    fold = F.pmod(F.xxhash64("resena_id"), F.lit(5))
    train, held = reviews.where(fold != 0), reviews.where(fold == 0)
    model = sentiment.train_scorer(train)
    scored = (sentiment.score(model, held).join(held.where(F.col("valoracion").isNotNull()),
                                                "resena_id")
              .withColumn("clase", label_by_rating(F.col("valoracion"), "validation")))
    recall = {r.clase: r.a / r.t for r in scored.groupBy("clase").agg(
        F.count_if(F.col("clase") == F.col("sentimiento")).alias("a"),
        F.count(F.lit(1)).alias("t")).collect()}
    # Three classes: guessing would give a mean recall of about one third.
    assert sum(recall.values()) / len(recall) > 0.5
