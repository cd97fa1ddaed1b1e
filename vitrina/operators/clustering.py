"""Product clustering, cluster profiles and names, and the PCA map.

K-means and PCA come from MLlib; both aggregate over the data with tree
reductions and only bring centroids or a small covariance matrix to the
driver.  The fitted feature steps, the assembler and the k-means model form
one ``PipelineModel`` that is saved and reloaded to assign new products
without refitting.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.features import (FittedSteps, Recipe, features_statement, fit_steps)
from vitrina.sources.tables import GPU, MEMORY

# Memory cluster names by rising median price.
MEMORY_NAMES = ("RAM básica", "DDR5 estándar", "DDR5 de alta capacidad")
# Graphics-card names: the group missing most specs, then by rising price.
GPU_INCOMPLETE = "ficha_incompleta"
GPU_NAMES_BY_PRICE = ("gama_media", "alta_gama")
K = 3
SEED = 42
N_INIT = 10
# Independent k-means runs are submitted as concurrent Spark jobs (as MLlib's
# own model selection does with its ``parallelism`` setting).
PARALLEL_FITS = 8


def profile_medians(rows: DataFrame, group: str, features: tuple) -> DataFrame:
    """Group size and the exact median of each feature, rounded half up to 2 places."""
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("tamano"),
        *[F.round(F.median(c), 2).alias(c) for c in features])


def crosstab(rows: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """Counts for every (row level, column level) pair present, zero-filled.

    The two level sets are collected in one small aggregate and crossed with
    ``explode`` (no join of the data with itself).
    """
    counts = rows.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias("total"))
    grid = (rows.agg(F.collect_set(row_col).alias("a"), F.collect_set(col_col).alias("b"))
            .select(F.explode("a").alias(row_col), "b")
            .select(row_col, F.explode("b").alias(col_col)))
    return (grid.join(counts, [row_col, col_col], "left")
            .select(row_col, col_col, F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def name_by_price(medians: DataFrame, names=MEMORY_NAMES) -> DataFrame:
    """Name groups by the rank of their median price (ties by group id)."""
    order = Window.orderBy(F.col("mediana_precio").asc(), F.col("grupo").asc())
    ranked = medians.withColumn("r", F.row_number().over(order))
    name = F.concat(F.lit("grupo_"), F.col("grupo").cast("string"))
    for i, label in reversed(list(enumerate(names, start=1))):
        name = F.when(F.col("r") == i, F.lit(label)).otherwise(name)
    return ranked.select("grupo", "mediana_precio", name.alias("nombre"))


def assemble(df: DataFrame, steps: FittedSteps) -> tuple[SQLTransformer, VectorAssembler]:
    sql = SQLTransformer(statement=features_statement(steps))
    vec = VectorAssembler(inputCols=steps.feature_names(), outputCol="features")
    return sql, vec


def best_kmeans(feats: DataFrame, ks: Iterable[int], seed: int = SEED, n_init: int = N_INIT,
                max_iter: int = 50) -> dict[int, KMeansModel]:
    """For each k, the k-means model of lowest inertia among ``n_init`` starts on cached features."""
    def run(job):
        k, i = job
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, initMode="k-means||",
                       featuresCol="features", predictionCol="grupo").fit(feats)
        return k, model.summary.trainingCost, i, model

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        fits = list(pool.map(run, product(ks, range(n_init))))
    return {k: min((fit for fit in fits if fit[0] == k), key=lambda fit: fit[:3])[3] for k, *_ in fits}


def fit_kmeans(rows: DataFrame, recipe: Recipe, k: int = K, seed: int = SEED,
               n_init: int = N_INIT, max_iter: int = 50) -> tuple[PipelineModel, float]:
    """Best of ``n_init`` k-means runs (lowest inertia) on the recipe's features."""
    steps = fit_steps(rows, recipe)
    sql, vec = assemble(rows, steps)
    feats = vec.transform(sql.transform(rows)).select("features").persist()
    try:
        best = best_kmeans(feats, [k], seed, n_init, max_iter)[k]
    finally:
        feats.unpersist()
    return PipelineModel(stages=[sql, vec, best]), best.summary.trainingCost


def sweep_k(rows: DataFrame, recipe: Recipe, ks=range(2, 9), seed: int = SEED, n_init: int = N_INIT) -> DataFrame:
    """Inertia and mean silhouette for each k, of the best of ``n_init`` starts.

    The silhouette is MLlib's, with squared Euclidean distance, computed
    exactly over all rows in linear time; the plain Euclidean form needs
    every pair of points and is not computed.
    """
    steps = fit_steps(rows, recipe)
    sql, vec = assemble(rows, steps)
    feats = vec.transform(sql.transform(rows)).select("features").persist()
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="grupo",
                                    distanceMeasure="squaredEuclidean")
    try:
        out = [(k, float(model.summary.trainingCost), float(evaluator.evaluate(model.transform(feats))))
               for k, model in best_kmeans(feats, ks, seed, n_init).items()]
    finally:
        feats.unpersist()
    return rows.sparkSession.createDataFrame(
        out, "k int, inercia double, silueta_cuadratica double")


def cluster_names(assigned: DataFrame, category: str) -> DataFrame:
    """A name per fitted group from its profile (small: one row per group)."""
    prof = assigned.groupBy("grupo").agg(
        F.median("precio").alias("mediana_precio"),
        *([F.avg(sum(F.col(c) for c in assigned.columns if c.startswith("__falta_")))
           .alias("faltan")] if category == GPU else []))
    if category == MEMORY:
        return name_by_price(prof).select("grupo", F.col("nombre").alias("nombre_grupo"))
    worst = Window.orderBy(F.col("faltan").desc(), F.col("grupo"))
    ranked = prof.withColumn("w", F.row_number().over(worst))
    by_price = Window.partitionBy((F.col("w") == 1)).orderBy("mediana_precio", "grupo")
    ranked = ranked.withColumn("p", F.row_number().over(by_price))
    name = F.when(F.col("w") == 1, F.lit(GPU_INCOMPLETE))
    for i, label in enumerate(GPU_NAMES_BY_PRICE, start=1):
        name = name.when(F.col("p") == i, F.lit(label))
    name = name.otherwise(F.concat(F.lit("grupo_"), F.col("grupo").cast("string")))
    return ranked.select("grupo", name.alias("nombre_grupo"))


def save_model(model: PipelineModel, names: DataFrame, path: str) -> None:
    model.write().overwrite().save(os.path.join(path, "model"))
    names.write.mode("overwrite").parquet(os.path.join(path, "names"))


def assign_with_saved(rows: DataFrame, path: str, category: str) -> DataFrame:
    """Reload a saved model and its names and assign every row, without refitting."""
    model = PipelineModel.load(os.path.join(path, "model"))
    names = rows.sparkSession.read.parquet(os.path.join(path, "names"))
    return (model.transform(rows).select("producto_id", F.lit(category).alias("categoria"),
                                         F.col("grupo").cast("int"))
            .join(F.broadcast(names), "grupo", "left")
            .select("producto_id", "categoria", "grupo", "nombre_grupo"))


def pca_coordinates(rows: DataFrame, recipe: Recipe, k: int = 2) -> DataFrame:
    """Two principal coordinates per row, 4 places, each component's sign fixed.

    Every feature is standardized (so centred) before MLlib's PCA; each
    component is flipped so that its largest-magnitude loading is positive.
    """
    steps = fit_steps(rows, Recipe(recipe.category, recipe.numeric, (),
                                   scale_one_hot=True))
    sql, vec = assemble(rows, steps)
    feats = vec.transform(sql.transform(rows))
    pc = PCA(k=k, inputCol="features", outputCol="pca").fit(feats).pc.toArray()
    signs = []
    for j in range(pc.shape[1]):
        col = pc[:, j]
        big = max(range(len(col)), key=lambda i: abs(col[i]))
        signs.append(1.0 if col[big] >= 0 else -1.0)
    names = steps.feature_names()
    arr = vector_to_array(F.col("features"))
    coords = []
    for j in range(pc.shape[1]):
        expr = sum((arr[i] * float(pc[i, j] * signs[j]) for i in range(len(names))), F.lit(0.0))
        coords.append(F.round(expr, 4).alias(f"pc{j + 1}"))
    return feats.select("producto_id", *coords)
