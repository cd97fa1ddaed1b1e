"""Jobs: memory feature preparation, cluster profiles, k-means fits and the PCA map."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import clustering as cl
from vitrina.operators import features as fx
from vitrina.session import job_dir
from vitrina.sources.store import VersionedStore, upsert
from vitrina.sources.tables import CATEGORIES, MEMORY, Tables

FEATURES = fx.MEMORY_RECIPE.numeric


def _memory_rows(t: Tables) -> DataFrame:
    return fx.category_rows(t.catalog_products, t.memory_specs, t.gpu_specs, MEMORY)


def _imputed_memory(t: Tables) -> DataFrame:
    rows = _memory_rows(t)
    steps = fx.fit_steps(rows, fx.MEMORY_RECIPE, scale=False, encode=False)
    return fx.impute(rows, steps)


def impute_memory_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory feature rows with exact-median fills and the missing type labelled."""
    return _imputed_memory(Tables(spark, tables_dir))


# The memory modelling rows in SQL: catalog memory products with specs,
# numbers filled by exact medians, missing type labelled.
_BASE_SQL = """
base AS (SELECT p.producto_id, p.precio::DOUBLE AS precio, s.capacidad_gb::DOUBLE AS capacidad_gb,
                s.frecuencia_mhz::DOUBLE AS frecuencia_mhz, s.latencia_cl::DOUBLE AS latencia_cl,
                s.tipo_memoria
         FROM catalog_products p JOIN memory_specs s ON p.producto_id = s.producto_id
         WHERE p.categoria = 'memoria_ram'),
med AS (SELECT coalesce(median(precio), 0) AS m1, coalesce(median(capacidad_gb), 0) AS m2,
               coalesce(median(frecuencia_mhz), 0) AS m3, coalesce(median(latencia_cl), 0) AS m4
        FROM base),
imp AS (SELECT producto_id, coalesce(precio, m1) AS precio, coalesce(capacidad_gb, m2)
                 AS capacidad_gb, coalesce(frecuencia_mhz, m3) AS frecuencia_mhz,
               coalesce(latencia_cl, m4) AS latencia_cl,
               coalesce(tipo_memoria, 'Sin identificar') AS tipo_memoria
        FROM base, med)
"""

IMPUTE_MEMORY_FEATURES_SQL = f"WITH {_BASE_SQL} SELECT * FROM imp"


def one_hot_memory_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator per memory product and memory-type level, no level dropped."""
    rows = _memory_rows(Tables(spark, tables_dir))
    return fx.one_hot(rows, fx.fit_steps(rows, fx.MEMORY_RECIPE, scale=False))


ONE_HOT_MEMORY_TYPE_SQL = f"""
WITH {_BASE_SQL}, lv AS (SELECT DISTINCT tipo_memoria AS nivel FROM imp)
SELECT producto_id, nivel, CASE WHEN tipo_memoria = nivel THEN 1 ELSE 0 END AS valor
FROM imp, lv
"""


def standardize_memory_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of the four imputed memory features (population deviation)."""
    rows = _memory_rows(Tables(spark, tables_dir))
    steps = fx.fit_steps(rows, fx.MEMORY_RECIPE)
    return fx.standardize(rows, steps, {"precio": "z_precio", "capacidad_gb": "z_capacidad",
                                        "frecuencia_mhz": "z_frecuencia",
                                        "latencia_cl": "z_latencia"})


STANDARDIZE_MEMORY_FEATURES_SQL = f"""
WITH {_BASE_SQL},
st AS (SELECT avg(precio) a1, stddev_pop(precio) s1, avg(capacidad_gb) a2,
              stddev_pop(capacidad_gb) s2, avg(frecuencia_mhz) a3, stddev_pop(frecuencia_mhz) s3,
              avg(latencia_cl) a4, stddev_pop(latencia_cl) s4 FROM imp)
SELECT producto_id,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (precio - a1) / s1 END AS z_precio,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (capacidad_gb - a2) / s2 END AS z_capacidad,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (frecuencia_mhz - a3) / s3 END AS z_frecuencia,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (latencia_cl - a4) / s4 END AS z_latencia
FROM imp, st
"""


def _clustered_memory(t: Tables) -> DataFrame:
    return _imputed_memory(t).join(t.cluster_assignments.select("producto_id", "grupo"),
                                   "producto_id")


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and median imputed features of each stored memory cluster."""
    return cl.profile_medians(_clustered_memory(Tables(spark, tables_dir)), "grupo", FEATURES)


CLUSTER_PROFILES_SQL = f"""
WITH {_BASE_SQL}
SELECT c.grupo, count(*) AS tamano,
       round(median(precio)::DECIMAL(38,10), 2)::DOUBLE AS precio,
       round(median(capacidad_gb)::DECIMAL(38,10), 2)::DOUBLE AS capacidad_gb,
       round(median(frecuencia_mhz)::DECIMAL(38,10), 2)::DOUBLE AS frecuencia_mhz,
       round(median(latencia_cl)::DECIMAL(38,10), 2)::DOUBLE AS latencia_cl
FROM imp JOIN cluster_assignments c ON imp.producto_id = c.producto_id
GROUP BY c.grupo
"""


def cluster_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored memory clusters by memory type, zero-filled."""
    return cl.crosstab(_clustered_memory(Tables(spark, tables_dir)), "grupo", "tipo_memoria")


CLUSTER_CROSSTAB_SQL = f"""
WITH {_BASE_SQL},
j AS (SELECT c.grupo, imp.tipo_memoria FROM imp JOIN cluster_assignments c
      ON imp.producto_id = c.producto_id),
g AS (SELECT DISTINCT grupo FROM j), tt AS (SELECT DISTINCT tipo_memoria FROM j)
SELECT g.grupo, tt.tipo_memoria,
       (SELECT count(*) FROM j WHERE j.grupo = g.grupo AND j.tipo_memoria = tt.tipo_memoria)
         AS total
FROM g, tt
"""


def name_clusters_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name each stored memory cluster by the rank of its median price."""
    rows = _clustered_memory(Tables(spark, tables_dir))
    medians = rows.groupBy("grupo").agg(F.median("precio").alias("mediana_precio"))
    return cl.name_by_price(medians)


NAME_CLUSTERS_BY_PROFILE_SQL = f"""
WITH {_BASE_SQL},
m AS (SELECT c.grupo, median(precio) AS mediana_precio FROM imp JOIN cluster_assignments c
      ON imp.producto_id = c.producto_id GROUP BY c.grupo),
r AS (SELECT *, row_number() OVER (ORDER BY mediana_precio, grupo) AS r FROM m)
SELECT grupo, mediana_precio,
       CASE r WHEN 1 THEN 'RAM básica' WHEN 2 THEN 'DDR5 estándar'
              WHEN 3 THEN 'DDR5 de alta capacidad' ELSE 'grupo_' || grupo END AS nombre
FROM r
"""


def sweep_cluster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inertia and silhouette of k-means on the memory features for k = 2..8."""
    return cl.sweep_k(_memory_rows(Tables(spark, tables_dir)), fx.MEMORY_RECIPE)


def _category_rows(t: Tables, category: str) -> DataFrame:
    return fx.category_rows(t.catalog_products, t.memory_specs, t.gpu_specs, category)


def model_dir(spark: SparkSession, tables_dir: str, category: str) -> str:
    return os.path.join(job_dir(spark, "clusters", tables_dir), "models", category)


def fit_clusters(spark: SparkSession, tables_dir: str, n_init: int = cl.N_INIT) -> DataFrame:
    """Fit, name and save one k-means model per category; return the assignments."""
    t = Tables(spark, tables_dir)
    parts = []
    for category in CATEGORIES:
        rows = _category_rows(t, category)
        model, _ = cl.fit_kmeans(rows, fx.RECIPES[category], n_init=n_init)
        assigned = model.transform(rows)
        names = cl.cluster_names(assigned, category)
        path = model_dir(spark, tables_dir, category)
        cl.save_model(model, names, path)
        parts.append(cl.assign_with_saved(rows, path, category))
    return reduce(DataFrame.unionByName, parts)


def fit_product_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: recipe features, 3-group k-means, names, saved model, upserted table."""
    assignments = fit_clusters(spark, tables_dir)
    store = VersionedStore(spark, os.path.join(job_dir(spark, "clusters", tables_dir), "store"),
                           tables_dir)
    merged = upsert(store.read("cluster_assignments"), assignments, "producto_id")
    version = store.publish({"cluster_assignments": merged})
    return store.read("cluster_assignments", version)


def assign_saved_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload each category's saved model and assign every current product."""
    t = Tables(spark, tables_dir)
    parts = []
    for category in CATEGORIES:
        path = model_dir(spark, tables_dir, category)
        if not _exists(spark, os.path.join(path, "model")):
            fit_clusters(spark, tables_dir)
        parts.append(cl.assign_with_saved(_category_rows(t, category), path, category))
    return reduce(DataFrame.unionByName, parts)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def pca_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two principal coordinates per clustered product, with name, price and group."""
    t = Tables(spark, tables_dir)
    parts = []
    for category in CATEGORIES:
        rows = _category_rows(t, category).join(
            t.cluster_assignments.select("producto_id"), "producto_id", "left_semi")
        coords = cl.pca_coordinates(rows, fx.RECIPES[category])
        parts.append(coords.withColumn("categoria", F.lit(category)))
    info = t.catalog_products.select("producto_id", "nombre", "precio")
    groups = t.cluster_assignments.select("producto_id", "grupo", "nombre_grupo")
    return (reduce(DataFrame.unionByName, parts).join(info, "producto_id")
            .join(groups, "producto_id")
            .select("producto_id", "categoria", "nombre", "precio", "grupo", "nombre_grupo",
                    "pc1", "pc2"))
