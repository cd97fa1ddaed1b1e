"""Jobs: price and spec profiles, quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import WS_CLASS
from vitrina.operators import profiles as ops
from vitrina.operators import quality
from vitrina.sources.tables import MEMORY, Tables


def describe_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of price per category."""
    return ops.describe(Tables(spark, tables_dir).catalog_products, "categoria", F.col("precio"))


DESCRIBE_PRICES_SQL = """
SELECT categoria, count(precio) AS cantidad, avg(precio::DOUBLE) AS media,
       stddev_samp(precio::DOUBLE) AS desviacion, min(precio::DOUBLE) AS minimo,
       quantile_cont(precio::DOUBLE, 0.25) AS q25, quantile_cont(precio::DOUBLE, 0.5) AS mediana,
       quantile_cont(precio::DOUBLE, 0.75) AS q75, max(precio::DOUBLE) AS maximo
FROM catalog_products GROUP BY categoria
"""


def approx_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles per category, for very large catalogs."""
    return ops.approx_quartiles(Tables(spark, tables_dir).catalog_products, "categoria",
                                F.col("precio"))


def approx_review_text_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct review texts per category."""
    return ops.approx_distinct_texts(Tables(spark, tables_dir).product_reviews)


def memory_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each memory type, nulls labelled."""
    return ops.value_counts(Tables(spark, tables_dir).memory_specs, "tipo_memoria",
                            "Sin identificar")


MEMORY_TYPE_COUNTS_SQL = """
SELECT coalesce(tipo_memoria, 'Sin identificar') AS tipo_memoria, count(*) AS total
FROM memory_specs GROUP BY 1
"""


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width price bins per category, zero-filled."""
    return ops.histogram(Tables(spark, tables_dir).catalog_products, "categoria",
                         F.col("precio"), 30)


PRICE_HISTOGRAM_SQL = """
WITH s AS (SELECT categoria, min(precio::DOUBLE) AS lo, max(precio::DOUBLE) AS hi
           FROM catalog_products GROUP BY 1),
b AS (SELECT s.categoria, s.lo, s.hi, (s.hi - s.lo) / 30 AS w, g.bin
      FROM s, range(30) g(bin)),
c AS (SELECT b.categoria, b.bin, count(p.precio) AS total
      FROM b LEFT JOIN catalog_products p ON p.categoria = b.categoria AND (
        (b.hi = b.lo AND b.bin = 0) OR
        (b.hi > b.lo AND p.precio::DOUBLE >= b.lo + b.bin * b.w AND
         (p.precio::DOUBLE < b.lo + (b.bin + 1) * b.w OR b.bin = 29)))
      GROUP BY 1, 2)
SELECT b.categoria, b.bin::INTEGER AS bin, b.lo + b.bin * b.w AS desde,
       b.lo + b.bin * b.w + b.w AS hasta, c.total::BIGINT AS total
FROM b JOIN c ON b.categoria = c.categoria AND b.bin = c.bin
"""


def price_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of memory prices on a 200-point grid."""
    products = Tables(spark, tables_dir).catalog_products
    return ops.kernel_density(products.where(F.col("categoria") == MEMORY), F.col("precio"), 200)


PRICE_DENSITY_SQL = """
WITH v AS (SELECT precio::DOUBLE AS v FROM catalog_products WHERE categoria = 'memoria_ram'),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
h AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi FROM s),
g AS (SELECT i, h.n, h.h, (h.lo - 3 * h.h) + i * ((h.hi + 3 * h.h) - (h.lo - 3 * h.h)) / 199 AS x
      FROM h, range(200) r(i))
SELECT g.i::INTEGER AS i, g.x,
       sum(exp(-0.5 * pow((g.x - v.v) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS densidad
FROM g, v GROUP BY g.i, g.x, g.n, g.h
"""


def percentile_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory products priced at or below the 99th price percentile."""
    products = Tables(spark, tables_dir).catalog_products.where(F.col("categoria") == MEMORY)
    return ops.percentile_trim(products, "categoria", "precio", 0.99).select(
        "producto_id", "precio")


PERCENTILE_TRIM_SQL = """
WITH c AS (SELECT quantile_cont(precio::DOUBLE, 0.99) AS corte FROM catalog_products
           WHERE categoria = 'memoria_ram')
SELECT producto_id, precio FROM catalog_products, c
WHERE categoria = 'memoria_ram' AND precio::DOUBLE <= c.corte
"""


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products outside 1.5 interquartile ranges of their category's prices."""
    products = Tables(spark, tables_dir).catalog_products
    return ops.iqr_outliers(products, "categoria", "precio", "producto_id").select(
        "producto_id", "categoria", "precio", "lado", "rank")


PRICE_OUTLIERS_SQL = """
WITH q AS (SELECT categoria, quantile_cont(precio::DOUBLE, 0.25) AS q1,
                  quantile_cont(precio::DOUBLE, 0.75) AS q3
           FROM catalog_products GROUP BY 1),
o AS (SELECT p.producto_id, p.categoria, p.precio,
             CASE WHEN p.precio::DOUBLE > q.q3 + 1.5 * (q.q3 - q.q1) THEN 'alto'
                  WHEN p.precio::DOUBLE < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'bajo' END AS lado
      FROM catalog_products p JOIN q ON p.categoria = q.categoria)
SELECT producto_id, categoria, precio, lado,
       row_number() OVER (PARTITION BY categoria ORDER BY precio DESC, producto_id)::INTEGER
         AS rank
FROM o WHERE lado IS NOT NULL
"""


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and percent per column of the memory spec table, worst first."""
    return ops.null_profile(Tables(spark, tables_dir).memory_specs)


_SPEC_COLUMNS = ("producto_id", "tipo_memoria", "capacidad_gb", "kit", "num_modulos",
                 "capacidad_por_modulo_gb", "frecuencia_mhz", "latencia_cl", "voltaje", "diseno",
                 "compatibilidad", "color", "disipador", "fuente")
NULL_PROFILE_SQL = """
WITH n AS ({}),
r AS (SELECT count(*) AS filas FROM memory_specs)
SELECT columna, nulos, round(100.0 * nulos / filas, 2) AS porcentaje,
       row_number() OVER (ORDER BY nulos DESC, columna)::INTEGER AS rank
FROM n, r
""".format(" UNION ALL ".join(
    f"SELECT '{c}' AS columna, count(*) FILTER (WHERE {c} IS NULL) AS nulos FROM memory_specs"
    for c in _SPEC_COLUMNS))


def review_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written feedback per category."""
    return ops.review_coverage(Tables(spark, tables_dir).product_reviews)


_TRIMMED_TEXT = f"regexp_replace(texto_resena, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"
REVIEW_COVERAGE_SQL = f"""
SELECT categoria, count(*) AS resenas, count(DISTINCT producto_id) AS productos,
       count(*) / count(DISTINCT producto_id) AS por_producto,
       100.0 * count(pros) / count(*) AS pct_pros, 100.0 * count(contras) / count(*) AS pct_contras,
       count(*) FILTER (WHERE length(t) = 0) AS vacias, avg(length(t)) AS longitud_media
FROM (SELECT CASE WHEN starts_with(producto_id, 'ram_') THEN 'memoria_ram'
                  WHEN starts_with(producto_id, 'gpu_') THEN 'tarjeta_grafica' END AS categoria,
             producto_id, pros, contras, {_TRIMMED_TEXT} AS t
      FROM product_reviews)
WHERE categoria IS NOT NULL GROUP BY categoria
"""


def plausibility_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each plausibility rule on prices and specs."""
    t = Tables(spark, tables_dir)
    return quality.plausibility_counts(t.catalog_products, t.memory_specs, t.gpu_specs)


PLAUSIBILITY_COUNTS_SQL = """
WITH g AS (SELECT TRY_CAST(nullif(regexp_extract(memoria_vram, '[0-9]+'), '') AS DOUBLE) AS vram,
                  TRY_CAST(nullif(regexp_extract(reloj_base, '[0-9]+'), '') AS DOUBLE) AS base,
                  TRY_CAST(nullif(regexp_extract(reloj_boost, '[0-9]+'), '') AS DOUBLE) AS boost
           FROM gpu_specs)
SELECT 'precio_bajo' AS regla, (SELECT count(*) FROM catalog_products WHERE precio < 50)
  AS violaciones
UNION ALL SELECT 'precio_alto', (SELECT count(*) FROM catalog_products WHERE precio > 2000)
UNION ALL SELECT 'capacidad_alta', (SELECT count(*) FROM memory_specs WHERE capacidad_gb > 1000)
UNION ALL SELECT 'vram_fuera', (SELECT count(*) FROM g WHERE vram < 2 OR vram > 50)
UNION ALL SELECT 'base_sobre_boost', (SELECT count(*) FROM g WHERE base > boost)
"""


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored tables that break a rule of the declared schema."""
    t = Tables(spark, tables_dir)
    names = ("catalog_products", "memory_specs", "gpu_specs", "star_counts",
             "product_reviews", "review_sentiments", "cluster_assignments")
    return quality.constraint_violations({n: getattr(t, n) for n in names})
