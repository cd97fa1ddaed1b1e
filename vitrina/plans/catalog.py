"""Jobs: catalog joins, slices, search and summary counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.functions.text import WS_CLASS
from vitrina.operators import catalog as ops
from vitrina.sources.tables import GPU, Tables


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: product count, mean price, mean rating, summed rating count."""
    return ops.category_summary(Tables(spark, tables_dir).catalog_products)


CATEGORY_SUMMARY_SQL = """
SELECT categoria, count(*) AS total_productos, avg(precio::DOUBLE) AS precio_medio,
       avg(valoracion_media::DOUBLE) AS valoracion_media,
       sum(total_opiniones)::BIGINT AS total_opiniones
FROM catalog_products GROUP BY categoria
"""


def brand_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand: price count, mean, minimum and maximum, ranked by mean price."""
    return ops.brand_price_stats(Tables(spark, tables_dir).catalog_products)


BRAND_PRICE_STATS_SQL = """
WITH s AS (SELECT marca, count(precio) AS cantidad, avg(precio) AS media,
                  min(precio) AS precio_min, max(precio) AS precio_max
           FROM catalog_products WHERE marca IS NOT NULL GROUP BY marca)
SELECT marca, cantidad, round(media, 2)::DOUBLE AS precio_medio, precio_min, precio_max,
       row_number() OVER (ORDER BY media DESC NULLS LAST, marca)::INTEGER AS rank
FROM s
"""


def price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product counts per category and price band."""
    return ops.price_bands(Tables(spark, tables_dir).catalog_products)


PRICE_BANDS_SQL = """
SELECT categoria,
       CASE WHEN precio < 100 THEN '0-100' WHEN precio < 500 THEN '100-500'
            WHEN precio < 1000 THEN '500-1000' ELSE '1000+' END AS rango,
       count(*) AS total
FROM catalog_products GROUP BY 1, 2
"""


def rating_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product counts per category and rating band, unrated apart."""
    return ops.rating_bands(Tables(spark, tables_dir).catalog_products)


RATING_BANDS_SQL = """
SELECT categoria,
       CASE WHEN valoracion_media IS NULL THEN 'sin_valoracion'
            WHEN valoracion_media < 2 THEN '0-2' WHEN valoracion_media < 3 THEN '2-3'
            WHEN valoracion_media < 4 THEN '3-4' ELSE '4-5' END AS rango,
       count(*) AS total
FROM catalog_products GROUP BY 1, 2
"""


def result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cluster and sentiment rows per category, zeros included."""
    t = Tables(spark, tables_dir)
    return ops.result_counts(t.cluster_assignments, t.review_sentiments)


RESULT_COUNTS_SQL = """
WITH cats AS (SELECT * FROM (VALUES ('memoria_ram'), ('tarjeta_grafica')) v(categoria)),
cl AS (SELECT categoria, count(*) AS n FROM cluster_assignments GROUP BY 1),
se AS (SELECT CASE WHEN starts_with(resena_id, 'ram_') THEN 'memoria_ram'
                   WHEN starts_with(resena_id, 'gpu_') THEN 'tarjeta_grafica' END AS categoria,
              count(*) AS n
       FROM review_sentiments GROUP BY 1)
SELECT 'clustering' AS tipo, cats.categoria, coalesce(cl.n, 0)::BIGINT AS total
FROM cats LEFT JOIN cl ON cl.categoria = cats.categoria
UNION ALL
SELECT 'sentimiento', cats.categoria, coalesce(se.n, 0)::BIGINT
FROM cats LEFT JOIN se ON se.categoria = cats.categoria
"""


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products per category and named cluster."""
    return ops.cluster_sizes(Tables(spark, tables_dir).cluster_assignments)


CLUSTER_SIZES_SQL = """
SELECT categoria, grupo, nombre_grupo, count(*) AS total
FROM cluster_assignments GROUP BY 1, 2, 3
"""


def search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory modules named like 'ddr5', priced 50 to 300, best rated first, ten rows."""
    return ops.search_products(Tables(spark, tables_dir).catalog_products,
                               categoria="memoria_ram", texto="ddr5", precio_min=50,
                               precio_max=300, orden="valoracion", limit=10)


SEARCH_PRODUCTS_SQL = """
SELECT producto_id, nombre, marca, categoria, precio, valoracion_media, total_opiniones
FROM catalog_products
WHERE categoria = 'memoria_ram' AND lower(nombre) LIKE '%ddr5%'
  AND precio >= 50 AND precio <= 300
ORDER BY valoracion_media DESC NULLS FIRST, producto_id
LIMIT 10
"""


def relabel_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster table with display labels for category and group."""
    return ops.relabel_clusters(Tables(spark, tables_dir).cluster_assignments)


RELABEL_CLUSTERS_SQL = """
SELECT producto_id, grupo,
       CASE categoria WHEN 'memoria_ram' THEN 'Memoria RAM'
                      WHEN 'tarjeta_grafica' THEN 'Tarjeta gráfica' ELSE categoria END
         AS categoria_label,
       CASE nombre_grupo WHEN 'alta_gama' THEN 'Alta gama' WHEN 'gama_media' THEN 'Gama media'
                         WHEN 'ficha_incompleta' THEN 'Ficha incompleta'
                         ELSE replace(nombre_grupo, '_', ' ') END AS grupo_label
FROM cluster_assignments
"""


def products_with_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory products with their spec rows, for modelling."""
    t = Tables(spark, tables_dir)
    return ops.products_with_specs(t.catalog_products, t.memory_specs).select(
        "producto_id", "nombre", "marca", "precio", "valoracion_media", "total_opiniones",
        "tipo_memoria", "capacidad_gb", "frecuencia_mhz", "latencia_cl",
        "fuente_producto", "fuente_specs")


PRODUCTS_WITH_SPECS_SQL = """
SELECT p.producto_id, p.nombre, p.marca, p.precio, p.valoracion_media, p.total_opiniones,
       s.tipo_memoria, s.capacidad_gb, s.frecuencia_mhz, s.latencia_cl,
       p.fuente AS fuente_producto, s.fuente AS fuente_specs
FROM catalog_products p JOIN memory_specs s ON p.producto_id = s.producto_id
WHERE p.categoria = 'memoria_ram'
"""


def product_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graphics-card sheets: product, specs and star counts where all three exist."""
    t = Tables(spark, tables_dir)
    return ops.product_sheets(t.catalog_products, t.gpu_specs, t.star_counts)


PRODUCT_SHEETS_SQL = """
SELECT p.producto_id, p.nombre, p.precio, p.valoracion_media, g.gpu, g.memoria_vram,
       g.bus_memoria, d.estrellas_5, d.estrellas_4, d.estrellas_3, d.estrellas_2,
       d.estrellas_1
FROM catalog_products p JOIN gpu_specs g ON p.producto_id = g.producto_id
JOIN star_counts d ON p.producto_id = d.producto_id
"""


def reviews_with_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with its product's name, brand and category."""
    t = Tables(spark, tables_dir)
    return ops.reviews_with_product(t.product_reviews, t.catalog_products)


REVIEWS_WITH_PRODUCT_SQL = """
SELECT r.resena_id, r.producto_id, p.nombre, p.marca, p.categoria, r.valoracion,
       r.texto_resena
FROM product_reviews r JOIN catalog_products p ON r.producto_id = p.producto_id
"""


def category_star_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star-count rows of graphics-card products."""
    t = Tables(spark, tables_dir)
    return ops.category_slice(t.star_counts, t.catalog_products, GPU)


CATEGORY_STAR_SLICE_SQL = """
SELECT * FROM star_counts d
WHERE d.producto_id IN (SELECT producto_id FROM catalog_products
                        WHERE categoria = 'tarjeta_grafica')
"""


def pending_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory reviews with text that still need a sentiment score."""
    t = Tables(spark, tables_dir)
    return ops.pending_reviews(t.product_reviews, t.review_sentiments)


PENDING_REVIEWS_SQL = f"""
SELECT r.resena_id, r.producto_id, r.texto_resena
FROM product_reviews r
WHERE starts_with(r.producto_id, 'ram_')
  AND length(regexp_replace(r.texto_resena, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) > 0
  AND r.resena_id NOT IN (SELECT resena_id FROM review_sentiments)
"""


def top_products_per_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five showcase products per stored cluster."""
    t = Tables(spark, tables_dir)
    return ops.top_products_per_cluster(t.catalog_products, t.cluster_assignments)


TOP_PRODUCTS_PER_CLUSTER_SQL = """
SELECT categoria, grupo, rank::INTEGER AS rank, producto_id, nombre, precio FROM (
  SELECT p.categoria, c.grupo, p.producto_id, p.nombre, p.precio,
         row_number() OVER (PARTITION BY p.categoria, c.grupo ORDER BY
           CASE WHEN p.categoria = 'tarjeta_grafica' THEN p.precio END DESC NULLS LAST,
           p.producto_id) AS rank
  FROM catalog_products p JOIN cluster_assignments c ON p.producto_id = c.producto_id)
WHERE rank <= 5
"""
