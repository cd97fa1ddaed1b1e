"""Jobs: how prices, reviews and extracted data develop, what reviewers talk about, and best value."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.memory import ALLOWED_CAPACITIES_GB, capacity_allowed
from vitrina.functions.numbers import digits_number, percent_half_up
from vitrina.operators import listing, nested, topics
from vitrina.operators.catalog import category_of_id
from vitrina.operators.profiles import ranked
from vitrina.session import job_dir
from vitrina.sources.store import VersionedStore
from vitrina.sources.tables import GPU, MEMORY, Tables


def _store(spark: SparkSession, job: str, tables_dir: str) -> VersionedStore:
    return VersionedStore(spark, os.path.join(job_dir(spark, job, tables_dir), "store"))


def crawl_field_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields of the product pages each crawl failed to extract, and the change since the crawl before.

    Failed pages do not count.  Fields of reviews are counted over reviews.
    """
    pages = Tables(spark, tables_dir).detail_records.where("error is null").select(
        "crawl_id", "nombre", "sku", "precio", "moneda", "opiniones", "especificaciones", "resenas")
    share = nested.null_counts(pages, "crawl_id").withColumn(
        "porcentaje", percent_half_up(F.col("nulos"), F.col("total")))
    before = F.lag("porcentaje").over(Window.partitionBy("campo").orderBy("crawl_id"))
    return share.select("crawl_id", "campo", "total", "nulos", "porcentaje",
                        (F.col("porcentaje") - before).cast("decimal(6,2)").alias("cambio"))


# The innermost fields of a detail record, by where they stand.
PAGE_FIELDS = (
    "nombre", "sku", "precio", "moneda",
    *(f"opiniones.{f}" for f in (
        "total_opiniones", "total_resenas_con_texto", "valoracion_media", "porcentaje_recomendacion", "recomendaciones",
        "fuente_desglose", *(f"desglose_estrellas.estrellas_{k}" for k in (5, 4, 3, 2, 1)))),
    *(f"especificaciones.{f}" for f in (
        "tipo_memoria", "capacidad_gb", "kit", "num_modulos", "capacidad_por_modulo_gb", "frecuencia_mhz", "latencia_cl",
        "voltaje", "diseno", "compatibilidad", "color", "disipador", "fuente")),
)
REVIEW_FIELDS = (
    "usuario", "valoracion", "opinion_verificada", "opinion_destacada", "fecha_resena_texto", "variante_modelo", "color",
    "texto_resena", "pros", "contras", "likes", "numero_respuestas", "tiene_imagen",
)
CRAWL_FIELD_HEALTH_SQL = f"""
WITH p AS (SELECT * FROM detail_records WHERE error IS NULL),
r AS (SELECT crawl_id, unnest(resenas) AS resenas FROM p),
c AS ({" UNION ALL ".join(
    f"SELECT crawl_id, '{f}' AS campo, count(*) AS total, count(*) - count({f}) AS nulos FROM {source} GROUP BY crawl_id"
    for source, f in [("p", f) for f in PAGE_FIELDS] + [("r", f"resenas.{f}") for f in REVIEW_FIELDS])}),
s AS (SELECT *, ((20000 * nulos + total) // (2 * total) / 100)::DECIMAL(5,2) AS porcentaje FROM c)
SELECT *, porcentaje - lag(porcentaje) OVER (PARTITION BY campo ORDER BY crawl_id) AS cambio FROM s
"""


def repair_detail_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair mis-encoded text anywhere in the raw detail records; list each repaired value.

    The repaired records are published in their original form as
    ``detail_records`` in the job's store.
    """
    records = Tables(spark, tables_dir).detail_records
    _store(spark, "repaired_details", tables_dir).publish({"detail_records": nested.repair_strings(records)})
    return nested.repaired_values(records, "crawl_id", "url")


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price a memory product has had across crawls, as periods, kept as a stored table.

    Crawls that miss the product or its price neither start nor end a period.
    A window holds one row per crawl of a single product.
    """
    prices = listing.listed_prices(Tables(spark, tables_dir).listing_entries).where("precio is not null")
    by_crawl = Window.partitionBy("url").orderBy("crawl_id")
    changed = F.coalesce((F.col("precio") != F.lag("precio").over(by_crawl)).cast("int"), F.lit(0))
    periods = (prices.select("*", changed.alias("cambia"), F.lead("crawl_id").over(by_crawl).isNull().alias("ultimo"))
               .withColumn("periodo", F.sum("cambia").over(by_crawl))
               .groupBy("url", "periodo", "precio").agg(
                   F.min("crawl_id").alias("desde"), F.max("crawl_id").alias("hasta"),
                   F.count(F.lit(1)).alias("crawls"), F.max("ultimo").alias("vigente"))
               .select("url", "desde", "hasta", "precio", "crawls", "vigente"))
    store = _store(spark, "price_history", tables_dir)
    store.publish({"historial_precios": periods})
    return store.read("historial_precios")


PRICE_HISTORY_SQL = """
WITH l AS (SELECT crawl_id, url, round(precio_listado::DECIMAL(20,6), 2)::DECIMAL(10,2) AS precio FROM (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY pagina_origen, posicion_listado NULLS LAST,
            nombre NULLS FIRST, sku NULLS FIRST, precio_listado NULLS FIRST) AS n FROM listing_entries WHERE url <> '')
  WHERE n = 1 AND precio_listado IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY crawl_id)
              - row_number() OVER (PARTITION BY url, precio ORDER BY crawl_id) AS tramo FROM l),
p AS (SELECT url, min(crawl_id) AS desde, max(crawl_id) AS hasta, precio, count(*) AS crawls
      FROM n GROUP BY url, precio, tramo)
SELECT *, hasta = max(hasta) OVER (PARTITION BY url) AS vigente FROM p
"""

# Memory sizes (GB) that a graphics card may have.
CARD_MEMORY_GB = (2, 50)


def price_per_gb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All products ranked by price per gigabyte within their category and memory type.

    Products without specs or a plausible size are left out.
    """
    t = Tables(spark, tables_dir)
    size, vram = F.col("capacidad_gb"), digits_number(F.col("memoria_vram"))
    modules = t.memory_specs.where(capacity_allowed(size)).select(
        "producto_id", "tipo_memoria", size.cast("decimal(8,2)").alias("gb"), F.lit(MEMORY).alias("categoria"))
    cards = t.gpu_specs.where(vram.between(*CARD_MEMORY_GB)).select(
        "producto_id", "tipo_memoria", vram.cast("decimal(8,2)").alias("gb"), F.lit(GPU).alias("categoria"))
    products = t.catalog_products.select("producto_id", "categoria", "precio")
    priced = products.join(modules.unionByName(cards), ["producto_id", "categoria"]).withColumn(
        "precio_por_gb", F.round(F.col("precio") / F.col("gb"), 4).cast("decimal(14,4)"))
    # One text names category and type; a missing type differs from an empty one.
    grouped = priced.withColumn("grupo", F.concat("categoria", F.coalesce(F.concat(F.lit(":"), "tipo_memoria"), F.lit(""))))
    cheapest = F.struct(F.col("precio_por_gb").isNull(), "precio_por_gb", "producto_id")
    return ranked(grouped, "grupo", cheapest, F.col("producto_id")).select(
        "producto_id", "categoria", "tipo_memoria", "gb", "precio", "precio_por_gb", F.col("rank").cast("long").alias("puesto"))


PRICE_PER_GB_SQL = f"""
WITH s AS (
  SELECT producto_id, '{MEMORY}' AS categoria, tipo_memoria, capacidad_gb::DECIMAL(8,2) AS gb FROM memory_specs
  WHERE capacidad_gb IN ({", ".join(map(str, ALLOWED_CAPACITIES_GB))})
  UNION ALL SELECT producto_id, '{GPU}', tipo_memoria, n::DECIMAL(8,2) FROM (
    SELECT *, try_cast(regexp_extract(memoria_vram, '[0-9]+') AS DOUBLE) AS n FROM gpu_specs)
  WHERE n BETWEEN {CARD_MEMORY_GB[0]} AND {CARD_MEMORY_GB[1]}),
p AS (SELECT producto_id, categoria, tipo_memoria, gb, precio,
             ((20000 * (100 * precio)::HUGEINT + (100 * gb)::HUGEINT) // (2 * (100 * gb)::HUGEINT) / 10000)::DECIMAL(14,4)
               AS precio_por_gb
      FROM catalog_products JOIN s USING (producto_id, categoria))
SELECT *, row_number() OVER (PARTITION BY categoria, tipo_memoria ORDER BY precio_por_gb, producto_id) AS puesto FROM p
"""

# An ISO date, alone or followed by a time.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T|\z)"


def review_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how many reviews each category gets, how they rate and how positive they are.

    Reviews whose date is missing or relative count under a null month.
    """
    t = Tables(spark, tables_dir)
    date = F.col("fecha_resena_texto")
    is_date = date.rlike(ISO_DATE) & F.substring(date, 1, 10).try_cast("date").isNotNull()
    reviews = t.product_reviews.select(
        "resena_id", category_of_id(F.col("producto_id")).alias("categoria"),
        F.when(is_date, F.substring(date, 1, 7)).alias("mes"), F.col("valoracion").cast("double").alias("valoracion"))
    scored = t.review_sentiments.select("resena_id", F.coalesce(F.col("sentimiento") == "positivo", F.lit(False)).alias("positiva"))
    return (reviews.where("categoria is not null").join(scored, "resena_id", "left").groupBy("categoria", "mes").agg(
        F.count(F.lit(1)).alias("resenas"), F.avg("valoracion").alias("valoracion_media"),
        F.count("positiva").alias("puntuadas"), F.count_if("positiva").alias("positivas"))
        .select("categoria", "mes", "resenas", "valoracion_media", "puntuadas",
                F.when(F.col("puntuadas") > 0, 100.0 * F.col("positivas") / F.col("puntuadas")).alias("porcentaje_positivo")))


REVIEW_TREND_SQL = rf"""
WITH r AS (
  SELECT resena_id, valoracion, CASE WHEN starts_with(producto_id, 'ram_') THEN '{MEMORY}'
                                     WHEN starts_with(producto_id, 'gpu_') THEN '{GPU}' END AS categoria,
         CASE WHEN regexp_matches(fecha_resena_texto, '{ISO_DATE}')
               AND try_cast(left(fecha_resena_texto, 10) AS DATE) IS NOT NULL THEN left(fecha_resena_texto, 7) END AS mes
  FROM product_reviews)
SELECT categoria, mes, count(*) AS resenas, avg(valoracion) AS valoracion_media, count(s.resena_id) AS puntuadas,
       100.0::DOUBLE * count(*) FILTER (WHERE sentimiento = 'positivo') / nullif(count(s.resena_id), 0) AS porcentaje_positivo
FROM r LEFT JOIN review_sentiments s USING (resena_id) WHERE categoria IS NOT NULL GROUP BY categoria, mes
"""


def review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The themes of each category's reviews, most discussed first, and how satisfied their reviewers are.

    Besides ratings and stored sentiments, a theme's ``en_pros`` and
    ``en_contras`` count how often it is noted as an advantage or a drawback.
    """
    t = Tables(spark, tables_dir)
    reviews = t.product_reviews.withColumn("categoria", category_of_id(F.col("producto_id"))).where("categoria is not null")
    scored = t.review_sentiments.select("resena_id", (F.col("sentimiento") == "positivo").cast("int").alias("positiva"))
    touched = topics.review_themes(reviews).join(scored, "resena_id", "left").select(
        "*", F.explode_outer(F.array_union(F.array_union("texto_resena", "pros"), "contras")).alias("tema"))
    themes = touched.groupBy("categoria", F.coalesce("tema", F.lit(topics.OTHER)).alias("tema")).agg(
        F.count(F.lit(1)).alias("resenas"), F.avg(F.col("valoracion").cast("double")).alias("valoracion_media"),
        (100 * F.avg("positiva")).alias("porcentaje_positivo"),
        F.count_if(F.array_contains("pros", F.col("tema"))).alias("en_pros"),
        F.count_if(F.array_contains("contras", F.col("tema"))).alias("en_contras"))
    order = Window.partitionBy("categoria").orderBy(F.desc("resenas"), "tema")
    return themes.select("categoria", F.row_number().over(order).alias("rank"), *themes.columns[1:])


_PATTERNS = ", ".join(f"('{theme}', '(^|[^a-záéíóúüñ])({'|'.join(words)})')" for theme, words in topics.THEMES.items())
REVIEW_TOPICS_SQL = f"""
WITH w(tema, patron) AS (VALUES {_PATTERNS}),
r AS (SELECT resena_id, valoracion, lower(coalesce(texto_resena, '')) AS t, lower(coalesce(pros, '')) AS p,
             lower(coalesce(contras, '')) AS c,
             CASE WHEN starts_with(producto_id, 'ram_') THEN '{MEMORY}' ELSE '{GPU}' END AS categoria
      FROM product_reviews WHERE starts_with(producto_id, 'ram_') OR starts_with(producto_id, 'gpu_')),
h AS (SELECT resena_id, tema, regexp_matches(p, patron) AS en_pros, regexp_matches(c, patron) AS en_contras
      FROM r, w WHERE regexp_matches(t, patron) OR regexp_matches(p, patron) OR regexp_matches(c, patron)),
a AS (SELECT categoria, coalesce(tema, '{topics.OTHER}') AS tema, count(*) AS resenas, avg(valoracion) AS valoracion_media,
             100 * avg((sentimiento = 'positivo')::INT) AS porcentaje_positivo,
             count(*) FILTER (WHERE en_pros) AS en_pros, count(*) FILTER (WHERE en_contras) AS en_contras
      FROM r LEFT JOIN h USING (resena_id) LEFT JOIN review_sentiments USING (resena_id) GROUP BY ALL)
SELECT categoria, row_number() OVER (PARTITION BY categoria ORDER BY resenas DESC, tema) AS rank, * EXCLUDE (categoria) FROM a
"""
