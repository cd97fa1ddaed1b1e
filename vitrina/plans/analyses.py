"""Jobs: what crawls changed, how ratings, texts and clusters look, and which data files are fit to publish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.numbers import digits_number, percent_half_up
from vitrina.functions.text import WS_CLASS, strip_chars, strip_ws
from vitrina.operators import clean, listing
from vitrina.operators.text_stats import CORPUS_STOP_WORDS, TOKEN_EDGE_CHARS, label_by_rating, memory_corpus
from vitrina.sources.tables import GPU, Tables


def gpu_dataset_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each graphics-card file is fit to publish: unique ids and urls, names and prices."""
    return clean.gpu_file_gate(Tables(spark, tables_dir).gpu_records)


GPU_DATASET_GATE_SQL = """
WITH c AS (
  SELECT source_key, count(*) AS registros, count(*) - count(DISTINCT id_producto) AS ids_repetidos,
         count(*) - count(DISTINCT url) - max((url IS NULL)::INT) AS urls_repetidas,
         count(*) FILTER (WHERE modelo IS NULL OR modelo = '') AS sin_nombre,
         count(*) FILTER (WHERE precio IS NULL AND coalesce(precio_fijo, 0) = 0) AS sin_precio
  FROM gpu_records GROUP BY source_key)
SELECT *, ids_repetidos = 0 AND urls_repetidas = 0 AND sin_nombre = 0 AND sin_precio = 0 AS apto FROM c
"""

# A word of a question or review: four or more letters.
WORD = "[a-záéíóúüñ]{4,}"
# Words that say nothing about what a question asks.
QUESTION_STOP_WORDS = (
    "aunque", "como", "cuando", "desde", "esta", "este", "estos", "estas", "hacer", "nada", "para", "pero",
    "porque", "producto", "sobre", "tambien", "también", "tiene", "todo",
)
REVIEWS_PER_QUESTION = 3


def _words(text: Column) -> Column:
    found = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0))
    return F.array_except(found, F.array(*map(F.lit, QUESTION_STOP_WORDS)))


def reviews_for_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product question, the three reviews of the product that share most words with it.

    Reviews are found through an index from (product, word) to reviews, which
    holds only words that someone asked about.  Questions with the same words
    about one product are looked up once, and a product that very many reviews
    or questions name is spread over its words.
    """
    t = Tables(spark, tables_dir)
    asked = t.product_questions.where(F.length(strip_ws(F.col("pregunta"))).between(3, 300)).select(
        "question_id", "producto_id", F.sort_array(_words(F.col("pregunta"))).alias("palabras")).distinct()
    wanted = asked.select("producto_id", "palabras").distinct()
    terms = wanted.select("producto_id", "palabras", F.explode("palabras").alias("palabra"))
    reviews = (t.product_reviews.join(wanted.select("producto_id").distinct(), "producto_id", "left_semi")
               .groupBy("producto_id", "texto_resena").agg(F.min(F.struct("resena_id", "pros", "contras")).alias("r")))
    index = reviews.select("producto_id", "r.resena_id", F.explode(_words(
        F.concat_ws(" ", "texto_resena", "r.pros", "r.contras"))).alias("palabra"))
    hits = (terms.join(index, ["producto_id", "palabra"]).groupBy("producto_id", "palabras", "resena_id")
            .agg(F.count(F.lit(1)).cast("int").alias("coincidencias")))
    order = Window.partitionBy("producto_id", "palabras").orderBy(F.desc("coincidencias"), "resena_id")
    best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= REVIEWS_PER_QUESTION)
    return asked.join(best, ["producto_id", "palabras"]).select("question_id", "rank", "resena_id", "coincidencias")


_ASKED_STOP = ", ".join(f"'{w}'" for w in QUESTION_STOP_WORDS)
REVIEWS_FOR_QUESTIONS_SQL = f"""
WITH q AS (SELECT DISTINCT question_id, producto_id, unnest(regexp_extract_all(lower(pregunta), '{WORD}')) AS w
           FROM product_questions
           WHERE length(regexp_replace(pregunta, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) BETWEEN 3 AND 300),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY producto_id, texto_resena ORDER BY resena_id) AS n
      FROM product_reviews) WHERE n = 1),
i AS (SELECT DISTINCT producto_id, resena_id,
             unnest(regexp_extract_all(lower(concat_ws(' ', texto_resena, pros, contras)), '{WORD}')) AS w FROM r),
h AS (SELECT question_id, resena_id, count(*)::INTEGER AS coincidencias FROM q JOIN i USING (producto_id, w)
      WHERE w NOT IN ({_ASKED_STOP}) GROUP BY ALL)
SELECT question_id, rank::INTEGER AS rank, resena_id, coincidencias FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY coincidencias DESC, resena_id) AS rank FROM h)
WHERE rank <= {REVIEWS_PER_QUESTION}
"""

# How many words the vocabulary lists per group of texts.
VOCABULARY_SIZES = {"positiva": 10, "neutra": 10, "negativa": 10, "pros": 15, "contras": 15}


def review_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent words of positive, neutral and negative memory reviews, and of their pros and cons."""
    corpus = memory_corpus(Tables(spark, tables_dir).product_reviews)
    texts = corpus.orderBy("producto_id", "resena_id").select(F.inline(F.array(
        F.struct(label_by_rating(F.col("valoracion")).alias("grupo"), F.col("texto_resena").alias("texto")),
        F.struct(F.lit("pros").alias("grupo"), F.col("pros").alias("texto")),
        F.struct(F.lit("contras").alias("grupo"), F.col("contras").alias("texto"))))).where("grupo is not null")
    words = texts.select("grupo", F.explode(F.split(F.lower("texto"), f"{WS_CLASS}+")).alias("w"))
    words = words.select("grupo", strip_chars(F.col("w"), TOKEN_EDGE_CHARS).alias("palabra"), F.monotonically_increasing_id().alias("orden")).where(
        (F.length("palabra") >= 3) & ~F.col("palabra").isin(*CORPUS_STOP_WORDS))
    counted = words.groupBy("grupo", "palabra").agg(
        F.count(F.lit(1)).alias("veces"), F.min("orden").alias("primera"))
    order = Window.partitionBy("grupo").orderBy(F.desc("veces"), "primera")
    most = F.create_map(*[F.lit(x) for pair in VOCABULARY_SIZES.items() for x in pair])[F.col("grupo")]
    return (counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max(VOCABULARY_SIZES.values()))
            .where(F.col("rank") <= most).select("grupo", "rank", "palabra", "veces"))


_EDGE = "[.,;:¡!¿?()\\[\\]{}\"'']"
_STOP = ", ".join(f"'{w}'" for w in CORPUS_STOP_WORDS)
REVIEW_VOCABULARY_SQL = f"""
WITH c AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY texto_resena ORDER BY producto_id, resena_id) AS n
  FROM product_reviews WHERE starts_with(producto_id, 'ram_')) WHERE n = 1),
t AS (
  SELECT CASE WHEN valoracion >= 4 THEN 'positiva' WHEN valoracion >= 2.5 THEN 'neutra' ELSE 'negativa' END AS grupo,
         producto_id, resena_id, texto_resena AS texto FROM c WHERE valoracion IS NOT NULL
  UNION ALL SELECT 'pros', producto_id, resena_id, pros FROM c WHERE pros IS NOT NULL
  UNION ALL SELECT 'contras', producto_id, resena_id, contras FROM c WHERE contras IS NOT NULL),
s AS (SELECT *, string_split_regex(lower(texto), '{WS_CLASS}+') AS p FROM t),
w AS (SELECT grupo, producto_id, resena_id, unnest(range(0, len(p))) AS pos,
             regexp_replace(unnest(p), '^{_EDGE}+|{_EDGE}+$', '', 'g') AS palabra FROM s),
k AS (SELECT grupo, palabra, count(*) AS veces, min((producto_id, resena_id, pos)) AS primera FROM w
      WHERE length(palabra) >= 3 AND palabra NOT IN ({_STOP}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY grupo ORDER BY veces DESC, primera)::INTEGER AS rank FROM k)
SELECT grupo, rank, palabra, veces FROM r WHERE rank <= CASE WHEN grupo IN ('pros', 'contras') THEN 15 ELSE 10 END
"""

GPU_MODEL_COLUMNS = (
    "producto_id", "nombre", "marca", "precio", "valoracion_media", "total_opiniones", "porcentaje_recomendacion",
    "gpu", "memoria_vram", "tipo_memoria", "bus_memoria", "velocidad_memoria", "reloj_base", "reloj_boost",
    "resolucion_maxima",
)


def gpu_products_with_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graphics cards with their specs, VRAM and bus width as numbers (0 when not stated)."""
    t = Tables(spark, tables_dir)
    joined = t.catalog_products.where(F.col("categoria") == GPU).join(t.gpu_specs, "producto_id")
    return joined.select(*GPU_MODEL_COLUMNS, *[F.coalesce(digits_number(F.col(c)), F.lit(0.0)).alias(name)
                                              for c, name in (("memoria_vram", "memoria_vram_gb"), ("bus_memoria", "bus_memoria_bits"))])


_GPU_SQL = f"""
SELECT {", ".join(GPU_MODEL_COLUMNS)},
       coalesce(try_cast(regexp_extract(memoria_vram, '[0-9]+') AS DOUBLE), 0) AS memoria_vram_gb,
       coalesce(try_cast(regexp_extract(bus_memoria, '[0-9]+') AS DOUBLE), 0) AS bus_memoria_bits
FROM catalog_products JOIN gpu_specs USING (producto_id) WHERE categoria = '{GPU}'
"""
GPU_PRODUCTS_WITH_SPECS_SQL = _GPU_SQL


def _mean(value: Column) -> Column:
    """The mean of values with up to two decimals, exactly rounded half up to two."""
    total, n = F.sum((value * 100).cast("decimal(30,0)")), F.count(value)
    return (F.floor((2 * total + n) / (2 * n)) / 100).cast("double")


def gpu_cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, price range and mean features of each stored graphics-card cluster."""
    cards = gpu_products_with_specs(spark, tables_dir).join(
        Tables(spark, tables_dir).cluster_assignments.select("producto_id", "grupo"), "producto_id")
    price = F.col("precio").cast("double")
    return cards.groupBy("grupo").agg(
        F.count(F.lit(1)).alias("productos"), _mean(F.col("precio")).alias("precio_medio"), F.min(price).alias("precio_minimo"),
        F.max(price).alias("precio_maximo"), _mean(F.col("memoria_vram_gb")).alias("vram_media"),
        _mean(F.col("bus_memoria_bits")).alias("bus_medio"), _mean(F.col("valoracion_media")).alias("valoracion_media"),
        _mean(F.col("total_opiniones")).alias("opiniones_medias"))


def _sql_mean(column: str, name: str) -> str:
    total, n = f"sum(({column} * 100)::HUGEINT)", f"count({column})"
    return f"((2 * {total} + {n}) // (2 * {n}) / 100)::DOUBLE AS {name}"


GPU_CLUSTER_PROFILES_SQL = f"""
SELECT grupo, count(*) AS productos, {_sql_mean("precio", "precio_medio")}, min(precio)::DOUBLE AS precio_minimo,
       max(precio)::DOUBLE AS precio_maximo, {_sql_mean("memoria_vram_gb", "vram_media")},
       {_sql_mean("bus_memoria_bits", "bus_medio")}, {_sql_mean("valoracion_media", "valoracion_media")},
       {_sql_mean("total_opiniones", "opiniones_medias")}
FROM ({_GPU_SQL}) g JOIN cluster_assignments USING (producto_id) GROUP BY grupo
"""


def detail_run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress of each crawl's detail fetch: products listed, done, failed and pending."""
    t = Tables(spark, tables_dir)
    listed = t.listing_entries.groupBy("crawl_id", "url").agg(F.lit(1).alias("uno"))
    fetched = t.detail_records.groupBy("crawl_id", "url").agg(F.max(F.col("error").isNull()).alias("hecho"))
    has_url = listing.has_url(F.col("url"))
    return listed.join(fetched, ["crawl_id", "url"], "left").groupBy("crawl_id").agg(
        F.count_if(has_url).alias("total_productos"), F.count_if(has_url & F.col("hecho")).alias("total_procesados_ok"),
        F.count_if(has_url & ~F.col("hecho")).alias("total_errores")).withColumn(
            "total_pendientes", F.col("total_productos") - F.col("total_procesados_ok"))


DETAIL_RUN_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT crawl_id, url FROM listing_entries),
d AS (SELECT crawl_id, url, bool_or(error IS NULL) AS hecho FROM detail_records GROUP BY ALL),
c AS (SELECT crawl_id, count(*) FILTER (WHERE url <> '') AS total_productos,
             count(*) FILTER (WHERE url <> '' AND hecho) AS total_procesados_ok,
             count(*) FILTER (WHERE url <> '' AND NOT hecho) AS total_errores
      FROM l LEFT JOIN d USING (crawl_id, url) GROUP BY crawl_id)
SELECT *, total_productos - total_procesados_ok AS total_pendientes FROM c
"""


def sentiment_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose stored sentiment label disagrees with the reviewer's own rating."""
    t = Tables(spark, tables_dir)
    rated = t.product_reviews.where(F.col("valoracion").isNotNull()).withColumn(
        "clase", label_by_rating(F.col("valoracion"), "validation"))
    return (rated.join(t.review_sentiments.select("resena_id", "sentimiento", "confianza"), "resena_id")
            .where(F.col("sentimiento") != F.col("clase"))
            .select("resena_id", "producto_id", "valoracion", "clase", "sentimiento", "confianza", "texto_resena"))


SENTIMENT_MISMATCHES_SQL = """
SELECT resena_id, producto_id, valoracion, clase, sentimiento, confianza, texto_resena FROM (
  SELECT *, CASE WHEN valoracion < 3 THEN 'negativo' WHEN valoracion = 3 THEN 'neutral' ELSE 'positivo' END AS clase
  FROM product_reviews WHERE valoracion IS NOT NULL) JOIN review_sentiments USING (resena_id)
WHERE sentimiento <> clase
"""


def top_repeated_text_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that share the most repeated review text: perhaps versions of one product."""
    t = Tables(spark, tables_dir)
    per_product = t.product_reviews.groupBy("texto_resena", "producto_id").agg(F.count(F.lit(1)).alias("veces"))
    top = (per_product.where("texto_resena is not null").groupBy("texto_resena").agg(F.sum("veces").alias("todas"))
           .where("todas > 1").orderBy(F.desc("todas"), "texto_resena").limit(1))
    names = t.catalog_products.groupBy("producto_id").agg(F.min("nombre").alias("nombre"))
    return (per_product.join(top, "texto_resena", "left_semi").join(names, "producto_id", "left")
            .select("producto_id", "nombre", "veces"))


TOP_REPEATED_TEXT_PRODUCTS_SQL = """
WITH t AS (SELECT texto_resena FROM product_reviews WHERE texto_resena IS NOT NULL GROUP BY 1 HAVING count(*) > 1
           ORDER BY count(*) DESC, texto_resena LIMIT 1),
r AS (SELECT producto_id, count(*) AS veces FROM product_reviews JOIN t USING (texto_resena) GROUP BY 1),
n AS (SELECT producto_id, min(nombre) AS nombre FROM catalog_products GROUP BY 1)
SELECT producto_id, nombre, veces FROM r LEFT JOIN n USING (producto_id)
"""


def crawl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed from one memory crawl to the next: new, vanished, dearer and cheaper products.

    Every card counts for its own crawl and, as the earlier state, for the next
    one; a grouped aggregate then sets the two side by side.
    """
    cards = listing.listed_prices(Tables(spark, tables_dir).listing_entries)
    following = cards.select("crawl_id").distinct().withColumn("siguiente", F.lead("crawl_id").over(Window.orderBy("crawl_id")))
    none = F.lit(None).cast("decimal(10,2)")
    now = cards.select("crawl_id", "url", F.lit(True).alias("ahora"), "precio", none.alias("precio_anterior"))
    before = cards.join(following, "crawl_id").where("siguiente is not null").select(
        F.col("siguiente").alias("crawl_id"), "url", F.lit(False).alias("ahora"), none.alias("precio"), F.col("precio").alias("precio_anterior"))
    both = now.unionByName(before).groupBy("crawl_id", "url").agg(
        F.max("ahora").alias("ahora"), F.min("ahora").alias("solo_ahora"), F.max("precio").alias("precio"),
        F.max("precio_anterior").alias("precio_anterior"))
    state = (F.when(F.col("solo_ahora"), "nuevo").when(~F.col("ahora"), "retirado")
             .when(F.col("precio").isNull() | F.col("precio_anterior").isNull(), "sin_precio")
             .when(F.col("precio") > F.col("precio_anterior"), "sube").when(F.col("precio") < F.col("precio_anterior"), "baja")
             .otherwise("igual"))
    return both.select("crawl_id", "url", state.alias("estado"), "precio_anterior", "precio")


CRAWL_CHANGES_SQL = """
WITH l AS (SELECT crawl_id, url, round(precio_listado::DECIMAL(20,6), 2)::DECIMAL(10,2) AS precio FROM (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY pagina_origen, posicion_listado NULLS LAST,
            nombre NULLS FIRST, sku NULLS FIRST, precio_listado NULLS FIRST) AS n FROM listing_entries WHERE url <> '')
  WHERE n = 1),
c AS (SELECT crawl_id, lag(crawl_id) OVER (ORDER BY crawl_id) AS anterior FROM (SELECT DISTINCT crawl_id FROM l)),
b AS (SELECT c.crawl_id, l.url, l.precio FROM c JOIN l ON l.crawl_id = c.anterior)
SELECT crawl_id, url, CASE WHEN b.url IS NULL THEN 'nuevo' WHEN l.url IS NULL THEN 'retirado'
    WHEN b.precio IS NULL OR l.precio IS NULL THEN 'sin_precio' WHEN l.precio > b.precio THEN 'sube'
    WHEN l.precio < b.precio THEN 'baja' ELSE 'igual' END AS estado, b.precio AS precio_anterior, l.precio AS precio
FROM l FULL JOIN b USING (crawl_id, url)
"""

PRICE_RANGES = ((100, "0-100"), (500, "100-500"), (1000, "500-1000"))


def stars_by_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How star votes spread over price bands."""
    t = Tables(spark, tables_dir)
    band = F.when(F.col("precio").isNull(), None)
    for limit, name in PRICE_RANGES:
        band = band.when(F.col("precio") < limit, name)
    stars = (5, 4, 3, 2, 1)
    sums = (t.catalog_products.join(t.star_counts, "producto_id").withColumn("rango", band.otherwise("1000+"))
            .where("rango is not null").groupBy("categoria", "rango")
            .agg(*[F.coalesce(F.sum(f"estrellas_{k}"), F.lit(0)).alias(f"s{k}") for k in stars]))
    total = F.col("s5") + F.col("s4") + F.col("s3") + F.col("s2") + F.col("s1")
    return (sums.withColumn("todos", total).where("todos > 0").select("categoria", "rango", "todos", F.inline(F.array(*[
        F.struct(F.lit(k).alias("estrellas"), F.col(f"s{k}").alias("votos")) for k in stars])))
            .select("categoria", "rango", "estrellas", "votos",
                    percent_half_up(F.col("votos"), F.col("todos")).cast("double").alias("porcentaje")))


STARS_BY_PRICE_BAND_SQL = """
WITH j AS (SELECT *, CASE WHEN precio < 100 THEN '0-100' WHEN precio < 500 THEN '100-500'
                          WHEN precio < 1000 THEN '500-1000' ELSE '1000+' END AS rango
           FROM catalog_products JOIN star_counts USING (producto_id) WHERE precio IS NOT NULL),
v AS (SELECT categoria, rango, unnest([5, 4, 3, 2, 1]) AS estrellas,
             unnest([estrellas_5, estrellas_4, estrellas_3, estrellas_2, estrellas_1]) AS n FROM j),
s AS (SELECT categoria, rango, estrellas, coalesce(sum(n), 0)::BIGINT AS votos FROM v GROUP BY ALL),
t AS (SELECT *, (sum(votos) OVER (PARTITION BY categoria, rango))::BIGINT AS todos FROM s)
SELECT categoria, rango, estrellas, votos, ((20000 * votos + todos) // (2 * todos) / 100)::DOUBLE AS porcentaje
FROM t WHERE todos > 0
"""
