"""Jobs: review reports, similar products and answers over a tables folder.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  The SQL
constants state the same results in plain SQL over the tables registered as
views; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import WS_CLASS
from vitrina.operators import reports as ops
from vitrina.sources.tables import Tables


def _scored(t: Tables, text_heavy: bool = False) -> DataFrame:
    # Jobs that split or trim every text spread small review inputs over all cores.
    reviews = t.product_reviews if text_heavy else t.product_reviews
    return ops.scored_reviews(reviews, t.review_sentiments)


def scored_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with their stored sentiment; unscored reviews drop out."""
    t = Tables(spark, tables_dir)
    return _scored(t).select("resena_id", "producto_id", "texto_resena", "valoracion",
                             "sentimiento", "estrellas_predichas", "confianza")


SCORED_REVIEWS_SQL = """
SELECT r.resena_id, r.producto_id, r.texto_resena, r.valoracion,
       s.sentimiento, s.estrellas_predichas, s.confianza
FROM product_reviews r JOIN review_sentiments s ON r.resena_id = s.resena_id
"""


def positive_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of each product's scored reviews marked positive."""
    return ops.positive_share(_scored(Tables(spark, tables_dir)))


POSITIVE_SHARE_SQL = """
SELECT r.producto_id, count(*) AS scored,
       count(*) FILTER (WHERE s.sentimiento = 'positivo') AS positivos,
       round(100.0 * count(*) FILTER (WHERE s.sentimiento = 'positivo') / count(*), 2)::DECIMAL(5,2)
         AS porcentaje_positivo
FROM product_reviews r JOIN review_sentiments s ON r.resena_id = s.resena_id
GROUP BY r.producto_id
"""


def sentiment_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percent per label for every catalog product, zeros included."""
    t = Tables(spark, tables_dir)
    return ops.sentiment_breakdown(t.catalog_products, _scored(t))


SENTIMENT_BREAKDOWN_SQL = """
WITH c AS (
  SELECT r.producto_id, count(*) AS total,
         count(*) FILTER (WHERE sentimiento = 'positivo') AS positivo,
         count(*) FILTER (WHERE sentimiento = 'neutral') AS neutral,
         count(*) FILTER (WHERE sentimiento = 'negativo') AS negativo
  FROM product_reviews r JOIN review_sentiments s ON r.resena_id = s.resena_id
  GROUP BY r.producto_id),
l AS (SELECT * FROM (VALUES ('positivo'), ('neutral'), ('negativo')) v(sentimiento))
SELECT p.producto_id, l.sentimiento,
       coalesce(CASE l.sentimiento WHEN 'positivo' THEN c.positivo
                                   WHEN 'neutral' THEN c.neutral ELSE c.negativo END, 0)::BIGINT
         AS cantidad,
       CASE WHEN coalesce(c.total, 0) > 0 THEN round(100.0 * (CASE l.sentimiento
              WHEN 'positivo' THEN c.positivo WHEN 'neutral' THEN c.neutral
              ELSE c.negativo END) / c.total, 2) ELSE 0.0 END AS porcentaje
FROM catalog_products p CROSS JOIN l LEFT JOIN c ON p.producto_id = c.producto_id
"""


def sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: scored count, label counts, first five distinct pros and cons."""
    t = Tables(spark, tables_dir)
    return ops.sentiment_report(t.catalog_products, _scored(t, text_heavy=True))


def product_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten words per product over its scored reviews."""
    return ops.product_keywords(_scored(Tables(spark, tables_dir), text_heavy=True))


_SCORED_SQL = """
s AS (SELECT r.producto_id, r.resena_id, r.texto_resena, r.pros, r.contras, x.sentimiento
      FROM product_reviews r JOIN review_sentiments x ON r.resena_id = x.resena_id)
"""
_KEYWORD_STOP = ", ".join(f"'{w}'" for w in ops.KEYWORD_STOP_WORDS)
PRODUCT_KEYWORDS_SQL = f"""
WITH {_SCORED_SQL},
f AS (SELECT producto_id, resena_id, 0 AS campo, texto_resena AS t FROM s
      UNION ALL SELECT producto_id, resena_id, 1, pros FROM s
      UNION ALL SELECT producto_id, resena_id, 2, contras FROM s),
l AS (SELECT producto_id, resena_id, campo,
             regexp_extract_all(lower(coalesce(t, '')), '{ops.KEYWORD_PATTERN}') AS ws FROM f),
w AS (SELECT producto_id, resena_id, campo, unnest(ws) AS palabra,
             unnest(range(len(ws))) AS pos FROM l),
c AS (SELECT producto_id, palabra, count(*) AS veces, min((resena_id, campo, pos)) AS primera
      FROM w WHERE palabra NOT IN ({_KEYWORD_STOP}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY producto_id ORDER BY veces DESC, primera)
        AS rank FROM c)
SELECT producto_id, rank::INTEGER AS rank, palabra, veces FROM r WHERE rank <= 10
"""

_STRIP = "regexp_replace({c}, '^{ws}+|{ws}+$', '', 'g')"


def _notes_sql(column: str) -> str:
    strip = _STRIP.replace("{ws}", WS_CLASS).replace("{c}", column)
    return f"""
n_{column} AS (SELECT producto_id, nota, min(resena_id) AS primera FROM (
    SELECT producto_id, resena_id, {strip} AS nota FROM s)
  WHERE nota IS NOT NULL AND length(nota) > 0 GROUP BY 1, 2),
l_{column} AS (SELECT producto_id, list(nota ORDER BY primera, nota) AS {column} FROM (
    SELECT *, row_number() OVER (PARTITION BY producto_id ORDER BY primera, nota) AS k
    FROM n_{column}) WHERE k <= 5 GROUP BY 1)"""


SENTIMENT_REPORT_SQL = f"""
WITH {_SCORED_SQL},
cnt AS (SELECT producto_id, count(*) AS total,
               count(*) FILTER (WHERE sentimiento = 'positivo') AS positivos,
               count(*) FILTER (WHERE sentimiento = 'neutral') AS neutrales,
               count(*) FILTER (WHERE sentimiento = 'negativo') AS negativos
        FROM s GROUP BY 1),
{_notes_sql("pros")},
{_notes_sql("contras")}
SELECT p.producto_id, p.nombre, p.categoria, coalesce(cnt.total, 0)::BIGINT AS total,
       coalesce(cnt.positivos, 0)::BIGINT AS positivos,
       coalesce(cnt.neutrales, 0)::BIGINT AS neutrales,
       coalesce(cnt.negativos, 0)::BIGINT AS negativos,
       coalesce(l_pros.pros, []::VARCHAR[]) AS pros,
       coalesce(l_contras.contras, []::VARCHAR[]) AS contras
FROM catalog_products p LEFT JOIN cnt ON cnt.producto_id = p.producto_id
LEFT JOIN l_pros ON l_pros.producto_id = p.producto_id
LEFT JOIN l_contras ON l_contras.producto_id = p.producto_id
"""


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best-liked other products of each clustered product's group."""
    t = Tables(spark, tables_dir)
    return ops.similar_products(t.catalog_products, t.cluster_assignments, _scored(t), 5)


SIMILAR_PRODUCTS_SQL = """
WITH share AS (
  SELECT r.producto_id,
         round(100.0 * count(*) FILTER (WHERE s.sentimiento = 'positivo') / count(*), 2)
           ::DECIMAL(5,2) AS pct
  FROM product_reviews r JOIN review_sentiments s ON r.resena_id = s.resena_id
  GROUP BY r.producto_id),
m AS (
  SELECT p.producto_id, p.categoria, c.grupo, p.nombre, p.precio, p.valoracion_media,
         p.total_opiniones, share.pct
  FROM catalog_products p JOIN cluster_assignments c ON p.producto_id = c.producto_id
  LEFT JOIN share ON share.producto_id = p.producto_id),
pairs AS (
  SELECT a.producto_id, b.producto_id AS similar_id, b.nombre, b.precio, b.valoracion_media,
         b.pct,
         row_number() OVER (PARTITION BY a.producto_id ORDER BY b.pct DESC NULLS LAST,
           b.valoracion_media DESC NULLS LAST, b.total_opiniones DESC NULLS LAST,
           b.producto_id) AS rank
  FROM m a JOIN m b ON a.categoria = b.categoria AND a.grupo = b.grupo
   AND a.producto_id <> b.producto_id)
SELECT producto_id, rank::INTEGER AS rank, similar_id, nombre, precio, valoracion_media,
       coalesce(pct::DOUBLE, 0.0) AS porcentaje_positivo
FROM pairs WHERE rank <= 5
"""


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each stored product question and fill the answer template."""
    t = Tables(spark, tables_dir)
    return ops.answer_questions(t.product_questions, t.catalog_products,
                                t.cluster_assignments, _scored(t, text_heavy=True))


def sentiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored reviews per category and sentiment label."""
    t = Tables(spark, tables_dir)
    return (_scored(t).join(t.catalog_products.select("producto_id", "categoria"),
                            "producto_id", "inner")
            .groupBy("categoria", "sentimiento").agg(F.count(F.lit(1)).alias("total")))


SENTIMENT_TOTALS_SQL = """
SELECT p.categoria, s.sentimiento, count(*) AS total
FROM product_reviews r JOIN review_sentiments s ON r.resena_id = s.resena_id
JOIN catalog_products p ON p.producto_id = r.producto_id
GROUP BY 1, 2
"""
