"""Jobs: review corpus statistics, rating labels, samples, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.functions.text import WS_CLASS
from vitrina.operators import text_stats as ops
from vitrina.sources.tables import Tables


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.memory_corpus(Tables(spark, tables_dir).product_reviews)


# The deduplicated memory-review corpus in SQL: the first review per exact text.
_CORPUS_SQL = """
corpus AS (
  SELECT resena_id, producto_id, texto_resena, pros, contras FROM (
    SELECT *, row_number() OVER (PARTITION BY texto_resena ORDER BY producto_id, resena_id) AS n
    FROM product_reviews WHERE starts_with(producto_id, 'ram_')) WHERE n = 1)
"""


def _normalized(column: str) -> str:
    return f"trim(regexp_replace(lower({column}), '{WS_CLASS}+', ' ', 'g'))"


def normalize_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated memory-review corpus with a normalized text column."""
    return ops.normalize_texts(_corpus(spark, tables_dir)).select(
        "resena_id", "producto_id", "texto_resena", "texto_limpio")


NORMALIZE_REVIEW_TEXTS_SQL = f"""
WITH {_CORPUS_SQL}
SELECT resena_id, producto_id, texto_resena,
       {_normalized("texto_resena")} AS texto_limpio
FROM corpus
"""


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most frequent words of the deduplicated memory-review corpus."""
    return ops.term_frequencies(_corpus(spark, tables_dir))


_EDGE = "[.,;:¡!¿?()\\[\\]{}\"'']"
_STOP = ", ".join(f"'{w}'" for w in ops.CORPUS_STOP_WORDS)
TERM_FREQUENCIES_SQL = f"""
WITH {_CORPUS_SQL},
l AS (SELECT producto_id, resena_id,
             string_split({_normalized("texto_resena")}, ' ') AS toks FROM corpus),
tok AS (
  SELECT producto_id, resena_id, pos,
         regexp_replace(tok, '^{_EDGE}+|{_EDGE}+$', '', 'g') AS palabra
  FROM (SELECT producto_id, resena_id, unnest(toks) AS tok,
               unnest(range(0, len(toks))) AS pos FROM l)),
c AS (
  SELECT palabra, count(*) AS veces, min((producto_id, resena_id, pos)) AS primera
  FROM tok WHERE length(palabra) >= 3 AND palabra NOT IN ({_STOP})
  GROUP BY palabra)
SELECT row_number() OVER (ORDER BY veces DESC, primera)::INTEGER AS rank, palabra, veces
FROM c ORDER BY veces DESC, primera LIMIT 20
"""


def frequent_cons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen most common whole normalized cons answers."""
    return ops.frequent_cons(_corpus(spark, tables_dir))


FREQUENT_CONS_SQL = f"""
WITH {_CORPUS_SQL},
a AS (SELECT {_normalized("contras")} AS contra, producto_id, resena_id
      FROM corpus WHERE contras IS NOT NULL),
c AS (SELECT contra, count(*) AS veces, min((producto_id, resena_id)) AS primera
      FROM a WHERE length(contra) > 0 GROUP BY contra)
SELECT row_number() OVER (ORDER BY veces DESC, primera)::INTEGER AS rank, contra, veces
FROM c ORDER BY veces DESC, primera LIMIT 15
"""


def real_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of 'no problems' answers and real complaints among the cons."""
    return ops.real_complaints(_corpus(spark, tables_dir))


_ANSWER_EDGE = "[.,;:¡!¿?]"
_NO_PROBLEM = ", ".join(f"'{w}'" for w in ops.NO_PROBLEM_ANSWERS)
REAL_COMPLAINTS_SQL = f"""
WITH {_CORPUS_SQL},
a AS (SELECT regexp_replace({_normalized("contras")},
                            '^{_ANSWER_EDGE}+|{_ANSWER_EDGE}+$', '', 'g') AS r
      FROM corpus WHERE contras IS NOT NULL)
SELECT CASE WHEN r IN ({_NO_PROBLEM}) THEN 'sin_problemas' ELSE 'queja_real' END AS tipo,
       count(*) AS total
FROM a WHERE length(r) > 0 GROUP BY 1
"""


def complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen most frequent words of the real complaints."""
    return ops.complaint_words(_corpus(spark, tables_dir))


def label_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts of rated reviews under the corpus preset."""
    return ops.rating_label_counts(Tables(spark, tables_dir).product_reviews, "corpus")


LABEL_BY_RATING_SQL = """
SELECT CASE WHEN valoracion < 2.5 THEN 'negativa' WHEN valoracion < 4 THEN 'neutra'
            ELSE 'positiva' END AS etiqueta, count(*) AS total
FROM product_reviews WHERE valoracion IS NOT NULL GROUP BY 1
"""


def stratified_review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded sample of ten non-blank memory reviews per rating class."""
    return ops.stratified_sample(Tables(spark, tables_dir).product_reviews, 10, 42)


def duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most repeated review texts with their copies and products."""
    return ops.duplicate_texts(Tables(spark, tables_dir).product_reviews, 10)


DUPLICATE_REVIEWS_SQL = """
WITH c AS (SELECT texto_resena, count(*) AS veces, count(DISTINCT producto_id) AS productos
           FROM product_reviews GROUP BY 1 HAVING count(*) > 1)
SELECT row_number() OVER (ORDER BY veces DESC, texto_resena)::INTEGER AS rank,
       texto_resena, veces, productos
FROM c ORDER BY veces DESC, texto_resena LIMIT 10
"""


def sentiment_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of stored labels with the reviewer's own rating, per class."""
    t = Tables(spark, tables_dir)
    return ops.sentiment_agreement(t.product_reviews, t.review_sentiments)


SENTIMENT_AGREEMENT_SQL = """
WITH j AS (SELECT CASE WHEN r.valoracion < 3 THEN 'negativo' WHEN r.valoracion = 3 THEN 'neutral'
                       ELSE 'positivo' END AS clase, s.sentimiento
           FROM product_reviews r JOIN review_sentiments s ON r.resena_id = s.resena_id
           WHERE r.valoracion IS NOT NULL)
SELECT clase, count(*) FILTER (WHERE sentimiento = clase) AS aciertos, count(*) AS total,
       round(100.0 * count(*) FILTER (WHERE sentimiento = clase) / count(*), 1) AS porcentaje
FROM j GROUP BY clase
"""
