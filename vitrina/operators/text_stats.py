"""Review corpus statistics: dedupe, normalization, word counts, labels, samples.

Word rankings that break ties by "first appearance" sort the texts once and
number their words.  A count and the least number are both plain numbers, so
words are counted in hash tables and never sorted or shuffled one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.text import collapse_ws, is_blank, strip_chars

# Stop words of corpus word counts (articles, prepositions, the product noun).
CORPUS_STOP_WORDS = (
    "a", "al", "con", "de", "del", "el", "en", "es", "esta", "las", "lo", "los",
    "más", "muy", "para", "pero", "por", "que", "se", "sin", "son", "todo", "un",
    "una", "y", "como", "ram", "memoria", "memorias",
)
# Stop words added when counting the words of real complaints.
COMPLAINT_EXTRA_STOP_WORDS = (
    "algo", "ahora", "hay", "mas", "momento", "nada", "ninguna", "ninguno",
    "puede", "ser", "tiene",
)
# Punctuation stripped from both ends of a corpus token.
TOKEN_EDGE_CHARS = ".,;:¡!¿?()[]{}\"'"
# Punctuation stripped from both ends of a whole cons answer.
ANSWER_EDGE_CHARS = ".,;:¡!¿?"
# Cons answers that mean "no problems".
NO_PROBLEM_ANSWERS = (
    "ninguno", "ninguna", "nada", "no", "de momento ninguno", "de momento ninguna",
    "ninguno de momento", "ninguno por el momento",
)

# Three-way rating labels: (negative, neutral, positive) and their rules.
RATING_PRESETS = {
    # below 2.5, 2.5 to below 4, 4 and up
    "corpus": ("negativa", "neutra", "positiva"),
    # below 3, exactly 3, above 3
    "validation": ("negativo", "neutral", "positivo"),
    # 1-2, 3, 4-5 stars
    "stars": ("negativo", "neutral", "positivo"),
}


def label_by_rating(rating: Column, preset: str = "corpus") -> Column:
    """Three-way label of a rating under a named preset."""
    neg, neu, pos = RATING_PRESETS[preset]
    if preset == "corpus":
        return (F.when(rating < 2.5, neg).when(rating < 4, neu)
                .when(rating >= 4, pos))
    if preset == "validation":
        return F.when(rating < 3, neg).when(rating == 3, neu).when(rating > 3, pos)
    return (F.when(rating <= 2, neg).when(rating == 3, neu).when(rating >= 4, pos))


def memory_corpus(reviews: DataFrame, prefix: str = "ram_") -> DataFrame:
    """One review per exact text: the first by (producto_id, resena_id).

    The minimum of a struct is a partial aggregate that sorts its rows.  Reviews
    are first dealt out by id, so that a task sorts a small even share instead of
    all that a large file holds; there a text repeated a million times is reduced
    before texts are brought together.
    """
    first = F.min(F.struct("producto_id", "resena_id", "valoracion", "pros", "contras"))
    return (reviews.where(F.col("producto_id").startswith(prefix))
            .repartition("resena_id")
            .groupBy("texto_resena").agg(first.alias("r"))
            .select(F.col("r.resena_id").alias("resena_id"),
                    F.col("r.producto_id").alias("producto_id"),
                    "texto_resena",
                    F.col("r.valoracion").alias("valoracion"),
                    F.col("r.pros").alias("pros"),
                    F.col("r.contras").alias("contras")))


def normalize_texts(corpus: DataFrame) -> DataFrame:
    """Add the lower-cased, whitespace-collapsed text."""
    return corpus.withColumn("texto_limpio", collapse_ws(F.col("texto_resena")))


def _top_by_count(items: DataFrame, value: str, limit: int, out: str) -> DataFrame:
    """Top ``limit`` values by count; ties by first appearance (``orden``)."""
    counted = (items.groupBy(value)
               .agg(F.count(F.lit(1)).alias("veces"), F.min("orden").alias("primera")))
    top = counted.orderBy(F.desc("veces"), F.asc("primera")).limit(limit)
    order = Window.orderBy(F.desc("veces"), F.asc("primera"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      F.col(value).alias(out), "veces")


def corpus_tokens(corpus: DataFrame, text: Column, stop_words) -> DataFrame:
    """Tokens of a text column, numbered in corpus order, edge punctuation stripped."""
    return (corpus.select("producto_id", "resena_id", text.alias("texto"))
            .orderBy("producto_id", "resena_id")
            .select(F.explode(F.split("texto", " ")).alias("tok"))
            .select(strip_chars(F.col("tok"), TOKEN_EDGE_CHARS).alias("palabra"),
                    F.monotonically_increasing_id().alias("orden"))
            .where((F.length("palabra") >= 3) & ~F.col("palabra").isin(*stop_words)))


def term_frequencies(corpus: DataFrame, limit: int = 20,
                     stop_words=CORPUS_STOP_WORDS) -> DataFrame:
    """Most frequent words of the normalized corpus."""
    tokens = corpus_tokens(corpus, collapse_ws(F.col("texto_resena")), stop_words)
    return _top_by_count(tokens, "palabra", limit, "palabra")


def frequent_cons(corpus: DataFrame, limit: int = 15) -> DataFrame:
    """Most common whole normalized cons answers."""
    answers = (corpus.where(F.col("contras").isNotNull())
               .select(collapse_ws(F.col("contras")).alias("contra"),
                       F.struct("producto_id", "resena_id").alias("orden"))
               .where(F.length("contra") > 0))
    return _top_by_count(answers, "contra", limit, "contra")


def complaint_kind(corpus: DataFrame) -> DataFrame:
    """Each non-empty cons answer as ``sin_problemas`` or ``queja_real``."""
    answer = strip_chars(collapse_ws(F.col("contras")), ANSWER_EDGE_CHARS)
    return (corpus.where(F.col("contras").isNotNull())
            .withColumn("respuesta", answer)
            .where(F.length("respuesta") > 0)
            .withColumn("tipo", F.when(F.col("respuesta").isin(*NO_PROBLEM_ANSWERS),
                                       F.lit("sin_problemas")).otherwise(F.lit("queja_real"))))


def real_complaints(corpus: DataFrame) -> DataFrame:
    """Counts of "no problems" answers and real complaints."""
    return complaint_kind(corpus).groupBy("tipo").agg(F.count(F.lit(1)).alias("total"))


def complaint_words(corpus: DataFrame, limit: int = 15) -> DataFrame:
    """Most frequent words of the real complaints."""
    real = complaint_kind(corpus).where(F.col("tipo") == "queja_real")
    tokens = corpus_tokens(real, collapse_ws(F.col("contras")),
                           CORPUS_STOP_WORDS + COMPLAINT_EXTRA_STOP_WORDS)
    return _top_by_count(tokens, "palabra", limit, "palabra")


def rating_label_counts(reviews: DataFrame, preset: str = "corpus") -> DataFrame:
    """Class counts of rated reviews under a preset."""
    return (reviews.where(F.col("valoracion").isNotNull())
            .groupBy(label_by_rating(F.col("valoracion"), preset).alias("etiqueta"))
            .agg(F.count(F.lit(1)).alias("total")))


def stratified_sample(reviews: DataFrame, per_class: int = 10, seed: int = 42,
                      prefix: str = "ram_") -> DataFrame:
    """A repeatable pseudo-random sample of non-blank rated reviews per class.

    Rows are ordered by a seeded hash of the review id; the top-k window
    becomes a partial top-k per partition, so no class is gathered whole.
    Reviews are dealt out by id before, so that a task sorts an even share.
    """
    cand = (reviews.where(F.col("producto_id").startswith(prefix)
                          & F.col("valoracion").isNotNull()
                          & ~is_blank(F.col("texto_resena")))
            .select("resena_id", "valoracion", "texto_resena")
            .repartition("resena_id")
            .withColumn("clase", label_by_rating(F.col("valoracion"), "validation")))
    order = Window.partitionBy("clase").orderBy(
        F.xxhash64(F.lit(seed), F.col("resena_id")), F.col("resena_id"))
    return (cand.withColumn("n", F.row_number().over(order))
            .where(F.col("n") <= per_class)
            .select("clase", "resena_id", "valoracion", "texto_resena"))


def duplicate_texts(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """The most repeated exact texts, with copies and distinct products."""
    counted = (reviews.groupBy("texto_resena")
               .agg(F.count(F.lit(1)).alias("veces"),
                    F.count_distinct("producto_id").alias("productos"))
               .where(F.col("veces") > 1))
    top = counted.orderBy(F.desc("veces"), F.asc("texto_resena")).limit(limit)
    order = Window.orderBy(F.desc("veces"), F.asc("texto_resena"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "texto_resena", "veces", "productos")


def sentiment_agreement(reviews: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Per rating class, how often the stored label matches the rating's label."""
    joined = (reviews.where(F.col("valoracion").isNotNull())
              .select("resena_id", label_by_rating(F.col("valoracion"), "validation")
                      .alias("clase"))
              .join(sentiments.select("resena_id", "sentimiento"), "resena_id"))
    return (joined.groupBy("clase")
            .agg(F.count_if(F.col("sentimiento") == F.col("clase")).alias("aciertos"),
                 F.count(F.lit(1)).alias("total"))
            .withColumn("porcentaje", F.round(F.col("aciertos") * 100.0 / F.col("total"), 1)))
