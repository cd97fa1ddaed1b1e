"""Per-product review reports, similar products and templated answers.

All reports run for every product at once.  Per-product work is expressed as
grouped aggregations (partial aggregation absorbs hot products before the
shuffle) and top-k windows that Spark turns into ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.numbers import percent_half_up
from vitrina.functions.text import strip_ws

SENTIMENT_LABELS = ("positivo", "neutral", "negativo")

# Stop words dropped from product keywords.
KEYWORD_STOP_WORDS = (
    "aunque", "como", "cuando", "desde", "esta", "este", "estos", "estas",
    "hacer", "nada", "para", "pero", "porque", "producto", "sobre",
    "tambien", "también", "tiene", "todo",
)
# A keyword is a run of four or more Spanish lower-case letters.
KEYWORD_PATTERN = "[a-záéíóúüñ]{4,}"

# Question routing: the first intent whose trigger occurs in the lower-cased
# question wins; anything else gets a summary.
INTENT_TRIGGERS = (
    ("recomendacion", ("similar", "alternativa", "recomienda", "parecido")),
    ("quejas", ("queja", "problema", "contra", "malo", "negativ")),
    ("ventajas", ("ventaja", "bueno", "buena", "positivo", "positiva", "pros")),
)
QUESTION_MIN_CHARS = 3
QUESTION_MAX_CHARS = 300


def scored_reviews(reviews: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Reviews that have a stored sentiment; sentiments of gone reviews drop out."""
    return reviews.join(sentiments, "resena_id", "inner")


def positive_share(scored: DataFrame) -> DataFrame:
    """Scored count, positive count and positive percent per product."""
    return (scored.groupBy("producto_id")
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.count_if(F.col("sentimiento") == "positivo").alias("positivos"))
            .withColumn("porcentaje_positivo",
                        percent_half_up(F.col("positivos"), F.col("scored"))))


def sentiment_counts(scored: DataFrame) -> DataFrame:
    """Per product: scored total and the count of each of the three labels."""
    return (scored.groupBy("producto_id")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("sentimiento") == "positivo").alias("positivos"),
                 F.count_if(F.col("sentimiento") == "neutral").alias("neutrales"),
                 F.count_if(F.col("sentimiento") == "negativo").alias("negativos")))


def sentiment_breakdown(products: DataFrame, scored: DataFrame) -> DataFrame:
    """Count and percent of each label for every catalog product, zeros included."""
    counts = sentiment_counts(scored)
    base = (products.select("producto_id")
            .join(counts, "producto_id", "left")
            .withColumn("total", F.coalesce("total", F.lit(0))))
    per_label = F.array(*[
        F.struct(F.lit(label).alias("sentimiento"),
                 F.coalesce(F.col(column), F.lit(0)).cast("long").alias("cantidad"))
        for label, column in zip(SENTIMENT_LABELS, ("positivos", "neutrales", "negativos"))
    ])
    return (base.select("producto_id", "total", F.inline(per_label))
            .withColumn("porcentaje", F.when(
                F.col("total") > 0,
                F.round(F.col("cantidad") * 100.0 / F.col("total"), 2)).otherwise(F.lit(0.0)))
            .drop("total"))


def first_distinct_notes(scored: DataFrame, column: str, limit: int = 5) -> DataFrame:
    """The first ``limit`` distinct stripped, non-blank notes per product.

    Reviews are taken in ``resena_id`` order.  Each distinct note keeps the
    first review it appears in, then a top-k window keeps the first notes.
    """
    note = strip_ws(F.col(column))
    firsts = (scored.select("producto_id", "resena_id", note.alias("nota"))
              .where(F.col("nota").isNotNull() & (F.length("nota") > 0))
              .groupBy("producto_id", "nota")
              .agg(F.min("resena_id").alias("primera")))
    order = Window.partitionBy("producto_id").orderBy("primera", "nota")
    kept = (firsts.withColumn("n", F.row_number().over(order))
            .where(F.col("n") <= limit))
    return (kept.groupBy("producto_id")
            .agg(F.sort_array(F.collect_list(F.struct("n", "nota"))).alias("notas"))
            .select("producto_id", F.transform("notas", lambda s: s["nota"]).alias(column)))


def sentiment_report(products: DataFrame, scored: DataFrame) -> DataFrame:
    """Name, category, label counts and first distinct pros and cons per product."""
    counts = sentiment_counts(scored)
    pros = first_distinct_notes(scored, "pros")
    cons = first_distinct_notes(scored, "contras")
    empty = F.array().cast("array<string>")
    return (products.select("producto_id", "nombre", "categoria")
            .join(counts, "producto_id", "left")
            .join(pros, "producto_id", "left")
            .join(cons, "producto_id", "left")
            .select("producto_id", "nombre", "categoria",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("total", "positivos", "neutrales", "negativos")],
                    F.coalesce("pros", empty).alias("pros"),
                    F.coalesce("contras", empty).alias("contras")))


def product_keywords(scored: DataFrame, limit: int = 10,
                     stop_words=KEYWORD_STOP_WORDS) -> DataFrame:
    """Top words per product over text, pros and cons of its scored reviews.

    Ties on count keep the word seen first (review order, then field, then
    position in the field).  Reviews are sorted by product once and their words
    numbered, so a task counts nearly all words of its products in a hash table
    before anything else is shuffled, and a hot product spreads over several.
    """
    found = F.concat(*[
        F.regexp_extract_all(F.lower(F.coalesce(F.col(c), F.lit(""))), F.lit(KEYWORD_PATTERN), 0)
        for c in ("texto_resena", "pros", "contras")])
    words = (scored.select("producto_id", "resena_id", "texto_resena", "pros", "contras")
             .orderBy("producto_id", "resena_id")
             .select("producto_id", F.explode(found).alias("palabra"))
             .select("producto_id", "palabra", F.monotonically_increasing_id().alias("orden"))
             .where(~F.col("palabra").isin(*stop_words)))
    counted = (words.groupBy("producto_id", "palabra")
               .agg(F.count(F.lit(1)).alias("veces"), F.min("orden").alias("primera")))
    order = Window.partitionBy("producto_id").orderBy(F.desc("veces"), "primera")
    return (counted.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= limit)
            .select("producto_id", F.col("rank").cast("int"), "palabra", "veces"))


def clustered_products(products: DataFrame, clusters: DataFrame) -> DataFrame:
    """Products present in both the catalog and the cluster table, with their group."""
    return (products.select("producto_id", "categoria", "nombre", "precio",
                            "valoracion_media", "total_opiniones")
            .join(clusters.select("producto_id", "grupo"), "producto_id", "inner"))


def similar_products(products: DataFrame, clusters: DataFrame, scored: DataFrame,
                     limit: int = 5) -> DataFrame:
    """For every clustered product, the ``limit`` best-liked others of its group.

    The ranking inside a group does not depend on who asks, so the
    ``limit + 1`` best products of each group are enough for everyone: one
    top-k window per group (partial top-k before the shuffle, so a hot group
    costs no more than any other) gathers them into one short array per
    group, and each member joins its group's array and drops itself.  The
    arrays are bounded by ``limit + 1`` entries per group, and Spark's
    adaptive execution broadcasts them at runtime once their size is known.
    """
    limit = max(1, min(int(limit), 20))
    share = positive_share(scored).select("producto_id", "porcentaje_positivo")
    members = clustered_products(products, clusters).join(share, "producto_id", "left")
    order = Window.partitionBy("categoria", "grupo").orderBy(
        F.col("porcentaje_positivo").desc_nulls_last(),
        F.col("valoracion_media").desc_nulls_last(),
        F.col("total_opiniones").desc_nulls_last(),
        F.col("producto_id").asc())
    short = (members.withColumn("cand_rank", F.row_number().over(order))
             .where(F.col("cand_rank") <= limit + 1))
    # Each group's short list as one sorted array of at most limit + 1 entries.
    lists = (short.groupBy("categoria", "grupo")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "cand_rank", F.col("producto_id").alias("similar_id"), "nombre", "precio",
                 "valoracion_media", "porcentaje_positivo"))).alias("lista")))
    others = F.slice(F.filter("lista", lambda c: c["similar_id"] != F.col("producto_id")),
                     1, limit)
    return (members.select("producto_id", "categoria", "grupo")
            .join(lists, ["categoria", "grupo"], "inner")
            .select("producto_id", F.posexplode(others).alias("pos", "c"))
            .select("producto_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("c.similar_id").alias("similar_id"), F.col("c.nombre").alias("nombre"),
                    F.col("c.precio").alias("precio"),
                    F.col("c.valoracion_media").alias("valoracion_media"),
                    F.coalesce(F.col("c.porcentaje_positivo").cast("double"),
                               F.lit(0.0)).alias("porcentaje_positivo")))


def _percent_text(count_col: str, total_col: str) -> F.Column:
    """A label percent as the answers print it: ``50.0``, ``33.33``, ``0``."""
    pct = F.round(F.col(count_col) * 100.0 / F.col(total_col), 2)
    return F.when(F.col(total_col) > 0, pct.cast("string")).otherwise(F.lit("0"))


def route_intent(text: F.Column) -> F.Column:
    """Intent of a lower-cased question by keyword; the first match wins."""
    expr = F.lit("resumen")
    for intent, triggers in reversed(INTENT_TRIGGERS):
        hit = F.lit(False)
        for word in triggers:
            hit = hit | text.contains(word)
        expr = F.when(hit, F.lit(intent)).otherwise(expr)
    return expr


def answer_questions(questions: DataFrame, products: DataFrame, clusters: DataFrame,
                     scored: DataFrame) -> DataFrame:
    """Answer every ``(producto_id, pregunta)`` with the shop's Spanish templates.

    A question that is too short or too long, or asks about an unknown (or,
    for alternatives, unclustered) product, gets an ``estado`` saying why and
    no answer, so one bad question never fails the job.
    """
    asked = questions.select("producto_id").distinct()
    # Reports and keywords are needed only for products someone asked about;
    # alternatives need every product's share, so they use all scored reviews.
    scored_asked = scored.join(asked, "producto_id", "left_semi")
    report = sentiment_report(products.join(asked, "producto_id", "left_semi"), scored_asked)
    keywords = (product_keywords(scored_asked).where(F.col("rank") <= 5)
                .groupBy("producto_id")
                .agg(F.sort_array(F.collect_list(F.struct("rank", "palabra"))).alias("kw"))
                .select("producto_id", F.array_join(
                    F.transform("kw", lambda s: s["palabra"]), ", ").alias("palabras")))
    alternatives = (similar_products(products, clusters, scored, 5)
                    .join(asked, "producto_id", "left_semi")
                    .groupBy("producto_id")
                    .agg(F.sort_array(F.collect_list(F.struct("rank", "nombre"))).alias("alt"))
                    .select("producto_id", F.array_join(
                        F.transform("alt", lambda s: s["nombre"]), "; ").alias("alternativas")))
    clustered = clusters.select("producto_id", F.lit(True).alias("agrupado"))

    q = (questions.withColumn("pregunta_limpia", strip_ws(F.col("pregunta")))
         .withColumn("largo", F.length("pregunta_limpia"))
         .withColumn("tipo_respuesta", route_intent(F.lower("pregunta_limpia"))))
    ctx = (q.join(report.withColumn("existe", F.lit(True)), "producto_id", "left")
           .join(keywords, "producto_id", "left")
           .join(alternatives, "producto_id", "left")
           .join(clustered, "producto_id", "left"))

    neg = _percent_text("negativos", "total")
    pos = _percent_text("positivos", "total")
    neu = _percent_text("neutrales", "total")
    cons3 = F.array_join(F.slice("contras", 1, 3), "; ")
    pros3 = F.array_join(F.slice("pros", 1, 3), "; ")
    answer = (
        F.when(F.col("tipo_respuesta") == "recomendacion",
               F.concat(F.lit("Alternativas del mismo grupo: "),
                        F.coalesce("alternativas", F.lit(""))))
        .when(F.col("tipo_respuesta") == "quejas",
              F.concat(F.lit("El "), neg, F.lit("% de las reseñas analizadas son negativas. "
                                                 "Quejas encontradas: "),
                       F.when(F.size("contras") > 0, cons3)
                       .otherwise(F.lit("No hay contras escritos."))))
        .when(F.col("tipo_respuesta") == "ventajas",
              F.concat(F.lit("El "), pos, F.lit("% de las reseñas analizadas son positivas. "
                                                 "Ventajas encontradas: "),
                       F.when(F.size("pros") > 0, pros3)
                       .otherwise(F.lit("No hay ventajas escritas."))))
        .otherwise(F.concat(
            F.lit("Se analizaron "), F.col("total").cast("string"), F.lit(" reseñas: "),
            pos, F.lit("% positivas, "), neu, F.lit("% neutrales y "), neg,
            F.lit("% negativas. Palabras frecuentes: "),
            F.coalesce("palabras", F.lit("")), F.lit("."))))
    status = (F.when(F.col("largo") < QUESTION_MIN_CHARS, F.lit("pregunta_demasiado_corta"))
              .when(F.col("largo") > QUESTION_MAX_CHARS, F.lit("pregunta_demasiado_larga"))
              .when(F.col("existe").isNull(), F.lit("producto_no_encontrado"))
              .when((F.col("tipo_respuesta") == "recomendacion") & F.col("agrupado").isNull(),
                    F.lit("producto_sin_grupo"))
              .otherwise(F.lit("ok")))
    return (ctx.withColumn("estado", status)
            .select("question_id", "producto_id",
                    F.col("pregunta_limpia").alias("pregunta"),
                    F.when(F.col("estado") == "ok", F.col("tipo_respuesta")).alias("tipo_respuesta"),
                    "estado",
                    F.when(F.col("estado") == "ok", answer).alias("respuesta")))
