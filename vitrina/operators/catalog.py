"""Catalog joins, slices, search and summary counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.text import is_blank, like_escape
from vitrina.sources.tables import CATEGORY_PREFIXES, GPU, MEMORY

PRICE_BANDS = (("0-100", 100), ("100-500", 500), ("500-1000", 1000))
PRICE_TOP_BAND = "1000+"
RATING_BANDS = (("0-2", 2), ("2-3", 3), ("3-4", 4))
RATING_TOP_BAND = "4-5"
UNRATED = "sin_valoracion"

# Display labels of category codes and cluster names.
CATEGORY_LABELS = {"memoria_ram": "Memoria RAM", "tarjeta_grafica": "Tarjeta gráfica"}
GROUP_LABELS = {"alta_gama": "Alta gama", "gama_media": "Gama media",
                "ficha_incompleta": "Ficha incompleta"}


def category_of_id(col: Column) -> Column:
    """Category from an id prefix (``ram_`` or ``gpu_``); null otherwise."""
    expr = None
    for prefix, category in CATEGORY_PREFIXES:
        cond = col.startswith(prefix)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr


def band(col: Column, bands, top: str) -> Column:
    """Label of the first band whose exclusive upper bound exceeds the value."""
    expr = None
    for label, upper in bands:
        cond = col < upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))


def category_summary(products: DataFrame) -> DataFrame:
    """Product count, mean price, unweighted mean rating and summed rating count."""
    return (products.groupBy("categoria")
            .agg(F.count(F.lit(1)).alias("total_productos"),
                 (F.sum("precio").cast("double") / F.count("precio")).alias("precio_medio"),
                 F.avg(F.col("valoracion_media").cast("double")).alias("valoracion_media"),
                 F.sum("total_opiniones").cast("long").alias("total_opiniones")))


def brand_price_stats(products: DataFrame) -> DataFrame:
    """Price count, mean (2 places), min and max per brand, ranked by exact mean.

    Sums are kept in whole cents, so means are rounded half up and ranked from
    their exact value; the rank window runs over one row per brand.
    """
    stats = (products.where(F.col("marca").isNotNull())
             .groupBy("marca")
             .agg(F.count("precio").alias("cantidad"),
                  F.sum((F.col("precio") * 100).cast("long")).alias("__centimos"),
                  F.min("precio").alias("precio_min"),
                  F.max("precio").alias("precio_max")))
    order = Window.orderBy(F.desc_nulls_last(F.col("__centimos") / F.col("cantidad")), F.asc("marca"))
    rounded = F.expr("(2 * __centimos + cantidad) div (2 * cantidad)")
    return stats.select(
        "marca", "cantidad",
        (rounded / 100).alias("precio_medio"),
        "precio_min", "precio_max",
        F.row_number().over(order).cast("int").alias("rank"))


def price_bands(products: DataFrame) -> DataFrame:
    """Counts per category and price band; empty bands are omitted."""
    return (products.withColumn("rango", band(F.col("precio"), PRICE_BANDS, PRICE_TOP_BAND))
            .groupBy("categoria", "rango").agg(F.count(F.lit(1)).alias("total")))


def rating_bands(products: DataFrame) -> DataFrame:
    """Counts per category and rating band, unrated products apart."""
    rating = F.col("valoracion_media")
    label = F.when(rating.isNull(), F.lit(UNRATED)).otherwise(
        band(rating, RATING_BANDS, RATING_TOP_BAND))
    return (products.withColumn("rango", label)
            .groupBy("categoria", "rango").agg(F.count(F.lit(1)).alias("total")))


def result_counts(clusters: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Stored cluster and sentiment rows per category, zero-filled."""
    cluster_counts = clusters.groupBy("categoria").agg(F.count(F.lit(1)).alias("n"))
    sentiment_counts = (sentiments.select(category_of_id(F.col("resena_id")).alias("categoria"))
                        .where(F.col("categoria").isNotNull())
                        .groupBy("categoria").agg(F.count(F.lit(1)).alias("n")))
    grid = F.array(*[F.lit(c) for c in (MEMORY, GPU)])

    def fill(counts: DataFrame, kind: str) -> DataFrame:
        wanted = counts.sparkSession.range(1).select(
            F.lit(kind).alias("tipo"), F.explode(grid).alias("categoria"))
        return (wanted.join(counts, "categoria", "left")
                .select("tipo", "categoria", F.coalesce("n", F.lit(0)).cast("long").alias("total")))

    return fill(cluster_counts, "clustering").unionByName(fill(sentiment_counts, "sentimiento"))


def cluster_sizes(clusters: DataFrame) -> DataFrame:
    """Products per category and named cluster."""
    return (clusters.groupBy("categoria", "grupo", "nombre_grupo")
            .agg(F.count(F.lit(1)).alias("total")))


def search_products(products: DataFrame, categoria: str | None = None,
                    texto: str | None = None, marca: str | None = None,
                    precio_min: float | None = None, precio_max: float | None = None,
                    orden: str = "precio", limit: int = 10) -> DataFrame:
    """Catalog search with optional ANDed filters, one sort and a clamped limit.

    A price bound of 0 means unset.  ``orden`` is ``precio`` (ascending),
    ``valoracion`` (descending, unrated first) or ``opiniones`` (descending);
    anything else sorts by price.  Every order ends with ``producto_id`` so
    the first rows are always the same ones.
    """
    df = products
    if categoria:
        df = df.where(F.col("categoria") == categoria)
    if texto and texto.strip():
        df = df.where(F.col("nombre").ilike(f"%{like_escape(texto.strip())}%"))
    if marca:
        df = df.where(F.col("marca") == marca)
    if precio_min:
        df = df.where(F.col("precio") >= precio_min)
    if precio_max:
        df = df.where(F.col("precio") <= precio_max)
    if orden == "valoracion":
        order = [F.col("valoracion_media").desc_nulls_first()]
    elif orden == "opiniones":
        order = [F.col("total_opiniones").desc_nulls_first()]
    else:
        order = [F.col("precio").asc()]
    limit = max(1, min(int(limit), 50))
    return (df.orderBy(*order, F.col("producto_id").asc()).limit(limit)
            .select("producto_id", "nombre", "marca", "categoria", "precio",
                    "valoracion_media", "total_opiniones"))


def relabel_clusters(clusters: DataFrame) -> DataFrame:
    """Cluster table with readable category and group labels."""
    cat_map = F.create_map(*[F.lit(x) for kv in CATEGORY_LABELS.items() for x in kv])
    grp_map = F.create_map(*[F.lit(x) for kv in GROUP_LABELS.items() for x in kv])
    return clusters.select(
        "producto_id", "grupo",
        F.coalesce(F.try_element_at(cat_map, F.col("categoria")), F.col("categoria"))
        .alias("categoria_label"),
        F.coalesce(F.try_element_at(grp_map, F.col("nombre_grupo")),
                   F.regexp_replace("nombre_grupo", "_", " ")).alias("grupo_label"))


def products_with_specs(products: DataFrame, specs: DataFrame, how: str = "inner") -> DataFrame:
    """Memory products with their spec rows; both source labels kept apart."""
    return (products.where(F.col("categoria") == MEMORY)
            .withColumnRenamed("fuente", "fuente_producto")
            .join(specs.withColumnRenamed("fuente", "fuente_specs"), "producto_id", how))


def product_sheets(products: DataFrame, gpu_specs: DataFrame, stars: DataFrame) -> DataFrame:
    """Graphics-card sheets: product, specs and star counts where all three exist."""
    return (products.select("producto_id", "nombre", "precio", "valoracion_media")
            .join(gpu_specs.select("producto_id", "gpu", "memoria_vram", "bus_memoria"),
                  "producto_id")
            .join(stars.select("producto_id", "estrellas_5", "estrellas_4", "estrellas_3",
                               "estrellas_2", "estrellas_1"), "producto_id"))


def reviews_with_product(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every review with its product's name, brand and category."""
    return (reviews.select("resena_id", "producto_id", "valoracion", "texto_resena")
            .join(products.select("producto_id", "nombre", "marca", "categoria"), "producto_id")
            .select("resena_id", "producto_id", "nombre", "marca", "categoria",
                    "valoracion", "texto_resena"))


def category_slice(child: DataFrame, products: DataFrame, categoria: str) -> DataFrame:
    """Child rows whose product is in a category; each child row at most once."""
    return child.join(products.where(F.col("categoria") == categoria)
                      .select("producto_id"), "producto_id", "left_semi")


def pending_reviews(reviews: DataFrame, sentiments: DataFrame,
                    prefix: str = "ram_") -> DataFrame:
    """Reviews of one category with a non-blank text and no stored sentiment."""
    return (reviews.where(F.col("producto_id").startswith(prefix) & ~is_blank(F.col("texto_resena")))
            .join(sentiments.select("resena_id"), "resena_id", "left_anti")
            .select("resena_id", "producto_id", "texto_resena"))


def top_products_per_cluster(products: DataFrame, clusters: DataFrame,
                             limit: int = 5) -> DataFrame:
    """Showcase products per cluster: dearest graphics cards, lowest-id memory."""
    joined = (products.select("producto_id", "categoria", "nombre", "precio")
              .join(clusters.select("producto_id", "grupo"), "producto_id"))
    order = Window.partitionBy("categoria", "grupo").orderBy(
        F.when(F.col("categoria") == GPU, F.col("precio")).desc_nulls_last(),
        F.col("producto_id").asc())
    return (joined.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= limit)
            .select("categoria", "grupo", F.col("rank").cast("int"), "producto_id",
                    "nombre", "precio"))


def ordered_preview(df: DataFrame, columns: list, key: str, limit: int | None = None) -> DataFrame:
    """Chosen columns in key order, optionally the first ``limit`` rows (a top-k)."""
    out = df.select(*columns).orderBy(key)
    return out.limit(limit) if limit else out
