"""Cleaning of raw crawl records into the four catalog tables.

Memory modules arrive as listing cards plus nested detail records; graphics
cards arrive as records extracted from product pages, with parallel review
lists and a free-form spec map.  Every step is a projection, a generator or
a grouped aggregate over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.encoding import repair_encoding
from vitrina.functions.memory import (capacity_allowed, tag_brand, title_capacity,
                                      title_frequency)
from vitrina.sources.tables import GPU, MEMORY

STAR_COLUMNS = tuple(f"estrellas_{k}" for k in (5, 4, 3, 2, 1))
REVIEW_FIELDS = ("valoracion", "fecha_resena_texto", "variante_modelo", "texto_resena",
                 "pros", "contras", "likes", "numero_respuestas")
GPU_SPEC_COLUMNS = ("gpu", "memoria_vram", "tipo_memoria", "bus_memoria", "ancho_banda_memoria",
                    "velocidad_memoria", "reloj_base", "reloj_boost", "salidas_video",
                    "resolucion_maxima")
# Graphics-card records: one listing page shows this many cards.
GPU_PAGE_SIZE = 24
# Source labels written by the cleaning steps.
MEMORY_SOURCE = "listado+detalle"
GPU_THRESHOLD_SOURCE = "media_threshold_classification"
GPU_STAR_SOURCE = "gpu_ia"


def successful(details: DataFrame) -> DataFrame:
    """Detail records of pages that were fetched and parsed (no error)."""
    return details.where(F.col("error").isNull())


def tag_brands(listing: DataFrame) -> DataFrame:
    """Brand of every distinct listed name."""
    return (listing.where(F.col("nombre").isNotNull()).select("nombre").distinct()
            .withColumn("marca", tag_brand(F.col("nombre"))))


def backfill_frequency(details: DataFrame) -> DataFrame:
    """Stored MHz per detail record, else the first plausible number of its title."""
    return successful(details).select(
        "crawl_id", "id", "url",
        F.coalesce(F.col("especificaciones.frecuencia_mhz"), title_frequency("nombre"))
        .cast("int").alias("frecuencia_mhz"))


def reconcile_capacity(details: DataFrame) -> DataFrame:
    """Capacity from the title, else the stored one if allowed; size per module redone.

    With a capacity and a non-zero module count, their quotient replaces the
    per-module size when it is an allowed size (otherwise the stored size
    stays).  Without them, a per-module size that is not allowed becomes null.
    """
    spec = "especificaciones"
    stored = F.col(f"{spec}.capacidad_gb").cast("double")
    capacity = F.coalesce(title_capacity("nombre"), F.when(capacity_allowed(stored), stored))
    modules = F.col(f"{spec}.num_modulos")
    per_module = F.col(f"{spec}.capacidad_por_modulo_gb").cast("double")
    quotient = capacity / modules
    per = (F.when(capacity.isNotNull() & modules.isNotNull() & (modules != 0),
                  F.when(capacity_allowed(quotient), quotient).otherwise(per_module))
           .when(capacity_allowed(per_module), per_module))
    return successful(details).select(
        "crawl_id", "id", "nombre", capacity.alias("capacidad_gb"),
        modules.alias("num_modulos"), per.alias("capacidad_por_modulo_gb"))


def flatten_star_counts(details: DataFrame) -> DataFrame:
    """Five star counts (0 when missing) and their source per detail record."""
    stars = "opiniones.desglose_estrellas"
    return successful(details).select(
        "crawl_id", "id",
        *[F.coalesce(F.col(f"{stars}.{c}"), F.lit(0)).cast("int").alias(c) for c in STAR_COLUMNS],
        F.col("opiniones.fuente_desglose").alias("fuente_desglose"))


def explode_detail_reviews(details: DataFrame) -> DataFrame:
    """Nested reviews as rows with ids ``<id>_<1-based position>``; author dropped."""
    return (successful(details)
            .select("crawl_id", "id", F.posexplode("resenas").alias("pos", "r"))
            .select("crawl_id",
                    F.concat_ws("_", "id", (F.col("pos") + 1).cast("string")).alias("resena_id"),
                    F.col("id").alias("producto_id"),
                    *[F.col(f"r.{c}").alias(c) for c in REVIEW_FIELDS]))


def repair_review_texts(reviews: DataFrame) -> DataFrame:
    """Review text, pros and cons with mojibake undone."""
    return reviews.select("resena_id", *[repair_encoding(F.col(c)).alias(c)
                                         for c in ("texto_resena", "pros", "contras")])


# ---- graphics-card records -------------------------------------------------

def gpu_product_id(id_col: Column) -> Column:
    """``gpu_`` plus the number zero-padded to at least four digits, never cut."""
    digits = id_col.cast("string")
    width = F.greatest(F.lit(4), F.length(digits))
    return F.concat(F.lit("gpu_"), F.lpad(digits, width, "0"))


def _nonzero(col: Column) -> Column:
    return F.when(col.isNotNull() & (col != 0), col)


def _spec(key: str) -> Column:
    return F.try_element_at(F.col("info_descriptiva"), F.lit(key))


def _nonempty(col: Column) -> Column:
    return F.when(col.isNotNull() & (col != ""), col)


def conform_gpu_specs(records: DataFrame) -> DataFrame:
    """Ten spec columns per record; VRAM and bandwidth from the spec map first."""
    vram = F.coalesce(_nonempty(_spec("Memoria VRAM")), F.col("memoria_vram"))
    bandwidth = F.coalesce(_nonempty(_spec("Ancho de banda memoria")),
                           _spec("Ancho de banda de memoria"))
    cols = {c: F.col(c) for c in GPU_SPEC_COLUMNS}
    cols["memoria_vram"] = vram
    cols["ancho_banda_memoria"] = bandwidth
    return records.select("source_key", "posicion",
                          gpu_product_id(F.col("id_producto")).alias("producto_id"),
                          *[cols[c].alias(c) for c in GPU_SPEC_COLUMNS])


def conform_gpu_products(records: DataFrame) -> DataFrame:
    """One catalog product row per graphics-card record."""
    truncated = [("numero_total_opiniones", "total_opiniones"),
                 ("numero_recomendaciones", "numero_recomendaciones")]
    return records.select(
        "source_key", F.col("posicion").alias("posicion_listado"),
        gpu_product_id(F.col("id_producto")).alias("producto_id"),
        F.col("modelo").alias("nombre"), "url", "marca",
        F.lit(GPU).alias("categoria"), F.lit("EUR").alias("moneda"),
        F.coalesce(_nonzero(F.col("precio_fijo")), F.col("precio")).cast("double").alias("precio"),
        F.coalesce(_nonzero(F.col("valoracion_media")), F.col("valoracion")).cast("double")
        .alias("valoracion_media"),
        *[F.coalesce(F.col(src).cast("int"), F.lit(0)).alias(dst) for src, dst in truncated],
        F.coalesce(F.size("texto_resena"), F.lit(0)).cast("int").alias("total_resenas_con_texto"),
        F.col("porcentaje_recomendacion").cast("double").alias("porcentaje_recomendacion"),
        (F.lit(1) + F.floor((F.col("posicion") - 1) / GPU_PAGE_SIZE)).cast("int")
        .alias("pagina_origen"),
        F.lit(True).alias("presente_en_detalle"))


def gpu_file_gate(records: DataFrame) -> DataFrame:
    """Per dataset file: rows, repeated ids and urls, missing names and prices, and whether it passes."""
    price = F.coalesce(_nonzero(F.col("precio_fijo")), F.col("precio"))
    counts = records.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("registros"),
        (F.count(F.lit(1)) - F.count_distinct("id_producto")).alias("ids_repetidos"),
        (F.count(F.lit(1)) - F.count_distinct("url") - F.max(F.col("url").isNull().cast("int"))).alias("urls_repetidas"),
        F.count_if(F.col("modelo").isNull() | (F.col("modelo") == "")).alias("sin_nombre"),
        F.count_if(price.isNull()).alias("sin_precio"))
    faults = F.col("ids_repetidos") + F.col("urls_repetidas") + F.col("sin_nombre") + F.col("sin_precio")
    return counts.withColumn("apto", faults == 0)


def gpu_star_counts(records: DataFrame) -> DataFrame:
    """Star columns of graphics-card records as stored (threshold flags)."""
    return records.select(
        "source_key", "posicion", gpu_product_id(F.col("id_producto")).alias("producto_id"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in STAR_COLUMNS],
        F.coalesce(F.col("fuente_desglose"), F.lit(GPU_STAR_SOURCE)).alias("fuente_desglose"))


def zip_gpu_reviews(records: DataFrame) -> DataFrame:
    """Review rows from the parallel lists of each record, aligned by index.

    Empty texts are skipped but keep their index in the id.  Pros and cons
    count only when their list is as long as the texts, and become null when
    equal to the text.  Dates come from the first non-empty date list.
    """
    dates = F.when(F.size("fecha_resena_texto") > 0, F.col("fecha_resena_texto")).otherwise(
        F.col("fecha_resena_texto_alt"))
    n = F.size("texto_resena")
    texts = (records.select("source_key", "posicion",
                            gpu_product_id(F.col("id_producto")).alias("producto_id"),
                            dates.alias("fechas"), "pros", "contras",
                            n.alias("n"), F.posexplode("texto_resena").alias("i", "texto"))
             .where(F.col("texto").isNotNull() & (F.col("texto") != "")))

    def aligned(list_col: str) -> Column:
        value = F.when(F.size(list_col) == F.col("n"), F.get(F.col(list_col), F.col("i")))
        return F.when(value != F.col("texto"), value)

    return texts.select(
        "source_key", "posicion",
        F.concat_ws("_", "producto_id", (F.col("i") + 1).cast("string")).alias("resena_id"),
        "producto_id",
        F.get(F.col("fechas"), F.col("i")).alias("fecha_resena_texto"),
        F.col("texto").alias("texto_resena"),
        aligned("pros").alias("pros"), aligned("contras").alias("contras"))


def shape_gpu_records(records: DataFrame) -> DataFrame:
    """Flatten model-extracted records: spec map, clock and VRAM splits, flags.

    Clocks ``base / boost`` split at the slash; VRAM splits at its first
    space into size and memory type; recommendations are ``total * percent /
    100``; ``estrellas_k`` flags a mean rating below ``k``.
    """
    clocks = _spec("Frecuencia base / boost")
    clock_re = r"^(.+?)\s*/\s*(.+)$"
    vram = _spec("Memoria VRAM")
    vram_parts = F.split(vram, " ", 2)
    rating = F.col("valoracion_media")
    return records.select(
        "source_key", "posicion",
        gpu_product_id(F.col("id_producto")).alias("producto_id"),
        "modelo", "marca", "precio", rating.alias("valoracion_media"),
        F.col("numero_total_opiniones"), "porcentaje_recomendacion",
        F.when(clocks.rlike(clock_re), F.regexp_extract(clocks, clock_re, 1)).alias("reloj_base"),
        F.when(clocks.rlike(clock_re), F.regexp_extract(clocks, clock_re, 2)).alias("reloj_boost"),
        F.get(vram_parts, 0).alias("memoria_vram"),
        F.get(vram_parts, 1).alias("tipo_memoria"),
        _spec("Ancho de bus").alias("bus_memoria"),
        _spec("Velocidad de transferencia").alias("velocidad_memoria"),
        _spec("Resolución máxima").alias("resolucion_maxima"),
        _spec("Salidas de vídeo").alias("salidas_video"),
        F.lit(GPU).alias("categoria"),
        (F.col("numero_total_opiniones") * (F.col("porcentaje_recomendacion") / 100))
        .alias("numero_recomendaciones"),
        F.lit(GPU_THRESHOLD_SOURCE).alias("fuente_desglose"),
        *[F.when(rating.isNull(), None).otherwise((rating < k).cast("int")).alias(f"estrellas_{k}")
          for k in (1, 2, 3, 4, 5)])


# ---- memory crawl to catalog tables -----------------------------------------

def latest_detail_per_id(details: DataFrame) -> DataFrame:
    """Per crawl and listing id, the last successful detail record."""
    order = F.struct("extraido_en", "source_key", "url")
    return (successful(details).groupBy("crawl_id", "id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in details.columns]), order).alias("d"))
            .select("d.*"))


def memory_products(snapshot: DataFrame, details: DataFrame) -> DataFrame:
    """Listing snapshot left join details: catalog rows of one or many crawls.

    ``details`` holds one record per crawl and id (``latest_detail_per_id``).

    When a detail exists its name, URL, SKU, price and currency win even if
    null; rating and rating count use the detail's unless 0 or null.
    """
    d = details.select(
        "crawl_id", F.col("id").alias("producto_id"), F.col("nombre").alias("d_nombre"),
        F.col("url").alias("d_url"), F.col("sku").alias("d_sku"),
        F.col("precio").alias("d_precio"), F.col("moneda").alias("d_moneda"),
        F.col("opiniones").alias("op"), F.lit(True).alias("presente"))
    joined = snapshot.join(d, ["crawl_id", "producto_id"], "left")
    present = F.col("presente").isNotNull()

    def pick(detail: str, listed: Column) -> Column:
        return F.when(present, F.col(detail)).otherwise(listed)

    name = repair_encoding(pick("d_nombre", F.col("nombre")))
    return joined.select(
        "crawl_id", "producto_id", name.alias("nombre"),
        pick("d_url", F.col("url")).alias("url"),
        pick("d_sku", F.col("sku")).alias("sku"),
        tag_brand(name).alias("marca"),
        F.lit(MEMORY).alias("categoria"),
        pick("d_precio", F.col("precio_listado")).alias("precio"),
        pick("d_moneda", F.lit("EUR")).alias("moneda"),
        F.coalesce(_nonzero(F.col("op.valoracion_media")), F.col("valoracion_listado"))
        .alias("valoracion_media"),
        F.coalesce(_nonzero(F.col("op.total_opiniones")), F.col("num_opiniones_listado"))
        .alias("total_opiniones"),
        F.col("op.total_resenas_con_texto").alias("total_resenas_con_texto"),
        F.col("op.porcentaje_recomendacion").alias("porcentaje_recomendacion"),
        F.col("op.recomendaciones").alias("numero_recomendaciones"),
        "pagina_origen", "posicion_listado",
        present.alias("presente_en_detalle"),
        F.lit(MEMORY_SOURCE).alias("fuente"))


def memory_specs(details: DataFrame) -> DataFrame:
    """Spec rows of detailed products (one record per crawl and id), reconciled."""
    d = details
    cap = reconcile_capacity(d).select("crawl_id", "id", "capacidad_gb",
                                       "capacidad_por_modulo_gb")
    freq = backfill_frequency(d).select("crawl_id", "id", "frecuencia_mhz")
    spec = "especificaciones"
    kept = ("tipo_memoria", "kit", "num_modulos", "latencia_cl", "voltaje", "diseno",
            "compatibilidad", "color", "disipador", "fuente")
    return (d.select("crawl_id", "id", *[F.col(f"{spec}.{c}").alias(c) for c in kept])
            .join(cap, ["crawl_id", "id"]).join(freq, ["crawl_id", "id"])
            .select("crawl_id", F.col("id").alias("producto_id"), "tipo_memoria", "capacidad_gb",
                    "kit", "num_modulos", "capacidad_por_modulo_gb", "frecuencia_mhz",
                    "latencia_cl", "voltaje", "diseno", "compatibilidad", "color", "disipador",
                    "fuente"))


def memory_star_counts(details: DataFrame) -> DataFrame:
    """Star-count rows of detailed products."""
    return (flatten_star_counts(details)
            .withColumnRenamed("id", "producto_id"))


def memory_reviews(details: DataFrame) -> DataFrame:
    """Review rows of detailed products, mojibake undone."""
    reviews = explode_detail_reviews(details)
    return reviews.select(*[repair_encoding(F.col(c)).alias(c)
                            if c in ("texto_resena", "pros", "contras", "variante_modelo")
                            else F.col(c) for c in reviews.columns])


def enrich_details(details: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Detail records with the listing's price, rating and count alongside.

    Name and price use the detail's value unless it is empty or 0, then the
    listing's.
    """
    cards = snapshot.select("crawl_id", F.col("producto_id").alias("id"),
                            F.col("nombre").alias("nombre_listado"), "precio_listado",
                            "valoracion_listado", "num_opiniones_listado")
    j = successful(details).join(cards, ["crawl_id", "id"], "left")
    return j.withColumns({
        "nombre": F.coalesce(_nonempty(F.col("nombre")), F.col("nombre_listado")),
        "precio": F.coalesce(_nonzero(F.col("precio")), F.col("precio_listado")),
    })
