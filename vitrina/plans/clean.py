"""Jobs: cleaning steps over raw detail records and graphics-card records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.functions.memory import BRANDS, FREQUENCY_RANGE
from vitrina.functions.text import WS_CLASS
from vitrina.operators import clean as ops
from vitrina.sources.tables import Tables


def tag_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand of each distinct listed name: the first dictionary brand it contains."""
    return ops.tag_brands(Tables(spark, tables_dir).listing_entries)


TAG_BRANDS_SQL = """
SELECT DISTINCT nombre, CASE {} END AS marca
FROM listing_entries WHERE nombre IS NOT NULL
""".format(" ".join(
    "WHEN contains(lower(nombre), '{}') THEN '{}'".format(b.lower(), b) for b in BRANDS))


def backfill_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory frequency per detail record, from the title when not stored."""
    return ops.backfill_frequency(Tables(spark, tables_dir).detail_records)


BACKFILL_FREQUENCY_SQL = f"""
SELECT crawl_id, id, url,
       coalesce(especificaciones.frecuencia_mhz, list_filter(
         list_transform(string_split_regex(lower(replace(coalesce(nombre, ''), '/', ' ')),
                                           '{WS_CLASS}+'),
                        lambda t: replace(replace(t, 'mhz', ''), 'mt', '')),
         lambda t: regexp_full_match(t, '[0-9]+')
                   AND TRY_CAST(t AS DECIMAL(38,0)) BETWEEN {FREQUENCY_RANGE[0]}
                   AND {FREQUENCY_RANGE[1]})[1]::INTEGER) AS frecuencia_mhz
FROM detail_records WHERE error IS NULL
"""


def reconcile_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity per detail record, checked against allowed sizes, per module redone."""
    return ops.reconcile_capacity(Tables(spark, tables_dir).detail_records)


def flatten_star_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five star counts and their source per successful detail record."""
    return ops.flatten_star_counts(Tables(spark, tables_dir).detail_records)


FLATTEN_STAR_COUNTS_SQL = """
SELECT crawl_id, id,
       coalesce(opiniones.desglose_estrellas.estrellas_5, 0) AS estrellas_5,
       coalesce(opiniones.desglose_estrellas.estrellas_4, 0) AS estrellas_4,
       coalesce(opiniones.desglose_estrellas.estrellas_3, 0) AS estrellas_3,
       coalesce(opiniones.desglose_estrellas.estrellas_2, 0) AS estrellas_2,
       coalesce(opiniones.desglose_estrellas.estrellas_1, 0) AS estrellas_1,
       opiniones.fuente_desglose AS fuente_desglose
FROM detail_records WHERE error IS NULL
"""


def explode_detail_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested reviews of detail records as flat rows with positional ids."""
    return ops.explode_detail_reviews(Tables(spark, tables_dir).detail_records)


EXPLODE_DETAIL_REVIEWS_SQL = """
WITH e AS (SELECT crawl_id, id, unnest(resenas) AS r, unnest(range(1, len(resenas) + 1)) AS i
           FROM detail_records WHERE error IS NULL AND resenas IS NOT NULL)
SELECT crawl_id, id || '_' || i AS resena_id, id AS producto_id, r.valoracion,
       r.fecha_resena_texto, r.variante_modelo, r.texto_resena, r.pros, r.contras, r.likes,
       r.numero_respuestas
FROM e
"""


def repair_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review texts, pros and cons with UTF-8-read-as-Latin-1 undone."""
    return ops.repair_review_texts(Tables(spark, tables_dir).product_reviews)


def conform_gpu_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten spec columns per graphics-card record."""
    return ops.conform_gpu_specs(Tables(spark, tables_dir).gpu_records)


_GPU_ID = "'gpu_' || lpad(id_producto::VARCHAR, greatest(4, length(id_producto::VARCHAR))::INTEGER, '0')"
CONFORM_GPU_SPECS_SQL = f"""
SELECT source_key, posicion, {_GPU_ID} AS producto_id, gpu,
       coalesce(nullif(info_descriptiva['Memoria VRAM'], ''), memoria_vram) AS memoria_vram,
       tipo_memoria, bus_memoria,
       coalesce(nullif(info_descriptiva['Ancho de banda memoria'], ''),
                info_descriptiva['Ancho de banda de memoria']) AS ancho_banda_memoria,
       velocidad_memoria, reloj_base, reloj_boost, salidas_video, resolucion_maxima
FROM gpu_records
"""


def zip_gpu_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graphics-card review rows from the parallel lists of each record."""
    return ops.zip_gpu_reviews(Tables(spark, tables_dir).gpu_records)


ZIP_GPU_REVIEWS_SQL = f"""
WITH e AS (
  SELECT source_key, posicion, {_GPU_ID} AS producto_id,
         CASE WHEN len(fecha_resena_texto) > 0 THEN fecha_resena_texto
              ELSE fecha_resena_texto_alt END AS fechas,
         pros AS pl, contras AS cl, len(texto_resena) AS n,
         unnest(texto_resena) AS texto, unnest(range(1, len(texto_resena) + 1)) AS i
  FROM gpu_records WHERE texto_resena IS NOT NULL)
SELECT source_key, posicion, producto_id || '_' || i AS resena_id, producto_id,
       fechas[i] AS fecha_resena_texto, texto AS texto_resena,
       CASE WHEN len(pl) = n AND pl[i] <> texto THEN pl[i] END AS pros,
       CASE WHEN len(cl) = n AND cl[i] <> texto THEN cl[i] END AS contras
FROM e WHERE texto IS NOT NULL AND texto <> ''
"""


def shape_gpu_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened graphics-card records with clock and VRAM splits and star flags."""
    return ops.shape_gpu_records(Tables(spark, tables_dir).gpu_records)
