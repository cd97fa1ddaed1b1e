"""Routing of snapshot file arrivals by object key: zone, category, load trigger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key prefixes of each (zone, category) of the storage layout.
PREFIXES = (
    ("brutos/ram/", "brutos", "memoria_ram"),
    ("procesados/ram/", "procesados", "memoria_ram"),
    ("brutos/tarjetas_graficas/", "brutos", "tarjeta_grafica"),
    ("procesados/tarjetas_graficas/", "procesados", "tarjeta_grafica"),
)
# The raw file whose arrival starts a category's load (written last by a crawl).
TRIGGER_FILES = {"memoria_ram": "detalle_ram.json", "tarjeta_grafica": "tarjetas_graficas.json"}
PLACEHOLDER_SUFFIX = ".keep"


def _first(col: Column, pick) -> Column:
    expr = None
    for prefix, zone, category in PREFIXES:
        cond = col.startswith(prefix)
        value = F.lit(pick(zone, category))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def route_keys(keys: DataFrame, key: str = "source_key") -> DataFrame:
    """Zone, category, status, reason and load trigger of each object key."""
    k = F.col(key)
    placeholder = k.endswith(PLACEHOLDER_SUFFIX)
    zone = F.when(~placeholder, _first(k, lambda z, c: z))
    category = F.when(~placeholder, _first(k, lambda z, c: c))
    last = F.substring_index(k, "/", -1)
    trigger = F.lit(False)
    for cat, name in TRIGGER_FILES.items():
        trigger = trigger | ((category == cat) & (last == name))
    return keys.select(
        k.alias("source_key"), zone.alias("zona"), category.alias("categoria"),
        F.when(zone.isNull(), F.lit("omitido")).otherwise(F.lit("aceptado")).alias("estado"),
        F.when(placeholder, F.lit("marcador de prefijo"))
        .when(zone.isNull(), F.lit("prefijo no soportado")).alias("motivo"),
        F.coalesce((zone == "brutos") & trigger, F.lit(False)).alias("dispara_carga"))
