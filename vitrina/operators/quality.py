"""Data quality: plausibility rules, declared-schema violations, batch gates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.numbers import digits_number
from vitrina.sources.schema import CHECKS, KEYS, PARENTS, SCHEMAS, UNIQUE

# Plausibility thresholds: prices, memory capacity, VRAM size.
PRICE_LOW = 50
PRICE_HIGH = 2000
CAPACITY_HIGH = 1000
VRAM_RANGE = (2, 50)

# Violation report layout.
VIOLATION_COLUMNS = ("tabla", "regla", "clave", "detalle")


def plausibility_counts(products: DataFrame, memory: DataFrame, gpu: DataFrame) -> DataFrame:
    """Rows breaking each plausibility rule; nulls break no rule; all rules listed."""
    vram = digits_number(F.col("memoria_vram"))
    base = digits_number(F.col("reloj_base"))
    boost = digits_number(F.col("reloj_boost"))
    p = products.agg(F.count_if(F.col("precio") < PRICE_LOW).alias("precio_bajo"),
                     F.count_if(F.col("precio") > PRICE_HIGH).alias("precio_alto"))
    m = memory.agg(F.count_if(F.col("capacidad_gb") > CAPACITY_HIGH).alias("capacidad_alta"))
    g = gpu.agg(F.count_if((vram < VRAM_RANGE[0]) | (vram > VRAM_RANGE[1])).alias("vram_fuera"),
                F.count_if(base > boost).alias("base_sobre_boost"))

    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("regla"), F.col(c).cast("long").alias("violaciones"))
            for c in df.columns])))

    return rows(p).unionByName(rows(m)).unionByName(rows(g))


def _violations(df: DataFrame, table: str, rule: str, key: str, detail) -> DataFrame:
    return df.select(F.lit(table).alias("tabla"), F.lit(rule).alias("regla"),
                     F.col(key).cast("string").alias("clave"),
                     detail.cast("string").alias("detalle"))


def table_violations(tables: dict, table: str) -> list[DataFrame]:
    """Violations of one table: key, unique, not-null, length, check, parent.

    All per-row rules (not-null, length, checks) are evaluated in one pass:
    each row carries the array of rules it breaks, which is exploded.  Key
    and unique rules are grouped counts; parent rules are anti-joins.
    """
    df = tables[table]
    key = KEYS[table]
    out = []
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(
        F.col(key).isNotNull() & (F.col("n") > 1))
    out.append(_violations(dup, table, "clave_repetida", key,
                           F.concat(F.col("n").cast("string"), F.lit(" filas"))))
    for col in UNIQUE.get(table, ()):
        d = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"),
                                F.min(key).alias(key)).where(
            F.col(col).isNotNull() & (F.col("n") > 1))
        out.append(_violations(d, table, f"{col}_repetido", key, F.col(col)))
    broken = []
    for field in SCHEMAS[table].fields:
        if field.name not in df.columns:
            continue
        if not field.nullable:
            broken.append(F.when(F.col(field.name).isNull(), F.struct(
                F.lit(f"{field.name}_nulo").alias("regla"),
                F.lit(None).cast("string").alias("detalle"))))
        limit = field.metadata.get("max_length")
        if limit:
            broken.append(F.when(F.length(field.name) > limit, F.struct(
                F.lit(f"{field.name}_largo").alias("regla"),
                F.length(field.name).cast("string").alias("detalle"))))
    for name, predicate in CHECKS.get(table, ()):
        broken.append(F.when(~F.coalesce(F.expr(predicate), F.lit(True)), F.struct(
            F.lit(name).alias("regla"), F.lit(None).cast("string").alias("detalle"))))
    if broken:
        rules = F.filter(F.array(*broken), lambda r: r.isNotNull())
        rows = (df.select(F.col(key).cast("string").alias("clave"), F.explode(rules).alias("r"))
                .select(F.lit(table).alias("tabla"), F.col("r.regla").alias("regla"), "clave",
                        F.col("r.detalle").alias("detalle")))
        out.append(rows)
    if table in PARENTS:
        col, parent, parent_col = PARENTS[table]
        if parent in tables:
            orphans = df.join(tables[parent].select(F.col(parent_col).alias(col)), col,
                              "left_anti")
            out.append(_violations(orphans, table, f"sin_{parent}", key, F.col(col)))
    return out


def constraint_violations(tables: dict) -> DataFrame:
    """Every row of the stored tables that breaks a rule of the declared schema."""
    parts = [v for name in SCHEMAS if name in tables for v in table_violations(tables, name)]
    return reduce(DataFrame.unionByName, parts)
