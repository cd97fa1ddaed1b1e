"""Feature recipes for product clustering and the PCA map.

A recipe names the numeric columns of a category, how missing numbers are
filled, how the memory type is one-hot encoded and which columns are scaled.
Fitting a recipe computes a handful of constants (exact medians, type
levels, means and population deviations) in one or two aggregations; the
fitted steps are then a single SQL projection, which Spark runs inside
whole-stage code generation and which saves and reloads with an MLlib
``SQLTransformer``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.numbers import digits_number
from vitrina.sources.tables import GPU, MEMORY

UNKNOWN_TYPE = "Sin identificar"


@dataclass(frozen=True)
class Recipe:
    category: str
    numeric: tuple
    zero_fill: tuple = ()
    scale_one_hot: bool = False
    scale_numeric: bool = True


# Memory modules: price, capacity, MHz, latency; medians; type one-hot unscaled.
MEMORY_RECIPE = Recipe(MEMORY, ("precio", "capacidad_gb", "frecuencia_mhz", "latencia_cl"))
# Graphics cards: price, rating, rating count, recommend percent, VRAM, bus;
# VRAM and bus missing as 0, the rest by median; everything scaled.
GPU_RECIPE = Recipe(GPU, ("precio", "valoracion_media", "total_opiniones",
                          "porcentaje_recomendacion", "vram_gb", "bus_bits"),
                    zero_fill=("vram_gb", "bus_bits"), scale_one_hot=True)
RECIPES = {MEMORY: MEMORY_RECIPE, GPU: GPU_RECIPE}


def category_rows(products: DataFrame, memory_specs: DataFrame, gpu_specs: DataFrame,
                  category: str) -> DataFrame:
    """Products of one category inner-joined with their specs, numeric columns as doubles."""
    base = products.where(F.col("categoria") == category)
    if category == MEMORY:
        rows = base.select("producto_id", "precio").join(
            memory_specs.select("producto_id", "capacidad_gb", "frecuencia_mhz", "latencia_cl",
                                "tipo_memoria"), "producto_id")
    else:
        rows = base.select("producto_id", "precio", "valoracion_media", "total_opiniones",
                           "porcentaje_recomendacion").join(
            gpu_specs.select("producto_id", "tipo_memoria",
                             digits_number(F.col("memoria_vram")).alias("vram_gb"),
                             digits_number(F.col("bus_memoria")).alias("bus_bits"),
                             *[F.col(c).isNull().cast("int").alias(f"__falta_{c}")
                               for c in ("gpu", "memoria_vram", "bus_memoria", "reloj_base",
                                         "reloj_boost", "velocidad_memoria")]),
            "producto_id")
    numeric = RECIPES[category].numeric
    return rows.select("producto_id", *[F.col(c).cast("double").alias(c) for c in numeric],
                       "tipo_memoria", *[c for c in rows.columns if c.startswith("__falta_")])


@dataclass
class FittedSteps:
    recipe: Recipe
    fills: dict
    levels: list
    means: dict = field(default_factory=dict)
    sds: dict = field(default_factory=dict)

    def feature_names(self) -> list:
        return [f"f_{c}" for c in self.recipe.numeric] + [f"t_{i}" for i in range(len(self.levels))]


def _type_expr() -> str:
    return f"coalesce(tipo_memoria, '{UNKNOWN_TYPE}')"


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fit_fills(df: DataFrame, recipe: Recipe) -> dict:
    """Exact median of each numeric column (0 when all null; 0 for zero-fill columns)."""
    need = [c for c in recipe.numeric if c not in recipe.zero_fill]
    row = df.agg(*[F.median(c).alias(c) for c in need]).first() if need else None
    fills = {c: 0.0 for c in recipe.zero_fill}
    for c in need:
        value = row[c] if row is not None else None
        fills[c] = float(value) if value is not None else 0.0
    return fills


def fit_levels(df: DataFrame) -> list:
    """Distinct imputed memory types, sorted: one output column each."""
    return sorted(r.t for r in df.select(F.expr(_type_expr()).alias("t")).distinct().collect())


def imputed_sql(steps: FittedSteps) -> list:
    return [f"coalesce({c}, CAST({steps.fills[c]!r} AS DOUBLE)) AS {c}"
            for c in steps.recipe.numeric]


def one_hot_sql(steps: FittedSteps) -> list:
    return [f"CASE WHEN {_type_expr()} = {_sql_str(level)} THEN 1.0 ELSE 0.0 END AS t_{i}"
            for i, level in enumerate(steps.levels)]


def fit_steps(df: DataFrame, recipe: Recipe, scale: bool = True, encode: bool = True) -> FittedSteps:
    """Fit medians, levels (when encoding types) and means and population deviations (when scaling)."""
    steps = FittedSteps(recipe, fit_fills(df, recipe), fit_levels(df) if encode else [])
    if scale:
        raw = df.selectExpr(*imputed_sql(steps), *one_hot_sql(steps))
        cols = [c for c in recipe.numeric if recipe.scale_numeric]
        cols += [f"t_{i}" for i in range(len(steps.levels))] if recipe.scale_one_hot else []
        row = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
        steps.means = {c: float(row[f"m_{c}"] or 0.0) for c in cols}
        steps.sds = {c: float(row[f"s_{c}"] or 0.0) for c in cols}
    return steps


def _z(expr: str, name: str, steps: FittedSteps) -> str:
    if name not in steps.means:
        return expr
    sd = steps.sds[name]
    if sd == 0.0:
        return "CAST(0.0 AS DOUBLE)"
    return f"(({expr}) - CAST({steps.means[name]!r} AS DOUBLE)) / CAST({sd!r} AS DOUBLE)"


def features_statement(steps: FittedSteps, keep: str = "*") -> str:
    """One SQL projection: impute, one-hot and scale; output ``f_*`` and ``t_*`` columns."""
    cols = []
    for c in steps.recipe.numeric:
        filled = f"coalesce({c}, CAST({steps.fills[c]!r} AS DOUBLE))"
        cols.append(f"{_z(filled, c, steps)} AS f_{c}")
    for i, level in enumerate(steps.levels):
        hot = f"CASE WHEN {_type_expr()} = {_sql_str(level)} THEN 1.0 ELSE 0.0 END"
        cols.append(f"{_z(hot, f't_{i}', steps)} AS t_{i}")
    return f"SELECT {keep}, {', '.join(cols)} FROM __THIS__"


def impute(df: DataFrame, steps: FittedSteps) -> DataFrame:
    """Numbers filled by the fitted medians, missing type labelled."""
    return df.selectExpr("producto_id", *imputed_sql(steps),
                         f"{_type_expr()} AS tipo_memoria")


def one_hot(df: DataFrame, steps: FittedSteps) -> DataFrame:
    """Indicator per product and level, every level kept (long format)."""
    levels = F.array(*[F.lit(level) for level in steps.levels])
    return (df.select("producto_id", F.expr(_type_expr()).alias("tipo"),
                      F.explode(levels).alias("nivel"))
            .select("producto_id", "nivel",
                    (F.col("tipo") == F.col("nivel")).cast("int").alias("valor")))


def standardize(df: DataFrame, steps: FittedSteps, names: dict) -> DataFrame:
    """Z-scores of the imputed numeric columns (population deviation; constant -> 0)."""
    exprs = []
    for c in steps.recipe.numeric:
        filled = f"coalesce({c}, CAST({steps.fills[c]!r} AS DOUBLE))"
        exprs.append(f"{_z(filled, c, steps)} AS {names.get(c, c)}")
    return df.selectExpr("producto_id", *exprs)
