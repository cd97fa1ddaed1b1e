"""Distribution profiles: summaries, quantiles, histograms, densities, outliers.

Exact quantiles use Spark's ``percentile`` aggregate.  Its buffer is a map
from distinct value to count, merged map-side, so memory grows with the
number of distinct prices of a group, not with its row count.  The
``approx_*`` variants use ``percentile_approx`` and
``approx_count_distinct`` (fixed-size sketches) for very large groups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.text import strip_ws
from vitrina.operators.catalog import category_of_id


def describe(df: DataFrame, group: str, value: Column) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group."""
    v = value.cast("double")
    return (df.groupBy(group)
            .agg(F.count(v).alias("cantidad"),
                 F.avg(v).alias("media"),
                 F.stddev_samp(v).alias("desviacion"),
                 F.min(v).alias("minimo"),
                 F.percentile(v, F.lit(0.25)).alias("q25"),
                 F.percentile(v, F.lit(0.5)).alias("mediana"),
                 F.percentile(v, F.lit(0.75)).alias("q75"),
                 F.max(v).alias("maximo")))


def approx_quartiles(df: DataFrame, group: str, value: Column,
                     accuracy: int = 10000) -> DataFrame:
    """Row count and approximate quartiles per group (rank error ~1/accuracy)."""
    q = F.percentile_approx(value.cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (df.groupBy(group)
            .agg(F.count(F.lit(1)).alias("cantidad"), q.alias("q"))
            .select(group, "cantidad", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("mediana"), F.col("q")[2].alias("q75")))


def approx_distinct_texts(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Review count and estimated distinct texts per category (HyperLogLog++)."""
    return (reviews.select(category_of_id(F.col("producto_id")).alias("categoria"),
                           "texto_resena")
            .where(F.col("categoria").isNotNull())
            .groupBy("categoria")
            .agg(F.count(F.lit(1)).alias("resenas"),
                 F.approx_count_distinct("texto_resena", rsd).alias("textos_distintos")))


def value_counts(df: DataFrame, column: str, null_label: str | None = None) -> DataFrame:
    """Frequency of each value; nulls counted under ``null_label`` when given."""
    col = F.col(column)
    if null_label is not None:
        col = F.coalesce(col, F.lit(null_label))
    return df.groupBy(col.alias(column)).agg(F.count(F.lit(1)).alias("total"))


def histogram(df: DataFrame, group: str, value: Column, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per group, the last one closed, zero-filled.

    Bin edges are compared exactly as ``min + b * width`` so a value on an
    edge lands where the edge formula says, whatever the float division
    gives.  A constant group puts every row in bin 0.
    """
    v = value.cast("double")
    rows = df.select(F.col(group), v.alias("v")).where(F.col("v").isNotNull())
    stats = rows.groupBy(group).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    guess = F.floor((F.col("v") - F.col("lo")) / width).cast("int")
    fixed = (F.when(F.col("v") < F.col("lo") + guess * width, guess - 1)
             .when(F.col("v") >= F.col("lo") + (guess + 1) * width, guess + 1)
             .otherwise(guess))
    bin_of = F.when(F.col("hi") == F.col("lo"), 0).otherwise(
        F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
    counts = (rows.join(stats, group)
              .groupBy(group, bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("total")))
    grid = stats.select(group, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
                        .alias("bin"))
    return (grid.join(counts, [group, "bin"], "left")
            .select(group, F.col("bin").cast("int"),
                    (F.col("lo") + F.col("bin") * width).alias("desde"),
                    (F.col("lo") + F.col("bin") * width + width).alias("hasta"),
                    F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def kernel_density(df: DataFrame, value: Column, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid, Scott bandwidth ``s * n^(-1/5)``.

    The four statistics reach the driver as one row; the values are first
    reduced to (value, count) pairs, then each pair adds its kernel to the
    ``points`` grid positions and a grouped sum collects the density.
    """
    v = df.select(value.cast("double").alias("v")).where(F.col("v").isNotNull())
    st = v.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
               F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    if not st or not st["n"] or st["s"] is None or st["s"] == 0:
        return spark.createDataFrame([], "i int, x double, densidad double")
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    h = s * n ** (-0.2)
    start, stop = lo - 3 * h, hi + 3 * h
    step = (stop - start) / (points - 1)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    grid_x = F.lit(start) + F.col("i") * F.lit(step)
    pairs = v.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    contrib = (pairs.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
               .withColumn("x", F.when(F.col("i") == points - 1, F.lit(stop)).otherwise(grid_x))
               .withColumn("k", F.col("c") * F.exp(-0.5 * F.pow((F.col("x") - F.col("v")) / h, 2))))
    return (contrib.groupBy("i").agg(F.first("x").alias("x"), F.sum("k").alias("k"))
            .select(F.col("i").cast("int"), "x", (F.col("k") * norm).alias("densidad")))


def percentile_trim(df: DataFrame, group: str, value: str, p: float = 0.99) -> DataFrame:
    """Rows at or below their group's exact ``p`` percentile of ``value``."""
    cut = df.groupBy(group).agg(F.percentile(F.col(value).cast("double"), F.lit(p)).alias("corte"))
    return (df.join(cut, group).where(F.col(value).cast("double") <= F.col("corte"))
            .drop("corte"))


def iqr_outliers(df: DataFrame, group: str, value: str, key: str, k: float = 1.5) -> DataFrame:
    """Rows strictly outside ``k`` interquartile ranges, ranked dearest first."""
    v = F.col(value).cast("double")
    q = (df.groupBy(group)
         .agg(F.percentile(v, F.lit(0.25)).alias("q1"), F.percentile(v, F.lit(0.75)).alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    side = (F.when(v > F.col("q3") + k * iqr, F.lit("alto"))
            .when(v < F.col("q1") - k * iqr, F.lit("bajo")))
    out = df.join(q, group).withColumn("lado", side).where(F.col("lado").isNotNull())
    return ranked(out, group, F.struct((-F.col(value)).alias("v"), F.col(key).alias("k")), F.col(key))


def ranked(df: DataFrame, group: str, order: Column, key: Column, parts: int = 200) -> DataFrame:
    """Add each row's ``rank`` within its group, without a task that holds a whole group.

    About ``parts`` rows of a group, drawn by a hash of ``key``, cut it into
    ranges.  A row's rank is its place in its range after all earlier ranges.
    """
    rows = df.withColumn("__orden", order)
    sizes = df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / parts).alias("__uno_de"))
    cuts = (rows.select(group, "__orden", F.xxhash64(key).alias("__h")).join(sizes, group)
            .where(F.pmod("__h", "__uno_de") == 0).groupBy(group).agg(F.sort_array(F.collect_list("__orden")).alias("__cortes")))
    before = F.size(F.filter("__cortes", lambda cut: cut < F.col("__orden")))
    placed = rows.join(cuts, group, "left").withColumn(
        "__parte", F.when(F.col("__cortes").isNull(), 0).otherwise(before)).drop("__cortes")
    earlier = Window.partitionBy(group).orderBy("__parte").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(group, "__parte").agg(F.count(F.lit(1)).alias("__n")).select(
        group, "__parte", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__antes"))
    within = F.row_number().over(Window.partitionBy(group, "__parte").orderBy("__orden"))
    return (placed.withColumn("__lugar", within).join(counts, [group, "__parte"])
            .withColumn("rank", (F.col("__lugar") + F.col("__antes")).cast("int"))
            .drop("__orden", "__parte", "__lugar", "__antes"))


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percent per column, worst first; one pass over the table."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = agg.select(
        "__rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("nulos"))
                           for c in cols])))
    order = Window.orderBy(F.desc("nulos"), F.asc("columna"))
    return stacked.select(
        "columna", "nulos",
        F.round(F.col("nulos") * 100.0 / F.col("__rows"), 2).alias("porcentaje"),
        F.row_number().over(order).cast("int").alias("rank"))


def review_coverage(reviews: DataFrame) -> DataFrame:
    """Written feedback per category: volume, pros and cons share, blanks, length."""
    text = strip_ws(F.col("texto_resena"))
    return (reviews.select(category_of_id(F.col("producto_id")).alias("categoria"),
                           "producto_id", "pros", "contras", text.alias("t"))
            .where(F.col("categoria").isNotNull())
            .groupBy("categoria")
            .agg(F.count(F.lit(1)).alias("resenas"),
                 F.count_distinct("producto_id").alias("productos"),
                 F.count("pros").alias("np"), F.count("contras").alias("nc"),
                 F.count_if(F.length("t") == 0).alias("vacias"),
                 F.avg(F.length("t")).alias("longitud_media"))
            .select("categoria", "resenas", "productos",
                    (F.col("resenas") / F.col("productos")).alias("por_producto"),
                    (F.col("np") * 100.0 / F.col("resenas")).alias("pct_pros"),
                    (F.col("nc") * 100.0 / F.col("resenas")).alias("pct_contras"),
                    "vacias", F.col("longitud_media").cast("double")))
