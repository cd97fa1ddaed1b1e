"""Column expressions for memory-module titles: brand, frequency, capacity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.text import WS_CLASS

# Brand dictionary in priority order: the first one found in a title wins.
BRANDS = (
    "Forgeon", "Corsair", "Kingston", "Crucial", "G.Skill", "Team Group", "Patriot",
    "PNY", "ADATA", "Samsung", "Lexar", "Kioxia", "Silicon Power", "Acer", "Synology",
    "GoodRam", "Mushkin", "Apacer", "Biwin", "AFOX", "Innovation IT", "Intel", "Dell",
    "HPE", "Lenovo", "HP", "QNAP", "2-Power", "Fujitsu", "Hikvision", "Biostar", "CoreParts",
)

# Module capacities (GB) a title or a stored value may take.
ALLOWED_CAPACITIES_GB = (
    0.25, 0.5, 1, 2, 4, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512,
    768, 1024, 1536, 2048, 3072, 4096,
)
# A frequency read from a title must lie in this range (MHz).
FREQUENCY_RANGE = (800, 9000)


def tag_brand(name: Column, brands=BRANDS) -> Column:
    """First dictionary brand contained in the title, ignoring case; else null."""
    lowered = F.lower(name)
    expr = F.lit(None).cast("string")
    for brand in reversed(brands):
        expr = F.when(lowered.contains(brand.lower()), F.lit(brand)).otherwise(expr)
    return expr


def _title_tokens(name: str) -> str:
    """SQL: lower-cased title with '/' as a space, split on whitespace."""
    ws = WS_CLASS.replace("\\", "\\\\")
    return (f"filter(split(replace(lower(coalesce({name}, '')), '/', ' '), '{ws}+'), "
            f"t -> length(t) > 0)")


def title_frequency(name: str = "nombre") -> Column:
    """First title token that, without 'mhz' and then 'mt', is a whole number in range."""
    lo, hi = FREQUENCY_RANGE
    return F.expr(
        f"get(filter(transform({_title_tokens(name)}, "
        f"t -> replace(replace(t, 'mhz', ''), 'mt', '')), "
        f"t -> t rlike '^[0-9]+$' AND try_cast(t AS DECIMAL(38,0)) BETWEEN {lo} AND {hi}), 0)"
    ).cast("int")


def capacity_allowed(value: Column) -> Column:
    """True when a capacity is one of the allowed module sizes."""
    return value.cast("double").isin(*[float(v) for v in ALLOWED_CAPACITIES_GB])


def _allowed_sql(x: str) -> str:
    return f"({x} IN ({', '.join(str(float(v)) for v in ALLOWED_CAPACITIES_GB)}))"


def title_capacity(name: str = "nombre") -> Column:
    """Capacity in GB read from a title, the first allowed reading.

    Per token (edges ``(),`` stripped): ``<a>x<b>gb`` gives ``a * b``, else
    ``<n>gb`` gives ``n`` (decimal comma accepted); a bare ``gb`` takes the
    number before it.  Readings that are not allowed sizes are skipped.
    """
    toks = _title_tokens(name)
    clean = "regexp_replace(get(TOKS, i), '^[(),]+|[(),]+$', '')"
    amount = f"replace(substring({clean}, 1, length({clean}) - 2), ',', '.')"
    parts = f"split({amount}, 'x', -1)"
    product = (f"CASE WHEN size({parts}) = 2 AND get({parts}, 0) rlike '^[0-9]+$' "
               f"AND get({parts}, 1) rlike '^[0-9]+$' "
               f"THEN try_cast(get({parts}, 0) AS DOUBLE) * try_cast(get({parts}, 1) AS DOUBLE) END")
    plain = f"try_cast({amount} AS DOUBLE)"
    with_gb = (f"CASE WHEN endswith({clean}, 'gb') THEN coalesce("
               f"CASE WHEN {_allowed_sql(product)} THEN {product} END, "
               f"CASE WHEN {_allowed_sql(plain)} THEN {plain} END) END")
    before = "try_cast(replace(get(TOKS, i - 1), ',', '.') AS DOUBLE)"
    bare = (f"CASE WHEN {clean} = 'gb' AND i > 0 AND {_allowed_sql(before)} "
            f"THEN {before} END")
    sql = (f"CASE WHEN size(TOKS) > 0 THEN get(filter(transform(sequence(0, size(TOKS) - 1), "
           f"i -> coalesce({with_gb}, {bare})), x -> x IS NOT NULL), 0) END")
    return F.expr(sql.replace("TOKS", toks))
