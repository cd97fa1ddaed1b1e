"""Themes that reviewers write about, told by the words they use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Beginnings of the words that speak of each theme.
THEMES = {
    "ruido": ("ruid", "silenci", "zumb", "vibra"),
    "temperatura": ("temperatur", "calient", "calor", "grados", "refriger"),
    "rendimiento": ("rendimient", "potenc", "velocidad", "fps", "frecuencia", "overclock", "latencia"),
    "precio": ("preci", "carísim", "barat", "oferta", "euros"),
    "entrega": ("envío", "envio", "entrega", "paquete", "empaquetad", "embalaje"),
    "instalación": ("instala", "montar", "montaje", "encaj"),
    "compatibilidad": ("compatib", "incompatib", "reconoc", "detect"),
    "iluminación": ("ilumina", "rgb", "luces", "led"),
    "diseño": ("diseñ", "estétic", "bonit", "acabado"),
    "tamaño": ("tamaño", "espacio", "grande", "ocupa", "voluminos"),
    "consumo": ("consum", "vatios"),
    "averías": ("defectuos", "averi", "fallo", "falla", "rota", "devol"),
    "atención": ("posventa", "garantía", "soporte", "atención"),
}
# Reviews that touch none of the themes.
OTHER = "otros"


def named_themes(text: Column) -> Column:
    """The different themes that a text speaks of, found in one pass over it; none for null."""
    theme_of = F.create_map(*[F.lit(x) for theme, words in THEMES.items() for word in words for x in (word, theme)])
    beginnings = "|".join(word for words in THEMES.values() for word in words)
    found = F.regexp_extract_all(F.lower(text), F.lit(f"(?<![a-záéíóúüñ])({beginnings})"), 1)
    return F.coalesce(F.array_distinct(F.transform(found, lambda word: theme_of[word])), F.array().cast("array<string>"))


def review_themes(reviews: DataFrame) -> DataFrame:
    """Each review's themes in its text, its advantages and its drawbacks, as three short lists.

    Texts stay behind, so later joins move only the lists.
    """
    return reviews.select("resena_id", "categoria", "valoracion", *[
        named_themes(F.col(c)).alias(c) for c in ("texto_resena", "pros", "contras")])
