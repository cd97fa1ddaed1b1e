"""Fields inside structs, lists and maps: null counts and repaired text, against plain Python."""

from __future__ import annotations

import os
import re

from vitrina.operators import nested

SCHEMA = """k int, nombre string, datos struct<a: string, b: struct<c: int>>, notas array<struct<t: string, n: int>>,
            listas array<array<string>>, mapa map<string, string>"""
ROWS = [  # deliberately mis-encoded texts, made up for the test
    (1, "rÃ¡pida", ("bien", (None,)), [("Ã±", 1), (None, None)], [["dÃ­a", "x"], None, []], {"Ã¡": "Ã¡"}),
    (1, None, None, None, None, None),
    (2, "ñ €", (None, (3,)), [], [[None]], {}),
]


def test_null_counts_reach_every_innermost_field(spark):
    found = {(r.k, r.campo): (r.total, r.nulos) for r in nested.null_counts(spark.createDataFrame(ROWS, SCHEMA), "k").collect()}
    assert found == {
        (1, "nombre"): (2, 1), (1, "datos.a"): (2, 1), (1, "datos.b.c"): (2, 2), (1, "notas.t"): (2, 1), (1, "notas.n"): (2, 1),
        (1, "listas"): (2, 0), (1, "mapa"): (1, 0),
        (2, "nombre"): (1, 0), (2, "datos.a"): (1, 1), (2, "datos.b.c"): (1, 0), (2, "listas"): (1, 1)}


def test_text_is_repaired_at_any_depth_and_the_form_kept(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    fixed = nested.repair_strings(df)
    assert [(f.name, f.dataType.simpleString()) for f in fixed.schema] == [(f.name, f.dataType.simpleString()) for f in df.schema]
    assert [tuple(r) for r in fixed.collect()] == [
        (1, "rápida", ("bien", (None,)), [("ñ", 1), (None, None)], [["día", "x"], None, []], {"Ã¡": "á"}), ROWS[1], ROWS[2]]
    changed = nested.repaired_values(df.unionByName(df), "k").collect()
    assert sorted(map(tuple, changed)) == [
        (1, "listas", "dÃ­a", "día"), (1, "mapa", "Ã¡", "á"), (1, "nombre", "rÃ¡pida", "rápida"), (1, "notas.t", "Ã±", "ñ")]


def repaired(text: str) -> str:
    def run(match):
        word = match[0]
        for _ in range(3):
            try:
                word = word.encode("latin-1").decode("utf-8")
            except UnicodeError:
                break
        return word
    return re.sub(r"[^ \t\r\n]+", run, text)


def texts(value, path=""):
    if isinstance(value, str):
        yield path, value
    elif isinstance(value, dict):
        for name, inner in value.items():
            yield from texts(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value:
            yield from texts(inner, path)
