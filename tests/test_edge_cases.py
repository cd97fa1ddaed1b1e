"""Small hand-built inputs for the rules that SQL cannot state exactly."""

from __future__ import annotations

import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from vitrina.functions.encoding import repair_encoding
from vitrina.functions.memory import tag_brand, title_capacity, title_frequency
from vitrina.functions.numbers import percent_half_up
from vitrina.operators import clean, listing, profiles, reports
from vitrina.operators.catalog import ordered_preview


def test_title_rules(spark):
    titles = ["Forgeon Cyclone PRO DDR5 6000 MHz 32 GB 2x16GB CL30 Negra", "Kit RGB 2x16GB",
              "(2x8GB)", "0,5 GB", "20GB", "6000MT/s DDR4-3200", "9600MHz", "", None,
              "Apacer Panther", "HPE 16GB", "Generic"]
    df = spark.createDataFrame([(t,) for t in titles], "nombre string")
    got = df.select(title_capacity().alias("c"), title_frequency().alias("f"),
                    tag_brand(F.col("nombre")).alias("b")).collect()
    assert [r.c for r in got] == [32.0, 32.0, 16.0, 0.5, None, None, None, None, None, None,
                                  16.0, None]
    assert [r.f for r in got] == [6000, None, None, None, None, 6000, None, None, None, None,
                                  None, None]
    assert [r.b for r in got] == ["Forgeon", None, None, None, None, None, None, None, None,
                                  "Acer", "HPE", None]


def test_repair_encoding(spark):
    # Made-up texts with one layer of UTF-8 read as Latin-1.
    texts = ["rÃ¡pida ñ €", "ok  text\tx", "", None, "perfectÃ­simo\nbien", "Ã"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(repair_encoding(F.col("t")).alias("t"))
    got = [r.t for r in once.collect()]
    assert got == ["rápida ñ €", "ok  text\tx", "", None, "perfectísimo\nbien", "Ã"]
    twice = [r.t for r in once.select(repair_encoding(F.col("t")).alias("t")).collect()]
    assert twice == got


def test_percent_half_up(spark):
    df = spark.createDataFrame([(1, 32), (1, 8), (2, 3), (0, 5), (5, 5), (0, 0)], "p long, w long")
    got = [r.x for r in df.select(percent_half_up(F.col("p"), F.col("w")).alias("x")).collect()]
    assert [None if g is None else float(g) for g in got] == [3.13, 12.5, 66.67, 0.0, 100.0, None]


def _capped_brute(rows, cap):
    out = {}
    for crawl in {r[0] for r in rows}:
        mine = sorted({r for r in rows if r[0] == crawl},
                      key=lambda r: (r[2], r[3] is None, r[3] or 0, r[1]))
        taken, page, n = set(), None, 0
        for _, url, pg, pos in mine:
            if pg != page:
                page, n = pg, 0
            if not url or url in taken or n >= cap:
                continue
            taken.add(url)
            n += 1
            out[(crawl, url)] = (pg, pos)
    return out


def test_dedupe_capped_matches_brute_force(spark, tmp_path):
    rng = random.Random(7)
    rows = []
    for crawl in (1, 2):
        for page in range(1, 6):
            for pos in range(1, 9):
                rows.append((crawl, f"u{rng.randint(1, 25)}", page, pos))
    rows += [(1, "", 1, 9), (1, None, 2, 9), rows[0]]
    df = spark.createDataFrame(rows, "crawl_id long, url string, pagina_origen int, "
                                     "posicion_listado int")
    got = {(r.crawl_id, r.url): (r.pagina_origen, r.posicion_listado)
           for r in listing.dedupe_capped(df, str(tmp_path), 3).collect()}
    assert got == _capped_brute(rows, 3)
    # A URL cut by the cap is taken on a later page.
    small = spark.createDataFrame([(1, "A", 1, 1), (1, "B", 1, 2), (1, "B", 2, 1), (1, "C", 2, 2)],
                                  "crawl_id long, url string, pagina_origen int, "
                                  "posicion_listado int")
    got = {r.url: r.pagina_origen for r in listing.dedupe_capped(small, str(tmp_path), 1).collect()}
    assert got == {"A": 1, "B": 2}


def test_gpu_review_zip(spark):
    rec = Row(source_key="k", posicion=1, id_producto=7, texto_resena=["a", "", "c"],
              fecha_resena_texto=None, fecha_resena_texto_alt=["d"],
              pros=["a", "x", "y"], contras=["z"])
    df = spark.createDataFrame([rec], "source_key string, posicion int, id_producto long, "
                               "texto_resena array<string>, fecha_resena_texto array<string>, "
                               "fecha_resena_texto_alt array<string>, pros array<string>, "
                               "contras array<string>")
    got = [(r.resena_id, r.fecha_resena_texto, r.pros, r.contras)
           for r in clean.zip_gpu_reviews(df).orderBy("resena_id").collect()]
    assert got == [("gpu_0007_1", "d", None, None), ("gpu_0007_3", None, "y", None)]


def test_similar_products_ranking(spark):
    products = spark.createDataFrame(
        [("P", "memoria_ram", "p", 10.0, 1.0, 3), ("Q", "memoria_ram", "q", 20.0, 5.0, 1),
         ("R", "memoria_ram", "r", 30.0, None, 0)],
        "producto_id string, categoria string, nombre string, precio double, "
        "valoracion_media double, total_opiniones int")
    clusters = spark.createDataFrame([("P", 0), ("Q", 0), ("R", 0)],
                                     "producto_id string, grupo int")
    scored = spark.createDataFrame([("P", "P_1", "negativo")],
                                   "producto_id string, resena_id string, sentimiento string")
    got = {(r.producto_id, r.rank): (r.similar_id, r.porcentaje_positivo)
           for r in reports.similar_products(products, clusters, scored, 5).collect()}
    # P's share is a real 0 and ranks above Q and R, whose share is unknown.
    assert got[("Q", 1)] == ("P", 0.0)
    assert got[("Q", 2)] == ("R", 0.0)
    assert got[("R", 1)] == ("P", 0.0)
    assert got[("P", 1)] == ("Q", 0.0)
    assert ("P", 3) not in got


def test_answer_routing_and_templates(spark):
    products = spark.createDataFrame(
        [("P", "memoria_ram", "Modulo P", 10.0, 4.0, 3),
         ("Q", "memoria_ram", "Modulo Q", 20.0, 5.0, 1)],
        "producto_id string, categoria string, nombre string, precio double, "
        "valoracion_media double, total_opiniones int")
    clusters = spark.createDataFrame([("P", 0), ("Q", 0)], "producto_id string, grupo int")
    scored = spark.createDataFrame(
        [("P", "P_1", "positivo", "memoria rapida estable", "Precio", "Ruido"),
         ("P", "P_2", "negativo", "memoria lenta", None, "Calor")],
        "producto_id string, resena_id string, sentimiento string, texto_resena string, "
        "pros string, contras string")
    questions = spark.createDataFrame(
        [(1, "P", "¿Alguna alternativa similar?"), (2, "P", "¿Dónde encontrar uno bueno?"),
         (3, "P", " ok "), (4, "Z", "¿Qué tal va?"), (5, "P", "¿Qué ventajas tiene?"),
         (6, "P", "Resumen por favor")],
        "question_id long, producto_id string, pregunta string")
    got = {r.question_id: (r.estado, r.tipo_respuesta, r.respuesta)
           for r in reports.answer_questions(questions, products, clusters, scored).collect()}
    assert got[1] == ("ok", "recomendacion", "Alternativas del mismo grupo: Modulo Q")
    # "encontrar" contains "contra", so it routes to complaints.
    assert got[2] == ("ok", "quejas", "El 50.0% de las reseñas analizadas son negativas. "
                      "Quejas encontradas: Ruido; Calor")
    assert got[3][0] == "pregunta_demasiado_corta"
    assert got[4][0] == "producto_no_encontrado"
    assert got[5] == ("ok", "ventajas", "El 50.0% de las reseñas analizadas son positivas. "
                      "Ventajas encontradas: Precio")
    assert got[6] == ("ok", "resumen", "Se analizaron 2 reseñas: 50.0% positivas, 0.0% neutrales "
                      "y 50.0% negativas. Palabras frecuentes: memoria, rapida, estable, precio, ruido.")


def test_enrich_details_and_preview(spark):
    details = spark.createDataFrame(
        [(1, "ram_0001", "", 0.0, None), (1, "ram_0002", "Kit B", 20.0, None),
         (1, "ram_0003", "C", 5.0, "timeout")],
        "crawl_id long, id string, nombre string, precio double, error string")
    snapshot = spark.createDataFrame(
        [(1, "ram_0001", "Kit A", 10.0, 4.5, 3), (1, "ram_0002", "B", 19.0, None, 0)],
        "crawl_id long, producto_id string, nombre string, precio_listado double, "
        "valoracion_listado double, num_opiniones_listado int")
    got = {r.id: (r.nombre, r.precio, r.valoracion_listado)
           for r in clean.enrich_details(details, snapshot).collect()}
    # An empty name and a zero price fall back to the listing; failed pages drop out.
    assert got == {"ram_0001": ("Kit A", 10.0, 4.5), "ram_0002": ("Kit B", 20.0, None)}
    first = ordered_preview(snapshot, ["producto_id", "nombre"], "producto_id", 1).collect()
    assert [tuple(r) for r in first] == [("ram_0001", "Kit A")]


def test_ranks_over_many_ranges(spark):
    rows = spark.range(3000).selectExpr("id % 2 as g", "cast(id % 7 as int) as v", "id as k")
    found = profiles.ranked(rows, "g", F.struct("v", "k"), F.col("k"), parts=40).collect()
    for g in (0, 1):
        own = sorted((r for r in found if r.g == g), key=lambda r: (r.v, r.k))
        assert [r["rank"] for r in own] == list(range(1, 1501))
