"""Loads into the versioned store: products are matched by url, replays change nothing."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from vitrina.operators.listing import listing_snapshot
from vitrina.plans.pipeline import assemble_product_details, validate_batch
from vitrina.streaming.ingest import ingest_on_arrival


def test_ingest_replay_changes_nothing(spark, odd):
    first = sorted(map(tuple, ingest_on_arrival(spark, odd).collect()))
    second = sorted(map(tuple, ingest_on_arrival(spark, odd).collect()))
    assert first == second
    assert first and {r[3] for r in first} <= {"cargado", "en espera", "omitido", "aceptado"}


@pytest.mark.parametrize("early, late, missing", [
    ("listing_entries", "detail_records", "falta el detalle"), ("detail_records", "listing_entries", "falta el listado")])
def test_a_crawl_is_loaded_when_both_files_are_there(spark, sf001, tmp_path, early, late, missing):
    def copy(name, mode="append", rows=True):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        (df if rows else df.limit(0)).write.mode(mode).parquet(str(tmp_path / f"{name}.parquet"))

    for name in ("catalog_products", "memory_specs", "gpu_specs", "star_counts", "product_reviews", early):
        copy(name)
    for name in (late, "gpu_records"):
        copy(name, rows=False)
    first = ingest_on_arrival(spark, str(tmp_path)).collect()
    assert [(r.estado, r.motivo, r.version) for r in first] == [("en espera", missing, None)]
    copy(late)
    second = ingest_on_arrival(spark, str(tmp_path)).collect()
    assert [(r.estado, r.motivo, r.version) for r in second] == [("cargado", None, 1)] * 2


CARD = "crawl_id long, url string, pagina_origen int, posicion_listado int, nombre string, sku string, " \
       "precio_listado double, valoracion_listado double, num_opiniones_listado int, categoria string, " \
       "crawled_at timestamp, source_key string"


def product_page(name, price):
    """A product page, made up for the test."""
    review = ('{"author": "x", "reviewRating": {"ratingValue": 4}, "reviewBody": "va bien", "datePublished": "2025-01-02",'
              ' "positiveNotes": {"itemListElement": [{"item": {"text": "silenciosa"}}, {"item": {"text": "barata"}}]}}')
    return (f'<script type="application/ld+json">{{"@type": "Product", "name": "{name}", "sku": "s", "offers": {{"price": "{price}"}},'
            f' "aggregateRating": {{"ratingCount": 3}}, "review": [{review}]}}</script><p>' + "x" * 50_000)


def test_a_blocked_fetch_hides_no_good_page(spark, sf001, tmp_path):
    cards = spark.read.parquet(f"{sf001}/listing_entries.parquet").where("url <> ''").limit(1)
    url = cards.first().url
    cards.write.parquet(str(tmp_path / "listing_entries.parquet"))
    spark.createDataFrame([(1, url, 200, product_page("buena", "7")), (2, url, 429, "espere")],
                          "page_id long, url string, status int, html string").selectExpr(
        "*", "timestamp_seconds(page_id) as fetched_at").write.parquet(str(tmp_path / "fetched_pages.parquet"))
    row = assemble_product_details(spark, str(tmp_path)).first()
    assert (row.nombre, row.precio, row.error, len(row.resenas), row.opiniones.total_opiniones) == ("buena", 7.0, None, 1, 3)


def test_gate_covers_crawls_and_dataset_files(spark, sf001):
    found = {(r.categoria, r.lote, r.regla): r.violaciones for r in validate_batch(spark, sf001).collect()}
    cards = spark.read.parquet(f"{sf001}/gpu_records.parquet").toPandas()
    for key, rows in cards.groupby("source_key"):
        assert found["tarjeta_grafica", key, "id_unico"] == len(rows) - rows.id_producto.nunique()
        assert found["tarjeta_grafica", key, "nombre_presente"] == (rows.modelo.fillna("") == "").sum()
    crawls = {r.crawl_id for r in spark.read.parquet(f"{sf001}/listing_entries.parquet").select("crawl_id").distinct().collect()}
    assert {lote for category, lote, _ in found if category == "memoria_ram"} == {str(c) for c in crawls}
