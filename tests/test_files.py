"""File readers and writers: round trips on small files written by the test."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from vitrina.sources.files import read_pages, read_records, read_snapshots, write_zone

PRODUCT = StructType([StructField("id", StringType()), StructField("url", StringType()),
                      StructField("precio", DoubleType())])
ERROR = StructType([StructField("id", StringType()), StructField("error", StringType())])


def test_snapshot_documents_keep_positions(spark):
    folder = tempfile.mkdtemp(prefix="vitrina-snap-")
    # Made-up snapshot document for the test.
    doc = {"metadata": {"paginas": "2"},
           "productos": [{"id": "ram_0002", "url": "u2", "precio": 10.5},
                         {"id": "ram_0001", "url": "u1", "precio": None}],
           "errores": [{"id": "ram_0003", "error": "timeout"}]}
    with open(os.path.join(folder, "detalle_ram.json"), "w", encoding="utf-8") as f:
        json.dump(doc, f, indent=2)
    out = read_snapshots(spark, folder, PRODUCT, ERROR)
    rows = sorted((r.posicion, r.id, r.precio) for r in out["productos"].collect())
    assert rows == [(1, "ram_0002", 10.5), (2, "ram_0001", None)]
    assert [(r.posicion, r.error) for r in out["errores"].collect()] == [(1, "timeout")]
    assert [(r.clave, r.valor) for r in out["metadata"].collect()] == [("paginas", "2")]


def test_record_arrays_and_lines(spark):
    folder = tempfile.mkdtemp(prefix="vitrina-rec-")
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as f:
        json.dump([{"id": "x", "url": "ux", "precio": 1.0}, {"id": "y", "url": None}], f)
    rows = sorted((r.posicion, r.id, r.url) for r in read_records(spark, folder, PRODUCT).collect())
    assert rows == [(1, "x", "ux"), (2, "y", None)]
    lines = tempfile.mkdtemp(prefix="vitrina-lines-")
    with open(os.path.join(lines, "b.json"), "w", encoding="utf-8") as f:
        f.write('{"id": "z", "precio": 2.5}\n{"id": "w"}\n')
    got = sorted(r.id for r in read_records(spark, lines, PRODUCT, json_lines=True).collect())
    assert got == ["w", "z"]


def test_pages_folder_and_zone_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="vitrina-pages-")
    for name, body in (("a.html", "<h1>Módulo</h1>"), ("b.html", "<p>x</p>"), ("c.txt", "no")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    pages = read_pages(spark, folder)
    assert sorted(r.html for r in pages.collect()) == ["<h1>Módulo</h1>", "<p>x</p>"]
    root = tempfile.mkdtemp(prefix="vitrina-zone-")
    paths = write_zone({"paginas": pages.select("url", "html")}, root, "brutos", "ram", "json")
    back = spark.read.json(paths["paginas"])
    assert sorted(r.html for r in back.collect()) == ["<h1>Módulo</h1>", "<p>x</p>"]
    with pytest.raises(ValueError):
        write_zone({}, root, "otra", "ram")
