"""Listing crawl snapshots: dedupe, numbering, capped dedupe, crawl summaries.

A listing crawl walks the shop's listing pages in order; the same product
card can show up on several pages and a page can be delivered twice.  The
snapshot keeps, per crawl, the first card of each URL by page then position
(null positions last) and numbers the kept cards in that order.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

CARD_COLUMNS = ("nombre", "sku", "precio_listado", "valoracion_listado",
                "num_opiniones_listado", "categoria", "crawled_at", "source_key")
ID_PREFIX = "ram_"
MIN_ID_DIGITS = 4


def listing_order(*extra: str) -> Column:
    """Sort key of a card inside its crawl: page, then position with nulls last."""
    return F.struct(F.col("pagina_origen"), F.col("posicion_listado").isNull().alias("sin_pos"),
                    F.col("posicion_listado"), *[F.col(c) for c in extra])


def distinct_cards(listing: DataFrame) -> DataFrame:
    """Listing rows with exact repeats (pages delivered twice) counted once."""
    return listing.dropDuplicates()


def has_url(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def first_card_per_url(listing: DataFrame) -> DataFrame:
    """Per crawl and non-empty URL, the first card by page then position.

    A grouped minimum of a struct: partial aggregation keeps one row per URL
    per input partition, so repeated URLs never pile up in one task.
    """
    cards = distinct_cards(listing).where(has_url(F.col("url")))
    key = listing_order("url", *CARD_COLUMNS)
    return (cards.groupBy("crawl_id", "url").agg(F.min(key).alias("k"))
            .select("crawl_id", "url", *[F.col(f"k.{c}").alias(c) for c in
                                         ("pagina_origen", "posicion_listado") + CARD_COLUMNS]))


def listed_prices(listing: DataFrame) -> DataFrame:
    """Per crawl and non-empty URL, the price on its first card, rounded half up to cents."""
    price = F.round(F.col("precio_listado").cast("decimal(20,6)"), 2).cast("decimal(10,2)")
    return first_card_per_url(listing).select("crawl_id", "url", price.alias("precio"))


def number_cards(kept: DataFrame, prefix: str = ID_PREFIX) -> DataFrame:
    """Dense 1-based ids per crawl in listing order, padded to max(4, digits).

    Numbering uses one window per (crawl, page) plus the running total of the
    earlier pages' counts; the per-page count table is small, so no window
    ever spans a whole crawl.
    """
    per_page = kept.groupBy("crawl_id", "pagina_origen").agg(F.count(F.lit(1)).alias("n_pagina"))
    running = Window.partitionBy("crawl_id").orderBy("pagina_origen").rowsBetween(
        Window.unboundedPreceding, -1)
    crawl = Window.partitionBy("crawl_id")
    offsets = per_page.select(
        "crawl_id", "pagina_origen",
        F.coalesce(F.sum("n_pagina").over(running), F.lit(0)).alias("antes"),
        F.sum("n_pagina").over(crawl).alias("total_crawl"))
    within = Window.partitionBy("crawl_id", "pagina_origen").orderBy(
        F.col("posicion_listado").asc_nulls_last(), F.col("url"))
    numbered = (kept.withColumn("n", F.row_number().over(within))
                .join(offsets, ["crawl_id", "pagina_origen"])
                .withColumn("numero", F.col("n") + F.col("antes")))
    width = F.greatest(F.lit(MIN_ID_DIGITS), F.length(F.col("total_crawl").cast("string")))
    return numbered.withColumn(
        "producto_id", F.concat(F.lit(prefix), F.lpad(F.col("numero").cast("string"), width, "0")))


def listing_snapshot(listing: DataFrame) -> DataFrame:
    """Deduplicated, numbered listing snapshot of every crawl."""
    return number_cards(first_card_per_url(listing)).select(
        "crawl_id", "url", "producto_id", "nombre", "sku", "precio_listado",
        "valoracion_listado", "num_opiniones_listado", "pagina_origen", "posicion_listado",
        "categoria", "crawled_at", "source_key")


def crawl_summary(listing: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Cards found and kept per crawl page, plus one total row per crawl."""
    found = (distinct_cards(listing).groupBy("crawl_id", "pagina_origen")
             .agg(F.count(F.lit(1)).alias("encontrados")))
    kept = snapshot.groupBy("crawl_id", "pagina_origen").agg(F.count(F.lit(1)).alias("guardados"))
    pages = (found.join(kept, ["crawl_id", "pagina_origen"], "left")
             .select("crawl_id", F.col("pagina_origen").cast("int"),
                     F.col("encontrados").cast("long"),
                     F.coalesce("guardados", F.lit(0)).cast("long").alias("guardados")))
    totals = pages.groupBy("crawl_id").agg(
        F.lit(None).cast("int").alias("pagina_origen"),
        F.sum("encontrados").cast("long").alias("encontrados"),
        F.sum("guardados").cast("long").alias("guardados"))
    return pages.unionByName(totals)


def _settled(cards: DataFrame, cap: int) -> DataFrame:
    """One round of ``dedupe_capped``: decide every card that the decided ones settle."""
    def so_far(window: WindowSpec, undecided: bool) -> Column:
        taken = F.coalesce("tomada", F.lit(undecided)).cast("int")
        return F.coalesce(F.sum(taken).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    page = Window.partitionBy("crawl_id", "pagina_origen").orderBy("sin_pos", "posicion_listado", "url")
    url = Window.partitionBy("crawl_id", "url").orderBy("pagina_origen")
    decided = (F.when(F.col("tomada").isNotNull(), F.col("tomada"))
               .when((so_far(url, False) > 0) | (so_far(page, False) >= cap), False)
               .when((so_far(url, True) == 0) & (so_far(page, True) < cap), True))
    return cards.withColumn("tomada", decided)


def dedupe_capped(listing: DataFrame, folder: str, cap: int = 30) -> DataFrame:
    """Per crawl, at most ``cap`` new URLs per page, walking pages in order.

    Whether a card is taken depends on earlier pages and earlier cards of its
    page.  Cards are decided in rounds, all pages and URLs at once: a card is
    out when its URL is surely taken before, or its page is surely full; it is
    taken when neither can be.  The first open card of a crawl is always
    decided, and hardly any stay open after a few rounds.  A window holds one
    page's cards or one URL's pages, never a crawl.  Each round is written below
    ``folder``.
    """
    cards = distinct_cards(listing).where(has_url(F.col("url")))
    place = F.struct(F.col("posicion_listado").isNull().alias("sin_pos"), F.col("posicion_listado"))
    # A later copy on the same page can never be taken.
    cards = (cards.groupBy("crawl_id", "pagina_origen", "url").agg(F.min(place).alias("k"))
             .select("crawl_id", "pagina_origen", "url", "k.*", F.lit(None).cast("boolean").alias("tomada")))
    schema = cards.schema
    while True:
        path = os.path.join(folder, f"ronda-{uuid.uuid4().hex}")
        _settled(cards, cap).write.parquet(path)
        cards = listing.sparkSession.read.schema(schema).parquet(path)
        if cards.where("tomada is null").isEmpty():
            return cards.where("tomada").select("crawl_id", "url", "pagina_origen", "posicion_listado")


def pending_urls(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Listed URLs per crawl with no successful detail record yet."""
    listed = (listing.where(has_url(F.col("url"))).select("crawl_id", "url").distinct())
    done = details.where(F.col("error").isNull()).select("crawl_id", "url")
    return listed.join(done, ["crawl_id", "url"], "left_anti")
