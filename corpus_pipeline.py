"""From raw documents to packed training sequences.

Every stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last returns their token ids, placed in
sequences.  ``run`` writes each stage's result as Parquet to the cluster's shared
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import exact_dedup, near_dedup, packing, quality, queries, substring_dedup
from vitrina.llm.common import staged
from vitrina.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = queries.quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model, queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; emptied documents go."""
    cleaned = substring_dedup.drop_repeated_passages(docs)
    emptied = (F.size("removed") > 0) & (F.trim("text") == "")
    return cleaned.filter(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids and their place in sequences of at most 2048.

    ``packing.packed_sequences`` puts the sequences together.
    """
    pieces = staged(packing.token_pieces(docs, queries.tokenizer_path("word_bpe_49k.json"), with_ids=True), "token-pieces")
    return pieces.join(packing.pack(pieces.select("item", "length")).drop("length"), "item").drop("item")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("passage dedup", drop_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
