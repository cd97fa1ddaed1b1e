"""The corpus operators over the tables of one folder, with their usual settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import exact_dedup, language, lexical_search, line_dedup, near_dedup, neighbours, packing, pieces, quality, substring_dedup, vector_groups, warc
from vitrina.session import shared_dir
from vitrina.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: Column, folds: int) -> Column:
    """The fold of a row, from the checksum of its identifier's digits."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines they share with an earlier document."""
    return line_dedup.drop_shared_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts, of which the newest stays."""
    return exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"), keep="largest")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token sequences of at most 2048 tokens."""
    cut = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packing.pack(cut).drop("item")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of what they decode to."""
    coded = pieces.encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    digits = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(digits.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the pages, then read every record back."""
    path = os.path.join(shared_dir(spark), "vitrina-llm", f"archive-{uuid.uuid4().hex}")
    warc.write_archive(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(F.col("payload")).alias("payload_digest"), "record_type", "refers_to")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three folds of four."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.train_language(docs.filter(~held_out), tokenizer_path("piece_bpe_32k.model"))
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


# Documents that score lower are rejected.
QUALITY_THRESHOLD = 0.3


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learn from the labelled documents outside the held-out fold."""
    own = labels.filter(fold(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").alias("label"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    return quality.train_quality(texts.join(own, "doc_id"), label_col="label", hash_col="digest")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four folds of five."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_copies(read_table(spark, tables_dir, "documents"), width=4)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.drop_repeated_passages(docs)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    index = lexical_search.build_index(read_table(spark, tables_dir, "documents"))
    return lexical_search.search(index, read_table(spark, tables_dir, "benchmark"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9."""
    return vector_groups.near_vectors(read_table(spark, tables_dir, "embeddings"))
