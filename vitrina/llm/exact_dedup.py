"""Exact duplicates by content sort.

Texts are range-partitioned by their normalised bytes (splitters come from a
sample) and sorted on disk, so equal texts lie next to each other and one full
comparison with the neighbour finds them.  The identifier is part of the sort
key: a text that a third of all rows share spreads over many partitions.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import ascii_lower, map_batches, staged


def _compare_neighbours(batches):
    """Mark the runs of equal texts in one sorted partition."""
    previous = head = digest = None
    for batch in batches:
        ids = batch.column("doc_id")
        heads, digests, first = [], [], []
        for doc_id, content in zip(ids.to_pylist(), batch.column("content").to_pylist()):
            starts = content != previous
            if starts:
                previous, head, digest = content, doc_id, hashlib.sha256(content).digest()
            heads.append(head)
            digests.append(digest)
            first.append(starts)
        sizes = pc.binary_length(batch.column("content")).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(heads, ids.type), pa.array(digests, pa.binary()), sizes, pa.array(first, pa.bool_())],
            names=["doc_id", "head", "digest", "n_bytes", "first"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """For every row, the row that stays of all with an equal text.

    Texts are equal when identical after lower-casing A-Z.  ``keep`` says
    whether the smallest or the largest identifier stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the
    normalised text).  A null text counts as empty.  A null identifier loses
    to any other; repeated rows with one identifier and text keep exactly one
    row.  Other columns are ignored.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).cast("binary").alias("content"))
    by_id = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    # Splitters are sampled on the driver, so they hold the first bytes and a
    # hash instead of whole texts.  Equal texts are still neighbours.
    begin = [F.substring("content", 1, 32), F.xxhash64("content")]
    ordered = (rows.repartitionByRange(*begin, by_id)
               .sortWithinPartitions(*begin, F.col("content"), by_id))
    id_type = rows.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("head", id_type),
        T.StructField("digest", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
        T.StructField("first", T.BooleanType())])
    marked = staged(map_batches(ordered, _compare_neighbours, schema), "exact-runs")
    # A run may go on in the next partition: its parts meet by their digest.
    # The size is a join key too, so that both sides are shuffled for the join
    # and Spark can split the partition of a text with very many copies.
    best = F.min("head") if keep == "smallest" else F.max("head")
    runs = marked.groupBy("digest").agg(
        best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.max("n_bytes").alias("n_bytes"))
    return marked.join(runs, ["digest", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("first") & F.col("head").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """The rows of ``docs``, all columns, without exact copies."""
    def row_key(doc_id, digest):
        return F.concat_ws(":", digest, doc_id.cast("string"))

    kept = exact_copies(docs, id_col, text_col, keep).filter("kept").select(
        row_key(F.col("doc_id"), F.col("text_sha256")).alias("_row_key"))
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    keyed = docs.withColumn("_row_key", row_key(F.col(id_col), F.sha2(text.cast("binary"), 256)))
    # Rows that repeat both identifier and text share a key; one of them stays.
    return (keyed.join(kept, "_row_key", "left_semi")
            .dropDuplicates(["_row_key"]).select(*docs.columns))
