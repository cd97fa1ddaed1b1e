"""Removal of lines that many documents share, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import ASCII_SPACE, ascii_lower, staged


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more, but for the first.

    A text is cut at line feeds.  A line's key is the line without white space
    at its ends and with A-Z lower-cased.  Lines whose key has ``min_chars``
    characters or more and lies in ``min_docs`` documents or more stay only in
    the document with the smallest identifier among them.

    Returns doc_id, n_lines, n_dropped and text (the lines that stay).  A null
    or empty text is one empty line.  Rows with a null identifier keep all
    their lines and count for no key.  Repeated rows are cleaned alike.  Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1).alias("lines"))
    # Identifier and content name a row: repeated rows are cleaned alike.
    rows = rows.withColumn("row_key", F.xxhash64("lines"))
    found = staged(rows.filter(F.col("doc_id").isNotNull())
             .select("doc_id", "row_key", F.posexplode("lines").alias("position", "line"))
             .withColumn("key", ascii_lower(F.btrim("line", F.lit(ASCII_SPACE))))
             .filter(F.length("key") >= min_chars)
             .select("doc_id", "row_key", "position",
                     F.unhex(F.md5("key")).alias("digest"), F.length("key").alias("size")), "line-keys")
    # One row per key and document first: the documents of a very common line
    # spread over all tasks, and only their counts meet.
    shared = (found.groupBy("digest", "size", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("digest").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_id"),
                                     F.max("size").alias("size"))
              .filter(F.col("n_docs") >= min_docs))
    # Joined on the size too: both sides are then shuffled for the join, and
    # Spark can split the partition of a very common line.
    dropped = (found.join(shared, ["digest", "size"])
               .filter(F.col("doc_id") != F.col("first_id"))
               .groupBy("doc_id", "row_key").agg(F.collect_set("position").alias("dropped")))
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(F.array_except(places, "dropped"), lambda i: F.col("lines")[i]))
    return rows.join(dropped, ["doc_id", "row_key"], "left").select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("text"))


# The same result over the table ``documents``.
SHARED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, min(doc_id) AS first_id FROM keyed
    WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) >= 2
), marked AS (
    SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.first_id AS dropped
    FROM keyed k LEFT JOIN shared s ON k.key = s.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
