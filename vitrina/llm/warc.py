"""A content-addressed WARC archive.

Payload bytes are stored once, under their SHA-256 digest; the exact header of
every record is kept apart.  A join of the two gives back each record as it
stands in a WARC file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers give it."""
    digest, letters = F.sha1(payload), []
    for start in range(1, 41, 5):  # five hexadecimal digits are four letters
        number = F.conv(F.substring(digest, start, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            place = F.shiftright(number, shift).bitwiseAND(F.lit(31)) + 1
            letters.append(F.substring(F.lit(BASE32), place, F.lit(1)))
    return F.concat(*letters)


def _header(lines: list[tuple[str, Column]]) -> Column:
    """A WARC header block; lines without a value are left out."""
    named = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in lines]
    return F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(x, F.lit("")) for x in named], F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", min_revisit_bytes: int = 0,
                  captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page below the new folder ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the smallest identifier is a ``response`` and the others are ``revisit``
    records that refer to it; smaller payloads are always responses.

    A null html is an empty payload.  A null or empty url leaves the target
    line out; line breaks in a url are escaped.  A page without an identifier
    is archived without a record id, as a response only if no page with an
    identifier has its payload.  Repeated rows are archived each; the first
    identifier's rows are all responses.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    # Copies fold before the shuffle, so a payload that very many pages share
    # reaches its task once per input partition.
    (rows.groupBy("digest").agg(F.first("payload").alias("payload"), F.min("page_id").alias("first_id"))
     .write.parquet(os.path.join(path, "payloads")))
    firsts = (pages.sparkSession.read.parquet(os.path.join(path, "payloads"))
              .select("digest", "first_id"))
    records = (rows.select("page_id", "url", "digest", F.octet_length("payload").alias("n_bytes"),
                           sha1_base32(F.col("payload")).alias("sha1"))
               .join(firsts, "digest"))
    revisit = ((F.col("n_bytes") >= min_revisit_bytes) & F.col("first_id").isNotNull()
               & ~F.col("page_id").eqNullSafe(F.col("first_id")))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    length = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    header = _header([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<page:"), F.col("page_id").cast("string"), F.lit(">"))),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Target-URI", F.when(F.trim(url) != "", url)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<page:"), F.col("first_id").cast("string"), F.lit(">")))),
        ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", length.cast("string"))])
    (records.select("page_id", "digest", F.concat(header, F.lit(HTTP_HEAD)).cast("binary").alias("header"))
     .write.parquet(os.path.join(path, "records")))


def header_value(header: Column, name: str) -> Column:
    """The value of a header line, or null when the line is absent."""
    found = F.regexp_extract_all(header.cast("string"), F.lit(rf"\r\n{name}: ([^\r]*)\r\n"), F.lit(1))
    return F.get(found, F.lit(0))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: page_id, record_type, refers_to, payload, record.

    ``record`` holds the record's exact bytes (joined end to end, they are a
    WARC file); ``payload`` is the full payload, of revisits too.  The stored
    bytes are checked against their digest: damage stops the job.
    """
    stored = spark.read.parquet(os.path.join(path, "payloads")).select("digest", "payload")
    records = spark.read.parquet(os.path.join(path, "records"))
    sound = F.col("digest") == F.unhex(F.sha2("payload", 256))
    stored = stored.withColumn("payload", F.when(sound, F.col("payload")).otherwise(
        F.raise_error(F.lit("an archived payload does not match its digest")).cast("binary")))
    kind = header_value(F.col("header"), "WARC-Type")
    refers_to = F.regexp_extract(header_value(F.col("header"), "WARC-Refers-To"), "^<page:(.*)>$", 1)
    body = F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.join(stored, "digest").select(
        "page_id", kind.alias("record_type"),
        refers_to.cast(records.schema["page_id"].dataType).alias("refers_to"),
        header_value(F.col("header"), "WARC-Payload-Digest").alias("payload_digest"), "payload",
        F.concat(F.col("header"), body, F.lit(b"\r\n\r\n")).alias("record"))
