"""Near duplicates by banded MinHash with odd sketches.

MinHash samples of a document's word shingles are cut into bands; documents
that agree on a band are candidates.  The same samples are folded into a parity
bitmap (an odd sketch): the bits that differ between two bitmaps estimate the
similarity, precisely where it is high.  A second bitmap folds in the whole set:
two sets differ in at least as many shingles as their bitmaps in bits, which
rules out a pair for certain.  Only what passes both has its full sets compared.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import UnitTable, map_batches, slices, staged
from vitrina.llm.graph import components

# With these bands, a pair that is 80 % alike shares none once in 20 million.
BANDS, ROWS = 72, 7
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
SKETCH_WORDS = SKETCH_BITS // 64

_random = np.random.default_rng(20_240_101)
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_FACTOR = _random.integers(1, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_SHIFT = _random.integers(1, 2**32, SAMPLES, dtype=np.uint32)
_BAND = _random.integers(1, 2**63, BANDS, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words."""
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += _mixed(words[i:i + count] * _PLACE[i])
    return _mixed(total)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]


def shingles(words: np.ndarray, offsets: np.ndarray, width: int):
    """For each document, the distinct hashes of its runs of ``width`` words, sorted.

    ``offsets`` says where each document's words start and end.  Fewer words
    make one shingle together; no word makes none.
    """
    runs = _runs(words, width) if len(words) >= width else None
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= width:
            yield _distinct(runs[start:end - width + 1])
        else:
            yield _runs(words[start:end], end - start) if end > start else words[:0]


def samples(own: np.ndarray) -> np.ndarray:
    """The MinHash samples of a non-empty shingle set."""
    short, lowest = (own >> np.uint64(32)).astype(np.uint32), np.full(SAMPLES, 2**32 - 1, np.uint32)
    hashed = np.empty((min(len(short), 128), SAMPLES), np.uint32)  # small enough for the processor's cache
    for start in range(0, len(short), 128):
        part = short[start:start + 128, None]
        rows = np.multiply(part, _FACTOR, out=hashed[:len(part)])
        rows += _SHIFT
        np.minimum(lowest, rows.min(axis=0), out=lowest)
    return lowest


def _parity(places: np.ndarray) -> np.ndarray:
    return np.packbits(np.bincount(places, minlength=SKETCH_BITS).astype(np.uint8) & 1).view(np.int64)


def odd_sketches(own: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples and of the whole set, as 64-bit words."""
    place = ((lowest ^ _SHIFT[::-1]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - int(math.log2(SKETCH_BITS)))
    return np.concatenate([_parity(place), _parity((own % np.uint64(SKETCH_BITS)).astype(np.int64))])


def band_keys(lowest: np.ndarray) -> np.ndarray:
    parts = lowest.reshape(BANDS, ROWS).astype(np.uint64) * _PLACE[:ROWS]
    return _mixed(_mixed(parts).sum(axis=1, dtype=np.uint64) + _BAND).view(np.int64)


def most_differing_bits(similarity: float, deviations: float = 4.5) -> int:
    """Differing sketch bits that a pair of this similarity hardly ever exceeds.

    Both the samples and their places in the bitmap are random; a differing
    sample flips fewer further bits the more bits differ already.
    """
    differing = 2 * SAMPLES * (1 - similarity)
    share = (1 - math.exp(-2 * differing / SKETCH_BITS)) / 2
    spread = math.hypot(math.sqrt(SKETCH_BITS * share * (1 - share)),
                        2 * math.sqrt(SAMPLES * similarity * (1 - similarity)) * (1 - 2 * share))
    return math.ceil(SKETCH_BITS * share + deviations * spread)


def _word_table() -> UnitTable:
    return UnitTable(lambda words: [xxhash.xxh64_digest(w.encode()) if w else b"" for w in words],
                     np.uint64, limit=100_000)


def _sets(batch: pa.RecordBatch, table: UnitTable, width: int):
    flat, offsets = table.flat(pc.ascii_split_whitespace(pc.ascii_lower(batch.column("text"))))
    return shingles(flat, offsets, width)


def _signatures(rows: DataFrame, width: int) -> DataFrame:
    """doc_id, size and digest of the shingle set, band keys and odd sketch."""
    def sign(batches):
        table = _word_table()
        for batch in slices(batches):
            sizes, digests, bands, sketches = [], [], [], []
            for own in _sets(batch, table, width):
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                lowest = samples(own) if len(own) else None
                bands.append(band_keys(lowest) if len(own) else None)
                sketches.append(odd_sketches(own, lowest) if len(own) else None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, longs), pa.array(sketches, longs)],
                names=["doc_id", "n_shingles", "digest", "bands", "sketch"])

    longs = T.ArrayType(T.LongType())
    return map_batches(rows, sign, T.StructType([
        rows.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
        T.StructField("bands", longs), T.StructField("sketch", longs)]))


def _shingle_sets(rows: DataFrame, width: int) -> DataFrame:
    def collect(batches):
        table = _word_table()
        for batch in slices(batches, 4 << 20):
            own = pa.array([s.view(np.int64) for s in _sets(batch, table, width)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), own], names=["doc_id", "shingles"])

    return map_batches(rows, collect, T.StructType([
        rows.schema["doc_id"], T.StructField("shingles", T.ArrayType(T.LongType()))]))


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches allow that documents a and b are linked."""
    def differing(first: int) -> Column:
        return functools.reduce(Column.__add__, [
            F.bit_count(F.col(f"sketch_{i}_a").bitwiseXOR(F.col(f"sketch_{i}_b")))
            for i in range(first, first + SKETCH_WORDS)])

    sizes = [F.col("n_shingles_a"), F.col("n_shingles_b")]
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & ((100 + percent) * differing(SKETCH_WORDS) <= (100 - percent) * (sizes[0] + sizes[1]))
            & (differing(0) <= most_differing_bits(percent / 100)))


def _sided(df: DataFrame, side: str, *keys: str) -> DataFrame:
    """All columns but ``keys`` renamed for one side of a pair."""
    return df.select(*keys, *[F.col(c).alias(f"{c}_{side}") for c in df.columns if c not in keys])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""
    for side in ("b", "a"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.filter(100 * common >= percent * union).select("a", "b")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar word shingles.

    Words are runs without white space, A-Z lower-cased; a document's set holds
    its distinct runs of ``width`` words (all words together when fewer).  Two
    documents are linked when their sets share ``percent`` (80 or more) of
    their union.

    Returns doc_id, n_shingles, component_id (the smallest identifier that
    links lead to) and kept (whether that is the document's own).  Documents
    without words, with a null text or a null identifier are linked with
    nothing and kept.  Other columns are ignored.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie in 80 to 100")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = staged(_signatures(rows, width), "signatures")
    # Documents with equal sets are one class, named by its smallest document.
    classes = staged(
        signed.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"),
                               F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes")

    # The members of every band value that two classes or more share, each with
    # the smallest.  Joined on the band too, so that both sides are shuffled
    # for the join and Spark can split a value that very many share.
    banded = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    leads = (banded.groupBy("key").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last"),
                                       F.max("band").alias("band"))
             .filter(F.col("lead") < F.col("last")).drop("last"))
    shared = staged(banded.join(leads, ["key", "band"]).select("key", "doc_id", "lead"), "shared-bands")
    involved = shared.select("doc_id").distinct()
    sets = staged(_shingle_sets(rows.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), width),
                  "shingle-sets")
    sketches = classes.select("doc_id", "n_shingles", *[
        F.col("sketch")[i].alias(f"sketch_{i}") for i in range(2 * SKETCH_WORDS)])

    # First every member against its lead: one pair a member, however large a
    # group of copies is.
    stars = shared.filter("doc_id <> lead").select(F.col("lead").alias("doc_id_a"), F.col("doc_id").alias("doc_id_b")).distinct()
    for side in ("b", "a"):
        stars = stars.join(_sided(sketches, side), f"doc_id_{side}")
    stars = stars.filter(_may_link(percent)).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
    links = staged(_linked(stars, sets, percent), "links")
    member = components(links)

    # Then what is still apart within a band value: members outside its first
    # component against all others.  Components are looked up once a document,
    # not once for each of its band values.  Sizes and sketches are compared
    # inside the join, which passes on close pairs alone.
    placed = staged(
        shared.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
        .join(member.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("component"), F.explode("keys").alias("key")), "placed")
    mixed = (placed.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last"))
             .filter(F.col("first") < F.col("last")).drop("last"))
    apart = staged(placed.join(mixed, "key").join(sketches, "doc_id"), "apart")
    a, b = (_sided(df.drop("first"), side, "key") for df, side in (
        (apart, "a"), (apart.filter(F.col("component") != F.col("first")), "b")))
    # Of two members outside the first component, each pair is tried once.
    once = F.col("component_a") < F.col("component_b")
    more = a.join(b, (a["key"] == b["key"]) & once & _may_link(percent)).select(
        F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()
    more = staged(_linked(more, sets, percent), "links")
    if more.head() is not None:
        member = components(links.union(more))

    named = classes.select("digest", "n_shingles", "doc_id").join(
        member.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    linked = F.when(F.col("doc_id").isNotNull(), F.col("component"))
    return signed.select("doc_id", "n_shingles", "digest").join(named, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce(linked, "doc_id").alias("component_id"),
        F.coalesce(linked, "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each group.

    Rows that repeat an identifier stay or go together.
    """
    dropped = near_copies(docs, id_col, text_col, width, percent).filter(~F.col("kept")).select(
        F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
