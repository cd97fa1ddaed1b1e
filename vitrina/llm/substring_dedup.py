"""Removal of passages that already stand in an earlier document.

A passage may begin and end anywhere, so every run of ``min_words`` words (a
window) counts.  Windows are not compared one by one: the lowest hash among a
window's shorter runs is its anchor, neighbouring windows mostly share one, and
equal windows have equal anchors wherever they stand.  Stretches of windows with
one anchor are compared first, ever shorter runs of windows where stretches with
the same anchor differ, and single windows only at the ends of what is repeated.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import ASCII_SPACE, UnitTable, free_name, map_batches, slices, staged

WORD = re.compile(f"[^{ASCII_SPACE}]+")
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
# One window in this many ends a run of windows.  What a longer run leaves open is
# cut into shorter ones, so every copy of a common passage costs a few rows only.
RUNS = (8, 3, 1)


class WordRuns:
    """Hashes of runs of words in a batch of texts, from prefix sums."""

    def __init__(self, texts: pa.Array, table: UnitTable):
        words, self.offsets = table.flat(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
        powers = np.cumprod(np.full(len(words), FACTOR, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
        self.back = np.cumprod(np.full(len(words) + 1, INVERSE, np.uint64))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(FACTOR)
        return x ^ (x >> np.uint64(29))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and start of every run of ``width`` words within one text."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        rows = np.repeat(np.arange(len(counts)), counts)
        return rows, np.arange(len(rows)) + np.repeat(self.offsets[:-1] - np.cumsum(counts) + counts, counts)

    def anchors(self, width: int) -> np.ndarray:
        """The lowest hash among the runs of half the width in each window."""
        short = max(1, width // 2)
        starts = np.arange(max(0, len(self.sums) - short))
        lowest, span, wanted = self.hashes(starts, starts + short), 1, width - short + 1
        while span < wanted:
            step = min(span, wanted - span)
            lowest, span = np.minimum(lowest[:-step], lowest[step:]), span + step
        return lowest


def _word_table() -> UnitTable:
    return UnitTable(lambda words: [xxhash.xxh64_digest(w.encode()) if w else b"" for w in words],
                     np.uint64, limit=100_000)


def _stretches(rows: DataFrame, width: int) -> DataFrame:
    """Neighbouring windows with one anchor: their place, number and content."""
    def cut(batches):
        table = _word_table()
        for batch in slices(batches):
            runs = WordRuns(batch.column("_text"), table)
            row, start = runs.windows(width)
            anchor = runs.anchors(width)[start] if len(start) else np.zeros(0, np.uint64)
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(row)))
            row, start = row[first], start[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(pa.array(row)), batch.column("_row").take(pa.array(row)),
                 pa.array(start - runs.offsets[row], pa.int32()), pa.array(count, pa.int32()),
                 pa.array(anchor[first].view(np.int64)),
                 pa.array(runs.hashes(start, start + count + width - 1).view(np.int64))],
                names=["_id", "_row", "place", "count", "digest", "content"])

    return map_batches(rows, cut, T.StructType([
        rows.schema["_id"], T.StructField("_row", T.LongType()), T.StructField("place", T.IntegerType()),
        T.StructField("count", T.IntegerType()), T.StructField("digest", T.LongType()),
        T.StructField("content", T.LongType())]))


def _windows(rows: DataFrame, width: int, run: int) -> DataFrame:
    """Every window of the stretches listed in ``places``, in runs of about ``run``.

    A run ends after a window whose own hash says so, wherever that stands, so
    equal texts have equal runs.
    """
    def cut(batches):
        table = _word_table()
        for batch in slices(batches, 4 << 20):
            runs = WordRuns(batch.column("_text"), table)
            places = batch.column("places")
            row = pc.list_parent_indices(places).to_numpy()
            place, count = (places.flatten().field(k).to_numpy() for k in ("place", "count"))
            order = np.lexsort((place, row))
            row, place, count = row[order], place[order], count[order]
            row = np.repeat(row, count)
            place = np.arange(len(row)) + np.repeat(place - np.cumsum(count) + count, count)
            start = place + runs.offsets[row]
            own = runs.hashes(start, start + width)
            new = np.ones(len(row), bool)
            new[1:] = (np.diff(start) != 1) | (np.diff(row) != 0) | (own[:-1] % np.uint64(run) == 0)
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(row)))
            row, start = row[first], start[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(pa.array(row)), batch.column("_row").take(pa.array(row)),
                 pa.array(start - runs.offsets[row], pa.int32()), pa.array(count, pa.int32()),
                 pa.array(runs.hashes(start, start + count + width - 1).view(np.int64))],
                names=["_id", "_row", "place", "count", "digest"])

    return map_batches(rows, cut, T.StructType([
        rows.schema["_id"], T.StructField("_row", T.LongType()), T.StructField("place", T.IntegerType()),
        T.StructField("count", T.IntegerType()), T.StructField("digest", T.LongType())]))


def _with_first(found: DataFrame, *more) -> DataFrame:
    """Rows whose digest several documents have, with the first of these.

    Joined on a part of the digest too, so that both sides are shuffled for the
    join and Spark can split a very common digest.
    """
    found = found.withColumn("part", F.col("digest") % 1024)
    shared = (found.groupBy("digest").agg(F.min("_id").alias("first_id"), F.max("_id").alias("last_id"),
                                          F.max("part").alias("part"), *more)
              .filter(F.col("first_id") < F.col("last_id")).drop("last_id"))
    return found.join(shared, ["digest", "part"])


def _spans(text: str, places: list[dict], width: int) -> list[tuple[int, int]]:
    """Character offsets of the words in windows, with the white space after them."""
    starts = [0, *[m.start() for m in WORD.finditer(text)][1:], len(text)]
    spans: list[tuple[int, int]] = []
    for place, count in sorted((p["place"], p["count"]) for p in places):
        begin, end = starts[place], starts[place + count + width - 1]
        if spans and begin <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((begin, end))
    return spans


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = 50) -> DataFrame:
    """Remove passages that a document with a smaller identifier has too.

    A passage is a run of ``min_words`` words or more, wherever it begins and
    ends.  Words are runs without white space, A-Z lower-cased.  The white space
    after a passage goes with it.

    Returns all columns of ``docs`` with the text rewritten, and ``removed``:
    an array of (start, end) character offsets in the original text, which takes
    the place of a column of that name.  Null and
    empty texts stay as they are.  Rows with a null identifier stay whole and
    count for nothing.  Repeated rows and repeats within one document stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_row"), text.alias("_text")).filter(
        F.col("_id").isNotNull())
    alike = (F.min("content") == F.max("content")).alias("alike")
    shared = staged(_with_first(staged(_stretches(rows, min_words), "passage-stretches"), alike)
                    .filter(~F.col("alike") | (F.col("_id") > F.col("first_id")))
                    .select("_id", "_row", "place", "count", "alike"), "passage-shared")
    places = F.collect_set(F.struct("place", "count")).alias("places")
    later, unit = F.col("_id") > F.col("first_id"), ["_id", "_row", "place", "count"]

    def open_windows(where: DataFrame, run: int) -> DataFrame:
        return staged(_windows(rows.join(where.groupBy("_id", "_row").agg(places), ["_id", "_row"]), min_words, run), "passage-windows")

    repeated, left = shared.filter("alike").select(*unit), shared.filter(~F.col("alike"))
    for run in RUNS:
        runs = open_windows(left, run)
        found = staged(_with_first(runs).filter(later).select(*unit), "passage-runs")
        # An earlier document may still have a part of the other runs.
        repeated, left = repeated.unionByName(found), runs.join(found, unit, "left_anti")
    repeated = repeated.groupBy("_id", "_row").agg(places)

    docs_columns, places_col = [c for c in docs.columns if c != "removed"], free_name("_places", docs.columns)

    def rewrite(batches):
        for batch in slices(batches):
            texts, removed = batch.column(text_col).to_pylist(), [[]] * batch.num_rows
            for i, own in enumerate(batch.column(places_col).to_pylist()):
                if own:
                    removed[i] = _spans(texts[i], own, min_words)
                    ends = [0, *[x for span in removed[i] for x in span], len(texts[i])]
                    texts[i] = "".join(texts[i][a:b] for a, b in zip(ends[::2], ends[1::2]))
            columns = [pa.array(texts, batch.schema.field(c).type) if c == text_col else batch.column(c) for c in docs_columns]
            spans = pa.array([[{"start": a, "end": b} for a, b in own] for own in removed],
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*columns, spans], names=[*docs_columns, "removed"])

    key_id, key_row = free_name("_key_id", docs.columns), free_name("_key_row", docs.columns)
    keyed = docs.select(*docs_columns, F.col(id_col).alias(key_id), F.xxhash64(text).alias(key_row))
    repeated = repeated.select(F.col("_id").alias(key_id), F.col("_row").alias(key_row), F.col("places").alias(places_col))
    joined = keyed.join(repeated, [key_id, key_row], "left").select(*docs_columns, places_col)
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    return map_batches(joined, rewrite, T.StructType([
        *[docs.schema[c] for c in docs_columns], T.StructField("removed", T.ArrayType(span))]))
