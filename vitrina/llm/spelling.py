"""Grouping of spelling variants: frequent words that are one edit apart.

Two words are one edit apart when their common prefix and suffix together reach
the longer word's length less one.  This is tested densely, on matrices of code
points, between blocks of words.  An edit leaves one half of a word untouched,
so only words with an equal first or last half share a block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import map_batches, slices, staged

LETTERS = "A-Za-zÀ-ÿ"


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """word and n for every run of letters in whole texts, A-Z lower-cased."""
    def count(batches):
        for batch in slices(batches):
            plain = pc.replace_substring_regex(pc.ascii_lower(batch.column("text")), f"[^{LETTERS}]+", " ")
            found = pc.value_counts(pc.ascii_split_whitespace(plain).flatten())
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], names=["word", "n"])

    texts = docs.select(F.col(text_col).alias("text")).filter(F.col("text").isNotNull())
    return (map_batches(texts, count, "word string, n long").filter("word <> ''")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading code points each row of ``a`` shares with each of ``b``."""
    shared, alive = np.zeros((len(a), len(b)), np.int32), np.ones((len(a), len(b)), bool)
    for place in range(a.shape[1]):
        alive &= a[:, place, None] == b[None, :, place]
        if not alive.any():
            break
        shared += alive
    return shared


def _points(words: list[str], width: int) -> np.ndarray:
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def one_edit_apart(a: list[str], b: list[str], short: int, by_suffix: bool) -> np.ndarray:
    """Which words of ``a`` and ``b`` differ by one code point inserted, deleted or replaced.

    All words have ``short`` code points or one more; pairs of two longer ones
    are left out.  With ``by_suffix``, so are pairs that an equal first half
    brings together too.
    """
    prefix = _common(_points(a, short + 1), _points(b, short + 1))
    suffix = _common(_points([w[::-1] for w in a], short + 1), _points([w[::-1] for w in b], short + 1))
    longer = np.maximum.outer([len(w) for w in a], [len(w) for w in b])
    near = (prefix + suffix >= longer - 1) & (prefix < longer)
    near &= np.minimum.outer([len(w) for w in a], [len(w) for w in b]) == short
    return near & (prefix < short // 2) if by_suffix else near


def _near_words(words: DataFrame, min_length: int, block_words: int) -> DataFrame:
    """For each word with near words: their number and the most frequent one."""
    size = F.length("word")
    # A word meets those of its own length and one more, and those of one less.
    keys = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short")).filter(F.col("short") >= min_length)
    half = F.floor(F.col("short") / 2).cast("int")
    keys = keys.select("word", "n", "short", F.explode(F.array(
        F.struct(F.lit(False).alias("by_suffix"), F.substring(F.col("word"), F.lit(1), half).alias("half")),
        F.struct(F.lit(True).alias("by_suffix"), F.expr("right(word, short - cast(floor(short / 2) as int))").alias("half")),
    )).alias("key")).select("word", "n", "short", "key.*")
    group = ["short", "by_suffix", "half"]
    sizes = (keys.groupBy(*group).agg(F.count(F.lit(1)).alias("members"), F.min(F.length("word")).alias("least"))
             .filter((F.col("members") > 1) & (F.col("least") == F.col("short")))
             .select(*group, F.ceil(F.col("members") / block_words).alias("blocks")))
    other = F.explode(F.expr("sequence(0L, blocks - 1)"))
    tiles = staged(keys.join(sizes, group)
                   .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks"))).withColumn("other", other)
                   .select("word", "n", *group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                           (F.col("block") <= F.col("other")).alias("first")), "word-tiles")
    # A task call takes many small tiles.  A tile is never split.
    calls = max(1, math.ceil(tiles.count() / 20_000))
    tile = [*group, "low", "high"]

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([*[(c, "ascending") for c in tile], ("n", "descending"), ("word", "ascending")])
        keys = list(zip(*(table.column(c).to_pylist() for c in tile)))
        words, counts, first = (table.column(c).to_pylist() for c in ("word", "n", "first"))
        found = {"word": [], "n_near": [], "form": [], "form_n": []}

        def note(own: list[int], others: list[int], near: np.ndarray) -> None:
            number, best = near.sum(axis=1), near.argmax(axis=1)  # the first is the most frequent
            for at in np.flatnonzero(number).tolist():
                found["word"].append(words[own[at]])
                found["n_near"].append(int(number[at]))
                found["form"].append(words[others[best[at]]])
                found["form_n"].append(counts[others[best[at]]])

        start = 0
        while start < len(keys):
            end = start + 1
            while end < len(keys) and keys[end] == keys[start]:
                end += 1
            short, by_suffix, _, low, high = keys[start]
            a = [i for i in range(start, end) if first[i]]
            b = a if low == high else [i for i in range(start, end) if not first[i]]
            if a and b:
                near = one_edit_apart([words[i] for i in a], [words[i] for i in b], short, by_suffix)
                note(a, b, near)
                if a is not b:
                    note(b, a, near.T)
            start = end
        return pa.table(found, schema=pa.schema([("word", pa.string()), ("n_near", pa.int64()),
                                                 ("form", pa.string()), ("form_n", pa.int64())]))

    found = tiles.groupBy(F.pmod(F.xxhash64(*tile), F.lit(calls)).alias("call")).applyInArrow(
        compare, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                      ratio: int = 5, block_words: int = 1024) -> DataFrame:
    """Words of the texts with the more usual form that each may stand for.

    Words are runs of Latin letters, A-Z lower-cased, with at least
    ``min_length`` code points and ``min_count`` occurrences.  A word's form is
    its most frequent near word (one code point inserted, deleted or replaced;
    ties: the smallest), if that is at least ``ratio`` (2 or more) times as
    frequent.

    Returns word, form (or null), root (where following forms ends, the word
    itself if it has none), n, n_near and form_n (or null).  Null texts have no
    words.  Repeated rows count each time.  Other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms never lead in circles")
    words = staged(word_counts(docs, text_col).filter((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    usual = -F.col("best.less") >= ratio * F.col("n")
    formed = staged(words.join(_near_words(words, min_length, block_words), "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "word-forms")
    # Each round doubles how many forms a word has followed.
    ahead = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        step = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(ahead.join(step, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        ahead = moved.drop("moved")
        if moved.filter("moved").head() is None:
            break
    return formed.join(ahead, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
