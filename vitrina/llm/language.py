"""Language identification by unigram pieces, summed over all segmentations.

Every language has its own probabilities for the pieces of one fixed public
vocabulary.  A word's probability is the sum over all ways to cut it into
pieces (the forward algorithm), so no single segmentation has to be right.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import UnitTable, map_batches, slices

UNDETERMINED = "und"
WORD_START = "▁"
# A character that no piece covers is as unlikely in every language.
UNKNOWN = 1e-7
# Probabilities below this are scaled up, and the scale is kept as a logarithm.
SMALL = 1e-150


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    pieces: dict[str, tuple[float, ...]]  # probability by language
    longest: int


def letter_words(text: pa.Array) -> pa.ListArray:
    """Lower-cased runs of letters of every text."""
    return pc.ascii_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(text), r"[^\pL\pM]+", " "))


def train_language(docs: DataFrame, vocabulary_file: str, text_col: str = "text", lang_col: str = "lang",
                   rows_per_language: int = 1000, smoothing: float = 0.5) -> LanguageModel:
    """Estimate piece probabilities from texts with a known language.

    About ``rows_per_language`` texts of each language are used, drawn evenly
    by a hash of the text; their piece counts are summed on the cluster.  Rows
    with a null text or language are left out.
    """
    rows = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = rows.groupBy("lang").agg(F.least(F.lit(1.0), rows_per_language / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = rows.join(F.broadcast(sizes), "lang").filter(draw < F.col("share")).select("lang", "text")

    def count(batches):
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
        counts: dict[str, Counter] = {}
        for batch in slices(batches):
            for lang, words in zip(batch.column("lang").to_pylist(), letter_words(batch.column("text")).to_pylist()):
                counts.setdefault(lang, Counter()).update(model.encode(" ".join(filter(None, words))))
        flat = [(lang, piece, n) for lang, own in counts.items() for piece, n in own.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in flat], pa.string()), pa.array([x[1] for x in flat], pa.int32()),
             pa.array([x[2] for x in flat], pa.int64())], names=["lang", "piece", "n"])

    # At most one row per language and vocabulary entry reaches the driver.
    counts = (map_batches(sample, count, "lang string, piece int, n long")
              .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    languages = tuple(sorted(set(counts["lang"])))
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    table = np.full((model.vocab_size(), len(languages)), smoothing)
    for lang, piece, n in zip(counts["lang"], counts["piece"], counts["n"]):
        table[piece, languages.index(lang)] += n
    table /= table.sum(axis=0)
    pieces = {model.id_to_piece(i): tuple(table[i].tolist()) for i in range(model.vocab_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    return LanguageModel(languages, pieces, max(map(len, pieces)))


def word_log_likelihood(word: str, model: LanguageModel) -> list[float]:
    """Log probability of a word in each language, over all segmentations."""
    places = range(len(model.languages))
    word = WORD_START + word
    # forward[-1][k]: probability of the characters so far in language k, times
    # exp(-scale[k]); the entries before belong to fewer characters.
    forward, scale = [[1.0] * len(places)], [0.0] * len(places)
    for end in range(1, len(word) + 1):
        now = [UNKNOWN * x for x in forward[-1]]
        for start in range(max(0, end - model.longest), end):
            piece = model.pieces.get(word[start:end])
            if piece is not None:
                before = forward[start - end]
                for k in places:
                    now[k] += before[k] * piece[k]
        forward.append(now)
        if min(now, default=1.0) < SMALL:
            forward = forward[-model.longest:]
            for k in places:
                if now[k] < SMALL:
                    scale[k] += math.log(SMALL)
                    for x in forward:
                        x[k] /= SMALL
    return [math.log(x) + y for x, y in zip(forward[-1], scale)]


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (the language's posterior) for every row.

    Whole texts are scored.  A text that is null or has no letter is ``und``
    with score 0, and so is every text when the model knows no language.  Ties
    go to the language first in alphabetical order.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    n_languages = len(model.languages)

    def predict(batches):
        def compute(words):
            return [np.array(word_log_likelihood(w, model) if w else [0.0] * n_languages).tobytes() for w in words]

        table = UnitTable(compute, np.float64, limit=300_000)
        for batch in slices(batches):
            words = letter_words(batch.column("text"))
            langs, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            if n_languages:
                flat, offsets = table.flat(words)
                sums = np.vstack([np.zeros(n_languages), np.cumsum(flat.reshape(-1, n_languages), axis=0)])
                own = sums[offsets[1:] // n_languages] - sums[offsets[:-1] // n_languages]
                has_letter = pc.match_substring_regex(batch.column("text"), r"\pL").to_numpy(zero_copy_only=False)
                best = own.argmax(axis=1)
                posterior = 1 / np.exp(own - own.max(axis=1, keepdims=True)).sum(axis=1)
                langs = [model.languages[b] if y else UNDETERMINED for b, y in zip(best, has_letter)]
                scores = np.where(has_letter, posterior, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"])

    return map_batches(rows, predict, T.StructType([
        rows.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
