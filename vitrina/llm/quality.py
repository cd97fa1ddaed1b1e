"""Text quality from compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
text.  Text that compresses better with the good dictionary is likely good; the
normalised difference of the two compressed sizes becomes a calibrated score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import map_batches, slices, staged

# Texts are compressed in blocks this small, each on its own: the dictionary
# then matters for every part of a long text, not just for its start.
BLOCK_BYTES = 256
DICTIONARY_BYTES = 64 << 10


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    centre: tuple[float, ...]
    spread: tuple[float, ...]


def _compressors(good: bytes, bad: bytes):
    return [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                     write_dict_id=False) for d in (good, bad)]


def _measures(content: bytes, compressors) -> tuple[float, float, float]:
    """The normalised size difference, and how far the text compresses at all.

    Text that repeats itself compresses well with either dictionary.
    """
    good, bad = compressors
    with_good = with_bad = 0
    for start in range(0, len(content), BLOCK_BYTES):
        block = content[start:start + BLOCK_BYTES]
        with_good += len(good.compress(block))
        with_bad += len(bad.compress(block))
    ratio = min(with_good, with_bad) / max(len(content), 1)
    return (with_bad - with_good) / max(with_bad + with_good, 1), min(ratio, 1.0), min(ratio, 1.0) ** 2


def _logistic(features: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression with a light ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    w, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(x.shape[1])
        w = w + np.linalg.solve(hessian, x.T @ (labels - p) - ridge @ w)
    return w


def _drawn_blocks(texts: DataFrame, shares: dict[int, float]) -> pa.Table:
    """Blocks from all parts of the texts, of each label its share."""
    def draw(batches):
        for batch in slices(batches):
            found = []
            for text, label, place in zip(*(batch.column(c).to_pylist() for c in ("text", "label", "draw"))):
                content = text.encode()
                starts = np.arange(0, len(content), BLOCK_BYTES)
                chance = np.random.default_rng(xxhash.xxh64_intdigest(content)).random(len(starts))
                found += [(label, place, start, content[start:start + BLOCK_BYTES])
                          for start in starts[chance < shares[label]].tolist()]
            kinds = {"label": pa.int32(), "draw": pa.int64(), "start": pa.int64(), "block": pa.binary()}
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds.values())], names=list(kinds))

    return map_batches(texts, draw, "label int, draw long, start long, block binary").orderBy(
        "draw", "start", "block").toArrow()


def _measured(texts: DataFrame, dictionaries: list[bytes]) -> np.ndarray:
    """The label and the measures of every text."""
    def measure(batches):
        compressors = _compressors(*dictionaries)
        for batch in slices(batches):
            x = np.array([_measures(t.encode(), compressors) for t in batch.column("text").to_pylist()]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, x.T)], names=["label", "a", "b", "c"])

    found = map_batches(texts, measure, "label int, a double, b double, c double").orderBy("label", "a", "b", "c").toArrow()
    return np.column_stack([c.to_numpy().astype(float) for c in found.columns])


def train_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                  max_texts: int = 4000, hash_col: str | None = None, text_per_dictionary: int = 100) -> QualityModel:
    """Fit the dictionaries and the calibration on labelled texts.

    About ``max_texts`` whole texts are used, drawn evenly by a hash of the
    text.  Copies of a text with the same label count once.  This bound holds
    for training only.  Rows with a null text or label are left out.  With texts
    of one class alone every score is that class's share.

    A class's dictionary is built from about ``text_per_dictionary`` times its
    own size of text: blocks drawn evenly from all parts of the drawn texts, or
    all of them where there is less.

    ``hash_col`` may name a column with the text's ``xxhash64``.  Computed before
    labels are joined, it spares that join the texts.
    """
    text = F.col(text_col)
    digest = F.col(hash_col) if hash_col else F.xxhash64(text)
    rows = labelled.filter(text.isNotNull() & F.col(label_col).isin(0, 1)).select(
        text.alias("text"), F.col(label_col).cast("int").alias("label"),
        digest.alias("digest"), F.pmod(digest, F.lit(1_000_000)).alias("draw"), F.pmod(F.hash(text), F.lit(2)).alias("half"))
    total = rows.select(F.count_distinct("digest", "label")).first()[0]
    sample = staged(rows.filter(F.col("draw") < int(1_000_000 * min(1.0, max_texts / max(total, 1)))).distinct(),
                    "quality-sample")
    blocks = F.sum(F.ceil(F.octet_length("text") / BLOCK_BYTES))
    sizes = {(r.half, r.label): r for r in sample.groupBy("half", "label").agg(
        F.count(F.lit(1)).alias("texts"), blocks.alias("blocks")).collect()}
    # Half of the texts build the dictionaries, the others calibrate: a text
    # always compresses well with a dictionary that it is part of.
    shares = {label: text_per_dictionary * DICTIONARY_BYTES / BLOCK_BYTES / max(r.blocks, 1) for (half, label), r in sizes.items() if half == 0}
    drawn = _drawn_blocks(sample.filter("half = 0"), shares).to_pydict()
    dictionaries = []
    for label in (1, 0):
        own = [block for block, y in zip(drawn["block"], drawn["label"]) if y == label]
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, own).as_bytes())
        except zstandard.ZstdError:  # too little text: use it as it stands
            dictionaries.append(b"".join(own)[-DICTIONARY_BYTES:] or b"\n" * 8)
    measured = _measured(sample.filter("half = 1"), dictionaries)
    y, x = measured[:, 0], measured[:, 1:]
    if len(set(y)) < 2:
        good, texts = (sum(r.texts for (_, label), r in sizes.items() if label in of) for of in ((1,), (0, 1)))
        share = (good + 0.5) / (texts + 1)
        return QualityModel(*dictionaries, (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0), (0.0,) * 3, (1.0,) * 3)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = _logistic((x - centre) / spread, y)
    return QualityModel(*dictionaries, tuple(weights), tuple(centre), tuple(spread))


def _scorer(model: QualityModel, column: str):
    """Scores of the texts in a column of Arrow batches."""
    compressors, weights = _compressors(model.good, model.bad), np.array(model.weights)

    def score(batch: pa.RecordBatch) -> np.ndarray:
        contents = [(text or "").encode() for text in batch.column(column).to_pylist()]
        x = np.array([_measures(c, compressors) for c in contents]).reshape(-1, 3)
        logit = weights[0] + (x - model.centre) / model.spread @ weights[1:]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    return score


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher is better) for every row.

    Whole texts are scored.  Null and empty texts get the score that the model
    gives to no text at all.  Identifiers may be null or repeated.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def score(batches):
        of = _scorer(model, "text")
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(of(batch))], names=["doc_id", "score"])

    return map_batches(rows, score, T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that score ``threshold`` or more."""
    def keep(batches):
        of = _scorer(model, text_col)
        for batch in slices(batches):
            yield batch.filter(pa.array(of(batch) >= threshold))

    return map_batches(docs, keep, docs.schema)
