"""Ranked word search over documents with Block-Max MaxScore.

The index is cut into shards of bounded text.  A shard keeps one list per term:
its documents in blocks of gap-coded numbers, with the highest score that the
list and each block can add.  A search reads the lists of its terms, those with
the highest bounds first, until a document that is in none of them cannot reach
the best ``k`` any more.  The other lists are only looked up for documents that
are still in the running, and a block is decoded only if its bound lets one of
them through.  Every shard passes on its best ``k`` documents of each query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import map_batches, slices, staged

BLOCK = 128
# Postings that are packed at a time.
PIECE = 1 << 18
# All of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

INDEX_SCHEMA = ("shard long, term string, n_docs long, best long, block_last array<int>, block_best array<int>, "
                "block_end array<int>, postings binary, doc_ids array<long>, norms array<int>")


@dataclass(frozen=True)
class LexicalIndex:
    """The lists of all shards, and what scores need to know of the whole."""

    lists: DataFrame
    n_docs: int
    n_terms: int


def term_lists(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row and term number of every term occurrence, and the terms by number."""
    split = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), SEPARATORS, " "))
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    rows = np.repeat(np.arange(len(texts), dtype=np.int64), pc.list_value_length(split).to_numpy())
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    return rows[real], codes[real], coded.dictionary


def impacts(tf: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What one unit of term weight adds to a document's score."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * norms)


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2**35 in seven-bit groups, lowest first, and where each ends."""
    sizes = np.ones(len(values), np.int64)
    for bits in (7, 14, 21, 28):
        sizes += values >= 1 << bits
    ends = np.cumsum(sizes)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for place in range(5):
        own = sizes > place
        more = (sizes[own] > place + 1).astype(np.uint8) << 7
        out[(ends - sizes)[own] + place] = (values[own] >> 7 * place & 127).astype(np.uint8) | more
    return out, ends


def from_varints(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(raw < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    values = (raw[starts] & 127).astype(np.int64)
    for place in range(1, int((ends - starts).max(initial=0)) + 1):
        own = ends - starts >= place
        values[own] |= (raw[starts[own] + place] & 127).astype(np.int64) << 7 * place
    return values


def count_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray, np.ndarray]:
    """How many terms each text has; then term, row and occurrences, for each pair of term and row."""
    rows, codes, terms = term_lists(texts)
    pairs = np.sort(codes * np.int64(len(texts)) + rows)
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    term, row = np.divmod(pairs[first], max(len(texts), 1))
    return (np.bincount(rows, minlength=len(texts)), pa.DictionaryArray.from_arrays(term.astype(np.int32), terms),
            row.astype(np.int32), np.diff(first, append=len(pairs)).astype(np.int32))


def _index_shard(shard: int, parts: list[tuple], n_docs: int, n_terms: int) -> pa.RecordBatch:
    """One shard's lists, from the identifiers and ``count_terms`` of its parts, which this uses up."""
    ids, lengths, coded, rows, tf = zip(*parts)
    parts.clear()
    starts = np.cumsum([0, *map(len, ids)])
    doc = np.concatenate([own + np.int32(start) for own, start in zip(rows, starts)])
    ids, lengths, tf = map(np.concatenate, (ids, lengths, tf))
    coded = pa.chunked_array(coded).unify_dictionaries()
    terms, term = coded.chunk(0).dictionary, np.concatenate([c.indices.to_numpy() for c in coded.chunks])
    del coded, rows
    norms = 75 + 25 * lengths * n_docs // max(n_terms, 1)
    # Documents are in order already, so this orders postings by term and document.
    order = np.argsort(term, kind="stable")
    term, doc, tf = term[order], doc[order], tf[order]
    del order
    starts = np.flatnonzero(np.diff(term, prepend=np.int32(-1)))
    sizes = np.diff(starts, append=len(term))
    block_offsets = np.concatenate([[0], np.cumsum(-(-sizes // BLOCK))])
    blocks = (np.repeat(starts - BLOCK * block_offsets[:-1], np.diff(block_offsets))
              + BLOCK * np.arange(block_offsets[-1]))
    gaps = np.diff(doc, prepend=doc[:1])
    gaps[blocks] = doc[blocks]
    data, ends, own = [], np.zeros(len(term) + 1, np.int64), np.zeros(len(term), np.int32)
    for at in range(0, len(term), PIECE):
        part = slice(at, at + PIECE)
        packed, packed_ends = to_varints(np.stack([gaps[part], tf[part]], axis=1).ravel())
        data.append(packed)
        ends[at + 1:at + PIECE + 1] = ends[at] + packed_ends[1::2]  # after each posting
        own[part] = impacts(tf[part].astype(np.int64), norms[doc[part]])
    data = np.concatenate([np.zeros(0, np.uint8), *data])
    block_next = np.append(blocks[1:], len(term)) if len(blocks) else blocks
    list_ends = ends[np.append(starts, len(term))]

    def by_block(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(block_offsets, block_offsets[-1]), pa.int32()),
                                        pa.array(values, pa.int32()))

    n = len(starts)
    postings = pa.Array.from_buffers(pa.binary(), n + 1, [
        None, pa.py_buffer(np.append(list_ends, list_ends[-1]).astype(np.int32)), pa.py_buffer(data)])
    none = [None] * n
    # The last row lists the shard's documents.  It stands under the empty term.
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n + 1, shard)), pa.concat_arrays([terms.take(pa.array(term[starts])), pa.array([""])]),
        pa.array(np.append(sizes, 0)), pa.array(np.append(np.maximum.reduceat(own, starts) if n else sizes, 0), pa.int64()),
        by_block(doc[block_next - 1]), by_block(np.maximum.reduceat(own, blocks) if n else blocks),
        by_block(ends[block_next] - np.repeat(list_ends[:-1], np.diff(block_offsets))), postings,
        pa.array([*none, ids], pa.list_(pa.int64())),
        pa.array([*none, norms], pa.list_(pa.int32()))], names=[f.split()[0] for f in INDEX_SCHEMA.split(", ")])


def shards(batches, first: int, n_docs: int, n_terms: int, shard_bytes: int):
    """The lists of documents in shards of about ``shard_bytes`` of text, numbered from ``first``.

    Only the counted terms of a shard are kept until it is full, not its texts.
    """
    parts, size = [], 0
    for batch in slices(batches, min(shard_bytes, 4 << 20)):
        if parts and size + batch.nbytes > shard_bytes:
            yield _index_shard(first, parts, n_docs, n_terms)
            first, size = first + 1, 0
        # A copy, as a column alone would keep its whole batch in memory.
        parts.append((batch.column("doc_id").to_numpy().copy(), *count_terms(batch.column("text"))))
        size += batch.nbytes
    if parts:
        yield _index_shard(first, parts, n_docs, n_terms)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shard_bytes: int = 32 << 20) -> LexicalIndex:
    """Index every term of every whole text.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased.  ``id_col`` must hold whole numbers.  Rows with a null
    identifier or text are left out; other repeated rows are documents of their
    own.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).dropna()

    def count(batches):
        for batch in slices(batches):
            own, _, _ = term_lists(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"docs": [len(np.unique(own))], "terms": [len(own)]})

    n_docs, n_terms = (map_batches(rows, count, "docs long, terms long")
                       .agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first())

    def index(batches):
        return shards(batches, TaskContext.get().partitionId() << 32, n_docs, n_terms, shard_bytes)

    return LexicalIndex(staged(map_batches(rows, index, INDEX_SCHEMA), "lexical-index"), n_docs, n_terms)


class TermList:
    """One term's documents in a shard, decoded as far as they are needed."""

    def __init__(self, row: dict, norms: np.ndarray):
        self.norms, self.data, self.best = norms, row["postings"], row["best"]
        self.block_last, self.block_best = np.array(row["block_last"]), np.array(row["block_best"], np.int64)
        self.ends, self.whole = [0, *row["block_end"]], None

    def _decode(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        values = from_varints(data)
        gaps, tf = values[::2], values[1::2]
        total = np.cumsum(gaps)
        before = np.concatenate([[0], total[BLOCK - 1:-1:BLOCK]])
        docs = total - np.repeat(before, BLOCK)[:len(total)]
        return docs, impacts(tf, self.norms[docs])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self._decode(self.data)
        return self.whole

    def blocks_of(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block that would hold each document, and that block's bound."""
        block = np.searchsorted(self.block_last, docs)
        return block, np.append(self.block_best, 0)[block]

    def look_up(self, docs: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The impact on each document, from the blocks that may hold them."""
        if self.whole is None:
            wanted = np.unique(blocks[blocks < len(self.block_last)]).tolist()
            if not wanted:
                return np.zeros(len(docs), np.int64)
            there, values = self._decode(b"".join(self.data[self.ends[b]:self.ends[b + 1]] for b in wanted))
        else:
            there, values = self.whole
        at = np.minimum(np.searchsorted(there, docs), len(there) - 1)
        return np.where(there[at] == docs, values[at], 0)


def _kth(scores: np.ndarray, k: int) -> int:
    """The k-th highest score; 1 while there are fewer, as 0 never counts."""
    return max(1, int(np.partition(scores, -k)[-k])) if len(scores) >= k else 1


def best_documents(terms: list[tuple[int, TermList]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of all documents that may be among a query's best ``k``.

    ``terms`` has each term's weight and list.  Ties with the k-th are included.
    """
    terms = sorted(terms, key=lambda t: -t[0] * t[1].best)
    bounds = np.array([weight * own.best for weight, own in terms], np.int64)
    left = np.concatenate([np.cumsum(bounds[::-1])[::-1], [0]])  # what lists from here on can add
    scores, needed, at = np.zeros(n_docs, np.int64), 1, 0
    while at < len(terms) and left[at] >= needed:
        weight, own = terms[at]
        docs, values = own.all()
        scores[docs] += weight * values
        at += 1
        if left[0] - left[at] > left[at]:  # else no score can exceed what is left
            needed = _kth(scores, k)
    docs = np.flatnonzero((scores > 0) & (scores + left[at] >= needed))
    scores = scores[docs]
    for at in range(at, len(terms)):
        weight, own = terms[at]
        blocks, bound = own.blocks_of(docs)
        open_ = scores + weight * bound + left[at + 1] >= needed
        docs, scores = docs[open_], scores[open_]
        scores = scores + weight * own.look_up(docs, blocks[open_])
        needed = max(needed, _kth(scores, k))
    final = scores >= needed
    return docs[final], scores[final]


def search(index: LexicalIndex, queries: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text",
           block_queries: int = 512) -> DataFrame:
    """The ``k`` documents that score highest for every query text.

    A term weighs floor(1000 ln((2N + 2) / (2 df + 1))), with N documents that
    have terms, df of them with this one.  A document with n terms adds weight
    times floor(10^9 tf / (1000 tf + 12 m)) for each occurrence in the query,
    with m = 75 + floor(25 n N / all terms).

    Returns item_id, rank (from 1), doc_id and score (above 0), ties to the
    smaller identifier.  Rows with a null identifier or text are left out;
    repeated rows count once, and texts that share an identifier are one query.
    """
    def split(batches):
        for batch in slices(batches):
            rows, codes, terms = term_lists(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(rows)), terms.take(pa.array(codes))],
                                             names=["item_id", "term"])

    asked = queries.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).dropna().distinct()
    id_type = asked.schema["item_id"].dataType.simpleString()
    words = staged(map_batches(asked, split, f"item_id {id_type}, term string").groupBy("item_id", "term")
                   .agg(F.count(F.lit(1)).alias("times")), "query-terms")
    cells = math.ceil(max(1, asked.count()) / block_queries)
    # Every query also asks for the empty term, where a shard lists its documents.
    asking = words.unionByName(words.select("item_id", F.lit("").alias("term"), F.lit(0).cast("long").alias("times")).distinct())
    asking = (asking.groupBy("term", F.pmod(F.xxhash64("item_id"), F.lit(cells)).alias("cell"))
              .agg(F.collect_list(F.struct("item_id", "times")).alias("items")))
    known = index.lists.select("term", "n_docs").join(words.select("term").distinct(), "term", "left_semi")
    weight = F.floor(1000 * F.log(F.lit(2.0 * index.n_docs + 2) / (2 * F.sum("n_docs") + 1)))
    weights = known.groupBy("term").agg(weight.alias("weight"))
    asking = staged(asking.join(weights, "term", "left"), "query-lists")

    def search_shard(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        shard = next(r for r in rows if r["term"] == "")
        norms, ids = np.array(shard["norms"], np.int64), np.array(shard["doc_ids"], np.int64)
        wanted: dict = {}
        for row in rows:
            if row["term"]:
                own = TermList(row, norms)
                for item in row["items"]:
                    wanted.setdefault(item["item_id"], []).append((row["weight"] * item["times"], own))
        found = {"item_id": [], "doc_id": [], "score": []}
        for item, terms in wanted.items():
            docs, scores = best_documents(terms, len(ids), k)
            top = np.lexsort((ids[docs], -scores))[:k]
            found["item_id"].extend([item] * len(top))
            found["doc_id"].extend(ids[docs][top].tolist())
            found["score"].extend(scores[top].tolist())
        return pa.table(found, schema=pa.schema([
            ("item_id", table.schema.field("items").type.value_type.field("item_id").type),
            ("doc_id", pa.int64()), ("score", pa.int64())]))

    best = index.lists.join(asking, "term").groupBy("shard", "cell").applyInArrow(
        search_shard, f"item_id {id_type}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
