"""Best-fit packing of tokenised documents into sequences of bounded length.

Packing is hierarchical: every cell of rows is packed best-fit on its own,
nearly full sequences are final, and the others enter the next round as items
of fewer, merged cells.  A cell has a bounded number of rows in every round.
"""

from __future__ import annotations

import math
import os
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import UnitTable, map_batches, slices, staged


def _word_encoder(tokenizer_file: str):
    """Token ids of single words, as packed unsigned 32-bit numbers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    return encode


def _words(texts: pa.Array) -> pa.ListArray:
    """Words whose token ids, one after the other, are those of the text.

    So that fewer words differ, the mark after a word stands alone, and A-Z are
    lower-cased, as the tokenizer does itself.  Text with a "<" is left as it
    is, for special tokens count in lower case only, and so is text with
    combining marks, which the tokenizer joins to some small letters only.
    """
    texts = pc.if_else(pc.match_substring_regex(texts, r"[<\pM]"), texts, pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"([A-Za-z])([.,;:!?])(\s)", r"\1 \2\3"))


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 max_length: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those over ``max_length`` tokens.

    The tokenizer must lower-case, drop white space, and never join across it or
    across a letter and a mark, so that a text's ids are those of its words in
    order; ``end_id`` ends each document.
    ``tokenizer_file`` must lie at the same path on every executor.

    Returns item (a unique number), doc_id, piece (from 0), start, length,
    ids_crc32 (over little-endian unsigned 32-bit ids) and, if asked for, ids.
    A null or empty text is the end id alone.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def cut(batches):
        table = UnitTable(_word_encoder(tokenizer_file), "<u4")
        item = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            flat, offsets = table.flat(_words(batch.column("text")))
            out = {k: [] for k in ("row", "piece", "start", "length", "crc", "ids")}
            for row in range(batch.num_rows):
                ids = np.append(flat[offsets[row]:offsets[row + 1]], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), max_length)):
                    part = ids[start:start + max_length]
                    for key, value in (("row", row), ("piece", piece), ("start", start), ("length", len(part)),
                                       ("crc", zlib.crc32(part.tobytes()))):
                        out[key].append(value)
                    if with_ids:
                        out["ids"].append(part.astype(np.int32))
            n = len(out["row"])
            columns = [pa.array(range(item, item + n), pa.int64()), batch.column("doc_id").take(pa.array(out["row"])),
                       pa.array(out["piece"], pa.int32()),
                       *[pa.array(out[k], pa.int64()) for k in ("start", "length", "crc")]]
            names = ["item", "doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(out["ids"], pa.list_(pa.int32())))
                names.append("ids")
            item += n
            yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = [T.StructField("item", T.LongType()), rows.schema["doc_id"], T.StructField("piece", T.IntegerType()),
              *[T.StructField(k, T.LongType()) for k in ("start", "length", "ids_crc32")]]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    return map_batches(rows, cut, T.StructType(fields))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put items, longest first, into the fullest bin with room for them.

    Returns for each item its bin, named by the bin's first item, and its
    offset there.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, i
        bins[i], offsets[i] = target, capacity - room
        if room > length:
            with_room[room - length].append(target)
            rooms |= 1 << (room - length)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, cell_rows: int = 20_000, slack: int = 8) -> DataFrame:
    """Add sequence_id and offset to rows that have a unique item and a length.

    Sequences with at most ``slack`` places left are final; the others are
    merged in further rounds, each over cells of about ``cell_rows`` rows, until
    one cell holds them all or a round joins hardly any.  Lengths must lie in 1
    to ``capacity``.  An empty table gives an empty result.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = staged(pieces.select(
        *columns, F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.col("length").cast("long").alias("filled")), "pack-pieces")
    schema = rows.schema

    def pack_cell(table: pa.Table) -> pa.Table:
        own = table.column("sequence_id").to_numpy()
        names, first, inverse = np.unique(own, return_index=True, return_inverse=True)
        lengths = table.column("filled").to_numpy()[first]
        bins, shifts = best_fit(lengths, capacity)
        filled = np.bincount(bins, weights=lengths, minlength=len(names)).astype(np.int64)
        new = {"sequence_id": names[bins][inverse], "filled": filled[bins][inverse],
               "offset": table.column("offset").to_numpy() + shifts[inverse]}
        return pa.table({f.name: pa.array(new[f.name]) if f.name in new else table.column(f.name) for f in schema})

    full = F.col("filled") >= capacity - slack
    done, rest = [rows.filter(full)], rows.filter(~full)
    n_rows, n_bins = rest.agg(F.count(F.lit(1)), F.count_distinct("sequence_id")).first()
    while n_rows:
        cells = math.ceil(n_rows / cell_rows)
        packed = staged(rest.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(cells)).alias("cell"))
                        .applyInArrow(pack_cell, schema), "pack-round")
        rest = packed.filter(~full)
        before = n_bins
        n_rows, n_bins = rest.agg(F.count(F.lit(1)), F.count_distinct("sequence_id")).first()
        if cells == 1 or n_bins > 0.99 * before:
            done.append(packed)
            break
        done.append(packed.filter(full))
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.drop("filled")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that carry ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
