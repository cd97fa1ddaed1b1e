"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A word starts as single characters.  An agenda holds the adjacent pairs that
form a piece, the best-scored first and the leftmost of equals; each step joins
the first valid pair.  Every batch's new words are checked against the
sentencepiece library.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import UnitTable, map_batches, slices

SPACE = "▁"
# A word with the spaces before it; trailing spaces are a unit of their own.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# The same, cut between Latin letters and anything else.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
LETTERS = re.compile(f"{SPACE}*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}]+|{SPACE}+")


class PieceModel:
    """A sentencepiece BPE vocabulary with its merge scores."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(self.library.vocab_size())
        special = {i for i in size if self.library.is_control(i) or self.library.is_unknown(i)}
        byte_ids = {i for i in size if self.library.is_byte(i)}
        if not byte_ids or any(self.library.is_unused(i) for i in size):
            raise ValueError("the vocabulary must have byte pieces and no unused ones")
        self.text_of = [self.library.id_to_piece(i) for i in size]
        self.ids = {self.text_of[i]: i for i in size if i not in special and i not in byte_ids}
        self.score = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.byte_id = {int(self.text_of[i][1:-1], 16): i for i in byte_ids}
        # Units can be encoded one by one unless a piece goes on after their end.
        by_word, by_letters = (all(len(cut.findall(p)) == 1 for p in self.ids) for cut in (WORD, LETTERS))
        self.unit = LETTERS if by_letters else WORD if by_word else None
        # What a piece adds to the decoded text.  Bytes stand as themselves or
        # as lone surrogates until a whole text is put together.
        self.decoded = ["" if i in special else p.replace(SPACE, " ") for i, p in enumerate(self.text_of)]
        for byte, i in self.byte_id.items():
            self.decoded[i] = bytes([byte]).decode("ascii", "surrogateescape")

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a unit by joining adjacent symbols in the order of the agenda."""
        symbols: list[str | None] = list(unit)
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        score, agenda = self.score.get, []

        def offer(left: int, right: int) -> None:
            joined = symbols[left] + symbols[right]
            if (value := score(joined)) is not None:
                heapq.heappush(agenda, (-value, left, right, joined))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        end = len(symbols)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if symbols[left] is None or symbols[right] is None or after[left] != right \
                    or len(symbols[left]) + len(symbols[right]) != len(joined):
                continue  # a symbol of this pair has been joined with another
            symbols[left], symbols[right] = joined, None
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        ids: list[int] = []
        for symbol in symbols:
            if symbol is not None:
                found = self.ids.get(symbol)
                ids.extend([found] if found is not None else [self.byte_id[b] for b in symbol.encode()])
        return ids

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Packed ids of units, each checked against the library."""
        found = [self.encode_unit(u) for u in units]
        # The library puts a space before each text, so a unit goes in without.
        checked = [i for i, u in enumerate(units) if len(u) > 1 and u[0] == SPACE]
        expected = self.library.encode([units[i][1:].replace(SPACE, " ") for i in checked], num_threads=1)
        for i, ids in zip(checked, expected, strict=True):
            if found[i] != ids:
                raise ValueError(f"ids of {units[i]!r} differ from the sentencepiece library's")
        return [np.array(ids, dtype=np.int32).tobytes() for ids in found]

    def units(self, text: str) -> list[str]:
        normal = self.library.normalize(text)
        return self.unit.findall(normal) if self.unit else [normal][:len(normal)]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding put before it."""
        text = "".join(map(self.decoded.__getitem__, ids))
        if not text.isascii():
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """doc_id, ids and the text decoded from them, for every row.

    Whole texts are encoded, without begin or end ids.  A null or empty text
    has no ids and decodes to an empty text.  ``model_file`` must lie at the
    same path on every executor.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def code(batches):
        model = PieceModel(model_file)
        table = UnitTable(model.encode_units, np.int32)
        for batch in slices(batches, 8 << 20):
            units = pa.array([model.units(t) for t in batch.column("text").to_pylist()], pa.list_(pa.string()))
            flat, offsets = table.flat(units)
            decoded = [model.decode(flat[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat)),
                 pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    return map_batches(rows, code, T.StructType([
        rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType())]))
