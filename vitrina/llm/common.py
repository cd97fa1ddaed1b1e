"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import shared_dir

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Space and the control characters from tab to carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    Text without other letters takes Spark's much faster ``lower``.
    """
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())))


def free_name(name: str, columns: list[str]) -> str:
    """``name``, with as many underscores in front as it takes to be none of ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Work that several later steps need is done once, and a lost executor costs
    a reread instead of a recomputation.  Every call takes a new folder below
    ``spark.checkpoint.dir``, which may be emptied when the job has ended.
    """
    path = os.path.join(shared_dir(df.sparkSession), "vitrina-llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``mapInArrow`` in batches of about 4 MB instead of 10,000 rows.

    A task's memory then does not grow with the length of the texts.  A longer
    row comes alone.  The limit is an option of the session, which this sets.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return df.mapInArrow(function, schema)


def slices(batches, max_bytes: int = 16 << 20):
    """Arrow batches cut to about ``max_bytes`` (never below one row)."""
    for batch in batches:
        step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


class UnitTable:
    """Values of text units (words), computed once per distinct unit.

    ``compute`` turns a list of units into a list of ``bytes``, each a packed
    array of ``dtype``.  Units are remembered between batches of a task up to
    ``limit`` entries, so memory stays bounded whatever the vocabulary.  When half
    as many are new, those not seen since the last such time are forgotten.
    """

    def __init__(self, compute: Callable[[list[str]], list[bytes]], dtype, limit: int = 600_000):
        self.compute, self.dtype, self.limit = compute, np.dtype(dtype), limit
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def lookup(self, units: list[str]) -> list[bytes]:
        found = list(map(self.recent.get, units))
        missing = [i for i, value in enumerate(found) if value is None]
        for i in missing:
            found[i] = self.older.get(units[i])
        new = [i for i in missing if found[i] is None]
        for i, value in zip(new, self.compute([units[i] for i in new]) if new else [], strict=True):
            found[i] = value
        for i in missing:
            if 2 * len(self.recent) >= self.limit:
                self.older, self.recent = self.recent, {}
            self.recent[units[i]] = found[i]
        return found

    def flat(self, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The values of every row's units in a row, and where each row starts."""
        coded = lists.flatten().dictionary_encode()
        packed = self.lookup(coded.dictionary.to_pylist())
        width = self.dtype.itemsize
        ends = np.cumsum([0, *map(len, packed)]) // width
        values = np.frombuffer(b"".join(packed), dtype=self.dtype)
        table = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
        taken = table.take(coded.indices)
        offsets = taken.offsets.to_numpy()
        starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return taken.flatten().to_numpy(), offsets[starts] - offsets[0]
