"""Word search against scoring every document for every query."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from vitrina.llm.lexical_search import build_index, from_varints, search, shards, to_varints

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_hand(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in queries:
        scored = []
        for doc, own in counts:
            m = 75 + 25 * sum(own.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(text) if own[t])
            if score > 0:
                scored.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return found


def test_search(spark):
    made = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Ñandú", "ÀB", "año nuevo", "x9"]
    often = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, made.choice([" ", "\n", "-", "\x00"]).join(made.choices(vocabulary, often, k=made.choice([1, 8, 40, 200]))))
            for i in range(900)]
    docs += [(2000 + i, docs[5][1]) for i in range(60)]  # ties
    docs += [(3000, None), (3001, ""), (3002, "-- ,"), (3003, "w1 " * 50_000)]
    queries = [(i, " ".join(made.choices(vocabulary, k=made.choice([1, 5, 30])))) for i in range(40)]
    queries += [(100, docs[5][1]), (101, None), (102, "unheard of"), (103, "W0 w0 w0 w1")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, term string").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in [*queries, queries[0]]], "item_id int, text string, shard int")
    expected = by_hand(docs, queries, 7)
    for shard_bytes in (32 << 20, 20_000):
        index = build_index(table, shard_bytes=shard_bytes)
        found = [tuple(r) for r in search(index, asked, k=7, block_queries=16).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
    assert search(index, asked.limit(0)).count() == 0
    assert search(build_index(table.limit(0)), asked).count() == 0


def test_numbers_survive_coding():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2**21, 2**28 - 1, 2**28, 2**34])
    assert (from_varints(to_varints(values)[0].tobytes()) == values).all()


def test_indexing_needs_only_a_few_times_the_memory_of_a_shard():
    made = np.random.default_rng(5)
    vocabulary = np.array([f"w{i}" for i in range(50_000)])
    batches = [pa.RecordBatch.from_pydict({"doc_id": range(i, i + 600), "text": [
        " ".join(vocabulary[made.zipf(1.3, 1000) % 50_000]) for _ in range(600)]}) for i in range(0, 3000, 600)]
    size = sum(b.nbytes for b in batches)
    tracemalloc.start()  # numpy's arrays are counted, too
    (shard,) = shards(batches, 0, 3000, 3_000_000, 2 * size)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * size
    assert shard.column("doc_ids")[-1].as_py() == list(range(3000))
