"""Duplicate removal against brute force on small rows."""

import hashlib
import random

import numpy as np
import pytest

from vitrina.llm import substring_dedup
from vitrina.llm.exact_dedup import drop_exact_copies, exact_copies
from vitrina.llm.graph import components
from vitrina.llm.line_dedup import drop_shared_lines
from vitrina.llm.near_dedup import SKETCH_WORDS, drop_near_copies, near_copies, odd_sketches, samples
from vitrina.llm.substring_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, digest string, component long, _row string"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7, None) for i, t in rows], SCHEMA)


def words(seed, n):
    made = random.Random(seed)
    return ["".join(made.choices("abcdefgh", k=6)) for _ in range(n)]


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "alone"), (5, "ÀB c"), (6, "àb c"), (7, "Àb C"), (7, "Àb C"),
       (8, "long " * 20_000)]


def test_exact_copies(spark):
    found = {(r.doc_id, r.text_sha256): r for r in exact_copies(table(spark, ODD), keep="largest").collect()}
    assert len(found) == 8  # the repeated row has one key
    empty = hashlib.sha256(b"").hexdigest()
    assert (found[1, empty].keep_id, found[1, empty].group_size, found[1, empty].kept) == (2, 2, False)
    assert found[2, empty].kept
    same = hashlib.sha256("Àb c".encode()).hexdigest()
    assert (found[5, same].keep_id, found[5, same].group_size) == (7, 3)  # À and à differ
    kept = drop_exact_copies(table(spark, ODD))
    assert kept.columns == ["doc_id", "text", "digest", "component", "_row"]
    assert sorted(kept.collect(), key=str) == sorted(
        table(spark, [r for k, r in enumerate(ODD) if k not in (1, 6, 7)]).collect(), key=str)
    assert exact_copies(table(spark, [])).count() == 0


def test_shared_lines(spark):
    rows = [(1, "A common line here\nown text one\n"), (2, "  a COMMON line here\t\nshort\nown text two"),
            (3, "short\nA common line here\nA common line here"), (None, "A common line here"), (4, None)]
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_shared_lines(table(spark, rows)).collect()}
    assert found == {1: (3, 0, rows[0][1]), 2: (3, 1, "short\nown text two"), 3: (3, 2, "short"),
                     None: (1, 0, "A common line here"), 4: (1, 0, "")}
    assert drop_shared_lines(table(spark, [])).count() == 0


def test_repeated_passages(spark):
    passage = " ".join(words(1, 20)) + ". " + " ".join(words(2, 25)) + ". " + " ".join(words(3, 15)) + "."
    rows = [(1, "First. " + passage), (2, "Begin of another text. " + passage.upper() + "\nIts own end."),
            (3, "First. Its own end."), (4, None), (None, passage), (5, passage)]
    found = {r.doc_id: r for r in drop_repeated_passages(table(spark, rows)).collect()}
    assert found[1].text == rows[0][1] and found[3].text == rows[2][1] and found[4].text is None
    assert found[None].text == passage and found[5].text == ""
    assert found[2].text == "Begin of another text. Its own end."
    clashing = table(spark, rows).withColumnsRenamed({"digest": "removed", "component": "_places", "_row": "_key_id"})
    assert {r.doc_id: r.text for r in drop_repeated_passages(clashing).collect()} == {i: r.text for i, r in found.items()}
    (span,) = found[2].removed
    assert rows[1][1][span.start:span.end] == passage.upper() + "\n"


def test_passages_pasted_anywhere(spark):
    made, rows = random.Random(8), []
    for i in range(60):  # pasted passages have other words around them, in one line without sentences
        text = words(100 + i, made.choice([10, 70, 200]))
        for _ in range(made.randrange(3)):
            source = rows[made.randrange(len(rows))][1].split() if rows else text
            start, size = made.randrange(len(source)), made.choice([30, 49, 50, 51, 90])
            place = made.randrange(len(text))
            text[place:place] = source[start:start + size]
        rows.append((i, " ".join(text)))
    rows += [(100, "same " * 300), (101, "other " + "same " * 200)]
    seen, expected = set(), {}
    for i, text in rows:
        own = text.split()
        windows = [tuple(own[k:k + 50]) for k in range(len(own) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        expected[i] = [w for k, w in enumerate(own) if k not in gone]
        seen.update(windows)
    found = {r.doc_id: r for r in drop_repeated_passages(table(spark, rows)).collect()}
    assert {i: r.text.split() for i, r in found.items()} == expected
    assert sum(len(r.removed) for r in found.values()) > 10


def test_copies_of_a_common_passage_cost_few_rows(spark, monkeypatch):
    matched, with_first = [], substring_dedup._with_first

    def counted(found, *more):
        joined = with_first(found, *more)
        if not more:
            matched.append(joined.filter("_id > first_id").count())
        return joined

    monkeypatch.setattr(substring_dedup, "_with_first", counted)
    rows = [(i, " ".join(words(1000 + i, 60) + words(i % 20, 120) + words(5000 + i, 60))) for i in range(400)]
    found = drop_repeated_passages(table(spark, rows)).collect()
    assert all(len(r.text.split()) == (240 if r.doc_id < 20 else 120) for r in found)
    assert max(matched) < 4 * len(rows), matched


def brute_force(rows, width, percent):
    """Component of each document, comparing every pair."""
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("width", [4, 5])
def test_near_copies(spark, width):
    made, rows = random.Random(5), []
    for base in range(6):
        text = words(base, 120)
        for copy in range(8):  # each copy changes the one before it: a chain of links
            text = [w if made.random() > 0.004 * copy else "new" + w for w in text]
            rows.append((len(rows) + 1, " ".join(text)))
    rows += [(100, None), (101, ""), (102, "two words"), (103, "Two WORDS"), (104, "word " * 30_000)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(table(spark, rows), width=width).collect()}
    assert found == brute_force(rows, width, 80)
    kept = drop_near_copies(table(spark, rows), width=width)
    assert kept.count() == len({c for _, c in found.values()})
    assert near_copies(table(spark, [(None, "a b c d e f"), (None, "a b c d e f")])).filter("kept").count() == 2
    assert near_copies(table(spark, [])).count() == 0


@pytest.mark.parametrize("size", [1, 40, 3000])
def test_set_bitmaps_differ_in_no_more_bits_than_sets_in_shingles(size):
    made = np.random.default_rng(size)
    a = np.unique(made.integers(0, 2**63, size, dtype=np.uint64))
    for changed in (0, size // 5, size):
        b = np.unique(np.concatenate([a[changed:], made.integers(0, 2**63, changed + 1, dtype=np.uint64)]))
        left, right = (odd_sketches(s, samples(s))[SKETCH_WORDS:] for s in (a, b))
        bits = sum(int(x).bit_count() for x in (left ^ right).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(500, i) for i in range(400, 440)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == 1 for i in range(1, 41))
    assert all(found[i] == 400 for i in [*range(400, 440), 500])
