"""Spelling variants against comparing every word with every other."""

import random
import re
from collections import Counter

from vitrina.llm.spelling import spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(texts):
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, found = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        best = others[0] if others and -others[0][0] >= 5 * n else None
        forms[word] = best and best[1]
        found[word] = [best and best[1], None, n, len(others), best and -best[0]]
    for word in found:
        root = word
        while forms[root]:
            root = forms[root]
        found[word][1] = root
    return {w: tuple(v) for w, v in found.items()}


def test_spelling_variants(spark):
    made = random.Random(11)
    base = ["".join(made.choices("abñ", k=made.choice([6, 7, 8, 11]))) for _ in range(250)] + ["z" * 3000, "z" * 3001, "aaaaaa", "aaaaaaa"]
    words = [w for w in base for _ in range(made.choice([3, 5, 6, 30, 200]))]
    made.shuffle(words)
    texts = [made.choice([" ", ", ", "\n", "1"]).join(words[i:i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "÷×÷×÷×", "Ñaaaaa ñaaaaa " * 5, "HELLO1HELLOs " * 9]
    table = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    expected = by_hand(texts)
    assert max(v[3] for v in expected.values()) > 3 and any(v[0] and v[0] != v[1] for v in expected.values())
    for block_words in (1024, 5):
        rows = spelling_variants(table, block_words=block_words).collect()
        assert len(rows) == len(expected)
        assert {r.word: tuple(r)[1:] for r in rows} == expected
    assert spelling_variants(table.limit(0)).count() == 0
