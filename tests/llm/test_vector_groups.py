"""Linked vectors against the full matrix of cosines."""

import numpy as np

from vitrina.llm.vector_groups import near_vectors


def by_hand(rows, cosine):
    good = {i: np.array(v) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = sorted(good)
    units = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    group = np.arange(len(ids))
    for _ in ids:
        group = np.minimum(group, np.where(near, group, len(ids)).min(axis=1))
    found = {i: (0, i, True) for i, _ in rows}
    return found | {i: (int(near[k].sum()), ids[group[k]], ids[group[k]] == i) for k, i in enumerate(ids)}


def test_near_vectors(spark):
    made = np.random.default_rng(5)
    centres = made.normal(size=(40, 24)) * np.linspace(3, 0.3, 24)
    rows = [(i, (centres[i % 40] + made.normal(size=24) * made.choice([0.05, 0.3, 0.6])).tolist()) for i in range(1200)]
    rows += [(2000 + i, rows[7][1]) for i in range(80)] + [(3000, [2.5 * x for x in rows[7][1]])]
    rows += [(4000, None), (4001, [0.0] * 24), (4002, [float("nan")] * 24), (4003, [None] * 24),
             (4004, [float("inf")] + [1.0] * 23), (4005, [1e200] * 24), (4006, [1e-200] * 24)]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, cell int, node int")
    expected = by_hand([r for r in rows if r[0] < 4005], 0.9)
    expected |= {4005: (1, 4005, True), 4006: (1, 4005, False)}
    for block_rows in (10_000, 100):  # one tile; many cells and tiles
        found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table, block_rows=block_rows).collect()}
        assert found == expected
    assert sum(n > 0 for n, _, _ in expected.values()) > 500
    assert near_vectors(table.limit(0)).count() == 0
    nothing = near_vectors(table.filter("vec_id in (4000, 4001)"))
    assert {tuple(r) for r in nothing.collect()} == {(4000, 0, 4000, True), (4001, 0, 4001, True)}
