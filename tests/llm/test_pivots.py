"""Near-duplicate vectors against brute force."""

import numpy as np

from jobtide.llm.pivots import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rep string"


def brute_force(rows, threshold):
    good = {}
    for i, v, label, _ in rows:
        if label is None or not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            continue
        a = np.array(v, np.float32).astype(float)
        good[i] = (label, a / np.linalg.norm(a))
    near = {i: {j for j in good if j != i and good[i][0] == good[j][0] and len(good[i][1]) == len(good[j][1]) and good[i][1] @ good[j][1] >= threshold} for i in good}
    out = {}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            fresh = near.get(todo.pop(), set()) - seen
            seen |= fresh
            todo += fresh
        out[i] = (len(near.get(i, ())), min(seen))
    return out


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 32))
    rows = []
    for n in range(400):
        v = centres[n % 40] + rng.normal(size=32) * 0.03
        rows.append((n, [float(x) for x in v], int(n % 40 % 3), "x"))
    rows += [(400 + n, rows[7][1], rows[7][2], "x") for n in range(30)]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [None] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    rows += [(500 + n, v, 1, "x") for n, v in enumerate(odd)] + [(600, rows[7][1], None, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = brute_force(rows, 0.98)
    for tile in (4, 256):
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(vectors, 0.98, tile=tile).collect()}
        assert got.keys() == want.keys()
        found, there = (sum(n for n, _ in x.values()) for x in (got, want))
        assert 0.97 * there <= found <= there
        assert all(got[i][0] <= want[i][0] for i in want)
        assert sum(got[i][1] == want[i][1] for i in want) >= 0.97 * len(want)
        assert got[506] == got[507] == (0, 506) or got[507] == (1, 506)


def test_links_inside_a_large_family(spark):
    rng = np.random.default_rng(6)
    centre = rng.normal(size=64)
    for noise, others in ((0.03, 600), (0.1, 600), (0.14, 600), (0.1, 0)):
        family = centre + rng.normal(size=(300, 64)) * noise
        rows = [(n, [float(x) for x in v], 1, "x") for n, v in enumerate(np.vstack([family, rng.normal(size=(others, 64))]))]
        got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), 0.98).collect()
        want = brute_force(rows, 0.98)
        assert all(r.n_links <= want[r.vec_id][0] for r in got)
        assert sum(r.n_links for r in got) >= 0.97 * sum(n for n, _ in want.values()) > 0


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA), 0.98).collect() == []
