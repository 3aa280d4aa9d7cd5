import numpy as np

from wattlake.llm.embedding_dedup import near_duplicate_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, id long, keys string"


def all_pairs(rows, least=0.93):
    """Links and smallest reachable id of each row, from the whole cosine matrix."""
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    linked = (x @ x.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, True)
    root = ids.copy()
    while (new := np.where(linked, root, ids.max()).min(axis=1)).tolist() != root.tolist():
        root = new
    return {i: (n - 1, r) for i, n, r in zip(ids.tolist(), linked.sum(axis=1).tolist(), root.tolist())}


def families(count, size, spread, seed=0):
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((count, 32))
    vectors = (centres[:, None] + spread * draw.standard_normal((count, size, 32))).reshape(-1, 32)
    vectors[3] = vectors[5]
    order = draw.permutation(len(vectors)).tolist()
    return [(i, v.tolist(), i % 2, 0, "") for i, v in zip(order, vectors)]


def test_close_pairs_are_all_found(spark):
    rows = families(30, 20, 0.1)
    found = near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA), block_rows=4).collect()
    assert {r.row_id: (r.n_links, r.component_id) for r in found} == all_pairs(rows)


def test_recall_at_the_limit(spark):
    rows = families(60, 12, 0.26, seed=1)
    want = all_pairs(rows)
    found = {r.row_id: r.n_links for r in near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i] <= n for i, (n, _) in want.items())
    assert sum(found.values()) >= 0.95 * sum(n for n, _ in want.values()) > 0


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1), (6, [0.0, 0.0], 1), (6, [0.0, 0.0], 1),
        (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (9, [None, 1.0], 1), (10, [], 1), (11, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1), (2, [2.0, 0.0], 1),
    ]
    df = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    found = sorted((str(r.row_id), r.n_links, r.component_id) for r in near_duplicate_embeddings(df).collect())
    alone = [(str(i), 0, i) for i in (3, 4, 5, 6, 6, 7, 8, 9, 10, 11)]
    assert found == sorted([*alone, ("1", 3, 1), ("2", 3, 1), ("2", 3, 1), ("None", 3, 1)])
    assert near_duplicate_embeddings(df.limit(0)).count() == 0
