"""Links between embeddings: what grows with their number, and families too large for one task."""

import numpy as np

from isotherm.llm import embedding_links


def test_unrelated_vectors_hardly_meet_however_many_there_are():
    rng = np.random.default_rng(1)
    units = rng.standard_normal((3_000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    for vectors in (20_000, 2_000_000):
        _, sizes = np.unique(embedding_links.CapFilters(64, vectors).filters_of(units), return_counts=True)
        met = (sizes * (sizes - 1)).sum() / len(units) * vectors / len(units)
        assert met < 4 * embedding_links.MEETINGS


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.standard_normal((2, 32)), [100, 5], axis=0) + 0.2 * rng.standard_normal((105, 32))
    # Squares of such small numbers vanish.
    rows = [(k, (v * 1e-200).tolist()) for k, v in enumerate(vectors)]
    got = embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    reach = np.linalg.matrix_power(near.astype(float), 20) > 0
    wanted = {k: (int(near[k].sum()) - 1, int(reach[k].argmax())) for k in range(len(units))}
    assert {row.vec_id: (row.n_links, row.component_id) for row in got.collect()} == wanted
