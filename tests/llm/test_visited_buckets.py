"""What a query has to remember about the buckets that it visits."""

import numpy as np

from isotherm.llm.vector_search import Slots


def test_one_number_tells_which_buckets_to_visit():
    rng = np.random.default_rng(6)
    slots = Slots(32, projections=6, width=2.0)
    found = []
    for query in rng.standard_normal((20, 32)):
        [position] = slots.positions(query[None])
        least = slots.least_chance(position, 1.5, 0.9)
        assert 0 < least < 1
        steps = rng.standard_normal((500, 32))
        neighbours = query + 1.5 * steps / np.linalg.norm(steps, axis=1, keepdims=True)
        chances = slots.chances(np.floor(slots.positions(neighbours)), position, np.float64(1.5)).prod(axis=1)
        found.append((chances >= least).mean())
    assert np.mean(found) >= 0.88
    assert slots.least_chance(position, np.inf, 0.9) == slots.least_chance(position, 1e6, 0.9) == 0
