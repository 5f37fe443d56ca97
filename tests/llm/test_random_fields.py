from itertools import product

import numpy as np
import pytest

from hustings.llm.random_fields import Forest, RandomField


@pytest.mark.parametrize(
    ("parents", "depths"),
    [
        ([-1, 0, 1, 2, 3, 4], [0, 1, 2, 3, 4, 5]),
        ([-1, 0, 1, 1, 0, -1], [0, 1, 2, 2, 1, 0]),
    ],
    ids=["chain", "two trees"],
)
def test_message_passing_matches_brute_force_enumeration(parents, depths):
    rng = np.random.default_rng(0)
    features = rng.integers(5, size=(6, 2))
    field = RandomField(rng.normal(size=(5, 3)), rng.normal(size=(3, 3)))
    edges = [(parent, child) for child, parent in enumerate(parents) if parent >= 0]
    marginals = np.zeros((6, 3))
    pair_counts = np.zeros((3, 3))
    for states in product(range(3), repeat=6):
        unary_score = sum(
            field.weights[features[node], state].sum()
            for node, state in enumerate(states)
        )
        weight = np.exp(
            unary_score + sum(field.links[states[a], states[b]] for a, b in edges)
        )
        marginals[range(6), states] += weight
        for a, b in edges:
            pair_counts[states[a], states[b]] += weight
    normalizer = marginals[0].sum()
    actual = field.expectations(Forest(features, np.array(parents), np.array(depths)))
    assert actual[0] == pytest.approx(marginals / normalizer)
    assert actual[1] == pytest.approx(pair_counts / normalizer)
