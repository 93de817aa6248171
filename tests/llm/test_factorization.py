"""The factorisation machine's linear-time margin against the sum over all pairs of features."""

import numpy as np
import pytest

from stockpulse.llm.factorization import FactorizationMachine


def test_margin_equals_the_sum_over_pairs():
    random = np.random.default_rng(3)
    width = 9
    model = FactorizationMachine(0.4, random.normal(size=width), random.normal(size=(width, 4)), np.zeros(width), np.ones(width))
    rows = np.vstack([np.zeros(width), random.normal(size=(5, width))])
    want = []
    for x in rows:
        total = model.bias + sum(model.weights[i] * x[i] for i in range(width))
        for i in range(width):
            for j in range(i + 1, width):
                total += float(model.factors[i] @ model.factors[j]) * x[i] * x[j]
        want.append(total)
    assert model.margin(rows) == pytest.approx(want)
