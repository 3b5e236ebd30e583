"""Reference implementations of the drift metrics, computed directly from their definitions."""

import math
from collections import Counter

import numpy as np


def reference_wasserstein(a: list[float], b: list[float]) -> float:
    points = sorted({*a, *b})
    cdf_diffs = [
        abs(np.mean(np.array(a) <= x) - np.mean(np.array(b) <= x)) for x in points[:-1]
    ]
    return float(np.dot(cdf_diffs, np.diff(points))) / max(np.std(b), 0.001)


def reference_jensen_shannon(a: list[float], b: list[float]) -> float:
    p, q = (
        {value: n / len(sample) for value, n in Counter(sample).items()}
        for sample in (a, b)
    )
    terms = [
        prob * math.log(2 * prob / (p.get(v, 0) + q.get(v, 0)))
        for dist in (p, q)
        for v, prob in dist.items()
    ]
    return math.sqrt(max(sum(terms) / 2, 0))
