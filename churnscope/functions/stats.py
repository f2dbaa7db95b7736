"""Normal quantiles for confidence bands."""

from __future__ import annotations

from statistics import NormalDist

# z of the three tabled confidence levels (two-sided, rounded as usually printed).
TABLED_Z = {0.90: 1.645, 0.95: 1.96, 0.99: 2.576}


def tabled_z(level: float) -> float:
    """z of a tabled level; other levels are an error rather than a silent default."""
    for known, z in TABLED_Z.items():
        if abs(level - known) < 1e-12:
            return z
    raise ValueError(f"no tabled z for confidence level {level}; use exact_z")


def exact_z(level: float) -> float:
    """The two-sided standard normal quantile: probability (1 + level) / 2 below it."""
    if not 0.0 < level < 1.0:
        raise ValueError("confidence level must lie strictly between 0 and 1")
    return NormalDist().inv_cdf((1.0 + level) / 2.0)
