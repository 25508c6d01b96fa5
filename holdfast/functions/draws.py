"""Deterministic random sampling based on a hash of the row key and a seed.

Unlike `rand`, the values do not depend on partitioning or row order, so they are reproducible
across task retries and clusters.
"""

from __future__ import annotations

from itertools import accumulate

from holdfast.functions.literals import literal


def draw(key: str, seed: int, salt: str) -> str:
    """Hash a key to a pseudorandom 64-bit integer. Values of a single bigint key never collide."""
    return f"xxhash64({key}, {seed}L, {literal(salt)})"


def uniform(key: str, seed: int, salt: str) -> str:
    """Sample uniformly from [0, 1). Different salts give independent samples."""
    return f"(shiftrightunsigned({draw(key, seed, salt)}, 11) / {literal(2.0**53)})"


def exponential(key: str, seed: int, salt: str, mean: float) -> str:
    """Sample from an exponential distribution."""
    return f"(-{literal(float(mean))} * ln(1 - {uniform(key, seed, salt)}))"


def normal(key: str, seed: int, salt: str, mean: float, stddev: float) -> str:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = f"sqrt({exponential(key, seed, f'{salt} radius', 2)})"
    angle = f"2 * pi() * {uniform(key, seed, f'{salt} angle')}"
    return (
        f"({literal(float(mean))} + {literal(float(stddev))} * {radius} * cos({angle}))"
    )


def choice(key: str, seed: int, salt: str, probabilities: dict) -> str:
    """Sample a value from a mapping of values to probabilities."""
    *values, last_value = probabilities
    sample = uniform(key, seed, salt)
    branches = " ".join(
        f"WHEN {sample} < {literal(threshold)} THEN {literal(value)}"
        for value, threshold in zip(values, accumulate(probabilities.values()))
    )
    return f"CASE {branches} ELSE {literal(last_value)} END"
