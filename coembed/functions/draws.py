"""Deterministic pseudorandom expressions derived from a seed and a row's keys.

Unlike ``rand`` and ``randn``, they do not depend on partitioning or row order, so task retries and
reruns on another cluster produce the same values. ``role`` names an independent random stream.
"""

from __future__ import annotations

import zlib


def uniform(seed: int, role: str, *keys: str) -> str:
    """Sample uniformly from the open interval (0, 1) using the top 52 bits of a hash."""
    bits = f"shiftrightunsigned(xxhash64({seed}L, {_stream_id(role)}, {', '.join(keys)}), 12)"
    return f"(({bits} + 0.5D) / {2**52}D)"


def normal(seed: int, role: str, *keys: str) -> str:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = uniform(seed, f"{role} radius", *keys)
    angle = uniform(seed, f"{role} angle", *keys)
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"


def slot(role: str, n_buckets: int | str, *keys: str) -> str:
    """Hash integer keys of any width to a uniformly distributed bucket in 0..``n_buckets`` - 1."""
    bigint_keys = ", ".join(f"bigint({key})" for key in keys)
    return f"int(pmod(xxhash64({_stream_id(role)}, {bigint_keys}), {n_buckets}))"


def _stream_id(role: str) -> str:
    """Return a numeric id for ``role``, which is cheaper to hash per row than the string."""
    return f"{zlib.crc32(role.encode())}L"
