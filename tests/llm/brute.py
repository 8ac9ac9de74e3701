"""Plain, slow versions of the text operators, for small inputs."""

from __future__ import annotations

import hashlib
from collections import Counter


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def strip_windows(sequences: list, width: int) -> list[list[bool]]:
    """For each sequence, which symbols a window that starts more than once covers."""
    seen = Counter(tuple(s[i:i + width]) for s in sequences for i in range(len(s) - width + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - width + 1):
            if seen[tuple(s[i:i + width])] > 1:
                gone[i:i + width] = [True] * width
        out.append(gone)
    return out


def runs(flags: list[bool]) -> int:
    return sum(a and not b for a, b in zip(flags, [False, *flags]))
