"""Splitting long texts into words without holding all of them."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_runs(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, split at ASCII white space, in runs of about ``size`` bytes."""
    at = 0
    while at < len(data):
        space = _SPACE.search(data, at + size)
        end = space.start() if space else len(data)
        yield data[at:end].split()
        at = end
