"""Column-name normalisation for raw extracts."""

from __future__ import annotations

import re
from collections.abc import Iterable

# Characters replaced by '_' when normalising a header: white space and ",;{}()=".
_SEPARATORS = re.compile(r"[ \t\n,;{}()=]")
_RUNS = re.compile(r"_+")


def normalize_name(name: str) -> str:
    """Lowercase; turn white space and ``,;{}()=`` into ``_``; collapse runs; strip ``_``.

    Other punctuation stays: ``'Rate (Per 1,000 Units)'`` gives ``'rate_per_1_000_units'``
    and ``'Unnamed: 0'`` gives ``'unnamed:_0'``.
    """
    lowered = _SEPARATORS.sub("_", name.lower())
    return _RUNS.sub("_", lowered).strip("_")


def normalize_names(names: Iterable[str]) -> list[str]:
    """Normalise a header row, raising ``ValueError`` when two names collide."""
    names = list(names)
    out = [normalize_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, out):
        if new in seen:
            raise ValueError(f"column names {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return out
