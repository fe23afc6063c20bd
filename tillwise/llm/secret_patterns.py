"""Regex-based secret detection."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"

# Maps each kind to (regex whose capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (
        rf"""(?i:{_SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}


class Finding(NamedTuple):
    """A matched span in code points, end exclusive. It may include a key name before the secret."""

    kind: str
    start: int
    end: int
    secret_start: int


def find_pattern_matches(column: pa.Array) -> list[list[Finding]]:
    """Return each text's leftmost non-overlapping matches of every pattern, grouped by kind.

    Arrow's linear-time regex engine prefilters the batch, since few texts contain a match.
    """
    findings = [[] for _ in column]
    binary_texts = column.cast(pa.large_binary())
    for kind, (pattern, min_length) in PATTERNS.items():
        has_match = pc.match_substring_regex(binary_texts, pattern).fill_null(False)
        for row in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)):
            text = binary_texts[row].as_py().decode(errors="replace")
            matches = (
                m
                for m in re.finditer(pattern, text, re.ASCII)
                if len(m[1]) >= min_length
            )
            findings[row] += [
                Finding(kind, *match.span(), match.start(1)) for match in matches
            ]
    return findings
