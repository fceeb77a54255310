"""Helpers for the plain-SQL statements of expected results kept beside the jobs."""

from __future__ import annotations

import re

_ISNAN = re.compile(r"isnan\(([^()]+)\)")


def nan_safe(sql: str) -> str:
    """Make every ``isnan(x)`` also recognise NaN printed as text.

    Some engines misjudge NaN when the test is pushed into a Parquet scan; the
    textual check holds either way.
    """
    return _ISNAN.sub(lambda m: f"(isnan({m.group(1)}) OR lower(CAST({m.group(1)} AS VARCHAR)) = 'nan')", sql)
