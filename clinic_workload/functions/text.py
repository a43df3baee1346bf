"""String comparisons with the source system's collation.

The scheduling and EHR extracts come from a database whose default collation
ignores case and trailing blanks when comparing with ``=``. Spark compares
exactly, so literal comparisons go through :func:`loose_equals` /
:func:`loose_isin`. Identifier columns are matched exactly everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Workspace subkind prefixes counted as ambulatory work (outpatient clinic,
# telehealth, and activity with no workspace); matched ignoring case.
AMBULATORY_PREFIXES = ("AMB-", "TEL-", "NONE-")


def normalized(value: Column) -> Column:
    """Upper case with trailing spaces removed."""
    return F.upper(F.rtrim(value))


def loose_equals(value: Column, literal: str) -> Column:
    return normalized(value) == F.lit(literal.rstrip(" ").upper())


def loose_isin(value: Column, literals: Iterable[str]) -> Column:
    return normalized(value).isin([s.rstrip(" ").upper() for s in literals])


def starts_with_any(value: Column, prefixes: Iterable[str]) -> Column:
    """Case-insensitive prefix test, no trimming (``' AMB-x'`` fails)."""
    lowered = F.lower(value)
    test = None
    for prefix in prefixes:
        hit = lowered.startswith(prefix.lower())
        test = hit if test is None else (test | hit)
    return test


def workspace_class(subkind: Column, prefixes: Iterable[str] = AMBULATORY_PREFIXES) -> Column:
    """``'AMB'`` for NULL or an ambulatory prefix, otherwise ``'OTHER'``."""
    return (F.when(subkind.isNull() | starts_with_any(subkind, prefixes), F.lit("AMB"))
            .otherwise(F.lit("OTHER")))
