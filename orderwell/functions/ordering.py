"""Total orders for picking one row per key.

A survivor chosen by an order with ties is not repeatable: a retried task may
pick another row. Every "first row per key" in this package therefore breaks
ties on all remaining columns, ascending with NULL last.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_order(columns: Sequence[str], primary: Sequence[Column], primary_names: Sequence[str]) -> list[Column]:
    """``primary`` followed by every other column of ``columns`` ascending, NULL last."""
    return [*primary, *[F.col(c).asc_nulls_last() for c in columns if c not in set(primary_names)]]
