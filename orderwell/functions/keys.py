"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text for a NULL field inside a surrogate key.
NULL_FIELD = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``.

    NULL fields are replaced by a fixed marker before joining, because
    ``concat_ws`` would otherwise skip them and merge distinct keys.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_FIELD)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
