"""Quality over time per storefront: which export files fall below a storefront's usual score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Files compared against: the storefront's previous files, up to this many.
TRAILING_FILES = 7

# A file is flagged when its score is this many points below the trailing mean.
DROP_POINTS = 10.0


def storefront_quality_drift(
    per_file: DataFrame,
    trailing: int = TRAILING_FILES,
    drop_points: float = DROP_POINTS,
) -> DataFrame:
    """Per storefront and export day: the file's score, the mean over its previous files, and a drop flag.

    ``per_file`` has ``storefront``, ``export_day``, ``clean_rows`` and
    ``total_rows``. The trailing mean is the clean share of all rows of the
    previous ``trailing`` files, so large files weigh more; the window runs
    per storefront over at most one row per day.
    """
    window = Window.partitionBy("storefront").orderBy("export_day").rowsBetween(-trailing, -1)
    prior_clean = F.sum("clean_rows").over(window)
    prior_total = F.sum("total_rows").over(window)
    score = F.col("clean_rows").cast("double") * F.lit(100.0) / F.col("total_rows").cast("double")
    trailing_score = prior_clean.cast("double") * F.lit(100.0) / prior_total.cast("double")
    return per_file.select(
        "storefront",
        "export_day",
        "total_rows",
        "clean_rows",
        score.alias("score"),
        trailing_score.alias("trailing_score"),
        F.coalesce(score < trailing_score - F.lit(drop_points), F.lit(False)).alias("dropped"),
    )
