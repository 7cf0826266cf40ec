"""CSV exports: reading dirty export files as text, and bulk-load serialisation."""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderwell.functions.text import WHITE_SPACE

# Files whose first lines are read at the same time.
HEADER_THREADS = 32

# Marker written for NULL in bulk-load files.
NULL_MARKER = "\\N"

# A field is quoted when it holds a delimiter, quote or line break, starts
# or ends with white space, or is empty.
_NEEDS_QUOTES = rf'[,"\r\n]|\A[{WHITE_SPACE}]|[{WHITE_SPACE}]\z|\A\z'


# Column for the text of records with too few or too many fields, where asked for.
MALFORMED = "malformed_record"

_GLOB = re.compile(r"([][{}*?\\])")


def _text_options(reader):
    return (
        reader.option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a file's first line; no more of the file is read than a buffer."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    stream = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(at)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    names = next(csv.reader([(line or "").removeprefix("\ufeff")]), [])
    return tuple(name if name and name not in names[:i] else f"_c{i}" for i, name in enumerate(names))


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path``, grouped by the columns that they name."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    files = sorted(row.path for row in listed.collect())
    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        for file, names in zip(files, pool.map(lambda file: _header(spark, file), files)):
            if names:
                groups.setdefault(names, []).append(file)
    return groups


def read_feed_csv(spark: SparkSession, path: str, arrival: bool = False, malformed: bool = False) -> DataFrame:
    """Export CSV files with a header, every column as text and nothing trimmed or parsed.

    Every file under ``path`` is read, however deep (exports arrive as
    ``shopNNN/orders_YYYYMMDD.csv``), and folder names never become columns.
    Empty fields read as NULL; a missing path raises. Files holding quoted
    line breaks must be read whole, so each file is one task.

    Each file's own header names its columns: their order may differ, and a
    column that a file lacks is NULL there. A record that ends early has NULL in
    the fields it lacks, fields beyond the header are left out, and empty lines are
    no records; ``malformed`` adds a column with the text of such short and long
    records. ``arrival`` adds ``export_id``, the last two parts of the file's path,
    and ``line_no``, which rises within a file.
    """
    found = None
    for names, files in _files_by_header(spark, path).items():
        schema = StructType([StructField(name, StringType()) for name in (*names, MALFORMED)])
        reader = _text_options(spark.read).option("header", "true").option("columnNameOfCorruptRecord", MALFORMED)
        df = reader.schema(schema).csv([_GLOB.sub(r"\\\1", file) for file in files])
        columns = [F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in names]
        if malformed:
            columns.append(F.col(MALFORMED))
        if arrival:
            # The path is given with escapes, in which a plus sign stands for itself.
            parts = F.split(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), "/")
            columns += [F.array_join(F.slice(parts, -2, 2), "/").alias("export_id"), F.monotonically_increasing_id().alias("line_no")]
        part = df.select(*columns)
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    if found is None:
        raise FileNotFoundError(f"no export files under {path}")
    return found


def csv_field(c: Column) -> Column:
    """One field of a bulk-load record: ``\\N`` for NULL, quoted (quotes doubled) when needed."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit(NULL_MARKER)).when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def csv_records(df: DataFrame) -> DataFrame:
    """Each row as one header-less CSV record in a ``value`` column, columns in table order."""
    return df.select(F.concat_ws(",", *[csv_field(F.col(f"`{c}`")) for c in df.columns]).alias("value"))


def write_csv_export(df: DataFrame, path: str) -> None:
    """Writes header-less CSV records, one part file per task; never overwrites."""
    csv_records(df).write.mode("errorifexists").text(path)


def read_csv_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Reads bulk-load records back: every column as text, ``\\N`` as NULL, empty text kept."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    # Records end with a line feed; left to guess, the reader takes a carriage return inside the first one.
    return _text_options(spark.read).option("mode", "FAILFAST").option("lineSep", "\n").schema(schema).option("nullValue", NULL_MARKER).csv(path)
