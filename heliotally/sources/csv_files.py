"""Read CSV files that may contain multiline records, splitting large files where possible."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.sources.tables import Table

# Session config key: files up to this size in bytes are not worth splitting across tasks.
WHOLE_FILE_BYTES = "spark.heliotally.wholeCsvBytes"
_DEFAULT_WHOLE_FILE_BYTES = 32 * 2**20

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z"


def read_csv(table: Table) -> DataFrame:
    """Read a table of CSV files that use RFC 4180 quoting.

    Spark cannot split a file across tasks in ``multiLine`` mode, so large files are first
    scanned in parallel for lines that are not complete records. Large files with no such lines
    are read in splittable single-line mode. All other files are read in ``multiLine`` mode.
    """
    spark = table.spark
    line = F.col("value")
    path = F.col("_metadata.file_path")
    threshold_bytes = int(
        spark.conf.get(WHOLE_FILE_BYTES, str(_DEFAULT_WHOLE_FILE_BYTES))
    )
    # Spark applies _metadata filters to the file listing, so excluded files are never opened.
    is_large = F.col("_metadata.file_size") > threshold_bytes
    lines_df = spark.read.text(table.path).filter(is_large)
    multiline_paths_df = (
        lines_df.filter(line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN))
        .select(path)
        .distinct()
    )
    is_splittable = is_large & ~path.isin(
        [row.file_path for row in multiline_paths_df.collect()]
    )
    single_line_df, multiline_df = (
        replace(table, options={**table.options, "multiLine": multi_line}).read()
        for multi_line in ("false", "true")
    )
    return single_line_df.filter(is_splittable).unionByName(
        multiline_df.filter(~is_splittable)
    )
