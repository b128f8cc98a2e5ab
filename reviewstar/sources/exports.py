"""Publishing a small mart as one CSV file for readers outside the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.sources.archives import arrow_uri

# Spark's CSV writer trims surrounding spaces unless told not to; names such as 'Books ' must survive.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "encoding": "UTF-8", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_single_csv(spark: SparkSession, df: DataFrame, target: str, parts_dir: str) -> str:
    """Write ``df`` in its current order as exactly one UTF-8 CSV file with a header at ``target``.

    Fields holding a comma, quote or line break are quoted (quotes doubled);
    NULL is an empty field. Only meant for small, bounded results such as a
    monthly top-five mart: the rows are coalesced into one task. Spark writes
    the part file, which is then copied to ``target``, overwriting it, so a
    rerun leaves identical bytes.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(parts_dir)
    from pyarrow import fs

    filesystem, root = fs.FileSystem.from_uri(arrow_uri(parts_dir))
    parts = sorted(
        info.path for info in filesystem.get_file_info(fs.FileSelector(root))
        if info.base_name.startswith("part-") and info.base_name.endswith(".csv")
    )
    target_fs, target_path = fs.FileSystem.from_uri(arrow_uri(target))
    with target_fs.open_output_stream(target_path, compression=None) as sink:
        if parts:
            with filesystem.open_input_stream(parts[0], compression=None) as source:
                sink.write(source.read())
    return target


def read_csv_lines(spark: SparkSession, path: str, columns: tuple[str, ...] = (
        "category_name", "avg_category_rating", "year_month", "label")) -> DataFrame:
    """Read a published CSV back: one row per data line, all fields as text, with its line number.

    Multi-line parsing keeps the file in one partition, so the generated id
    follows file order and numbers the lines from 1.
    """
    schema = ", ".join(f"{c} string" for c in columns)
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return rows.select((F.monotonically_increasing_id() + 1).alias("line_number"), *columns)
