"""File and catalog writers.

Replacement always goes through Spark's own overwrite modes, so a rerun replaces what the previous run
wrote instead of appending to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tidemark.session import checkpoint_table

# CSV options for minimal quoting: a field is quoted only when it holds the separator, a quote, CR or
# LF; quotes are doubled; blanks are kept; null and empty both print as an empty field.
MINIMAL_QUOTING_CSV = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def write_jsonl_snapshot(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one JSON object per line, null fields written out."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_text_lines(df: DataFrame, path: str) -> None:
    """Replace ``path`` with the single string column of ``df``, one value per line."""
    df.write.mode("overwrite").text(path)


def promote_json_to_parquet(spark: SparkSession, source: str, target: str, schema: StructType,
                            partition_by: list[str] | None = None) -> DataFrame:
    """Read raw JSON lines with a declared schema and replace ``target`` with typed Parquet."""
    df = spark.read.schema(schema).json(source)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(schema).parquet(target)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@dataclass
class CsvExport:
    """Result of a single-file CSV export."""

    path: str
    row_count: int


def export_single_csv(df: DataFrame, folder: str, file_name: str) -> CsvExport:
    """Replace ``folder`` with one headed CSV file ``<folder>/<file_name>`` using :data:`MINIMAL_QUOTING_CSV`.

    The rows are computed in parallel; only the final write runs as one task, because one file has one
    writer. Spark's overwrite replaces the folder's previous content; the single part file it writes is
    then renamed to its final name. The row count comes from an observation of the write itself.
    """
    spark = df.sparkSession
    observation = Observation("csv_export")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    counted.repartition(1).write.mode("overwrite").options(**MINIMAL_QUOTING_CSV).csv(folder)
    row_count = int(observation.get["rows"])

    out_dir, fs = _hadoop_path(spark, folder)
    written = [s.getPath() for s in fs.listStatus(out_dir)]
    parts = [p for p in written if p.getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {folder}, found {len(parts)}")
    target, _ = _hadoop_path(spark, f"{folder.rstrip('/')}/{file_name}")
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not name the CSV export {target}")
    for marker in written:
        if marker.getName() == "_SUCCESS":
            fs.delete(marker, False)
    return CsvExport(path=str(target.toString()), row_count=row_count)


def read_csv_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV back as text records: every column a string, empty fields as ``''``."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
          .option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def burst_csv_by_keys(df: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    """Write one headed CSV file per distinct combination of ``keys``; a rerun replaces only those files.

    The keys stay inside each file as ordinary columns: the folder layout uses copies of them. Rows are
    clustered by the keys so each combination is written by exactly one task into exactly one file. Small
    files cost time for their number, not their bytes, so the rows are dealt to a fixed number of tasks;
    adaptive execution would leave thousands of tiny files to one.
    Returns one row per file in ``folder``: the keys and ``row_count``. Opening thousands of small files costs as much as
    writing them, so the rows are counted as they went in, unless files could tell otherwise: if the folder held others
    before, a key is no whole number, or a text holds a line break, which starts a new record when read.
    """
    spark = df.sparkSession
    target, fs = _hadoop_path(spark, folder)
    had_files = fs.exists(target) and len(fs.listStatus(target)) > 0
    count_rows = not had_files and all(isinstance(df.schema[k].dataType, IntegralType) for k in keys)
    if count_rows:
        df = checkpoint_table(df, "rows-by-keys")
        texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
        count_rows = df.where(F.concat_ws("", *texts).rlike("[\r\n]")).isEmpty()
    copies = {f"{k}_part": F.col(k) for k in keys}
    part_cols = list(copies)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    (df.withColumns(copies)
       .repartition(tasks, *part_cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", 0)
       .option("header", "true")
       .partitionBy(*part_cols)
       .csv(folder))
    if count_rows:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), F.lit(1).cast("bigint").alias("files"))
    # The files hold the keys, so the names of their folders need not be parsed, which the driver would do one by one.
    written = spark.read.schema(df.schema).option("header", "true").option("recursiveFileLookup", "true").csv(folder)
    return (written.select(*keys, F.col("_metadata.file_path").alias("_file"))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"),
                                F.count_distinct("_file").alias("files")))


def replace_table(spark: SparkSession, df: DataFrame, namespace: str, name: str,
                  location: str | None = None) -> str:
    """Create ``namespace`` if missing and replace table ``namespace.name`` (schema included)."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    writer = df.write.mode("overwrite").format("parquet").option("overwriteSchema", "true")
    if location:
        writer = writer.option("path", f"{location.rstrip('/')}/{namespace}/{name}")
    table = f"`{namespace}`.`{name}`"
    writer.saveAsTable(table)
    return table


def publish_view(spark: SparkSession, namespace: str, name: str, select_sql: str) -> str:
    """Create or replace the persistent view ``namespace.name`` as ``select_sql``."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    view = f"`{namespace}`.`{name}`"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {select_sql}")
    return view


def write_headed_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as headed CSV parts (minimal quoting), written in parallel."""
    df.write.mode("overwrite").options(**MINIMAL_QUOTING_CSV).csv(path)
