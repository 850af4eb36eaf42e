"""Broker records (``topic, partition, offset, timestamp, key, value``) as batch or streaming DataFrames.

The same shape comes from a Kafka source or from landed record files, so every downstream transform
works on either. Landed files are read as a file stream: each new file is picked up once, and the
checkpoint remembers which files were processed, so a restart neither skips nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def record_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker-shaped records landed as Parquet files under ``folder``, read as a stream."""
    reader = (spark.readStream.schema(schemas.STREAM_MESSAGES)
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def record_table_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """A landed record table read as a stream, whether it is one Parquet file or a folder of part files.

    A file source only takes folders, so a single file is read through its parent folder and its name.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return record_stream(spark, table_path)
    return record_stream(spark, path.getParent().toString(), path.getName())


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Subscribe to one Kafka topic as a stream of broker records (needs the Kafka connector on the classpath).

    ``max_offsets_per_trigger`` caps how many records one micro-batch takes, so catching up on a large
    backlog runs as a series of bounded batches (nothing is skipped). ``failOnDataLoss`` stays at its
    default so a retention gap stops the job instead of silently skipping records.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")
