"""Dense surrogate keys: 1, 2, ..., N in a given order, computed in parallel.

A global ``row_number()`` without a partition would pull every row into one task. Instead the rows are
range-partitioned on the full sort key (Spark samples the keys, so a hot leading value is split across
partitions by the later keys), sorted inside each partition, and numbered there. Each partition's offset
is the number of rows in the partitions before it: a table with one row per partition, small by
construction, which is broadcast back. The range-partitioned rows are checkpointed first so the counts
and the numbering see exactly the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

# monotonically_increasing_id keeps the row's position inside its partition in the low 33 bits.
_POSITION_BITS = 33


def dense_row_numbers(df: DataFrame, order_by: list[Column], column_name: str = "row_num", start: int = 1,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``column_name`` numbering the rows ``start``, ``start + 1``, ... in ``order_by`` order, with no gaps."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.withColumn("_row_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    part_of = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    counts = tagged.groupBy(part_of.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_row_tag").bitwiseAND((1 << _POSITION_BITS) - 1)
    numbered = (tagged.withColumn("_part", part_of)
                .join(F.broadcast(offsets), "_part")
                .withColumn(column_name, (F.col("_offset") + position + F.lit(start)).cast("bigint")))
    return numbered.drop("_part", "_offset", "_row_tag")
