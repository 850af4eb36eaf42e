"""Tables as they can be delivered: in part files, and with mistyped years."""

import datetime
import os

from tidemark.operators import warehouse
from tidemark.queries import streams


def test_stream_queries_read_a_folder_of_part_files(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/stream_messages.parquet").repartition(3).write.parquet(f"{scratch}/stream_messages.parquet")
    assert os.path.isdir(f"{scratch}/stream_messages.parquet")
    for query in (streams.url_window_counts, streams.log_level_running_counts):
        one, parts = (sorted(map(str, query(spark, folder).collect())) for folder in (sf001, scratch))
        assert one and one == parts


def test_order_dates_before_the_year_1000(spark):
    dates = {2240115: datetime.date(224, 1, 15), 20240229: datetime.date(2024, 2, 29), 10101: datetime.date(1, 1, 1)}
    rows = spark.createDataFrame([(key,) for key in [*dates, None]], "date_id int")
    found = {row.date_id: row.day for row in rows.withColumn("day", warehouse.order_date(rows)).collect()}
    assert found == dates | {None: None}
