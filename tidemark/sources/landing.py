"""Headed CSV files as delivered: per-store daily landing files and one-time dimension extracts.

Columns are matched by header name in every file, never by position, so files may order them differently.
Values stay text; typing happens in the validating load.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header names of the per-store landing files as delivered, and the landing column each one fills.
LANDING_HEADER = {
    "DateID": "date_id",
    "ProductID": "product_id",
    "StoreID": "store_id",
    "CustomerID": "customer_id",
    "QuantityOrderded": "quantity_orderded",
    "OrderAmount": "order_amount",
    "DiscountAmount": "discount_amount",
    "Shipping Cost": "shipping_cost",
    "TotalAmount": "total_amount",
}

# One field of a CSV line that starts with an extra comma: quoted, with doubled quotes inside, or plain.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of texts, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))
    return F.transform(fields, lambda field: F.when(
        field.rlike('^".*"$'), F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')))
        .otherwise(field))


def landing_lines(files: DataFrame) -> DataFrame:
    """The data lines of whole landing files as raw landing rows.

    ``files`` holds one file per row, its text in ``content``. The other columns stay, followed by ``line_no`` (the line in
    the file, from 1) and the nine landing fields as text. Each file's own header, its first line that is not blank, tells
    which field is which. Fields that a header or a line lacks are empty, other fields are ignored, and so are blank lines
    and a byte-order mark.
    """
    kept = [c for c in files.columns if c != "content"]
    lines = files.select(*kept, F.split(F.regexp_replace("content", "^\ufeff", ""), "\r?\n").alias("_lines"))
    header_at = F.array_position(F.transform("_lines", lambda line: line.rlike(r"\S")), True)
    headed = lines.withColumn("_header_at", header_at.cast("int"))
    headed = headed.withColumn("_header", csv_fields(F.get("_lines", F.col("_header_at") - 1)))
    places = F.array(*[F.array_position("_header", name).cast("int") - 1 for name in LANDING_HEADER])
    rows = (headed.select(*kept, "_header_at", places.alias("_places"), F.posexplode("_lines").alias("_at", "_line"))
            .where((F.col("_at") >= F.col("_header_at")) & F.col("_line").rlike(r"\S")))
    rows = rows.select(*kept, (F.col("_at") + 1).alias("line_no"), "_places", csv_fields(F.col("_line")).alias("_fields"))
    fields = [F.coalesce(F.get("_fields", F.get("_places", F.lit(i))), F.lit("")).alias(name)
              for i, name in enumerate(LANDING_HEADER.values())]
    return rows.select(*kept, "line_no", *fields)


def delivered_files(spark: SparkSession, folder: str, file_glob: str = "*.csv") -> DataFrame:
    """The landing files under ``folder``, subfolders included, one per row: ``delivery_id, file_name, delivered_at, content``.

    A file that is replaced under the same path is a new delivery, as its modification time differs.
    """
    files = spark.read.option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return files.select(
        F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias("delivery_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("delivered_at"), F.col("value").alias("content"))


def read_landing_files(spark: SparkSession, folder: str, file_glob: str = "*.csv") -> DataFrame:
    """All landing files under ``folder`` as raw landing rows: ``file_name, line_no`` and nine text fields."""
    return landing_lines(delivered_files(spark, folder, file_glob).select("file_name", "content"))


def _read_by_name(spark: SparkSession, path: str, file_glob: str, renames: dict[str, str]) -> DataFrame:
    # Spark takes the columns of all files of one read from the first header, so each file is read by itself.
    def read(file: str) -> DataFrame:
        df = (spark.read.option("header", "true").option("inferSchema", "false").option("multiLine", "true")
              .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false").csv(file))
        missing = [h for h in renames if h not in df.columns]
        if missing:
            raise ValueError(f"the header of {file} lacks columns {missing}; found {df.columns}")
        return df.select(*[F.col(f"`{h}`").alias(target) for h, target in renames.items()])

    files = spark.read.option("pathGlobFilter", file_glob).text(path).inputFiles()
    return reduce(DataFrame.unionByName, [read(unquote(file)) for file in sorted(files)])


def load_dimension_csv(spark: SparkSession, path: str, renames: dict[str, str], schema: str,
                       file_glob: str = "*.csv") -> DataFrame:
    """A one-time dimension extract conformed by header name to a declared schema.

    ``renames`` maps header names to column names; declared columns missing from the file are null, and
    values that do not convert to their declared type become null instead of failing the load.
    """
    raw = _read_by_name(spark, path, file_glob, renames)
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    cols = []
    for name, type_name in fields:
        if name in raw.columns:
            cols.append(F.col(name).try_cast(type_name).alias(name))
        else:
            cols.append(F.lit(None).cast(type_name).alias(name))
    return raw.select(*cols)
