"""Read raw files as input tables: CSV exports, delivered sales files and JSON log files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from tillcast.errors import InvalidInputError
from tillcast.operators.ranking import with_running_total
from tillcast.sources.inputs import InputTable
from tillcast.workspace import materialize, materialize_small

# CSV header aliases, accepted in addition to each column's own name (case-insensitive).
EXPORT_HEADERS = {
    "scoring_id": "Id",
    "store_id": "Store",
    "day_of_week": "DayOfWeek",
    "sale_date": "Date",
    "sales_amount": "Sales",
    "is_open": "Open",
    "state_holiday": "StateHoliday",
    "school_holiday": "SchoolHoliday",
    "store_type": "StoreType",
    "competition_distance": "CompetitionDistance",
    "competition_since_month": "CompetitionOpenSinceMonth",
    "competition_since_year": "CompetitionOpenSinceYear",
    "date_text": "date",
    "shop": "store",
    "units_sold": "num_sold",
}

_REQUIRED_COLUMNS = ("scoring_id", "store_id", "sale_date", "date_text", "country")
_GENERATED_ID_COLUMNS = ("row_id", "entry_id", "scenario_id", "request_id")


def read_export(
    spark: SparkSession, source: str, table: InputTable, multi_line: bool = False
) -> DataFrame:
    """Read a CSV export (one or more files with the same header) into the schema of `table`.

    Columns are matched by header. Unknown columns are ignored and missing optional ones are null,
    except that row ids are generated in path and line order, and `received_at` defaults to the
    file's modification time. A value that cannot be cast to its type fails the job. With
    `multi_line`, quoted values may contain newlines, but each file is then read by a single task.
    """
    raw_df = spark.read.csv(
        source,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=multi_line,
    )
    headers = {header.casefold(): header for header in raw_df.columns}

    def find_header(name: str) -> str | None:
        return headers.get(name) or headers.get(
            EXPORT_HEADERS.get(name, name).casefold()
        )

    def resolve_column(field: StructField) -> Column:
        name, header = field.name, find_header(field.name)
        if header and isinstance(field.dataType, IntegralType):
            # Integer columns that contain nulls are exported as floats, e.g. 9.0 and 2008.0.
            text = raw_df[header]
            return F.when(
                text.endswith(".0"), F.left(text, F.length(text) - 2)
            ).otherwise(text)
        if header:
            return raw_df[header]
        if name in _REQUIRED_COLUMNS:
            raise InvalidInputError(f"{source} has no column for {name}")
        return _file_time() if name == "received_at" else F.lit(None)

    schema = StructType.fromDDL(table.schema)
    columns = [
        resolve_column(field).cast(field.dataType).alias(field.name) for field in schema
    ]
    missing_ids = [
        name
        for name in schema.names
        if name in _GENERATED_ID_COLUMNS and not find_header(name)
    ]
    if not missing_ids:
        return raw_df.select(columns)
    numbered = _with_line_numbers(raw_df, columns, per_file=False)
    return numbered.withColumns(dict.fromkeys(missing_ids, F.col("line_no"))).select(
        schema.names
    )


def read_delivered_files(spark: SparkSession, source: str) -> DataFrame:
    """Read every raw line of the delivered files into the `sales_file_lines` schema."""
    columns = [
        _file_id().alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
        _file_time().alias("received_at"),
    ]
    lines = _with_line_numbers(spark.read.text(source), columns, per_file=True)
    line_no = F.col("line_no").cast("int")
    return lines.select("file_id", "file_name", line_no, "line_text", "received_at")


def read_log_files(spark: SparkSession, source: str) -> DataFrame:
    """Read each run log file as one unparsed row in the `experiment_logs` schema.

    Log files grow by appending, so the id hashes only the path and stays stable across appends.
    """
    path = F.col("_metadata.file_path")
    return spark.read.text(source, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64(path).alias("log_id"),
        path.alias("log_path"),
        F.col("value").alias("log_text"),
    )


def _with_line_numbers(
    scan: DataFrame, columns: list[Column], per_file: bool
) -> DataFrame:
    """Select `columns` and add a 1-based `line_no`, per file or across all files in path order.

    A large file is read in blocks by many tasks. Each task numbers its own rows, and offsets from
    the cumulative block row counts convert those to line numbers, so no task needs a whole file.
    """
    block = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block")
    lines = materialize(
        scan.select(*columns, block, F.monotonically_increasing_id().alias("position"))
    )
    blocks = lines.groupBy("block").agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    blocks = materialize_small(
        blocks.withColumn("file", F.col("block.file_path") if per_file else F.lit(""))
    )
    block_ends = with_running_total(
        blocks, ["file"], "block", F.col("size"), blocks.count()
    )
    offsets = block_ends.select(
        "block", (F.col("running_total") - F.col("last")).alias("shift")
    )
    return lines.join(offsets, "block").withColumn(
        "line_no", F.col("position") + F.col("shift")
    )


def _file_id() -> Column:
    """Hash the file path and modification time, so a redelivered file gets a new id."""
    return F.xxhash64("_metadata.file_path", "_metadata.file_modification_time")


def _file_time() -> Column:
    local_time = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return F.convert_timezone(None, F.lit("UTC"), local_time)
