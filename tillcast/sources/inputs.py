"""Input tables and their declared schemas.

Each table is stored in the data folder as `<name>.parquet`, either one file or a folder of files.
"""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.errors import InvalidInputError, MissingInputError, UnknownDataSetError
from tillcast.functions.numbers import nan_as_null
from tillcast.sources import files


@dataclass(frozen=True)
class InputTable:
    """A Parquet input table. NaN in `nan_columns` marks a missing value and is read as null."""

    name: str
    schema: str
    nan_columns: tuple[str, ...] = ()

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the table exists in `data_dir`."""
        return files.exists(spark, self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return self._tidy(
            spark.read.schema(self.schema).parquet(self._pattern(spark, data_dir))
        )

    def stream(
        self,
        spark: SparkSession,
        data_dir: str,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        """Read the table as a streaming DataFrame that also picks up newly added files."""
        pattern = self._pattern(spark, data_dir)
        if not files.is_folder(spark, self.path(data_dir)):
            # The streaming file source accepts a folder or a glob, but not a single file path.
            pattern = pattern.removesuffix("parquet") + "{parquet}"
        reader = spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._tidy(reader.parquet(pattern))

    def check(self, spark: SparkSession, data_dir: str) -> None:
        """Raise if the table is unreadable or a declared column is missing or of the wrong type."""
        try:
            actual = dict(spark.read.parquet(self._pattern(spark, data_dir)).dtypes)
        except (Py4JJavaError, PySparkException) as error:
            raise InvalidInputError(
                f"{self.path(data_dir)} cannot be read as Parquet"
            ) from error
        expected = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.schema)
        }
        mismatches = [
            f"{column} should be {dtype} but is {actual.get(column, 'missing')}"
            for column, dtype in expected.items()
            if actual.get(column) != dtype
        ]
        if mismatches:
            raise InvalidInputError(f"{self.path(data_dir)}: {'; '.join(mismatches)}")

    def fingerprint(self, spark: SparkSession, data_dir: str) -> str:
        """Return a fingerprint for detecting changes to the table's files."""
        return files.fingerprint(spark, self._existing_path(spark, data_dir))

    def _existing_path(self, spark: SparkSession, data_dir: str) -> str:
        if not self.exists(spark, data_dir):
            raise MissingInputError(
                f"The table {self.name} is missing: {self.path(data_dir)}"
            )
        return self.path(data_dir)

    def _pattern(self, spark: SparkSession, data_dir: str) -> str:
        return files.escape_glob(self._existing_path(spark, data_dir))

    def _tidy(self, df: DataFrame) -> DataFrame:
        for column in self.nan_columns:
            df = df.withColumn(column, nan_as_null(F.col(column)))
        return df


DAILY_SALES = InputTable(
    "daily_sales",
    "row_id bigint, store_id bigint, day_of_week int, sale_date date, sales_amount bigint, "
    "customers int, is_open int, promo int, state_holiday string, school_holiday int, "
    "received_at timestamp_ntz",
)
STORE_PROFILES = InputTable(
    "store_profiles",
    "store_id bigint, store_type string, assortment string, competition_distance double, "
    "competition_since_month int, competition_since_year int",
    nan_columns=("competition_distance",),
)
SCORING_DAYS = InputTable(
    "scoring_days",
    "scoring_id bigint, store_id bigint, day_of_week int, sale_date date, is_open int, "
    "promo int, state_holiday string, school_holiday int",
)
SALES_FILE_LINES = InputTable(
    "sales_file_lines",
    "file_id bigint, file_name string, line_no int, line_text string, received_at timestamp_ntz",
)
FORECAST_REQUESTS = InputTable(
    "forecast_requests", "request_id bigint, received_at timestamp_ntz, body string"
)
LIVE_REQUESTS = InputTable("live_requests", FORECAST_REQUESTS.schema)
WHAT_IF_SCENARIOS = InputTable(
    "what_if_scenarios",
    "scenario_id bigint, store_id bigint, forecast_date date, promo_active boolean, "
    "schools_closed boolean, holiday_label string",
)
COUNTRY_SALES = InputTable(
    "country_sales",
    "entry_id bigint, date_text string, country string, shop string, product string, "
    "units_sold bigint",
)
COUNTRY_HOLIDAYS = InputTable(
    "country_holidays", "date_text string, country string, holiday string"
)
EXPERIMENT_LOGS = InputTable(
    "experiment_logs", "log_id bigint, log_path string, log_text string"
)

INPUT_TABLES = (
    DAILY_SALES,
    STORE_PROFILES,
    SCORING_DAYS,
    SALES_FILE_LINES,
    FORECAST_REQUESTS,
    LIVE_REQUESTS,
    WHAT_IF_SCENARIOS,
    COUNTRY_SALES,
    COUNTRY_HOLIDAYS,
    EXPERIMENT_LOGS,
)


def get_input_table(name: str) -> InputTable:
    """Look up an input table by name (case-insensitive)."""
    tables = {table.name: table for table in INPUT_TABLES}
    if name.casefold() not in tables:
        raise UnknownDataSetError(f"Unknown table {name!r}; known: {', '.join(tables)}")
    return tables[name.casefold()]
