"""Sale-record CSV sources.

Published sale files are headerless CSV with sixteen positional columns, all
kept as strings: prices and dates are cleaned later, by the operators that need
them, so a malformed value never fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# The sixteen columns of a sale record, in file order.
SALES_COLUMNS = (
    "transaction_id",
    "price",
    "date_of_transfer",
    "postcode",
    "property_type",
    "old_new",
    "duration",
    "paon",
    "saon",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "ppd_category_type",
    "record_status",
)

SALES_SCHEMA = StructType([StructField(name, StringType(), True) for name in SALES_COLUMNS])

# Values are taken exactly as written: surrounding blanks are data (they make
# county spellings differ), so the reader must not trim them.
_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # A quote inside a quoted value is written twice, and a backslash is an
    # ordinary character. A line break always ends a record, so that large
    # files can be split between tasks.
    "escape": '"',
    "multiLine": "false",
}

# Files count as new however old their timestamp is; by default a stream
# passes over files a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"


def scan_sales_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Read headerless sale CSV into the 16 declared string columns.

    ``uri`` goes unchanged to Hadoop's file-system layer, so local paths, globs
    and object-store URIs all work. The schema is declared, so nothing is
    inferred and no extra pass over the files is made. A short record is padded
    with nulls; extra fields are dropped.
    """
    return (
        spark.read.schema(SALES_SCHEMA)
        .options(header="false", enforceSchema="true", **_CSV_OPTIONS)
        .csv(uri)
    )


def scan_csv_with_header(spark: SparkSession, pattern: str) -> DataFrame:
    """Read every CSV file matched by ``pattern`` as one table.

    Column names come from the header line and every column is a string
    (no inference), so files from different years union without a type clash.
    Every file's header is checked against the first one, so a file with its
    columns in another order fails the read instead of shifting values.
    """
    return (
        spark.read.options(header="true", inferSchema="false", enforceSchema="false", **_CSV_OPTIONS)
        .csv(pattern)
    )


def stream_sales_csv(spark: SparkSession, uri: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Headerless sale CSV files arriving in folder ``uri``, as a stream with the
    16 declared string columns. Each file is read once."""
    reader = (
        spark.readStream.schema(SALES_SCHEMA)
        .options(header="false", enforceSchema="true", maxFileAge=MAX_FILE_AGE, **_CSV_OPTIONS)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(uri)


# Reference query in DuckDB SQL over a ``price_paid`` view: the records as a
# CSV round trip returns them, empty strings read as null.
SALES_ROWS_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in SALES_COLUMNS) + " FROM price_paid"
