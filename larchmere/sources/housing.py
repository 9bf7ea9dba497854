"""Numeric tables stored as CSV with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType


def scan_csv_inferred(spark: SparkSession, uri: str, sep: str = ",", sampling_ratio: float = 1.0) -> DataFrame:
    """Reads CSV with a header and infers column types from the data.

    An empty field is null and ``NaN`` is a not-a-number double. Inference takes
    an extra pass over the files (over a sample of rows when ``sampling_ratio``
    is below 1, at the risk of missing a rare value that needs a wider type);
    whole-number columns are widened to 64-bit integers so that a key column
    keeps one type as the table grows past the 32-bit range.
    """
    df = spark.read.options(
        header="true", inferSchema="true", sep=sep, nanValue="NaN", samplingRatio=str(sampling_ratio)
    ).csv(uri)
    return df.select(
        *[
            F.col(f.name).cast("long").alias(f.name)
            if isinstance(f.dataType, (ByteType, ShortType, IntegerType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# Reference query in DuckDB SQL over a ``housing`` view: the rows a CSV round
# trip returns.
HOUSING_ROWS_SQL = "SELECT * FROM housing"
