"""Class-name files: one name per line, the zero-based line number is the class id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def class_names_from_text(files: DataFrame, name_col: str = "name", body_col: str = "body") -> DataFrame:
    """``name, class_id, class_name`` from whole-file texts.

    Trailing line feeds are dropped, then the text is split on line feeds; no
    other trimming, so carriage returns and empty inner lines stay (an empty
    line is a class named ''). A text of only line feeds gives one empty name.
    """
    body = F.regexp_replace(F.col(body_col), r"\n+\z", "")
    return files.select(
        F.col(name_col).alias("name"),
        F.posexplode(F.split(body, "\n", -1)).alias("class_id", "class_name"),
    ).select("name", F.col("class_id").cast("int").alias("class_id"), "class_name")


def scan_class_names(spark: SparkSession, uri: str) -> DataFrame:
    """Class-name files at ``uri`` (a path or glob), each read whole."""
    files = spark.read.text(uri, wholetext=True).select(
        F.input_file_name().alias("name"), F.col("value").alias("body")
    )
    return class_names_from_text(files)


# Reference query in DuckDB SQL over a ``label_files`` view.
SCAN_CLASS_NAMES_SQL = r"""
SELECT name, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS class_id, unnest(parts) AS class_name
FROM (SELECT name, string_split(regexp_replace(body, '\n+$', ''), chr(10)) AS parts FROM label_files)
"""
