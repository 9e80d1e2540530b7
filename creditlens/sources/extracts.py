"""Reading delivered text files with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.lineage import materialised
from creditlens.sources.landing import csv_options


def read_extract(spark: SparkSession, path: str, schema: T.StructType, footer: str = "Total") -> tuple[DataFrame, DataFrame]:
    """Rows of headed CSV files in the export's format, and apart from them the lines that don't fit ``schema``.

    Blank lines and footers (lines that start with ``footer``) are dropped. Every other bad line is kept as it was read
    (``line``) with its ``reason``: FIELDS if it has too few or too many, else VALUE. The files are parsed once.
    """
    whole = T.StructType([*schema.fields, T.StructField("_line", T.StringType())])
    rows = spark.read.schema(whole).options(**csv_options(), mode="PERMISSIVE", columnNameOfCorruptRecord="_line").csv(path)
    rows = materialised(rows)
    line = F.regexp_replace("_line", "[\\r\\n]+$", "")
    fields = F.size(F.split(F.regexp_replace(line, '"[^"]*"', ""), ",", -1))
    bad = rows.filter((F.trim(line) != "") & ~F.ltrim(line).startswith(footer))
    bad = bad.select(line.alias("line"), F.when(fields == len(schema), "VALUE").otherwise("FIELDS").alias("reason"))
    return rows.filter("_line is null").drop("_line"), bad
