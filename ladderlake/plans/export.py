"""Sinks for sharing warehouse tables: CSV for spreadsheets, JSON lines for other warehouses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect: header line; fields holding a comma, quote or line break are quoted,
# inner quotes doubled; an empty string is written as "" and NULL as nothing.
_CSV = {"header": "true", "quote": '"', "escape": '"', "escapeQuotes": "true",
        "emptyValue": '""', "nullValue": "", "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(table: DataFrame, format_id: str, path: str) -> None:
    """Writes the rows of one format, all columns in table order, as a CSV folder."""
    table.filter(F.col("format_id") == format_id).write.options(**_CSV).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads an export back: "" is an empty string and an empty field is NULL."""
    return (spark.read.schema(schema).options(**_CSV).option("multiLine", "true")
            .option("emptyValue", "").option("nullValue", "\u0000").csv(path))


def export_jsonl(table: DataFrame, path: str) -> None:
    """Writes one JSON object per row and line, every column present, NULL as null."""
    table.write.option("ignoreNullFields", "false").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
