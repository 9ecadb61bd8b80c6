"""Lossless import and export of tables as CSV and JSON Lines files."""

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from tillflow.sources.scratch import materialize

FORMATS = ("csv", "json")

# The column that holds the raw text of a record that could not be parsed.
CORRUPT_RECORD_COLUMN = "raw_record"

_COMMON_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

_FORMAT_OPTIONS = {
    # RFC 4180: quotes are escaped by doubling, backslashes are literal, and quoted values may span lines.
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"allowSingleQuotes": "false"},
}


def _get_format_options(file_format: str) -> dict[str, str]:
    return _COMMON_OPTIONS | _FORMAT_OPTIONS[file_format]


def write_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write a DataFrame to a new folder. In CSV, null is an empty field and the empty string is `""`."""
    df.write.format(file_format).options(**_get_format_options(file_format)).save(path)


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str
) -> DataFrame:
    """Read files with an explicit schema, populating `CORRUPT_RECORD_COLUMN` for records that don't match it."""
    # Spark reads any field that equals `nullValue` as null, quoted or not. A random sentinel ensures that
    # only unquoted empty fields become null.
    options = _get_format_options(file_format) | {
        "nullValue": uuid4().hex,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    return (
        spark.read.format(file_format)
        .schema(f"{schema}, {CORRUPT_RECORD_COLUMN} string")
        .options(**options)
        .load(path)
    )


def split_corrupt_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and corrupt. Materialize the input first, as column pruning can hide parse errors."""
    is_corrupt = col(CORRUPT_RECORD_COLUMN).isNotNull()
    return records.where(~is_corrupt).drop(CORRUPT_RECORD_COLUMN), records.where(
        is_corrupt
    )


class FileLoad:
    """Loads records from files into a table without a staging copy.

    Writing `sound` (the valid records) also counts the corrupt ones. The write must use every column, or column
    pruning would hide some parse errors.
    """

    def __init__(self, records: DataFrame):
        self._records = records
        self._counts = Observation()
        self.sound, _ = split_corrupt_records(
            records.observe(self._counts, count(CORRUPT_RECORD_COLUMN).alias("damaged"))
        )

    def damaged(self) -> DataFrame:
        """Return the corrupt records, rereading the files only if there are any. Call this after writing `sound`."""
        _, corrupt_records = split_corrupt_records(self._records)
        return (
            materialize(corrupt_records)
            if self._counts.get["damaged"]
            else corrupt_records.limit(0)
        )
