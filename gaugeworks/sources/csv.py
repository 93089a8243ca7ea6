"""Readers for UTF-8 CSV files with a header row."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, nullif, raise_error, when
from pyspark.sql.types import StructField, StructType

from gaugeworks.schemas import SchemaMismatch

# RFC 4180 quoting, preserving leading and trailing whitespace. Exports use the same dialect.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_with_inferred_schema(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read CSV, inferring the schema from all rows.

    Inference drops leading zeros from codes, so prefer :func:`read_with_schema` for known tables.
    """
    return _csv_reader(spark).csv(path, inferSchema=True, lineSep=line_sep)


def read_with_schema(
    spark: SparkSession, path: str | list[str], schema: str, line_sep: str | None = None
) -> DataFrame:
    """Read every CSV file under ``path``, matching columns to ``schema`` by position.

    The read fails if the header order differs or a value cannot be parsed as its column's type.
    """
    reader = _csv_reader(spark).schema(schema)
    return reader.csv(path, enforceSchema=False, mode="FAILFAST", lineSep=line_sep)


def read_by_name(
    spark: SparkSession,
    path: str,
    schema: str,
    required_columns: Collection[str],
    line_sep: str | None = None,
) -> DataFrame:
    """Read a user-supplied CSV, matching columns to ``schema`` by name and ignoring extra ones.

    Missing columns are filled with nulls unless listed in ``required_columns``. The read fails if
    a value cannot be cast to its column's type.
    """
    df = _csv_reader(spark).csv(
        path, enforceSchema=False, mode="FAILFAST", lineSep=line_sep
    )
    df = df.toDF(*(name.removeprefix("\N{BYTE ORDER MARK}") for name in df.columns))
    if missing := [name for name in required_columns if name not in df.columns]:
        raise SchemaMismatch(f"{path} has no column {' and no '.join(missing)}")

    def cast_field(field: StructField) -> Column:
        text = nullif(field.name, lit("")) if field.name in df.columns else lit(None)
        cast_error = raise_error(concat(lit(f"{path}: {field.name} cannot be "), text))
        value = when(
            text.isNotNull(), coalesce(text.try_cast(field.dataType), cast_error)
        )
        return value.alias(field.name)

    return df.select(*map(cast_field, StructType.fromDDL(schema)))


def _csv_reader(spark: SparkSession):
    return spark.read.options(
        **CSV_OPTIONS, multiLine="true", recursiveFileLookup="true"
    )
