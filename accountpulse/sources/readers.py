"""Readers for the base tables and the saved feature tables.

Every table is read with its fixed schema. A missing column or a changed type fails
the job instead of turning into a column of nulls, whichever file of the table it is
in: a CSV file's header line is checked as the file is read, Parquet files are checked
before by a job that reads little more than their footers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.sources import files, schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a column or stores it with another type."""


def table_path(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Locate table ``name`` inside ``data_dir``; returns (path, format).

    A table is a Parquet file or folder ``name.parquet`` or ``name``, or a CSV
    file or folder ``name.csv``, in any store that Spark can read.
    """
    base = data_dir.rstrip("/")
    for suffix, fmt in ((".parquet", "parquet"), ("", "parquet"), (".csv", "csv")):
        if files.exists(spark, f"{base}/{name}{suffix}"):
            return f"{base}/{name}{suffix}", fmt
    raise FileNotFoundError(f"no table {name!r} in {data_dir}")


def _compatible(stored: T.DataType, wanted: T.DataType) -> bool:
    if stored == wanted:
        return True
    # a timestamp without zone holds the same instants when the session is UTC
    return isinstance(wanted, T.TimestampType) and isinstance(stored, T.TimestampNTZType)


def check_schema(stored: T.StructType, wanted: T.StructType, what: str) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in wanted.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif not _compatible(found[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def _as_declared(c: str, t: T.DataType) -> Column:
    """Column ``c`` with its declared type; a NaN double becomes null."""
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(F.col(c)), F.lit(None).cast(t)).otherwise(F.col(c)).alias(c)
    return F.col(c).cast(t).alias(c) if isinstance(t, T.TimestampType) else F.col(c)


# CSV as this library writes it: quotes are doubled inside quoted text, which may hold line
# breaks and outer spaces. An empty field is null, a quoted one empty text.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# Stands for an empty field while reading; text can't be equal to it.
_NO_VALUE = "\x00"

# Values beyond all real ones, as Spark SQL, by type. Where a Parquet file lacks a column, its rows
# show this value if the schema names it as the column's default.
_ABSENT = {
    T.StringType(): "'\U0010ffff column is absent'",
    T.LongType(): "-9223372036854775807L",
    T.IntegerType(): "-2147483647",
    T.DoubleType(): "-1.7976931348623157E308D",
    T.DateType(): "DATE'9999-12-30'",
    T.TimestampType(): "TIMESTAMP'9999-12-30 00:00:00'",
}


def absent_columns(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Columns of ``schema`` that some Parquet file in ``path`` lacks; the first such file found tells.

    The statistics in the footers of complete files rule the searched values out,
    so that only files without a column are read.
    """
    marked = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": _ABSENT[f.dataType]}) for f in schema.fields])
    absent = {f.name: F.col(f.name) == F.expr(_ABSENT[f.dataType]) for f in schema.fields}
    any_absent = F.lit(False)
    for condition in absent.values():
        any_absent = any_absent | condition
    found = spark.read.schema(marked).parquet(path).where(any_absent).select(*[c.alias(n) for n, c in absent.items()]).first()
    return [n for n in absent if found[n]] if found else []


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with ``schema``: checked, in schema order, NaN as null."""
    if fmt == "parquet":
        check_schema(spark.read.parquet(path).schema, schema, path)
        if not files.is_file(spark, path) and (absent := absent_columns(spark, path, schema)):
            raise SchemaMismatch(f"{path}: a file lacks {', '.join(absent)}")
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        reader = spark.read.options(**CSV_OPTIONS).option("nullValue", _NO_VALUE)
        header = reader.csv(path).schema
        check_schema(
            T.StructType([T.StructField(f.name, T.StringType()) for f in header.fields]),
            T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]),
            path,
        )
        # Only free text holds line breaks; files without it can be split over tasks.
        free_text = any(f.dataType == T.StringType() and f.name != "company_id" for f in schema.fields)
        df = reader.schema(schema).options(enforceSchema=False, mode="FAILFAST", multiLine=free_text).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df.select([_as_declared(f.name, f.dataType) for f in schema.fields])


def read_named(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    path, fmt = table_path(spark, data_dir, name)
    return read_table(spark, path, schema, fmt)


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account table: one row per account, dates parsed, values as stored."""
    return read_named(spark, data_dir, "companies", schemas.COMPANIES)


def read_monthly(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """One of the monthly fact tables (usage, support or billing), as stored."""
    table = kind if kind.endswith("_monthly") else f"{kind}_monthly"
    return read_named(spark, data_dir, table, schemas.FACT_TABLES[table])


def read_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "churn_events", schemas.CHURN_EVENTS)


def read_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "rate_card", schemas.RATE_CARD)


def read_features(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a saved per-account health table back with its schema.

    A CSV copy may hold ``churn_month`` as text where an active account was
    written as ``0`` or left empty; both read as null.
    """
    if fmt == "parquet":
        return read_table(spark, path, schemas.FEATURES_HEALTH, "parquet")
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if f.name == "churn_month" else f.dataType, True)
            for f in schemas.FEATURES_HEALTH.fields
        ]
    )
    df = read_table(spark, path, text_schema, "csv")
    return df.withColumn("churn_month", F.expr("try_cast(nullif(trim(churn_month), '') AS DATE)"))


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a glob.

    The file source needs a folder as its base path; a one-character class
    (``name.parque[t]``) matches the same file while keeping its folder as base.
    """
    if files.is_file(spark, path):
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", max_files: int | None = None
) -> DataFrame:
    """A stream of deliveries of one table, with its fixed schema and NaN as null.

    CSV lines that don't fit the schema stop the stream; ``read_csv_lines`` keeps them instead.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    source = stream_source(spark, path)
    if fmt == "csv":
        df = reader.options(**CSV_OPTIONS, nullValue=_NO_VALUE, enforceSchema=False, mode="FAILFAST").csv(source)
    else:
        df = reader.parquet(source)
    return df.select([_as_declared(f.name, f.dataType) for f in schema.fields])


REJECTED = "rejected_line"


def read_csv_lines(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of CSV lines: the columns of ``schema`` and ``rejected_line``.

    A line with a field that doesn't parse as its column's type, or with too many or
    too few fields, is in ``rejected_line`` as it was delivered; what could be parsed
    of it stands in the other columns. Read all columns, or lines are not parsed whole.
    """
    reader = spark.readStream.schema(T.StructType([*schema.fields, T.StructField(REJECTED, T.StringType())]))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    options = {"nullValue": _NO_VALUE, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": REJECTED}
    return reader.options(**CSV_OPTIONS, **options).csv(stream_source(spark, path))
