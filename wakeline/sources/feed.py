"""Reading the raw position feed and the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.schemas import CURATED_SCHEMA, FEED_COLUMNS, RAW_FEED_SCHEMA, REJECTS_SCHEMA


class SchemaMismatch(ValueError):
    """A declared column is absent or has a type that cannot be read as declared."""


_NUMBER_TYPES = (T.FloatType, T.DoubleType, T.ByteType, T.ShortType, T.IntegerType)
_TIME_TYPES = _NUMBER_TYPES + (T.LongType,)


def _compatible(declared: T.DataType, actual: T.DataType) -> bool:
    if isinstance(declared, T.StringType):
        return isinstance(actual, (T.StringType, T.VarcharType, T.CharType))
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(actual, (T.TimestampNTZType, T.TimestampType))
    if isinstance(declared, T.DoubleType):
        return isinstance(actual, _TIME_TYPES)
    if isinstance(declared, T.FloatType):
        return isinstance(actual, _NUMBER_TYPES)
    return actual == declared


def validate_feed_schema(actual: T.StructType, declared: T.StructType = RAW_FEED_SCHEMA) -> None:
    """Raises SchemaMismatch if a declared column is missing or mistyped; extra columns are fine."""
    by_name = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name}")
        elif not _compatible(f.dataType, by_name[f.name]):
            problems.append(f"column {f.name} is {by_name[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def conform_feed(df: DataFrame) -> DataFrame:
    """Selects the six feed columns with floats widened exactly to double; values are unchanged."""
    validate_feed_schema(df.schema)
    return df.select(
        F.col("ship_name").cast("string").alias("ship_name"),
        *[F.col(c).cast("double").alias(c) for c in FEED_COLUMNS[1:]],
    )


# What Spark puts into the rows of a file that lacks a column, so that such files are noticed.
_ABSENT = {"string": "'(column absent from file)'", "float": "CAST(-1.5E30 AS FLOAT)", "double": "-1.5E300D"}


def marking_absent(schema: T.StructType) -> T.StructType:
    """The schema with a marker as default for columns that a file does not have."""
    fields = []
    for f in schema.fields:
        marker = _ABSENT.get(f.dataType.simpleString())
        meta = {"CURRENT_DEFAULT": marker, "EXISTS_DEFAULT": marker} if marker and f.name in FEED_COLUMNS else f.metadata
        fields.append(T.StructField(f.name, f.dataType, True, meta))
    return T.StructType(fields)


def refuse_absent(df: DataFrame) -> DataFrame:
    """Fails when a row comes from a file without one of its columns (see ``marking_absent``)."""
    checked = {}
    for name, kind in df.dtypes:
        if name in FEED_COLUMNS and kind in _ABSENT:
            error = F.raise_error(F.lit(f"a file of the feed has no column {name}")).cast(kind)
            checked[name] = F.when(F.col(name) == F.expr(_ABSENT[kind]), error).otherwise(F.col(name))
    return df.withColumns(checked)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Reads a raw feed (Parquet) and checks its declared schema.

    A column that is missing or mistyped in the feed's schema fails the call; one that only some of the files
    lack fails the query that reads it, instead of turning into NULLs. Only the six declared
    columns are scanned.
    """
    schema = spark.read.parquet(path).schema
    validate_feed_schema(schema)
    return conform_feed(refuse_absent(spark.read.schema(marking_absent(schema)).parquet(path)))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    validate_feed_schema(df.schema, schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Reads a curated positions table with its fixed schema."""
    return _conform(spark.read.parquet(path), CURATED_SCHEMA)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Reads a reject log with its fixed schema."""
    return _conform(spark.read.parquet(path), REJECTS_SCHEMA)


def sample_rows(df: DataFrame, n: int = 50_000, seed: int = 42, oversample: float = 3.0) -> DataFrame:
    """Uniform sample of ``min(n, rows)`` rows without replacement, repeatable for a fixed seed.

    Every row gets a key, a seeded hash of its file and its place there (rows that come from no file: of
    their values), so the sample does not depend on how files are split; the ``n`` smallest keys win. A plain top-``n`` would send
    ``n`` candidates from every partition to one task, so rows are first kept only when their key is
    below ``f = oversample * n / rows``; whenever at least ``n`` rows pass, the ``n`` smallest keys
    are the same rows as without the filter, so the sample is unchanged. Otherwise (very unlikely)
    the unfiltered top-``n`` is used.
    """
    try:
        key = F.xxhash64(F.lit(seed), df["_metadata.file_path"], df["_metadata.row_index"])
        keyed = df.withColumn("_sample_key", key)
    except AnalysisException:
        keyed = df.withColumn("_sample_key", F.xxhash64(F.lit(seed), *df.columns))
    keyed = keyed.withColumn("_sample_key", F.shiftrightunsigned("_sample_key", 11) / 2.0**53)
    total = df.count()
    if total > n:
        cut = min(1.0, oversample * n / total)
        candidates = keyed.filter(F.col("_sample_key") < cut)
        if cut < 1.0 and candidates.count() >= n:
            keyed = candidates
    return keyed.orderBy("_sample_key").limit(n).drop("_sample_key")
