"""Schema inference for CSV files."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.fields import NUMBER_PATTERN, INTEGER_PATTERN, matches
from txnrisk.operators.joins import lookup_join
from txnrisk.sources.exports import clean_line_text
from txnrisk.storage.intermediate import materialize

# Narrowest to widest: each type accepts all values of the preceding types.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def read_with_inferred_schema(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ",",
    **options: str | bool
) -> DataFrame:
    """Read CSV files with a header using Spark's schema inference, for data exploration.

    Duplicate column names are suffixed with their position: the sender is `Account2` and the
    receiver `Account4`. Inference scans the files twice and can mistake a hex account such as
    20001E430 for a number, so regular loads should use `txnrisk.sources.exports`. `options` are
    passed to Spark's CSV reader.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.options(**options).csv(
        paths, header=True, inferSchema=True, sep=sep
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's schema from all its records, returning one row per file and header field.

    `lines` must have `file_name`, `line_no` and `line_text`. A file's header is its first non-empty
    line; its records are the lines that differ from the header and have the same field count.
    """
    lines = lines.select(
        "file_name", "line_no", clean_line_text().alias("text")
    ).filter("text != ''")
    first_lines = lines.groupBy("file_name").agg(
        F.min_by("text", "line_no").alias("header")
    )
    headers = materialize(
        first_lines.withColumn("header_fields", F.size(F.split("header", ","))),
        "headers",
    )
    field_stats = (
        lookup_join(lines, headers, "file_name", "inner")
        .filter("text != header")
        .withColumn("fields", F.split("text", ","))
        .filter("size(fields) = header_fields")
        .select("file_name", F.posexplode("fields").alias("field_no", "value"))
        .groupBy("file_name", "field_no")
        .agg(
            F.max(_narrowest_type_index(F.col("value"))).alias("width"),
            F.count_if(F.col("value") == "").alias("empty_values"),
        )
    )
    inferred_type = F.get(F.lit(list(TYPE_WIDENING_ORDER)), F.col("width"))
    return (
        _header_fields(headers)
        .join(field_stats, ["file_name", "field_no"], "left")
        .select(
            "file_name",
            "field_no",
            "column_name",
            F.coalesce(inferred_type, F.lit("string")).alias("inferred_type"),
            F.coalesce("empty_values", F.lit(0)).alias("empty_values"),
        )
    )


def _header_fields(headers: DataFrame) -> DataFrame:
    """Return one row per header field, appending the position to case-insensitive duplicates."""
    fields = headers.select(
        "file_name", F.posexplode(F.split("header", ",")).alias("field_no", "name")
    )
    # Avoid `lower` for ASCII names: its first use in a JVM spends seconds loading Unicode tables.
    lowercase_name = F.when(
        matches(F.col("name"), r"\p{ASCII}*"),
        F.translate("name", ascii_uppercase, ascii_lowercase),
    ).otherwise(F.lower("name"))
    is_duplicate = (
        F.count("*").over(Window.partitionBy("file_name", lowercase_name)) > 1
    )
    suffixed = F.concat("name", F.col("field_no").cast("string"))
    return fields.withColumn(
        "column_name", F.when(is_duplicate, suffixed).otherwise(F.col("name"))
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the `TYPE_WIDENING_ORDER` index of the value's narrowest type, or null if empty."""
    integer_type_index = (
        F.when(value.try_cast("int").isNotNull(), 0)
        .when(value.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(value == "", None)
        .when(~matches(value, NUMBER_PATTERN), 3)
        .when(matches(value, INTEGER_PATTERN), integer_type_index)
        .otherwise(2)
    )
