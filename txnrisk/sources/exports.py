"""Read and write payment exports: comma-separated files with a duplicate `Account` header.

Individual fields are never quoted, but the *wrapped* dialect quotes each whole line. Fields are
parsed by position to distinguish the two accounts. Files are read as text and split in Spark,
because the CSV reader would treat quotes as syntax and accept values such as "1e3" as an exact
amount.

Throughout this module, `sep` is the field delimiter.

An export is either a single file or an `export=<name>` partition folder of part files. Names may
exceed file system limits on length or characters, so restored exports are stored under a digest,
with an adjacent manifest mapping digests to the original names. Spark ignores files whose name
starts with "_" or ".", so upload under such a name and then rename.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.fields import (
    NUMBER_PATTERN,
    DECIMAL_AMOUNT_PATTERN,
    UNSIGNED_INT_PATTERN,
    decode_account,
    matches,
    parse_number,
)
from txnrisk.operators.joins import lookup_join
from txnrisk.schema import (
    ACCOUNTS,
    AMOUNTS,
    BANKS,
    RECORD_COLUMNS,
    RECORD_TYPES,
    record_schema,
)
from txnrisk.sources.tables import file_stream
from txnrisk.storage.folders import list_names

FIRST_HEADER_FIELD = "Timestamp"

VALID_SCHEMA = f"file_name string, {record_schema()}"
REJECTED_SCHEMA = "file_name string, line_text string, reason string"

_PARTS_PREFIX = "export="
_MANIFEST = "_manifest/names"

# Split on line feeds only, so that quarantined lines keep their carriage returns.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Field validation rules as (reason, columns, pattern), in evaluation order.
_FIELD_RULES = (
    ("bank", BANKS, UNSIGNED_INT_PATTERN),
    ("amount", AMOUNTS, DECIMAL_AMOUNT_PATTERN),
    ("label", ("is_laundering",), "[01]"),
)
_FIELD_PATTERNS = {
    name: pattern for _, columns, pattern in _FIELD_RULES for name in columns
}


def read_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read exports from files or folders as rows of `line_text`."""
    return _read_stored_lines(spark, paths).select("line_text")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read exports from files or folders as rows of `file_name` and `line_text`."""
    return resolve_file_names(_read_stored_lines(spark, paths), paths)


def resolve_file_names(df: DataFrame, paths: str | Sequence[str]) -> DataFrame:
    """Replace digests in `file_name` with the original names from the manifests under `paths`."""
    spark = df.sparkSession
    manifests = [f"{path}/{_MANIFEST}" for path in _as_list(paths)]
    if not (manifests := [folder for folder in manifests if list_names(spark, folder)]):
        return df
    names = (
        spark.read.schema("file_name string, real_name string")
        .parquet(*manifests)
        .distinct()
    )
    joined = lookup_join(df, names, "file_name")
    return joined.withColumn("file_name", F.coalesce("real_name", "file_name")).select(
        df.columns
    )


def stream_lines(spark: SparkSession, inbox: str) -> DataFrame:
    """Watch a folder for exports and stream them as rows of `file_name` and `line_text`.

    Restored exports are named by digest; apply `resolve_file_names` to each micro-batch.
    """
    return _with_file_name(file_stream(spark).options(**_TEXT_OPTIONS).text(inbox))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append archived lines to a folder as export files, preserving their content.

    Each task writes its own part file, so a large export needs no shuffle and is not bottlenecked
    on a single task. Line order is not preserved; no reader in this module depends on it.
    """
    _add_to_manifest(lines, folder)
    _key_by_export(lines).write.mode("append").partitionBy("export").text(
        folder, lineSep="\n"
    )


def write_line_stream(lines: DataFrame, folder: str, checkpoint: str) -> None:
    """Streaming version of `write_lines` that writes only the lines added since the last call."""
    writer = (
        _key_by_export(lines)
        .writeStream.trigger(availableNow=True)
        .partitionBy("export")
    )
    writer.start(
        folder, "text", lineSep="\n", checkpointLocation=checkpoint
    ).awaitTermination()
    manifest_writer = lines.select("file_name").writeStream.trigger(availableNow=True)
    manifest_writer = manifest_writer.foreachBatch(
        lambda batch, _: _add_to_manifest(batch, folder)
    )
    manifest_writer.start(checkpointLocation=f"{checkpoint}_names").awaitTermination()


def export_location(file_uri: Column) -> Column:
    """Return the export's URI: the parent folder for a part file, otherwise the file itself."""
    is_part_file = F.substring_index(file_uri, "/", -2).startswith(_PARTS_PREFIX)
    return F.when(is_part_file, F.regexp_replace(file_uri, "/[^/]*$", "")).otherwise(
        file_uri
    )


def export_name(file_uri: Column) -> Column:
    """Extract the stored export name from the URI of a single-file export or a part file."""
    tail = F.substring_index(file_uri, "/", -2)
    partition_value = F.substr(
        F.substring_index(tail, "/", 1), F.lit(len(_PARTS_PREFIX) + 1)
    )
    file_name = F.substring_index(tail, "/", -1)
    encoded_name = F.when(tail.startswith(_PARTS_PREFIX), partition_value).otherwise(
        file_name
    )
    # Escape "+", which is literal in a URI, so that it is not decoded as a space.
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def extract_record_lines(
    lines: DataFrame, wrapped: bool = False, sep: str = ","
) -> DataFrame:
    """Add `record_text` using `clean_line_text`, and drop blank lines and headers."""
    records = lines.withColumn("record_text", clean_line_text(wrapped))
    text = F.col("record_text")
    return records.filter((text != "") & ~text.startswith(FIRST_HEADER_FIELD + sep))


def clean_line_text(wrapped: bool = False) -> Column:
    """Strip one trailing CR from `line_text` and, if `wrapped`, one pair of enclosing quotes."""
    end = r"octet_length(line_text) - int(endswith(line_text, '\r'))"
    offset = "0"
    if wrapped:
        has_closing_quote = (
            r"""(endswith(line_text, '"') OR endswith(line_text, '"\r'))"""
        )
        offset = f"""int(startswith(line_text, '"') AND {has_closing_quote} AND {end} >= 2)"""
    # Slicing by byte is a plain copy, whereas slicing by character scans the whole line.
    return F.expr(
        f"string(substring(binary(line_text), 1 + {offset}, {end} - 2 * {offset}))"
    )


def has_all_fields(sep: str = ",") -> Column:
    """Check that `record_text` has exactly eleven fields, regardless of their content."""
    sep_regex = _sep_pattern(sep)
    return matches(
        F.col("record_text"),
        sep_regex.join(f"[^{sep_regex}]*+" for _ in RECORD_COLUMNS),
    )


def is_valid(sep: str = ",") -> Column:
    """Check that `record_text` matches the declared schema, which disallows empty fields."""
    sep_regex = _sep_pattern(sep)
    field_patterns = [
        _FIELD_PATTERNS.get(name, f'[^{sep_regex}"]++') for name in RECORD_COLUMNS
    ]
    return matches(F.col("record_text"), sep_regex.join(field_patterns))


def parse_valid_records(records: DataFrame, sep: str = ",") -> DataFrame:
    """Parse valid rows from `extract_record_lines` into typed columns, keeping any `file_name`."""
    typed_cols = [
        _field(name).try_cast(dtype).alias(name) for name, dtype in RECORD_TYPES.items()
    ]
    metadata_cols = [name for name in records.columns if name == "file_name"]
    return _with_fields(records.filter(is_valid(sep)), sep).select(
        *metadata_cols, *typed_cols
    )


def rejected_records(records: DataFrame, sep: str = ",") -> DataFrame:
    """Return invalid rows from `extract_record_lines`, with the first failed rule as `reason`."""
    reason = (
        F.when(F.size("_fields") != len(RECORD_COLUMNS), "field_count")
        .when(F.col("record_text").contains('"'), "quote")
        .when(F.array_contains("_fields", ""), "empty_field")
    )
    for rule, columns, pattern in _FIELD_RULES:
        for name in columns:
            reason = reason.when(~matches(_field(name), pattern), rule)
    rejected = _with_fields(records.filter(~is_valid(sep)), sep)
    return rejected.withColumn("reason", reason).drop("_fields", "record_text")


def parse_records_leniently(
    records: DataFrame, sep: str = ",", raw: Sequence[str] = ()
) -> DataFrame:
    """Parse all eleven-field rows from `extract_record_lines`, setting unparseable values to null.

    Accounts are decoded from hex. Amounts are doubles, so scientific notation and more than two
    decimal places are accepted. Fields listed in `raw` are also returned unparsed as `<name>_text`.
    """

    def parse_field(name: str) -> Column:
        if name in ACCOUNTS:
            return decode_account(_field(name))
        if name in AMOUNTS:
            return parse_number(_field(name), NUMBER_PATTERN, "double")
        if RECORD_TYPES[name] == "int":
            return parse_number(_field(name), UNSIGNED_INT_PATTERN, "int")
        return F.nullif(_field(name), F.lit(""))

    complete = _with_fields(records.filter(has_all_fields(sep)), sep)
    raw_cols = [_field(name).alias(f"{name}_text") for name in raw]
    return complete.select(
        *[parse_field(name).alias(name) for name in RECORD_COLUMNS], *raw_cols
    )


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _read_stored_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return _with_file_name(spark.read.options(**_TEXT_OPTIONS).text(_as_list(paths)))


def _sep_pattern(sep: str) -> str:
    """Validate the delimiter and escape it for use in a regular expression."""
    if len(sep) != 1 or sep.isalnum() or sep in '"+-.\r\n':
        raise ValueError(f"{sep!r} cannot stand between the fields of an export")
    return rf"\x{{{ord(sep):x}}}"


def _file_name_digest() -> Column:
    return F.sha2("file_name", 256)


def _add_to_manifest(lines: DataFrame, folder: str) -> None:
    names = lines.select("file_name").distinct()
    entries = names.select(
        _file_name_digest().alias("file_name"), F.col("file_name").alias("real_name")
    )
    entries.write.parquet(f"{folder}/{_MANIFEST}", "append")


def _key_by_export(lines: DataFrame) -> DataFrame:
    # Readers strip a byte order mark at the start of a file, so prepend a blank line to keep it.
    text_sql = r"IF(startswith(line_text, '\uFEFF'), '\n' || line_text, line_text)"
    return lines.select(
        _file_name_digest().alias("export"), F.expr(text_sql).alias("line_text")
    )


def _with_file_name(df: DataFrame) -> DataFrame:
    name = export_name(F.col("_metadata.file_path"))
    return df.select(name.alias("file_name"), F.col("value").alias("line_text"))


def _with_fields(records: DataFrame, sep: str) -> DataFrame:
    # Exploding a single-element array blocks predicate pushdown below the split, where every
    # field reference would split the line again.
    # A backslash-escaped delimiter takes the literal split fast path, avoiding regex overhead.
    return records.withColumn(
        "_fields", F.explode(F.array(F.split("record_text", "\\" + sep)))
    )


def _field(name: str) -> Column:
    return F.get("_fields", RECORD_COLUMNS.index(name))
