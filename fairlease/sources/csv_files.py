"""Read and write UTF-8 CSV with headers: round-trippable exports and possibly malformed crawl files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    rtrim,
    when,
)
from pyspark.sql.types import DataType, StructType

from fairlease.functions.delimiters import CSV_RECORDS
from fairlease.functions.numbers import parse_double, parse_bigint
from fairlease.functions.times import utc_wall_time
from fairlease.operators.joins import (
    attach,
    lookup,
    materialize_aggregate,
    stored_bytes,
)
from fairlease.operators.ordering import with_row_number
from fairlease.schemas import BOOLEAN, DOUBLE, LISTING, TEXT, make_schema
from fairlease.sources import files
from fairlease.sources.scratch import materialize
from fairlease.sources.splits import tokenize_files, list_files
from fairlease.sources.tables import (
    InputError,
    partition_path,
    partition_writer,
    require_path,
)

# Export files up to this size are read by a single task in one pass; larger files are read in splits.
MAX_UNSPLIT_BYTES_CONF = "spark.fairlease.wholeCsvBytes"
DEFAULT_MAX_UNSPLIT_BYTES = 512 * 1024 * 1024

# RFC 4180 quoting, with whitespace in values preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_ROW_POSITION_SQL = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) as place"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path``."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def write_csv_partitions(
    df: DataFrame, path: str, partition_col: str, only_partition: str | None = None
) -> None:
    """Overwrite a CSV export partitioned by ``partition_col``, or just the partition with value ``only_partition``.

    A partition with no rows is left without data files.
    """
    if only_partition is None or not df.isEmpty():
        partition_writer(df, path, [partition_col], only_partition).options(
            **_CSV_OPTIONS
        ).format("csv").save()
    elif files.exists(
        df.sparkSession,
        partition_dir := partition_path(path, partition_col, only_partition),
    ):
        write_csv_partitions(df, partition_dir, partition_col)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *extra_exprs: str,
    force_splits: bool = False,
) -> DataFrame:
    """Read a CSV export as strings and cast it to ``schema``.

    Empty fields become null. A mismatched header or an invalid value raises an error.

    ``extra_exprs`` are SQL expressions appended as columns. They may reference ``_place``, a sort key by file and
    position, and ``_modified``, the file's modification time. Large files are read in splits; ``force_splits``
    applies this to all files.
    """
    raw_df = _read_fields(spark, path, schema.names, force_splits)

    def cast_or_raise(name: str, dtype: DataType) -> Column:
        error_sql = f"if({name} != '', raise_error(concat('Column {name} cannot hold ', {name})), null)"
        return (
            try_cast_exact(name, dtype)
            if dtype == TEXT
            else coalesce(try_cast_exact(name, dtype), F.expr(error_sql))
        )

    typed_cols = [
        cast_or_raise(field.name, field.dataType).alias(field.name) for field in schema
    ]
    return raw_df.select(*typed_cols, *map(F.expr, extra_exprs))


def read_raw_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed crawl exports as raw listings.

    ``listing_id`` follows file and row order, and ``scraped_at`` is the file's modification time.
    """
    listings = read_csv(
        spark,
        path,
        LISTING,
        "_place as place",
        f"{utc_wall_time('_modified')} as scraped_at",
    )
    return with_row_number(
        materialize(listings, "listings"), ["place"], "listing_id"
    ).drop("place")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read possibly malformed crawl exports as numbered lines for ``parse_lines``."""
    require_path(spark, path)
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path as file_name", "value as line", _ROW_POSITION_SQL
    )
    numbered = with_row_number(materialize(lines, "lines"), ["place"], "line_id")
    file_offsets = materialize_aggregate(
        numbered.groupBy("file_name").agg(F.expr("min(line_id) as start")),
        ["file_name"],
    )
    with_offsets = attach(numbered, file_offsets, ["file_name"])
    return with_offsets.selectExpr(
        "line_id", "file_name", "int(line_id - start + 1) as line_no", "line"
    )


def try_cast_exact(expr: str, dtype: DataType) -> Column:
    """Cast the SQL expression ``expr`` to ``dtype``, returning null if it is empty or does not convert exactly."""
    if dtype == TEXT:
        return F.expr(f"nullif({expr}, '')")
    if dtype == BOOLEAN:
        return F.expr(
            rf"if({expr} rlike r'(?i)\A(true|false)\z', try_cast({expr} as boolean), null)"
        )
    if dtype == DOUBLE:
        return parse_double(expr)
    return parse_bigint(expr).try_cast(dtype)


def parse_lines(lines: DataFrame, schema: StructType = LISTING) -> DataFrame:
    """Parse each ``line`` into typed columns and a ``status``, dropping empty lines and headers.

    The status is ``malformed`` for invalid quoting or a wrong field count, ``bad_value`` if a field
    cannot be cast, and ``ok`` otherwise. Typed columns are null unless the status is ``ok``.
    ``from_csv`` cannot distinguish these cases because it silently repairs stray quotes.
    """
    line_pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    quoted_fields = regexp_extract_all(
        concat("line", lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquote_sql = """transform(quoted, field ->
        if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)
    )"""
    fields_sql = f"""case
        when contains(line, '"') then {unquote_sql}
        when size(split(line, ',')) = {len(schema)} then split(line, ',')
    end as fields"""
    fields_df = (
        lines.filter(~col("line").isin("", ",".join(schema.names)))
        .withColumn("quoted", when(col("line").rlike(line_pattern), quoted_fields))
        .selectExpr(*lines.columns, fields_sql)
    )
    typed_df = fields_df.withColumns(
        {
            field.name: try_cast_exact(f"fields[{index}]", field.dataType)
            for index, field in enumerate(schema)
        }
    )
    cast_failed = " or ".join(
        f"{name} is null and fields[{index}] != ''"
        for index, name in enumerate(schema.names)
    )
    status_sql = f"case when fields is null then 'malformed' when {cast_failed} then 'bad_value' else 'ok' end"
    return typed_df.withColumn("status", F.expr(status_sql)).selectExpr(
        *lines.columns,
        "status",
        *[f"if(status = 'ok', {name}, null) as {name}" for name in schema.names],
    )


def _read_fields(
    spark: SparkSession, path: str, columns: Sequence[str], force_splits: bool
) -> DataFrame:
    """Read all fields as strings, tokenizing large files separately because Spark cannot split multiline CSV."""
    require_path(spark, path)
    schema = make_schema(**dict.fromkeys(columns, TEXT))
    unsplit_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path, schema)
    metadata_cols = [
        F.expr(_ROW_POSITION_SQL).alias("_place"),
        col("_metadata.file_modification_time").alias("_modified"),
    ]
    max_bytes = (
        0
        if force_splits
        else int(spark.conf.get(MAX_UNSPLIT_BYTES_CONF, str(DEFAULT_MAX_UNSPLIT_BYTES)))
    )
    is_large = col("_metadata.file_size") > max_bytes
    if (
        stored_bytes(unsplit_df) <= max_bytes
        or list_files(spark, path, is_large).isEmpty()
    ):
        return unsplit_df.select(*columns, *metadata_cols)
    return (
        unsplit_df.filter(~is_large)
        .select(*columns, *metadata_cols)
        .union(_read_in_splits(spark, path, schema, is_large))
    )


def _read_in_splits(
    spark: SparkSession, path: str, schema: StructType, file_filter: Column
) -> DataFrame:
    exports, tokens = tokenize_files(spark, path, CSV_RECORDS, file_filter)
    records = tokens.select(
        "file", "number", rtrim("text", lit("\r")).alias("text")
    ).filter("text != ''")
    headers = records.groupBy("file").agg(F.expr("min(struct(number, text)) as header"))
    exports = materialize(exports.join(headers, "file", "left"), "exports")
    normalized_header = lower(replace("header.text", lit('"')))
    if invalid_file := exports.filter(
        ~col("is_whole") | (normalized_header != ",".join(schema.names).lower())
    ).first():
        reason = (
            "its header does not conform to the columns"
            if invalid_file.is_whole
            else "a quote is never closed"
        )
        raise InputError(f"Cannot read {invalid_file.uri}: {reason}.")
    options = {
        name: str(value) for name, value in _CSV_OPTIONS.items() if name != "header"
    } | {"mode": "FAILFAST"}
    data_rows = lookup(records, exports, ["file"], "inner").filter(
        "number > header.number"
    )
    return data_rows.select(
        inline(array(from_csv("text", schema.toDDL(), options))),
        F.expr("struct(uri, 0L, number)"),
        "modified",
    )
