"""Batch and streaming readers for crawled result pages saved as HTML files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    pmod,
    regexp_extract,
    split_part,
    substring_index,
    unix_seconds,
    xxhash64,
)

from fairlease.functions.times import utc_wall_time
from fairlease.operators.joins import lookup
from fairlease.operators.ordering import with_row_number
from fairlease.schemas import PAGES
from fairlease.sources.tables import partition_value, require_path

HTML_GLOB = "*.html"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Low-order bits reserved for the name hash in a generated page ID. The higher bits hold epoch seconds.
_NAME_BITS = 30
# Estimated cost of opening a page file, as the equivalent number of bytes read and parsed.
_OPEN_COST_BYTES = 32 * 1024


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page table from ``<folder>/.../<city slug>/<name ending in the page number>.html``.

    ``page_id`` is assigned in directory and page number order. Only the file listing is sorted for
    this; file contents are read once, in place. Invalid UTF-8 bytes are replaced.
    """
    require_path(spark, folder)
    files = (
        spark.read.options(recursiveFileLookup=True, pathGlobFilter=HTML_GLOB)
        .format("binaryFile")
        .load(folder)
    )
    file_index = files.selectExpr(
        "path",
        "regexp_extract(path, '(.*)/', 1) as folder",
        r"coalesce(try_cast(regexp_extract(path, r'([0-9]+)\.html\z', 1) as int), 1) as page_no",
    )
    numbered = with_row_number(file_index, ["folder", "page_no", "path"], "page_id")
    pages = lookup(files, numbered, ["path"], "inner").selectExpr(
        "page_id",
        "substring_index(folder, '/', -1) as city_slug",
        "page_no",
        f"{utc_wall_time('modificationTime')} as fetched_at",
        "make_valid_utf8(string(content)) as html",
    )
    return pages.select(PAGES.names)


def stream_page_files(
    spark: SparkSession, folder: str, files_per_batch: int, pattern: str = HTML_GLOB
) -> DataFrame:
    """Stream the page table from files arriving as ``<folder>/.../<city slug>/<page id>_...<page number>.html``.

    Partition directories ``city_slug=...`` and ``page_id=...`` take precedence if present. A page's ID depends only
    on its own file, so it is stable across batches and runs. If the path has no ID, one is generated from the
    modification time in seconds and a hash of the slug and file name, so it sorts after all explicit IDs.
    """
    require_path(spark, folder)
    files = _stream_small_files(spark, folder, files_per_batch, pattern)
    partition_values = {
        name: partition_value("uri", name) for name in ("city_slug", "page_id")
    }
    name = substring_index("path", "/", -1)
    slug = coalesce(
        partition_values["city_slug"], split_part("path", lit("/"), lit(-2))
    )
    explicit_id = coalesce(
        partition_values["page_id"], regexp_extract(name, "^([0-9]+)_", 1)
    ).try_cast("long")
    generated_id = unix_seconds("modificationTime") * 2**_NAME_BITS + pmod(
        xxhash64(slug, name), lit(2**_NAME_BITS)
    )
    return files.select(
        coalesce(explicit_id, generated_id).alias("page_id"),
        slug.alias("city_slug"),
        coalesce(
            regexp_extract(name, r"([0-9]+)\.html?\z", 1).try_cast("int"), lit(1)
        ).alias("page_no"),
        expr(f"{utc_wall_time('modificationTime')} as fetched_at"),
        expr("make_valid_utf8(string(content)) as html"),
    )


def _stream_small_files(
    spark: SparkSession, folder: str, files_per_batch: int, pattern: str
) -> DataFrame:
    """Stream whole files with a task count that scales with total size rather than file count.

    By default, Spark lists each file of a micro-batch in a separate task and reads only 32 files per task. A source
    rereads these settings from the session that created it on every micro-batch, so it is created in a separate
    session and exposed through a global temp view. This leaves the caller's configuration unchanged, and any
    values the caller has set still take precedence.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    reader_session = spark.newSession()
    view_name = f"page_files_{uuid.uuid4().hex}"
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - reader_session.conf.getAll.items():
        # Keys without the "spark." prefix are file system options.
        if reader_session.conf.isModifiable(key) or not key.startswith("spark."):
            reader_session.conf.set(key, value)
    reader = reader_session.readStream.options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, maxFilesPerTrigger=files_per_batch
    )
    files.withColumn("uri", coalesce("_metadata.file_path")).createGlobalTempView(
        view_name
    )
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
