"""Synthetic documents and helpers for the corpus tests."""

import hashlib
import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "keep",
    "kept",
    "spans",
    "words",
    "score",
    "toxic",
    "n_words",
    "ids",
    "repeat",
    "a.b",
)

_COMMON_WORDS = ("the", "of", "and", "to", "a", "in", "is", "that", "it", "for")
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sel",
    "da",
    "bri",
    "on",
    "es",
    "va",
    "né",
    "por",
    "it",
    "um",
)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words: about a third are English stop words and the rest are synthetic."""
    return [
        (
            rng.choices(_COMMON_WORDS, range(10, 0, -1))[0]
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(random_words(rng, word_count))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering nulls, blanks, a very long text, a duplicate row and a duplicate id."""
    rng = random.Random(99)
    duplicate_text = random_text(rng, 120)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "\n\n"),
        (904, "Été İstanbul K 🙂 नमस्ते\x00\x1c end"),
        (905, "\n".join(random_text(rng, 12) for _ in range(2500))),
        (906, duplicate_text),
        (906, duplicate_text),
        (907, random_text(rng, 80)),
        (907, random_text(rng, 90)),
        (None, random_text(rng, 70)),
        (None, None),
        (-(2**63), "x"),
    ]


def make_documents_table(rows: Sequence[tuple], lang: str | None = "en") -> pa.Table:
    records = [
        {"doc_id": row[0], "text": row[1], "lang": row[2] if len(row) > 2 else lang}
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def make_documents_df(
    spark, rows: Sequence[tuple], lang: str | None = "en"
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang]) rows, with ``CONFLICTING_COLUMNS`` appended."""
    table = make_documents_table(rows, lang)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def table(spark, schema: pa.Schema, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_corpus(
    output_dir: Path,
    docs: Sequence[tuple],
    benchmark: Sequence[tuple] = (),
    labels: Sequence = (),
) -> str:
    pq.write_table(make_documents_table(docs), output_dir / "documents.parquet")
    pq.write_table(
        _to_arrow_table(BENCHMARK_SCHEMA, benchmark), output_dir / "benchmark.parquet"
    )
    pq.write_table(
        _to_arrow_table(LABELS_SCHEMA, labels), output_dir / "labels.parquet"
    )
    return str(output_dir)


def read_parquet_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sql_rows(
    data_dir: str, sql: str, tables: Sequence[str] = ("documents", "benchmark")
) -> list[dict]:
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql)).to_pylist()


def assert_rows(result: DataFrame, expected: Sequence[Sequence]) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    actual = [tuple(row.values()) for row in result.toArrow().to_pylist()]
    assert sorted(actual, key=repr) == sorted(map(tuple, expected), key=repr)


def assert_documents(result: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert the expected ids and texts, the columns of ``make_documents_df``, and unchanged passthrough values."""
    assert result.columns == [*DOCUMENTS_SCHEMA.names, *CONFLICTING_COLUMNS]
    assert_rows(
        result.drop("lang", "source", "n_chars"),
        [(*row[:2], *CONFLICTING_COLUMNS) for row in expected],
    )


def sha256_hex(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def _to_arrow_table(schema: pa.Schema, rows: Sequence[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
