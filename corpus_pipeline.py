"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a session, the previous stage's output, and the input directory. All but the last
preserve their input columns, whatever their names. The first stage drops null, empty and very short texts, and
the third drops duplicate rows and emptied texts, but every stage accepts such rows, as well as an empty table.

``run`` returns the tokens and discards intermediate results. For long runs use ``run_resumable``, or run this
file as a script: it saves every stage's output and resumes from the first incomplete stage after an interruption.
"""

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, length, lit

from fairlease.jobs.workflows import run_stages
from fairlease.llm import decontamination, jaccard_join, line_dedup, quality, queries
from fairlease.llm.batches import use_small_batches
from fairlease.llm.corpus import WHITE_SPACE, read_corpus_table, read_documents
from fairlease.session import build_session
from fairlease.sources.scratch import materialize, materialize_steps
from fairlease.sources.tables import InputError, input_path, replace_table

# By the last stage the executor heaps have grown to their maximum, leaving little memory for the tokenizer.
_REPLAY_MAX_BYTES = 3 * 1024 * 1024


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike any language in the corpus."""
    with use_small_batches(spark):
        return quality.drop_low_quality(docs, quality.fit_references(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. No documents are dropped."""
    return line_dedup.drop_boilerplate_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group (80% Jaccard similarity on five-word shingles).

    Blank texts are dropped too: they are duplicates emptied by line deduplication and never match on similarity.
    """
    with use_small_batches(spark):
        return jaccard_join.drop_near_duplicates(docs).filter(
            btrim("text", lit(WHITE_SPACE)) != ""
        )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table in ``sf_dir`` by 5% or more."""
    with use_small_batches(spark):
        return decontamination.drop_contaminated(
            docs, read_corpus_table(spark, sf_dir, "benchmark")
        )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as BPE ``ids`` using the ranks in ``TOKENIZER_DIR``, with digests of the IDs and decoded text."""
    return queries.token_ids(docs, replay_bytes=_REPLAY_MAX_BYTES)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""

    def apply_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_steps(spark, "tokens", apply_stages)


def run_resumable(
    spark: SparkSession, input_dir: str, work_dir: str, only: str | None = None
) -> dict[str, int]:
    """Run the incomplete stages, or the stage named by ``only``, and return the output row count of each.

    Each stage writes a table named after it in ``work_dir``. A change to ``documents`` or ``benchmark``
    invalidates all stages, and rerunning a stage invalidates those downstream of it.
    """
    row_counts: dict[str, int] = {}

    def run_and_save_stage(
        name: str, stage: Callable[..., DataFrame], upstream: str | None
    ) -> None:
        docs = (
            read_corpus_table(spark, work_dir, upstream)
            if upstream
            else read_documents(spark, input_dir)
        )
        row_counts[name] = replace_table(
            stage(spark, docs, input_dir), input_path(work_dir, name)
        ).count()

    predecessors = [None, *(name for name, _ in STAGES)]
    steps = {
        name: partial(run_and_save_stage, name, stage, upstream)
        for (name, stage), upstream in zip(STAGES, predecessors)
    }
    run_stages(
        spark,
        steps,
        [input_path(input_dir, table) for table in ("documents", "benchmark")],
        work_dir,
        only,
    )
    return row_counts


def main(argv: Sequence[str] | None = None) -> int:
    """Run or resume the pipeline, print each stage's output row count, and return the exit status."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens, resuming after a stop."
    )
    parser.add_argument(
        "--input-dir",
        required=True,
        help="folder of the tables documents and benchmark",
    )
    parser.add_argument(
        "--work-dir", required=True, help="folder for the results of all stages"
    )
    parser.add_argument(
        "--stage", choices=[name for name, _ in STAGES], help="run only this stage"
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    options = parser.parse_args(argv)
    try:
        row_counts = run_resumable(
            build_session(options.master),
            options.input_dir,
            options.work_dir,
            options.stage,
        )
    except InputError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    print(
        "\n".join(f"{name}: {count} documents" for name, count in row_counts.items())
        or "All stages are finished."
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
