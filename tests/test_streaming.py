"""Streaming jobs match the batch results regardless of micro-batch boundaries or where they are interrupted."""

import logging
import os
import random
import re
import time
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from fairlease.plans import cleaning_sql, duplicates_sql
from fairlease.schemas import LISTING, RAW_LISTINGS
from fairlease.sources import files
from fairlease.sources.page_files import stream_page_files
from fairlease.streaming import listings, pages
from fairlease.streaming.feed import FileFeed
from fairlease.streaming.first_seen import FirstSeenTable
from fairlease.streaming.listings_sql import AD_STATES_SQL, DAILY_STATS_SQL
from tests.awkward import card, make_listing, make_page
from tests.by_hand import pages as pages_by_hand
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    read_rows,
    count_shuffled_rows,
    collect_task_metrics,
    write_rows,
)


def write_feed_batches(folder: Path, table_name: str, *batches: list[dict]) -> FileFeed:
    """Append one file per batch to the feed under ``folder`` and return the feed."""
    (folder / "feed").mkdir(exist_ok=True)
    for rows in batches:
        file_index = len(list((folder / "feed").iterdir()))
        write_rows(folder / f"feed/{file_index}.parquet", table_name, rows)
        os.utime(folder / f"feed/{file_index}.parquet", (time.time() + file_index,) * 2)
    return FileFeed(f"{folder}/feed", files_per_batch=1)


def write_out_of_order_batches(
    folder: Path, data_dir: str, table_name: str, repeat_first: bool = False
) -> FileFeed:
    rows = read_rows(data_dir, table_name)
    random.Random(3).shuffle(rows)
    return write_feed_batches(
        folder,
        table_name,
        rows[::3],
        rows[1::3],
        [],
        rows[2::3],
        *[rows[::3]] * repeat_first,
    )


@pytest.fixture
def interrupted(monkeypatch):
    """Return a function that runs a streaming job to completion, restarting it after each of two injected crashes.

    The job crashes just before writing one batch's commit marker and just after writing another's.
    """
    original_write_note = files.write_note

    def make_crashing_writer(batch_id: int, after_commit: bool):
        def write_or_crash(spark, path, text=""):
            should_crash = f"/_finished/{batch_id}-" in path
            if after_commit or not should_crash:
                original_write_note(spark, path, text)
            if should_crash:
                raise OSError("stopped on purpose")

        return write_or_crash

    def run_with_restarts(start_job):
        for crashing_writer in (
            make_crashing_writer(1, after_commit=False),
            make_crashing_writer(3, after_commit=True),
        ):
            monkeypatch.setattr(files, "write_note", crashing_writer)
            failing_job = start_job()
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                failing_job.wait()
            failing_job.read().collect()
        monkeypatch.undo()
        return start_job().wait()

    return run_with_restarts


def test_ingested_pages_match_batch_extraction(
    spark, awkward_dir, tmp_path, interrupted
):
    feed = write_out_of_order_batches(
        tmp_path, awkward_dir, "listing_pages", repeat_first=True
    )
    expected = pages_by_hand.listings(awkward_dir)
    assert_same_rows(
        interrupted(lambda: pages.ingest(spark, feed, awkward_dir, f"{tmp_path}/out")),
        expected,
    )
    progress = (
        pages.ingested_table(spark, f"{tmp_path}/out")
        .progress()
        .orderBy("batch_id")
        .collect()
    )
    assert [row.batch_id for row in progress] == list(range(5))
    assert sum(row.n_new for row in progress) == progress[-1].n_total == len(expected)


def test_late_arriving_earlier_page_replaces_listing_without_counting_as_new(
    spark, awkward_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "fairlease")
    for page_id, expected_price in [(5, 50_000), (9, 50_000), (2, 20_000)]:
        feed = write_feed_batches(
            tmp_path,
            "listing_pages",
            [make_page(page_id, card(url="a", price=f"{page_id}0000"))],
        )
        result_df = pages.ingest(spark, feed, awkward_dir, f"{tmp_path}/out").wait()
        assert [row.price for row in result_df.collect()] == [expected_price]
    assert "Batch 2: 0 new listings, 1 in total" in caplog.text


def test_state_store_holds_two_numbers_per_key_and_feed_is_read_once(spark, tmp_path):
    rows = [
        make_listing(i, url=f"ad/{i % 50}", locality="wide " * 2_000)
        for i in range(200)
    ]
    streaming_job = listings.deduplicate(
        spark, write_feed_batches(tmp_path, "raw_listings", rows), f"{tmp_path}/out"
    )
    assert streaming_job.wait().count() == 50
    state_df = spark.read.format("statestore").load(f"{tmp_path}/out/checkpoint")
    assert sorted(state_df.select("value.*").collect()) == [(i, 4) for i in range(50)]
    assert sum(
        progress.numInputRows for progress in streaming_job.query.recentProgress
    ) == len(rows)


def test_clock_rollback_does_not_affect_counts(spark, awkward_dir, tmp_path):
    def ingest(page_id: int, *urls: str) -> dict:
        feed = write_feed_batches(
            tmp_path,
            "listing_pages",
            [make_page(page_id, "".join(card(url=url, price="9") for url in urls))],
        )
        return dict(
            pages.ingest(spark, feed, awkward_dir, f"{tmp_path}/out")
            .wait()
            .select("url", "page_id")
            .collect()
        )

    ingest(5, "a", "b")
    ingest(6)
    # Fake the checkpoint logs of a third batch that started with a 1970 timestamp and never committed.
    offset_log_dir = tmp_path / "out/checkpoint/offsets"
    offset_entry = re.sub(
        r'"batchTimestampMs":\d+',
        '"batchTimestampMs":1000',
        (offset_log_dir / "1").read_text(),
    )
    source_log_dir = tmp_path / "out/checkpoint/sources/0"
    source_entry = (
        (source_log_dir / "1")
        .read_text()
        .replace("1.parquet", "2.parquet")
        .replace('"batchId":1', '"batchId":2')
    )
    (source_log_dir / "2").write_text(source_entry)
    (offset_log_dir / "2").write_text(
        offset_entry.replace('"logOffset":1', '"logOffset":2')
    )
    assert ingest(2, "b", "c") == {"a": 5, "b": 2, "c": 2}
    progress_df = pages.ingested_table(spark, f"{tmp_path}/out").progress()
    assert sorted(progress_df.collect()) == [(0, 2, 2), (1, 0, 2), (2, 1, 3)]


def save_page(path: Path, html: str, mtime: float) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(html.encode())
    os.utime(path, (mtime,) * 2)


def test_streamed_html_files_match_batch_extraction(
    spark, awkward_dir, tmp_path, interrupted
):
    page_rows = read_rows(awkward_dir, "listing_pages")
    random.Random(4).shuffle(page_rows)
    for i, row in enumerate(page_rows + page_rows[:3]):
        name = f"pass {i % 7}/{row['city_slug']}/{row['page_id']}_copy{i}-{row['page_no']}.html"
        save_page(tmp_path / "feed" / name, row["html"] or "", time.time() + i)
    save_page(
        tmp_path / "feed/alder/0_unfinished.html.part",
        card(url="never", price="9"),
        time.time(),
    )
    feed = FileFeed(f"{tmp_path}/feed", files_per_batch=len(page_rows) // 4 + 1)
    result_df = interrupted(
        lambda: pages.ingest_files(spark, feed, awkward_dir, f"{tmp_path}/out")
    )
    assert_same_rows(result_df, pages_by_hand.listings(awkward_dir))


def test_page_id_is_independent_of_other_files_in_batch(spark, tmp_path):
    mtime_offsets = {
        "alder/page-2.html": 100,
        "alder/page-3.html": 100,
        "alder/page-1.html": 160,
        "new birch/77_p9.html": 200,
    }

    def stream_pages(run_name: str, names: list[str], files_per_batch: int) -> dict:
        for name in names:
            save_page(
                tmp_path / run_name / name, name, 1_735_689_600 + mtime_offsets[name]
            )
        feed = FileFeed(f"{tmp_path}/{run_name}")
        rows = []
        stream_df = stream_page_files(spark, feed.folder, files_per_batch)
        feed.start(
            stream_df,
            f"{tmp_path}/{run_name}-out",
            lambda batch_df, _: rows.extend(batch_df.collect()),
        ).awaitTermination()
        return {row.html: row[:3] for row in rows}

    single_batch = stream_pages("all", list(mtime_offsets), 10)
    separate_batches = stream_pages("some", list(mtime_offsets)[1:], 1)
    assert separate_batches.items() < single_batch.items()
    assert single_batch["new birch/77_p9.html"] == (77, "new birch", 9)
    assert len({page_id for page_id, _, _ in single_batch.values()}) == 4
    assert max(single_batch, key=single_batch.get) == "alder/page-1.html"


def test_streaming_deduplication_keeps_first_occurrences(
    spark, awkward_dir, tmp_path, interrupted
):
    feed = write_out_of_order_batches(
        tmp_path, awkward_dir, "raw_listings", repeat_first=True
    )
    result_df = interrupted(
        lambda: listings.deduplicate(spark, feed, f"{tmp_path}/out")
    )
    expected_sql = (
        f"SELECT * EXCLUDE n_seen FROM ({duplicates_sql.DEDUPLICATED_LISTINGS_SQL})"
    )
    assert_matches_sql(
        result_df.select("listing_id", *LISTING.names), awkward_dir, expected_sql
    )


def test_compaction_preserves_first_occurrences(spark, tmp_path):
    batches = [
        {5: "a", 6: "b"},
        {3: "a"},
        {7: "c", 8: "b"},
        {1: "a", 2: "c"},
        {4: "a", 9: "d"},
    ]
    feed = write_feed_batches(
        tmp_path,
        "raw_listings",
        *[[make_listing(i, url=url) for i, url in batch.items()] for batch in batches],
    )
    table = FirstSeenTable(
        spark, f"{tmp_path}/out", RAW_LISTINGS, "url", "listing_id", compact_after=2
    )
    stream_df = table.remembered(feed.read(spark, RAW_LISTINGS))
    query = feed.start(
        stream_df,
        table.path,
        lambda batch_df, batch_id: table.add(batch_id, table.leaders(batch_df)),
        "update",
    )
    query.awaitTermination()
    assert (tmp_path / "out/rows/2-whole").exists()
    assert {row.listing_id: row.url for row in table.read().collect()} == {
        1: "a",
        2: "c",
        6: "b",
        9: "d",
    }
    assert table.read().count() == 4


@pytest.mark.parametrize("job", ["pages", "listings", "localities"])
def test_shuffled_rows_per_batch_do_not_grow_with_history(
    spark, awkward_dir, tmp_path, settings, job
):
    settings(LARGE_DATA_CONF)
    start_job = {
        "pages": pages.ingest,
        "listings": listings.deduplicate,
        "localities": listings.refresh_localities,
    }[job]
    folders = [awkward_dir] * (job != "listings") + [f"{tmp_path}/out"]

    def measure_batch_shuffle(ids: range) -> int:
        # Interleave URLs across batches so that no key range separates a batch from the history.
        urls = {i: f"{i % 97}/{i}" for i in ids}
        if job == "pages":
            feed = write_feed_batches(
                tmp_path,
                "listing_pages",
                [make_page(i, card(url=urls[i], price="9000")) for i in ids],
            )
        else:
            feed = write_feed_batches(
                tmp_path,
                "raw_listings",
                [make_listing(i, url=urls[i], locality=f"Q {i}") for i in ids],
            )
        log_dir = tmp_path / f"events-{ids.start}"
        return count_shuffled_rows(
            spark,
            lambda: start_job(spark, feed, *folders).query.awaitTermination(),
            log_dir,
        )

    _, early_count, _, late_count = map(
        measure_batch_shuffle,
        [range(300), range(300, 320), range(320, 3200), range(3200, 3220)],
    )
    assert early_count >= 20
    assert late_count <= 1.2 * early_count


def test_every_row_is_cleaned_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path, interrupted
):
    feed = write_out_of_order_batches(tmp_path, awkward_dir, "raw_listings")
    clean_df = interrupted(
        lambda: listings.clean(spark, feed, awkward_dir, f"{tmp_path}/out")
    )
    unimputed_columns = "* REPLACE (if(floor_missing = 1, NULL, floor) AS floor)"
    assert_matches_sql(
        clean_df,
        awkward_dir,
        f"SELECT {unimputed_columns} FROM ({cleaning_sql.CLEAN_LISTINGS_SQL})",
    )
    _, quarantine = listings.cleaned_tables(spark, f"{tmp_path}/out")
    rejected_df = quarantine.read().select(
        "listing_id", "reason", "url", "price", "area_sqft", "rent_per_sqft"
    )
    assert_matches_sql(rejected_df, awkward_dir, cleaning_sql.REJECTED_LISTINGS_SQL)


def test_refreshed_localities_match_batch_table(
    spark, awkward_dir, tmp_path, interrupted
):
    feed = write_out_of_order_batches(tmp_path, awkward_dir, "raw_listings")
    localities_df = interrupted(
        lambda: listings.refresh_localities(spark, feed, awkward_dir, f"{tmp_path}/out")
    )
    assert_matches_sql(localities_df, awkward_dir, cleaning_sql.LOCALITIES_SQL)


def test_locality_changes_tier_without_receiving_new_listings(
    spark, awkward_dir, tmp_path
):
    tiers = []
    for batch in (
        [make_listing(1)],
        [
            make_listing(2, locality="Low", price=30_000),
            make_listing(3, locality="Lower", price=25_000),
        ],
    ):
        localities_df = listings.refresh_localities(
            spark,
            write_feed_batches(tmp_path, "raw_listings", batch),
            awkward_dir,
            f"{tmp_path}/out",
        ).wait()
        tiers.append(localities_df.where("locality = 'Lake Side'").first().tier)
    assert tiers == ["budget", "premium"]


def test_late_rows_are_aggregated_by_event_date(
    spark, awkward_dir, tmp_path, interrupted
):
    feed = write_out_of_order_batches(tmp_path, awkward_dir, "raw_listings")
    assert_matches_sql(
        interrupted(lambda: listings.daily_stats(spark, feed, f"{tmp_path}/out")),
        awkward_dir,
        DAILY_STATS_SQL,
    )


def test_ad_states_count_each_observation_exactly_once(
    spark, awkward_dir, tmp_path, interrupted
):
    feed = write_out_of_order_batches(
        tmp_path, awkward_dir, "raw_listings", repeat_first=True
    )
    assert_matches_sql(
        interrupted(lambda: listings.track_ads(spark, feed, f"{tmp_path}/out")),
        awkward_dir,
        AD_STATES_SQL,
    )
    quarantined_df = (
        listings.AdHistory(spark, f"{tmp_path}/out").set_aside().select("listing_id")
    )
    assert_matches_sql(
        quarantined_df,
        awkward_dir,
        "SELECT listing_id FROM raw_listings WHERE coalesce(url, '') = ''",
    )


def test_batches_too_large_to_broadcast_give_the_same_ad_states(
    spark, awkward_dir, tmp_path, settings
):
    settings(LARGE_DATA_CONF)
    rows = read_rows(awkward_dir, "raw_listings")
    history = listings.AdHistory(spark, str(tmp_path))
    for batch_id, batch in enumerate([rows[300:], rows[:500] * 2]):
        history.apply(make_input_df(spark, "raw_listings", batch), batch_id)
    assert_matches_sql(history.read(), awkward_dir, AD_STATES_SQL)


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    feed = FileFeed(
        write_feed_batches(tmp_path, "raw_listings", [make_listing(1)]).folder,
        interval="200 milliseconds",
    )
    streaming_job = listings.deduplicate(spark, feed, f"{tmp_path}/out")
    try:
        streaming_job.query.processAllAvailable()
        write_rows(
            tmp_path / "later.parquet",
            "raw_listings",
            [make_listing(1), make_listing(2)],
        )
        (tmp_path / "feed/later.parquet").hardlink_to(tmp_path / "later.parquet")
        streaming_job.query.processAllAvailable()
        streaming_job.query.processAllAvailable()
        assert streaming_job.read().count() == 2
    finally:
        streaming_job.query.stop()


def test_small_page_files_are_packed_into_few_tasks(spark, tmp_path):
    for page_id in range(300):
        save_page(tmp_path / f"feed/alder/{page_id}_page-1.html", "<p>", time.time())
    feed = FileFeed(f"{tmp_path}/feed")
    rows = []
    original_conf = spark.conf.getAll

    def read_pages() -> None:
        stream_df = stream_page_files(spark, feed.folder, feed.files_per_batch)
        feed.start(
            stream_df,
            f"{tmp_path}/out",
            lambda batch_df, _: rows.extend(batch_df.collect()),
        ).awaitTermination()

    assert len(collect_task_metrics(spark, read_pages, tmp_path / "log")) < 20
    assert sorted(row.page_id for row in rows) == list(range(300))
    assert spark.conf.getAll == original_conf
