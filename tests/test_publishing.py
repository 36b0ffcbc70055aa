"""Readers see one complete version, no matter where a load or training job fails."""

import shutil
from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from fairlease.jobs import (
    cleaning,
    importing,
    model,
    register,
    reporting,
    retraining,
    warehouse,
)
from fairlease.operators import scoring
from fairlease.plans.model import load_training_set
from fairlease.sources import files
from fairlease.sources.tables import InputError
from fairlease.sources.versions import VersionedTables, list_versions
from tests.awkward import START, make_listing
from tests.support import assert_same_rows, collect_dicts, write_tables

OLD, NEW = ("Old Town", 2, 2), ("New Town", 3, 3)


def market(folder, locality: str, size: int, city: str = "Alder") -> str:
    rows = [
        make_listing(i, locality=locality, city=city, price=10_000 * size + i)
        for i in range(size)
    ]
    return write_tables(folder, raw_listings=rows)


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    """Return the CSV export directories of an old and a new dataset with no locality in common."""
    folders = [tmp_path_factory.mktemp("exports") for _ in range(2)]
    for folder, (locality, size, _) in zip(folders, (OLD, NEW)):
        cleaning.clean(spark, market(folder, locality, size), f"{folder}/clean")
        warehouse.export_clean_tables(spark, f"{folder}/clean", str(folder))
    return list(map(str, folders))


@pytest.fixture
def database(spark, tmp_path):
    name = f"db_{abs(hash(tmp_path))}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def run_with_crash_at_step(monkeypatch, step: int, folder: str, job) -> bool:
    """Run a job, injecting a crash before the zero-based ``step``, and return whether it crashed.

    Each write under ``folder`` and each catalog ``ALTER`` statement counts as one step.
    """
    step_counter = count()

    def with_crash_injection(func, is_step):
        def wrapper(*args, **kwargs):
            if is_step(str(args[1])) and next(step_counter) >= step:
                raise InterruptedError
            return func(*args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_crash_injection(DataFrameWriter.parquet, lambda path: folder in path),
        )
        patch.setattr(
            files,
            "write_note",
            with_crash_injection(files.write_note, lambda path: folder in path),
        )
        patch.setattr(
            SparkSession,
            "sql",
            with_crash_injection(SparkSession.sql, lambda sql: sql.startswith("ALTER")),
        )
        try:
            job()
        except InterruptedError:
            return True
    return False


def collect_listing_counts(listings_df, localities_df) -> tuple:
    """Return the only locality and its listing count according to each table.

    Tables from different versions join to two rows, which fails the unpacking.
    """
    (row,) = (
        listings_df.groupBy("locality")
        .count()
        .join(localities_df, "locality", "full")
        .collect()
    )
    return row.locality, row["count"], row.n_listings


def catalog_listing_counts(spark, database: str) -> tuple:
    return collect_listing_counts(
        spark.table(f"{database}.listings"), spark.table(f"{database}.localities")
    )


def test_load_crash_at_any_step_keeps_tables_consistent(
    spark, exports, database, tmp_path, monkeypatch
):
    folder = f"{tmp_path}/it's here"
    initial_tables = warehouse.load(spark, exports[0], folder, database)
    observed = []
    while run_with_crash_at_step(
        monkeypatch,
        len(observed),
        folder,
        lambda: warehouse.load(spark, exports[1], folder, database),
    ):
        observed.append(
            (
                catalog_listing_counts(spark, database),
                collect_listing_counts(*warehouse.read_warehouse(spark, folder)[:2]),
            )
        )
    # Six steps: write two tables and the commit marker, add two partitions, and update the version pointer.
    assert observed == [(OLD, OLD)] * 3 + [(OLD, NEW)] * 3
    assert (
        catalog_listing_counts(spark, database)
        == catalog_listing_counts(spark.newSession(), database)
        == NEW
    )
    assert collect_listing_counts(*initial_tables[:2]) == OLD


def test_attach_syncs_new_or_stale_catalog_to_current_version(
    spark, exports, database, tmp_path
):
    folder = f"{tmp_path}/store"
    other_database = f"{database}_other"
    spark.sql(f"CREATE DATABASE {other_database}")
    for export_dir, expected in zip(exports, (OLD, NEW)):
        warehouse.load(spark, export_dir, folder, database)
        warehouse.attach(spark, folder, other_database)
        assert catalog_listing_counts(spark, other_database) == expected
    assert len(VersionedTables(spark, folder).history()) == 2


def run_with_crash_before_write(
    monkeypatch, module, writer_name: str, table_name: str, job
) -> None:
    """Run a job, injecting a crash just before it writes ``table_name``. Other writes are unaffected."""
    original_write = getattr(module, writer_name)

    def write_or_crash(df, path, *partition_args):
        if path.endswith(f"/{table_name}"):
            raise InterruptedError
        return original_write(df, path, *partition_args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, writer_name, write_or_crash)
        job()


def test_training_rejects_partially_written_clean_tables(
    spark, exports, tmp_path, monkeypatch
):
    folder = shutil.copytree(f"{exports[0]}/clean", f"{tmp_path}/clean")
    run_with_crash_before_write(
        monkeypatch,
        cleaning,
        "replace_table",
        "profiles",
        lambda: cleaning.clean(spark, exports[1], folder),
    )
    with pytest.raises(InputError, match="'clean' has not finished"):
        model.train(spark, folder, f"{tmp_path}/model")
    with pytest.raises(InputError, match="'clean' has not finished"):
        cleaning.refresh_metro_distance(spark, exports[1], folder)
    cleaning.clean(spark, exports[1], folder)
    assert collect_listing_counts(*cleaning.read_clean_tables(spark, folder)[:2]) == NEW


def test_partially_refreshed_tables_are_rejected_until_rerun(
    spark, exports, tmp_path, monkeypatch
):
    folder = shutil.copytree(f"{exports[0]}/clean", f"{tmp_path}/clean")

    def refresh():
        cleaning.refresh_metro_distance(spark, exports[0], folder)

    run_with_crash_before_write(
        monkeypatch, cleaning, "replace_table", "localities", refresh
    )
    with pytest.raises(InputError, match="'refresh-metro' has not finished"):
        cleaning.read_clean_tables(spark, folder)
    refresh()
    assert collect_listing_counts(*cleaning.read_clean_tables(spark, folder)[:2]) == OLD


@pytest.mark.parametrize(
    ("module", "export", "table", "reader"),
    [
        (warehouse, warehouse.export_clean_tables, "localities", warehouse.load),
        (reporting, reporting.export_decisions, "kpis", reporting.build_dashboard),
    ],
    ids=["warehouse", "dashboard"],
)
def test_incomplete_exports_are_not_published(
    spark, exports, tmp_path, monkeypatch, module, export, table, reader
):
    folder = f"{tmp_path}/exports"
    run_with_crash_before_write(
        monkeypatch,
        module,
        "write_csv",
        table,
        lambda: export(spark, f"{exports[1]}/clean", folder),
    )
    with pytest.raises(InputError, match="has not finished"):
        reader(spark, folder, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
    export(spark, f"{exports[1]}/clean", folder)
    assert reader(spark, folder, f"{tmp_path}/out")[0].count() == 3


def test_dashboard_build_crash_keeps_tables_consistent(
    spark, exports, database, tmp_path, monkeypatch
):
    folder = f"{tmp_path}/dashboard"
    decision_dirs = [f"{tmp_path}/old", f"{tmp_path}/new"]
    for market_dir, export_dir in zip(exports, decision_dirs):
        reporting.export_decisions(spark, f"{market_dir}/clean", export_dir)

    def assert_published(expected: reporting.Dashboard) -> None:
        for (name, expected_df), stored_df in zip(
            expected._asdict().items(), reporting.read_dashboard(spark, folder)
        ):
            assert_same_rows(stored_df, expected_df)
            assert_same_rows(spark.table(f"{database}.{name}"), expected_df)

    def build(export_dir: str) -> reporting.Dashboard:
        return reporting.build_dashboard(spark, export_dir, folder, database)

    old_dashboard = build(decision_dirs[0])
    # Crash partway through the five table writes, then between the last write and the commit marker.
    for step in (2, 5):
        assert run_with_crash_at_step(
            monkeypatch, step, folder, lambda: build(decision_dirs[1])
        )
        assert_published(old_dashboard)
    new_dashboard = build(decision_dirs[1])
    assert_published(new_dashboard)
    assert (
        old_dashboard.predicted_vs_actual.count(),
        new_dashboard.predicted_vs_actual.count(),
    ) == (2, 3)
    assert_same_rows(
        reporting.read_dashboard(spark, folder, "1").tiles, old_dashboard.tiles
    )


def test_analysis_crash_preserves_previous_results(
    spark, exports, database, tmp_path, monkeypatch
):
    warehouse_dir = f"{tmp_path}/store"
    analyses_dir = f"{tmp_path}/analyses"
    warehouse.load(spark, exports[0], warehouse_dir, database)
    previous = warehouse.analyze(spark, warehouse_dir, analyses_dir)
    warehouse.load(spark, exports[1], warehouse_dir, database)
    assert run_with_crash_at_step(
        monkeypatch,
        2,
        analyses_dir,
        lambda: warehouse.analyze(spark, warehouse_dir, analyses_dir),
    )
    for stored_df, previous_df in zip(
        warehouse.read_analyses(spark, analyses_dir), previous
    ):
        assert_same_rows(stored_df, previous_df)
    warehouse.analyze(spark, warehouse_dir, analyses_dir)
    current = warehouse.read_analyses(spark, analyses_dir)
    assert [
        analyses.rent_by_tier_bhk.first().n for analyses in (previous, current)
    ] == [2, 3]


def test_completing_one_city_does_not_mark_others_complete(
    spark, tmp_path, monkeypatch
):
    folder = f"{tmp_path}/out"
    failed_city = "Birch/é=50%"
    input_dir = write_tables(
        tmp_path / "in",
        raw_listings=[make_listing(1, city="Alder"), make_listing(2, city=failed_city)],
    )

    def clean(city: str | None = None):
        return cleaning.clean_by_city(spark, input_dir, folder, city)

    run_with_crash_before_write(
        monkeypatch,
        cleaning,
        "replace_partitions",
        "localities",
        lambda: clean(failed_city),
    )
    clean("Alder")
    assert [df.count() for df in cleaning.read_city_tables(spark, folder, "Alder")] == [
        1,
        1,
    ]
    for city in (failed_city, None):
        with pytest.raises(
            InputError, match=f"has not finished writing '{failed_city}'"
        ):
            cleaning.read_city_tables(spark, folder, city)

    run_with_crash_before_write(
        monkeypatch, cleaning, "replace_partitions", "localities", clean
    )
    clean("Alder")
    with pytest.raises(InputError, match="'clean-by-city' has not finished"):
        cleaning.read_city_tables(spark, folder)
    for written_df, stored_df in zip(clean(), cleaning.read_city_tables(spark, folder)):
        assert_same_rows(stored_df, written_df)


def test_map_extract_is_rejected_until_bad_files_table_is_written(
    spark, tmp_path, monkeypatch
):
    source_path = tmp_path / "alder.json"
    folder = f"{tmp_path}/out"
    source_path.write_text('{"elements": [{"type": "node"}]}')

    def run_import():
        importing.import_map_extract(spark, str(source_path), folder)

    with pytest.raises(InputError, match="is missing"):
        importing.read_map_extract(spark, folder)
    run_with_crash_before_write(
        monkeypatch, importing, "replace_table", "bad_files", run_import
    )
    with pytest.raises(InputError, match="'import-map-extract' has not finished"):
        importing.read_map_extract(spark, folder)
    run_import()
    assert [df.count() for df in importing.read_map_extract(spark, folder)] == [1, 0]


def test_rerun_crash_preserves_previous_flat_register(
    spark, exports, tmp_path, monkeypatch
):
    folder = f"{tmp_path}/register"
    previous = register.build_flat_register(spark, exports[0], folder)
    assert run_with_crash_at_step(
        monkeypatch,
        2,
        folder,
        lambda: register.build_flat_register(spark, exports[1], folder),
    )
    stored = register.read_flat_register(spark, folder)
    assert [row.locality for row in stored.localities.collect()] == ["Old Town"]
    for stored_df, previous_df in zip(stored, previous):
        assert_same_rows(stored_df, previous_df)


def test_restored_model_stays_current_when_retraining_finds_no_new_month(
    spark, tmp_path
):
    rows = [
        make_listing(i, locality=name, scraped_at=START + timedelta(40 * i))
        for i, name in enumerate(["First", "Next"])
    ]
    input_dir = write_tables(tmp_path / "in", raw_listings=rows)
    model_dir = f"{tmp_path}/model"
    retraining.retrain_monthly(spark, input_dir, model_dir)
    model.restore_model(spark, model_dir, "1")
    assert retraining.retrain_monthly(spark, input_dir, model_dir).count() == 2
    assert [
        row.locality for row in model.load_model(spark, model_dir).localities.collect()
    ] == ["First"]


def test_queries_read_only_restored_version_files(spark, exports, database, tmp_path):
    spark.range(1).write.saveAsTable(f"{database}.listings", path=f"{tmp_path}/plain")
    for export_dir in exports:
        warehouse.load(spark, export_dir, f"{tmp_path}/store", database)
    assert (
        collect_listing_counts(
            *warehouse.restore(spark, f"{tmp_path}/store", "1", database)[:2]
        )
        == OLD
    )
    store = VersionedTables(spark, f"{tmp_path}/store")
    first, second, third = store.history()
    assert list_versions(spark, store.folder).collect() == [third, second, first]
    assert (third.number, third.name) == (3, first.name)
    # Add a corrupt file to the second version so that any query scanning it fails.
    files.write_note(
        spark, f"{store.path(second, 'listings')}/damaged.parquet", "not Parquet"
    )
    assert catalog_listing_counts(spark, database) == OLD
    assert spark.read.parquet(f"{tmp_path}/plain").count() == 1
    with pytest.raises(InputError, match="Version 9 .* is missing"):
        warehouse.restore(spark, store.folder, "9", database)


def test_interrupted_retraining_never_mixes_model_versions(
    spark, tmp_path, monkeypatch
):
    old_model, new_model = (
        scoring.train(load_training_set(spark, market(tmp_path / name, name, size)))
        for name, size, _ in (OLD, NEW)
    )
    model_dir = f"{tmp_path}/model"

    def assert_loads(expected: scoring.RentModel, version: str | None = None) -> None:
        loaded = model.load_model(spark, model_dir, version=version)
        assert_same_rows(loaded.terms, expected.terms)
        assert_same_rows(loaded.localities, expected.localities)

    assert run_with_crash_at_step(
        monkeypatch, 2, model_dir, lambda: model.save_model(old_model, model_dir)
    )
    with pytest.raises(InputError, match="is missing"):
        model.load_model(spark, model_dir)
    model.save_model(old_model, model_dir)
    for step in range(3):
        assert run_with_crash_at_step(
            monkeypatch, step, model_dir, lambda: model.save_model(new_model, model_dir)
        )
        assert_loads(old_model)
    model.save_model(new_model, model_dir)
    assert_loads(new_model)
    assert_loads(old_model, "1")

    store = VersionedTables(spark, model_dir)
    shutil.copytree(
        *(store.path(version, "localities") for version in store.history()),
        dirs_exist_ok=True,
    )
    with pytest.raises(InputError, match="files of another version"):
        model.load_model(spark, model_dir)


def test_retraining_one_city_preserves_other_city_models(spark, tmp_path):
    rows = [
        make_listing(1, city="Alder", locality="A"),
        make_listing(2, city="Birch/é", locality="B"),
    ]
    model.train_by_city(
        spark, write_tables(tmp_path / "both", raw_listings=rows), f"{tmp_path}/models"
    )
    model.train_by_city(
        spark,
        market(tmp_path / "one", "C", 3, "Birch/é"),
        f"{tmp_path}/models",
        "Birch/é",
    )
    locality_dfs = [
        model.load_model(spark, f"{tmp_path}/models", city).localities
        for city in ("Alder", "Birch/é")
    ]
    assert [row["locality"] for df in locality_dfs for row in collect_dicts(df)] == [
        "A",
        "C",
    ]


def test_concurrent_writers_publish_one_consistent_version(
    spark, tmp_path, monkeypatch
):
    store = VersionedTables(spark, str(tmp_path))
    staged = [
        store.stage({"a": spark.range(size), "b": spark.range(size)}) for size in (1, 2)
    ]
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "history", lambda _: [])
        assert [store.publish(version).number for version in staged] == [1, 1]
    a_df, b_df = store.read_together(
        store.find(), a=spark.range(1).schema, b=spark.range(1).schema
    )
    assert a_df.count() == b_df.count()
    with pytest.raises(ValueError, match="cannot label"):
        store.stage({}, "../elsewhere")
