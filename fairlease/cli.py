"""Command-line interface: ``python -m fairlease <job> ...``.

Every job is a function in ``jobs`` or ``streaming``. Command options are generated from its string
parameters and help text from its docstring, which keeps the CLI in sync with the code.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fairlease.jobs import (
    amenities,
    cleaning,
    crawl,
    importing,
    maps,
    model,
    register,
    reporting,
    retraining,
    warehouse,
    workflows,
)
from fairlease.session import build_session
from fairlease.sources.tables import InputError
from fairlease.sources.versions import list_versions
from fairlease.streaming import listings, pages
from fairlease.streaming.feed import FileFeed, StreamingTable

JOBS: dict[str, Callable] = {
    "import-files": importing.import_files,
    "import-map-extract": importing.import_map_extract,
    "extract": crawl.extract,
    "import-csv": crawl.import_csv,
    "merge-crawl": crawl.merge_crawl,
    "stations": maps.publish_stations,
    "lines": maps.publish_lines,
    "wards": maps.publish_wards,
    "import-transit": maps.import_transit,
    "annotate-ward-files": maps.annotate_ward_files,
    "clean": cleaning.clean,
    "clean-by-city": cleaning.clean_by_city,
    "localities": cleaning.rebuild_localities,
    "quarantine": cleaning.quarantine,
    "refresh-metro": cleaning.refresh_metro_distance,
    "flat-register": register.build_flat_register,
    "zones": register.assign_zones,
    "export": warehouse.export_clean_tables,
    "load": warehouse.load,
    "versions": list_versions,
    "restore": warehouse.restore,
    "attach": warehouse.attach,
    "analyze": warehouse.analyze,
    "train": model.train,
    "train-by-city": model.train_by_city,
    "train-amenities": amenities.train,
    "retrain-monthly": retraining.retrain_monthly,
    "restore-model": model.restore_model,
    "price-amenities": amenities.price_pages,
    "estimate": model.estimate_unpriced,
    "judge-crawl": model.judge_crawl,
    "decide": reporting.export_decisions,
    "dashboard": reporting.build_dashboard,
    "run-all": workflows.run_all,
    "pages-to-localities": workflows.pages_to_localities,
    "stream-pages": pages.ingest,
    "stream-page-files": pages.ingest_files,
    "stream-triage": pages.triage,
    "stream-dedupe": listings.deduplicate,
    "stream-clean": listings.clean,
    "stream-localities": listings.refresh_localities,
    "stream-daily-stats": listings.daily_stats,
    "stream-ads": listings.track_ads,
}

_OPTION_HELP = {
    "input_dir": "folder of the input tables",
    "output_dir": "folder for the outputs",
    "clean_dir": "output folder of the clean job",
    "export_dir": "folder of the CSV exports",
    "model_dir": "folder of the saved model",
    "warehouse_dir": "folder of the warehouse tables",
    "versions_dir": "folder of a warehouse, a saved model, a flat register, analyses or a dashboard",
    "table_dir": "folder of the listing table",
    "work_dir": "folder for the outputs of all stages",
    "source_dir": "folder of the files to read",
    "table": "name of the input table to make",
    "city": "handle only this city",
    "city_slug": "handle only this city slug",
    "database": "catalog database for the tables",
    "version": "number or label of a published version",
    "pattern": "names of the files to read; by default *.html",
    "stage": "run only this stage",
    "merge_spellings": "give misspelt and abbreviated localities their canonical name",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print a preview of its output, and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fairlease").setLevel(logging.INFO)
    job = JOBS[options.pop("job")]
    n_rows = options.pop("show")
    spark = build_session(options.pop("master"))
    if "feed" in options:
        options["feed"] = FileFeed(
            options["feed"], options.pop("files_per_batch"), options.pop("interval")
        )
    try:
        result = job(spark, **options)
    except InputError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    _print_result(
        result.wait() if isinstance(result, StreamingTable) else result, n_rows
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fairlease", description="Rental-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTION_HELP:
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                action = "store_true" if parameter.annotation is bool else "store"
                command.add_argument(
                    flag,
                    action=action,
                    required=required,
                    help=_OPTION_HELP[parameter.name],
                )
            elif parameter.annotation is FileFeed:
                command.add_argument(
                    "--feed",
                    required=True,
                    help="folder into which files are delivered",
                )
                command.add_argument(
                    "--files-per-batch", type=int, default=FileFeed.files_per_batch
                )
                command.add_argument(
                    "--interval",
                    help="keep watching the feed this often, such as '1 minute'",
                )
        command.add_argument(
            "--master",
            help="Spark master; by default the one that spark-submit was given",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print of each result",
        )
    return parser


def _print_result(result: object, n_rows: int) -> None:
    if isinstance(result, DataFrame):
        result.show(n_rows)
    elif isinstance(result, tuple):
        for name, value in result._asdict().items():
            print(f"{name}:")
            _print_result(value, n_rows)
    elif result is not None:
        print(result)
