"""Test split-based JSON reading against Python's parser. All documents, valid and corrupt, are synthetic."""

import gzip
import json
import random
from collections import Counter, defaultdict
from functools import reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from fairlease.functions.delimiters import ScanSummary, json_delimiters
from fairlease.jobs.importing import import_map_extract
from fairlease.sources import map_files, splits
from fairlease.sources.json_files import read_arrays, read_documents
from fairlease.sources.tables import InputError
from tests.support import LARGE_DATA_CONF, count_shuffled_rows

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 97,
    "spark.sql.files.openCostInBytes": 0,
    "spark.sql.files.maxPartitionNum": 6,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
}


def fuzz_json_value(rng: random.Random, depth: int = 3):
    def random_string() -> str:
        return "".join(
            rng.choices(
                [*'"\\{}[],: \né🙂', '"elements":[', "\\\\"], k=rng.randrange(6)
            )
        )

    kind = rng.randrange(5 if depth else 2)
    if kind < 2:
        return random_string() if kind else rng.choice([None, True, -1.5, 7])
    values = [fuzz_json_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return (
        values
        if kind == 2
        else {rng.choice([random_string(), "elements"]): value for value in values}
    )


def fuzz_json_document(rng: random.Random) -> str:
    items = [fuzz_json_value(rng) for _ in range(rng.randrange(12))]
    members = [
        ("before", fuzz_json_value(rng)),
        ("elements", items),
        ("after", fuzz_json_value(rng)),
    ]
    layout = rng.choice(
        [
            {"separators": (",", ":")},
            {"indent": 1},
            {"indent": "\t", "ensure_ascii": False},
        ]
    )
    return json.dumps(dict(rng.sample(members, 3)), **layout)


def corrupt_text(rng: random.Random, text: str) -> str:
    offset = rng.randrange(1, len(text))
    return text[:offset] + rng.choice(
        ["", text[offset + 1 :], rng.choice('"\\{}[],x') + text[offset:]]
    )


def parse_whole_document(text: str, expected_type: type = dict) -> dict | list | None:
    try:
        value = json.loads(text.encode(), parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def assert_matches_python_parser(spark, directory: Path, texts: list[str]) -> None:
    for i, text in enumerate(texts):
        (directory / f"{i}.json").write_bytes(text.encode())
    files, items, remainders = read_documents(spark, str(directory), "elements")
    items_by_file = defaultdict(list)
    remainder_by_file = dict(remainders.collect())
    for file, position, text in sorted(items.collect()):
        items_by_file[file].append((position, json.loads(text)))
    assert files.count() == len(texts)
    for file, uri, is_object, has_array in files.collect():
        text = texts[int(Path(uri).stem)]
        expected = parse_whole_document(text)
        expects_array = isinstance((expected or {}).get("elements"), list)
        assert (is_object, has_array) == (expected is not None, expects_array), text
        assert items_by_file[file] == list(
            enumerate(expected["elements"] if expects_array else [])
        ), text
        assert json.loads(remainder_by_file.get(file, "null")) == (
            expected | {"elements": []} if expects_array else expected
        ), text


@pytest.mark.parametrize(
    "changes",
    [{}, TINY_SPLITS_CONF, TINY_SPLITS_CONF | LARGE_DATA_CONF],
    ids=["whole", "split", "large"],
)
def test_valid_and_corrupt_documents_match_python_parser(
    spark, tmp_path, settings, changes
):
    settings(changes)
    rng = random.Random(len(changes))
    valid_texts = [fuzz_json_document(rng) for _ in range(60)]
    edge_cases = [
        *[
            "{}",
            " \n",
            "[]",
            "5",
            '"{"',
            "{",
            "{}{",
            "{}{}",
            "{},",
            "x{}",
            "{} x",
            '[{"elements":[1]}]',
            "<html>",
        ],
        *["\N{BYTE ORDER MARK}" + text for text in ('{"elements":[{}]}', "{}{", "")],
        *[
            f'{{"elements":{value}}}'
            for value in (
                "[]",
                "[ ]",
                "[,]",
                "[1,]",
                "[,1]",
                "[1 2]",
                "[1}",
                "{1]",
                "{}",
            )
        ],
        *[
            f'{{"elements":{value}}}'
            for value in ('{"a":1}', '["a":1]', "{1}", "[NaN]", "['a']", "[01]", '"1"')
        ],
        *[
            '{"elements":[1],"elements":[2,3]}',
            '{"elements":[1],"elements":null}',
            '{"\\u0065lements":[[],{}]}',
        ],
        *[
            '{"a":["1"],"b":{"elements":[1]}}',
            '{"a":{"b":1,},"elements":[1]}',
            '{"elements":["\\{"]}',
        ],
    ]
    assert_matches_python_parser(
        spark,
        tmp_path,
        valid_texts
        + [corrupt_text(rng, text) for text in valid_texts * 3]
        + edge_cases,
    )


@pytest.mark.parametrize("changes", [{}, TINY_SPLITS_CONF], ids=["whole", "split"])
def test_valid_and_corrupt_arrays_match_python_parser(
    spark, tmp_path, settings, changes
):
    settings(changes)
    rng = random.Random(len(changes))
    arrays = [
        [fuzz_json_value(rng) for _ in range(rng.randrange(9))] for _ in range(30)
    ]
    valid_texts = [
        json.dumps(values, indent=rng.choice([None, 1])) for values in arrays
    ]
    edge_cases = [
        "[]",
        " [\n] ",
        "[,]",
        "[1,]",
        "[,1]",
        "[1 2]",
        "[1}",
        "[}",
        "[][]",
        "[],",
        "x[]",
        "[] x",
        "{}",
        "[{",
        "[]{",
    ]
    texts = [
        *valid_texts,
        *(corrupt_text(rng, text) for text in valid_texts * 3),
        *edge_cases,
        "\N{BYTE ORDER MARK}[{}]",
        " ",
        "[NaN]",
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.json").write_bytes(text.encode())
    files, items = read_arrays(spark, str(tmp_path))
    items_by_file = defaultdict(list)
    for file, position, text in sorted(items.collect()):
        items_by_file[file].append((position, json.loads(text)))
    assert files.count() == len(texts)
    for file, uri, is_array in files.collect():
        text = texts[int(Path(uri).stem)]
        expected = parse_whole_document(text, list)
        assert (is_array, items_by_file[file]) == (
            expected is not None,
            list(enumerate(expected or [])),
        ), text


def test_read_stations_splits_single_line_file_and_reports_truncated_file(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 20_000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    stations = [
        {
            "station_id": n,
            "name": f'"}},{{{n}]\\',
            "lat": 1.5,
            "lng": 2.5,
            "lines": ["["],
        }
        for n in range(1500)
    ]
    (tmp_path / "alder.json").write_text(json.dumps(stations))
    actual = (
        map_files.read_stations(spark, str(tmp_path)).orderBy("station_id").collect()
    )
    assert [row.asDict() for row in actual] == [
        station | {"city_slug": "alder", "is_interchange": None} for station in stations
    ]
    (tmp_path / "birch.json").write_text(json.dumps(stations[:3])[:-1])
    with pytest.raises(InputError, match="birch.json is not one whole JSON array"):
        map_files.read_stations(spark, str(tmp_path))


def test_merged_scan_summary_is_independent_of_split_boundaries():
    rng = random.Random(7)

    def scan_chunk(summary: ScanSummary, chunk: bytes) -> ScanSummary:
        data = np.frombuffer(chunk, np.uint8)
        return summary.then(ScanSummary.of(data, json_delimiters(data, summary.quoted)))

    for _ in range(300):
        text = corrupt_text(rng, fuzz_json_document(rng)).encode()
        boundaries = [
            offset
            for offset, byte in enumerate(text)
            if byte == ord("{") and rng.random() < 0.5
        ]
        chunks = [
            text[start:stop] for start, stop in pairwise([0, *boundaries, len(text)])
        ]
        assert reduce(scan_chunk, chunks, ScanSummary(0)) == scan_chunk(
            ScanSummary(0), text
        )


@pytest.mark.parametrize(
    "layout", [{"separators": (",", ":")}, {"indent": 2}], ids=["one line", "indented"]
)
def test_single_response_is_split_across_tasks_with_minimal_shuffle(
    spark, tmp_path, settings, monkeypatch, layout
):
    (tmp_path / "in").mkdir()
    elements = [{"pos": i, "tags": {"memo": '"},{"]\\'}} for i in range(20_000)]
    file_size = (tmp_path / "in/alder.json").write_text(
        json.dumps({"v": 1, "elements": elements, "z": {}}, **layout)
    )
    settings({"spark.sql.files.maxPartitionBytes": file_size // 10})
    materialized = {}
    actual = []
    materialize = splits.materialize
    monkeypatch.setattr(
        splits,
        "materialize",
        lambda df, label: materialized.setdefault(label, materialize(df, label)),
    )

    def read_elements() -> None:
        actual.extend(
            map_files.read_map_responses(spark, f"{tmp_path}/in")
            .elements.select("place", "pos")
            .collect()
        )

    assert count_shuffled_rows(spark, read_elements, tmp_path / "log") < 300
    assert sorted(actual) == [(i, i) for i in range(20_000)]
    rows_per_task = Counter(
        row[0]
        for row in materialized["fragments"].select("_metadata.file_name").collect()
    )
    assert max(rows_per_task.values()) < 2_500


def test_parallelism_change_between_passes_does_not_affect_result(
    spark, tmp_path, settings, monkeypatch
):
    settings(
        {
            "spark.sql.files.openCostInBytes": 0,
            "spark.sql.leafNodeDefaultParallelism": 3,
        }
    )
    original_with_start = splits._with_start

    def with_changed_parallelism(*tables):
        settings({"spark.sql.leafNodeDefaultParallelism": 7})
        return original_with_start(*tables)

    monkeypatch.setattr(splits, "_with_start", with_changed_parallelism)
    assert_matches_python_parser(
        spark, tmp_path, [json.dumps({"elements": [{"n": i} for i in range(300)]})]
    )


def test_extract_job_reports_bad_files_and_overwrites_tables(spark, tmp_path):
    track = [{"lat": 2.0, "lon": 1.0}, {"lat": 1.0, "lon": 2.0}]
    route = {
        "type": "relation",
        "tags": {"a": " b"},
        "members": [{"type": "way", "geometry": track}],
    }
    valid_json = json.dumps({"elements": [{"type": "node"}, route, route]}).encode()
    contents = {
        "a b+%.json": valid_json,
        "packed.json.gz": gzip.compress(valid_json),
        "cut.json": valid_json[:-1],
        "no 1.json": b"",
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    elements, bad_files = import_map_extract(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted(elements.select("file_name", "element_no", "type").collect()) == [
        (name, element_no, element_type)
        for name in ("a b+%.json", "packed.json.gz")
        for element_no, element_type in enumerate(["node", "relation", "relation"], 1)
    ]
    assert (
        elements.filter("element_no = 3").select(*route).first().asDict(recursive=True)
        == route
    )
    assert dict(bad_files.collect()) == {
        "cut.json": "not one whole JSON object",
        "no 1.json": "empty",
    }

    elements, bad_files = import_map_extract(
        spark, f"{tmp_path}/in/packed.json.gz", f"{tmp_path}/out"
    )
    assert (elements.count(), bad_files.count()) == (3, 0)


def test_feature_collection_yields_one_row_per_feature_with_raw_geometry(
    spark, tmp_path, settings
):
    settings(TINY_SPLITS_CONF)
    geometries = [
        f'{{ "coordinates": [72.12345678901234567890, {n}.50e0],\n"type":"Point"}}'
        for n in range(40)
    ]
    misleading_properties = '"properties":{"name":"\\"geometry\\":1,","geometry":{}}'
    features = [
        f'{{{misleading_properties}, "geometry" :\t{geometry} }}'
        for geometry in geometries
    ] + ["{}", "null"]
    (tmp_path / "alder.geojson").write_text(
        f'{{"type":"FeatureCollection","features":[{",".join(features)}]}}'
    )
    actual = map_files.read_wards(spark, str(tmp_path)).select(
        "feature_no", "geometry_type", "geometry"
    )
    expected = [
        (feature_no, "Point", geometry)
        for feature_no, geometry in enumerate(geometries, 1)
    ]
    assert sorted(actual.collect()) == [*expected, (41, None, None), (42, None, None)]
