"""Test map file I/O and the spatial join of listings to wards."""

import json
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull, spark_partition_id

from fairlease.jobs import maps as map_jobs
from fairlease.jobs.importing import import_files
from fairlease.operators import transit, wards
from fairlease.plans import cleaning_sql, maps, maps_sql
from fairlease.sources import map_files
from fairlease.sources.tables import InputError
from tests.awkward import make_listing, make_square_ring
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    make_input_df,
    read_rows,
    sql_rows,
    write_tables,
)


def read_city_documents(directory: Path) -> dict[str, list]:
    """Return the parsed documents in each city partition, ordered by file name."""
    return {
        city_dir.name.removeprefix("city_slug="): [
            json.loads(file.read_text()) for file in sorted(city_dir.glob("part-*"))
        ]
        for city_dir in directory.rglob("city_slug=*")
    }


def parse_polygons(geometry: str | None) -> list:
    try:
        shape = json.loads(geometry)
        polygons = {
            "Polygon": [shape["coordinates"]],
            "MultiPolygon": shape["coordinates"],
        }[shape["type"]]
        return [
            [
                [(Fraction(vertex[0]), Fraction(vertex[1])) for vertex in ring]
                for ring in polygon
            ]
            for polygon in polygons
            if polygon
        ]
    except (TypeError, ValueError, LookupError):
        return []


def locate_point_in_ring(ring: list, x: Fraction, y: Fraction) -> str:
    """Classify a point as "inside", "outside" or "border" using northward ray casting with exact arithmetic."""
    crossings = 0
    for start, end in zip(ring, ring[1:] + ring[:1]):
        (x1, y1), (x2, y2) = sorted([start, end])
        if x1 == x == x2 and y1 <= y <= y2:
            return "border"
        if x1 <= x <= x2 and x1 < x2:
            edge_y = y1 + (y2 - y1) * (x - x1) / (x2 - x1)
            if edge_y == y:
                return "border"
            crossings += x < x2 and edge_y > y
    return "inside" if crossings % 2 else "outside"


def expected_flood_risk(data_dir: str) -> list[dict]:
    polygons = []
    for ward in sql_rows(data_dir, f"{maps_sql.ANNOTATED_WARDS_SQL} ORDER BY ward_id"):
        for exterior, *holes in parse_polygons(ward["geometry"]):
            xs, ys = ([float(vertex[axis]) for vertex in exterior] for axis in (0, 1))
            polygons.append((ward, exterior, holes, min(xs), max(xs), min(ys), max(ys)))
    expected = []
    for listing in sql_rows(data_dir, cleaning_sql.CLEAN_LISTINGS_SQL):
        x, y = listing["lng"], listing["lat"]
        containing_wards = (
            ward
            for ward, exterior, holes, west, east, south, north in (
                polygons if None not in (x, y) else []
            )
            if west <= x <= east and south <= y <= north
            if locate_point_in_ring(exterior, Fraction(x), Fraction(y)) != "outside"
            if all(
                locate_point_in_ring(hole, Fraction(x), Fraction(y)) != "inside"
                for hole in holes
            )
        )
        ward = next(containing_wards, {})
        expected.append(
            {"listing_id": listing["listing_id"]}
            | {name: ward.get(name) for name in ("ward_id", "ward_label", "flood_risk")}
        )
    return expected


def test_ward_assignment_matches_exact_point_in_polygon(spark, data_dir):
    assert_same_rows(
        maps.listing_flood_risk(spark, data_dir), expected_flood_risk(data_dir)
    )


def test_ward_assignment_is_unchanged_without_broadcast(spark, awkward_dir, settings):
    settings(LARGE_DATA_CONF)
    assert_same_rows(
        maps.listing_flood_risk(spark, awkward_dir), expected_flood_risk(awkward_dir)
    )


def test_ward_assignment_includes_boundaries_and_excludes_holes(spark):
    ward_with_hole = {
        "ward_id": 1,
        "geometry": json.dumps(
            {
                "type": "Polygon",
                "coordinates": [make_square_ring(0, 0, 4), make_square_ring(1, 1, 2)],
            }
        ),
    }
    ward_by_point = {
        (0, 0): 1,
        (4, 2): 1,
        (0.5, 1): 1,
        (1, 2): 1,
        (3, 3): 1,
        (2, 2): None,
        (-1, 4): None,
        (2, 4.01): None,
        (2, None): None,
    }
    points = make_input_df(
        spark,
        "raw_listings",
        [make_listing(i, lng=x, lat=y) for i, (x, y) in enumerate(ward_by_point)],
    )
    assert collect_column(
        wards.with_ward(points, make_input_df(spark, "wards", [ward_with_hole])),
        "ward_id",
    ) == list(ward_by_point.values())


def test_station_job_writes_one_ordered_array_per_configured_city(
    spark, awkward_dir, tmp_path
):
    stations = map_jobs.publish_stations(spark, awkward_dir, str(tmp_path))
    documents = read_city_documents(tmp_path)
    assert documents.keys() == {"alder", "birch", "cedar", "broken"}
    for slug, (array,) in documents.items():
        assert [entry["name"] for entry in array] == collect_column(
            stations.filter(col("city_slug") == slug), "name", "pos"
        )
    assert documents["cedar"] == [[]]
    assert_same_rows(
        map_files.read_stations(spark, f"{tmp_path}/metro_stations"),
        transit.to_station_table(stations),
    )


@pytest.mark.parametrize("publish", [map_jobs.publish_stations, map_jobs.publish_lines])
def test_single_city_rerun_overwrites_only_its_partition(
    spark, awkward_dir, tmp_path, publish
):
    publish(spark, awkward_dir, f"{tmp_path}/out")
    before = read_city_documents(tmp_path / "out")
    cities_only_dir = write_tables(
        tmp_path / "in", transit_cities=read_rows(awkward_dir, "transit_cities")
    )
    publish(spark, cities_only_dir, f"{tmp_path}/out", "alder")
    assert before["alder"] != before["cedar"]
    assert read_city_documents(tmp_path / "out") == before | {"alder": before["cedar"]}
    with pytest.raises(InputError, match="nowhere"):
        publish(spark, awkward_dir, f"{tmp_path}/out", "nowhere")


def test_line_job_writes_line_strings(spark, awkward_dir, tmp_path):
    map_jobs.publish_lines(spark, awkward_dir, str(tmp_path))
    features = [
        {
            "type": "Feature",
            "properties": {
                name: line[name]
                for name in ("ref", "name", "color", "status", "open_year")
            },
            "geometry": {"type": "LineString", "coordinates": line["coordinates"]},
        }
        for line in sql_rows(
            awkward_dir,
            f"FROM ({maps_sql.METRO_LINES_SQL}) WHERE city_slug = 'alder' ORDER BY pos",
        )
    ]
    assert read_city_documents(tmp_path)["alder"] == [
        {"type": "FeatureCollection", "features": features}
    ]
    assert read_city_documents(tmp_path)["cedar"] == [
        {"type": "FeatureCollection", "features": []}
    ]


def test_ward_job_preserves_geometry_and_reports_risk_counts(
    spark, sample_dir, awkward_dir, tmp_path
):
    map_jobs.publish_wards(spark, awkward_dir, str(tmp_path))
    layer = map_jobs.publish_wards(spark, sample_dir, str(tmp_path))
    assert_matches_sql(layer.risk_counts, sample_dir, maps_sql.WARD_RISK_COUNTS_SQL)
    expected = sql_rows(sample_dir, f"{maps_sql.ANNOTATED_WARDS_SQL} ORDER BY ward_id")
    assert read_city_documents(tmp_path).keys() == {
        ward["city_slug"] for ward in expected
    }
    for slug, (collection,) in read_city_documents(tmp_path).items():
        assert [
            feature["properties"] | {"city_slug": slug, "geometry": feature["geometry"]}
            for feature in collection["features"]
        ] == [
            ward | {"geometry": json.loads(ward["geometry"] or "null")}
            for ward in expected
            if ward["city_slug"] == slug
        ]


def test_large_city_is_written_as_one_ordered_document(spark, tmp_path):
    items = spark.range(600_001).selectExpr(
        "if(id = 0, 'small', 'large') city_slug", "-id pos", "string(id) item"
    )
    map_files.write_documents(
        items, items.limit(0), map_files.JSON_ARRAY, str(tmp_path)
    )
    assert read_city_documents(tmp_path) == {
        "large": [list(range(600_000, 0, -1))],
        "small": [[0]],
    }


def test_supports_many_cities_and_risk_levels(spark):
    corners = [(i // 40 * 3.0, i % 40 * 3.0) for i in range(1001)]
    cities = [
        {
            "city_slug": str(i),
            "network_pattern": "M",
            "south": lat,
            "west": lon,
            "north": lat + 2,
            "east": lon + 2,
        }
        for i, (lat, lon) in enumerate(corners)
    ]
    stop = {"type": "node", "tags": {"network": "Metro", "railway": "station"}}
    stops = [
        stop | {"pos": i, "lat": lat + 2, "lon": lon}
        for i, (lat, lon) in enumerate(corners)
    ]
    assigned = transit.assign_to_cities(
        make_input_df(spark, "osm_elements", stops),
        make_input_df(spark, "transit_cities", cities),
    )
    assert collect_column(assigned, "city_slug", "pos") == list(map(str, range(1001)))

    levels = make_input_df(
        spark,
        "risk_levels",
        [{"risk": str(i), "severity_order": i} for i in range(1001)],
    )
    annotated = spark.range(3).selectExpr(
        "'alder' as city_slug", "if(id = 0, '0', '1000') as flood_risk"
    )
    assert collect_column(
        wards.risk_counts(annotated, levels), "n_wards", "severity_order"
    ) == [1, *[0] * 999, 2]


def test_bad_response_is_quarantined_without_failing_other_cities(spark, tmp_path):
    # The corrupt responses are synthetic.
    stop = {"type": "node", "lat": 1, "lon": 2, "tags": {"name": "Mill"}}
    way = {"type": "way", "geometry": [{"lat": 1, "lon": 2}] * 2}
    route = {"type": "relation", "tags": {"ref": "1"}, "members": [way]}
    valid_json = json.dumps({"elements": [stop, stop, route]})
    responses = {"good": valid_json, "bare": "{}"}
    responses |= {
        "cut": valid_json[:-3],
        "html": "<html>",
        "twice": valid_json * 2,
        "list": "[]",
        "void": "",
    }
    (tmp_path / "responses").mkdir()
    for slug, text in responses.items():
        (tmp_path / f"responses/{slug}.json").write_text(text)
    input_dir = write_tables(
        tmp_path / "in",
        transit_cities=[{"city_slug": slug} for slug in [*responses, "absent"]],
    )

    def run_import(slug: str | None = None) -> dict:
        report = map_jobs.import_transit(
            spark, f"{tmp_path}/responses", input_dir, f"{tmp_path}/out", slug
        )
        return {row[0]: row[1:] for row in report.collect()}

    def read_quarantined() -> dict:
        return dict(
            spark.read.parquet(f"{tmp_path}/out/bad_responses")
            .select("city_slug", "file_name")
            .collect()
        )

    bad_files = {slug: f"{slug}.json" for slug in ("cut", "html", "twice", "list")} | {
        "void": None,
        "absent": None,
    }
    ok_reports = {"good": ("ok", 3, 1, 1, 2), "bare": ("ok", 0, 0, 0, 0)}
    assert run_import() == dict.fromkeys(bad_files, ("failed", 0, 0, 0, 0)) | ok_reports
    assert read_quarantined() == bad_files
    stations = read_city_documents(tmp_path / "out/metro_stations")
    assert (stations["cut"], stations["good"][0][0]["name"]) == ([[]], "Mill")
    assert (
        import_files(
            spark, "osm_elements", f"{tmp_path}/responses", f"{tmp_path}/tables"
        ).count()
        == 3
    )

    (tmp_path / "responses/cut.json").write_text(valid_json)
    assert run_import("cut") == {"cut": ("ok", 3, 1, 1, 2)}
    assert read_city_documents(tmp_path / "out/metro_stations") == stations | {
        "cut": stations["good"]
    }
    assert read_quarantined().keys() == bad_files.keys() - {"cut"}


def test_document_with_one_item_per_line_is_parsed_in_splits(spark, tmp_path, settings):
    item_expr = (
        "to_json(struct(id as pos, struct(string(id) as name) as properties)) as item"
    )
    items = spark.range(2_000).selectExpr(
        "'alder' as city_slug", "id as pos", item_expr
    )
    map_files.write_documents(
        items, items.limit(1), map_files.MAP_RESPONSE, f"{tmp_path}/responses"
    )
    map_files.write_documents(
        items, items.limit(0), map_files.FEATURE_COLLECTION, f"{tmp_path}/layers"
    )
    settings({"spark.sql.files.maxPartitionBytes": 20_000})
    elements = map_files.read_map_responses(
        spark, f"{tmp_path}/responses"
    ).elements.select("place", "pos")
    features = map_files.read_layers(spark, f"{tmp_path}/layers").features.selectExpr(
        "pos.feature_no - 1", "int(name)"
    )
    for df in (elements, features):
        rows = df.withColumn("task", spark_partition_id()).collect()
        assert sorted(row[:2] for row in rows) == [(i, i) for i in range(2_000)]
        assert max(Counter(row.task for row in rows).values()) < 1_000


def test_line_breaks_do_not_affect_response_parsing(spark, tmp_path):
    # The corrupt responses are synthetic.
    item_lines = '{"pos":0}\n,{"pos":1}\n,{"pos":2}\n,{"pos":3}'
    base_json = '{"elements":[' + item_lines + "]}"
    valid = {
        "plain": base_json,
        "windows": "\N{BYTE ORDER MARK}" + base_json.replace("\n", "\r\n"),
        "uneven": '{"elements":[' + item_lines + ',{"pos":4}\n,' + item_lines + "]}",
        "elsewhere": '{"notes":[' + item_lines + '],"elements":[{"pos":7}]}',
        "nested": '{"elements":[{"pos":8,"parts":[' + item_lines + "]}]}",
    }
    corrupt = {
        "cut": base_json[:-5],
        "twice": base_json * 2,
        "trailed": base_json + "\nx",
        "holed": base_json.replace("2", "?"),
    }
    for slug, text in (valid | corrupt).items():
        (tmp_path / f"{slug}.json").write_bytes(text.encode())
    elements, files = map_files.read_map_responses(spark, str(tmp_path))
    assert sorted(files.select("city_slug", isnull("reason")).collect()) == [
        (slug, slug in valid) for slug in sorted(valid | corrupt)
    ]
    assert sorted(elements.select("city_slug", "place", "pos").collect()) == [
        (slug, position, element["pos"])
        for slug in sorted(valid)
        for position, element in enumerate(json.loads(valid[slug].encode())["elements"])
    ]


def test_annotation_preserves_other_fields_and_is_idempotent(spark, tmp_path):
    properties = {"name": " a", "zone": "007", "n": 7, "yes": "true", "none": None}
    properties |= {'é"\\': [1.5, {"_x": "\n"}], "flood_risk": 1}
    point = {"type": "Point", "coordinates": [72.123456789, 19]}
    feature = {"type": "Feature", "id": 3, "geometry": point, "properties": properties}
    layer = {
        "type": "FeatureCollection",
        "crs": {"name": "x"},
        "features": [feature, {"properties": None}],
    }
    (tmp_path / "files").mkdir()
    (tmp_path / "files/wards_alder.geojson").write_text(json.dumps(layer, indent=1))
    risk = {
        "lookup_order": 1,
        "city_slug": "alder",
        "ward": "A",
        "risk": "high",
        "label": "Docks",
        "notes": "",
    }
    level = {"risk": "high", "color": "#f00", "label": "H"}
    input_dir = write_tables(tmp_path / "in", ward_risk=[risk], risk_levels=[level])
    expected_features = [
        feature
        | {
            "properties": properties
            | dict(zip(wards.ANNOTATION_COLUMNS, ["high", "#f00", "H", "Docks", ""]))
        },
        {
            "properties": dict(
                zip(wards.ANNOTATION_COLUMNS, ["medium", None, None, "NONE", ""])
            )
        },
    ]
    for source in ("files", "out/ward_flood_risk"):
        properties_df = map_jobs.annotate_ward_files(
            spark, f"{tmp_path}/{source}", input_dir, f"{tmp_path}/out"
        )
        assert read_city_documents(tmp_path / "out") == {
            "alder": [layer | {"features": expected_features}]
        }
    actual = {
        row.property: row[3:]
        for row in properties_df.filter("feature_no = 1").collect()
    }
    assert [actual[name] for name in properties] == [
        *[
            ("string", " a"),
            ("string", "007"),
            ("number", "7"),
            ("string", "true"),
            ("null", None),
        ],
        *[("array", '[1.5,{"_x":"\\n"}]'), ("string", "high")],
    ]
    (tmp_path / "files/birch.geojson").write_text("{}")
    with pytest.raises(InputError, match="birch.geojson"):
        map_files.read_layers(spark, f"{tmp_path}/files")


def test_city_slug_is_derived_from_file_name(spark, tmp_path):
    stations = [
        {"name": " मध्य", "lat": 10, "lng": 70.5, "lines": []},
        {"name": "Unplaced", "lat": 0, "lng": 70},
    ]
    (tmp_path / "metro_stations_new-alder.json").write_text(
        json.dumps(stations, indent=2)
    )
    (tmp_path / "birch.json").write_text("[\n]")
    (station,) = map_files.read_stations(spark, str(tmp_path)).collect()
    assert (station.city_slug, station.name, station.lat, station.lines) == (
        "new-alder",
        " मध्य",
        10.0,
        [],
    )


def test_import_preserves_element_order_and_assigns_positions(
    spark, tmp_path, tmp_path_factory
):
    track = [{"lat": 2.0, "lon": 1.0}, {"lat": 1.0, "lon": 2.0}]
    relation = {
        "type": "relation",
        "id": 9,
        "tags": {"name:en": "Red", "a.b": "c"},
        "members": [{"type": "way", "geometry": track}],
    }
    (tmp_path / "b.json").write_text(
        json.dumps({"version": 0.6, "elements": [{"type": "way"}]})
    )
    (tmp_path / "a.json").write_text(
        json.dumps(
            {"elements": [{"type": "node", "lat": 1, "lon": "NaN"}, relation]}, indent=1
        )
    )
    imported = import_files(
        spark, "osm_elements", str(tmp_path), str(tmp_path_factory.mktemp("imported"))
    )
    node, route, way = imported.orderBy("pos").collect()
    assert [(row.pos, row.type) for row in (node, route, way)] == [
        (1, "node"),
        (2, "relation"),
        (3, "way"),
    ]
    assert (node.lat, node.lon) == (1.0, None)
    assert (route.tags, route.asDict(recursive=True)["members"]) == (
        relation["tags"],
        relation["members"],
    )


def test_ward_files_support_mixed_geometry_types(spark, tmp_path):
    geometries = [
        {"type": "Polygon", "coordinates": [make_square_ring(0.1, 0, 4)]},
        {"coordinates": [[make_square_ring(1, 1, 2)]], "type": "MultiPolygon"},
        None,
    ]
    features = [
        {"geometry": geometry, "properties": {"name": name}}
        for geometry, name in zip(geometries, ["é ", "", None])
    ]
    (tmp_path / "alder.geojson").write_text(
        json.dumps({"features": features}, indent=1, ensure_ascii=False)
    )
    actual = map_files.read_wards(spark, str(tmp_path)).orderBy("feature_no").collect()
    assert [(row.name, row.geometry_type) for row in actual] == [
        ("é ", "Polygon"),
        ("", "MultiPolygon"),
        (None, None),
    ]
    assert [json.loads(row.geometry or "null") for row in actual] == geometries
