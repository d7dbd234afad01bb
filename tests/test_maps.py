"""Tests for marker clustering, route polylines and point-to-route proximity."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from gleanery.operators.proximity import points_near_paths
from gleanery.operators.radius_clusters import radius_clusters
from gleanery.plans import maps
from gleanery.plans.maps import sql
from gleanery.plans.maps.markers import grid_clusters, filter_valid_points
from gleanery.sources.tables import create_local_table, read_table
from tests.building import make_response, read_rows
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    job_names,
    get_physical_plan,
)

SQL_CASES = [
    (maps.route_summary, sql.ROUTE_SUMMARIES),
    (maps.route_line_layer, sql.ROUTE_VERTICES),
    (maps.route_length_check, sql.ROUTE_LENGTHS),
    (maps.markers_along_routes, sql.MARKERS_ALONG_ROUTES),
    (maps.map_marker_clusters, sql.GRID_CLUSTERS),
]

# The example from the encoded polyline docs, followed by synthetic boundary and malformed cases.
GEOMETRIES = [
    "_p~iF~ps|U_ulLnnqC_mqNvxq`@",
    "????",
    "~~~~~~^?",
    "???",
    "??_",
    "??\n",
    "",
    None,
    5,
]
EDGE_CASE_ROUTES = [
    *(
        make_response(i, "route", {"routes": [{"geometry": g}, {}]})
        for i, g in enumerate(GEOMETRIES)
    ),
    *[
        make_response(
            20, "route", {"routes": [{"geometry": "??", "summary": {"distance": 7}}]}
        )
    ]
    * 2,
    make_response(21, "route", {"error": "no route"}),
]
COORDINATES = [
    (0.0, 0.0),
    (0.0, 0.0),
    (90.0, 180.0),
    (-90.0, -180.0),
    (math.nan, 1.0),
    (None, 1.0),
]
EDGE_CASE_POINTS = [
    {"point_id": i, "pref_name": f"p{i}", "lat": lat, "lon": lon}
    for i, (lat, lon) in enumerate(COORDINATES)
]


@pytest.mark.parametrize("job, statement", SQL_CASES, ids=job_names(SQL_CASES))
def test_results_match_reference_sql(spark, data, tables, job, statement):
    for input_dir in (
        data,
        tables(api_responses=EDGE_CASE_ROUTES, map_points=EDGE_CASE_POINTS),
    ):
        assert_matches_sql(job(spark, input_dir), statement, input_dir)


def test_paths_are_written_in_both_axis_orders(spark, tables, output):
    maps.route_line_layer(spark, tables(api_responses=EDGE_CASE_ROUTES), output)
    path = spark.read.parquet(f"{output}/paths").filter("response_id = 0").first()
    assert path.lat_lon == [[38.5, -120.2], [40.7, -120.95], [43.252, -126.453]]
    assert path.lon_lat == [[-120.2, 38.5], [-120.95, 40.7], [-126.453, 43.252]]
    reasons = dict(
        spark.read.parquet(f"{output}/quarantine")["response_id", "reason"].collect()
    )
    assert reasons == dict.fromkeys(range(3, 9), "bad_geometry") | {21: "no_route"}


def test_layers_built_from_csv_are_partitioned_by_zoom(spark, tmp_path, output):
    source = tmp_path / "points.csv"
    source.write_text(
        'id,name,lat,lon\r\n1,"a,b",35,135\r\n2,c,35.1,135\r\n3,d,north,135\r\n'
    )
    maps.map_marker_clusters(spark, str(source), output, min_zoom=3, max_zoom=12)
    assert len(list(Path(output, "clusters").glob("zoom=*"))) == 10
    for zoom, labels in ((3, [(None,)]), (12, [("a,b",), ("c",)])):
        layer_df = spark.read.parquet(f"{output}/clusters/zoom={zoom}")
        assert_same_rows(layer_df.select("label"), labels)
    assert spark.read.parquet(f"{output}/markers").count() == 2
    assert spark.read.parquet(f"{output}/quarantine").first().point_id == 3


def test_grid_clusters_do_not_shuffle_after_zoom_explode(spark, data):
    markers_df = filter_valid_points(read_table(spark, data, "map_points"))
    plan = get_physical_plan(grid_clusters(markers_df, 0, 18, 80))
    after_explode, _ = plan.split("Generate", 1)
    assert "Exchange" not in after_explode
    assert "Join" not in plan


@pytest.mark.parametrize("low, high", [(0, 18), (7, 7), (4, 9), (2, 11)])
def test_layers_from_multiple_tasks_are_complete_and_sorted(
    spark, data, output, as_if_large, low, high
):
    clusters_df = maps.map_marker_clusters(
        spark, data, output, min_zoom=low, max_zoom=high
    )
    statement = (
        f"SELECT * FROM ({sql.GRID_CLUSTERS}) WHERE zoom BETWEEN {low} AND {high}"
    )
    assert_matches_sql(clusters_df, statement, data)
    for path in Path(output, "clusters").glob("zoom=*/*.parquet"):
        cells = [
            (row["cell_x"], row["cell_y"]) for row in pq.read_table(path).to_pylist()
        ]
        assert cells == sorted(cells)


@pytest.mark.parametrize(
    "points, expected",
    [
        ([], []),
        ([(1, "a", None)], []),
        ([(1, None, 0.0), (2, "", 90.0)], [(1, 1, None), (2, 1, "")]),
        ([(1, None, 0.0), (2, "b", 0.0)], [(1, 2, None)]),
        ([(1, "a", 0.0), (1, "b", None)], [(1, 1, "a")]),
        ([(1, "a", 0.0), (1, "a", 0.0)], [(1, 2, None)] * 2),
        (
            [(1, "a", 0.0), (1, "b", 90.0)],
            [(x, 1, name) for x in (1, 2) for name in "ab"],
        ),
        ([(None, "a", 0.0), (None, "b", 90.0), (3, "c", 90.0)], [(2, 2, None)]),
    ],
    ids=[
        "empty",
        "invalid",
        "no name",
        "one name",
        "invalid twin",
        "copy",
        "same id",
        "no id",
    ],
)
def test_clustering_with_null_or_duplicate_ids_and_names(
    spark, tables, points, expected
):
    rows = [
        {"point_id": i, "pref_name": name, "lat": 0.0, "lon": lon}
        for i, name, lon in points
    ]
    clusters_df = maps.map_marker_clusters(spark, tables(map_points=rows), max_zoom=5)
    assert_same_rows(
        clusters_df.filter("zoom = 0").select("cell_x", "n_points", "label"), expected
    )


def reference_clusters(points, radius):
    centers, assignments = [], {}
    for point_id, x, y in sorted(points):
        squared_distances = [
            ((x - cx) ** 2 + (y - cy) ** 2, i) for i, cx, cy in centers
        ]
        nearest = min(squared_distances, default=(math.inf, None))
        if nearest[0] > radius**2:
            centers.append((point_id, x, y))
        assignments[point_id] = nearest[1] if nearest[0] <= radius**2 else point_id
    sizes = Counter(assignments.values())
    return [
        (point_id, cluster, sizes[cluster]) for point_id, cluster in assignments.items()
    ]


def test_marker_radius_clusters_match_sequential_reference(spark, data):
    width, pixels = 256 * 2**10, []
    for point_id, _, lat, lon in (
        point.values() for point in read_rows(data, "map_points")
    ):
        if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180:
            phi = math.radians(max(-85.0511, min(85.0511, lat)))
            y = width * (1 - math.asinh(math.tan(phi)) / math.pi) / 2
            pixels.append((point_id, width * (lon + 180) / 360, y))
    assert_same_rows(
        maps.marker_radius_clusters(spark, data), reference_clusters(pixels, 80)
    )


def test_radius_clusters_handle_dense_regions_chains_and_ties(spark):
    rng = random.Random(4)
    dense = [(rng.gauss(0, 1.5), rng.gauss(0, 1.5)) for _ in range(3000)]
    lattice = [(25.0 + rng.randrange(15), float(rng.randrange(9))) for _ in range(400)]
    shuffled = dense + lattice + [(0.5, 0.5)] * 1500
    rng.shuffle(shuffled)
    # The chain spans several tiles, and each point's assignment depends on the previous point.
    coords = [(-0.7 * i, 20.0) for i in range(150)] + shuffled
    points = [(i - 50, x, y) for i, (x, y) in enumerate(coords)]
    points_df = create_local_table(spark, points, "point_id bigint, x double, y double")
    assert_same_rows(radius_clusters(points_df, 1), reference_clusters(points, 1))


@pytest.mark.parametrize("lat, lon", [(35.0, 135.0), (0.0, 180.0), (89.9995, 0.0)])
def test_proximity_counts_are_exact_in_dense_regions(spark, lat, lon):
    rng = np.random.default_rng(6)

    def sample_points(count, stddev):
        dlat, dlon = rng.normal(0, stddev, (2, count))
        dlon /= math.cos(math.radians(lat))
        return np.column_stack(
            [np.minimum(lat + dlat, 90), (lon + dlon + 180) % 360 - 180]
        )

    dense = sample_points(2500, 0.0006)
    sparse = sample_points(300, 0.003)
    hotspots = sample_points(2, 0.001)
    points = np.vstack([dense, sparse, np.repeat(hotspots, 700, axis=0)])
    paths = [sample_points(6, 0.002) for _ in range(25)]
    expected = []
    for path_id, path in enumerate(paths):
        a = np.radians(path[:, None])
        b = np.radians(points[None])
        sin_sq = np.sin((a - b) / 2) ** 2
        haversine = (
            sin_sq[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * sin_sq[..., 1]
        )
        seqs, point_indices = np.nonzero(
            2 * 6371000 * np.arcsin(np.sqrt(haversine)) <= 100
        )
        if len(point_indices):
            expected.append(
                (path_id, len(set(point_indices)), int(seqs.min()), int(seqs.max()))
            )

    rows = [
        (i, seq, *vertex)
        for i, path in enumerate(paths)
        for seq, vertex in enumerate(path)
    ]
    vertices_df = create_local_table(
        spark, rows, "path int, seq int, lat double, lon double"
    )
    points_df = create_local_table(spark, points, "lat double, lon double")
    assert_same_rows(points_near_paths(vertices_df, "path", points_df, 100), expected)
