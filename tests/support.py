"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from placematch.sources.tables import SCHEMAS, table_path

JSON_COLUMNS = {"tags", "extra_features"}
TOLERANCE = 1e-7

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet. Omitted tables are empty, and missing values are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, schema_ddl in SCHEMAS.items():
        fields = [column.split() for column in schema_ddl.split(",")]
        schema = pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
        )
        table = pa.Table.from_pylist(tables.get(table_name, []), schema)
        pq.write_table(table, table_path(data_dir, table_name))
    return str(data_dir)


def write_landing_file(landing_dir: Path, *records: dict) -> str:
    """Write the records to a new JSON Lines file in the landing directory."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    lines = [json.dumps(record, default=datetime.isoformat) for record in records]
    (landing_dir / f"{len(list(landing_dir.iterdir()))}.json").write_text(
        "\n".join(lines)
    )
    return str(landing_dir)


def metres_to_lat_degrees(metres: float) -> float:
    """Convert a north-south distance in metres to degrees of latitude."""
    return math.degrees(metres / 6_371_000)


def haversine_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def timestamp_at_hour(hour: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(hours=hour)


def fsq(id: str, metres: float = 0, **values) -> dict:
    """Build a Foursquare row located `metres` north of a fixed origin."""
    return {"id": id, "lat": 10 + metres_to_lat_degrees(metres), "lng": 20.0, **values}


def osm(id: int, metres: float = 0, tags: dict | str | None = None, **values) -> dict:
    """Build an OSM row located `metres` north of the same origin as `fsq`."""
    tags_json = tags if isinstance(tags, str) else json.dumps(tags or {})
    return {**element(id, metres), "tags": tags_json, **values}


def entry(
    id: str | None, metres: float = 0, category: str | None = None, **values
) -> dict:
    """Build one result entry of a Foursquare API page."""
    main_geocode = {"latitude": 10 + metres_to_lat_degrees(metres), "longitude": 20.0}
    categories = [{"name": category}] if category else []
    return {
        "fsq_id": id,
        "geocodes": {"main": main_geocode},
        "categories": categories,
        **values,
    }


def element(id: int | None, metres: float = 0, **tags) -> dict:
    """Build one node element of an OSM API response."""
    return {
        "id": id,
        "type": "node",
        "lat": 10 + metres_to_lat_degrees(metres),
        "lon": 20.0,
        "tags": tags,
    }


def page(
    page_id: int, at: float, *entries, cursor: str | None = None, **values
) -> dict:
    """Build a raw landing record for a Foursquare page fetched at hour `at`."""
    body = json.dumps({"results": entries, "context": {"next_cursor": cursor}})
    envelope = {
        "page_id": page_id,
        "run_id": 1,
        "page_no": 0,
        "fetched_at": timestamp_at_hour(at),
    }
    return {**envelope, "http_status": 200, "body": body, **values}


def response(response_id: int, at: float, *elements, **values) -> dict:
    """Build a raw landing record for an OSM response fetched at hour `at`."""
    envelope = {
        "response_id": response_id,
        "run_id": 1,
        "fetched_at": timestamp_at_hour(at),
    }
    return {
        **envelope,
        "http_status": 200,
        "body": json.dumps({"elements": elements}),
        **values,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples (nulls last) for comparison with literals."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def _normalise_json(text: str | None):
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _to_comparable_rows(table: pa.Table) -> list[tuple]:
    columns = [
        list(map(_normalise_json, values)) if name in JSON_COLUMNS else values
        for name, values in table.to_pydict().items()
    ]

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            repr(round(value, 9) + 0.0) for value in row if isinstance(value, float)
        ]

    return sorted(zip(*columns), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return type(left) is type(right) and left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        _to_comparable_rows(actual), _to_comparable_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def collect_shuffle_metrics(
    df: DataFrame, metric: str = "shuffleRecordsWritten"
) -> list[int]:
    """Execute the DataFrame and return `metric` for each shuffle since its last materialized input."""
    df.collect()
    values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            values.append(node.metrics().apply(metric).value())
        nodes += [children.apply(i) for i in range(children.size())]
    return values


def spy_on_first_argument(monkeypatch, target, name: str) -> list:
    """Spy on a function and return a list of each call's first argument. The original still runs."""
    captured_args = []
    original = getattr(target, name)

    def wrapper(first_arg, *args, **kwargs):
        captured_args.append(first_arg)
        return original(first_arg, *args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return captured_args


def random_global_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate random (latitude, longitude) points worldwide, between 80 degrees south and north."""
    rng = random.Random(seed)
    return [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(count)]
