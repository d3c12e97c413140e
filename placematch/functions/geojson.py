"""Column expressions that serialize rows as GeoJSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, concat, lit, struct, to_json


def point_feature(lat: str, lon: str, properties: Sequence[Column | str]) -> Column:
    """Serialize a Feature with a Point geometry as single-line JSON, including null fields."""
    geometry = struct(lit("Point").alias("type"), array(lon, lat).alias("coordinates"))
    feature = struct(
        lit("Feature").alias("type"),
        geometry.alias("geometry"),
        struct(*properties).alias("properties"),
    )
    return to_json(feature, {"ignoreNullFields": "false"})


def feature_collection(features: Column) -> Column:
    """Wrap an array of serialized Features in a FeatureCollection."""
    prefix = lit('{"type":"FeatureCollection","features":[')
    return concat(prefix, array_join(features, ","), lit("]}"))
