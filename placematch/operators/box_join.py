"""Point-in-bounding-box join, implemented as an equi-join on grid cells.

Box sizes vary too widely for a single grid resolution. Each box is assigned the finest grid in
which it spans at most five cells per side, and points are replicated to every grid level in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit

from placematch.functions.geo import is_located
from placematch.operators import skew

# A grid of level n has cells of 4**n degrees: from about 100 metres to most of the globe.
_FINEST, _COARSEST = -5, 4
_CELL_KEY = ["_level", "_column", "_row"]
_MAX_CELLS_PER_BOX = 25


def points_in_boxes(
    boxes: DataFrame, points: DataFrame, lat_col: str, lon_col: str
) -> DataFrame:
    """Join each box to the located points inside it or on its boundary, keeping all columns.

    Boxes have ``min_lon``, ``min_lat``, ``max_lon`` and ``max_lat``. Both inputs are read more
    than once, so they should be materialized.
    """

    def clamp_sql(bound: str) -> str:
        return f"least(greatest({bound}, -180), 180)"

    def cell_index_sql(coordinate: str) -> str:
        return f"floor({coordinate} / pow(4, _level))"

    def explode_cells_sql(axis: str) -> str:
        first, last = (
            cell_index_sql(clamp_sql(f"{bound}_{axis}")) for bound in ("min", "max")
        )
        return f"explode(sequence({first}, {last}))"

    extents = [
        f"{clamp_sql(f'max_{axis}')} - {clamp_sql(f'min_{axis}')}"
        for axis in ("lon", "lat")
    ]
    level_sql = f"ceil(log(4, greatest({', '.join(extents)}))) - 1"
    boxes = boxes.selectExpr(
        "*", f"int(least(greatest({level_sql}, {_FINEST}), {_COARSEST})) _level"
    )
    box_counts_by_level = dict(boxes.groupBy("_level").count().collect())

    box_cells = boxes.selectExpr("*", f"{explode_cells_sql('lon')} _column").selectExpr(
        "*", f"{explode_cells_sql('lat')} _row"
    )
    point_cells = (
        points.filter(is_located(lat_col, lon_col))
        .withColumn(
            "_level", explode(lit(sorted(box_counts_by_level)).cast("array<int>"))
        )
        .selectExpr(
            "*", f"{cell_index_sql(lon_col)} _column", f"{cell_index_sql(lat_col)} _row"
        )
    )
    if (
        sum(box_counts_by_level.values()) * _MAX_CELLS_PER_BOX
        <= skew.MAX_BROADCAST_ROWS
    ):
        candidates = point_cells.join(broadcast(box_cells), _CELL_KEY)
    else:
        candidates = skew.salted_join(point_cells, box_cells, _CELL_KEY)
    is_inside = f"{lon_col} BETWEEN min_lon AND max_lon AND {lat_col} BETWEEN min_lat AND max_lat"
    return candidates.filter(is_inside).drop(*_CELL_KEY)
