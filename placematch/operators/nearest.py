"""Exact k-nearest-neighbour search on the globe, with no distance limit.

Most sites are resolved by a single radius join. Widening the radius for the rest would pair a
remote point with entire cities, so they use a branch-and-bound search over a tree of nested cubes.
At each level, a site keeps only the cubes that can still contain one of its neighbours. A cube's
children are stored in one row, so most are pruned before any shuffle. Sites next to a hot cell
also use the tree, which avoids comparing them with every target in that cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from placematch.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    is_located,
    unit_vector_sql,
)
from placematch.functions.scores import quantize
from placematch.operators import skew
from placematch.operators.ranking import top_per_group
from placematch.operators.skew import (
    HotKeys,
    broadcast_if_small,
    lookup_counted,
    lookup_join,
)
from placematch.operators.spatial_join import CELL_COLUMN, RadiusJoin
from placematch.session import run_in_parallel, materialize, materialize_all

_AXES = "xyz"
_TARGET_POSITION = [f"target_{axis}" for axis in _AXES]
_SPLITS_PER_AXIS = 4
_MAX_LEAF_TARGETS = 128

# Cubes are about 200 metres wide at level 8 and 3 millimetres wide at level 16.
_LEVELS_PER_TREE = 8
_MAX_DEPTH = 16

# Each level sorts several cube rows per site. This partition size keeps that sort in memory.
_SITES_PER_TASK = 25_000
_ROOT_STATE_EXPRS = (
    "0L AS targets",
    "0D AS begins",
    "double('inf') AS ends",
    "double('inf') AS bound",
)

# Distances equal to the nearest millimetre may be tied, so every bound has a 2 mm tolerance.
_TIE_TOLERANCE_KM = 2e-6
_TIE_TOLERANCE_CHORD = _TIE_TOLERANCE_KM / EARTH_RADIUS_KM


def nearest_targets(
    sites: DataFrame,
    targets: DataFrame,
    count: int,
    tie_break: Sequence[str],
    on: Sequence[str] = (),
    initial_radius_km: float = 0.2,
    tied_decimals: int = 6,
    lower_in: str | None = None,
    site_id: str | None = None,
) -> DataFrame:
    """Return the ``count`` nearest targets of each distinct site, matching on the ``on`` columns.

    Both inputs have ``lat`` and ``lon``, and the ``tie_break`` columns identify a target. Returns
    ``on``, the site's ``lat`` and ``lon``, ``tie_break``, ``distance_km`` and ``neighbor_no``.
    ``initial_radius_km`` is the radius tried first; it affects performance but never the result.
    Distances equal to ``tied_decimals`` decimal places (at least six) are treated as ties.

    ``lower_in`` names a ``tie_break`` column that is also present in ``sites``. If set, each site
    gets the single nearest target among those with a lower value in that column.

    ``site_id`` names a unique column of ``sites``, which is returned in place of ``on`` and the
    coordinates. If set, the inputs are not deduplicated, so both should already be materialized
    and have one row per point.
    """
    if lower_in and count > 1:
        raise ValueError("only the one nearest of the lower targets can be found")
    limit_exprs = [f"{lower_in} AS site_limit"] if lower_in else []
    is_eligible = f"{lower_in} < site_limit" if lower_in else "true"
    has_coords = is_located("lat", "lon")
    id_cols = [site_id] if site_id else []
    sites = sites.filter(has_coords).selectExpr(
        *on, "lat AS site_lat", "lon AS site_lon", *limit_exprs, *id_cols
    )
    targets = targets.filter(has_coords).selectExpr(
        *on, "lat AS target_lat", "lon AS target_lon", *tie_break
    )
    if not site_id:
        # Among targets with identical coordinates, only the first `count` can be neighbours.
        point_keys = [*on, "target_lat", "target_lon"]
        targets = top_per_group(targets, point_keys, tie_break, count, "_rank")
        sites, targets = materialize_all(sites.distinct(), targets.drop("_rank"))
    site_keys = id_cols or sites.columns

    def select_nearest(pairs: DataFrame) -> DataFrame:
        order = [quantize(col("distance_km"), tied_decimals), *tie_break]
        pairs = pairs.filter(is_eligible).select(*site_keys, *tie_break, "distance_km")
        return top_per_group(
            _prune_candidates(pairs, site_keys, count),
            site_keys,
            order,
            count,
            "neighbor_no",
        )

    radius_join = RadiusJoin(initial_radius_km, "site", "target", tuple(on))
    hot_cells = radius_join.crowded_cells(sites, targets)
    normal_sites = sites
    if hot_cells:
        _, hot_sites = hot_cells.split(radius_join.visits(sites))
        normal_sites = sites.join(hot_sites.drop(CELL_COLUMN), site_keys, "left_anti")
    is_last = expr(
        f"neighbor_no = {count} AND distance_km < {initial_radius_km - _TIE_TOLERANCE_KM}"
    )
    nearby = select_nearest(
        radius_join.pairs(normal_sites, targets, hot_cells.cleared())
    )
    nearby = nearby.withColumn(
        "complete", F.max(is_last).over(Window.partitionBy(*site_keys))
    )
    result = materialize(nearby.filter("complete").drop("complete"))
    resolved = result.filter("neighbor_no = 1")
    num_sites, num_resolved = run_in_parallel(
        sites.sparkSession, sites.count, resolved.count
    )
    if num_unresolved := num_sites - num_resolved:
        tree = _CubeTree(_with_position(targets, "target"), on, lower_in)
        unresolved = sites.join(resolved, site_keys, "left_anti").withColumn(
            "_site", xxhash64(*site_keys)
        )
        parallelism = sites.sparkSession.sparkContext.defaultParallelism
        unresolved = unresolved.repartition(
            max(parallelism, num_unresolved // _SITES_PER_TASK), "_site"
        )
        root_frontier = _with_position(unresolved, "site").selectExpr(
            "*", f"{tree.cube(0)} cube", *_ROOT_STATE_EXPRS
        )
        tree_pairs = tree.candidates(
            root_frontier, site_keys, count, num_unresolved > skew.LOOKUP_SLICE_ROWS
        )
        distance = distance_km("site_lat", "site_lon", "target_lat", "target_lon")
        result = result.unionByName(
            select_nearest(tree_pairs.withColumn("distance_km", distance))
        )
    return result.withColumnsRenamed({"site_lat": "lat", "site_lon": "lon"})


def _prune_candidates(
    pairs: DataFrame, site_keys: Sequence[str], count: int
) -> DataFrame:
    """Keep each site's ``count`` nearest pairs, plus possible ties, within each Arrow batch.

    A join emits a site's pairs consecutively, so few rows remain for the ranking sort.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            site_hashes = batch["_site"].to_numpy()
            distances = batch["distance_km"].to_numpy()
            order = np.lexsort((distances, site_hashes))
            _, starts, sizes = np.unique(
                site_hashes[order], return_index=True, return_counts=True
            )
            bounds = (
                distances[order[starts + np.minimum(sizes, count) - 1]]
                + _TIE_TOLERANCE_KM
            )
            yield batch.take(order[distances[order] <= bounds.repeat(sizes)])

    keyed_pairs = pairs.withColumn("_site", xxhash64(*site_keys))
    return keyed_pairs.mapInArrow(prune_batches, keyed_pairs.schema).drop("_site")


def _with_position(df: DataFrame, prefix: str) -> DataFrame:
    position = unit_vector_sql(f"{prefix}_lat", f"{prefix}_lon")
    return df.selectExpr(
        "*", *[f"{position[axis]} AS {prefix}_{axis}" for axis in _AXES]
    )


def _vector_norm_sql(gap: str) -> str:
    """Return SQL for the Euclidean norm of a vector whose component on axis ``{a}`` is ``gap``."""
    return f"sqrt({' + '.join(f'pow({gap.format(a=a)}, 2)' for a in _AXES)})"


class _CubeTree:
    """Spatial index of non-empty cubes below level ``top``, with target counts and bounding boxes.

    Only cubes over the leaf capacity are split, so leaves can be at any level and sparse targets
    need few cubes. Cubes still over capacity at this tree's last level are split by an inner tree.
    With ``lower_in``, a site visits a cube only if its value exceeds the cube's minimum.
    """

    def __init__(
        self, targets: DataFrame, on: Sequence[str], lower_in: str | None, top: int = 0
    ):
        self.on = list(on)
        self.opened = (
            "filter(children, c -> c.lowest < site_limit)" if lower_in else "children"
        )
        self.levels, assigned = self._place(targets, top)
        # The 3D position is larger than lat/lon, so drop it and recompute it after shuffles.
        assigned = assigned.drop(*_TARGET_POSITION)
        self.leaves = assigned.drop("depth")
        self.inner = None
        if not self.levels:
            return
        self.cubes = materialize(self._describe(assigned, lower_in))
        agg_exprs = expr("sum(size(children))"), expr(
            "max(array_max(children.targets))"
        )
        level_stats = self.cubes.groupBy("level").agg(*agg_exprs).collect()
        self.cube_counts = {level: num_cubes for level, num_cubes, _ in level_stats}
        oversized_levels = [
            level
            for level, _, max_targets in level_stats
            if max_targets > _MAX_LEAF_TARGETS
        ]
        last_level = self.levels[-1]
        if last_level in oversized_levels and last_level < _MAX_DEPTH:
            last_cubes = self.cubes.filter(f"level = {last_level}").select(
                inline("children")
            )
            oversized = broadcast_if_small(
                last_cubes.filter(f"targets > {_MAX_LEAF_TARGETS}").select("cube")
            )
            inner_targets = lookup_join(
                self.leaves, oversized, ["cube"], "left_semi"
            ).drop("cube")
            inner_targets = _with_position(materialize(inner_targets), "target")
            self.inner = _CubeTree(inner_targets, on, lower_in, top=last_level)

    def _place(self, targets: DataFrame, top: int) -> tuple[list[int], DataFrame]:
        """Return the non-empty levels, and the targets with their leaf's ``cube`` and ``depth``."""
        levels = range(top + 1, top + _LEVELS_PER_TREE + 1)
        stack_args = ", ".join(f"{n}, {self.cube(n - 1)}" for n in levels)
        paths = targets.selectExpr(
            f"stack({len(levels)}, {stack_args}) AS (level, cube)"
        )
        oversized = materialize(
            paths.groupBy("level", "cube")
            .count()
            .filter(f"count > {_MAX_LEAF_TARGETS}")
        )
        splits_by_level = dict(sorted(oversized.groupBy("level").count().collect()))
        assigned = targets.selectExpr(
            "*", f"{self.cube(top)} AS cube", f"{top} AS depth"
        )
        for level, num_splits in splits_by_level.items():
            joined = lookup_counted(
                assigned, oversized.filter(f"level = {level}"), num_splits, ["cube"]
            )
            cube_expr = f"if(level IS NULL, cube, {self.cube(level)}) AS cube"
            assigned = joined.selectExpr(
                *targets.columns, cube_expr, "nvl(level, depth) AS depth"
            )
        return list(splits_by_level), assigned

    def _describe(self, assigned: DataFrame, lower_in: str | None) -> DataFrame:
        """Aggregate the ``children`` of each split ``cube``.

        Each child has a representative target that is eligible for every site allowed to visit it.
        """
        stack_args = ", ".join(
            f"{n}, {self.cube(n - 1)}, {self.cube(n)}" for n in self.levels
        )
        # Partition by leaf so that partial aggregation reduces the rows before the next shuffle.
        descendants = (
            assigned.filter(f"depth >= {self.levels[0]}")
            .repartition("cube")
            .drop("cube")
        )
        descendants = _with_position(descendants, "target")
        descendants = descendants.selectExpr(
            "*", f"stack({len(self.levels)}, {stack_args}) (level, parent, cube)"
        )
        member_agg = (
            f"min_by(target_{{a}}, {lower_in})" if lower_in else "first(target_{a})"
        )
        axis_aggs = (
            "min(target_{a}) min_{a}",
            "max(target_{a}) max_{a}",
            member_agg + " member_{a}",
        )
        agg_exprs = [
            "count(*) targets",
            *[template.format(a=a) for a in _AXES for template in axis_aggs],
        ]
        agg_exprs += [f"min({lower_in}) lowest"] if lower_in else []
        grouped = descendants.filter("level <= depth").groupBy(
            "level", "parent", "cube"
        )
        cubes = grouped.agg(*map(expr, agg_exprs))
        children = collect_list(struct(*cubes.columns[2:])).alias("children")
        return (
            cubes.groupBy("level", "parent")
            .agg(children)
            .withColumnRenamed("parent", "cube")
        )

    def candidates(
        self,
        root_frontier: DataFrame,
        site_keys: list[str],
        count: int,
        check_skew: bool,
    ) -> DataFrame:
        """Pair each site with a small superset of its nearest targets, starting at a top ``cube``.

        ``check_skew`` is needed only if there are enough sites for one cube to become a hot key.
        """
        frontier = root_frontier
        for level in self.levels:
            children = self.cubes.filter(f"level = {level}").drop("level")
            if self.cube_counts[level] <= skew.MAX_BROADCAST_ROWS:
                children = broadcast(children)
            expanded = self._enter(frontier.join(children, "cube", "left"), count)
            frontier = self._prune(expanded, site_keys, count)
        join_keys = (*self.on, "cube")
        if self.inner is None:
            frontier = frontier.drop("_site", "targets", "begins", "ends")
        if check_skew or self.inner:
            frontier = materialize(frontier)
        hot_keys = (
            HotKeys.find(frontier, None, join_keys, skew.LOOKUP_SLICE_ROWS)
            if check_skew
            else HotKeys(join_keys)
        )
        within_bound = f"{_vector_norm_sql('site_{a} - target_{a}')} <= bound + {_TIE_TOLERANCE_CHORD}"

        def join_targets(leaf_frontier: DataFrame) -> DataFrame:
            return _with_position(
                hot_keys.join(leaf_frontier, self.leaves), "target"
            ).filter(within_bound)

        if self.inner is None:
            return join_targets(frontier)
        is_oversized = col("targets") > _MAX_LEAF_TARGETS
        inner_pairs = self.inner.candidates(
            frontier.filter(is_oversized), site_keys, count, check_skew
        )
        return (
            join_targets(frontier.filter(~is_oversized))
            .select(*inner_pairs.columns)
            .union(inner_pairs)
        )

    def _enter(self, parents: DataFrame, count: int) -> DataFrame:
        """Expand each site's cube into the ``children`` not pruned by a sibling or by ``bound``.

        Leaves have no children and pass through unchanged.
        """
        min_dist = _vector_norm_sql(
            "greatest(c.min_{a} - site_{a}, site_{a} - c.max_{a}, 0)"
        )
        far_corner = "greatest(site_{a} - c.min_{a}, c.max_{a} - site_{a})"
        max_dist = _vector_norm_sql(
            far_corner if count > 1 else "site_{a} - c.member_{a}"
        )
        child = f"struct(c.cube AS cube, c.targets AS targets, {min_dist} AS begins, {max_dist} AS ends)"
        cube_cols = "cube", "targets", "begins", "ends"
        children = f"nvl(transform({self.opened}, c -> {child}), array(struct({', '.join(cube_cols)})))"
        with_distances = parents.withColumn("children", expr(children))
        upper_bounds = f"transform(children, c -> array_repeat(c.ends, int(least(c.targets, {count}))))"
        cutoff = f"least(get(sort_array(flatten({upper_bounds})), {count - 1}), bound) + {_TIE_TOLERANCE_CHORD}"
        candidate_children = f"transform(array({cutoff}), reach -> filter(children, c -> c.begins <= reach))[0]"
        return with_distances.selectExpr(
            *parents.drop("children", *cube_cols).columns,
            f"inline({candidate_children})",
        )

    @staticmethod
    def _prune(cubes: DataFrame, site_keys: list[str], count: int) -> DataFrame:
        """Drop cubes entirely beyond ``bound``, a radius known to contain ``count`` targets."""
        site_window = Window.partitionBy("_site", *site_keys)
        has_enough_targets = F.sum("targets").over(site_window.orderBy("ends")) >= count
        bound = F.min(when(col("enough"), col("ends"))).over(site_window)
        return (
            cubes.withColumn("enough", has_enough_targets if count > 1 else lit(True))
            .withColumn("bound", least("bound", bound))
            .filter(f"begins <= bound + {_TIE_TOLERANCE_CHORD}")
            .drop("enough")
        )

    def cube(self, level: int) -> str:
        """Return SQL for a target's cube ID. Level 0 is the root cube enclosing the globe."""
        cubes_per_unit = _SPLITS_PER_AXIS**level // 2
        indices = (
            [f"floor(target_{a} * {cubes_per_unit}L)" for a in _AXES] if level else []
        )
        return f"xxhash64({', '.join([str(level), *self.on, *indices])})"
