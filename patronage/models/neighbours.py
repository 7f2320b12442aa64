"""Distributed nearest-neighbour search between two vector tables, neither of which has to fit on one machine.

Targets are recursively partitioned into cells on the executors until every cell is within the size limit.
Each level is a table with one k-d tree per cell. A query is first routed to a single nearby cell and searched
there. The resulting distance prunes every cell whose bounding box is farther away, and a second pass searches
the few that remain. Only the largest cell size is collected to the driver.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.models.cells import Cells
from patronage.sources.storage import materialize

TARGETS_PER_CELL = 1_024
# Approximate fan-out per split, which bounds a cell's sample size and tree size.
CELLS_PER_SPLIT = 1_024
# Each cell's rows are processed in blocks of about this size to bound memory per task.
ROWS_PER_BLOCK = 2_048
_PROBES_PER_CELL = 32

_TREE_SCHEMA = "cell string, left array<long>, axis array<long>, cut array<double>"

# Takes a block of rows and its cell's lookup data; returns the indices of the rows to emit and their new columns.
_BlockFunction = Callable[[pa.Table, pa.Table], tuple[np.ndarray, ...]]


def nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    targets_per_cell: int = TARGETS_PER_CELL,
    slack: float = 1.0,
) -> DataFrame:
    """Return the nearest target as ``neighbour`` and its Euclidean ``distance`` for each query ``id``.

    Both inputs need a string ``id`` and a ``vector`` of doubles. Targets are deduplicated by vector, keeping the
    smallest id. The result is empty if there are no targets. A ``slack`` above 1 makes the search approximate:
    it scans fewer cells, and a neighbour may be up to ``slack`` times as far away as the true nearest.
    """
    root_cell = F.lit("").alias("cell")
    targets = materialize(
        targets.groupBy("vector").agg(F.min("id").alias("id"), root_cell), "targets"
    )
    levels = []
    while (_cell_sizes(targets).agg(F.max("size")).first()[0] or 0) > targets_per_cell:
        level, targets = _divide(targets, targets_per_cell)
        levels.append(level)

    def search(
        rows: DataFrame, router: _BlockFunction, skip_cell_col: str | None = None
    ) -> DataFrame:
        rows = materialize(rows, "queries")
        for level in levels:
            rows = materialize(
                _descend(rows, level, router).drop("parent", "node"), "routed"
            )
        rows = (
            rows.where(F.col("cell") != F.col(skip_cell_col)) if skip_cell_col else rows
        )
        return _apply_in_blocks(
            rows.select("id", "vector", "cell"),
            targets,
            _nearest,
            "neighbour string, distance double",
        )

    initial = materialize(
        search(queries.select("id", "vector", root_cell), _route_to_nearby_cell),
        "first-found",
    )
    bounded = initial.select(
        "id",
        "vector",
        root_cell,
        F.col("cell").alias("home"),
        (initial.distance / slack).alias("radius"),
    )
    candidates = initial.unionByName(
        search(bounded, _route_to_cells_in_radius, skip_cell_col="home")
    )
    nearest = candidates.groupBy("id").agg(
        F.min(F.struct("distance", "neighbour")).alias("best")
    )
    return nearest.select("id", "best.neighbour", "best.distance")


def _divide(targets: DataFrame, targets_per_cell: int) -> tuple[DataFrame, DataFrame]:
    """Split each cell, returning the trees with their leaf ``boxes`` and the targets reassigned to those leaves.

    Split points are estimated from a sample and only affect load balancing. Bounding boxes determine which
    cells are pruned, so they are computed from all targets.
    """
    # Aim for half-full cells to allow for sampling error.
    leaf_size = F.greatest(F.lit(targets_per_cell / 2), F.col("size") / CELLS_PER_SPLIT)
    is_sampled = (
        F.pmod(F.xxhash64("id", "cell"), F.ceil(leaf_size)) < _PROBES_PER_CELL
    ) | (F.col("id") == F.col("first"))
    sample_df = (
        targets.join(_cell_sizes(targets), "cell")
        .where(is_sampled)
        .select("cell", "vector")
    )
    samples_per_leaf = max(1, min(_PROBES_PER_CELL, targets_per_cell // 2))

    def build_tree(sample: pa.Table) -> pa.Table:
        cells = Cells.split(_to_matrix(sample["vector"]), samples_per_leaf)
        return pa.table(
            {
                "cell": sample["cell"][:1],
                "left": [cells.left],
                "axis": [cells.axis],
                "cut": [cells.cut],
            }
        )

    trees = materialize(
        sample_df.groupBy("cell").applyInArrow(build_tree, _TREE_SCHEMA), "trees"
    )
    assigned_df = materialize(
        _descend(targets, trees, _route_to_containing_cell), "targets"
    )
    axes = range(len(targets.first().vector))
    low, high = (
        F.array(*(agg_func(F.col("vector")[axis]) for axis in axes))
        for agg_func in (F.min, F.max)
    )
    boxes = (
        assigned_df.groupBy(F.col("parent").alias("cell"), "node")
        .agg(low.alias("low"), high.alias("high"))
        .groupBy("cell")
        .agg(F.collect_list(F.struct("node", "low", "high")).alias("boxes"))
    )
    return materialize(trees.join(boxes, "cell"), "level"), assigned_df.drop(
        "parent", "node"
    )


def _cell_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cell").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )


def _descend(rows: DataFrame, level: DataFrame, router: _BlockFunction) -> DataFrame:
    """Route rows down one level, emitting one row per destination ``node`` with its ``parent`` and new ``cell``."""
    routed_df = _apply_in_blocks(rows, level, router, "node long")
    return routed_df.withColumns(
        {"parent": F.col("cell"), "cell": F.concat_ws("/", "cell", "node")}
    )


def _apply_in_blocks(
    rows: DataFrame, lookup_df: DataFrame, func: _BlockFunction, new_columns_ddl: str
) -> DataFrame:
    """Apply ``func`` to each cell's ``rows`` in blocks, replicating its few ``lookup_df`` rows to every block."""
    block_counts = _cell_sizes(rows).select(
        "cell", F.ceil(F.col("size") / ROWS_PER_BLOCK).alias("blocks")
    )
    schema = StructType([*rows.schema, *StructType.fromDDL(new_columns_ddl)])

    def group_by_block(df: DataFrame, block: Column) -> GroupedData:
        # Both sides share lineage through the block counts, so re-alias to avoid ambiguous columns in the cogroup.
        aliased_cols = (F.col(name).alias(name) for name in df.columns)
        return (
            df.join(block_counts, "cell")
            .select(*aliased_cols, block.alias("block"))
            .groupBy("cell", "block")
        )

    def process_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        if not block.num_rows or not lookup.num_rows:
            return to_arrow_schema(schema).empty_table()
        indices, *columns = func(block, lookup)
        return pa.table(
            [*block.drop_columns("block").take(indices).columns, *columns], schema.names
        )

    salted = group_by_block(rows, F.pmod(F.xxhash64("id"), "blocks"))
    replicated = group_by_block(
        lookup_df, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return salted.cogroup(replicated).applyInArrow(process_block, schema)


def _build_cells(level: pa.Table) -> Cells:
    cells = Cells(
        *(level[name][0].values.to_numpy() for name in ("left", "axis", "cut"))
    )
    if "boxes" not in level.column_names:
        return cells
    nodes, lows, highs = level["boxes"][0].values.flatten()
    return cells.with_boxes(nodes.to_numpy(), _to_matrix(lows), _to_matrix(highs))


def _route_to_containing_cell(
    rows: pa.Table, level: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(rows.num_rows), _build_cells(level).containing(
        _to_matrix(rows["vector"])
    )


def _route_to_nearby_cell(
    rows: pa.Table, level: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(rows.num_rows), _build_cells(level).near(
        _to_matrix(rows["vector"])
    )


def _route_to_cells_in_radius(
    rows: pa.Table, level: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    return _build_cells(level).within(
        _to_matrix(rows["vector"]), rows["radius"].to_numpy()
    )


def _nearest(queries: pa.Table, targets: pa.Table) -> tuple[np.ndarray, ...]:
    query_vecs = _to_matrix(queries["vector"])
    target_vecs = _to_matrix(targets["vector"])
    query_vecs = query_vecs - target_vecs[0]
    target_vecs = target_vecs - target_vecs[0]
    # |q - t|^2 = |q|^2 - 2 q.t + |t|^2, and |q|^2 is the same for all targets.
    scores = query_vecs @ target_vecs.T
    scores -= np.square(target_vecs).sum(axis=1) / 2
    nearest = scores.argmax(axis=1)
    return (
        np.arange(len(query_vecs)),
        targets["id"].take(nearest),
        np.linalg.norm(query_vecs - target_vecs[nearest], axis=1),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
