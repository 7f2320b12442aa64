"""Approximate search for the largest inner products, through a hierarchical k-means tree.

Only the tree, which its sample bounds, goes to every task. The vectors stay in a table, in blocks of bounded
size per leaf, and packs of queries are joined to the blocks of the leaves that they visit.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.buffers import lengths_to_offsets, index_in_run
from patronage.llm.kmeans_tree import KMeansTree
from patronage.llm.scratch import materialize_step
from patronage.sources.storage import create_small_df

log = logging.getLogger(__name__)

_QUERIES_PER_BATCH = 256
_MATCHES_PER_MERGE = 2**19
_PROBE_GROWTH_FACTOR = 1.1
_MATCH_TYPE = "struct<query_id: long, vec_id: long, score: double, leaf: long>"
_SHORTLIST_SCHEMA = f"query_id long, matches array<{_MATCH_TYPE}>"
_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, calibrated_recall double"
)

Vectors = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorIndex:
    """A ``tree``, all indexed ``rows`` (vec_id, embedding, leaf), and the number of rows in each leaf."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: dict[int, int]


def build_index(
    vectors: DataFrame, *, sample_rows: int = 2**15, branching: int = 16, seed: int = 42
) -> VectorIndex:
    """Fit a tree on a seeded sample of at most ``sample_rows`` vectors, and place every row in a leaf.

    Leaves hold up to about twice the square root of the number of rows.

    A row takes no part if its ``vec_id`` is null, or its ``embedding`` is null, zero, holds a null or
    non-finite number, or is not of the most common length. Rows with the same id count once, with the
    least of their vectors. Other columns are ignored, and no vectors give an index that finds nothing.
    """
    if sample_rows < 1 or branching < 2:
        raise ValueError("the sample needs a row, and a node two children")
    lengths = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .agg(F.count_distinct("vec_id").alias("ids"))
    )
    length, total = lengths.orderBy(F.desc("ids"), "length").first() or (1, 0)
    rows = _deduplicate_vectors(vectors, length)
    sample = (
        _sample_vectors(rows, total, sample_rows, seed)[1]
        if total
        else np.zeros((1, length))
    )
    leaf_size = max(1.0, 2 * len(sample) / math.sqrt(max(1, total)))
    tree = KMeansTree.fit(sample, leaf_size=leaf_size, branching=branching, seed=seed)

    @F.arrow_udf("long")
    def leaf_of(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(embeddings)))

    placed = materialize_step(
        rows.withColumn("leaf", leaf_of("embedding")), "vector-index"
    )
    return VectorIndex(tree, placed, dict(placed.groupBy("leaf").count().collect()))


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    *,
    k: int = 20,
    target_recall: float = 0.95,
    calibration_queries: int = 256,
    block_rows: int = 2048,
    seed: int = 42,
) -> DataFrame:
    """For each query (vec_id, embedding), the ``k`` rows of another id with the largest inner products found.

    A seeded sample of at most ``calibration_queries`` is first answered by brute force. The number of leaves
    that a query visits is widened until the sample's recall, less two standard errors, reaches
    ``target_recall``. Queries go on beyond that while they have seen fewer than ``k`` candidates. A leaf of
    over ``block_rows`` rows is cut into blocks, which are all searched.

    Returns ``query_id``, ``rank`` from 1, ``vec_id``, the exact ``score`` in double precision and the sample's
    ``calibrated_recall``. Ties go to the smaller id. Queries are chosen from the rows as in ``build_index``,
    and no queries give no rows.
    """
    if min(k, calibration_queries, block_rows) < 1:
        raise ValueError("k, calibration_queries and block_rows must be positive")
    queries = materialize_step(
        _deduplicate_vectors(queries, index.tree.centres.shape[1]), "queries"
    )
    if not index.leaf_sizes or not (total := queries.count()):
        return create_small_df(queries.sparkSession, [], _RESULT_SCHEMA)
    block_counts = {
        leaf: math.ceil(size / block_rows) for leaf, size in index.leaf_sizes.items()
    }
    blocks = materialize_step(
        _build_blocks(index.rows, block_counts, k), "vector-blocks"
    )
    visits, recall = _calibrate_probe_count(
        index,
        blocks,
        _sample_vectors(queries, total, calibration_queries, seed),
        k,
        target_recall,
    )
    log.info(
        "visiting %d of %d leaves gives a recall of %.3f",
        visits,
        len(block_counts),
        recall,
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meetings = (meeting for batch in batches for meeting in batch.to_struct_array())
        return _merge_top_k(
            (
                _search_block(_to_vectors(meeting["queries"].values), meeting, k)
                for meeting in meetings
            ),
            k,
        )

    packs = _route_queries(queries, index, block_counts, visits, k)
    nearest = _rank_matches(
        packs.join(blocks, ["leaf", "block"]).mapInArrow(search, _SHORTLIST_SCHEMA), k
    )
    return nearest.select(
        "query_id", "rank", "vec_id", "score", F.lit(recall).alias("calibrated_recall")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return rows.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, length: int) -> DataFrame:
    rows = _filter_valid_vectors(vectors).filter(F.size("embedding") == length)
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample_vectors(rows: DataFrame, total: int, size: int, seed: int) -> Vectors:
    """Of ``total`` rows, the ``size`` with the least seeded draws. Only a generous margin beyond those is sorted."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(total))
    table = (
        rows.filter(draw < 2 * size + 100).orderBy(draw, "vec_id").limit(size).toArrow()
    )
    return _to_vectors(table.to_struct_array().combine_chunks())


def _build_blocks(rows: DataFrame, block_counts: dict[int, int], k: int) -> DataFrame:
    """The ``members`` of each leaf and block, by id.

    Among equal vectors only the first ``k + 1`` can ever be an answer, so a huge group of copies costs no more.
    """
    copies = Window.partitionBy("leaf", "embedding").orderBy("vec_id")
    eligible = rows.withColumn("copy", F.row_number().over(copies)).filter(
        F.col("copy") <= k + 1
    )
    counts = create_small_df(
        rows.sparkSession, list(block_counts.items()), "leaf long, blocks long"
    )
    spread = eligible.join(F.broadcast(counts), "leaf").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    )
    members = F.sort_array(F.collect_list(F.struct("vec_id", "embedding"))).alias(
        "members"
    )
    return spread.groupBy("leaf", "block").agg(members)


def _calibrate_probe_count(
    index: VectorIndex, blocks: DataFrame, sample: Vectors, k: int, target: float
) -> tuple[int, float]:
    """The number of leaves to visit, and the sample's recall against brute force with that many."""

    def search_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_k(
            (
                _search_block(sample, block, k)
                for batch in batches
                for block in batch.to_struct_array()
            ),
            k,
        )

    true_leaves = defaultdict(list)
    for query_id, leaf in (
        _rank_matches(blocks.mapInArrow(search_all, _SHORTLIST_SCHEMA), k)
        .select("query_id", "leaf")
        .collect()
    ):
        true_leaves[query_id].append(leaf)
    visits_needed = []
    for query_id, query in zip(*sample, strict=True):
        if query_id in true_leaves:
            visit = {
                leaf: number
                for number, leaf in enumerate(index.tree.best_bins_first(query), 1)
            }
            visits_needed.append(
                np.array([visit[leaf] for leaf in true_leaves[query_id]])
            )

    visits = 1
    while True:
        recalls = np.array(
            [np.mean(needed <= visits) for needed in visits_needed] or [1.0]
        )
        if (
            recalls.min() == 1
            or recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= target
        ):
            return visits, float(recalls.mean())
        visits = math.ceil(visits * _PROBE_GROWTH_FACTOR)


def _route_queries(
    queries: DataFrame,
    index: VectorIndex,
    block_counts: dict[int, int],
    visits: int,
    k: int,
) -> DataFrame:
    """Packs of the ``queries`` that visit each leaf and block."""
    tree, leaf_sizes = index.tree, index.leaf_sizes

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _QUERIES_PER_BATCH):
                pack = batch[first : first + _QUERIES_PER_BATCH].to_struct_array()
                for leaf, rows in _group_queries_by_leaf(
                    _to_vectors(pack)[1], tree, leaf_sizes, visits, k
                ).items():
                    packed = pa.ListArray.from_arrays([0, len(rows)], pack.take(rows))
                    for block in range(block_counts.get(leaf, 0)):
                        yield pa.record_batch(
                            {"leaf": [leaf], "block": [block], "queries": packed}
                        )

    schema = "leaf long, block long, queries array<struct<vec_id: long, embedding: array<double>>>"
    return queries.mapInArrow(route, schema)


def _group_queries_by_leaf(
    queries: np.ndarray,
    tree: KMeansTree,
    leaf_sizes: dict[int, int],
    visits: int,
    k: int,
) -> dict[int, list[int]]:
    """For each leaf, the rows of the queries that visit it."""
    visitors = defaultdict(list)
    for row, query in enumerate(queries):
        seen = 0
        for visit, leaf in enumerate(tree.best_bins_first(query), 1):
            visitors[leaf].append(row)
            seen += leaf_sizes.get(leaf, 0)
            if visit >= visits and seen > k:
                break
    return visitors


def _search_block(queries: Vectors, block: pa.StructScalar, k: int) -> pa.RecordBatch:
    """Each query's best matches in one block."""
    (query_ids, points), (ids, members) = queries, _to_vectors(block["members"].values)
    # A matrix product rounds by position. So equal vectors share a column, and the best are scored once more.
    as_bytes = members.view(f"V{members[0].nbytes}").ravel()
    _, distinct, column = np.unique(as_bytes, return_index=True, return_inverse=True)
    best = np.argsort(
        -(points @ members[distinct].T)[:, column], axis=1, kind="stable"
    )[:, : k + 1]
    scores = (members[best] * points[:, None]).sum(axis=2)
    is_other = ids[best] != query_ids[:, None]
    matches = {
        "query_id": np.repeat(query_ids, is_other.sum(axis=1)),
        "vec_id": ids[best][is_other],
        "score": scores[is_other],
        "leaf": np.full(is_other.sum(), block["leaf"].as_py()),
    }
    return pa.record_batch(matches)


def _merge_top_k(parts: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Reduce a task's matches, a bounded number at a time, to a shortlist of each query's best ``k``."""

    def best_of(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        order = [
            ("query_id", "ascending"),
            ("score", "descending"),
            ("vec_id", "ascending"),
        ]
        matches = pa.concat_batches(held).sort_by(order)
        best = matches.filter(index_in_run(matches["query_id"].to_numpy()) < k)
        query_ids, counts = np.unique(best["query_id"].to_numpy(), return_counts=True)
        shortlists = pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), best.to_struct_array()
        )
        return pa.record_batch({"query_id": query_ids, "matches": shortlists})

    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part)
        if count >= _MATCHES_PER_MERGE:
            yield best_of(held)
            held, count = [], 0
    if held:
        yield best_of(held)


def _rank_matches(shortlists: DataFrame, k: int) -> DataFrame:
    """Each query's best ``k`` of all its shortlists, with their ``rank``."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_k(
            (
                pa.RecordBatch.from_struct_array(batch["matches"].flatten())
                for batch in batches
            ),
            k,
        )

    merged = (
        shortlists.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, _SHORTLIST_SCHEMA)
    )
    matches = merged.select(F.inline("matches"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(nearest_first)).filter(
        F.col("rank") <= k
    )


def _to_vectors(rows: pa.StructArray) -> Vectors:
    return rows.field("vec_id").to_numpy(), _to_matrix(rows.field("embedding"))


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
