"""Build connected components of verified similar texts from candidate buckets, using DataFrame functions.

The result is the same as verifying every pair in every bucket, but without enumerating all of those
pairs:

1. Compare each member with its bucket's leader: the member whose buckets have the largest total size, and so
   the most likely original. This resolves near-duplicate groups of any size.
2. Split skewed buckets by their members' rarest elements (prefix filtering). A bucket is skewed if many members
   lie outside its largest component, such as unrelated texts with one common passage. Two texts that share
   none of those elements cannot be similar.
3. In the remaining buckets, compare pivots from outside the largest component with members of other components,
   then remove the pivots. Repeat until every bucket has one component. A small parity sketch per text prunes
   most dissimilar pairs, and only the remaining candidates are verified.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.scratch import materialize_step
from patronage.llm.union_find import find_roots, merge_components, with_root
from patronage.sources.storage import ScratchScope

# A bucket with more members than this outside its largest component is cheaper to split than to prune by sketch.
MAX_OUTSIDERS = 2_048
# The equivalent limit for texts with more elements than parity bits, which the sketches cannot distinguish.
MAX_LONG_OUTSIDERS = 8
# Floating-point tolerance, so that a similarity exactly at the threshold counts as a match.
TOLERANCE = 1e-9
_PARITY_COLUMNS = [f"parity_{word}" for word in range(32)]
_PIVOT_GROWTH = 64


@dataclass(frozen=True)
class Similarity:
    """The similarity predicate and overlap bounds used to link two texts.

    If ``holds`` is true for a pair, the texts share at least a ``threshold`` fraction of each one's ``elements``
    (distinct hashes), and at least ``least_overlap`` elements. ``least_overlap`` takes the two set sizes and
    must be non-decreasing in both.
    """

    holds: Callable[[Column, Column], Column]
    elements: Callable[[Column], Column]
    threshold: float
    least_overlap: Callable[[Column, Column], Column]


def link_similar(
    buckets: DataFrame, fetch: Callable[[DataFrame], DataFrame], similarity: Similarity
) -> DataFrame:
    """Return the connected component roots (see ``find_roots``) of all similar pairs that share a bucket.

    ``buckets`` has distinct (bucket, node) rows. ``fetch`` maps a DataFrame of nodes to one (node, text) row
    per node; it is called only with nodes that share a bucket.
    """
    with ScratchScope() as scratch:
        members = materialize_step(_with_bucket_leaders(buckets), "members")
        texts = materialize_step(
            fetch(members.select("node").distinct()), "member-texts"
        )

        non_leaders = members.filter("node != leader")
        pairs = non_leaders.selectExpr("leader AS left", "node AS right").distinct()
        roots = find_roots(_verified(pairs, texts, similarity))

        unresolved = _find_unresolved_members(non_leaders, roots)
        return scratch.keep(
            roots
            if unresolved.isEmpty()
            else _resolve_buckets(unresolved, roots, texts, similarity)
        )


def _with_bucket_leaders(buckets: DataFrame) -> DataFrame:
    """Drop singleton buckets and add each remaining bucket's ``leader`` to its rows.

    Most buckets are singletons, so map-side aggregation of the counts would barely reduce the shuffle.
    """
    by_bucket = Window.partitionBy("bucket")
    by_node = Window.partitionBy("node")
    return (
        buckets.withColumn("count", F.count("*").over(by_bucket))
        .filter("count > 1")
        .withColumn("company", F.sum("count").over(by_node))
        .select(
            "bucket",
            "node",
            F.max(F.struct("company", "node")).over(by_bucket)["node"].alias("leader"),
        )
    )


def _resolve_buckets(
    unresolved: DataFrame, roots: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Update ``roots`` with all links in buckets that still have multiple components after the leader comparison."""
    sketches = materialize_step(
        _parity_sketches(texts.join(unresolved, "node", "left_semi"), similarity),
        "parities",
    )
    skewed = materialize_step(
        _find_skewed_buckets(unresolved.join(sketches, "node")), "crowded"
    )
    if not skewed.isEmpty():
        split = _split_by_prefix_filter(
            unresolved.join(skewed, "bucket"), texts, similarity
        )
        unresolved = unresolved.join(skewed, "bucket", "left_anti").unionByName(
            _find_unresolved_members(split, roots)
        )
    sketches = sketches.join(
        unresolved.groupBy("node").agg(F.collect_list("bucket").alias("buckets")),
        "node",
    )

    n_pivots = _PIVOT_GROWTH
    while not unresolved.isEmpty():
        is_pivot = _is_pivot(n_pivots)
        pairs = _find_candidate_pairs(
            unresolved.join(sketches, "node"), is_pivot, similarity
        )
        roots = merge_components(roots, _verified(pairs, texts, similarity))
        unresolved = _find_unresolved_members(
            unresolved.filter(~is_pivot & (F.col("outsiders") > n_pivots)), roots
        )
        n_pivots *= _PIVOT_GROWTH
    return roots


def _verified(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    # Join the left side last: it holds the leaders, whose heavily replicated texts would otherwise be shuffled.
    for side in ("right", "left"):
        pairs = pairs.join(
            texts.select(
                F.col("node").alias(side), F.col("text").alias(f"{side}_text")
            ),
            side,
        )
    return pairs.filter(
        similarity.holds(F.col("left_text"), F.col("right_text"))
    ).select("left", "right")


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``main_root`` identifies the bucket's largest component, and ``outsiders`` counts the members outside it.
    """
    members_with_roots = with_root(members.select("bucket", "node"), roots)
    unresolved_buckets = (
        members_with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("total"),
            F.max(F.struct("count", "root")).alias("main"),
        )
        .selectExpr(
            "bucket", "main.root AS main_root", "total - main.count AS outsiders"
        )
        .filter("outsiders > 0")
    )
    return materialize_step(
        members_with_roots.join(unresolved_buckets, "bucket"), "unsettled"
    )


def _find_skewed_buckets(members: DataFrame) -> DataFrame:
    n_long_texts = F.count_if(F.col("size") > 64 * len(_PARITY_COLUMNS))
    is_skewed = (
        (F.count("*") > MAX_OUTSIDERS) | (n_long_texts > MAX_LONG_OUTSIDERS)
    ).alias("is_crowded")
    return (
        members.filter("root != main_root")
        .groupBy("bucket")
        .agg(is_skewed)
        .filter("is_crowded")
        .select("bucket")
    )


def _is_pivot(n_pivots: int) -> Column:
    """Sample about ``n_pivots`` members outside a bucket's largest component, or all if there are no more than that.

    Sampling is by node hash, so overlapping buckets select the same pivots.
    """
    uniform_hash = F.pmod(F.xxhash64("node", F.lit(n_pivots)), F.lit(2**40)) / 2**40
    return (F.col("root") != F.col("main_root")) & (
        uniform_hash * F.col("outsiders") < n_pivots
    )


def _parity_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each text's element count (``size``) and parity sketch, in which every element toggles one bit."""
    # Project the elements first, because lambdas inside the generator would disable its codegen.
    sets = texts.select("node", similarity.elements(F.col("text")).alias("elements"))
    elements = sets.select("node", F.explode_outer("elements").alias("element"))
    bit_masks = elements.selectExpr(
        "node",
        f"(element >> 6) & {len(_PARITY_COLUMNS) - 1} AS word",
        "shiftleft(1L, int(element & 63)) AS bit",
    )
    words = bit_masks.groupBy("node", "word").agg(
        F.count("*").alias("size"), F.bit_xor("bit").alias("bits")
    )
    columns = (
        F.expr(f"bit_xor(if(word = {word}, bits, 0L)) AS {name}")
        for word, name in enumerate(_PARITY_COLUMNS)
    )
    return words.groupBy("node").agg(F.sum("size").alias("size"), *columns)


def _find_candidate_pairs(
    members: DataFrame, is_pivot: Column, similarity: Similarity
) -> DataFrame:
    """Pair pivots with members of other components, pruning pairs whose overlap upper bound is too low.

    Shared elements toggle the same bits, so every differing bit implies an element that is not shared.
    A pair that shares several buckets is emitted only for the one with the lowest id.
    """
    # Without lambdas or null checks, the join generates a single loop small enough for the JVM to compile.
    members = members.fillna(0, _PARITY_COLUMNS)
    pivot_columns = (
        f"{name} AS pivot_{name}"
        for name in ("node", "root", "size", "buckets", *_PARITY_COLUMNS)
    )
    # Doubles represent these counts exactly and are added without overflow checks.
    hamming_distance = " + ".join(
        f"double(bit_count({name} ^ pivot_{name}))" for name in _PARITY_COLUMNS
    )
    max_overlap = F.expr(
        f"least(size, pivot_size, floor((size + pivot_size - ({hamming_distance})) / 2))"
    )
    is_candidate = max_overlap >= similarity.least_overlap(
        F.col("size"), F.col("pivot_size")
    )
    is_first_bucket = F.array_min(
        F.array_intersect("buckets", "pivot_buckets")
    ) == F.col("bucket")
    return (
        members.join(
            members.filter(is_pivot).selectExpr("bucket", *pivot_columns), "bucket"
        )
        .filter(
            F.when(
                (F.col("root") != F.col("pivot_root")) & is_candidate, is_first_bucket
            )
        )
        .selectExpr(
            "least(node, pivot_node) AS left", "greatest(node, pivot_node) AS right"
        )
        .distinct()
    )


def _split_by_prefix_filter(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Split buckets by prefix and positional filtering (Xiao et al., 2008) without losing any similar pair.

    Each text's elements are ranked by descending frequency. The overlap of two texts is at most the rank
    (``place``) of their rarest shared element, so only elements with a large enough rank need a bucket.
    """
    sets = (
        _with_bucket_group(members)
        .join(texts, "node")
        .withColumn("elements", similarity.elements(F.col("text")))
    )
    sets = sets.withColumn("size", F.size("elements"))
    elements = sets.select(
        "node", "family", "size", F.explode_outer("elements").alias("element")
    )
    elements = materialize_step(
        elements.select(
            "node", "size", F.xxhash64("family", "element").alias("bucket")
        ),
        "elements",
    )

    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    prefix_elements = (
        elements.join(elements.groupBy("bucket").count().filter("count > 1"), "bucket")
        .select(
            "bucket",
            "node",
            "size",
            F.row_number().over(frequency_window).alias("place"),
        )
        .filter(F.col("place") >= F.col("size") * similarity.threshold)
    )
    prefix_elements = materialize_step(prefix_elements, "rare-elements")
    min_sizes = prefix_elements.groupBy("bucket").agg(F.min("size").alias("smallest"))
    min_overlap = similarity.least_overlap(F.col("size"), F.col("smallest"))
    return prefix_elements.join(min_sizes, "bucket").filter(
        F.col("place") >= min_overlap
    )


def _with_bucket_group(members: DataFrame) -> DataFrame:
    """Map each ``node`` to its group of overlapping buckets (``family``), so shared elements only match within it."""
    min_buckets = members.groupBy("node").agg(F.min("bucket").alias("left"))
    bucket_groups = find_roots(
        min_buckets.join(members.selectExpr("node", "bucket AS right"), "node")
    )
    return with_root(min_buckets, bucket_groups, "left", "family").select(
        "node", "family"
    )
