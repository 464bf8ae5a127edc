"""Cluster similar sets from their LSH buckets, using only native DataFrame functions.

Produces the same connected components as verifying all pairs in every bucket, without enumerating those pairs:

1. Verify each set against one leader, the best-connected set in its buckets. This resolves most clusters of
   near-duplicates, regardless of size, with one comparison per member.
2. A bucket is resolved once all its members are in one component. In other buckets, only *outsiders* (members not
   in the largest component) still need matching. In a large bucket, each is first compared with the closest of a
   few sampled members. This merges dense clusters with an unrepresentative leader and leaves few cross-component edges.
3. Apply prefix filtering to buckets that still have many outsiders, re-bucketing members by their rarest shingles.
   Two similar sets must share one of those (Xiao, Wang, Lin and Yu, 2008); sets that merely share a template do not.
4. Compare outsiders with all other members in a tiled join, where bounds prune most pairs with no false negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm import union_find
from tallyworks.llm.frames import join_aggregates, store
from tallyworks.operators.joins import find_hot_keys
from tallyworks.session import settings, get_shuffle_partitions
from tallyworks.sources.folders import release

# The next three limits affect only performance, not results. Up to this bucket size, verifying all pairs is
# cheaper than computing bounds for them.
SMALL_BUCKET_SIZE = 4

# Up to this many outsiders, checking a member's bounds against all of them is cheaper than sorting its shingles.
OUTSIDER_THRESHOLD = 2048

# Approximate number of members sampled from a large bucket for the initial comparison.
_INITIAL_CANDIDATES = 32

# Approximate maximum number of rows on each side (outsiders and members) of a join tile.
_TILE_SIZE = 256

# Number of 64-bit words in a set's parity bitmap. Each shingle toggles one bit.
PARITY_WORDS = 16

# AQE detects skew by byte size. Pairs are small until joined to their contents, so split a leader's pairs early.
_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def choose_lsh_params(
    num_hashes: int, threshold: float, max_miss_rate: float
) -> tuple[int, int]:
    """Choose the bands and rows per band that minimize candidate pairs within ``max_miss_rate`` at the threshold."""
    feasible_rows = [
        rows
        for rows in range(1, num_hashes + 1)
        if (1 - threshold**rows) ** (num_hashes // rows) <= max_miss_rate
    ]
    rows = max(feasible_rows, default=1)
    return num_hashes // rows, rows


def find_shared_buckets(
    signatures: DataFrame, tag_filter: Callable[[Column, Column], Column] | None = None
) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its shared ``buckets`` and their total size as ``weight``.

    Nearly all buckets are singletons, so map-side aggregation would not help. Hot buckets are handled separately
    instead: they are treated as shared and as larger than any other. The rest are keyed by a hash of their members,
    which deduplicates buckets with identical membership.

    If ``tag_filter`` is given, the output includes ``tag`` and excludes two-member buckets whose tags fail the filter.
    """
    node_columns = ["node", "tag"] if tag_filter else ["node"]
    members = signatures.select(
        *node_columns, F.explode_outer("buckets").alias("bucket")
    )
    members = members.filter(F.isnotnull("node") & F.isnotnull("bucket"))
    hot_buckets = F.broadcast(find_hot_keys(members, ["bucket"]).select("_key.bucket"))
    bucket_window = Window.partitionBy("bucket")
    shared = (
        members.join(hot_buckets, "bucket", "anti")
        .withColumn("size", F.count("*").over(bucket_window))
        .filter("size > 1")
    )
    shared = shared.withColumn(
        "name", F.bit_xor(F.xxhash64("node")).over(bucket_window)
    )
    if tag_filter:
        with_other_tag = shared.withColumn(
            "other", F.bit_xor("tag").over(bucket_window).bitwiseXOR(F.col("tag"))
        )
        shared = with_other_tag.filter(
            (F.col("size") > 2) | tag_filter(F.col("tag"), F.col("other"))
        )
    hot_members = members.join(hot_buckets, "bucket", "semi").select(
        *node_columns, "bucket", F.lit(1 << 32)
    )
    by_node = (
        shared.select(*node_columns, "name", "size")
        .union(hot_members)
        .groupBy(*node_columns)
    )
    return by_node.agg(
        F.array_distinct(F.collect_list("name")).alias("buckets"),
        F.sum("size").alias("weight"),
    )


def join_pair_values(pairs: DataFrame, items: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``items`` onto nodes ``a`` and ``b`` of each pair, as ``of_a`` and ``of_b``."""
    for side in ("b", "a"):
        pairs = pairs.join(
            items.select(F.col("node").alias(side), F.col(column).alias(f"of_{side}")),
            side,
        )
    return pairs


def summed_parities(sets: DataFrame) -> DataFrame:
    """Return each set's ``node``, ``size`` and ``parity`` bitmap. Each differing bit implies a differing shingle."""
    word_index = F.pmod(F.shiftright("shingle", 6), F.lit(PARITY_WORDS)).alias("word")
    shingles = sets.select("node", "size", F.explode_outer("set").alias("shingle"))
    shingle_bits = shingles.select(
        "node", "size", word_index, F.expr("shiftleft(1L, int(shingle & 63)) AS bit")
    )
    words = [
        F.expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {n}), 0)")
        for n in range(PARITY_WORDS)
    ]
    return shingle_bits.groupBy("node", "size").agg(F.array(*words).alias("parity"))


def _with_parity_columns(entries: DataFrame) -> DataFrame:
    """Expand the parity bitmap into scalar columns, which a join compares ten times as fast as arrays."""
    return entries.withColumns(
        {
            f"word_{n}": F.coalesce(F.get("parity", n), F.lit(0))
            for n in range(PARITY_WORDS)
        }
    )


def _hamming_distance() -> Column:
    return F.expr(
        " + ".join(f"bit_count(x.word_{n} ^ y.word_{n})" for n in range(PARITY_WORDS))
    )


def _ordered_pair(left: str, right: str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with bucket counts and the most common root as ``main``."""
    component_sizes = members.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("main"),
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return store(
        join_aggregates(members, bucket_stats.filter("outsiders > 0"), "bucket")
    )


@dataclass(frozen=True)
class Linker:
    """Links sets whose Jaccard similarity meets a threshold.

    Attributes:
        items: Materialized output of ``find_shared_buckets``, plus each node's ``content`` and a numeric ``tag``.
        plausible: Predicate on two tags that checks whether their sets may be similar.
        likely: Stricter tag predicate for a set and its leader. Rejected pairs are reconsidered later.
        shingles: Maps content to its 64-bit shingle hashes, which may contain duplicates.
        screen: Additional filter that prunes candidate pairs before verification.
        parities: Computes parity bitmaps, with the same contract as ``summed_parities``.
    """

    items: DataFrame
    threshold: float
    plausible: Callable[[Column, Column], Column]
    likely: Callable[[Column, Column], Column] | None = None
    shingles: Callable[[Column], Column] = lambda content: content
    screen: Callable[[DataFrame], DataFrame] = lambda pairs: pairs
    parities: Callable[[DataFrame], DataFrame] = summed_parities
    few_outsiders: int = OUTSIDER_THRESHOLD

    def forest(self) -> DataFrame:
        """Return the connected components as a materialized union-find forest."""
        leader_results = self._verify(self._leaders())
        forest = union_find.flatten(
            leader_results.filter("similar").selectExpr("a AS node", "b AS root")
        )
        with_roots = store(
            union_find.find(self.items.select("node", "tag", "buckets"), forest)
        )
        members = _unresolved_bucket_members(
            with_roots.select(
                "node", "tag", "root", F.explode("buckets").alias("bucket")
            )
        )
        small_buckets, large_buckets = (
            members.filter(condition)
            for condition in (
                f"members <= {SMALL_BUCKET_SIZE}",
                f"members > {SMALL_BUCKET_SIZE}",
            )
        )
        pairs = self._meet(small_buckets, small_buckets, ["bucket"]).select(
            _ordered_pair("x.node", "y.node")
        )
        intermediates = [leader_results, with_roots, members]
        if not large_buckets.isEmpty():
            bitmaps = store(self.parities(self._sets(large_buckets)))
            forest = self._unite(
                forest, self._likeliest(large_buckets.join(bitmaps, "node"))
            )
            large_buckets = _unresolved_bucket_members(
                union_find.find(large_buckets.select("bucket", "node", "tag"), forest)
            )
            intermediates += [
                bitmaps,
                large_buckets,
                self._remaining_pairs(large_buckets, bitmaps),
            ]
            pairs = pairs.union(intermediates[-1])
        forest = self._unite(
            forest, pairs.subtract(leader_results.select(_ordered_pair("a", "b")))
        )
        release(*intermediates)
        return forest

    def _unite(self, forest: DataFrame, pairs: DataFrame) -> DataFrame:
        results = self._verify(pairs)
        forest = union_find.union_sets(
            forest, results.filter("similar").select("a", "b")
        )
        release(results)
        return forest

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold for two sets, given their intersection size and the sum of their sizes."""
        min_similarity = Fraction(str(self.threshold)).limit_denominator(10**6)
        return (
            overlap.cast("bigint")
            * (min_similarity.numerator + min_similarity.denominator)
            >= total_size.cast("bigint") * min_similarity.numerator
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Verify the pairs that pass ``screen`` and materialize them with a ``similar`` flag."""
        results = self._judge(
            join_pair_values(self.screen(pairs), self.items, "content")
        )
        with settings(pairs.sparkSession, _SKEW_JOIN_CONF):
            return store(results)

    def _judge(self, pairs: DataFrame) -> DataFrame:
        """Compare the contents ``of_a`` and ``of_b``, returning ``a``, ``b`` and a ``similar`` flag."""
        sets = pairs.select(
            "a",
            "b",
            self.shingles(F.col("of_a")).alias("x"),
            self.shingles(F.col("of_b")).alias("y"),
        )
        sets = sets.withColumn("only_x", F.size(F.array_except("x", "y")))

        def meets_threshold(size_x: Column, only_y: Column) -> Column:
            return self._reaches(
                size_x - F.col("only_x"), 2 * size_x - F.col("only_x") + only_y
            )

        # Set operations are slow, so skip each one when bounds on the size of x already determine the result.
        may_match = meets_threshold(F.size("x"), F.lit(0))
        only_y = F.col("only_y")
        sets = sets.withColumn(
            "only_y", F.when(may_match, F.size(F.array_except("y", "x"))).otherwise(0)
        )
        x_prefix = F.slice("x", 1, (F.col("only_x") + only_y) * 6 + 1)
        is_similar = meets_threshold(F.size("x"), only_y) & (
            meets_threshold(F.size(F.array_distinct(x_prefix)), only_y)
            | meets_threshold(F.size(F.array_distinct("x")), only_y)
        )
        return sets.select("a", "b", is_similar.alias("similar"))

    def _leaders(self) -> DataFrame:
        """Pair each node ``a`` with ``b``, its highest-weight bucket leader (not itself) that passes the tag filter."""
        members = self.items.select(
            "node", "tag", "weight", F.explode("buckets").alias("bucket")
        )
        leaders = members.groupBy("bucket").agg(
            F.max(F.struct("weight", "node", "tag")).alias("leader")
        )
        with_leaders = join_aggregates(
            members.drop("weight"), leaders, "bucket"
        ).filter(F.col("node") != F.col("leader.node"))
        candidates = with_leaders.filter(
            (self.likely or self.plausible)(F.col("tag"), F.col("leader.tag"))
        )
        return candidates.groupBy(F.col("node").alias("a")).agg(
            F.max("leader")["node"].alias("b")
        )

    def _sets(self, members: DataFrame) -> DataFrame:
        nodes = self.items.select("node", "tag", "content").join(
            members.select("node", "root").distinct(), "node"
        )
        # Each node expands to hundreds of shingles, so repartitioning is worthwhile even for a few nodes.
        repartitioned = nodes.repartition(get_shuffle_partitions(members.sparkSession))
        sets = repartitioned.select(
            "node",
            "tag",
            "root",
            F.array_distinct(self.shingles(F.col("content"))).alias("set"),
        )
        return sets.withColumn("size", F.size("set"))

    def _by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Re-bucket sets by each shingle that could be a match's rarest common one, and return unresolved buckets.

        Such sets can share only that shingle and more frequent ones, which ``rest`` counts for each set.
        """
        shingles = (
            self._sets(members).withColumn("bucket", F.explode_outer("set")).drop("set")
        )
        shared = join_aggregates(
            shingles, shingles.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
        frequency_rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
        )
        ranked = shared.select(
            "bucket", "node", "tag", "root", "size", frequency_rank.alias("rest")
        )
        rare_shingles = store(
            ranked.filter(self._reaches(F.col("rest"), F.col("size") + F.col("rest")))
        )
        # The smaller set of a similar pair could also meet the threshold against a set of its own size.
        min_sizes = (
            rare_shingles.filter(self._reaches(F.col("rest"), 2 * F.col("size")))
            .groupBy("bucket")
            .agg(F.min("size"))
        )
        candidates = join_aggregates(
            rare_shingles, min_sizes.toDF("bucket", "smallest"), "bucket"
        )
        rebucketed = _unresolved_bucket_members(
            candidates.filter(
                self._reaches(F.col("rest"), F.col("size") + F.col("smallest"))
            )
        )
        release(rare_shingles)
        return rebucketed

    def _meet(self, x: DataFrame, y: DataFrame, join_keys: list[str]) -> DataFrame:
        """Join each outsider in ``x`` to the members of other components in ``y`` that pass the tag filter."""
        joined = x.filter("root <> main").alias("x").join(y.alias("y"), join_keys)
        return joined.filter(
            F.expr("y.root = y.main OR x.root < y.root")
            & self.plausible(F.col("x.tag"), F.col("y.tag"))
        )

    def _within_bounds(self, pairs: DataFrame, *extra_bounds: str) -> DataFrame:
        """Prune pairs using upper bounds on their overlap from set sizes, parity bitmaps and ``extra_bounds``."""
        total_size = F.col("x.size") + F.col("y.size")
        max_overlap = F.least(
            "x.size",
            "y.size",
            F.shiftright(total_size - _hamming_distance(), 1),
            *extra_bounds,
        )
        return pairs.filter(self._reaches(max_overlap, total_size))

    def _likeliest(self, entries: DataFrame) -> DataFrame:
        """Pair each outsider with the closest sampled member both inside and outside its buckets' main components."""
        entries = _with_parity_columns(entries)
        sampled = entries.filter(
            F.pmod(F.xxhash64("bucket", "node"), "members") < _INITIAL_CANDIDATES
        )
        candidates = self._within_bounds(
            self._meet(entries, sampled, ["bucket"])
        ).groupBy("x.node", F.expr("y.root = y.main"))
        return candidates.agg(
            F.min_by("y.node", _hamming_distance()).alias("b")
        ).selectExpr("node AS a", "b")

    def _remaining_pairs(self, members: DataFrame, bitmaps: DataFrame) -> DataFrame:
        """Return the distinct cross-component candidate pairs that share an unresolved bucket."""
        has_many_outsiders = F.col("outsiders") > self.few_outsiders
        intermediates = []
        entries = members.filter(~has_many_outsiders).withColumn(
            "rest", F.lit(None).cast("int")
        )
        if not members.filter(has_many_outsiders).isEmpty():
            intermediates.append(
                self._by_rare_shingles(members.filter(has_many_outsiders))
            )
            entries = entries.union(intermediates[0].select(entries.columns))
        entries = store(entries.join(bitmaps, "node"))
        pairs = store(
            self._meet_in_tiles(entries)
            .select(_ordered_pair("x.node", "y.node"))
            .distinct()
        )
        release(entries, *intermediates)
        return pairs

    def _meet_in_tiles(self, entries: DataFrame) -> DataFrame:
        def assign_tile(count_column: str) -> Column:
            return F.pmod(F.xxhash64("node"), F.ceil(F.col(count_column) / _TILE_SIZE))

        def explode_tiles(count_column: str) -> Column:
            return F.explode(
                F.sequence(F.lit(0), F.ceil(F.col(count_column) / _TILE_SIZE) - 1)
            )

        entries = _with_parity_columns(entries)
        x = entries.withColumn("row", assign_tile("outsiders")).withColumn(
            "column", explode_tiles("members")
        )
        y = entries.withColumn("column", assign_tile("members")).withColumn(
            "row", explode_tiles("outsiders")
        )
        return self._within_bounds(
            self._meet(x, y, ["bucket", "row", "column"]), "x.rest", "y.rest"
        )
