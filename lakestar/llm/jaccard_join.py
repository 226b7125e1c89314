"""Exact Jaccard similarity self-join on word shingles, using the size-aware algorithm of Deng, Tao and Li (2018).

Similar sets must share several shingles in their prefixes (their rarest shingles). Prefix filtering generates
candidate pairs whose prefixes overlap by at least ``subset_size``, which are then verified against the texts:

* A *light* set has few prefix shingles that also occur in other sets. Their subsets of size ``subset_size`` are
  enumerated and used as join keys against other light sets.
* A *heavy* set has too many subsets to enumerate. Its shingles' posting lists are scanned to count overlaps instead.
* The size boundary between light and heavy sets is chosen to minimize the estimated row count.

Three optimizations avoid quadratic cost on large duplicate clusters. Identical sets are deduplicated into one node.
Nodes in a long posting list are first compared with its pivots, and nodes connected in that step are not compared
again. The rest of a long list is split into blocks, and each pair of blocks gets its own join key.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.columns import row_join_key, unpack_row, pack_row
from lakestar.llm.executors import prepare_workers
from lakestar.llm.shingles import (
    SIGNATURE_WORDS,
    are_similar,
    build_shingle_profile,
    compute_shingle_frequencies,
)
from lakestar.operators.graph import connected_components
from lakestar.operators.joins import lookup_join, split_hot_rows
from lakestar.sizing import broadcast_if_small
from lakestar.sources.scratch import materialize

# Largest boundary evaluated by the cost model, which always treats larger sets as heavy.
MAX_LIGHT_SET_SIZE = 64
PAIRS_PER_SALT_BUCKET = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose sets of ``shingle_words``-word shingles have Jaccard similarity of at least ``threshold``.

    The tuning parameters affect performance only: ``subset_size``, ``boundary`` (maximum size of a light set, chosen
    by the cost model by default), ``crowded`` (posting list length above which pivots are used), ``block`` (sets per
    block) and ``frequency_bits``. Shingle frequencies are estimated with a broadcast table of
    ``4 * 2 ** frequency_bits`` bytes; a larger table keeps posting lists short on a larger corpus.

    Null texts and texts without words have an empty shingle set and never match. Rows are identified by id and text,
    so ids may be duplicated or null; null ids sort last. Empty input produces an empty result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    id_column: str = "doc_id"
    text: str = "text"
    subset_size: int = 2
    boundary: int | None = None
    crowded: int = 8
    block: int = 128
    frequency_bits: int = 22

    def __post_init__(self):
        if (
            min(
                self.shingle_words,
                self.subset_size,
                self.crowded,
                self.block,
                self.frequency_bits,
            )
            < 1
        ):
            raise ValueError(
                "shingle_words, subset_size, crowded, block and frequency_bits must be positive"
            )
        # At a lower threshold, two distinct sets could be similar while sharing fewer than subset_size shingles.
        if not Fraction(self.subset_size - 1, self.subset_size) < self._ratio <= 1:
            raise ValueError(
                "threshold must be above 1 - 1 / subset_size, and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id`` (the smallest id in its connected component)."""
        return self._members(docs).select(
            F.col("identity.id").alias(self.id_column),
            F.col("size").cast("bigint").alias("n_shingles"),
            F.col("first.id").alias("component_id"),
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id per component, with all its columns. Exact duplicates are dropped too."""
        keep_flags = (
            self._members(docs)
            .groupBy("identity", (F.col("identity") == F.col("first")).alias("stays"))
            .count()
        )
        duplicates = materialize(
            keep_flags.filter(~F.col("stays") | (F.col("count") > 1)).drop("count")
        )
        rows = docs.select(pack_row(), row_join_key(self.id_column, self.text))
        flagged = rows.join(broadcast_if_small(duplicates), "identity", "left")
        return unpack_row(
            flagged.filter("stays IS NULL").union(
                flagged.filter("stays").dropDuplicates(["identity"])
            )
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``identity``, shingle set ``size`` and the identity of its component's ``first`` row."""
        prepare_workers(docs.sparkSession)
        texts = docs.select(
            row_join_key(self.id_column, self.text), F.col(self.text).alias("text")
        )
        profiles = self._profile(texts)
        nodes = profiles.filter("number = node AND size > 0")
        postings = self._shared_postings(nodes)
        sets = materialize(
            nodes.select(
                "node", "identity", F.struct("size", "signature").alias("outline")
            )
        )

        pivot_groups = materialize(
            connected_components(
                self._verify(self._pivot_pairs(postings, sets), sets, texts)
            )
        )
        candidates = self._size_aware_pairs(
            self._open_sets(postings, pivot_groups, sets)
        )
        edges = self._verify(candidates, sets, texts).union(
            pivot_groups.toDF("source", "target")
        )
        components = materialize(connected_components(edges))

        labelled = lookup_join(
            profiles.select("identity", "size", "node"), components, "node", "identity"
        )
        members = materialize(
            labelled.select(
                "identity", "size", F.coalesce("component", "node").alias("component")
            )
        )
        first_identity = F.min_by(
            "identity", F.struct(F.col("identity.id").isNull(), "identity")
        ).alias("first")
        representatives = materialize(
            members.groupBy("component")
            .agg(first_identity, F.count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        return lookup_join(
            members, representatives, "component", "identity"
        ).withColumn("first", F.coalesce("first", "identity"))

    def _profile(self, texts: DataFrame) -> DataFrame:
        """Compute each row's shingle profile, unique ``number`` and ``node`` (the lowest number with the same set)."""
        frequencies = compute_shingle_frequencies(
            texts, "text", self.shingle_words, self.frequency_bits
        )
        profile = build_shingle_profile(
            "text", self.shingle_words, self._ratio, self.subset_size, frequencies
        )
        profiled = texts.select("identity", profile.alias("set"))
        rows = materialize(
            profiled.select(
                "identity", "set.*", F.monotonically_increasing_id().alias("number")
            )
        )
        digest_counts = (
            rows.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("number").alias("node"), F.count("*").alias("n"))
        )
        duplicate_sets = materialize(digest_counts.filter("n > 1").drop("n"))
        return lookup_join(rows, duplicate_sets, "digest", "number").withColumn(
            "node", F.coalesce("node", "number")
        )

    def _shared_postings(self, nodes: DataFrame) -> DataFrame:
        """Build posting lists that may contain a similar pair, as ``shingle``, ``node``, ``rest`` and ``is_crowded``.

        ``rest`` is the suffix length: the number of shingles after this one in the set. Similar sets fall in the same
        or adjacent size buckets, so the length filter drops lists whose sets are all in distinct, non-adjacent
        buckets. The positional filter drops postings whose suffix is too short to reach the required overlap even
        with the list's smallest set.

        Postings are shuffled once. Hot-key lists, which are too long for one task, skip both filters and are always
        flagged ``is_crowded``.
        """
        exploded = nodes.select(
            "node", "size", F.posexplode("prefix").alias("position", "shingle")
        )
        hot_postings, cold_postings = split_hot_rows(exploded, "shingle")
        bucket_width = math.log(1 / self._ratio) + 1e-6
        size_bucket_bit = F.expr(
            f"shiftleft(1L, cast(ln(size) / {bucket_width:.9f}D AS int) % 64)"
        )
        aggregates = {
            "n": F.count("*"),
            "classes": F.bit_or(size_bucket_bit),
            "smallest": F.min("size"),
        }
        with_stats = cold_postings.repartition("shingle").withColumns(
            {
                name: expr.over(Window.partitionBy("shingle"))
                for name, expr in aggregates.items()
            }
        )

        has_adjacent_buckets = (
            "classes & (shiftleft(classes, 1) | shiftrightunsigned(classes, 63)) != 0"
        )
        suffix_length = (F.col("size") - F.col("position") - 1).alias("rest")
        positional_filter = self._suffices(
            suffix_length + self.subset_size, F.col("size"), F.col("smallest")
        )
        filtered = with_stats.filter(
            f"bit_count(classes) < n OR {has_adjacent_buckets}"
        ).filter(positional_filter)
        postings = filtered.select(
            "shingle",
            "node",
            suffix_length,
            (F.col("n") > self.crowded).alias("is_crowded"),
        )
        return materialize(
            postings.union(
                hot_postings.select("shingle", "node", suffix_length, F.lit(True))
            )
        )

    def _pivot_pairs(self, postings: DataFrame, sets: DataFrame) -> DataFrame:
        """Pair the nodes of each ``is_crowded`` posting list with two pivots.

        One pivot is the set with the longest suffix, likely the original of the others. The second is chosen by hash.
        """
        long_lists = postings.filter("is_crowded")
        pivot_nodes = F.array(
            F.max_by("node", F.struct("rest", "node")),
            F.min_by("node", F.xxhash64("node")),
        )
        pivots = materialize(
            long_lists.groupBy("shingle").agg(pivot_nodes.alias("pivots"))
        )
        node_pivots = lookup_join(long_lists, pivots, "shingle", "node").select(
            "node", F.explode("pivots")
        )
        pairs = materialize(
            node_pivots.toDF("source", "target").filter("source != target").distinct()
        )
        with_signatures = _join_endpoint_values(pairs, sets.select("node", "outline"))
        return with_signatures.filter(
            self._may_be_similar(F.col("a"), F.col("b"))
        ).select("source", "target")

    def _open_sets(
        self, postings: DataFrame, pivot_groups: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Return each node's ``group``, ``outline`` and sorted ``postings`` from lists that span multiple groups.

        In a long list, the largest group is assigned negative block ids, which need not be joined with each other.
        A posting is joined with blocks ``first_block`` through ``last_block``, which contain ``partners`` sets.
        """
        grouped = lookup_join(postings, pivot_groups, "node", "shingle").withColumn(
            "group", F.coalesce("component", "node")
        )
        list_stats = grouped.groupBy("shingle", "group").count().groupBy("shingle")
        list_stats = list_stats.agg(
            F.sum("count"), F.max("count"), F.max_by("group", "count")
        )
        multi_group_lists = materialize(
            list_stats.toDF("shingle", "length", "largest", "largest_group").filter(
                "largest < length"
            )
        )

        n_dominant = F.when(F.col("length") > self.block, F.col("largest")).otherwise(0)
        n_other = F.col("length") - n_dominant
        is_dominant = (n_dominant > 0) & (F.col("group") == F.col("largest_group"))
        n_dominant_blocks, n_other_blocks = (
            F.ceil(count / self.block).cast("int") for count in (n_dominant, n_other)
        )
        node_hash = F.hash("node")
        posting = F.struct(
            "rest",
            "shingle",
            F.when(is_dominant, -1 - F.pmod(node_hash, n_dominant_blocks))
            .otherwise(F.pmod(node_hash, n_other_blocks))
            .alias("block"),
            F.when(is_dominant, 0).otherwise(-n_dominant_blocks).alias("first_block"),
            (n_other_blocks - 1).alias("last_block"),
            F.when(is_dominant, n_other)
            .otherwise(F.col("length") - 1)
            .alias("partners"),
        )
        by_node = lookup_join(
            grouped, multi_group_lists, "shingle", "node", "inner"
        ).groupBy("node", "group")
        node_postings = by_node.agg(
            F.sort_array(F.collect_list(posting), asc=False).alias("postings")
        )
        return materialize(
            node_postings.filter(F.size("postings") >= self.subset_size).join(
                sets.select("node", "outline"), "node"
            )
        )

    def _cheapest_boundary(self, candidate_sets: DataFrame) -> int:
        """Return the light/heavy size boundary that minimizes the estimated number of joined rows.

        A heavy set joins with the partners in all of its posting lists, while each subset of a light set joins with
        those in its shortest list. Among a set's ``n`` lists, the ``k``-th by partner count is the shortest in
        ``comb(n - k, subset_size - 1)`` subsets, so only the sums by ``n`` and ``k`` are collected to the driver.
        """
        size = F.size("postings").alias("size")
        partners = F.sort_array("postings.partners")
        ranked = candidate_sets.filter(size <= MAX_LIGHT_SET_SIZE).select(
            size, F.posexplode(partners)
        )
        partner_sums = ranked.groupBy("size", F.col("pos") + 1).sum("col").collect()

        def estimate_cost(boundary: int) -> int:
            return sum(
                total * (math.comb(n - k, self.subset_size - 1) if n <= boundary else 1)
                for n, k, total in partner_sums
            )

        return min(reversed(range(MAX_LIGHT_SET_SIZE + 1)), key=estimate_cost)

    def _size_aware_pairs(self, candidate_sets: DataFrame) -> DataFrame:
        """Return candidate pairs of nodes from different groups that share at least ``subset_size`` prefix shingles."""
        boundary = (
            self._cheapest_boundary(candidate_sets)
            if self.boundary is None
            else self.boundary
        )
        owner = F.struct(
            "node",
            "group",
            "outline",
            (F.size("postings") > boundary).alias("is_heavy"),
        ).alias("owner")
        node_postings = candidate_sets.select(owner, "postings")
        endpoints = F.col("a.node").alias("source"), F.col("b.node").alias("target")

        subsets = self._subsets(node_postings.filter("NOT owner.is_heavy"))
        light_pairs = (
            self._meet(subsets, subsets)
            .filter("a.node < b.node")
            .select(*endpoints)
            .distinct()
        )

        entries = node_postings.select("owner", F.inline("postings")).withColumnRenamed(
            "shingle", "key"
        )
        heavy_matches = self._meet(entries.filter("owner.is_heavy"), entries).filter(
            "NOT b.is_heavy OR a.node < b.node"
        )
        heavy_pairs = (
            heavy_matches.groupBy(*endpoints)
            .count()
            .filter(F.col("count") >= self.subset_size)
            .drop("count")
        )
        return light_pairs.union(heavy_pairs)

    def _subsets(self, node_postings: DataFrame) -> DataFrame:
        """Generate a join ``key`` per subset of postings, with the first one's blocks and the last one's ``rest``."""
        remaining = F.slice("postings", F.col("at") + 2, F.size("postings")).alias(
            "postings"
        )
        member = F.posexplode("postings").alias("at", "member")
        subsets = (
            node_postings.select("*", member)
            .select("owner", remaining, "member.*")
            .withColumnRenamed("shingle", "key")
        )
        for _ in range(1, self.subset_size):
            updates = {
                "key": F.xxhash64("key", "member.shingle"),
                "rest": F.col("member.rest"),
                "postings": remaining,
            }
            subsets = (
                subsets.select("*", member).withColumns(updates).drop("at", "member")
            )
        return subsets

    def _meet(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Join probes (``a``) to entries (``b``) on key and block pair, keeping cross-group pairs that may be similar."""
        blocks = F.explode(F.sequence("first_block", "last_block"))
        left = probes.select("key", "block", blocks, "owner", "rest").toDF(
            "key", "i", "j", "a", "a_rest"
        )
        right = entries.select("key", blocks, "block", "owner", "rest").toDF(
            "key", "i", "j", "b", "b_rest"
        )
        a, b = F.col("a.outline"), F.col("b.outline")
        # If this key is among the pair's first shared shingles, the remaining overlap must come from their suffixes.
        positional_filter = self._suffices(
            F.least("a_rest", "b_rest") + self.subset_size, a["size"], b["size"]
        )
        return left.join(right, ["key", "i", "j"]).filter(
            (F.col("a.group") != F.col("b.group"))
            & positional_filter
            & self._may_be_similar(a, b)
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes would meet the similarity threshold with ``overlap`` shared shingles."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return (
            overlap.cast("bigint") * (numerator + denominator)
            >= (size.cast("bigint") + other_size) * numerator
        )

    def _may_be_similar(self, a: Column, b: Column) -> Column:
        hamming_distance = sum(
            F.bit_count(a["signature"][i].bitwiseXOR(b["signature"][i]))
            for i in range(SIGNATURE_WORDS)
        )
        max_overlap = F.shiftright(
            a["size"].cast("bigint") + b["size"] - hamming_distance, 1
        )
        return self._suffices(
            F.least(a["size"], b["size"], max_overlap), a["size"], b["size"]
        )

    def _verify(self, pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the (``source``, ``target``) pairs whose texts meet the similarity threshold."""
        pairs = materialize(pairs)
        endpoints = pairs.select(
            F.explode(F.array("source", "target")).alias("node")
        ).distinct()
        endpoint_keys = materialize(
            sets.select("identity", "node").join(endpoints, "node")
        )
        endpoint_texts = (
            texts.join(broadcast_if_small(endpoint_keys), "identity")
            .select("node", "text")
            .distinct()
        )
        is_similar = are_similar("a", "b", self.shingle_words, self._ratio)
        return (
            _join_endpoint_values(pairs, materialize(endpoint_texts))
            .filter(is_similar)
            .select("source", "target")
        )


def _join_endpoint_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join a (``node``, value) table to each pair, adding the ``source`` value as ``a`` and ``target`` value as ``b``.

    The join is salted to avoid skew: a node's value is replicated to one bucket per ``PAIRS_PER_SALT_BUCKET`` of its
    pairs, so comparisons against a pivot are spread across tasks.
    """
    degrees = (
        pairs.select(F.explode(F.array("source", "target")).alias("node"))
        .groupBy("node")
        .count()
    )
    hot_nodes = materialize(
        degrees.select(
            "node", F.ceil(F.col("count") / PAIRS_PER_SALT_BUCKET).alias("lanes")
        ).filter("lanes > 1")
    )
    n_salt_buckets = F.coalesce("lanes", F.lit(1))
    with_bucket_counts = node_values.toDF("node", "value").join(
        broadcast_if_small(hot_nodes), "node", "left"
    )
    salted_values = with_bucket_counts.select(
        "node", F.explode(F.sequence(F.lit(0), n_salt_buckets - 1)), "value"
    )
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        pairs = lookup_join(
            pairs, hot_nodes.toDF(endpoint, "lanes"), endpoint, other_endpoint
        )
        pairs = pairs.withColumn(
            f"{endpoint}_lane", F.pmod(F.xxhash64(other_endpoint), n_salt_buckets)
        ).drop("lanes")
    for endpoint, value_column in (("source", "a"), ("target", "b")):
        pairs = pairs.join(
            salted_values.toDF(endpoint, f"{endpoint}_lane", value_column).hint(
                "merge"
            ),
            [endpoint, f"{endpoint}_lane"],
        )
    return pairs
