"""Exact Jaccard self-join on word shingles using vertical partitioning (Rong et al., 2017).

The globally ordered shingles are range-partitioned into balanced fragments, which splits every set
into segments. A pair's overlap is counted per fragment and summed, so no shingle is replicated and
a set with many candidate matches is spread across many tasks.

Candidate pairs come from the prefix, positional and bitmap filters, which have no false negatives
(Xiao et al., 2008; Sandes, Teodoro and Melo, 2020).

Identical sets are deduplicated before the join. To cluster near-duplicates, sets are first compared
only with a few pivots that share a prefix shingle. Each set is then checked against the bounds of
every other group, and compared with a group's members only if a match is possible. A million
near-duplicates therefore take about a million comparisons rather than a quadratic number, even
alongside a million excerpts of the same text.

Shingles are compared by fingerprints of 58 bits or more.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.planning import collection_literal
from tableferry.llm.documents import (
    DOC_KEY,
    MAX_DOC_ID,
    select_distinct_documents,
    join_findings,
    exclude_documents,
)
from tableferry.llm.shingle_sets import build_shingle_sets
from tableferry.llm.tally import BLOCK_BYTES
from tableferry.operators.dependencies.groups import connected_components
from tableferry.operators.joins import join_many_to_many, lookup
from tableferry.storage import MaterializedFrame, ScratchSpace, pin

# Pivots are resampled while more than _PAIRS_PER_ENTRY pairs per prefix entry remain and the last
# iteration left less than _REMAINING_FRACTION of the set-to-group comparisons.
_PAIRS_PER_ENTRY = 8
_REMAINING_FRACTION = 0.75
_SET_COLUMNS = ("node", "size", "reach", "bitmap")
_BITMAP_WORDS = ("word0", "word1", "word2", "word3")


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A document's set contains
    every n-gram of ``shingle_words`` words, or its whole text if that is shorter. Text that is null
    or has no words yields an empty set and no matches. See the package docstring for other edge
    cases. ``fragments`` and ``block_bytes`` affect only the execution plan.
    """

    shingle_words: int = 5
    min_percent: int = 75
    fragments: int = 8
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if (
            min(self.shingle_words, self.fragments) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingle_words and fragments start at 1; min_percent is 1 to 100"
            )

    def group(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        This may be the document's own id. It is null if no document in the component has an id.
        """
        return join_findings(
            docs,
            self._components(docs),
            lambda result: {
                "n_shingles": result["size"],
                "component_id": F.nullif(result["first"]["id"], F.lit(MAX_DOC_ID)),
            },
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each group, deduplicating repeated rows."""
        is_first = F.col("first") == F.struct(*DOC_KEY)
        has_duplicates = F.col("copies") > 1
        duplicates_df = self._components(docs).frame.filter(~is_first | has_duplicates)
        excluded = pin(
            duplicates_df.select(*DOC_KEY, is_first.alias("stays")),
            stay=F.count_if("stays"),
        )
        unique_df = exclude_documents(docs, excluded)
        if not excluded.metrics["stay"]:
            return unique_df
        return unique_df.union(
            select_distinct_documents(docs, excluded.part(F.col("stays"), *DOC_KEY))
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and the documents with their ``set_id``.

        Pairs have the columns ``set_id``, ``other_set_id`` and ``similarity``. Duplicates share a
        ``set_id``, which is null for documents that cannot have a match. The output is quadratic in
        the size of a near-duplicate group, which ``group`` avoids.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            index = _SetIndex(self, docs, scratch)
            singletons_df = index.prefixes.frame.withColumn("leader", F.col("node"))
            candidates_df = _all_candidate_pairs(
                _get_active_entries(singletons_df, scratch), self.min_percent, scratch
            )
            edges = scratch.result(index.links(candidates_df))
            nodes = scratch.pin(index.sets.frame.select("set_digest", "node"))
            members = scratch.result(index.members(nodes))
        return (
            edges.frame.toDF("set_id", "other_set_id", "similarity"),
            join_findings(docs, members, lambda result: {"set_id": result["node"]}),
        )

    def _components(self, docs: DataFrame) -> MaterializedFrame:
        """Return each key's row count (``copies``), set ``size`` and its group's ``first`` key."""
        with ScratchSpace(docs.sparkSession) as scratch:
            index = _SetIndex(self, docs, scratch)
            sets_df = index.sets.frame.select("set_digest", "node", "first")
            sets_df = scratch.pin(
                lookup(sets_df, _cluster_sets(index, scratch), "node")
            ).frame
            min_keys = scratch.pin(
                sets_df.groupBy("leader").agg(F.min("first").alias("first"))
            )
            set_groups = scratch.pin(
                lookup(sets_df.select("set_digest", "leader"), min_keys, "leader")
            )
            min_key = F.coalesce("first", F.struct(*DOC_KEY)).alias("first")
            return scratch.result(
                index.members(set_groups).select(*DOC_KEY, "copies", "size", min_key)
            )


class _SetIndex:
    """Segments and prefixes of the distinct sets that could have a match, keyed by ``node``."""

    def __init__(self, config: JaccardJoin, docs: DataFrame, scratch: ScratchSpace):
        self.percent = config.min_percent
        self._scratch = scratch
        self._documents = build_shingle_sets(
            docs, config.shingle_words, config.min_percent, config.block_bytes, scratch
        ).frame
        self.sets = scratch.pin(
            self._documents.filter(F.size("shingles") > 0)
            .groupBy("set_digest", "size")
            .agg(
                F.min(F.struct(*DOC_KEY)).alias("first"),
                F.first("shingles").alias("shingles"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        self._fragments = config.fragments
        self._segments = scratch.pin(self._cut_into_segments())
        self.prefixes = self._shared_prefixes()

    def members(self, set_lookup: MaterializedFrame) -> DataFrame:
        """Left join each document's key and ``size`` to ``set_lookup`` on ``set_digest``."""
        row_count = F.count("*").alias("copies")
        doc_counts_df = self._documents.groupBy(*DOC_KEY, "size", "set_digest").agg(
            row_count
        )
        return lookup(doc_counts_df, set_lookup, "set_digest", "left")

    def links(self, candidates_df: DataFrame) -> DataFrame:
        """Return the ``child``/``parent`` pairs that meet the threshold, with their similarity.

        A hot set's pairs are split by fragment, and further by Spark's skew join optimization,
        which applies because no later step depends on the output partitioning of either join.
        """
        fragments = F.explode(F.sequence(F.lit(0), F.lit(self._fragments - 1)))
        pairs_df = self._scratch.pin(candidates_df.distinct()).frame.withColumn(
            "fragment", fragments
        )
        for side in ("child", "parent"):
            segments_df = self._segments.frame.toDF(side, "fragment", f"of_{side}")
            pairs_df = pairs_df.join(segments_df.hint("merge"), [side, "fragment"])
        overlap = F.col("overlap")
        union = F.col("sizes") - F.col("overlap")
        return (
            pairs_df.groupBy("child", "parent", "sizes")
            .agg(
                F.sum(F.size(F.array_intersect("of_child", "of_parent"))).alias(
                    "overlap"
                )
            )
            .filter(100 * overlap >= self.percent * union)
            .select("child", "parent", (overlap / union).alias("similarity"))
        )

    def _cut_into_segments(self) -> DataFrame:
        """Split sets at global shingle quantiles. Approximation error only affects balance."""
        probabilities = [i / self._fragments for i in range(1, self._fragments)]
        shingles_df = self.sets.frame.select(F.explode("shingles").alias("rank"))
        boundaries = [
            int(q) for q in shingles_df.approxQuantile("rank", probabilities, 0.01)
        ]
        segments = F.zip_with(
            collection_literal([-1, *boundaries], "array<bigint>"),
            collection_literal([*boundaries, 2**63 - 1], "array<bigint>"),
            lambda low, high: F.filter(
                "shingles", lambda rank: (rank > low) & (rank <= high)
            ),
        )
        segments_df = self.sets.frame.select(
            "node", F.posexplode(segments).alias("fragment", "segment")
        )
        return segments_df.filter(F.size("segment") > 0)

    def _shared_prefixes(self) -> MaterializedFrame:
        """Index the prefix shingles: those that can be the first a ``node`` shares with a match.

        ``reach`` is the maximum size of such a matching set. Of the shingles in the prefixes of
        exactly the same sets, only the first is kept, since the others add no candidate pairs.
        """
        shared_count = F.size("shingles")
        size = F.col("size")
        prefix_length = (shared_count - F.ceil(self.percent * size / 100) + 1).cast(
            "int"
        )
        suffix_length = F.col("shared").cast("bigint") - F.col("position")
        max_match_size = (
            F.floor(suffix_length * (100 + self.percent) / self.percent) - size
        )
        entries_df = self._scratch.pin(
            self.sets.frame.select(
                "node",
                "size",
                shared_count.alias("shared"),
                F.posexplode(F.slice("shingles", 1, prefix_length)).alias(
                    "position", "shingle"
                ),
            ).select("shingle", "node", "size", max_match_size.alias("reach"))
        ).frame
        posting_hashes = (
            F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(seed)
            for seed in ("a", "b")
        )
        representatives = (
            entries_df.groupBy("shingle")
            .agg(F.count("*").alias("sets"), *posting_hashes)
            .filter(F.col("sets") > 1)
            .groupBy("a", "b")
            .agg(F.min("shingle").alias("shingle"))
        )
        representatives = self._scratch.pin(representatives.select("shingle"))
        entries_df = self._scratch.pin(
            lookup(entries_df, representatives, "shingle", "semi")
        ).frame
        bitmaps = self._scratch.pin(
            self.sets.frame.select("node", _build_bitmap().alias("bitmap"))
        )
        return self._scratch.pin(lookup(entries_df, bitmaps, "node"))


def _build_bitmap() -> Column:
    """Build a struct of the ``shingles`` count and a bitmap in which each shingle flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """

    def build_word(word_index: int) -> Column:
        shingles_sql = f"filter(shingles, rank -> shiftright(rank, 6) % {len(_BITMAP_WORDS)} = {word_index})"
        return F.expr(
            f"aggregate({shingles_sql}, 0L, (bits, rank) -> bits ^ shiftleft(1L, int(rank & 63)))"
        )

    words = (build_word(i).alias(name) for i, name in enumerate(_BITMAP_WORDS))
    return F.struct(F.size("shingles").cast("bigint").alias("shared"), *words)


def _cluster_sets(index: _SetIndex, scratch: ScratchSpace) -> MaterializedFrame:
    """Map each ``node`` to the ``leader`` of its connected component."""
    groups = scratch.pin(index.sets.frame.select("node", F.col("node").alias("leader")))

    def merge_groups(candidates_df: DataFrame) -> MaterializedFrame:
        edges = scratch.pin(index.links(candidates_df).drop("similarity"))
        if not edges.rows:
            return groups
        existing_edges_df = groups.frame.toDF("child", "parent").filter(
            "child != parent"
        )
        return connected_components(
            groups.frame, scratch.pin(edges.frame.union(existing_edges_df))
        )

    entries = _get_active_entries(
        index.prefixes.frame.withColumn("leader", F.col("node")), scratch
    )
    for iteration in count(1):
        if not entries.rows:
            break
        prev_entries, groups = entries, merge_groups(
            _pivot_candidate_pairs(entries, index.percent)
        )
        regrouped_df = lookup(
            entries.frame.select("shingle", *_SET_COLUMNS), groups, "node"
        )
        entries = _get_active_entries(regrouped_df, scratch, iteration)
        scratch.discard(prev_entries)
        stalled = (
            entries.metrics["meetings"]
            >= _REMAINING_FRACTION * prev_entries.metrics["meetings"]
        )
        if entries.metrics["pairs"] <= _PAIRS_PER_ENTRY * entries.rows or (
            stalled and iteration > 1
        ):
            break
    return (
        merge_groups(_all_candidate_pairs(entries, index.percent, scratch))
        if entries.rows
        else groups
    )


def _get_active_entries(
    entries_df: DataFrame, scratch: ScratchSpace, iteration: int = 0
) -> MaterializedFrame:
    """Return the prefix entries that could still merge two groups, with pivots in ``centres``.

    The ``pairs`` metric is an upper bound on the set pairs ``_all_candidate_pairs`` would examine,
    and ``meetings`` estimates the number of set-to-group comparisons.
    """
    shingle_stats = scratch.pin(
        entries_df.groupBy("shingle")
        .agg(
            _select_pivots(iteration).alias("centres"),
            (F.min("leader") != F.max("leader")).alias("divided"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
            F.count("*").alias("sets"),
            F.count_if(F.col("node") == F.col("leader")).alias("leaders"),
        )
        .filter("divided")
    )
    in_size_range = (F.col("reach") >= F.col("smallest")) & (
        F.col("size") <= F.col("farthest")
    )

    def sum_outside_main_group(column: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(_is_outside_main_group(), F.col(column).cast("double")))
        )

    return scratch.pin(
        lookup(entries_df, shingle_stats, "shingle")
        .filter(in_size_range)
        .drop("divided", "smallest", "farthest"),
        pairs=sum_outside_main_group("sets"),
        meetings=sum_outside_main_group("leaders"),
    )


def _select_pivots(iteration: int) -> Column:
    """Select the pivots that all other sets with the same prefix shingle are compared with.

    The first iteration picks the set with the most slack (``reach - size``). Later ones sample a
    random set, which favours the largest group, and a random group, which favours unmerged sets.
    """
    slack = (F.col("reach") - F.col("size")).alias("room")
    candidate = F.struct(slack, *_SET_COLUMNS, "leader")
    if not iteration:
        return F.array(F.max(candidate))
    sample_keys = (
        F.xxhash64(F.lit(iteration), "shingle", column).alias("lot")
        for column in ("node", "leader")
    )
    return F.array(
        *(F.max(F.struct(key, candidate.alias("set")))["set"] for key in sample_keys)
    )


def _main_group() -> Column:
    return F.col("centres")[0]["leader"]


def _is_outside_main_group() -> Column:
    return F.col("leader") != _main_group()


def _pivot_candidate_pairs(entries: MaterializedFrame, min_percent: int) -> DataFrame:
    pairs_df = entries.frame.select(
        *_SET_COLUMNS, "leader", F.explode("centres").alias("other")
    )
    return _filter_candidate_pairs(
        pairs_df.filter(F.col("leader") != F.col("other.leader")), min_percent
    )


def _all_candidate_pairs(
    entries: MaterializedFrame, min_percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Return all cross-group pairs that pass the filters.

    Every pair has a set outside the shingle's main group. That set is first joined to one row of
    bounds per group, avoiding per-member comparisons with its own group or any that cannot match.
    """
    bounds = F.struct(
        "leader",
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.max("bitmap.shared").alias("shared"),
        *(
            F.bit_and(F.col("bitmap")[word]).alias(f"all_{word}")
            for word in _BITMAP_WORDS
        ),
        *(
            F.bit_or(F.col("bitmap")[word]).alias(f"any_{word}")
            for word in _BITMAP_WORDS
        ),
    )
    bounds_df = (
        entries.frame.groupBy("shingle", "leader")
        .agg(bounds.alias("group"))
        .drop("leader")
    )
    group = F.col("group")
    is_canonical_pair = (group["leader"] == _main_group()) | (
        group["leader"] > F.col("leader")
    )
    probes = scratch.pin(
        join_many_to_many(
            entries.frame.filter(_is_outside_main_group()),
            scratch.pin(bounds_df),
            "shingle",
        )
        .filter(is_canonical_pair & _passes_filters(_best_case_set(group), min_percent))
        .select("shingle", "group.leader", F.struct(*_SET_COLUMNS).alias("other"))
    )
    members_df = entries.frame.select("shingle", "leader", *_SET_COLUMNS)
    return _filter_candidate_pairs(
        join_many_to_many(members_df, probes, "shingle", "leader"), min_percent
    )


def _best_case_set(bounds: Column) -> Column:
    """Build a synthetic set that passes the filters with the row's set if any group member does."""
    words = (
        F.col("bitmap")[word]
        .bitwiseAND(bounds[f"any_{word}"])
        .bitwiseOR(bounds[f"all_{word}"])
        .alias(word)
        for word in _BITMAP_WORDS
    )
    shared_count, size, max_match_size = (
        bounds[name].alias(name) for name in ("shared", "size", "reach")
    )
    return F.struct(
        size, max_match_size, F.struct(shared_count, *words).alias("bitmap")
    )


def _passes_filters(other: Column, min_percent: int) -> Column:
    """Build the predicate for the positional and bitmap filters."""
    size = F.col("size")
    bitmap = F.col("bitmap")
    other_bitmap = other["bitmap"]
    hamming_distance = sum(
        F.bit_count(bitmap[word].bitwiseXOR(other_bitmap[word]))
        for word in _BITMAP_WORDS
    )
    max_overlap = F.shiftright(
        bitmap["shared"] + other_bitmap["shared"] - hamming_distance, 1
    )
    in_size_range = (other["size"] <= F.col("reach")) & (size <= other["reach"])
    return in_size_range & (
        100 * max_overlap >= min_percent * (size + other["size"] - max_overlap)
    )


def _filter_candidate_pairs(pairs_df: DataFrame, min_percent: int) -> DataFrame:
    other = F.col("other")
    return pairs_df.filter(_passes_filters(other, min_percent)).select(
        F.least("node", other["node"]).alias("child"),
        F.greatest("node", other["node"]).alias("parent"),
        (F.col("size") + other["size"]).alias("sizes"),
    )
