"""Exact Jaccard similarity self-join over word shingles, using grouped prefix filtering.

Two sets can only match if their prefixes of rarest shingles overlap. Documents with the same prefix
and size pass or fail every filter together, so they are collapsed into one group. The filters run
on pairs of groups, and only surviving pairs are expanded into members and verified (Bouros, Ge and
Mamoulis, "Spatio-textual similarity joins", 2012).

Connected components need no edges between sets that are already connected. Each group is therefore
first compared with a single pivot group per shingle, which connects even a very large cluster of
near duplicates in linear time. All remaining candidate pairs that span different components are
then verified. Candidates are never capped or sampled, so the components equal those of the full
similarity graph.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.chunks import CHUNK_WORDS
from hearthcast.llm.components import merge_components, relabel
from hearthcast.llm.corpus import row_key, document_struct, flag_first_occurrence
from hearthcast.llm.shingles import (
    SIGNATURE_WORDS,
    SimilarityConfig,
    build_shingle_sets,
)
from hearthcast.llm.storage import ScratchDir, keep, scratch_space

# A shingle's posting list is compared in blocks of about this many groups, each in its own task.
_BLOCK_GROUPS = 256


class _JaccardJoin:
    """Materialized intermediate tables for one similarity join.

    A ``node`` is a distinct shingle set, identified by one of its row ids. Aggregates are
    materialized before joining, so Spark knows their size and can split skewed keys across tasks.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        scratch: ScratchDir,
        chunk_size: int,
    ):
        self._similarity = similarity
        self._store = scratch.store
        self.rows = build_shingle_sets(docs, similarity, scratch.new_path(), chunk_size)
        self._linkable = self.rows.filter("set_key IS NOT NULL")

        first_row = F.min(F.struct(F.isnull("row_key.doc_id"), "row_key")).alias(
            "first"
        )
        by_set = self._linkable.groupBy("set_key", "group_key", "signature")
        sets = self._store(by_set.agg(F.min("row").alias("node"), first_row))
        groups = self._store(
            sets.groupBy("group_key").agg(F.min("node").alias("group"))
        )
        self.members = self._store(
            sets.join(groups, "group_key")
            .drop("group_key")
            .withColumn("component", F.col("node"))
        )
        self._postings = self._store(self._prefixes(groups))

    def _prefixes(self, groups: DataFrame) -> DataFrame:
        """Build a posting per group and prefix ``shingle``. ``rest`` counts it and later ones."""
        group_reps = self._linkable.withColumnRenamed("row", "group").join(
            groups, "group", "semi"
        )
        postings = group_reps.select(
            "group", "size", F.size("shared").alias("n_shared"), F.posexplode("shared")
        ).selectExpr(
            "col AS shingle", "group", "size", "n_shared", "n_shared - pos AS rest"
        )
        return postings.filter(
            self._similarity.may_link(F.col("rest").cast("long"), F.col("size"))
        )

    def _has_enough_left(self) -> Column:
        """Apply the positional filter to sets ``a`` and ``b``.

        If this is their first common shingle, their overlap is at most the smaller ``rest``.
        """
        a, b = F.col("a"), F.col("b")
        return self._similarity.links(
            F.least(a.rest, b.rest).cast("long"), a.size, b.size
        )

    def _signatures_agree(self) -> Column:
        """Apply the bitmap signature filter to ``a`` and ``b``.

        A bit set in all members of one side and none of the other implies an unshared shingle.
        """
        differing_bits = " + ".join(
            f"bit_count(a.in_all[{n}] & ~b.in_any[{n}] | b.in_all[{n}] & ~a.in_any[{n}])"
            for n in range(SIGNATURE_WORDS)
        )
        max_overlap = F.expr(f"(a.n_shared + b.n_shared - ({differing_bits})) DIV 2")
        return self._similarity.links(max_overlap, F.col("a.size"), F.col("b.size"))

    def likely_pairs(self) -> DataFrame:
        """Pair members with their group representative, and representatives with shingle pivots."""
        posting = F.struct(
            (F.col("rest") / F.col("size")).alias("share"), "group", "size", "rest"
        )
        postings = self._postings.select("shingle", posting.alias("a"))
        stats = postings.groupBy("shingle").agg(
            F.max("a").alias("b"), F.count("*").alias("n")
        )
        pivots = self._store(stats.filter("n > 1").drop("n"))
        candidates = postings.join(pivots, "shingle")
        group_pairs = candidates.filter(self._has_enough_left()).select(
            "a.group", "b.group"
        )
        pairs = self.members.select("node", "group").union(group_pairs).toDF("a", "b")
        return pairs.filter("a <> b").distinct()

    def _contested(self, subgroups: DataFrame) -> DataFrame:
        """Return postings of shingles in multiple components. ``main`` has the most postings."""
        postings = self._postings.join(subgroups, "group")
        counts_by_shingle = (
            postings.groupBy("shingle", "component").count().groupBy("shingle")
        )
        stats = counts_by_shingle.agg(
            F.max_by("component", "count").alias("main"),
            F.max("count").alias("n_main"),
            (F.sum("count") - F.max("count")).alias("n_others"),
        )
        shared_postings = self._postings.join(
            self._store(stats.filter("n_others > 0")), "shingle"
        )
        return self._store(shared_postings.join(subgroups, "group"))

    def open_pairs(self, members: DataFrame) -> DataFrame:
        """Return all candidate pairs of nodes that belong to different components."""
        signature_words = [F.col("signature")[n] for n in range(SIGNATURE_WORDS)]
        subgroups = self._store(
            members.groupBy("group", "component").agg(
                F.array(*map(F.bit_and, signature_words)).alias("in_all"),
                F.array(*map(F.bit_or, signature_words)).alias("in_any"),
            )
        )
        shared_postings = self._contested(subgroups)
        subgroup = F.struct("group", "component")
        posting = F.struct(
            "size", subgroup.alias("part"), "rest", "n_shared", "in_all", "in_any"
        )
        in_main = F.col("component") == F.col("main")
        n_blocks = F.ceil(F.expr("if(is_main, n_main, n_others)") / _BLOCK_GROUPS)

        larger = shared_postings.withColumn("is_main", in_main).withColumn(
            "block", F.pmod(F.xxhash64(subgroup), n_blocks)
        )
        # The smaller set of a pair must overlap the larger one within an even shorter prefix.
        # Postings in the main component are never compared with each other.
        size = F.col("size")
        smaller = (
            shared_postings.filter(
                self._similarity.links(F.col("rest").cast("long"), size, size)
            )
            .withColumn(
                "is_main", F.explode(F.array_distinct(F.array(F.lit(False), ~in_main)))
            )
            .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        )
        join_keys = ["shingle", "is_main", "block"]
        a = smaller.select(*join_keys, posting.alias("a"))
        b = larger.select(*join_keys, posting.alias("b"))
        is_cross_component = F.expr("a.part.component <> b.part.component AND a < b")
        is_candidate = (
            self._has_enough_left() & is_cross_component & self._signatures_agree()
        )
        candidates = a.join(b, join_keys).filter(is_candidate)
        pairs = self._store(
            candidates.selectExpr("a.part AS part_a", "b.part AS part_b").distinct()
        )
        for side in "ab":
            nodes = members.select(
                subgroup.alias(f"part_{side}"), F.col("node").alias(side)
            )
            pairs = pairs.join(nodes, f"part_{side}")
        return pairs.select("a", "b")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return node pairs (``a``, ``b``) whose exact ``jaccard`` index meets the threshold."""
        pairs = self._store(pairs)
        for side in "ab":
            sets = self._linkable.select("row", "size", "shared")
            pairs = pairs.join(sets.toDF(side, f"size_{side}", f"shared_{side}"), side)
        overlap = F.col("overlap")
        sizes = (F.col("size_a"), F.col("size_b"))
        n_common = (
            F.size(F.array_intersect("shared_a", "shared_b"))
            .cast("long")
            .alias("overlap")
        )
        pair_overlaps = self._store(pairs.select("a", "b", *sizes, n_common))
        jaccard = (overlap / (sizes[0] + sizes[1] - overlap)).alias("jaccard")
        return pair_overlaps.filter(self._similarity.links(overlap, *sizes)).select(
            "a", "b", jaccard
        )

    def with_keepers(self, sets: DataFrame) -> DataFrame:
        """Return each row's ``row_key``, ``size`` and ``keeper`` (its set's ``first`` row key)."""
        canonical_keys = self._store(
            sets.select("set_key", F.col("first.row_key").alias("keeper"))
        )
        singletons = self.rows.filter("set_key IS NULL").withColumn(
            "keeper", F.col("row_key")
        )
        rows = self._linkable.join(canonical_keys, "set_key").unionByName(singletons)
        return rows.select("row_key", "size", "keeper")


def find_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_size: int = CHUNK_WORDS,
) -> DataFrame:
    """Assign each row to its connected component in the similarity graph.

    The result has ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component),
    ``row_key`` and ``keeper`` (the row key of that smallest id).

    Words are ASCII-lowercased before comparison. A text shorter than the shingle size forms one
    shingle. A null text, or one with no words, has no shingles and matches nothing. Duplicate rows
    match like any other identical texts. Null ids sort last. Empty input produces an empty result.
    """
    with scratch_space(docs.sparkSession) as scratch:
        join = _JaccardJoin(docs, similarity, scratch, chunk_size)
        members = merge_components(
            join.members, join.verify(join.likely_pairs()), scratch
        )
        cross_edges = join.verify(join.open_pairs(members))
        cross_edges = relabel(relabel(cross_edges, "a", members), "b", members)
        members = merge_components(members, cross_edges, scratch)

        first_rows = scratch.store(
            members.groupBy("component").agg(F.min("first").alias("first"))
        )
        rows = keep(
            join.with_keepers(members.drop("first").join(first_rows, "component"))
        )
    return rows.selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        "keeper.doc_id AS component_id",
        "row_key",
        "keeper",
    )


class SimilarityGraph(NamedTuple):
    pairs: DataFrame
    membership: DataFrame


def build_similarity_graph(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityGraph:
    """Return all edges between distinct shingle sets, for callers that need more than components.

    Documents with equal sets form an equivalence class, identified by its smallest id.
    ``membership`` has each row's ``doc_id`` and ``class_id``; ``pairs`` has ``class_id``,
    ``other_id`` and ``jaccard``, with the smaller id first. Null, empty, short and duplicate rows
    are handled as in ``find_components``. A cluster of n near duplicates can have O(n^2) edges, so
    use that function for deduplication.
    """
    with scratch_space(docs.sparkSession) as scratch:
        join = _JaccardJoin(docs, similarity, scratch, CHUNK_WORDS)
        pairs = join.verify(join.open_pairs(join.members))
        for side in "ab":
            class_ids = join.members.select("node", "first.row_key.doc_id").toDF(
                side, f"id_{side}"
            )
            pairs = pairs.join(class_ids, side)
        ids = F.array_sort(F.array("id_a", "id_b"))
        rows = join.with_keepers(join.members)
        return SimilarityGraph(
            keep(
                pairs.select(
                    ids[0].alias("class_id"), ids[1].alias("other_id"), "jaccard"
                )
            ),
            keep(rows.selectExpr("row_key.doc_id", "keeper.doc_id AS class_id")),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with all its columns.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    components = find_components(docs, similarity)
    duplicate_keys = keep(components.filter("row_key <> keeper").select("row_key"))
    unique_docs = flag_first_occurrence(
        docs.select(row_key(docs), document_struct(docs))
    ).filter("is_first_repeat")
    return unique_docs.join(duplicate_keys, "row_key", "left_anti").select("document.*")
