"""Exact Jaccard similarity self-join on word n-grams via vertical partitioning (Rong et al., 2017).

The ordered space of shingle fingerprints is partitioned into fragments, which split each document's
shingle set into segments. The overlap of two sets is computed per fragment, and the partial counts
are summed per pair.

Only pairs that can reach the threshold are verified. These optimizations cause no false negatives:

* Shingles unique to one document cannot contribute to an overlap, so only their count is kept.
* Documents with identical sets are represented by the one with the smallest id.
* Prefix and positional filtering (Xiao et al., 2008): two similar sets must share a shingle in
  their prefixes (their rarest shingles) and have enough shingles remaining after it. Common
  passages therefore generate no candidate pairs.

Shingles are compared by 48- to 64-bit fingerprints; see :mod:`birthroll.llm.shared_grams`.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthroll.llm.batches import concat_ranges
from birthroll.llm.corpus import (
    Workspace,
    select_id_and_text,
    deduplicate_by_key,
    materialize_table,
)
from birthroll.llm.shared_grams import find_shared_ngrams
from birthroll.llm.words import WordSpans, hash_ngrams
from birthroll.operators.components import connected_components
from birthroll.operators.joins import lookup_join, split_by_bloom_filter
from birthroll.operators.skew import skew_sample_from_counts, sample_for_skew

_BYTES_PER_WORD = 6
_PAIRS_PER_POSTING_THRESHOLD = 8


class SimilarPairs(NamedTuple):
    """Join result: ``pairs(a, b, overlap, jaccard)`` lists similar representatives with ``a < b``;
    ``members(doc_id, n_shingles, representative)`` maps each document to its representative.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, n: int = 5, percent: int = 80, n_fragments: int = 4
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets.

    A document's set contains its distinct ``n``-word shingles, with ASCII letters lowercased. A
    text shorter than ``n`` words is a single shingle, and long texts are not truncated. Two
    documents are similar if their Jaccard similarity is at least ``percent`` percent. Increasing
    ``n_fragments`` reduces the segment size.

    A text that is null or has no words has an empty set and matches nothing. Rows with a null id
    are dropped, and duplicate ids keep the text that sorts last. Other columns are ignored.

    The number of pairs is quadratic in the size of a near-duplicate group. Use
    :func:`find_near_duplicate_groups` to avoid enumerating them.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _JaccardJoin(
            workspace,
            deduplicate_by_key(select_id_and_text(docs)),
            n,
            percent,
            n_fragments,
        )
        pairs = join.links(join.open_pairs(join.postings()))
        return SimilarPairs(materialize_table(pairs), materialize_table(join.members))


def find_near_duplicate_groups(
    docs: DataFrame, n: int = 5, percent: int = 80, n_fragments: int = 4
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, labelling each component by its smallest id.

    Similarity, nulls and duplicate ids are handled as in :func:`find_similar_pairs`, but sets
    already known to be connected are not compared. Each set is first compared with one hub per
    prefix shingle, which connects a near-duplicate group in linear work. The candidate pairs that
    still span different groups are then verified.
    """
    return _compute_duplicate_groups(
        deduplicate_by_key(select_id_and_text(docs)), n, percent, n_fragments
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, percent: int = 80, n_fragments: int = 4
) -> DataFrame:
    """Keep the lowest-id row of each :func:`find_near_duplicate_groups` group, with all columns."""
    docs = deduplicate_by_key(docs)
    groups = _compute_duplicate_groups(
        select_id_and_text(docs), n, percent, n_fragments
    )
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    keyed = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    candidates, non_duplicates = split_by_bloom_filter(keyed, duplicate_ids, ["doc_id"])
    return non_duplicates.union(
        candidates.join(duplicate_ids, "doc_id", "left_anti")
    ).select("row.*")


def _compute_duplicate_groups(
    docs: DataFrame, n: int, percent: int, n_fragments: int
) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        join = _JaccardJoin(workspace, docs, n, percent, n_fragments)
        components = join.components()
        min_ids = components.groupBy("component").agg(F.min("node").alias("first"))
        labels = lookup_join(components, min_ids, ["component"])
        labels = workspace.table(
            labels.select(F.col("node").alias("representative"), "first")
        )
        grouped = lookup_join(join.members, labels, ["representative"])
        component_id = F.coalesce("first", "representative").alias("component_id")
        return materialize_table(grouped.select("doc_id", "n_shingles", component_id))


def shingle_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes of ``texts``, including duplicates, and the count per text."""
    words = WordSpans(texts, lower_ascii=True)
    word_hashes = words.hashes()
    hashes = hash_ngrams(np.pad(word_hashes, (0, n - 1)), n)
    for length in range(1, n):
        starts = words.bounds[:-1][words.counts == length]
        hashes[starts] = hash_ngrams(
            word_hashes[starts[:, None] + np.arange(length)], length
        )[:, 0]
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    return hashes[concat_ranges(words.bounds[:-1], counts)], counts


class _JaccardJoin:
    """Candidate generation and verification over the distinct shingle sets that may match."""

    def __init__(
        self,
        workspace: Workspace,
        docs: DataFrame,
        n: int,
        percent: int,
        n_fragments: int,
    ) -> None:
        if n < 1 or n_fragments < 1 or not 0 < percent <= 100:
            raise ValueError(
                "n and fragments must be positive, and percent from 1 to 100."
            )
        self.work = workspace
        self.percent = percent
        self.fragments = n_fragments
        shared_ngrams = find_shared_ngrams(
            docs, partial(shingle_hashes, n=n), _BYTES_PER_WORD
        )
        profiles = workspace.table(self._profiles(shared_ngrams))
        set_groups = workspace.table(_group_identical_sets(profiles.drop("grams")))
        self.members = set_groups.select(
            "doc_id", F.col("size").alias("n_shingles"), "representative"
        )
        # A set cannot match another if its prefix shingles occur only in its exact duplicates.
        candidate_ids = set_groups.filter(
            (F.col("doc_id") == F.col("representative"))
            & (F.col("prefix_holders") > F.col("copies"))
        ).select("doc_id")
        candidates, _ = split_by_bloom_filter(profiles, candidate_ids, ["doc_id"])
        self.sets = workspace.table(
            candidates.join(candidate_ids, "doc_id", "left_semi").select(
                "doc_id",
                "size",
                F.size("grams").alias("n_shared"),
                F.slice("grams", 1, F.col("prefix_length")).alias("prefix"),
                F.array(*map(self._segment, range(n_fragments))).alias("segments"),
            )
        )

    def components(self) -> DataFrame:
        """Return connected components as ``(node, component)`` for the sets that have a match."""
        postings, prev_n_pairs = self.postings(), math.inf
        edges = self.sets.select(
            F.col("doc_id").alias("a"), F.col("doc_id").alias("b")
        ).limit(0)
        for iteration in count():
            edges = edges.union(self._new_links(self.hub_pairs(postings, iteration)))
            components = connected_components(edges)
            grouped = (
                _update_groups(postings, components)
                if iteration
                else self.postings(components)
            )
            postings, n_postings, n_pairs = self._contested(grouped)
            if (
                n_pairs <= _PAIRS_PER_POSTING_THRESHOLD * n_postings
                or 2 * n_pairs > prev_n_pairs
            ):
                break
            prev_n_pairs = n_pairs
        if not n_pairs:
            return components
        final_edges = self._new_links(self.open_pairs(postings))
        return (
            components
            if final_edges.isEmpty()
            else connected_components(edges.union(final_edges))
        )

    def postings(self, components: DataFrame | None = None) -> DataFrame:
        """Return a row per set and prefix ``gram``; ``rest`` counts the shingles from it onward."""
        sets = self.sets.drop("segments").withColumn("group", F.col("doc_id"))
        if components is not None:
            sets = _update_groups(sets, components)
        exploded = sets.select("*", F.posexplode("prefix").alias("place", "gram"))
        n_remaining = (F.col("n_shared") - F.col("place")).alias("rest")
        return exploded.select(
            "gram",
            "doc_id",
            "size",
            n_remaining,
            "group",
            F.lit(True).alias("outsider"),
        )

    def hub_pairs(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Pair postings with their shingle's hub: highest ``rest / size`` at first, then random."""
        hub_score = (
            F.xxhash64("doc_id", F.lit(iteration))
            if iteration
            else F.col("rest") / F.col("size")
        )
        other = F.struct("doc_id", "size", "rest", "group")
        hub = F.max_by(other, F.struct(hub_score, F.bitwise_not("doc_id")))
        hubs = postings.groupBy("gram").agg(hub.alias("other"), F.count("*").alias("n"))
        hubs = self.work.table(hubs.filter(F.col("n") > 1))
        return self._candidates(postings, hubs.drop("n"), hubs)

    def open_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all cross-group candidate pairs. Each has at least one ``outsider`` posting."""
        other = F.struct("doc_id", "size", "rest", "group").alias("other")
        gram_counts = postings.groupBy("gram").agg(F.count("*").alias("n"))
        return self._candidates(
            postings, postings.filter("outsider").select("gram", other), gram_counts
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps of ``pairs`` and keep those that meet the threshold."""
        fragment = F.explode(F.sequence(F.lit(0), F.lit(self.fragments - 1)))
        pairs = self.work.table(pairs)
        pair_fragments = pairs.withColumn("fragment", fragment)
        sample = sample_for_skew(pair_fragments)
        for side in "ab":
            sets = self.sets.select(F.col("doc_id").alias(side), "segments")
            candidate_sets, _ = split_by_bloom_filter(sets, pairs, [side])
            segments = candidate_sets.select(
                side, F.posexplode("segments").alias("fragment", f"of_{side}")
            )
            pair_fragments = lookup_join(
                pair_fragments, segments, [side, "fragment"], "inner", sample=sample
            )
        partial_overlap = F.size(F.array_intersect("of_a", "of_b"))
        overlaps = pair_fragments.groupBy("a", "b", "sizes").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        overlap = F.col("overlap")
        size_sum = F.col("sizes")
        similar = overlaps.filter(self._suffices(overlap, size_sum))
        return similar.select(
            "a", "b", "overlap", (overlap / (size_sum - overlap)).alias("jaccard")
        )

    def _new_links(self, pairs: DataFrame) -> DataFrame:
        return self.work.table(self.links(pairs).select("a", "b"))

    def _profiles(self, shared_ngrams: DataFrame) -> DataFrame:
        size, n_shared = F.col("n_grams"), F.size("grams")
        prefix_length = (n_shared - F.ceil(size * self.percent / 100) + 1).cast("int")
        can_match = (size > 0) & (prefix_length > 0)
        # Empty sets and sets with a unique shingle are never treated as exact duplicates.
        all_shared = can_match & (n_shared == size)
        dedup_key = F.when(all_shared, F.col("grams")).otherwise(F.array("doc_id"))
        return shared_ngrams.select(
            "doc_id",
            size.alias("size"),
            prefix_length.alias("prefix_length"),
            F.when(can_match, F.get("holders", prefix_length - 1)).alias(
                "prefix_holders"
            ),
            F.when(can_match, F.col("grams")).alias("grams"),
            F.xxhash64(all_shared, dedup_key).alias("key"),
            F.xxhash64(dedup_key, all_shared).alias("second_key"),
        )

    def _segment(self, fragment: int) -> Column:
        """Select a fragment's shingles, using equal ranges of the fingerprints' low 32 bits."""
        low, high = (
            (boundary << 32) // self.fragments for boundary in (fragment, fragment + 1)
        )
        return F.filter(
            "grams", lambda gram: gram.bitwiseAND(0xFFFFFFFF).between(low, high - 1)
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (size_sum - overlap)

    def _candidates(
        self, postings: DataFrame, other_postings: DataFrame, gram_counts: DataFrame
    ) -> DataFrame:
        joined = lookup_join(
            postings,
            other_postings,
            ["gram"],
            "inner",
            sample=skew_sample_from_counts(gram_counts, "n"),
        )
        size_sum = F.col("size") + F.col("other.size")
        can_match = self._suffices(F.least("rest", "other.rest"), size_sum)
        id_cols = "doc_id", "other.doc_id"
        return (
            joined.filter((F.col("group") != F.col("other.group")) & can_match)
            .select(
                F.least(*id_cols).alias("a"),
                F.greatest(*id_cols).alias("b"),
                size_sum.alias("sizes"),
            )
            .distinct()
        )

    def _contested(self, postings: DataFrame) -> tuple[DataFrame, int, float]:
        """Return postings that could still merge groups, with upper bounds on postings and pairs.

        A posting is flagged ``outsider`` if it is not in the largest group for its shingle.
        """
        by_group = postings.groupBy("gram", "group").agg(
            F.count("*").alias("n"), F.min("size").alias("least_size")
        )
        by_gram = by_group.groupBy("gram").agg(
            F.sum("n").alias("n"),
            (F.sum("n") - F.max("n")).alias("n_outsiders"),
            F.max_by("group", "n").alias("largest"),
            F.min("least_size").alias("least_size"),
        )
        grams = self.work.table(by_gram.filter(F.col("n_outsiders") > 0))
        max_pairs = F.col("n").cast("double") * F.col("n_outsiders")
        n_postings, n_pairs = grams.agg(F.sum("n"), F.sum(max_pairs)).fillna(0).first()
        active_postings = (
            lookup_join(
                postings,
                grams,
                ["gram"],
                "inner",
                sample=skew_sample_from_counts(grams, "n"),
            )
            .filter(self._suffices(F.col("rest"), F.col("size") + F.col("least_size")))
            .withColumn("outsider", F.col("group") != F.col("largest"))
        )
        return (
            self.work.table(active_postings.select(*postings.columns)),
            n_postings,
            n_pairs,
        )


def _update_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, F.col("doc_id") == F.col("node"), "left")
    return joined.withColumn("group", F.coalesce("component", "doc_id")).select(
        *df.columns
    )


def _group_identical_sets(profiles: DataFrame) -> DataFrame:
    """Add each distinct set's ``representative`` (smallest id) and ``copies`` (document count)."""
    keys = ["key", "second_key"]
    representatives = profiles.groupBy(*keys).agg(
        F.min("doc_id").alias("representative"), F.count("*").alias("copies")
    )
    return lookup_join(profiles, representatives, keys).drop(*keys)
