"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts and reduce each set to its shared shingles (``shingles``). Also merge
   equivalent sets, which differ only in unique shingles, such as one page with many timestamps.
2. In large families, use an exact bound to find clusters that need no internal pairwise comparison
   (``large_families``).
3. Sort each family's sets by size and build signature trees of bounded size. Very large families
   are split into many trees, built by different tasks.
4. Generate candidate pairs of trees whose roots share a rare token at compatible sizes, skipping
   pairs within a cluster. Each pair of trees, and so each pair of sets, is compared at most once.
5. Find the links in each pair by dual-tree traversal (``signature_tree``). Tasks emit one row per
   linked set, not per link, and those rows are merged into connected components.

Shingles are compared by 64-bit hashes. No links are lost to sampling or caps. If m of a family's n
sets are unclustered, they need about m * n / 512^2 traversals, distributed across tasks.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm import large_families
from candlemill.llm import signature_tree as st
from candlemill.llm.columns import WORD_PATTERN, fingerprint, sanitized_text
from candlemill.llm.large_families import UNCLUSTERED
from candlemill.llm.shingles import build_reduced_sets
from candlemill.llm.tables import persist_table, unique_column_name
from candlemill.llm.words import SLICE_BYTES
from candlemill.operators.components import connected_components
from candlemill.operators.dedupe import first_per_key
from candlemill.operators.joins import broadcast_if_small
from candlemill.session import materialize

_TOKENS_PER_TREE = 250_000
_ROWS_PER_BATCH = 100_000
_TREE_SCHEMA = (
    "tree bigint, cluster bigint, n_members bigint, members binary, vocabulary binary, "
    "codes binary, token array<bigint>, smallest array<bigint>, largest_partner array<bigint>"
)

_ReportFn = Callable[
    [st.SignatureTree, st.SignatureTree, st.SimilarPairs], dict[str, np.ndarray]
]


class JaccardJoin:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``width`` words
    is one shingle. A text with no words has an empty set and no links. Each row is a separate
    document, even if its id is duplicated or null. A task holds about ``lot_bytes`` of text at a
    time; raise it as far as executor memory allows, since larger batches make the shuffle more
    compact. A very long text forms its own batch and uses memory proportional to its length. Empty
    input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        lot_bytes: int = SLICE_BYTES,
        sets_per_tree: int = 512,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError("the width must be positive and the threshold in (0, 1]")
        self._docs = docs
        self._sets_per_tree = sets_per_tree
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        text_hash = fingerprint(sanitized_text())
        text_bytes = F.octet_length(sanitized_text())
        self._rows = persist_table(
            docs.select(
                "doc_id", text_hash.alias("fingerprint"), text_bytes.alias("bytes")
            )
        )
        num_batches = math.ceil(
            (self._rows.agg(F.sum("bytes")).first()[0] or 0) / lot_bytes
        )
        num_batches = max(
            num_batches, docs.sparkSession.sparkContext.defaultParallelism
        )
        self._sets = persist_table(
            build_reduced_sets(docs, width, self._threshold, num_batches)
        )
        self._candidates = self._sets.filter(F.col("family").isNotNull())

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

        ``component_id`` is the minimum id in the row's connected component, including its own, and
        ``n_links`` is the number of other rows directly linked to it.
        """
        sets = self._sets.select(
            "fingerprint", F.col("doc_id").alias("own_id"), "copies", "size"
        )
        linked = self._linked(count_links=True).select(
            "fingerprint", "links", "lowest_id"
        )
        set_stats = persist_table(sets.join(linked, "fingerprint", "left"))
        has_words = F.col("size") > 0
        component_id = F.when(has_words, F.coalesce("lowest_id", "own_id"))
        link_count = F.when(
            has_words, F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        )
        return self._rows.join(set_stats, "fingerprint").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.otherwise(F.col("doc_id")).alias("component_id"),
            link_count.otherwise(0).alias("n_links"),
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_a``, ``doc_b`` and ``similarity`` for each linked pair of distinct texts.

        Each text is represented by the minimum id among its exact duplicates.
        """
        sets = self._candidates.withColumn("cluster", F.lit(UNCLUSTERED))
        pairs = self._join(sets, _report_pairs, "a bigint, b bigint, similarity double")
        for side in "ab":
            pairs = pairs.join(
                self._sets.select("node", "doc_id").toDF(side, f"doc_{side}"), side
            )
        ids = F.array_sort(F.array("doc_a", "doc_b"))
        return pairs.select(ids[0].alias("doc_a"), ids[1].alias("doc_b"), "similarity")

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping one row with the minimum id per connected component."""
        docs = self._docs
        key_col = unique_column_name(self._docs, "fingerprint")
        has_words = sanitized_text().rlike(WORD_PATTERN)
        keyed = docs.filter(has_words).withColumn(
            key_col, fingerprint(sanitized_text())
        )
        packed = keyed.select(
            F.col(key_col).alias("fingerprint"), F.struct("*").alias("row")
        )
        distinct_docs = first_per_key(
            packed, ["fingerprint"], F.asc_nulls_last("row.doc_id")
        )
        near_duplicates = (
            self._linked(count_links=False)
            .filter(~F.col("stays"))
            .select("fingerprint")
        )
        deduplicated = distinct_docs.join(
            broadcast_if_small(near_duplicates), "fingerprint", "left_anti"
        )
        return deduplicated.select("row.*").drop(key_col).union(docs.filter(~has_words))

    def _linked(self, count_links: bool) -> DataFrame:
        """Return each text linked to another text, with the minimum id in its connected component.

        If ``count_links`` is false, ``links`` may include rows connected only through a hub.
        """
        equivalence_key = fingerprint(
            F.concat(F.col("size").cast("string").cast("binary"), "shared")
        )
        keyed_sets = self._candidates.withColumn("shape", equivalence_key)
        merged_sets = persist_table(
            self._with_clusters(
                _merge_equivalent_sets(keyed_sets, self._threshold), count_links
            )
        )
        schema = "node bigint, neighbor bigint, links bigint"
        traversal_edges = self._join(merged_sets, _report_degrees, schema)
        edges = persist_table(
            traversal_edges.union(large_families.summarize_cluster_links(merged_sets))
        )
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(degrees, edges, "node").join(degrees, "node")
        groups = merged_sets.join(components, "node", "left").select(
            "shape",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("links", F.lit(0)).alias("outward_links"),
            F.when(F.col("are_linked"), F.col("copies")).alias("linked_twins"),
        )
        intra_group_links = F.coalesce(
            F.col("linked_twins") - F.col("copies"), F.lit(0)
        )
        members = persist_table(
            keyed_sets.join(groups, "shape")
            .withColumn("links", F.col("outward_links") + intra_group_links)
            .filter(F.col("links") > 0)
            .select("fingerprint", "doc_id", "component", "links")
        )
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")
        representatives = members.groupBy("component").agg(
            F.min("doc_id").alias("lowest_id"),
            F.min(sort_key)["fingerprint"].alias("head"),
        )
        with_representatives = members.join(
            broadcast_if_small(persist_table(representatives)), "component"
        )
        return with_representatives.withColumn(
            "stays", F.col("fingerprint") == F.col("head")
        )

    def _with_clusters(self, sets: DataFrame, count_links: bool) -> DataFrame:
        cores = large_families.find_cores(
            self._candidates, self._sets_per_tree, _TOKENS_PER_TREE
        )
        if count_links:
            return large_families.with_clique_clusters(sets, cores, self._threshold)
        hubs = large_families.find_hubs(self._candidates, cores, self._threshold)
        return large_families.with_star_clusters(sets, hubs, self._threshold)

    def _join(self, sets: DataFrame, report_fn: _ReportFn, schema: str) -> DataFrame:
        trees = materialize(_build_trees(sets, self._threshold, self._sets_per_tree))
        return _join_trees(trees, self._threshold, report_fn, schema)


def _merge_equivalent_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Merge sets with the same size and shared shingles, since they link to the same other sets.

    Any two sets in a group intersect in exactly the shared shingles, so either all pairs are linked
    or none are, as recorded in ``are_linked``.
    """
    merged_sets = sets.groupBy("shape", "family", "size").agg(
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
        F.first("shared").alias("shared"),
    )
    overlap = (F.octet_length("shared") / 8).cast("bigint")
    union_size = 2 * F.col("size") - overlap
    are_linked = overlap * threshold.denominator >= union_size * threshold.numerator
    return merged_sets.withColumn("are_linked", are_linked)


def _build_trees(sets: DataFrame, threshold: Fraction, sets_per_tree: int) -> DataFrame:
    def build_tree_row(chunk: list[dict]) -> dict:
        members = [
            (s["node"], s["size"], s["copies"], len(s["shared"]) // 8) for s in chunk
        ]
        tokens = np.frombuffer(b"".join(s["shared"] for s in chunk), "<i8")
        tree = st.build_tree(np.array(members, st.MEMBER_DTYPE), tokens)
        header = {
            "tree": chunk[0]["node"],
            "cluster": chunk[0]["cluster"],
            "n_members": len(chunk),
        }
        return header | tree.pack() | st.compute_root_probes(tree, threshold)

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        trees = map(build_tree_row, _chunk_families(rows, sets_per_tree))
        while tree_rows := list(itertools.islice(trees, 16)):
            yield pa.RecordBatch.from_pylist(tree_rows)

    sort_cols = ["cluster", "family", "size", F.octet_length("shared").desc(), "node"]
    leaves = sets.select("cluster", "family", "node", "size", "copies", "shared")
    partitioned = leaves.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    trees = partitioned.mapInArrow(build_tree_batches, _TREE_SCHEMA)
    return trees.withColumn("leaves", F.struct(*st.SignatureTree._fields)).drop(
        *st.SignatureTree._fields
    )


def _chunk_families(sets: Iterator[dict], sets_per_tree: int) -> Iterator[list[dict]]:
    for _, family in itertools.groupby(
        sets, lambda row: (row["cluster"], row["family"])
    ):
        chunk, token_count = [], 0
        for row in family:
            if len(chunk) == sets_per_tree or token_count >= _TOKENS_PER_TREE:
                yield chunk
                chunk, token_count = [], 0
            chunk.append(row)
            token_count += len(row["shared"]) // 8
        yield chunk


def _candidate_tree_pairs(trees: DataFrame) -> DataFrame:
    """Return the ``left`` and ``right`` leaves of each tree pair that may contain similar sets."""
    # Force a sort-merge join: near-duplicates compress so well that Spark would otherwise broadcast
    # them and process all pairs in a single task.
    trees = trees.hint("merge")
    tokens = F.inline(F.arrays_zip("token", "smallest", "largest_partner"))
    probes = trees.select("tree", "cluster", tokens)
    join_condition = (
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.sought") == F.col("b.cluster"))
        & (
            (F.col("a.cluster") < F.col("b.cluster"))
            | (F.col("a.tree") < F.col("b.tree"))
        )
        & (F.col("a.smallest") <= F.col("b.largest_partner"))
        & (F.col("b.smallest") <= F.col("a.largest_partner"))
    )
    pairs = (
        _with_target_clusters(probes)
        .alias("a")
        .join(probes.alias("b"), join_condition)
        .select("a.tree", "b.tree")
    )
    pairs = pairs.toDF("left_tree", "right_tree").distinct()
    for side in ("left", "right"):
        leaves = trees.select("tree", "leaves").toDF(f"{side}_tree", side)
        pairs = pairs.join(leaves, f"{side}_tree")
    return pairs.select("left", "right")


def _with_target_clusters(probes: DataFrame) -> DataFrame:
    """Replicate each probe for every higher-numbered cluster (``sought``) that contains its token.

    Unclustered trees also target each other. Because ``sought`` is a join key, tree pairs within a
    cluster are never generated.
    """
    is_clustered = F.col("cluster") != UNCLUSTERED
    token_clusters = probes.filter(is_clustered).select(
        "token", F.col("cluster").alias("sought")
    )
    cross_cluster_probes = probes.join(token_clusters.distinct(), "token").filter(
        F.col("cluster") < F.col("sought")
    )
    return cross_cluster_probes.unionByName(
        probes.filter(~is_clustered).withColumn("sought", F.col("cluster"))
    )


def _join_trees(
    trees: DataFrame, threshold: Fraction, report_fn: _ReportFn, schema: str
) -> DataFrame:
    """Join candidate tree pairs, self-join unclustered trees, and pass links to ``report_fn``."""

    def traverse_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for pair in (pair for batch in batches for pair in zip(*batch.columns)):
            left = st.unpack_tree(**pair[0].as_py())
            right = st.unpack_tree(**pair[1].as_py()) if pair[1].is_valid else left
            links = st.join_trees(left, right, threshold)
            if len(links.left):
                buffer.append(pa.record_batch(report_fn(left, right, links)))
                row_count += len(buffer[-1])
            if row_count >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, row_count = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    unclustered = trees.filter(
        (F.col("cluster") == UNCLUSTERED) & (F.col("n_members") > 1)
    )
    self_pairs = unclustered.select(F.col("leaves").alias("left"))
    pairs = _candidate_tree_pairs(trees).unionByName(
        self_pairs, allowMissingColumns=True
    )
    return pairs.mapInArrow(traverse_trees, schema)


def _report_pairs(
    left: st.SignatureTree, right: st.SignatureTree, links: st.SimilarPairs
) -> dict[str, np.ndarray]:
    a = left.members[links.left]
    b = right.members[links.right]
    similarity = links.overlap / (a["size"] + b["size"] - links.overlap)
    return {"a": a["node"], "b": b["node"], "similarity": similarity}


def _report_degrees(
    left: st.SignatureTree, right: st.SignatureTree, links: st.SimilarPairs
) -> dict[str, np.ndarray]:
    """Return each linked set's degree in rows and minimum reachable node within this tree pair."""
    members = np.concatenate([left.members, right.members])
    nodes, node_indices = np.unique(members["node"], return_inverse=True)
    a, b = links.left, links.right + len(left.members)
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(degrees, node_indices[a], members["copies"][b])
    np.add.at(degrees, node_indices[b], members["copies"][a])
    component_ids = nodes[
        st.label_components(len(nodes), node_indices[a], node_indices[b])
    ]
    is_linked = degrees > 0
    return {
        "node": nodes[is_linked],
        "neighbor": component_ids[is_linked],
        "links": degrees[is_linked],
    }
