"""Cluster large families of near-duplicates without pairwise comparisons.

A family's *core* is the set of tokens present in a majority of its members. Two sets that contain
``a`` and ``b`` of a core's ``c`` tokens overlap in at least ``a + b - c``. That bound splits into
one term per set, so testing each set independently finds a *clique*: sets that are guaranteed to be
pairwise linked.

When only connected components are needed and not link counts, a larger *star* is sufficient: all
sets linked to one hub, the member most similar to the core.

Cliques and stars both get a ``cluster`` ID, starting at 1. The signature trees still check every
pair that is not within one cluster, so the choice of cores affects performance but not the result.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.tables import literal_table
from candlemill.llm.words import Ragged, from_binary, iter_slices

# Only the largest families get a core. These limits cap the data collected and sent to every task.
MAX_CORES = 4096
MAX_CORE_TOKENS = 1_000_000
UNCLUSTERED = 0

_CORE_SAMPLE_SIZE = 64
_COMPARISON_SCHEMA = "centre bigint, overlap bigint, slack bigint"


def find_cores(sets: DataFrame, min_sets: int, min_tokens: int) -> list[np.ndarray]:
    """Return cores of families exceeding ``min_sets`` or ``min_tokens``, largest family first."""
    token_count = F.octet_length("shared") / 8
    relative_size = F.greatest(F.count("*") / min_sets, F.sum(token_count) / min_tokens)
    family_stats = sets.groupBy("family").agg(
        F.count("*").alias("members"),
        F.max(token_count).alias("longest"),
        relative_size.alias("bulk"),
    )
    large_families = family_stats.filter(F.col("bulk") > 1).orderBy(
        F.desc("bulk"), "family"
    )
    selected_families = []
    token_budget = MAX_CORE_TOKENS
    for family in large_families.take(MAX_CORES):
        # A majority-vote core has fewer than twice as many tokens as the longest member.
        if 2 * family.longest <= token_budget:
            selected_families.append(
                {"family": family.family, "members": family.members}
            )
            token_budget -= 2 * family.longest
    if not selected_families:
        return []
    family_sizes = literal_table(
        sets.sparkSession, selected_families, "family: bigint, members: bigint"
    )
    voters = sets.join(F.broadcast(family_sizes), "family").filter(
        F.pmod(F.xxhash64("node"), F.col("members")) < _CORE_SAMPLE_SIZE
    )
    voters_by_family = voters.select("family", "shared").groupBy("family")
    cores = dict(
        voters_by_family.applyInArrow(
            _majority_vote_core, "family bigint, core binary"
        ).collect()
    )
    ordered_cores = (cores.get(family["family"]) for family in selected_families)
    return [np.frombuffer(core, "<i8") for core in ordered_cores if core]


def with_clique_clusters(
    sets: DataFrame, cores: Sequence[np.ndarray], threshold: Fraction
) -> DataFrame:
    """Add a ``cluster`` column such that all sets in a cluster are pairwise linked."""
    weight = threshold.numerator + threshold.denominator
    penalties = [(weight * len(core) + 1) // 2 for core in cores]
    return _with_clusters(sets, cores, penalties, threshold)


def with_star_clusters(
    sets: DataFrame, hubs: Sequence[tuple[int, np.ndarray]], threshold: Fraction
) -> DataFrame:
    """Add a ``cluster`` column that groups sets connected by a direct link to the same hub."""
    penalties = [threshold.numerator * size for size, _ in hubs]
    return _with_clusters(sets, [tokens for _, tokens in hubs], penalties, threshold)


def find_hubs(
    sets: DataFrame, cores: Sequence[np.ndarray], threshold: Fraction
) -> list[tuple[int, np.ndarray]]:
    """Return the size and shared tokens of each core's most similar set, if it meets ``threshold``.

    A hub's size is therefore at most its core's size divided by the threshold.
    """
    if not cores:
        return []
    nearest = _compare_to_centres(
        cores, [threshold.numerator * len(core) for core in cores], threshold
    )
    candidates = sets.withColumn("nearest", nearest).filter(F.col("nearest.slack") >= 0)
    best_candidate = F.max_by(
        F.struct("size", "shared"), F.struct("nearest.slack", "node")
    )
    hubs = candidates.groupBy("nearest.centre").agg(best_candidate).collect()
    return [(hub.size, np.frombuffer(hub.shared, "<i8")) for _, hub in sorted(hubs)]


def summarize_cluster_links(sets: DataFrame) -> DataFrame:
    """Summarise the intra-cluster links of each clustered set.

    ``neighbor`` is the cluster's minimum node ID. ``links`` is the cluster's row count, excluding
    the set's own copies.
    """
    members = sets.filter(F.col("cluster") != UNCLUSTERED)
    cluster_stats = members.groupBy("cluster").agg(
        F.min("node").alias("neighbor"), F.sum("copies").alias("rows")
    )
    links = (F.col("rows") - F.col("copies")).alias("links")
    return members.join(F.broadcast(cluster_stats), "cluster").select(
        "node", "neighbor", links
    )


def _majority_vote_core(voters: pa.Table) -> pa.Table:
    tokens, votes = np.unique(
        from_binary(voters["shared"], "<i8").values, return_counts=True
    )
    core = tokens[2 * votes > len(voters)]
    return pa.table({"family": voters["family"][:1], "core": [core.tobytes()]})


def _with_clusters(
    sets: DataFrame,
    centres: Sequence[np.ndarray],
    penalties: Sequence[int],
    threshold: Fraction,
) -> DataFrame:
    """Assign each set to the cluster of its nearest centre if its slack is non-negative.

    Sets mostly contained in a centre are also merged into one family, so that they span fewer
    signature trees.
    """
    if not centres:
        return sets.withColumn("cluster", F.lit(UNCLUSTERED).cast("bigint"))
    cluster_id = F.col("nearest.centre") + 1
    columns = {
        "cluster": F.when(F.col("nearest.slack") >= 0, cluster_id).otherwise(
            UNCLUSTERED
        ),
        "family": F.when(
            2 * F.col("nearest.overlap") > F.col("size"), cluster_id
        ).otherwise(F.col("family")),
    }
    scored_sets = sets.withColumn(
        "nearest", _compare_to_centres(centres, penalties, threshold)
    )
    return scored_sets.withColumns(columns).drop("nearest")


def _compare_to_centres(
    centres: Sequence[np.ndarray], penalties: Sequence[int], threshold: Fraction
) -> Column:
    """Return each set's nearest ``centre``, their exact ``overlap`` and the threshold ``slack``.

    With the threshold ``p / q``, two sets link if ``(p + q) * overlap >= p * (size + other size)``.
    The slack is the left side minus the right, with the centre's penalty in place of
    ``p * other size``. Each token votes only for the first centre that contains it, so the cost
    does not grow with the number of centres.
    """
    n_centres = len(centres)
    centre_penalties = np.array(penalties, np.int64)
    centre_ids = np.repeat(np.arange(n_centres), [len(centre) for centre in centres])
    vocabulary, first_indices, codes = np.unique(np.concatenate(centres), True, True)
    centre_by_token = centre_ids[first_indices]
    membership_keys = np.sort(codes * n_centres + centre_ids)
    p, q = threshold.as_integer_ratio()

    def compare_chunk(shared: pa.Array, sizes: pa.Array) -> pa.StructArray:
        tokens = from_binary(shared, "<i8")
        token_codes, is_known = _search_sorted(vocabulary, tokens.values)
        known_codes = Ragged(token_codes, tokens.offsets).keep(is_known)
        row_ids = known_codes.owners()
        vote_keys, votes = np.unique(
            row_ids * n_centres + centre_by_token[known_codes.values],
            return_counts=True,
        )
        packed_best = np.zeros(len(shared), np.int64)
        np.maximum.at(
            packed_best,
            vote_keys // n_centres,
            votes * n_centres + vote_keys % n_centres,
        )
        centre = packed_best % n_centres
        overlap = known_codes.totals(
            _search_sorted(
                membership_keys, known_codes.values * n_centres + centre[row_ids]
            )[1]
        )
        slack = (p + q) * overlap - p * sizes.to_numpy() - centre_penalties[centre]
        return pa.StructArray.from_arrays(
            [centre, overlap, slack], ["centre", "overlap", "slack"]
        )

    @F.arrow_udf(_COMPARISON_SCHEMA)
    def compare_sets(shared: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compare_chunk(shared[chunk], sizes[chunk])
                for chunk in iter_slices(shared)
            ]
        )

    # Mark the UDF nondeterministic, or Spark duplicates it into filters on its result. Each task
    # then needs two Python workers, which the executor keeps along with what later stages cache.
    return compare_sets.asNondeterministic()("shared", "size")


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's index in ``sorted_values`` and a mask of the queries that were found."""
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
