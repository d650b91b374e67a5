"""Audit document filter interactions: removal counts for every filter order, and Shapley values.

What a filter removes depends on the set of filters before it, not on their order. Those sets form a
lattice in which each edge applies one more filter, and each filter order is a path. A forward pass
counts the paths into each set and a backward pass counts the paths out of it, so their product is
the number of orders that use an edge. Removals are counted once per edge. Weighting them by path
count gives the Shapley values, and each step of each order takes its counts from its edge.

Edges that violate a precedence constraint are excluded, so the same two passes count only the
orders that are valid for a pipeline.

Map-side aggregation reduces the documents to one count per part and set of failed filters.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.columns import WORD_PATTERN, bind_once, fingerprint, sanitized_text
from candlemill.llm.tables import persist_table

# Seven filters already have 5,040 permutations, which produce 35,280 rows per part.
MAX_FILTERS = 7
# Attribution only needs one weight per filter and filter subset: an 8 MB broadcast at this limit.
MAX_SHARED_FILTERS = 16
# Too short, too repetitive, too much uppercase, contains a symbol, duplicates an earlier document.
STANDARD_FILTERS = ("A", "B", "C", "D", "E")

_EDGES_SCHEMA = "array<struct<before: int, bit: int, paths: bigint>>"
_PATHS_SCHEMA = "array<array<array<string>>>"


class LatticeEdge(NamedTuple):
    """An edge that applies filter ``bit`` after filter set ``before``, used by ``paths`` orders."""

    before: int
    bit: int
    paths: int


def build_lattice_edges(
    num_filters: int, precedence: Sequence[tuple[int, int]] = ()
) -> list[LatticeEdge]:
    """Return the edges used by valid filter orders, with their path counts, in topological order.

    Each ``precedence`` pair holds the indices of a filter and of one that must run after it.
    """
    states = range(1 << num_filters)
    prereqs = {1 << i: 0 for i in range(num_filters)}
    for earlier, later in precedence:
        prereqs[1 << later] |= 1 << earlier
    transitions = [
        (s, bit)
        for s in states
        for bit in prereqs
        if not s & bit and not prereqs[bit] & ~s
    ]
    paths_in = [0] * len(states)
    paths_out = [0] * len(states)
    paths_in[0] = paths_out[-1] = 1
    for state, bit in transitions:
        paths_in[state | bit] += paths_in[state]
    for state, bit in reversed(transitions):
        paths_out[state] += paths_out[state | bit]
    if not paths_out[0]:
        raise ValueError("the precedence of the filters is circular")
    edges = (
        LatticeEdge(state, bit, paths_in[state] * paths_out[state | bit])
        for state, bit in transitions
    )
    return [edge for edge in edges if edge.paths]


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
    precedence: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``failures`` maps each filter name to its failure condition. ``filter_order`` is the names
    joined by ``separator``, and ``filter`` is the filter applied at that step. The counts are:

    - ``kept`` and ``removed``: documents remaining after the step, and removed by it;
    - ``redundant``: documents that fail this filter but were removed earlier;
    - ``unique_fails``: documents that fail only this filter;
    - one column per entry in ``losses``: documents removed by the step that meet that condition;
    - ``shapley``: this filter's removals, summed over all orders. Divide by the number of orders
      to get the filter's Shapley value.

    ``precedence`` limits the audit to orders that run each pair's first filter before its second.

    Null conditions are treated as false, and a null part forms its own group. Duplicate rows are
    all counted, and empty input gives empty output. Other columns of ``docs`` are ignored.
    """
    names, losses = list(failures), losses or {}
    lattice = _build_lattice_from_names(names, precedence, MAX_FILTERS)
    edge_counts = _count_by_edge(
        _count_by_failure_set(docs, failures, part, losses), lattice, list(losses)
    )
    shapley = F.sum(F.col("paths") * F.col("removed")).over(
        Window.partitionBy("part", "bit")
    )
    prefixes, suffixes = (
        _json_literal(paths, _PATHS_SCHEMA)
        for paths in _enumerate_paths(lattice, names)
    )
    filter_name = F.lit(names)[F.bit_count(F.col("bit") - 1)]
    return (
        edge_counts.withColumns({"shapley": shapley, "filter": filter_name})
        .withColumn("way_in", F.explode(prefixes[F.col("before")]))
        .withColumn("way_out", F.explode(suffixes[F.col("before") + F.col("bit")]))
        .select(
            "part",
            F.concat_ws(separator, "way_in", "filter", "way_out").alias("filter_order"),
            (F.bit_count("before") + 1).alias("step"),
            *(
                "kept",
                "removed",
                "redundant",
                "unique_fails",
                *losses,
                "shapley",
                "filter",
            ),
        )
    )


def attribute_filter_losses(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    precedence: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Return one row per ``part`` and ``filter``, for rule sets with too many orders to enumerate.

    ``fails`` and ``unique_fails`` are document counts. ``share`` is the filter's Shapley value: its
    mean removals over all orders. Each entry in ``losses`` is attributed the same way. Shares sum
    to the part's total removals. See :func:`audit_filters` for arguments and edge cases.
    """
    names, losses = list(failures), losses or {}
    weights = _build_attribution_matrix(
        _build_lattice_from_names(names, precedence, MAX_SHARED_FILTERS), len(names)
    )
    weight_lookup = pa.table(
        {"failed": np.arange(len(weights), dtype=np.int32), "blame": list(weights)}
    )
    failure_mask = F.col("failed")
    bit = F.expr("1 << place")
    doc_count = F.col("documents")
    return (
        _count_by_failure_set(docs, failures, part, losses)
        .join(F.broadcast(docs.sparkSession.createDataFrame(weight_lookup)), "failed")
        .select("*", F.posexplode("blame").alias("place", "weight"))
        .groupBy("part", F.lit(names)[F.col("place")].alias("filter"))
        .agg(
            _sum_if(failure_mask.bitwiseAND(bit) != 0).alias("fails"),
            _sum_if(failure_mask == bit).alias("unique_fails"),
            F.sum(F.col("weight") * doc_count).alias("share"),
            *(F.sum(F.col("weight") * F.col(name)).alias(name) for name in losses),
        )
    )


def evaluate_standard_filters(
    docs: DataFrame,
    keep_cols: Sequence[str] = ("source",),
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capital_percent: int = 2,
    symbol_pattern: str = "[#$%&*|]",
) -> DataFrame:
    """Return ``doc_id``, ``keep_cols`` and a failure flag for each of ``STANDARD_FILTERS``.

    Null text is treated as empty, so it is too short and matches other empty texts. A row is a
    duplicate if a smaller id has the same text, so rows tied for the smallest id or with a null id
    are not duplicates. Very long texts are evaluated in linear time, without truncation.
    """

    def evaluate_word_rules(words: Column) -> Column:
        word_count, distinct_count = (
            F.size(arr).cast("bigint") for arr in (words, F.array_distinct(words))
        )
        return F.array(
            word_count < min_words,
            100 * distinct_count < min_distinct_percent * word_count,
        )

    text = sanitized_text()
    capital_count = F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
    length = F.length(text)
    char_flags = F.array(
        100 * capital_count > max_capital_percent * length, text.rlike(symbol_pattern)
    )
    text_flags = F.concat(
        bind_once(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), evaluate_word_rules
        ),
        char_flags,
    )
    evaluated = persist_table(
        docs.select(
            "doc_id",
            F.struct("doc_id", *keep_cols).alias("kept"),
            fingerprint(text).alias("text_key"),
            text_flags.alias("fails"),
        )
    )
    min_ids = evaluated.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    # Include the id in the join key to spread duplicates of one text across tasks and avoid skew.
    flagged = evaluated.join(
        min_ids.withColumn("is_first", F.lit(True)), ["text_key", "doc_id"], "left"
    )
    is_duplicate = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    flags = F.array_append("fails", is_duplicate)
    return flagged.select(
        "kept.*", *(flags[i].alias(name) for i, name in enumerate(STANDARD_FILTERS))
    )


def _count_by_failure_set(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column],
) -> DataFrame:
    """Count documents by part and bitmask of failed filters."""
    bits = (
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(failures.values())
    )
    return docs.groupBy(part.alias("part"), sum(bits, F.lit(0)).alias("failed")).agg(
        F.count("*").alias("documents"),
        *(F.count_if(condition).alias(name) for name, condition in losses.items()),
    )


def _count_by_edge(
    counts: DataFrame, lattice: Sequence[LatticeEdge], losses: Sequence[str]
) -> DataFrame:
    failure_mask, bit = F.col("failed"), F.col("bit")
    passes_prior = failure_mask.bitwiseAND(F.col("before")) == 0
    fails_current = failure_mask.bitwiseAND(bit) != 0
    return (
        counts.select(
            "*",
            F.inline(
                _json_literal([edge._asdict() for edge in lattice], _EDGES_SCHEMA)
            ),
        )
        .groupBy("part", *LatticeEdge._fields)
        .agg(
            _sum_if(passes_prior & ~fails_current).alias("kept"),
            _sum_if(passes_prior & fails_current).alias("removed"),
            _sum_if(~passes_prior & fails_current).alias("redundant"),
            _sum_if(failure_mask == bit).alias("unique_fails"),
            *(
                _sum_if(passes_prior & fails_current, name).alias(name)
                for name in losses
            ),
        )
    )


def _sum_if(condition: Column, column: str = "documents") -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def _build_lattice_from_names(
    names: list[str], precedence: Sequence[tuple[str, str]], max_filters: int
) -> list[LatticeEdge]:
    if not 1 <= len(names) <= max_filters:
        raise ValueError(f"this audit takes 1 to {max_filters} filters")
    if unknown := {name for pair in precedence for name in pair} - set(names):
        raise ValueError(f"the precedence names unknown filters: {sorted(unknown)}")
    return build_lattice_edges(
        len(names), [(names.index(a), names.index(b)) for a, b in precedence]
    )


def _enumerate_paths(
    lattice: Sequence[LatticeEdge], names: Sequence[str]
) -> tuple[list, list]:
    """Return the path prefixes that lead to each filter set and the suffixes that complete it."""
    prefixes, suffixes = ([[] for _ in range(1 << len(names))] for _ in range(2))
    prefixes[0], suffixes[-1] = [()], [()]
    for before, bit, _ in lattice:
        prefixes[before | bit] += [
            (*path, names[bit.bit_length() - 1]) for path in prefixes[before]
        ]
    for before, bit, _ in reversed(lattice):
        suffixes[before] += [
            (names[bit.bit_length() - 1], *path) for path in suffixes[before | bit]
        ]
    return prefixes, suffixes


def _build_attribution_matrix(
    lattice: Sequence[LatticeEdge], num_filters: int
) -> np.ndarray:
    """Return the fraction of orders in which filter ``i`` fails first, at ``[failure_mask, i]``.

    Those orders are counted by summing the filter's edges over all subsets of the passed filters.
    """
    before, bits, paths = np.array(lattice).T
    order_counts = np.zeros((1 << num_filters, num_filters), np.int64)
    order_counts[before, np.log2(bits).astype(int)] = paths
    for i in range(num_filters):
        halves = order_counts.reshape(-1, 2, 1 << i, num_filters)
        halves[:, 1] += halves[:, 0]
    is_failed = np.arange(len(order_counts))[:, None] >> np.arange(num_filters) & 1
    return order_counts[::-1] * is_failed / order_counts[-1]


def _json_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
