"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded shuffle order, repeated for additional passes,
and split into blocks. Block ``k`` of a source has the quotient ``target / (2k + 1)``. The mix orders
blocks by descending quotient, so any contiguous range, and thus every shard, contains a whole
number of blocks from each source that approximates the source's proportion.

Source tables are never collected to the driver, and a large source is distributed across tasks at
every step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.tables import persist_table
from candlemill.operators.joins import broadcast_if_small
from candlemill.operators.ranking import with_global_row_number

_BLOCKS_PER_RUN = 4096


@dataclass(frozen=True)
class DataMix:
    """The DataFrames that describe a data mix.

    - ``documents``: the output of ``measure_documents``.
    - ``sources``: ``source``, ``weight``, ``source_size`` and ``target``.
    - ``blocks``: one row per ``seat`` (1-based position in the mix), with its ``shard`` and the
      ``source`` and ``block`` assigned to it.
    - ``pieces``: the document segments in each block: ``length`` tokens of document ``row``,
      starting at ``offset`` in the document and at position ``place`` in the block.
    """

    documents: DataFrame
    sources: DataFrame
    blocks: DataFrame
    pieces: DataFrame
    block_tokens: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per shard and source."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def usage(self) -> DataFrame:
        """Return ``documents`` with source columns and the tokens ``taken``, including repeats."""
        token_counts = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        doc_usage = self.documents.join(token_counts, "row", "left").fillna(
            {"taken": 0}
        )
        return _join_by_source(doc_usage, self.sources)

    def resampled(self) -> DataFrame:
        """Return each document's retained columns, with one row per occurrence in the mix.

        The document that crosses a source's target is rounded to whole copies, never truncated. A
        source with a positive target keeps its first document, even if it exceeds twice the target.
        """
        is_first_doc = F.bool_or((F.col("block") == 0) & (F.col("place") == 0)).cast(
            "int"
        )
        doc_usage = self.pieces.groupBy("row").agg(
            F.sum("length").alias("taken"), is_first_doc.alias("fewest")
        )
        copies = F.greatest(
            F.round(F.col("taken") / F.col("size")).cast("int"), "fewest"
        )
        return self.documents.join(doc_usage, "row").select(
            F.inline(F.array_repeat("kept", copies))
        )


def measure_documents(
    docs: DataFrame,
    size: Column,
    keep: Sequence[str] = ("doc_id",),
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign row IDs and persist each document's ``size`` in tokens and the ``keep`` columns.

    A hash of the ``identity`` columns determines the row's position in the seeded shuffle order.
    """
    measured = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "source",
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(*identity).alias("key"),
        F.struct(*keep).alias("kept"),
    )
    return persist_table(measured)


def assign_cyclic_weights(documents: DataFrame, cycle: list[float]) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to sources sorted by code point, nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_global_row_number(sources, "place", F.asc_nulls_last("source"))
    weight = F.get(F.lit(cycle), ((F.col("place") - 1) % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_passes: int = 3,
    block_tokens: int = 256,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> DataMix:
    """Mix the output of ``measure_documents`` according to ``weights`` (``source``, ``weight``).

    A budget of ``budget_fraction`` of all tokens is allocated by weight. Each target is capped at
    ``max_passes`` times the source's size, and the excess is redistributed to the other sources.
    Sources without a positive weight get no tokens, and null is treated as a regular source. Each
    source receives enough blocks to cover its target, with the last block truncated to fit.
    Quotient ties are broken by source order.

    Duplicate rows count as separate documents, empty documents are skipped, and empty input yields
    an empty mix. A document is truncated only where its source reaches the target; long documents
    span multiple blocks.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.sum("weight"), F.lit(0)).cast("double").alias("weight")
    weighted = _join_by_source(sizes, weights.groupBy("source").agg(weight), how="left")
    sources = _with_targets(
        persist_table(weighted.fillna({"weight": 0.0})), budget_fraction, max_passes
    )
    blocks = _apportion_blocks(sources, block_tokens).withColumn(
        "shard", F.floor((F.col("seat") - 1) / blocks_per_shard)
    )
    sources = broadcast_if_small(sources)
    doc_offsets = _join_by_source(_with_token_offsets(documents, seed), sources)
    # Force a sort-merge join: Spark estimates the size of blocks from the much smaller sources
    # table and would otherwise broadcast it.
    hinted_blocks = blocks.hint("merge")
    pieces = _join_by_source(
        _split_into_blocks(doc_offsets, block_tokens, max_passes),
        hinted_blocks,
        "block",
    )
    return DataMix(documents, sources, blocks, pieces, block_tokens)


def build_reading_order(index: DataFrame, **mix_options: int) -> DataFrame:
    """Build a read order for a token store that preserves source proportions throughout.

    ``index`` holds each document's ``doc_id``, ``source``, ``start`` and ``n_tokens``. Every token
    belongs to exactly one output row, which covers ``length`` tokens from ``start``, at position
    ``place`` in the block identified by ``seat``. Duplicate documents are shuffled independently.
    ``mix_options`` forwards the block, shard and seed options to :func:`mix_sources`.
    """
    measured = measure_documents(
        index, F.col("n_tokens"), keep=["start"], identity=["start"]
    )
    weights = measured.select("source", F.col("size").alias("weight"))
    pieces = mix_sources(measured, weights, max_passes=1, **mix_options).pieces
    start = (F.col("kept.start") + F.col("offset")).alias("start")
    joined = pieces.join(measured.select("row", "kept"), "row")
    return joined.select("shard", "seat", "place", "source", "doc_id", start, "length")


def _join_by_source(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``source`` and ``keys`` using null-safe equality."""
    aliases = {name: f"other_{name}" for name in ("source", *keys)}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _with_targets(
    sources: DataFrame, budget_fraction: float, max_passes: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until no new source is capped."""
    cap = (F.col("source_size") * max_passes).cast("double")
    tokens_per_weight, prev_count = 0.0, None
    while True:
        is_uncapped = (F.col("weight") > 0) & (
            F.col("weight") * tokens_per_weight < cap
        )
        count, uncapped_weight, capped_tokens, total = sources.agg(
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.sum(F.when(is_uncapped | (F.col("weight") == 0), 0.0).otherwise(cap)),
            F.sum("source_size"),
        ).first()
        if count in (0, prev_count):
            return sources.withColumn(
                "target", F.least(F.col("weight") * tokens_per_weight, cap)
            )
        tokens_per_weight = max(
            tokens_per_weight,
            (budget_fraction * total - capped_tokens) / uncapped_weight,
        )
        prev_count = count


def _rounded_target() -> Column:
    return F.when(
        F.col("target") > 0, F.greatest(F.round("target").cast("bigint"), F.lit(1))
    )


def _apportion_blocks(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Generate each source's blocks and assign ``seat`` by descending Sainte-Lague quotient."""
    last_block = F.ceil(_rounded_target() / block_tokens) - 1
    run_end = F.least(F.col("run") + _BLOCKS_PER_RUN - 1, last_block)
    blocks = (
        sources.filter(F.col("target") > 0)
        .select(
            "source",
            "target",
            F.explode(F.sequence(F.lit(0), last_block, F.lit(_BLOCKS_PER_RUN))),
        )
        .withColumnRenamed("col", "run")
        .repartition(_shuffle_partitions(sources), "source", "run")
        .select(
            "source", "target", F.explode(F.sequence("run", run_end)).alias("block")
        )
    )
    quotient = F.col("target") / (2 * F.col("block") + 1)
    return with_global_row_number(
        blocks, "seat", quotient.desc(), F.asc_nulls_last("source")
    ).drop("target")


def _with_token_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's token offset within its source in the seeded shuffle order.

    Documents are bucketed by hash range so that prefix sums run in parallel. The totals of the
    preceding buckets give each bucket's base offset.
    """
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11)
    bucketed = (
        documents.filter(F.col("size") > 0)
        .withColumn("draw", sort_key)
        .withColumn(
            "part", F.floor(F.col("draw") / 2**53 * _shuffle_partitions(documents))
        )
    )

    def sum_preceding_sizes(partition_cols: list[str], order_cols: list[str]) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col("size")

    totals = bucketed.groupBy("source", "part").agg(F.sum("size").alias("size"))
    base_offsets = totals.select(
        "source", "part", sum_preceding_sizes(["source"], ["part"]).alias("base")
    )
    local_offset = sum_preceding_sizes(
        ["source", "part"], ["draw", "doc_id", "size", "row"]
    )
    joined = _join_by_source(
        bucketed.withColumn("inside", local_offset), base_offsets, "part"
    )
    start = (F.col("base") + F.col("inside")).alias("start")
    return joined.select("row", "doc_id", "source", "size", start)


def _split_into_blocks(
    doc_offsets: DataFrame, block_tokens: int, max_passes: int
) -> DataFrame:
    """Split documents at block boundaries on each pass, up to the source's token target."""
    doc_start = F.col("start") + F.col("pass") * F.col("source_size")
    doc_end = F.least(doc_start + F.col("size"), _rounded_target())
    first_block = F.floor(doc_start / block_tokens)
    last_block = F.floor((doc_end - 1) / block_tokens)
    start = F.greatest(doc_start, F.col("block") * block_tokens)
    end = F.least(doc_end, (F.col("block") + 1) * block_tokens)
    return (
        doc_offsets.withColumn("pass", F.explode(F.lit(list(range(max_passes)))))
        .filter(doc_start < _rounded_target())
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .withColumns(
            {
                "offset": start - doc_start,
                "length": end - start,
                "place": start % block_tokens,
            }
        )
        .select("source", "block", "place", "row", "doc_id", "pass", "offset", "length")
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
