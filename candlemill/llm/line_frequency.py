"""Boilerplate removal based on each line's document frequency within a host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import bind_once, fingerprint, sanitized_text
from candlemill.llm.tables import persist_table, with_lookup
from candlemill.operators.joins import broadcast_if_small


def normalize_line(line: Column) -> Column:
    """Reduce a line to lowercase letters and a 0 for each number, so that differing dates match."""
    masked_line = F.regexp_replace(line, r"\p{N}+", "0")
    return F.lower(F.regexp_replace(masked_line, r"[^\p{L}\p{M}0]+", ""))


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_documents: int = 5,
    min_kept_share: float = 0.5,
    short_line_chars: int = 10,
) -> DataFrame:
    """Add ``clean_text``, ``n_removed_lines``, ``kept_share`` and ``depleted``.

    A line is removed if it occurs in more than ``max_documents`` documents from the same host,
    regardless of host size. Short lines can repeat by chance, so a line of at most
    ``short_line_chars`` normalised characters is removed only if it is adjacent to another frequent
    line, as in a menu.

    Exact duplicates count as one document, so that their content is not mistaken for boilerplate.
    Documents without letters or digits are not counted, and lines without them are always kept.
    Null hosts form their own group. ``kept_share`` is the fraction of normalised characters
    retained (1 if there are none), and a document is ``depleted`` if that is below
    ``min_kept_share``. Empty input produces empty output. Long texts are processed in full, with
    about 30 bytes of state per line.
    """
    host_key = F.xxhash64(host_col)
    page_key = fingerprint(F.concat_ws(":", host_key, sanitized_text()))
    hashed_lines = persist_table(_hash_lines(docs, host_key, page_key))
    frequent_lines = persist_table(_find_frequent_lines(hashed_lines, max_documents))
    removals = (
        hashed_lines.select(
            "page", "page_chars", F.posexplode("lines").alias("place", "found")
        )
        .select("page", "page_chars", "place", "found.*")
        .join(broadcast_if_small(frequent_lines), "line")
        .groupBy("page", "page_chars")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "number", "chars"))).alias(
                "lines"
            )
        )
        .withColumn(
            "lines", _drop_isolated_short_lines(F.col("lines"), short_line_chars)
        )
        .select(
            "page",
            F.col("lines")["number"].alias("numbers"),
            (1 - _array_sum(F.col("lines")["chars"]) / F.col("page_chars")).alias(
                "kept_share"
            ),
        )
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        line_numbers = F.coalesce(removal["numbers"], F.array())
        kept_share = F.coalesce(removal["kept_share"], F.lit(1.0))
        return {
            "clean_text": _remove_lines(sanitized_text(), line_numbers),
            "n_removed_lines": F.size(line_numbers).cast("bigint"),
            "kept_share": kept_share,
            "depleted": kept_share < min_kept_share,
        }

    return with_lookup(docs, page_key, removals, build_output_columns)


def _hash_lines(docs: DataFrame, host_key: Column, page_key: Column) -> DataFrame:
    """Return the number, hash and length of each line per document. The hash includes the host."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = F.xxhash64(F.col("host"), line).alias("line")
        return F.struct(
            line_number.alias("number"), line_hash, F.length(line).alias("chars")
        )

    normalized = F.transform(F.split("text", "\n"), normalize_line)
    lines = F.filter(
        F.transform(normalized, build_line_struct), lambda line: line["chars"] > 0
    )
    return (
        docs.select(
            host_key.alias("host"),
            page_key.alias("page"),
            sanitized_text().alias("text"),
        )
        .select("host", "page", lines.alias("lines"))
        .withColumn("page_chars", _array_sum(F.col("lines")["chars"]))
    )


def _find_frequent_lines(pages: DataFrame, max_documents: int) -> DataFrame:
    """Return the hashes of lines that occur in more than ``max_documents`` distinct pages.

    Pages are deduplicated first and line counts are aggregated map-side, which avoids key skew.
    """
    distinct_pages = pages.select(
        "page", F.array_distinct("lines.line").alias("lines")
    ).distinct()
    counts = (
        distinct_pages.select(F.explode("lines").alias("line")).groupBy("line").count()
    )
    return counts.filter(F.col("count") > max_documents).select("line")


def _drop_isolated_short_lines(frequent_lines: Column, short_line_chars: int) -> Column:
    """Filter a page's sorted frequent lines to those that are long or adjacent to another one."""

    def is_boilerplate(line: Column, idx: Column) -> Column:
        prev_is_adjacent, next_is_adjacent = (
            F.get(frequent_lines, idx + n)["place"] == line["place"] + n
            for n in (-1, 1)
        )
        return (line["chars"] > short_line_chars) | prev_is_adjacent | next_is_adjacent

    return F.filter(frequent_lines, is_boilerplate)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at ``line_numbers``, which must be sorted in ascending order."""

    def slice_retained_spans(lines: Column) -> Column:
        return F.zip_with(
            F.array_prepend(line_numbers, -1),
            F.array_append(line_numbers, F.size(lines)),
            lambda left, right: F.slice(lines, left + 2, right - left - 1),
        )

    return F.array_join(
        F.flatten(bind_once(F.split(text, "\n"), slice_retained_spans)), "\n"
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
