"""Licence scan: an exact set-similarity join of text blocks with notice templates.

Only built-in functions are used. Words are runs of ASCII letters, digits and non-ASCII characters,
with A-Z in lower case. The tokens of the join are pairs of neighbouring words, since the single
words of a short notice also meet by chance. A block is a window of twice the longest template, and
windows overlap by half, so every notice lies inside one block however its lines are wrapped.
"""

import functools
import itertools
import math
import operator
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.columns import bind_once, sanitized_text
from candlemill.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from candlemill.llm.tables import literal_table, persist_table

# The templates become literals and one broadcast table; this bounds both.
MAX_TEMPLATE_WORDS = 20_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSITIONS_SCHEMA = "array<struct<word: bigint, label: string>>"
_PREFIX_INDEX_FIELDS = (
    "token: int, template: int, label: string, template_tokens: array<int>, "
    "template_left: int, needed: int"
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``matches`` and ``places``.

    ``matches`` has every block that holds at least ``threshold`` of a template's distinct pairs of
    words, with the block's first ``word``, the ``template``'s number, its ``label`` and the
    ``containment``. A match is ``outdone`` if another one there has all the pairs that it rests on
    and more; equal ones both stand. ``places`` has the first ``word`` and the ``label`` wherever a
    phrase stands word for word. Words count from 0. A text without words has neither, and no rows
    give no rows. A very long text is scanned whole, in time proportional to its length.
    """
    wordings = [_split_words(wording) for wording in templates]
    pairs = [list(map(" ".join, itertools.pairwise(wording))) for wording in wordings]
    if not 0 < threshold <= 1 or not all(pairs) or not all(map(_split_words, phrases)):
        raise ValueError(
            "the threshold must be in (0, 1]; templates need two words, phrases one"
        )
    if sum(map(len, wordings)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan with at most {MAX_TEMPLATE_WORDS} template words at a time"
        )
    stride = max(map(len, wordings), default=1)
    vocabulary = sorted(set(itertools.chain.from_iterable(pairs)))

    def digest(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            _find_phrase_positions(words, phrases).alias("places"),
            _block_bigrams(words, vocabulary, stride).alias("blocks"),
        )

    lowered = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    digests = bind_once(F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0), digest)
    scanned = persist_table(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            digests.alias("digest"),
        )
    ).select("doc_id", "row", "digest.*")
    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "pairs"))
    ranks = _rank_bigrams_by_rarity(blocks, vocabulary)
    index = _build_prefix_index(
        pairs, list(templates.values()), ranks, Fraction(str(threshold))
    )
    matches = _aggregate_matches_per_row(
        _containment_join(blocks, ranks, index), stride
    )
    found = F.coalesce("matches", F.array()).alias("matches")
    return scanned.join(matches, "row", "left").select(
        "doc_id", "n_words", found, "places"
    )


def _split_words(wording: str) -> list[str]:
    return re.findall(_WORD_PATTERN, wording.encode().lower().decode())


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def places(phrase: list[str], label: str) -> Column:
        def place(word: Column, at: Column) -> Column:
            following = F.slice(words, at + 1, len(phrase))
            stands_here = (word == phrase[0]) & (following == F.lit(phrase))
            return F.when(stands_here, F.struct(at, F.lit(label)))

        has_all = functools.reduce(
            operator.and_, (F.array_contains(words, w) for w in phrase)
        )
        found = F.array_compact(F.transform(words, place)).cast(_POSITIONS_SCHEMA)
        return F.when(has_all, found).otherwise(F.array())

    each = (places(_split_words(phrase), label) for phrase, label in phrases.items())
    return F.sort_array(F.concat(F.array().cast(_POSITIONS_SCHEMA), *each))


def _block_bigrams(words: Column, vocabulary: Sequence[str], stride: int) -> Column:
    """The distinct pairs of words that start in each block, less those that no template has."""
    openers = sorted({pair.split(" ")[0] for pair in vocabulary})

    def half_block(number: Column) -> Column:
        def pair(word: Column, at: Column) -> Column:
            following = F.get(words, number * stride + at + 1)
            return F.when(word.isin(*openers), F.concat(word, F.lit(" "), following))

        part = F.transform(F.slice(words, number * stride + 1, stride), pair)
        return F.filter(part, lambda found: found.isin(*vocabulary))

    def join_halves(halves: Column) -> Column:
        wholes = F.transform(
            halves, lambda _, at: F.flatten(F.slice(halves, at + 1, 2))
        )
        return F.transform(wholes, F.array_distinct)

    last = (F.greatest(F.size(words) - 1, F.lit(0)) / stride).cast("int")
    return bind_once(F.transform(F.sequence(F.lit(0), last), half_block), join_halves)


def _rank_bigrams_by_rarity(
    blocks: DataFrame, vocabulary: Sequence[str]
) -> dict[str, int]:
    """Number the templates' pairs by how many blocks of the whole corpus have them."""
    counts = dict(
        blocks.select(F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .count()
        .collect()
    )
    ordered = sorted(vocabulary, key=lambda pair: (counts.get(pair, 0), pair))
    return {pair: rank for rank, pair in enumerate(ordered)}


def _build_prefix_index(
    templates: list[list[str]],
    labels: list[str],
    ranks: dict[str, int],
    threshold: Fraction,
) -> list[dict]:
    """One entry for each of a template's rarest tokens, of which a match must have at least one."""
    sets = [{ranks[pair] for pair in pairs} for pairs in templates]
    entries = []
    for number, (tokens, label) in enumerate(zip(map(sorted, sets), labels)):
        template = {
            "template": number,
            "label": label,
            "template_tokens": tokens,
            "needed": math.ceil(threshold * len(tokens)),
        }
        for at, token in enumerate(tokens[: len(tokens) - template["needed"] + 1]):
            entries.append(
                {"token": token, "template_left": len(tokens) - at, **template}
            )
    return entries


def _containment_join(
    blocks: DataFrame, ranks: dict[str, int], index: list[dict]
) -> DataFrame:
    """Each pair of a block and a template that it contains, once. Nothing is shuffled."""
    fewest = min((entry["needed"] for entry in index), default=1)
    prefix_tokens = {entry["token"] for entry in index}
    prefix_pairs = [pair for pair, rank in ranks.items() if rank in prefix_tokens]
    by_rank = F.lit(list(ranks)).cast("array<string>")
    tokens = F.transform(
        "pairs", lambda pair: F.array_position(by_rank, pair).cast("int") - 1
    )
    prefixes = (
        blocks.filter(F.size("pairs") >= fewest)
        .filter(F.exists("pairs", lambda pair: pair.isin(*prefix_pairs)))
        .select("row", "block", F.sort_array(tokens).alias("tokens"))
        .select("*", F.posexplode(F.slice("tokens", 1, F.size("tokens") - fewest + 1)))
        .withColumnRenamed("col", "token")
    )
    templates = literal_table(blocks.sparkSession, index, _PREFIX_INDEX_FIELDS)
    long_enough = F.size("tokens") >= F.col("needed")
    enough_left = F.least(F.size("tokens") - F.col("pos"), "template_left") >= F.col(
        "needed"
    )
    return (
        prefixes.join(F.broadcast(templates), "token")
        .filter(long_enough & enough_left)
        .withColumn("common", F.array_intersect("tokens", "template_tokens"))
        .filter(
            (F.array_min("common") == F.col("token"))
            & (F.size("common") >= F.col("needed"))
        )
        .withColumn("containment", F.size("common") / F.size("template_tokens"))
    )


def _aggregate_matches_per_row(found: DataFrame, stride: int) -> DataFrame:
    """A block that cuts a notice in two may match a narrower template, so neighbours count too."""

    def is_wider(other: Column) -> Column:
        return (F.size(F.array_except("common", other)) == 0) & (
            F.size(other) > F.size("common")
        )

    nearby = Window.partitionBy("row").orderBy("block").rangeBetween(-1, 1)
    rivals = found.withColumn("rivals", F.collect_set("common").over(nearby))
    word = (F.col("block").cast("bigint") * stride).alias("word")
    match = F.struct(word, "template", "label", "containment", "outdone")
    judged = rivals.withColumn("outdone", F.exists("rivals", is_wider))
    return judged.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
