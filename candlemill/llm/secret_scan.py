"""Detect credentials in texts using a single automaton for all rules.

The automaton scans a batch of texts once in reverse, so it accepts exactly at the positions where
a rule's match starts. The cost per byte is independent of the number of rules. Only the matches are
rescanned forwards to find their end positions. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.automaton import SEPARATOR, Automaton, compile_patterns
from candlemill.llm.columns import sanitized_text
from candlemill.llm.personal_data import redact
from candlemill.llm.words import from_binary, iter_slices

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_CONFIRMED = 0b10


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Matches of ``pattern`` are leftmost-longest and non-overlapping. A match that does not also
    fully match the stricter ``confirm`` pattern is dropped without backtracking. Prefer putting
    counted repetitions in ``confirm``, since in ``pattern`` they multiply the automaton's states.
    """

    kind: str
    pattern: str
    confirm: str | None = None
    ignore_case: bool = False

    def compiled(self) -> list[re.Pattern]:
        """Return the compiled search and confirmation patterns."""
        flags = re.IGNORECASE if self.ignore_case else 0
        return [
            re.compile(regex, flags)
            for regex in (self.pattern, self.confirm or self.pattern)
        ]


def build_prefix_rule(
    kind: str, prefix: str, char_class: str, min_length: int, ignore_case: bool = False
) -> SecretRule:
    """Build a rule for ``prefix`` followed by at least ``min_length`` characters of ``char_class``."""
    return SecretRule(
        kind,
        f"{prefix}{char_class}+",
        f"{prefix}{char_class}{{{min_length},}}",
        ignore_case,
    )


# Assignments to credential-like names, cloud access keys, and long hexadecimal values.
CORE_RULES = (
    build_prefix_rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]",
        6,
        ignore_case=True,
    ),
    build_prefix_rule("access", "AKIA", "[A-Z0-9]", 16),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Parts of an ASCII-armoured private key. Line breaks may be string-escaped and lines indented.
_BEGIN, _END = (
    f"-----{marker} [A-Z ]*PRIVATE KEY( BLOCK)?-----" for marker in ("BEGIN", "END")
)
_LINE_BREAKS = r"((\r?\n|(\\r)?\\n)[ \t]*)+"
_PEM_HEADER = r"(Proc-Type|DEK-Info|Version|Comment): [ -\[\]-~]*"
_BASE64 = "[A-Za-z0-9+/=]+"

# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"{_BEGIN}(({_LINE_BREAKS}({_PEM_HEADER}|{_BASE64}))*({_LINE_BREAKS}{_END})?|( ?{_BASE64})+ ?{_END})",
    ),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
    build_prefix_rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.", r"[\w-]", 10),
    build_prefix_rule(
        "bearer",
        "authorization: *(bearer|basic) +",
        r"[\w+/.=~-]",
        12,
        ignore_case=True,
    ),
    build_prefix_rule("github", "(gh[oprsu]|github_pat)_", r"\w", 36),
    build_prefix_rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    build_prefix_rule("stripe", "[rs]k_live_", "[A-Za-z0-9]", 24),
    build_prefix_rule("google", "AIza", r"[\w-]", 35),
    build_prefix_rule(
        "named_key",
        r"""((secret|access|account|private|signing)[_-]?|api-)key["']? *[:=] *["']?""",
        r"[\w+/=-]",
        20,
        ignore_case=True,
    ),
)


def find_secrets(
    text: Column, rules: Sequence[SecretRule] = CORE_RULES + FORMAT_RULES
) -> Column:
    """Return the secrets in ``text`` as an array of ``kind``, ``start`` and ``end`` structs.

    The text must be non-null, valid UTF-8. Positions are zero-based code point offsets with an
    exclusive end. Spans are sorted by start, then by the rule's index in ``rules``. Spans from
    different rules may overlap.
    """
    scanner = SecretScanner(rules)

    @F.arrow_udf(_SPANS_SCHEMA)
    def secret_spans(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scanner.scan(texts[chunk]) for chunk in iter_slices(texts)]
        )

    return secret_spans(text)


def scan_secrets(
    docs_df: DataFrame, rules: Sequence[SecretRule] = CORE_RULES + FORMAT_RULES
) -> DataFrame:
    """Add ``secrets`` (see :func:`find_secrets`) and ``clean_text``, which redacts each as ``<kind>``.

    A null or empty text has no secrets and an empty ``clean_text``. Rows are scanned independently,
    so duplicates are preserved and empty input gives empty output. Long texts are scanned in full,
    in time and memory linear in their length.
    """
    scanned_df = docs_df.withColumn("secrets", find_secrets(sanitized_text(), rules))
    return scanned_df.withColumn(
        "clean_text", redact(sanitized_text(), F.col("secrets"))
    )


class SecretScanner:
    """Compiled detection rules that are serialised and sent to the executors."""

    def __init__(self, rules: Sequence[SecretRule]):
        search_patterns = [rule.compiled()[0] for rule in rules]
        self._kinds = pa.array([rule.kind for rule in rules], pa.string())
        self._starts = compile_patterns(search_patterns, anchored=False, backward=True)
        self._ends = [compile_patterns(rule.compiled()) for rule in rules]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of secret spans for each text."""
        text_bytes, offsets = from_binary(texts.cast(pa.large_binary()), np.uint8)
        data = np.insert(text_bytes, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        reverse_positions, rule_masks = self._starts.accepting_places(data[::-1])
        positions, rule_masks = (
            len(data) - 1 - reverse_positions[::-1],
            rule_masks[::-1],
        )
        spans = sorted(
            (start, rule_id, end)
            for rule_id, automaton in enumerate(self._ends)
            for start, end in _iter_confirmed_matches(
                automaton, data, positions[rule_masks >> rule_id & 1 == 1]
            )
        )
        starts, rule_ids, ends = np.array(spans, np.int64).reshape(-1, 3).T
        text_starts = offsets[offsets.searchsorted(starts, side="right") - 1]
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            n_continuations = continuation_offsets.searchsorted(
                byte_offsets
            ) - continuation_offsets.searchsorted(text_starts)
            return (byte_offsets - text_starts - n_continuations).astype(np.int32)

        fields = [
            self._kinds.take(rule_ids),
            to_code_point_offsets(starts),
            to_code_point_offsets(ends),
        ]
        span_structs = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
        return pa.ListArray.from_arrays(starts.searchsorted(offsets), span_structs)


def _iter_confirmed_matches(
    automaton: Automaton, data: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield one rule's confirmed, non-overlapping matches, given all candidate start positions."""
    index, view = 0, memoryview(data)
    while index < len(starts):
        start = int(starts[index])
        end, pattern_mask = automaton.longest_match(view, start)
        if pattern_mask & _CONFIRMED:
            yield start, end
        index = starts.searchsorted(end)
