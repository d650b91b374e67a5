"""Detect and redact personal data (PII) using regexes, checksum validation and context scoring.

All logic uses built-in column expressions, so a scan needs no shuffle and no Python worker. The
patterns use possessive quantifiers and match only from the start of a run of their characters,
which keeps matching linear even on a megabyte of digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.llm.columns import bind_once, prefix_scan

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# Context words that suggest a number is a non-sensitive identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "isbn",
    "sku",
    "serial",
    "order",
    "invoice",
    "tracking",
)
_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether the digits of ``value`` pass the Luhn check."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), weight_digit
    )
    return F.aggregate(weighted, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Return whether ``value`` (uppercase letters, digits, spaces) passes the IBAN mod-97 check."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(value: Column) -> Column:
    """Return whether ``value`` has eight groups or is compressed with a single ``::``.

    The compressed form requires an address prefix to rule out slice and scope resolution syntax.
    """
    double_colons, colons = (F.regexp_count(value, F.lit(sep)) for sep in ("::", ":"))
    has_prefix = value.rlike("^[23Ff][0-9A-Fa-f]{3}:") & value.rlike("[0-9]")
    return F.when(double_colons == 0, colons == 7).otherwise(
        (double_colons == 1) & (colons <= 7) & has_prefix
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of personal data.

    Matches of ``pattern`` are leftmost and non-overlapping. Matches that fail ``confirm`` are
    dropped without a retry. The rest get the base ``score``, which is raised by nearby ``cues`` and
    lowered by negative context words such as "version". Matches scoring at least ``min_score`` are
    reported.
    """

    kind: str
    pattern: str
    score: float
    cues: Sequence[str]
    confirm: Callable[[Column], Column] = lambda value: F.lit(True)
    min_score: float = 0.0
    # Cheap prefilter regex. It must match every text that contains a match of the full pattern.
    trigger: str = "[0-9]"


# These types are reported regardless of context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.7,
        ("e-?mail", "mailto", "contact", "write"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        ("ip", "address", "host", "client", "server"),
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.7,
        ("card", "credit", "debit", "visa", "mastercard", "amex"),
        lambda value: _digit_count_validator(12, 19)(value) & passes_luhn(value),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.6,
        ("phone", "tel", "telephone", "mobile", "call", "fax"),
        _digit_count_validator(9, 15),
    ),
)

# These types resemble other identifiers, so they require a strong checksum or a context word.
CONTEXT_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [0-9]{1,3})?)\b",
        0.9,
        ("iban", "account", "bank", "transfer"),
        passes_mod97,
        min_score=0.5,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){1,7}(?!\w|::?\w)",
        0.6,
        ("ip", "ipv6", "address", "host", "client", "server"),
        _is_ipv6,
        min_score=0.5,
        trigger=":",
    ),
    Recognizer(
        "us_ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        min_score=0.5,
    ),
    Recognizer(
        "ca_sin",
        r"(?<![\w-])[0-9]{3}[ -][0-9]{3}[ -][0-9]{3}(?![\w-])",
        0.3,
        ("sin", "social insurance"),
        passes_luhn,
        min_score=0.5,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{4}(?![\w-])",
        0.3,
        ("phone", "tel", "telephone", "mobile", "call", "fax"),
        min_score=0.5,
    ),
)


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = CORE_RECOGNIZERS + CONTEXT_RECOGNIZERS,
) -> Column:
    """Return an array of PII spans in ``text``, with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are 0-based code point positions with an exclusive end. Spans are sorted by start, then
    by ``rank`` (the index in ``recognizers``). Spans of different kinds may overlap. Null text has
    no spans, and empty input yields no rows. The full text is scanned in linear time.
    """

    def scan(bound_text: Column) -> Column:
        span_arrays = [F.array().cast(_SPANS_SCHEMA)]
        for trigger in dict.fromkeys(recognizer.trigger for recognizer in recognizers):
            spans = (
                _spans(bound_text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
                if recognizer.trigger == trigger
            )
            span_arrays.append(
                F.when(bound_text.rlike(trigger), F.concat(*spans)).otherwise(F.array())
            )
        return F.sort_array(F.concat(*span_arrays))

    return bind_once(text, scan)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span from ``find_spans`` with a ``<kind>`` placeholder.

    Overlapping spans merge into one placeholder with the first span's kind. Null text stays null.
    """

    def replace_spans(inputs: Column) -> Column:
        chars = inputs["letters"]
        gap_starts = inputs["resume"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            prefix = slice_text(gap_starts[i], span["start"])
            segment = F.format_string("%s<%s>", prefix, span["kind"])
            return F.when(span["start"] >= gap_starts[i], segment)

        suffix = slice_text(F.element_at(gap_starts, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(inputs["spans"], render_segment), ""), suffix
        )

    def apply_redaction(bound_spans: Column) -> Column:
        gap_starts = prefix_scan(F.array_prepend(bound_spans["end"], 0), F.greatest)
        chars = F.split(text, "").alias("letters")
        inputs = F.struct(bound_spans.alias("spans"), chars, gap_starts.alias("resume"))
        return F.when(
            F.size(bound_spans) > 0, bind_once(inputs, replace_spans)
        ).otherwise(text)

    return bind_once(spans, apply_redaction)


def _spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the spans detected by one recognizer.

    No built-in returns all match offsets, so they are computed from match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        def build_spans(gaps: Column) -> Column:
            lengths = F.transform(
                matches, lambda match, i: F.length(gaps[i]) + F.length(match)
            )
            ends = prefix_scan(lengths, lambda acc, length: acc + length)
            return F.transform(
                ends, lambda end, i: build_span(matches[i], end, gaps[i], gaps[i + 1])
            )

        spans = F.filter(
            bind_once(F.split(text, recognizer.pattern), build_spans),
            lambda span: span["score"] >= recognizer.min_score,
        )
        return F.when(F.size(matches) > 0, spans.cast(_SPANS_SCHEMA)).otherwise(
            F.array()
        )

    def build_span(match: Column, end: Column, before: Column, after: Column) -> Column:
        fields = (end - F.length(match), F.lit(rank), end, F.lit(recognizer.kind))
        score = _compute_confidence(recognizer, before, after).alias("score")
        return F.when(recognizer.confirm(match), F.struct(*fields, score))

    return bind_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches
    )


def _compute_confidence(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    """Adjust the recognizer's base score using the words around a match.

    The context extends ``CONTEXT_CHARS`` each way, stopping at the next match of the same pattern.
    """
    window_size = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    score = recognizer.score + CONTEXT_WEIGHT * (
        contains_any(recognizer.cues) - contains_any(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 6)
