"""PII detection and redaction tests. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from candlemill.llm.personal_data import CORE_RECOGNIZERS, find_spans, redact
from candlemill.llm.queries import personal_data_report
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, *recognizers):
    docs = with_conflicting_columns(
        documents(spark, texts), "start", "kind", "x", "bound"
    )
    rows = docs.select("doc_id", find_spans(F.col("text"), *recognizers)).collect()
    return [spans for _, spans in sorted(rows)]


def places(spans):
    return [(span.kind, span.start, span.end) for span in spans]


def test_core_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "4111 1111 1111 1111",
        "000000",
        "+1 (555) 010",
        "10.0.",
        "255.",
        "256",
        "0001",
        "7",
    ]
    fragments += ["a@b.c", "_", "@", ".", "-", " ", "+", "😀", "\n", "x", "٣"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.99999999999999999999",
        "0000000000000000000001.2.3.4",
    ]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(
        REFERENCE_RECOGNIZERS
    )
    assert list(map(places, collect_spans(spark, texts, CORE_RECOGNIZERS))) == expected


def test_long_runs_and_many_spans_take_linear_time(spark):
    texts = [
        "7" * 500_000,
        "a" * 500_000 + " @",
        "a@b" + ".c" * 200_000,
        "é 1.2.3.4;" * 20_000,
    ]
    digit_spans, letter_spans, email_spans, ip_spans = map(
        places, collect_spans(spark, texts)
    )
    assert digit_spans == letter_spans == [] and email_spans == [("email", 0, 400_003)]
    assert ip_spans == [
        ("ip", offset + 2, offset + 9) for offset in range(0, 200_000, 10)
    ]


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.9)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        "Her SSN is 123-45-6789.": [("us_ssn", 0.7)],
        "part 123-45-6789": [],
        "SSN 000-45-6789": [],
        "SIN: 046 454 286": [("ca_sin", 0.6)],
        "SIN: 046 454 287": [],
        "(555) 010-9999 is my phone": [("local_phone", 0.6)],
        "call +1 (555) 010-9999": [("phone", 0.9)],
        "host 2001:db8:0:0:0:0:2:1": [("ipv6", 0.9)],
        "version 1.2.3.4": [("ip", 0.3)],
        "server" + " " * 50 + "1.2.3.4": [("ip", 0.6)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, list(cases))
    ]
    assert dict(zip(cases, actual)) == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "😀 a@example.org, then 10.0.0.1": "😀 <email>, then <ip>",
        "me@10.0.0.1.example wrote": "<email> wrote",
        "nothing": "nothing",
        "": "",
        None: None,
    }
    redacted = redact(F.col("text"), find_spans(F.col("text")))
    assert (
        dict(documents(spark, list(cases) * 2).select("text", redacted).collect())
        == cases
    )
    assert documents(spark, []).select(redacted).count() == 0


def test_sample_report_matches_reference_without_python_udf_or_shuffle(
    spark, sample, capsys
):
    report = personal_data_report(spark, sample)
    report.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    result = collect_by_id(report)
    for doc in read_sample_rows(sample, "documents"):
        row, spans = result[doc["doc_id"]], plain_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS
        )
        assert row.spans == serialized_spans
        assert [0 < float(s) <= 1 for s in row.scores.split(",") if s] == [True] * len(
            spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_distinguishes_compressed_ipv6_addresses_from_code(spark):
    # These addresses are synthetic test data.
    addresses = ["2001:db8::1", "fe80::1:2", "2001:db8:0:0:0:0:0:1"]
    non_addresses = [
        "x[1::2]",
        "face::add",
        "12:30:45",
        "2001::db8::1",
        "2001:db8:0:0:0:0:0::1",
    ]
    docs = documents(spark, [f"at {value}." for value in addresses + non_addresses])
    rows = docs.select(
        "doc_id", redact(F.col("text"), find_spans(F.col("text")))
    ).collect()
    expected = ["at <ipv6>."] * len(addresses) + [
        f"at {value}." for value in non_addresses
    ]
    assert [text for _, text in sorted(rows)] == expected
