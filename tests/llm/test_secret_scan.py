"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import itertools
import random
import re

import pyarrow as pa
import pytest

from candlemill.llm import automaton
from candlemill.llm.automaton import compile_patterns
from candlemill.llm.queries import secret_report
from candlemill.llm.secret_scan import (
    CORE_RULES,
    FORMAT_RULES,
    SecretRule,
    SecretScanner,
    scan_secrets,
)
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
QUANTIFIERS = ["", "", "?", "*", "+", "{2}", "{,2}", "{2,}"]


def plain_spans(text):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def scan_texts(texts, rules=CORE_RULES + FORMAT_RULES):
    spans_per_text = SecretScanner(rules).scan(pa.array(texts, pa.string())).to_pylist()
    return [[tuple(span.values()) for span in spans] for spans in spans_per_text]


def random_pattern(rng, depth=2):
    def generate_term():
        atoms = ["a", "b", "é", "[ab]", "[^a]", ".", r"\w"]
        atom = (
            f"({random_pattern(rng, depth - 1)})"
            if depth and rng.random() < 0.3
            else None
        )
        return (atom or rng.choice(atoms)) + rng.choice(QUANTIFIERS)

    branches = (
        "".join(generate_term() for _ in range(rng.randint(1, 2)))
        for _ in range(rng.randint(1, 2))
    )
    return "|".join(branches)


def test_automaton_agrees_with_re_fullmatch():
    rng = random.Random(0)
    texts = [
        "".join(chars) for n in range(5) for chars in itertools.product("abé", repeat=n)
    ]
    for _ in range(40):
        candidates = (re.compile(random_pattern(rng), re.ASCII) for _ in range(4))
        patterns = [pattern for pattern in candidates if not pattern.fullmatch("")]
        for backward in (False, True):
            dfa = compile_patterns(patterns, backward=backward)
            for text in texts:
                state = dfa.start
                for byte in text.encode()[:: -1 if backward else 1]:
                    state = dfa.transitions[state, byte]
                expected = sum(
                    bool(p.fullmatch(text)) << bit for bit, p in enumerate(patterns)
                )
                assert dfa.accepts[state] == expected, (patterns, text)


def test_equivalent_patterns_minimize_to_same_state_count():
    equivalent_patterns = ["(a|b)*abb", "[ab]*ab{2}", "(a*b*)*abb|abb"]
    assert {
        len(compile_patterns([re.compile(pattern)]).accepts)
        for pattern in equivalent_patterns
    } == {5}


@pytest.mark.parametrize(
    "pattern", ["^a", r"a\b", "(?=a)b", r"(a)\1", "a+?", "a*", "[aé]"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("refused", pattern)])


def test_core_rules_match_reference_regexes(monkeypatch):
    monkeypatch.setattr(automaton, "_PIECE_BYTES", 10_007)
    rng = random.Random(1)
    fragments = [
        "token",
        "ToKen",
        "to\u212aen",
        "passwd",
        "API_key",
        "apikey",
        "ſecret",
        *"==: \"'",
    ]
    fragments += [
        "AKIA",
        "AKIA7Q7Q7Q7Q",
        "0123456789ab",
        "0123456789ab",
        "ef",
        "é",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    expected = list(map(plain_spans, texts))
    assert {kind for spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan_texts(texts) == expected


def test_rejected_match_suppresses_overlaps_and_matches_do_not_span_texts():
    texts = ["token=token: madeupvalue", "a" * 12, "a" * 12, "token=", "madeupvalue"]
    assert scan_texts(texts) == [[]] * 5


def test_matches_at_same_offset_follow_rule_order():
    rules = [SecretRule("longer", "ab+"), SecretRule("fixed", "ab")]
    assert scan_texts(["é abb"], rules) == [[("longer", 2, 5), ("fixed", 2, 4)]]
    assert scan_texts(["é abb"], []) == [[]]


def test_format_rules_detect_secrets_and_ignore_near_misses():
    pem_boundary = "-----{} TEST PRIVATE KEY-----"
    secrets = {
        "private_key": f"{pem_boundary.format('BEGIN')}\nbWFkZQ\nIHVw==\n{pem_boundary.format('END')}",
        "url_password": "://user:madeup@",
        "web_token": "eyJx.eyJy." + "z" * 10,
        "bearer": "Authorization: Bearer " + "z" * 12,
        "github": "ghp_" + "z" * 36,
        "slack": "xoxb-" + "z" * 20,
        "stripe": "sk_live_" + "z" * 24,
        "google": "AIza" + "z" * 35,
        "named_key": "SECRET_KEY = '" + "z" * 20,
    }
    assert list(secrets) == [rule.kind for rule in FORMAT_RULES]
    matches = scan_texts([f"ü {secret} end" for secret in secrets.values()])
    assert matches == [[(kind, 2, 2 + len(secret))] for kind, secret in secrets.items()]
    truncated_secrets = [secret[:-1] for secret in list(secrets.values())[1:]]
    assert not any(scan_texts([*truncated_secrets, "https://example.org:8080/a@b"]))


def test_private_key_span_covers_full_key_across_formats():
    def make_pem_lines(label, *headers):
        return [
            f"-----BEGIN {label}-----",
            *headers,
            "bWFk+/ZQ",
            "IHVw==",
            f"-----END {label}-----",
        ]

    unencrypted = make_pem_lines("TEST PRIVATE KEY")
    encrypted = make_pem_lines(
        "TEST PRIVATE KEY", "Proc-Type: 4,ENCRYPTED", "DEK-Info: MADE-UP,00", ""
    )
    pgp_block = make_pem_lines(
        "TEST PRIVATE KEY BLOCK", "Comment: made up (for tests)", ""
    )
    separators = ["\n", "\r\n", "\\n", "\\r\\n", "\n    "]
    keys = [
        sep.join(lines)
        for sep in separators
        for lines in (unencrypted, encrypted, pgp_block, unencrypted[:-1])
    ]
    keys += [" ".join(unencrypted), "".join(unencrypted)]
    matches = scan_texts([f'é: "{key}", and more' for key in keys])
    assert matches == [[("private_key", 4, 4 + len(key))] for key in keys]
    assert scan_texts([f"{unencrypted[0]} opens such a file"]) == [
        [("private_key", 0, len(unencrypted[0]))]
    ]
    assert scan_texts(["\n".join(make_pem_lines("TEST PUBLIC KEY"))]) == [[]]


def test_scan_secrets_handles_edge_cases_and_long_texts(spark):
    long_texts = [
        "f" * 500_000,
        "token" + " " * 200_000 + "= madeup",
        "token= " * 20_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_texts,
        "my password: madeup.1 é",
        "my password: madeup.1 é",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "secrets", "Clean_Text"
    )
    result_df = scan_secrets(docs_df)
    rows = result_df.collect()
    assert sorted(row.text or "" for row in rows) == sorted(
        text or "" for text in texts
    )
    for row in rows:
        assert (
            list(map(tuple, row.secrets)) == plain_spans(row.text) and row.key == "mine"
        )
        assert row.secrets or row.clean_text == (row.text or "")
    assert sum(row.clean_text == "my <assign> é" for row in rows) == 2
    assert get_physical_plan(scan_secrets(docs_df)).count("ArrowEvalPython") == 1
    assert scan_secrets(documents(spark, [])).collect() == []


def test_secret_report_on_sample_data(spark, sample):
    result = collect_by_id(secret_report(spark, sample))
    for doc in read_sample_rows(sample, "documents"):
        spans, row = plain_spans(doc["text"]), result[doc["doc_id"]]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
    assert any(row.n_assign for row in result.values())
