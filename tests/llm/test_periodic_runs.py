import hashlib
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from candlemill.llm.block_convolution import find_occurrences
from candlemill.llm.curation import read_corpus_table
from candlemill.llm.periodic_runs import collapse_runs, find_periodic_runs, locate_runs
from candlemill.llm.queries import periodic_run_report
from candlemill.llm.words import from_lists
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    words,
)


def reference_runs(tokens, min_repeats=4, min_words=6):
    """Return (start, length, period) for each run, using brute force over all periods."""
    tokens = np.unique(np.array(tokens, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        match_mask = np.concatenate(
            [[False], tokens[period:] == tokens[:-period], [False]]
        )
        for start, end in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if end - start + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda r: (r[0], r[2]),
    )


def reference_report(tokens):
    runs = reference_runs(tokens)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(word for i, word in enumerate(tokens) if i not in dropped),
    )
    stats = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    return (
        len(runs),
        *stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices(range(3), k=rng.randrange(5))
    unit = generate_nested_repeats(rng, depth - 1)
    repeated = (unit * 7)[: rng.randrange(7 * len(unit) + 1)]
    return (
        generate_nested_repeats(rng, rng.randrange(depth))
        + repeated
        + generate_nested_repeats(rng, 0)
    )


@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_occurrences_match_direct_comparison(size):
    rng = np.random.default_rng(size)
    windows = rng.choice([0, 2**31 - 1], (300, 2 * size), p=[0.1, 0.9])
    offsets = rng.integers(0, size + 1, 300)
    blocks = np.array([row[i : i + size] for row, i in zip(windows, offsets)])
    expected = [(windows[:, i : i + size] == blocks).all(axis=1) for i in range(size)]
    assert (find_occurrences(blocks, windows) == np.column_stack(expected)).all()


def test_collision_modulo_one_prime_is_not_a_match():
    assert not find_occurrences(
        np.array([[0, 5]]), np.array([[167_772_161, 5, 1, 1]])
    ).any()


@pytest.mark.parametrize(("min_repeats", "min_words"), [(4, 6), (5, 1)])
def test_runs_match_brute_force(min_repeats, min_words):
    rng = random.Random(min_repeats)
    sequences = [generate_nested_repeats(rng, rng.randrange(5)) for _ in range(300)]
    sequences += map(list, itertools.product((0, 1), repeat=12))
    sequences += [
        [99] * padding + list(range(q)) * 4
        for q in range(1, 35)
        for padding in range(5)
    ]
    batch = from_lists(sequences, np.int32)
    expected = [
        [offset + start, offset + start + length, period]
        for offset, tokens in zip(batch.offsets, sequences)
        for start, length, period in reference_runs(tokens, min_repeats, min_words)
    ]
    assert locate_runs(batch, min_repeats, min_words).tolist() == expected


def test_finds_and_collapses_runs_in_known_examples(spark):
    nested_runs = [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)]
    examples = {
        "go go go go go": ([], "go go go go go"),
        "so\tgo go go\ngo go  go on": ([(1, 6, 1)], "so go on"),
        "a b a b a b a B": ([], "a b a b a b a B"),
        "a b a b a b a b a c": ([(0, 9, 2)], "a b c"),
        ("é " * 6 + "x ") * 4: (nested_runs, "é x"),
    }
    rows = find_periodic_runs(documents(spark, list(examples))).collect()
    assert {
        r.text: (list(map(tuple, r.runs)), r.collapsed_text) for r in rows
    } == examples
    with pytest.raises(ValueError):
        find_periodic_runs(documents(spark, []), min_repeats=3)


def test_report_breaks_repeat_count_ties_by_earliest_run(spark):
    texts = ["x " + "a b " * 6 + "c " * 6, "c " * 6 + "a b " * 6 + "a"]
    result = collect_by_id(periodic_run_report(documents(spark, texts)))
    assert [result[doc_id][1:6] for doc_id in (0, 1)] == [
        (2, 1, 12, 2, 6000),
        (2, 6, 13, 2, 6500),
    ]


def test_handles_edge_case_rows_and_very_long_texts(spark):
    passage = " ".join(map(str, range(70_001)))
    long_cases = {"z " * 300_000: ([(0, 300_000, 1)], "z")}
    long_cases[f"lead {' '.join([passage] * 4)} 0 1"] = [
        (1, 280_006, 70_001)
    ], f"lead {passage}"
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *long_cases]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "Runs", "collapsed_text"
    )
    rows = find_periodic_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = long_cases.get(row.text, ([], " ".join(words(row.text))))
        assert (list(map(tuple, row.runs)), row.collapsed_text) == expected
        assert row._found0 == "mine"
    assert periodic_run_report(documents(spark, [])).collect() == []


def test_sample_report_matches_reference_in_single_pass(spark, sample):
    report = periodic_run_report(read_corpus_table(spark, sample, "documents"))
    assert [
        get_physical_plan(report).count(node)
        for node in ("ArrowEvalPython", "Exchange")
    ] == [1, 0]
    result = collect_by_id(report)
    for doc in read_sample_rows(sample, "documents"):
        assert result[doc["doc_id"]][1:] == reference_report(words(doc["text"]))


def test_collapse_runs_preserves_surrounding_whitespace(spark):
    cases = {
        " Title\n\nla  la la\tla la la\n\nThe end.\n": " Title\n\nla\n\nThe end.\n",
        "é x x x x x x\n" * 4 + "y": "é x\ny",
        "no loop\r\n\there ": "no loop\r\n\there ",
        "x " * 6 + " " * 200_000: "x " + " " * 200_000,
        "": "",
        None: None,
    }
    rng = random.Random(0)
    fragments = [
        f"{word}{sep}" * n for word in "ab" for sep in " \n\x0b" for n in (1, 2, 7)
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=3)) * rng.randint(1, 5) + "b " * 6
        for _ in range(200)
    ]
    random_texts.append("".join(rng.choices(fragments, k=20_000)))
    runs_df = find_periodic_runs(documents(spark, [*cases, *random_texts]))
    rows = runs_df.withColumn(
        "cut", collapse_runs(runs_df["text"], runs_df["runs"])
    ).collect()
    assert {row.text: row.cut for row in rows if row.text in cases} == cases
    assert all(" ".join(words(row.cut)) == row.collapsed_text for row in rows)
