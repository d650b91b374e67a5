import random
import re
from itertools import pairwise

import pytest

from candlemill.llm.license_notices import LICENSE_PHRASES
from candlemill.llm.licenses import scan_licenses
from candlemill.llm.queries import license_report
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_ascii,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_phrase_matches(text):
    words = tokenize(text)
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def labels(row):
    return {match.label for match in row.matches if not match.outdone}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_block_search_matches_brute_force(spark, threshold):
    rng = random.Random(threshold)
    vocabulary = [f"w{n}" for n in range(6)]
    weights = [1 / (n + 2) for n in range(6)]
    templates = {
        " ".join(rng.choices(vocabulary, weights, k=k)): f"t{k}" for k in range(3, 11)
    }
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(70)))
        for _ in range(60)
    ]
    expected = set()
    for doc_id, text in enumerate(texts):
        for start in range(0, len(text.split()), 10):
            block_bigrams = set(pairwise(text.split()[start : start + 21]))
            for template_id, bigrams in enumerate(
                set(pairwise(template.split())) for template in templates
            ):
                if (
                    containment := len(block_bigrams & bigrams) / len(bigrams)
                ) >= threshold:
                    expected.add((doc_id, start, template_id, containment))
    rows = scan_licenses(documents(spark, texts), templates, {}, threshold).collect()
    actual = [
        (row.doc_id, m.word, m.template, m.containment)
        for row in rows
        for m in row.matches
    ]
    assert expected and sorted(actual) == sorted(expected)


def test_detects_notices_regardless_of_formatting_or_position(spark):
    texts = [
        "# Redistribution and use in source and binary forms, with or without\n"
        "# modification, are allowed provided that the following conditions\n# are met:",
        generate_text(1, 100_000) + " Licensed under CC BY-NC 4.0. cc by nc",
        "GNU Lesser General Public License, version 3",
        "UNDER the\tMIT_license; under the mİt license; apache license version 20",
        "under the mit",
        *EDGE_CASE_TEXTS,
    ]
    result = collect_by_id(
        scan_licenses(
            with_conflicting_columns(documents(spark, texts), "matches", "digest")
        )
    )
    assert [labels(result[doc_id]) for doc_id in range(3)] == [
        {"bsd"},
        {"cc-by-nc"},
        {"lgpl-3"},
    ]
    for doc_id, text in enumerate(texts):
        assert result[doc_id].n_words == len(tokenize(text))
        assert result[doc_id].places == reference_phrase_matches(text)
        assert doc_id < 3 or not result[doc_id].matches


def test_ignores_scattered_keywords_and_detects_adjacent_notices(spark):
    gpl = "GNU General Public License"
    lgpl = "GNU Lesser General Public License"
    header = " as published by the Free Software Foundation; either version 3 of the License."
    cases = {
        "All rooms were reserved for the human rights conference.": set(),
        "The MIT professor was released on bail after driving under a suspended license.": set(),
        f"{gpl}, version 3. See page 2.": {"gpl-3"},
        f"{gpl}, version 3, and the {lgpl}, version 3.": {"gpl-3", "lgpl-3"},
        gpl + header: {"gpl-3"},
        lgpl + header: {"lgpl-3"},
        f"{gpl}{header} {lgpl}{header}": {"gpl-3", "lgpl-3"},
        "Text licensed under CC BY 4.0. Photos by Acme SA.": {"cc-by"},
        "a Creative Commons Attribution-ShareAlike 4.0 International License": {
            "cc-by-sa"
        },
    }
    texts = [f"{'so ' * offset}{text}" for offset in (0, 30, 60) for text in cases]
    result = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [labels(result[doc_id]) for doc_id in range(len(texts))] == [
        *cases.values()
    ] * 3


def test_scans_duplicate_ids_independently_and_handles_empty_inputs(spark):
    texts = [
        "All rights reserved.",
        "plain",
        "All rights reserved.",
        "All rights reserved.",
    ]
    rows = scan_licenses(documents(spark, texts, [1, 1, None, None])).collect()
    assert sorted((row.doc_id or 0, len(row.matches)) for row in rows) == [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0
    assert scan_licenses(documents(spark, ["cc by nc"]), {}, {}).first() == (
        0,
        3,
        [],
        [],
    )


def test_sample_report_matches_reference(spark, sample):
    result = collect_by_id(license_report(spark, sample))
    for doc in read_sample_rows(sample, "documents"):
        row, matches = result[doc["doc_id"]], reference_phrase_matches(doc["text"])
        starts = [start for start, _ in matches]
        phrase_labels = {label for _, label in matches}
        assert row[1:6] == (
            len(tokenize(doc["text"])),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(phrase_labels)),
        )
        assert phrase_labels <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
        if "GNU General Public License, version 3" in doc["text"]:
            assert "gpl-3" in row.labels
        if not re.search("licens|rights|cc by", doc["text"], re.IGNORECASE):
            assert row.labels == ""
