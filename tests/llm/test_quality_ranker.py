import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from candlemill.llm.columns import sanitized_text
from candlemill.llm.quality_ranker import (
    QualityRanker,
    fit_labels,
    fit_preferences,
    find_quantile_threshold,
)
from candlemill.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)


def junk(seed):
    """Generate deliberately corrupted text as a low-quality example."""
    tokens = words(generate_text(seed, 80))
    corrupted = [
        " ### ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:2] * 40),
    ]
    return random.Random(seed).choice(corrupted)


def score_texts(spark, ranker, texts):
    scored_df = documents(spark, texts).select(
        "doc_id", ranker.strength(sanitized_text())
    )
    return [strength for _, strength in sorted(scored_df.collect())]


def reference_features(text):
    tokens = words(text)
    chars = "".join(tokens)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    char_counts = [
        sum(map(chars.count, charset)) for charset in ("#*$%&|<>", "!?", "0123456789")
    ]
    word_counts = [
        sum(word.isupper() and len(word) > 2 for word in tokens),
        sum(word.rstrip(".,;:").isalpha() for word in tokens),
        sum(len(word) <= 3 for word in tokens),
        len(set(tokens)),
        sum(left == right for left, right in itertools.pairwise(tokens)),
        len(repeated),
        len(lines),
    ]
    ratios = [
        *(count / max(len(chars), 1) for count in (*char_counts, len(tokens))),
        *(count / max(len(tokens), 1) for count in word_counts),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        len(tokens) / (len(tokens) + 10),
    ]
    return np.sqrt(ratios)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_predicts_labels_of_held_out_documents(spark, sample):
    result = collect_by_id(quality_scores(spark, sample))
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for quality in (0, 1):
        labelled = [
            row
            for row in read_sample_rows(sample, "labels")
            if row["quality"] == quality
        ]
        held_out = [
            result[row["doc_id"]] for row in labelled if result[row["doc_id"]].held_out
        ]
        assert sum(row.predicted == quality for row in held_out) / len(held_out) > 0.9


def test_preference_model_ranks_unseen_clean_text_above_corrupted_text(spark):
    pairs = [(generate_text(seed, 80), junk(seed)) for seed in range(30)] + [
        (None, None),
        ("a", "a"),
    ]
    ranker = fit_preferences(
        spark.createDataFrame(pairs, "better string, worse string")
    )
    clean_scores = score_texts(
        spark, ranker, [generate_text(seed, 80) for seed in range(50, 70)]
    )
    assert min(clean_scores) > max(
        score_texts(spark, ranker, [junk(seed) for seed in range(50, 70)])
    )


def test_weights_minimize_reference_loss_and_strengths_match_dot_product(spark):
    pairs = [(generate_text(seed, 10 + seed), junk(seed)) for seed in range(30)]
    pairs += [(worse, better) for better, worse in pairs[:4]] + [("7 x\n7 x", None)]
    ranker = fit_preferences(
        spark.createDataFrame(pairs, "better string, worse string")
    )
    weights = np.array(ranker.weights)
    feature_diffs = np.array(
        [
            reference_features(better) - reference_features(worse)
            for better, worse in pairs
        ]
    )

    def loss(w):
        return np.log1p(np.exp(-feature_diffs @ w)).mean() + 1e-5 * w @ w / 2

    for delta in np.eye(len(weights)) * 0.01:
        assert loss(weights) < min(loss(weights + delta), loss(weights - delta))
    texts = [
        *EDGE_CASE_TEXTS,
        "42 42?\n\n42 42?",
        generate_text(77, 5000),
        *map(junk, range(40, 46)),
    ]
    expected = [reference_features(text) @ weights for text in texts]
    assert score_texts(spark, ranker, texts) == pytest.approx(expected, abs=0.00501)


def test_rejects_short_texts_when_labelled_low_quality(spark):
    # The negative examples are prefixes of the positives, so only length distinguishes them.
    positives = [
        " ".join(dict.fromkeys(words(generate_text(seed, 80)))) for seed in range(40)
    ]
    prefixes = [" ".join(words(text)[: 1 + i % 9]) for i, text in enumerate(positives)]
    labels = make_labels_df(spark, [(doc_id, int(doc_id < 30)) for doc_id in range(60)])
    ranker = fit_labels(documents(spark, positives[:30] + prefixes[:30]), labels)
    assert min(score_texts(spark, ranker, positives[30:])) > 0
    assert max(score_texts(spark, ranker, ["a", "ok", "asdf qwer", *prefixes[30:]])) < 0


def test_invalid_labels_and_duplicate_rows_do_not_change_model(spark):
    texts = [generate_text(seed, 80) for seed in range(20)] + [
        junk(seed) for seed in range(12)
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(30)]
    docs = documents(spark, texts)
    ranker = fit_labels(docs, make_labels_df(spark, labels))
    dirty_labels = [*labels, *labels, (None, 1), (30, None), (30, 7), (31, 0), (31, 1)]
    assert (
        fit_labels(
            with_conflicting_columns(docs.union(docs), "quality"),
            make_labels_df(spark, dirty_labels),
        )
        == ranker
    )
    scores = score_texts(
        spark, ranker, [*EDGE_CASE_TEXTS, generate_text(99, 100_000), junk(99) * 2000]
    )
    assert (
        scores[0] == scores[1] == round(ranker.offset, 2)
        and scores[-2] > 0 > scores[-1]
    )


def test_single_class_or_empty_training_data_returns_default_ranker(spark):
    docs = documents(spark, ["a", "b"])
    assert fit_labels(docs, make_labels_df(spark, [(0, 1), (1, 1)])) == QualityRanker()
    assert (
        fit_labels(documents(spark, []), make_labels_df(spark, [])) == QualityRanker()
    )
    empty_pairs_df = spark.createDataFrame([], "better string, worse string")
    assert fit_preferences(empty_pairs_df) == QualityRanker()


@pytest.mark.parametrize(
    ("values", "share", "rejected"),
    [
        ([1, 2, 3, 4], 0.5, 2),
        ([1, 2, 2, 2, 2, 3], 0.4, 1),
        ([1, 2], 0.0, 0),
        ([1, 2], 1.0, 2),
        ([-9, -8, 7, 8, 9], None, 2),
        ([7, 8, 9], None, 0),
        ([0, 0, 0], None, 0),
        ([], None, 0),
    ],
)
def test_threshold_matches_quantile_without_splitting_ties(
    spark, values, share, rejected
):
    scored_df = spark.createDataFrame(
        [(float(value),) for value in values], "strength double"
    )
    threshold = find_quantile_threshold(scored_df, share)
    assert (
        sum(value < threshold for value in values) == rejected
        and threshold not in values
    )
