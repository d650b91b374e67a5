import itertools
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from fractions import Fraction

import numpy as np
import pytest

from candlemill.llm import large_families, signature_tree
from candlemill.llm.jaccard import JaccardJoin
from candlemill.llm.queries import near_duplicate_classes
from candlemill.llm.shingles import build_reduced_sets
from candlemill.llm.tables import persist_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)


def shingles(text, width):
    tokens = words(lower_ascii(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_similar_pairs(texts, width, percent):
    sets = [shingles(text, width) for text in texts]
    for (a, left), (b, right) in itertools.combinations(enumerate(sets), 2):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                yield a, b


def reference_duplicate_groups(ids, texts, width, percent):
    groups = [{row} for row in range(len(texts))]
    degrees = Counter()
    for a, b in reference_similar_pairs(texts, width, percent):
        degrees.update((a, b))
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            for row in merged:
                groups[row] = merged
    min_ids = [
        min((ids[r] for r in group if ids[r] is not None), default=None)
        for group in groups
    ]
    sizes = [len(shingles(text, width)) for text in texts]
    return Counter(
        zip(ids, sizes, min_ids, (degrees[row] for row in range(len(texts))))
    )


def generate_near_duplicates(seed):
    """Generate near-duplicate clusters, chains of cumulative edits, and shared boilerplate."""
    rng, texts = random.Random(seed), []
    for family in range(8):
        base = words(generate_text(seed * 100 + family, rng.choice([3, 12, 60, 150])))
        for _ in range(80 if family == 0 else 12):
            variant = base[: max(len(base) - rng.randrange(3), 1)]
            for _ in range(rng.randrange(3)):
                variant[rng.randrange(len(variant))] = rng.choice("abc")
            texts.append(
                " ".join(variant) + rng.choice(["", "", " read more on our own site"])
            )
            base = [*variant, "and"] if family % 2 else base
    rng.shuffle(texts)
    return texts


def generate_edited_copies(seed, edit_counts):
    """Return a 150-word text and one copy per edit count, with that many words replaced."""
    rng = random.Random(seed)
    original = words(generate_text(seed, 150))
    texts = [" ".join(original)]
    for count in edit_counts:
        replacements = {pos: rng.choice("abc") for pos in rng.sample(range(150), count)}
        texts.append(
            " ".join(replacements.get(pos, word) for pos, word in enumerate(original))
        )
    return list(dict.fromkeys(texts))


@pytest.mark.parametrize(
    ("seed", "width", "percent"), [(1, 4, 85), (2, 5, 80), (3, 1, 50)]
)
def test_classes_match_brute_force_with_small_batches_and_trees(
    spark, seed, width, percent
):
    texts = [
        *generate_near_duplicates(seed),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "É b",
        "é b",
    ]
    ids = [None if row % 17 == 0 else row % 150 - 5 for row in range(len(texts))]
    docs = documents(spark, texts, ids)
    join = JaccardJoin(docs, width, percent / 100, lot_bytes=4000, sets_per_tree=7)
    expected = reference_duplicate_groups(ids, texts, width, percent)
    assert Counter(map(tuple, join.classes().collect())) == expected


def test_templated_texts_link_directly_or_only_transitively(spark):
    def generate_variants(seed, suffix_words, count):
        suffixes = (
            " ".join(f"s{seed}n{n}w{w}" for w in range(suffix_words))
            for n in range(count)
        )
        return [f"{generate_text(seed, 43)} {suffix}" for suffix in suffixes]

    similar = generate_variants(1, 1, 40)
    dissimilar = generate_variants(2, 5, 4)
    transitive = generate_variants(3, 5, 4)
    texts = [
        *similar,
        *similar[:2],
        *dissimilar,
        *dissimilar[:1],
        *transitive,
        generate_text(3, 43),
    ]
    expected = reference_duplicate_groups(range(len(texts)), texts, 4, 85)
    assert len({component for _, _, component, _ in expected}) == 1 + 4 + 1
    classes = JaccardJoin(documents(spark, texts), 4, 0.85).classes()
    assert Counter(map(tuple, classes.collect())) == expected


def test_large_family_is_clustered_by_its_core(spark):
    # Single-edit copies match each other; two-edit copies match at least the original.
    texts = generate_edited_copies(6, [1] * 60 + [2] * 60 + [12] * 5)
    threshold = Fraction(85, 100)
    sets = persist_table(
        build_reduced_sets(documents(spark, texts), 4, threshold, 4)
    ).dropna(subset="family")
    cores = large_families.find_cores(sets, min_sets=20, min_tokens=10**6)
    edges = set(reference_similar_pairs(texts, 4, 85))

    def collect_member_ids(clustered_df):
        return sorted(
            row.doc_id for row in clustered_df.filter("cluster = 1").collect()
        )

    clique = collect_member_ids(
        large_families.with_clique_clusters(sets, cores, threshold)
    )
    assert len(clique) > 50 and edges >= set(itertools.combinations(clique, 2))
    hubs = large_families.find_hubs(sets, cores, threshold)
    star = collect_member_ids(large_families.with_star_clusters(sets, hubs, threshold))
    assert len(star) > 110 and star == [0, *sorted(b for a, b in edges if a == 0)]


@pytest.mark.parametrize("max_cores", [1, 100])
def test_preserves_edges_between_clusters_and_to_unclustered_sets(
    spark, monkeypatch, max_cores
):
    monkeypatch.setattr(large_families, "MAX_CORES", max_cores)
    near_duplicates = generate_edited_copies(7, [1, 1, 2, 2, 3, 6] * 12)
    extended = [f"{text} {generate_text(8, 22)}" for text in near_duplicates[:40]]
    without_original = generate_edited_copies(9, [1, 2, 2, 3] * 10)[1:]
    texts = [*near_duplicates, *extended, *without_original, *near_duplicates[:5]]
    expected = reference_duplicate_groups(range(len(texts)), texts, 4, 85)
    join = JaccardJoin(documents(spark, texts), 4, 0.85, sets_per_tree=8)
    assert Counter(map(tuple, join.classes().collect())) == expected
    retained_ids = sorted(row.doc_id for row in join.survivors().collect())
    assert retained_ids == sorted({component for _, _, component, _ in expected})


def test_cluster_filter_does_not_duplicate_udf_evaluation(spark, capsys):
    core = np.arange(5)
    rows = [(7, 5, core.tobytes()), (7, 50, core.tobytes())]
    sets = spark.createDataFrame(rows, "family bigint, size bigint, shared binary")
    clustered_df = large_families.with_clique_clusters(
        sets, [core], Fraction(4, 5)
    ).filter("cluster > 0")
    clustered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [row.size for row in clustered_df.collect()] == [5]


def test_pairs_are_unique_and_threshold_is_inclusive(spark):
    numbers = [str(number) for number in range(21)]
    texts = [" ".join(numbers[:count]) for count in (17, 20, 21)] + sorted(
        set(generate_near_duplicates(4))
    )
    rows = (
        JaccardJoin(documents(spark, texts), 1, 0.85, sets_per_tree=20)
        .pairs()
        .collect()
    )
    assert sorted(row[:2] for row in rows) == list(
        reference_similar_pairs(texts, 1, 85)
    )
    assert [row for row in rows if row.doc_a == 0] == [(0, 1, 0.85)]


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 150_000)
    texts = [
        long_text + " more",
        long_text,
        long_text,
        "same words",
        "Same  words",
        "own",
        "own",
        "",
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [5, 6, 6, None, 3, None, None, 8, 8]), "node"
    )
    deduplicated_df = JaccardJoin(docs).survivors()
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(5, texts[0]), (3, "Same  words"), (None, "own"), (8, ""), (8, None)]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    join = JaccardJoin(documents(spark, texts))
    assert sorted(join.classes().collect()) == [
        (row, 0, row, 0) for row in range(len(texts))
    ]


def test_sample_classes_match_brute_force(spark, sample):
    docs = read_sample_rows(sample, "documents")
    expected = reference_duplicate_groups(
        [d["doc_id"] for d in docs], [d["text"] for d in docs], 4, 85
    )
    assert (
        Counter(map(tuple, near_duplicate_classes(spark, sample).collect())) == expected
    )


def test_tree_traversal_prunes_most_dissimilar_pairs():
    members = np.array(
        [(node, 50, 1, 50) for node in range(256)], signature_tree.MEMBER_DTYPE
    )
    tokens = np.concatenate([np.arange(50) + node // 2 * 50 for node in range(256)])
    tree = signature_tree.build_tree(members, tokens)
    edges = signature_tree.join_trees(tree, tree, Fraction(4, 5))
    assert sorted(zip(edges.left, edges.right)) == [
        (node, node + 1) for node in range(0, 256, 2)
    ]
    assert edges.node_pairs_tested < 256 * 255 / 2 / 20


def test_join_recovers_from_lost_shuffle_output(spark):
    tracker = spark._jsc.sc().env().mapOutputTracker()
    executor_id = spark._jsc.sc().env().executorId()
    texts = generate_near_duplicates(5)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: JaccardJoin(documents(spark, texts)).classes().collect()
        )
        # Spark allows four attempts per stage, so three shuffle losses must never fail the job.
        for _ in range(3):
            wait([future], timeout=1)
            tracker.removeOutputsOnExecutor(executor_id)
    assert Counter(map(tuple, future.result())) == reference_duplicate_groups(
        range(len(texts)), texts, 5, 80
    )
