import itertools
import random
from collections import defaultdict

from candlemill.llm.decontamination import (
    ContaminationRules,
    flag_contamination,
    build_benchmark_index,
)
from candlemill.llm.queries import contamination_report
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

# A synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the lake and {1} walks {3} {5} to the mill. If {6} turns back halfway "
    "while {7} goes on, how many {8} has {9} walked in all?"
)
ORIGINAL = QUESTION_TEMPLATE.format(
    "Ann", "Bob", 3, 12, "miles", "miles", "Ann", "Bob", "miles", "she"
)
RESTATED = QUESTION_TEMPLATE.format(
    "Ravi", "Mei", "seven", 2.5, "km", "km", "Ravi", "Mei", "km", "he"
)
SCRAMBLED = QUESTION_TEMPLATE.format(
    "Ravi", "Mei", 7, 2, "km", "kg", "Omar", "Lena", "hours", "he"
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_flags_reparameterized_items_only_if_substitutions_are_consistent(spark):
    texts = [
        f"{generate_text(1, 200_000)} {ORIGINAL}",
        f"Try this: {RESTATED} Good luck.",
        ORIGINAL.upper().replace(" ", " |\n"),
        SCRAMBLED,
        "Ann walks 3 miles to the lake every day, and Bob does not.",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "item_id", "Coverage", "window"
    )
    result = collect_by_id(
        flag_contamination(
            docs, make_benchmark_df(spark, [(9, ORIGINAL), (4, ORIGINAL)])
        )
    )
    actual = [
        (r.n_items, r.item_id, r.coverage, r.reparameterized) for r in result.values()
    ]
    assert dict(zip(result, actual)) == {
        0: (1, 4, 1.0, False),
        1: (1, 4, 1.0, True),
        2: (1, 4, 1.0, False),
        3: (0, None, 0.0, False),
        4: (0, None, 0.0, False),
    }


def test_multiword_names_and_numbers_match_a_single_slot(spark):
    names = ("Mary Jane", "Jean-Luc Roy")
    numbers = ("twenty-five", "two hundred")
    multiword_question = QUESTION_TEMPLATE.format(
        *names, *numbers, "km", "km", *names, "km", "she"
    )
    docs = documents(
        spark, ["It ends with Bob", multiword_question, f"Exercise Four {ORIGINAL}"]
    ).coalesce(1)
    for item, reparameterized_id in ((ORIGINAL, 1), (multiword_question, 2)):
        result = collect_by_id(
            flag_contamination(docs, make_benchmark_df(spark, [(1, item)]))
        )
        assert [result[doc_id].coverage for doc_id in range(3)] == [0, 1, 1]
        assert [doc_id for doc_id in range(3) if result[doc_id].reparameterized] == [
            reparameterized_id
        ]


def test_verbatim_coverage_matches_brute_force(spark):
    rng = random.Random(2)
    items = [rng.choices(["xa", "xb", "xc"], k=rng.randrange(8, 30)) for _ in range(6)]
    texts = [rng.choices(["xa", "xb", "xc"], k=rng.randrange(400)) for _ in range(80)]

    def contains_item(text, item):
        ngrams = {tuple(text[i : i + 8]) for i in range(len(text))}
        match_starts = [
            i for i in range(len(item) - 7) if tuple(item[i : i + 8]) in ngrams
        ]
        num_covered = len(
            {start + offset for start in match_starts for offset in range(8)}
        )
        return num_covered >= 13 or num_covered / len(item) >= 0.7

    docs = documents(spark, list(map(" ".join, texts)))
    result = collect_by_id(
        flag_contamination(
            docs, make_benchmark_df(spark, enumerate(map(" ".join, items)))
        )
    )
    expected = [sum(contains_item(text, item) for item in items) for text in texts]
    assert 0 in expected and any(expected)
    assert [result[doc_id].n_items for doc_id in range(80)] == expected


def test_handles_short_items_placeholder_only_items_and_edge_case_rows(spark):
    items = [(None, "what is the capital of Peru"), (2, "of the"), (3, None)]
    items += [(4, "1 2 3 4 5 6 7 8")]
    texts = ["So what is the capital of Chad?"] * 2 + [
        "what is the",
        "capital of Peru of the",
    ]
    texts += ["9 8 7 6 5 4 3 2", *EDGE_CASE_TEXTS]
    result_df = flag_contamination(
        documents(spark, texts, [None] * len(texts)), make_benchmark_df(spark, items)
    )
    assert result_df.count() == len(texts)
    assert [row.text for row in result_df.filter("contaminated").collect()] == texts[:2]


def test_template_coverage_matches_brute_force(spark):
    rng = random.Random(5)
    names = ["Ann", "Bob", "Cy", "Di"]
    item = [
        rng.choice(names[:2]) if i % 3 == 0 else f"w{'abcdefghi'[i % 9]}"
        for i in range(30)
    ]
    texts = []
    for _ in range(150):
        name_mapping, noise_rate = dict(zip(names, rng.sample(names, 4))), rng.choice(
            [0, 0.1, 0.5]
        )
        noisy_words = [
            rng.choice(names) if w in name_mapping and rng.random() < noise_rate else w
            for w in item
        ]
        texts.append(
            [
                name_mapping.get(word, word) if rng.random() > 0.05 else "other"
                for word in noisy_words
            ]
        )

    def compute_coverage(text):
        covered = set()
        for normalize in (str.lower, lambda word: "name" if word in names else word):
            item_tokens, text_tokens, alignments = (
                [*map(normalize, item)],
                [*map(normalize, text)],
                defaultdict(set),
            )
            for item_pos, text_pos in itertools.product(range(len(item) - 7), repeat=2):
                if (
                    item_tokens[item_pos : item_pos + 8]
                    == text_tokens[text_pos : text_pos + 8]
                ):
                    alignments[text_pos - item_pos].update(
                        range(item_pos, item_pos + 8)
                    )
            for offset, positions in alignments.items():
                slots = [
                    (item[i], text[i + offset])
                    for i in positions
                    if item_tokens[i] == "name"
                ]
                num_consistent = len(slots) - len(set(slots))
                num_repeated = len(slots) - len(dict(slots))
                if num_consistent >= 0.75 * num_repeated:
                    covered |= positions
        return len(covered) / len(item) if len(covered) >= 13 else 0

    docs = documents(spark, list(map(" ".join, texts)))
    result = collect_by_id(
        flag_contamination(docs, make_benchmark_df(spark, [(1, " ".join(item))]))
    )
    expected = list(map(compute_coverage, texts))
    assert {0, 1} < set(expected) and [
        result[doc_id].coverage for doc_id in range(150)
    ] == expected


def test_shared_prompt_causes_no_false_positives_or_join_explosion(spark):
    prompt = "Read the question below with care and answer it in one short line with no notes:"
    items = [f"{prompt} {generate_text(seed, 9)}" for seed in range(2000)]
    addition_template = "{} Now add {} plums to {} pears and count them."
    items += [addition_template.format(prompt, n, n + 1) for n in range(100)]
    texts = [items[7], items[2050], addition_template.format(prompt, 444, 3)]
    texts += [f"{prompt} {generate_text(seed, 30)}" for seed in range(5000, 7000)]
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    flagged = (
        flag_contamination(documents(spark, texts), benchmark_df)
        .filter("contaminated")
        .collect()
    )
    assert sorted(
        (r.doc_id, r.n_items, r.item_id, r.reparameterized) for r in flagged
    ) == [
        (0, 1, 7, False),
        (1, 1, 2050, False),
        (2, 1, 2000, True),
    ]
    assert (
        build_benchmark_index(benchmark_df)
        .groupBy("window", "verbatim")
        .count()
        .filter("count > 3")
        .isEmpty()
    )


def test_ignores_generic_templates_and_reports_very_short_items_separately(spark):
    items = ["Who is the President of France?", "Was ist die Hauptstadt von Peru?"]
    items += ["Define the Riemann hypothesis.", "Peru"]
    texts = [
        "Who is the Head of Marketing here?",
        "Was ist die Farbe von Gras?",
        *items[:3],
    ]
    result = collect_by_id(
        flag_contamination(
            documents(spark, texts), make_benchmark_df(spark, enumerate(items))
        )
    )
    actual = [
        (result[doc_id].contaminated, result[doc_id].n_short_items)
        for doc_id in range(5)
    ]
    assert actual == [(False, 0), (False, 0), (True, 0), (True, 1), (False, 1)]


def test_handles_empty_tables(spark):
    result_df = flag_contamination(
        documents(spark, [ORIGINAL]), make_benchmark_df(spark, [])
    )
    assert not result_df.first().contaminated
    benchmark_df = make_benchmark_df(spark, [(1, ORIGINAL)])
    assert (
        flag_contamination(
            documents(spark, []), benchmark_df, ContaminationRules(width=4)
        ).count()
        == 0
    )


def test_flags_exactly_the_contaminated_sample_documents(spark, sample):
    items = [item["text"] for item in read_sample_rows(sample, "benchmark")]
    docs = read_sample_rows(sample, "documents")
    expected = {
        doc["doc_id"]: any(item in doc["text"] for item in items) for doc in docs
    }
    result = collect_by_id(contamination_report(spark, sample))
    assert any(expected.values())
    assert {doc_id: row.contaminated for doc_id, row in result.items()} == expected
