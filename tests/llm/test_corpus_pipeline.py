from collections import Counter

import pytest

import corpus_pipeline
from candlemill.llm.curation import read_corpus_table
from candlemill.llm.tables import persist_table
from tests.llm.corpora import (
    DOCUMENT_TYPES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.llm.test_jaccard import reference_duplicate_groups


def run_stages(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = persist_table(
            stage(
                spark,
                with_conflicting_columns(docs, "margin", "contaminated", "size"),
                data_dir,
            )
        )
        results.append(docs.collect())
        if stage is not corpus_pipeline.write_token_files:
            assert docs.columns == list(DOCUMENT_TYPES)
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_stage_processes_full_output_of_previous_stage(spark, sample, tmp_path):
    docs = read_corpus_table(spark, sample, "documents")
    filtered, deduplicated, decontaminated, mixed, index = run_stages(
        spark, docs, sample
    )

    labels = read_sample_rows(sample, "labels")
    retained_ids = ids(filtered)
    assert sum(
        (row["doc_id"] in retained_ids) == row["quality"] for row in labels
    ) > 0.98 * len(labels)

    duplicate_groups = reference_duplicate_groups(
        [row.doc_id for row in filtered], [row.text for row in filtered], 5, 80
    )
    assert ids(deduplicated) == Counter(
        {component for _, _, component, _ in duplicate_groups}
    )

    items = [item["text"] for item in read_sample_rows(sample, "benchmark")]
    assert ids(decontaminated) == ids(
        row for row in deduplicated if not any(item in row.text for item in items)
    )
    assert len(filtered) > len(deduplicated) > len(decontaminated)

    assert set(mixed) < set(decontaminated) and 1 < max(ids(mixed).values()) <= 3
    sources = sorted({row.source for row in decontaminated})
    words_by_weight = Counter()
    for row in mixed:
        words_by_weight[sources.index(row.source) % 3 + 1] += len(words(row.text))
    assert words_by_weight[2] / words_by_weight[1] == pytest.approx(2, rel=0.1)

    assert ids(index) == ids(mixed)
    pipeline_index = (
        corpus_pipeline.run(spark, sample, str(tmp_path / "tokens"))
        .drop("shard")
        .collect()
    )
    assert sorted(pipeline_index) == sorted(
        (r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in index
    )
    assert list((tmp_path / "tokens").glob("*.tokens"))
    source_by_id = {row.doc_id: row.source for row in mixed}
    tokens_by_source = Counter()
    tokens_read = Counter()
    for row in index:
        tokens_by_source[source_by_id[row.doc_id]] += row.n_tokens
    chunks = sorted(
        spark.read.parquet(str(tmp_path / "tokens/reading_order")).collect()
    )
    for chunk in chunks:
        tokens_read[chunk.source] += chunk.length
        expected_tokens = (
            tokens_read.total()
            * tokens_by_source[chunk.source]
            / tokens_by_source.total()
        )
        assert abs(tokens_read[chunk.source] - expected_tokens) < 2 * 256
    assert tokens_read == tokens_by_source


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, sample, name, stage):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        generate_text(2, 80),
        generate_text(2, 80),
    ]
    docs = documents(spark, texts, [None, None, 1, 1, 2, 3, 4, 5, 6, 6])
    retained_ids = ids(stage(spark, docs, sample).collect())
    if name == "quality_classifier":
        assert retained_ids[6] in (0, 2) and retained_ids <= ids(docs.collect())
    else:
        dropped_ids = {
            "ngram_jaccard_join": [6],
            "source_mixing": [None, None, 1, 4],
        }.get(name, [])
        assert retained_ids == ids(docs.collect()) - Counter(dropped_ids)


def test_empty_input_produces_empty_output(spark, sample):
    assert run_stages(spark, documents(spark, []), sample) == [[]] * 5
