import zlib

import pytest
import regex
import zstandard

from candlemill.llm.language import identify_language, train_dictionaries
from candlemill.llm.queries import document_languages
from candlemill.llm.tables import balanced_sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)

ENGLISH = "the weather in the north was cold and the children stayed with their friends"
GERMAN = "das wetter im norden war kalt und die kinder blieben bei ihren freunden"
JAPANESE = "北の天気は寒くて、子供たちは友達の家にいました。"
LETTERS_PATTERN = r"[\p{L}\p{M}]+"


@pytest.fixture(scope="module")
def dictionaries(spark):
    texts = [ENGLISH, ENGLISH, GERMAN, JAPANESE, "1234", GERMAN]
    return train_dictionaries(
        documents(spark, texts, lang=["en", "en", "de", "ja", "xx", None])
    )


def test_identifies_language_of_held_out_documents(spark, sample):
    result = collect_by_id(document_languages(spark, sample))
    docs = read_sample_rows(sample, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        i for i, row in result.items() if row.held_out
    }
    num_correct = sum(
        result[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    )
    assert num_correct / len(held_out) > 0.98
    assert len(result) == len(docs) and all(
        0 <= row.score <= 1 for row in result.values()
    )


def compressed_size(text, dict_bytes):
    data = f" {' '.join(regex.findall(LETTERS_PATTERN, text))} ".lower().encode()
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=2048, dict_size=len(dict_bytes), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return sum(
        len(compressor.compress(data[i : i + 2048])) for i in range(0, len(data), 2048)
    )


def test_predictions_match_per_text_compression_reference(spark, dictionaries):
    mixed = [f"{ENGLISH[:split]}, {GERMAN[split:]}" for split in range(0, 70, 5)]
    texts = [*EDGE_CASE_TEXTS, *mixed, JAPANESE, f"{ENGLISH}\n" * 300 + GERMAN * 200]
    for row in identify_language(documents(spark, texts), dictionaries).collect():
        if not regex.search(r"\p{L}", row.text or ""):
            assert (row.detected_lang, row.margin, row.score) == ("und", 0, 0)
            continue
        sizes = {
            lang: compressed_size(row.text, dict_bytes)
            for lang, dict_bytes in dictionaries.items()
        }
        best, second_best, _ = sorted(sizes, key=sizes.get)
        margin = 1 - sizes[best] / sizes[second_best]
        score = 1 / sum(2.0 ** (sizes[best] - size) for size in sizes.values())
        assert (row.best_lang, row.detected_lang) == (
            best,
            best if margin >= 0.02 else "und",
        )
        assert (row.margin, row.score) == pytest.approx((margin, score))


def test_training_skips_languages_without_letters_and_orders_by_frequency(dictionaries):
    assert list(dictionaries) == ["en", "de", "ja"]


def test_handles_edge_case_texts_and_low_margins(spark, dictionaries):
    mostly_german = f"{ENGLISH} " * 4000 + f"{GERMAN} " * 10_000
    texts = [
        None,
        "",
        "12 + 3 \u0301",
        "q",
        GERMAN.upper(),
        "子供たちは友達の家にいました",
        mostly_german,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "Score", "margin")
    result = collect_by_id(identify_language(docs, dictionaries))
    for doc_id in range(3):
        assert (result[doc_id].best_lang, result[doc_id].score) == ("und", 0)
    assert (result[3].best_lang, result[3].detected_lang, result[3].margin) == (
        "en",
        "und",
        0,
    )
    assert result[3].score == pytest.approx(1 / 3)
    assert [result[i].detected_lang for i in (4, 5)] == ["de", "ja"]
    assert result[6].best_lang == "de" and result[6]["_guess0"] == "mine"


def test_handles_empty_input_and_zero_or_one_dictionary(spark, dictionaries):
    assert train_dictionaries(documents(spark, [])) == {}
    untrained_df = identify_language(
        documents(spark, [ENGLISH] * 2, ids=[None, None]), {}
    )
    assert [row.detected_lang for row in untrained_df.collect()] == ["und", "und"]
    assert identify_language(documents(spark, []), dictionaries).count() == 0
    prediction = identify_language(
        documents(spark, [GERMAN]), {"en": dictionaries["en"]}
    ).first()
    assert (prediction.best_lang, prediction.margin, prediction.score) == ("en", 1, 1)


def test_balanced_sample_downsamples_majority_and_keeps_all_minority_rows(spark):
    docs = documents(spark, ["a"] * 2003, lang=["en"] * 2000 + ["is"] * 3)
    counts = dict(balanced_sample(docs, "lang", 100).groupBy("lang").count().collect())
    assert counts["is"] == 3 and 60 < counts["en"] < 140
