"""Compression-based language identification.

Each language gets a zstandard raw-content dictionary of its most frequent words. A text is
compressed with every dictionary and assigned the language that gives the smallest output.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.columns import sanitized_text
from candlemill.llm.tables import balanced_sample, unique_column_name

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER_CLASSES = r"\p{L}\p{M}"
# In a larger frame, matches within the text would displace dictionary matches, so only the start
# of the text would affect the result.
_FRAME_BYTES = 2048
_PREDICTION_SCHEMA = "best_lang string, margin double, score double"


def train_dictionaries(
    labelled_docs: DataFrame,
    documents_per_language: int = 1000,
    dictionary_bytes: int = 64 * 1024,
) -> dict[str, bytes]:
    """Build a compression dictionary for each non-null ``lang``, most frequent language first.

    Words are counted in a sample of about ``documents_per_language`` full texts. A language is
    skipped if its sample contains no letters.
    """
    docs = labelled_docs.select("doc_id", "lang", sanitized_text().alias("text"))
    sample = balanced_sample(docs, "lang", documents_per_language).repartition("doc_id")
    # Cap the word length, or a whole sentence would become one word in scripts without spaces.
    words = F.regexp_extract_all(
        F.lower("text"), F.lit(f"[{_LETTER_CLASSES}]{{1,24}}"), 0
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    entries = (
        sample.select(
            "lang", "population", F.explode(F.array_distinct(words)).alias("word")
        )
        .groupBy("lang", "population", "word")
        .count()
        .withColumn(
            "bytes_so_far", F.sum(F.octet_length("word") + 1).over(frequency_window)
        )
        .filter(F.col("bytes_so_far") <= dictionary_bytes)
    )
    # Matches near the end of a dictionary are cheapest to encode, so put frequent words last.
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("bytes_so_far", "word")), asc=False
    )
    languages = (
        entries.groupBy("lang", "population")
        .agg(F.array_join(sorted_entries["word"], " ").alias("content"))
        .orderBy(F.desc("population"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; it does not hold languages"
        )
    return {row.lang: f" {row.content} ".encode() for row in languages}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add language prediction columns based on each document's full text.

    - ``best_lang``: the language with the smallest compressed size. Ties use dictionary order.
    - ``margin``: the fraction of bytes saved relative to the runner-up; 1 if there is none.
    - ``score``: the best language's normalised weight, where each extra byte halves a weight.
    - ``detected_lang``: ``best_lang``, or ``und`` if the margin is below ``min_margin``.

    If a text has no letters or there are no dictionaries, the result is ``und`` with zero margin
    and score. Empty input produces empty output. Long texts are not truncated: they are compressed
    frame by frame, once per language.
    """
    temp_col = unique_column_name(docs, "guess")
    prediction = F.col(temp_col)
    detected_lang = F.when(
        prediction["margin"] >= min_margin, prediction["best_lang"]
    ).otherwise(UNDETERMINED)
    output_columns = {
        field: prediction[field] for field in ("best_lang", "margin", "score")
    }
    predicted_docs = docs.withColumn(
        temp_col,
        _predict_language(_normalize_text(sanitized_text()), dict(dictionaries)),
    )
    return predicted_docs.withColumns(
        {**output_columns, "detected_lang": detected_lang}
    ).drop(temp_col)


def _normalize_text(text: Column) -> Column:
    """Lowercase and space-delimit words to match the dictionaries; empty if there is no letter."""
    delimited_text = F.regexp_replace(
        F.concat(F.lit(" "), text, F.lit(" ")), f"[^{_LETTER_CLASSES}]+", " "
    )
    return (
        F.when(text.rlike(r"\p{L}"), F.lower(delimited_text))
        .otherwise("")
        .cast("binary")
    )


def _predict_language(
    normalized_text: Column, dictionaries: dict[str, bytes]
) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(content) for content in dictionaries.values()]
        for batch in batches:
            sizes = np.full((len(batch), max(len(compressors), 2)), np.inf)
            for row, scalar in enumerate(batch):
                if text := scalar.as_py():
                    sizes[row, : len(compressors)] = [
                        _compressed_size(text, compressor) for compressor in compressors
                    ]
            yield _select_best_language(sizes, list(dictionaries))

    return predict_batches(normalized_text)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Lower compression levels do not search the dictionary thoroughly enough to find short words.
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=_FRAME_BYTES, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    starts = range(0, len(text), _FRAME_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _FRAME_BYTES])) for start in starts
    )


def _select_best_language(sizes: np.ndarray, languages: list[str]) -> pa.StructArray:
    """Predict from a texts-by-languages matrix of compressed sizes (``inf`` if not compressed)."""
    is_scored = np.isfinite(sizes[:, 0])
    sorted_sizes = np.sort(sizes[is_scored], axis=1)
    margin, score = np.zeros((2, len(sizes)))
    margin[is_scored] = 1 - sorted_sizes[:, 0] / sorted_sizes[:, 1]
    score[is_scored] = 1 / np.exp2(sorted_sizes[:, :1] - sorted_sizes).sum(axis=1)
    best_indices = np.where(is_scored, sizes.argmin(axis=1), len(languages))
    best_langs = pa.array([*languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays(
        [best_langs, margin, score], ["best_lang", "margin", "score"]
    )
