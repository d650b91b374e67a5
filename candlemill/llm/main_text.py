"""Main-text extraction from web pages by classifying flat text blocks with a decision tree.

Python is only used to parse a page into blocks. Neighbour features, tree evaluation and the
concatenation of retained blocks are column expressions that need no shuffle. Training and inference
use the same feature expressions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from candlemill.llm.columns import bind_once, sanitized_text
from candlemill.llm.decision_tree import Split, apply_tree, fit_tree
from candlemill.llm.html_blocks import BLOCK_FIELDS, page_blocks
from candlemill.llm.labelled_pages import MAIN_CONTENT_MARKER, build_labelled_pages
from candlemill.llm.tables import literal_table
from candlemill.llm.words import iter_slices

_BLOCK_FEATURES = (
    "furniture",
    "zone",
    "link_density",
    "words",
    "is_title",
    "is_paragraph",
)
_NEIGHBOUR_FEATURES = ("zone", "link_density", "words")


def extract_text_blocks(html: Column) -> Column:
    """Parse a full, non-null HTML page into text blocks; see ``html_blocks.page_blocks``."""
    spark_type = DataType.fromDDL(f"array<struct<{BLOCK_FIELDS}>>")
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def parse_pages(pages: pa.Array) -> pa.Array:
        parsed_chunks = (
            map(page_blocks, pages[chunk].to_pylist()) for chunk in iter_slices(pages)
        )
        return pa.concat_arrays(
            [pa.array(list(blocks), arrow_type) for blocks in parsed_chunks]
        )

    return parse_pages(html)


def label_blocks(marked_pages: DataFrame) -> DataFrame:
    """Return one row per block of ``html``, with its features and ``is_main`` label.

    A block is labelled as main text if it starts with ``MAIN_CONTENT_MARKER``.
    """

    def build_examples(blocks: Column) -> Column:
        def build_example(block: Column, idx: Column) -> Column:
            features = (
                value.alias(name)
                for name, value in _build_features(blocks, idx).items()
            )
            return F.struct(
                *features,
                block["text"].startswith(MAIN_CONTENT_MARKER).alias("is_main"),
            )

        return F.transform(blocks, build_example)

    return marked_pages.select(
        F.inline(bind_once(extract_text_blocks(sanitized_text("html")), build_examples))
    )


def load_built_in_examples(spark: SparkSession) -> DataFrame:
    """Return the labelled blocks of the library's built-in training pages."""
    pages = literal_table(
        spark, ({"html": html} for html in build_labelled_pages()), "html: string"
    )
    return label_blocks(pages)


def train_block_tree(
    labelled_blocks: DataFrame, max_depth: int = 9, max_rows: int = 100_000
) -> Split | bool:
    """Fit a decision tree on a sample of at most ``max_rows`` labelled blocks.

    With no training rows, the tree keeps every block.
    """
    feature_names = [name for name in labelled_blocks.columns if name != "is_main"]
    examples = labelled_blocks.select(*feature_names, "is_main").dropna()
    sample = examples.orderBy(F.xxhash64(*examples.columns)).take(max_rows)
    matrix = np.array(sample, float).reshape(-1, len(examples.columns))
    return fit_tree(matrix[:, :-1], matrix[:, -1] == 1, feature_names, max_depth)


def extract_main_text(
    pages: DataFrame, tree: Split | bool, separator: str = "\n"
) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as main text, in page order.

    Character references are decoded and whitespace within a block is collapsed. Null pages and
    pages without main text yield an empty string. Missing end tags are tolerated. Rows are
    processed independently, and empty input produces empty output. Long pages are parsed in full,
    in linear time and memory.
    """

    def concat_main_blocks(blocks: Column) -> Column:
        main_blocks = F.filter(
            blocks, lambda _, idx: apply_tree(tree, _build_features(blocks, idx))
        )
        return F.array_join(main_blocks["text"], separator)

    return pages.withColumn(
        "text",
        bind_once(extract_text_blocks(sanitized_text("html")), concat_main_blocks),
    )


def _build_features(blocks: Column, idx: Column) -> dict[str, Column]:
    """Return the features of a block and its neighbours, zero-padded at the page boundaries."""
    neighbour_features = {
        f"{side}_{name}": F.coalesce(F.get(blocks, idx + offset)[name], F.lit(0))
        for name in _NEIGHBOUR_FEATURES
        for side, offset in (("previous", -1), ("next", 1))
    }
    return {name: blocks[idx][name] for name in _BLOCK_FEATURES} | neighbour_features
