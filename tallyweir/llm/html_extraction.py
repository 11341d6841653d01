"""Extract the main text of web pages by classifying their text blocks with a decision tree.

Each block is classified by its own word count and link density and by those of its two adjacent
blocks and its siblings. Markup is only an additional signal, and the training data includes
misleading markup. See Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using
shallow text features", 2010. Python only parses the HTML and computes block statistics; Spark
applies the tree and concatenates the text.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.decision_tree import Tree, tree_to_column, fit_decision_tree
from tallyweir.llm.html_blocks import Block, split_blocks
from tallyweir.llm.texts import map_texts

_TYPES = {
    str: ("string", pa.string()),
    int: ("bigint", pa.int64()),
    float: ("double", pa.float64()),
    bool: ("boolean", pa.bool_()),
}


def extract_text_blocks(html: Column | str) -> Column:
    """Parse HTML into an array of :class:`Block`. Null or empty input gives an empty array."""
    field_types = {
        name: _TYPES[python_type] for name, python_type in Block.__annotations__.items()
    }
    arrow_type = pa.list_(
        pa.struct({name: types[1] for name, types in field_types.items()})
    )
    fields_ddl = ", ".join(f"{name}: {types[0]}" for name, types in field_types.items())
    return map_texts(
        lambda pages: pa.array(
            [split_blocks(page) for page in pages.to_pylist()], arrow_type
        ),
        f"array<struct<{fields_ddl}>>",
        html,
    )


def train_block_classifier(labelled_df: DataFrame, max_blocks: int = 100_000) -> Tree:
    """Train a tree on ``(html, main_text)`` rows to predict which blocks are lines of main text.

    Features are computed in Spark, and at most ``max_blocks`` examples are collected to the driver.
    Rows with a null ``main_text`` are ignored; if no rows remain, the tree keeps every block.
    """
    pages_df = labelled_df.where("main_text IS NOT NULL").select(
        F.split("main_text", "\n").alias("lines"),
        extract_text_blocks("html").alias("blocks"),
    )

    def build_example(block: Column, idx: Column) -> Column:
        features = _block_features(F.col("blocks"), block, idx)
        is_main = F.array_contains("lines", block["text"]).alias("is_main")
        return F.struct(
            is_main, *[value.alias(name) for name, value in features.items()]
        )

    examples_df = pages_df.select(F.inline(F.transform("blocks", build_example)))
    sample_table = (
        examples_df.orderBy(F.xxhash64(*examples_df.columns))
        .limit(max_blocks)
        .toArrow()
    )
    features = {name: sample_table[name].to_numpy() for name in examples_df.columns[1:]}
    return fit_decision_tree(features, sample_table["is_main"].to_numpy().astype(bool))


def extract_main_text(
    pages_df: DataFrame, tree: Tree, html_col: str = "html"
) -> DataFrame:
    """Add ``text`` (main-content blocks in document order, newline-separated) and ``n_chars``.

    Malformed HTML is parsed on a best-effort basis. Null pages and pages with no main-content
    blocks produce an empty string.
    """
    blocks = extract_text_blocks(html_col)
    main_blocks = F.filter(
        F.col("blocks"),
        lambda block, idx: tree_to_column(
            tree, _block_features(F.col("blocks"), block, idx)
        ),
    )
    passthrough_cols = [
        name for name in pages_df.columns if name not in ("text", "n_chars")
    ]
    return (
        pages_df.select(
            F.struct(*passthrough_cols).alias("row"), blocks.alias("blocks")
        )
        .select("row", F.array_join(main_blocks["text"], "\n").alias("text"))
        .select("row.*", "text", F.length("text").cast("bigint").alias("n_chars"))
    )


def _block_features(blocks: Column, block: Column, idx: Column) -> dict[str, Column]:
    """Return a block's numeric feature columns. Features of a missing neighbour default to zero."""
    features = {name: block[name].cast("double") for name in Block._fields[1:]}
    for prefix, neighbour in (
        ("previous", F.get(blocks, idx - 1)),
        ("next", F.get(blocks, idx + 1)),
    ):
        for name in ("words", "link_density", "sibling_share"):
            features[f"{prefix}_{name}"] = F.coalesce(
                neighbour[name].cast("double"), F.lit(0.0)
            )
    return features
