"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` applied to the full output of the
previous stage. All but the last return the ``documents`` schema. Null texts are treated as empty,
empty input produces empty output, and columns outside the ``documents`` schema are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm import recipes
from tallyweir.llm.markov import train_randomness_model
from tallyweir.llm.mixing import sample_mixture
from tallyweir.llm.near_duplicates import drop_near_duplicates
from tallyweir.llm.quality_classifier import filter_by_quality, train_quality_classifier
from tallyweir.llm.secret_samples import build_training_samples
from tallyweir.llm.secret_scan import redact_secrets
from tallyweir.llm.tables import DOCUMENTS
from tallyweir.llm.tokenization import token_count
from tallyweir.workspace import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``; keep all if there are no labels.

    Every passage is scored, regardless of document length. The score threshold is inclusive.
    """
    model = train_quality_classifier(docs, recipes.load_training_labels(spark, sf_dir))
    return filter_by_quality(docs.select(COLUMNS), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows with the lowest id in each near-duplicate cluster, plus rows with a null id.

    Documents are compared on their full text. The similarity threshold is inclusive.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No rows are dropped.

    Overlapping or adjacent secrets share one placeholder. Runtime is linear in the text length.
    """
    redacted_df = redact_secrets(
        docs.select(COLUMNS), train_randomness_model(build_training_samples(docs))
    )
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens according to the domain, language and source weights.

    Documents are never repeated or truncated, regardless of length. A null language or source forms
    its own group, and rows with the same source and id are sampled together.
    """
    docs_with_domain = docs.select(
        *COLUMNS, recipes.source_to_domain("source").alias("domain")
    )
    num_tokens = token_count("text", recipes.training_vocabulary())
    return sample_mixture(
        docs_with_domain, recipes.SINGLE_EPOCH_MIXTURE, num_tokens
    ).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 2,048-token sequence.

    Longer texts are split into several chunks. Length ties are broken by a hash of id and chunk.
    ``packing.assemble_sequences`` combines the result into one row per sequence.
    """
    return recipes.build_packing_plan(docs, with_ids=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
