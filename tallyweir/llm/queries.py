"""Predefined ``(spark, data_dir) -> DataFrame`` queries that each run one operator on a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm import recipes
from tallyweir.llm.html_extraction import extract_main_text, train_block_classifier
from tallyweir.llm.labelled_pages import generate_labelled_pages
from tallyweir.llm.licenses import LICENSE_NOTICES, scan_licenses
from tallyweir.llm.markov import train_randomness_model
from tallyweir.llm.mixing import sample_mixture
from tallyweir.llm.near_duplicates import cluster_near_duplicates
from tallyweir.llm.quality_classifier import score_quality, train_quality_classifier
from tallyweir.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tallyweir.llm.secret_samples import build_training_samples
from tallyweir.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tallyweir.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES
from tallyweir.llm.token_store import TokenStore, write_token_store
from tallyweir.llm.tokenization import token_count
from tallyweir.llm.vector_codes import encode_vectors, is_finite, train_codebooks
from tallyweir.operators.groups import with_group_aggregates
from tallyweir.workspace import materialize, new_scratch_path

# Phrases whose exact matches are counted in the license report.
_BASE_PHRASES = [notice.phrase for notice in LICENSE_NOTICES[:3]]


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping navigation, ads, comments and markup."""
    classifier = train_block_classifier(generate_labelled_pages(spark))
    return extract_main_text(PAGES.load(spark, data_dir), classifier).drop("html")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the pattern matches, and all spans.

    A pattern's span covers the full match, so the span of an assignment includes the keyword.
    """
    docs = DOCUMENTS.load(spark, data_dir)
    model = train_randomness_model(build_training_samples(docs))
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return scan_secrets(docs, model, with_lead=True).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece when packed into 2,048-token sequences."""
    return recipes.build_packing_plan(DOCUMENTS.load(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read each one back through the store's index."""
    docs = DOCUMENTS.load(spark, data_dir)
    location = new_scratch_path(spark, "tokens")
    write_token_store(docs, location, recipes.storage_vocabulary())
    fetched_df = TokenStore.open(spark, location).fetch(docs)
    return fetched_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return cluster_near_duplicates(DOCUMENTS.load(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture by domain, language and source, with one row per document occurrence."""
    token_counts_df = DOCUMENTS.load(spark, data_dir).select(
        "doc_id",
        recipes.source_to_domain("source").alias("domain"),
        "lang",
        "source",
        token_count("text", recipes.training_vocabulary()).alias("n_tokens"),
    )
    return sample_mixture(
        materialize(token_counts_df, "token-counts"),
        recipes.MULTI_EPOCH_MIXTURE,
        "n_tokens",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed and learned quality rules."""
    docs = DOCUMENTS.load(spark, data_dir)
    rules = learn_quality_rules(docs, recipes.load_training_labels(spark, data_dir))
    return apply_quality_rules(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rule",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = DOCUMENTS.load(spark, data_dir)
    model = train_quality_classifier(
        docs, recipes.load_training_labels(spark, data_dir)
    )
    return score_quality(docs, model).select(
        "doc_id",
        recipes.is_held_out().alias("held_out"),
        "score",
        "predicted",
        "key_passage",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license notices: exact matches of the base phrases, and all spans."""
    base_matches = F.filter(
        "notices", lambda m: (m["edits"] == 0) & m["phrase"].isin(_BASE_PHRASES)
    )
    spans = F.transform(
        "notices",
        lambda m: F.concat_ws(":", m["label"], m["start"], m["end"], m["edits"]),
    )
    return scan_licenses(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        F.array_join(spans, ",").alias("spans"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each finite embedding to four bytes, with its error and its label's total error."""
    vectors_df = EMBEDDINGS.load(spark, data_dir).where(is_finite("embedding"))
    codebooks = train_codebooks(vectors_df)
    codes_df = materialize(
        encode_vectors(vectors_df, codebooks).drop("embedding"), "codes"
    )
    # Wrap the label in a struct so that null labels compare equal.
    codes_df = codes_df.withColumn("label", F.struct("label"))
    codes_df = with_group_aggregates(
        codes_df, ["label"], "vec_id", label_error=(F.try_sum, "error")
    )
    return codes_df.select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
