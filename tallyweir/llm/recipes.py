"""Configuration shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm.mixing import MixtureLevel, MixtureConfig
from tallyweir.llm.packing import split_into_pieces, pack_pieces
from tallyweir.llm.tables import LABELS
from tallyweir.llm.tokenization import Vocabulary

# Sources by domain. Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "news": ("src10", "src11", "src12", "src13"),
    "reference": ("src14", "src15", "src16"),
    "books": ("src17", "src18", "src19"),
}
MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 45, "news": 20, "reference": 20, "books": 15}),
    MixtureLevel("lang", {"en": 55, "de": 15, "fr": 15, "es": 15}, otherwise=5),
    MixtureLevel("source"),
)
# Target the full corpus token count, upsampling scarce sources for up to four epochs.
MULTI_EPOCH_MIXTURE = MixtureConfig(MIXTURE_LEVELS, share=1.0, max_epochs=4)
# Target 80% of the corpus, using each document at most once.
SINGLE_EPOCH_MIXTURE = MixtureConfig(MIXTURE_LEVELS, share=0.8, max_epochs=1)


def source_to_domain(source: str) -> Column:
    domain = F.when(F.lit(False), "")
    for name, sources in DOMAIN_SOURCES.items():
        domain = domain.when(F.col(source).isin(*sources), name)
    return domain.otherwise("web")


def training_vocabulary() -> Vocabulary:
    """Return the vocabulary used for mixture token counts and sequence packing."""
    return Vocabulary.named("word_bpe_49k.json", end_id=0)


def storage_vocabulary() -> Vocabulary:
    """Return the lossless byte-level vocabulary used for token stores."""
    return Vocabulary.named("byte_bpe_50k.json", end_id=2)


def is_held_out(key: str = "doc_id") -> Column:
    """Flag a deterministic 20% holdout of documents whose labels are never used for training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return LABELS.load(spark, data_dir).where(~is_held_out())


def build_packing_plan(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return each piece's packed position and token id checksum, plus the ids if ``with_ids``."""
    pieces = split_into_pieces(docs, training_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces if with_ids else pieces.drop("ids"))
