"""Input table definitions for a corpus."""

from tallyweir.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

# Raw crawled web pages.
PAGES = InputTable("pages", "page_id bigint, url string, html string")

# Binary (0 or 1) labels for a subset of the documents.
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")

# One vector per row, with a class label that multiple rows may share.
EMBEDDINGS = InputTable(
    "embeddings", "vec_id bigint, embedding array<float>, label int"
)

# One row per turn of a completed conversation.
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
