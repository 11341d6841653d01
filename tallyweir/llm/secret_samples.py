"""Labelled training strings for the randomness model, built in Spark. None is a real secret."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm.sampling import sample_by_key
from tallyweir.llm.texts import sanitize_text

# Words that are common in variable names, file names and URLs.
_NAME_PARTS = """
    get set add new is has to from by of on for with create update delete remove find load save read
    write open close start stop init parse build check handle send request response user account
    session client server service config settings default value key name type index count size
    length list map array string number object file path folder data table query result error
    exception message event status state manager factory provider controller context model view
    page image button window layout style content header source target input output stream buffer
    cache queue thread task job worker connection timeout interval max min total current next first
    last item node element public private static abstract internal application library module
    package version test example com org www api http json xml html id url utf8 sha256 base64
    int32 x86 v1 v2 2024
""".split()


def generate_random_strings(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Generate positive samples: hashes encoded in the alphabets used by keys and tokens.

    Returns the columns ``string`` and ``is_random``.
    """
    return (
        spark.range(count, numPartitions=4)
        .selectExpr("id", "sha2(cast(id AS string), 384) AS hex")
        .selectExpr("id", "hex", "base64(unhex(hex)) AS b64")
        .selectExpr("*", "translate(b64, '+/', '') AS plain")
        .selectExpr(
            "left(elt(cast(id % 8 + 1 AS int), b64, plain, plain, translate(b64, '+/', '-_'), "
            "lower(plain), upper(plain), hex, upper(hex)), 40) AS string",
            "true AS is_random",
        )
    )


def generate_identifiers(spark: SparkSession, count: int = 24_000) -> DataFrame:
    """Generate negative samples: identifiers in common code, path and URL naming styles.

    Returns the columns ``string`` and ``is_random``.
    """
    name_parts = F.split(F.lit(" ".join(_NAME_PARTS)), " ")
    sampled_parts = [
        name_parts[F.pmod(F.xxhash64("id", F.lit(n)), F.lit(len(_NAME_PARTS)))]
        for n in range(4)
    ]
    return (
        spark.range(count, numPartitions=4)
        .select("id", F.concat_ws(" ", *sampled_parts).alias("words"))
        .selectExpr("*", "replace(initcap(words), ' ', '') AS camel")
        .selectExpr(
            "elt(cast(id % 8 + 1 AS int), camel, lower(left(camel, 1)) || substr(camel, 2), "
            "replace(words, ' ', '_'), upper(replace(words, ' ', '_')), replace(words, ' ', '-'), "
            "replace(words, ' ', '/'), lower(camel), "
            "replace(words, ' ', '_') || '_' || pmod(xxhash64(id), 10000)) AS string",
            "false AS is_random",
        )
    )


def generate_numbered_names(spark: SparkSession, count: int = 16_000) -> DataFrame:
    """Generate negative samples: dates, versions, ISBNs, UUIDs and names that contain them.

    Their digits look as random as those of a key; only the grouping distinguishes them.
    Returns the columns ``string`` and ``is_random``.
    """
    name_parts = F.split(F.lit(" ".join(_NAME_PARTS)), " ")
    word = name_parts[F.pmod(F.xxhash64("id"), F.lit(len(_NAME_PARTS)))]
    uuid_expr = (
        "regexp_replace(md5(string(id)), '(.{8})(.{4}).(...)(.{4})', '$1-$2-4$3-$4-')"
    )
    format_exprs = [
        "uuid",
        "uuid",
        "upper(uuid)",
        "word || '/' || uuid",
        "regexp_replace(digits, '(.)(..)(.{6})(.).*', 'ISBN-978-$1-$2-$3-$4')",
        "day || 'T' || clock || 'Z_' || word",
        "word || '_' || replace(day, '-') || '_' || replace(clock, '-')",
        "upper(word) || '-' || day || '-' || left(digits, 6)",
        "replace(day, '-', '/') || '/' || word || '-' || left(digits, 4)",
        "word || regexp_replace(digits, '(.)(..)(.).*', '-v$1-$2-$3-rc$1-x86_64')",
    ]
    return (
        spark.range(count, numPartitions=4)
        .withColumn("word", word)
        .selectExpr(
            "*",
            f"{uuid_expr} AS uuid",
            "string(date_from_unix_date(int(id) + 8000)) AS day",
        )
        .selectExpr("*", "lpad(pmod(xxhash64(id, 1), 10000000000), 10, '0') AS digits")
        .selectExpr(
            "*", "format_string('%02d-%02d-%02d', id % 23, id % 59, id % 53) AS clock"
        )
        .selectExpr(
            f"elt(int(id % {len(format_exprs)} + 1), {', '.join(format_exprs)}) AS string"
        )
        .withColumn("is_random", F.lit(False))
    )


def extract_corpus_words(
    docs: DataFrame, max_documents: int = 1000, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Extract the distinct words of at most ``max_documents`` texts as negative samples.

    These adapt the model to the languages of the corpus. A word qualifies if it is a standalone
    token, contains only letters, and is lowercase, capitalized or uppercase.
    Returns the columns ``string`` and ``is_random``.
    """
    pattern = r"(?<!\S)(?:[A-Z]?[a-z]{2,30}|[A-Z]{3,30})(?=[.,;:!?]*(?:\s|$))"
    sample_df = sample_by_key(docs, key, max_documents)
    words_df = sample_df.select(
        F.explode(F.regexp_extract_all(sanitize_text(text), F.lit(pattern), 0))
    )
    return words_df.distinct().toDF("string").withColumn("is_random", F.lit(False))


def build_training_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Return the union of the three synthetic sample sets and the corpus words."""
    spark = docs.sparkSession
    synthetic_df = (
        generate_random_strings(spark)
        .union(generate_identifiers(spark))
        .union(generate_numbered_names(spark))
    )
    return synthetic_df.union(extract_corpus_words(docs, max_documents))
