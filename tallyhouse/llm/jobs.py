"""Jobs that run each operator over a full corpus table, using the corpus build settings.

The data directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet``
(page_id, url, html) and ``conversations.parquet`` (conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.expressions import literal, named
from tallyhouse.llm.bpe import round_trip_texts
from tallyhouse.llm.chat import build_speaker_examples
from tallyhouse.llm.exact_dedup import mark_exact_duplicates
from tallyhouse.llm.html_text import extract_main_text
from tallyhouse.llm.jaccard import Similarity, jaccard_components
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.recipe import (
    BYTE_RANKS,
    END_ID,
    EXACT_DEDUP_EXPRS,
    MIX,
    URL_RULES,
    WORD_TOKENIZER,
    read_table,
)
from tallyhouse.llm.token_output import read_documents, write_sequences
from tallyhouse.llm.urls import apply_url_rules
from tallyhouse.llm.vocabulary import get_tokenizer_path
from tallyhouse.sources.folders import new_scratch_folder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` third of the documents from training."""
    held_out = "coalesce(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 = 1, false)"
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", *named(held_out=held_out)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an example from each participant's perspective of every conversation, with the spans to train on."""
    return build_speaker_examples(read_table(spark, data_dir, "conversations"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and mark the longest in each group as kept."""
    digest = named(text_sha256=f"sha2({EXACT_DEDUP_EXPRS['content']}, 256)")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", *digest)
    return mark_exact_duplicates(docs, **EXACT_DEDUP_EXPRS).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, lines removed per rule, and whether it passes the filters."""
    return assess_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text", "clean_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", *named(n_chars="CAST(length(text) AS BIGINT)")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at Jaccard similarity >= 0.9 over three-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), Similarity(words=3, threshold=0.9)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to byte-level tokens, decode it, and return digests of the tokens and decoded text."""
    docs = round_trip_texts(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_RANKS, tokenizer_dir),
    )
    digests = named(
        ids_sha256="sha2(token_bytes, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return docs.select(
        "doc_id", *named(n_tokens="octet_length(token_bytes) DIV 4"), *digests
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), MIX).withColumn(
        "taken", expr("size * copies")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the URL rules allow or block each web page, along with the matching rule."""
    values_sql = ", ".join(f"({', '.join(map(literal, rule))})" for rule in URL_RULES)
    rules = spark.sql(f"VALUES {values_sql} AS rules(verdict, host, path)")
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token sequences, then read them back and return each one's offset and checksum."""
    folder = out_dir or new_scratch_folder(spark)
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_sequences(
        read_table(spark, data_dir, "documents"), folder, tokenizer_path, end_id=END_ID
    )
    validation_cols = named(
        n_tokens="octet_length(token_ids) DIV 4", ids_crc32="crc32(token_ids)"
    )
    return read_documents(spark, folder, as_bytes=True).select(
        "doc_id", "start", *validation_cols
    )
