"""Build a cleaned, deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except
the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tallyhouse.llm.bpe import encode_texts
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.mixing import sample_mix
from tallyhouse.llm.quality import clean_documents
from tallyhouse.llm.recipe import BYTE_RANKS, EXACT_DEDUP_EXPRS, MIX, read_table
from tallyhouse.llm.vocabulary import get_tokenizer_path
from tallyhouse.sources.folders import new_scratch_folder


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules, including documents with null text."""
    return clean_documents(docs).withColumn("n_chars", length("text").cast("bigint"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs, **EXACT_DEDUP_EXPRS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents match at a Jaccard threshold of 0.8 over five-word shingles. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, preserving ids. Null counts as its own source."""
    return sample_mix(docs, MIX)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded_df = encode_texts(docs, get_tokenizer_path(BYTE_RANKS))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", clean),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to ``out_dir/<stage name>`` and read back by the next stage.
    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = out_dir or new_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
