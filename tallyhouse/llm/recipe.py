"""Corpus build settings shared by the standalone jobs and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tallyhouse.functions.expressions import named
from tallyhouse.llm.columns import text_or_empty, remove_whitespace
from tallyhouse.llm.mixing import MixConfig
from tallyhouse.llm.numbering import add_group_positions

# Texts that differ only in whitespace are duplicates. Keep the longest, as it preserves the most formatting.
EXACT_DEDUP_EXPRS = {
    "content": remove_whitespace(text_or_empty("text")),
    "rank": f"-length({text_or_empty('text')})",
}

WEIGHT_CYCLE = (3, 1, 2)

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Assign the ``WEIGHT_CYCLE`` weights round-robin to the sources, ordered by name with nulls last."""
    ordered = add_group_positions(sources, [], [asc_nulls_last("source")])
    return ordered.select(
        "*", *named(weight=f"array{WEIGHT_CYCLE}[position % {len(WEIGHT_CYCLE)}]")
    ).drop("position")


# The mix is 1.5 times the size of the corpus, with at most two copies of each document.
MIX = MixConfig(cycling_weights, total_share=1.5, max_copies=2)
