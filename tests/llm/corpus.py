"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "no\xa0break space\x85here\x1c!",
    "İstanbul STRASSE ß é 日本語のテキスト。 🙂👩‍👩‍👧",
    "it's we'LL 12345 3.14 \x00 \x01 <|endoftext|> tail  \n\n  ",
    "x" * 5000,
)

# Column names that the operators use internally for intermediate results.
INTERNAL_COLUMN_NAMES = (
    "_address _data _digest _fields _group _keys _lines _listed _other_0 _place _plan _rank _report _salt _share _stays"
    " _tokens _verdict _winner _words at count fingerprint i key line messages piece range shingles stack tilt value"
).split()


def prose(seed: int, words: int) -> str:
    """Generate sentences of random words with almost no repeated n-grams."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(2, 8)))
        for _ in range(words)
    ]
    return " ".join(
        word + "." * (index % 9 == 8 or index == words - 1)
        for index, word in enumerate(tokens)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", f"src{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each internal column name and one with a dotted name, each set to its own name."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, "odd.name"))
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.collect()
    assert rows and all(
        row[name] == name
        for row in rows
        for name in (*INTERNAL_COLUMN_NAMES, "odd.name")
    )
