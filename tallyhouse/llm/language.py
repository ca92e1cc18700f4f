"""Language identification with a byte-level recurrent network, mean-pooled per document.

The network is trained on a bounded sample. Inference runs on full texts without a shuffle. Texts are split into
consecutive windows and processed in batches, so a long text needs no more memory than many short ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from tallyhouse.functions.expressions import identifier, literal, named
from tallyhouse.llm import gru
from tallyhouse.llm.batches import to_list_array, sizes_to_offsets, sliced_udf
from tallyhouse.llm.columns import with_struct_fields

UNDETERMINED = "und"
WINDOW_BYTES = 128

# Sized so that a batch's hidden states just fit in one CPU core's cache.
_WINDOWS_PER_BATCH = 512
_LETTER = literal(r"\p{L}")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample has at most ``max_rows`` excerpts of up to ``excerpt_bytes`` each."""

    max_rows: int = 8192
    excerpt_bytes: int = 1024
    units: int = 16
    steps: int = 200
    windows_per_step: int = 64
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: gru.Network


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on a class-balanced sample of the labelled rows whose text contains at least one letter.

    Sampling uses a hash of the text, so the model is independent of row order and partitioning, and duplicate
    texts count once. If no rows are eligible, the model has no languages.
    """
    labelled = docs.select(
        *named(
            label=f"CAST({identifier(label_column)} AS STRING)",
            text=identifier(text_column),
        )
    )
    sample = _sample_excerpts(labelled.filter("label IS NOT NULL"), config).collect()
    languages, labels = np.unique(
        np.array([row.label for row in sample], object), return_inverse=True
    )
    rng = np.random.default_rng(config.seed)
    network = gru.init_network(max(len(languages), 1), config.units, rng)
    if sample:
        windows, text_indices = gru.split_into_windows(
            [row.excerpt for row in sample], WINDOW_BYTES
        )
        batches = np.resize(
            rng.permutation(len(text_indices)), (config.steps, config.windows_per_step)
        )
        gru.train(
            network,
            [(windows[:, batch], labels[text_indices[batch]]) for batch in batches],
            config.learning_rate,
        )
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    with_spans: bool = False,
) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean probability over all bytes, and that mean as ``score``.

    ``with_spans`` also adds ``lang_spans``: the runs of bytes with the same most probable language, each with
    its ``start``, exclusive ``end`` and ``lang``. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with a score of 0 and no spans. Ties are broken alphabetically.
    """
    language_names = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        texts = texts.to_pylist()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        totals, labels = _score_texts(model.network, texts, with_spans)
        fields = {
            "lang_pred": language_names.take(
                np.where(sizes > 0, totals.argmax(axis=1), len(language_names) - 1)
            ),
            "score": pa.array(
                np.minimum(totals.max(axis=1) / np.maximum(sizes, 1), 1).round(5)
            ),
        }
        if with_spans:
            fields["lang_spans"] = _labels_to_spans(
                labels, sizes_to_offsets(sizes), language_names
            )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    spans_schema = (
        ", lang_spans array<struct<start: bigint, end: bigint, lang: string>>"
        if with_spans
        else ""
    )
    predict_udf = sliced_udf(
        docs.sparkSession,
        predict_batch,
        f"lang_pred string, score double{spans_schema}",
    )
    text = identifier(text_column)
    input_bytes = f"IF({bool(model.languages)} AND {text} RLIKE {_LETTER}, CAST({text} AS BINARY), X'')"
    return with_struct_fields(docs, predict_udf(expr(input_bytes)))


def _sample_excerpts(labelled: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample texts stratified by label, returning each label with an excerpt at a pseudorandom offset."""
    # The sample cannot have more labels than rows, which bounds the broadcast size.
    counts = (
        labelled.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(config.max_rows)
    )
    fractions = counts.select(
        "label", *named(share=f"{config.max_rows} / count(*) OVER () / count")
    )
    text_hash = f"pmod(xxhash64(text, {config.seed}), 1L << 52)"
    start = f"1 + CAST(pmod({text_hash}, greatest(octet_length(text) - {config.excerpt_bytes}, 0) + 1) AS INT)"
    return (
        labelled.join(broadcast(fractions), "label")
        .filter(f"{text_hash} < share * (1L << 52) AND text RLIKE {_LETTER}")
        .select(
            "label",
            *named(
                excerpt=f"substring(CAST(text AS BINARY), {start}, {config.excerpt_bytes})"
            ),
        )
        .distinct()
        .orderBy(xxhash64("excerpt"), "label")
        .limit(config.max_rows)
    )


def _score_texts(
    network: gru.Network, texts: list[bytes], with_labels: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's probabilities summed over its bytes and, optionally, the most probable label per byte."""
    windows, text_indices = gru.split_into_windows(texts, WINDOW_BYTES)
    totals = np.zeros((len(texts), len(network.bias)))
    labels = [np.zeros(0, np.int32)]
    for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        symbols = np.ascontiguousarray(windows[:, batch], np.intp)
        probabilities = gru.predict_positions(network, symbols)
        np.add.at(totals, text_indices[batch], probabilities.sum(axis=0).T)
        if with_labels:
            labels.append(
                probabilities.argmax(axis=1).astype(np.int32).T[symbols.T != gru.PAD]
            )
    return totals, np.concatenate(labels)


def _labels_to_spans(
    labels: np.ndarray, offsets: np.ndarray, language_names: pa.Array
) -> pa.ListArray:
    """Convert runs of equal ``labels`` to spans, with offsets relative to the start of each text."""
    boundaries = np.union1d(offsets, np.flatnonzero(np.diff(labels)) + 1)
    starts, ends = boundaries[:-1], boundaries[1:]
    text_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]
    fields = [
        starts - text_starts,
        ends - text_starts,
        language_names.take(labels[starts]),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end", "lang"]),
        np.searchsorted(starts, offsets),
    )
