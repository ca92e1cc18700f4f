"""Exact Jaccard similarity self-join over word shingles, using adaptive prefix filtering.

1. Deduplicate documents by shingle set, so exact duplicates add no further cost.
2. Prune sets whose prefix would contain only shingles unique to that set, since they cannot match. Sampling a range
   of the hash space proves this for most sets, far more cheaply than counting every shingle, with no false negatives.
3. Order the shingles of the remaining sets by frequency and choose a prefix for each set (``prefixes.py``).
4. Group equal-sized sets that differ only in their unique shingles, such as instances of a template, into a pattern.
   They have the same overlap with every other set, so only one representative (``model``) is compared.
5. Partition the representatives into blocks of bounded size, co-locating likely near-duplicates. The prefix index
   references blocks rather than sets, so a large group of near-duplicates is never expanded into all its pairs.
6. Send each representative to the blocks with enough prefix matches. Each block pair is compared within one task,
   which emits only link counts and a spanning forest. The forests are merged into connected components.

Shingles are compared by 64-bit hashes and sets by 128-bit hashes. Each step is materialised to the shared folder.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    expr,
    monotonically_increasing_id,
)

from tallyhouse.functions.expressions import (
    alias_expressions,
    identifier,
    named,
    unique_column_name,
)
from tallyhouse.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    to_row_views,
    sliced_udf,
    sanitize_text,
)
from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.llm.prefixes import MAX_MATCHES, choose_matches, find_similar_pairs
from tallyhouse.llm.selection import split_by_ids
from tallyhouse.llm.shingles import fingerprint, build_shingle_sets
from tallyhouse.operators.components import connected_components, find_component_roots
from tallyhouse.operators.joins import skew_aware_join, hot_keys, join_on
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.folders import materialise, scratch_folder

# Extra fraction of the hash space sampled in step 2 beyond a set's slack, since not all its shingles are unique.
_SAMPLE_MARGIN = Fraction(1, 8)


@dataclass(frozen=True)
class Similarity:
    """Match settings: texts are linked if their ``words``-word shingle sets have Jaccard similarity >= ``threshold``."""

    words: int = 5
    threshold: float = 0.8
    # Approximate limits per block. They bound task memory and do not affect results.
    block_sets: int = 512
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold's decimal value as a fraction, so comparisons can use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def slack(self) -> str:
        """SQL expression for the maximum number of a set's shingles that a linked set may be missing."""
        return f"(n_shingles * {self.ratio.denominator - self.ratio.numerator} DIV {self.ratio.denominator})"


def jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` is the number of other
    rows directly linked to it. Texts that are null or have no words have no links. Rows are matched by text rather
    than id, so duplicate rows link to each other. Null ids are ignored when choosing the smallest id.
    """
    return _compute_components(docs, similarity, id_column, text_column).drop(
        "fingerprint", "first_fingerprint"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_components`` component, preserving all columns."""
    linked = _compute_components(docs, similarity, id_column, text_column).filter(
        "n_links > 0"
    )
    keep_expr = "fingerprint = first_fingerprint AND doc_id <=> component_id"
    linked = materialise(
        linked.select("doc_id", "fingerprint", *named(stays=keep_expr))
    )
    members, unlinked = split_by_ids(docs, id_column, linked.select("doc_id"))

    # Ids may be null or duplicated, so the join key also includes the shingle set fingerprint.
    digest_col, keep_col, rank_col = (
        unique_column_name(stem, docs) for stem in ("digest", "stays", "rank")
    )
    members = members.withColumn(
        digest_col,
        _make_shingle_udf(docs, similarity, Fraction(0))(
            sanitize_text(text_column)
        ).fingerprint,
    )
    keep_flags = linked.distinct().selectExpr(
        *alias_expressions(
            {id_column: "doc_id", digest_col: "fingerprint", keep_col: "stays"}
        )
    )
    members = join_on(
        members, keep_flags, [id_column, digest_col], "left", nulls_match=True
    )
    members = materialise(members.filter(f"{keep_col} IS NOT FALSE"))
    rank_expr = f"row_number() OVER (PARTITION BY {digest_col} ORDER BY {identifier(text_column)}) AS {rank_col}"
    deduplicated = (
        members.filter(keep_col)
        .selectExpr("*", rank_expr)
        .filter(f"{rank_col} = 1")
        .drop(rank_col)
    )
    return unlinked.unionByName(
        deduplicated.union(members.filter(f"{keep_col} IS NULL")).drop(
            digest_col, keep_col
        )
    )


def _compute_components(
    docs: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> DataFrame:
    texts = docs.select(
        *named(doc_id=identifier(id_column)), sanitize_text(text_column).alias("text")
    )
    doc_fingerprints = materialise(
        _shingle_texts(texts, similarity, Fraction(0)).drop("shingles")
    )
    with scratch_folder(docs.sparkSession) as folder:
        sets = materialise(_distinct_sets(doc_fingerprints), folder)
        candidates = materialise(
            _filter_candidate_sets(sets, texts, similarity), folder
        )
        candidates = materialise(_with_shingles(candidates, texts, similarity), folder)
        prefixes = materialise(_build_prefixes(candidates, similarity, folder), folder)
        patterns = materialise(_pattern_representatives(prefixes), folder)
        representatives = materialise(
            _assign_blocks(prefixes, patterns, similarity), folder
        )
        block_links = materialise(
            _compare_block_pairs(
                _find_candidate_blocks(representatives, similarity, folder),
                representatives,
                candidates,
                similarity,
            ),
            folder,
        )
        linked = materialise(_count_set_links(prefixes, patterns, block_links), folder)
        components = materialise(_assign_components(sets, linked, block_links, folder))
    return skew_aware_join(
        doc_fingerprints, components, ["fingerprint"], "left", spread_by=["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        *named(
            component_id="coalesce(component_id, doc_id)",
            n_links="coalesce(n_links, 0)",
        ),
        "fingerprint",
        "first_fingerprint",
    )


def _make_shingle_udf(
    df: DataFrame, similarity: Similarity, sample_fraction: Fraction
) -> Callable[..., Column]:
    """Build a UDF returning a text's ``fingerprint``, ``n_shingles`` and ``shingles`` sampled by hash range."""
    max_hash = min(int(sample_fraction * (1 << 64)), (1 << 64) - 1) - (1 << 63)

    def shingle_batch(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, similarity.words)
        samples = [
            shingles[: shingles.searchsorted(max_hash, "right")] for shingles in sets
        ]
        fields = {
            "fingerprint": pa.array(map(fingerprint, sets), pa.binary()),
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "shingles": to_list_array(
                np.concatenate(samples),
                sizes_to_offsets([len(sample) for sample in samples]),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return sliced_udf(
        df.sparkSession,
        shingle_batch,
        "fingerprint binary, n_shingles bigint, shingles array<bigint>",
    )


def _shingle_texts(
    texts: DataFrame, similarity: Similarity, sample_fraction: Fraction
) -> DataFrame:
    return with_struct_fields(
        texts, _make_shingle_udf(texts, similarity, sample_fraction)("text")
    ).drop("text")


def _distinct_sets(doc_fingerprints: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with ``set_no`` increasing in order of the set's smallest id."""
    sets = doc_fingerprints.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles"
    )
    sets = sets.agg(*named(first_id="min(doc_id)", copies="count(*)"))
    ordered = sets.orderBy(asc_nulls_last("first_id"), "fingerprint")
    return ordered.withColumn("set_no", monotonically_increasing_id())


def _filter_candidate_sets(
    sets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune sets whose count of unique shingles in the sampled hash range exceeds their slack."""
    set_hash = "xxhash64(fingerprint)"
    sampled = _shingle_texts(texts, similarity, 1 - similarity.ratio + _SAMPLE_MARGIN)
    postings = sampled.select("shingles", *named(owner=set_hash)).select(
        "owner", *named(shingle="explode(shingles)")
    )
    unique_shingles = (
        postings.groupBy("shingle")
        .agg(*named(owner="min(owner)", other="max(owner)"))
        .filter("owner = other")
    )
    unique_counts = unique_shingles.groupBy("owner").agg(*named(own="count(*)"))
    # If two sets collide on the 64-bit hash, neither is pruned.
    with_counts = sets.select("*", *named(owner=set_hash)).join(
        unique_counts, "owner", "left"
    )
    with_counts = with_counts.select(
        "*", *named(namesakes="count(*) OVER (PARTITION BY owner)")
    )
    return with_counts.filter(
        f"coalesce(own, 0) <= {similarity.slack} OR namesakes > 1"
    ).select(*sets.columns)


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    candidate_texts, _ = split_by_ids(texts, "doc_id", candidates.select("first_id"))
    shingled = _shingle_texts(candidate_texts, similarity, Fraction(1))
    deduplicated = top_n_per_group(
        shingled, ["fingerprint"], [col("doc_id")], 1
    ).select("fingerprint", "shingles")
    return candidates.join(deduplicated, "fingerprint").select(
        "set_no", "n_shingles", "copies", "shingles"
    )


def _build_prefixes(
    candidates: DataFrame, similarity: Similarity, folder: str
) -> DataFrame:
    """Compute ``prefix``, required ``matches`` and ``family`` for each set whose prefix contains shared shingles.

    Shingles unique to one candidate sort first and never match, so they are counted but left out of ``prefix``.
    ``family`` is the blocking key: the minimum hash among shingles with a frequency near the set's median. This
    excludes both edits and boilerplate, so near-duplicates tend to get the same key.
    Sets with the same size and shared shingles have the same ``pattern``; ``mutual`` is true if they link to each other.
    """
    postings = candidates.select("set_no", *named(shingle="explode(shingles)"))
    counts = (
        postings.groupBy("shingle")
        .agg(*named(partners="count(*) - 1"))
        .filter("partners > 0")
    )
    shared = _skew_join_on_shingle(postings, materialise(counts, folder), "partners")
    ordered = shared.groupBy("set_no").agg(
        *named(shared="sort_array(collect_list(struct(partners, shingle)))")
    )
    ordered = ordered.join(candidates.drop("shingles"), "set_no")
    with_prefix_length = ordered.select(
        "*",
        *named(
            reach=f"CAST({similarity.slack} + 1 - (n_shingles - size(shared)) AS INT)"
        ),
    )

    @arrow_udf("int")
    def choose_matches_udf(
        partner_counts: pa.Array, prefix_lengths: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                choose_matches,
                to_row_views(partner_counts),
                prefix_lengths.to_pylist(),
                sizes.to_pylist(),
            ),
            pa.int32(),
        )

    partner_counts = expr(f"slice(shared.partners, 1, reach + {MAX_MATCHES})")
    with_matches = with_prefix_length.filter("reach > 0").withColumn(
        "matches", choose_matches_udf(partner_counts, "reach", "n_shingles")
    )
    median = "shared[CAST(size(shared) / 2 AS INT)].partners"
    blocking_key = f"array_min(filter(shared, entry -> entry.partners BETWEEN {median} / 2 AND {median} * 2).shingle)"
    numerator, denominator = similarity.ratio.as_integer_ratio()
    prefix_cols = named(
        prefix="slice(shared.shingle, 1, reach + matches - 1)",
        family=blocking_key,
        pattern="array(n_shingles, xxhash64(shared.shingle), xxhash64(n_shingles, shared.shingle))",
        mutual=f"{denominator}L * size(shared) >= {numerator} * (2 * n_shingles - size(shared))",
    )
    return with_matches.select(
        "set_no", "n_shingles", "copies", "matches", *prefix_cols
    )


def _pattern_representatives(prefixes: DataFrame) -> DataFrame:
    """Return each pattern's representative set (``model``) and document count."""
    return prefixes.groupBy("pattern", "mutual").agg(
        *named(model="min(set_no)", documents="sum(copies)")
    )


def _skew_join_on_shingle(
    postings: DataFrame, counts: DataFrame, count_column: str
) -> DataFrame:
    """Join on ``shingle``, splitting hot keys identified by the precomputed ``count_column`` of ``counts``."""
    hot_shingles = hot_keys(counts, ["shingle"], weight=count_column)
    return skew_aware_join(
        postings, counts, ["shingle"], "inner", spread_by=["set_no"], hot=hot_shingles
    )


def _assign_blocks(
    prefixes: DataFrame, patterns: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign each representative a ``block``, hash-partitioning each ``family`` according to its size."""
    representatives = prefixes.join(
        patterns.selectExpr("model AS set_no", "documents"), "set_no"
    ).drop("pattern", "mutual")
    load = f"greatest(n_shingles / {similarity.block_shingles}, 1 / {similarity.block_sets})"
    block_counts = representatives.groupBy("family").agg(
        *named(blocks=f"ceil(sum({load}))")
    )
    joined = skew_aware_join(
        representatives, block_counts, ["family"], "inner", spread_by=["set_no"]
    )
    return joined.select(
        "*", *named(block="xxhash64(family, pmod(xxhash64(set_no), blocks))")
    ).drop("family", "blocks")


def _find_candidate_blocks(
    representatives: DataFrame, similarity: Similarity, folder: str
) -> DataFrame:
    """Pair each set with every block (``host``) in which other sets' prefixes match enough of its prefix."""
    probes = representatives.select(
        "set_no", "n_shingles", "matches", "block", *named(shingle="explode(prefix)")
    )
    index = probes.groupBy("shingle", *named(host="block")).agg(
        *named(
            sets="count(*)",
            smallest="min(n_shingles)",
            largest="max(n_shingles)",
            fewest="min(matches)",
        )
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    hits = _skew_join_on_shingle(probes, materialise(index, folder), "sets").filter(
        f"(host != block OR sets > 1) AND {denominator} * largest >= {numerator} * n_shingles"
        f" AND {denominator} * n_shingles >= {numerator} * smallest"
    )
    candidate_blocks = hits.groupBy("set_no", "host").agg(
        *named(enough="count(*) >= min(least(matches, fewest))")
    )
    return candidate_blocks.filter("enough").drop("enough")


def _compare_block_pairs(
    candidate_blocks: DataFrame,
    representatives: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return each linked set's ``n_links`` and smallest reachable set (``reached``) within each block pair."""

    def compare_blocks(block_pair: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        columns = dict(
            zip(
                group.column_names,
                (values.combine_chunks() for values in group.sort_by("set_no")),
            )
        )
        set_no, block, doc_counts = (
            columns[name].to_numpy() for name in ("set_no", "block", "documents")
        )
        pair_mask = np.triu(
            (block[:, None] != block) | (block_pair[0] == block_pair[1]), 1
        )
        sets = to_row_views(columns["shingles"])
        prefixes = to_row_views(columns["prefix"])
        left, right = find_similar_pairs(
            sets, prefixes, columns["matches"].to_numpy(), pair_mask, similarity.ratio
        )
        n_links = np.zeros(len(set_no), np.int64)
        np.add.at(n_links, left, doc_counts[right])
        np.add.at(n_links, right, doc_counts[left])
        roots = set_no[find_component_roots(len(set_no), left, right)]
        return pa.table(
            {"set_no": set_no, "reached": roots, "n_links": n_links}
        ).filter(n_links > 0)

    probe_sets = candidate_blocks.join(representatives, "set_no").join(
        candidates.select("set_no", "shingles"), "set_no"
    )
    pair_keys = named(low="least(block, host)", high="greatest(block, host)")
    grouped = probe_sets.select("*", *pair_keys).groupBy("low", "high")
    return grouped.applyInArrow(
        compare_blocks, "set_no bigint, reached bigint, n_links bigint"
    )


def _count_set_links(
    prefixes: DataFrame, patterns: DataFrame, block_links: DataFrame
) -> DataFrame:
    """Return each linked set's ``model`` and ``n_links``: its representative's links plus any within its pattern."""
    link_counts = block_links.groupBy(*named(model="set_no")).agg(
        *named(found="sum(n_links)")
    )
    pattern_links = patterns.drop("mutual").join(link_counts, "model", "left")
    members = skew_aware_join(
        prefixes, pattern_links, ["pattern"], "inner", spread_by=["set_no"]
    )
    n_links = "coalesce(found, 0) + IF(mutual, documents - copies, 0)"
    return members.select("set_no", "model", *named(n_links=n_links)).filter(
        "n_links > 0"
    )


def _assign_components(
    sets: DataFrame, linked: DataFrame, block_links: DataFrame, folder: str
) -> DataFrame:
    """Return the component id, root set fingerprint and per-row link count for each set with duplicates or links."""
    # A representative is its pattern's smallest set, so a component's smallest representative is its smallest set.
    roots = connected_components(
        block_links.select("set_no", "reached"), folder
    ).withColumnRenamed("node", "model")
    linked = skew_aware_join(linked, roots, ["model"], "left", spread_by=["set_no"])
    linked = sets.join(linked, "set_no", "left").filter("copies > 1 OR n_links > 0")
    component_cols = named(
        root="coalesce(root, model, set_no)",
        n_links="coalesce(n_links, 0) + copies - 1",
    )
    linked = linked.select("fingerprint", *component_cols)
    root_lookup = sets.select(
        *named(root="set_no", component_id="first_id", first_fingerprint="fingerprint")
    )
    return skew_aware_join(
        materialise(linked, folder),
        root_lookup,
        ["root"],
        "inner",
        spread_by=["fingerprint"],
    ).drop("root")
