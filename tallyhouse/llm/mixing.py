"""Mix sources to target weights using entropy balancing (Hainmueller, Political Analysis, 2012).

Document sampling rates minimise the relative entropy to sampling every document once, subject to each source's
token target and the cap on copies. The solution is an exponential tilt,

    rate = min(max_copies, exp(tilt * (size / mean size of the source) ** length_power))

where a source's ``tilt`` is the Lagrange multiplier of its token constraint. The tilts minimise the convex dual,
whose gradient is sampled tokens minus target tokens. They are solved with Newton's method: each iteration is one
aggregation of gradient and curvature over a size histogram, and the solver state has one row per source.

Only DataFrame operations are used. Documents are neither sorted nor grouped, so skew towards one source adds no
extra cost.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from tallyhouse.functions.expressions import (
    alias_expressions,
    identifier,
    named,
    unique_column_name,
)
from tallyhouse.llm.columns import text_or_empty, flatten_struct, word_count
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.folders import materialise, scratch_folder

# The solver stops when every source is within this relative tolerance of its target.
TOLERANCE = 1e-6
_MAX_ITERATIONS = 200

# Rounding assigns documents to priority bins and finds each source's cutoff bin in two passes of this many steps.
_STEPS = 256
_BINS = _STEPS * _STEPS
_SIZE_CLASSES_PER_DOUBLING = 8
_WORD_COUNT = word_count(text_or_empty("text"))


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` takes one row per ``source`` with its ``source_size`` and adds a ``weight`` column. The token budget,
    ``total_share`` times the total token count, is allocated by weight. Each source is capped at ``max_copies``
    times its own size, and any excess is redistributed to the others by weight.

    With ``length_power=1``, entropy is measured per document: the fewest documents change, so long ones are
    repeated or dropped first. With 0 it is measured per token, and all documents in a source have the same rate.
    """

    weights: Callable[[DataFrame], DataFrame]
    total_share: float = 1.0
    max_copies: int = 4
    length_power: float = 1.0
    seed: int = 0

    def exposure(self, size: str = "size", qualifier: str = "") -> str:
        """Return SQL for the factor that scales a source's tilt for a document. Empty documents count as size 1."""
        return (
            f"pow(greatest({size}, 1) / {qualifier}mean_size, {self.length_power!r}D)"
        )

    def rate(self, size: str = "size", qualifier: str = "") -> str:
        return f"least({self.max_copies}D, exp({qualifier}tilt * {self.exposure(size, qualifier)}))"


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    *,
    size: str = _WORD_COUNT,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, the sampling ``rate`` and the integer ``copies``.

    ``size`` is the SQL expression for a document's token count, by default the word count of ``text``. Rates are
    rounded up or down to bring each source close to its target. Rounding priority uses a hash of the id, size and
    seed, so results are deterministic and duplicate rows get the same ``copies``. A null source is its own group,
    a null size counts as 0, and sources without a positive weight get no copies.
    """
    allocation_col = unique_column_name("share", docs)
    return flatten_struct(
        _with_allocations(docs, allocation_col, config, size, id_column, source_column),
        allocation_col,
    )


def sample_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    size: str = _WORD_COUNT,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Emit each row ``copies`` times, as computed by ``mix_sources``, preserving the input columns."""
    allocation_col = unique_column_name("share", docs)
    copy_col = unique_column_name("copy", docs)
    allocated = _with_allocations(
        docs, allocation_col, config, size, id_column, source_column
    )
    return allocated.selectExpr(
        "*", f"explode(array_repeat(0, {allocation_col}.copies)) AS {copy_col}"
    ).drop(allocation_col, copy_col)


def allocate_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: its ``weight`` times a common level, up to its cap.

    The sum of the targets is a concave, piecewise linear function of the level, so Newton's method converges
    exactly from 0. Each step is one aggregation that divides the budget left by the capped sources among those
    still below their cap.
    """
    sources = sources.withColumn(
        "weight", expr("greatest(nanvl(CAST(weight AS DOUBLE), 0), 0)")
    )
    cap, level = f"{max_copies}D * source_size", 0.0
    while True:
        is_capped = f"{cap} <= weight * {level!r}D"
        remaining_budget = (
            f"{total_share!r}D * sum(source_size) - sum(IF({is_capped}, {cap}, 0))"
        )
        (next_level,) = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "*", *named(target=f"least({cap}, weight * {level!r}D)")
            )
        level = next_level


def _with_allocations(
    docs: DataFrame,
    allocation_col: str,
    config: MixConfig,
    size: str,
    id_column: str,
    source_column: str,
) -> DataFrame:
    size_col = unique_column_name("tokens", docs)
    plan_col = unique_column_name("plan", docs)
    docs = docs.selectExpr("*", f"CAST(greatest({size}, 0) AS BIGINT) AS {size_col}")
    uniform_draw = f"((pmod(xxhash64({identifier(id_column)}, {size_col}, {config.seed}), 1L << 40) + 0.5D) / (1L << 40))"

    with scratch_folder(docs.sparkSession) as folder:
        doc_sizes = materialise(
            docs.select(
                *named(
                    source=identifier(source_column), size=size_col, draw=uniform_draw
                )
            ),
            folder,
        )
        histogram = materialise(
            doc_sizes.groupBy("source", "size").agg(*named(docs="count(*)")), folder
        )
        sources = histogram.groupBy("source").agg(
            *named(
                source_size="sum(docs * size)",
                mean_size="greatest(sum(docs * size) / sum(docs), 1)",
            )
        )
        weighted = _join_on_source(
            sources, config.weights(sources).select("source", "weight"), "left"
        )
        targets = allocate_targets(
            materialise(weighted, folder), config.total_share, config.max_copies
        )
        plans = _solve_tilts(histogram, targets, config, folder).withColumn(
            "cut", lit(0)
        )
        bins = materialise(_aggregate_bins(doc_sizes, plans, config), folder)
        for stride in (_STEPS, 1):
            plans = materialise(_advance_cutoffs(bins, plans, stride), folder)
        plans = materialise(_with_filler_bins(bins, plans))

    plans = plans.selectExpr(
        *alias_expressions({source_column: "source", plan_col: "struct(*)"})
    )
    docs_with_plan = skew_aware_join(
        docs, plans, [source_column], "inner", spread_by=[id_column], nulls_match=True
    )
    rate = config.rate(size_col, f"{plan_col}.")
    rounds_up = f"{_priority_bin(rate, uniform_draw)} < {plan_col}.cut OR array_contains({plan_col}.fillers, {_priority_bin(rate, uniform_draw)})"
    fields = named(
        size=size_col,
        source_size=f"{plan_col}.source_size",
        target=f"{plan_col}.target",
        rate=rate,
        copies=f"CAST(floor({rate}) + IF({rounds_up}, 1, 0) AS INT)",
    )
    return docs_with_plan.withColumn(allocation_col, struct(*fields)).drop(
        size_col, plan_col
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, config: MixConfig, folder: str
) -> DataFrame:
    """Solve for each source's ``tilt`` with Newton's method, using bisection when a step leaves the bracket."""
    source_cols = ["source", "source_size", "mean_size", "target"]
    rate = config.rate()
    exposure = config.exposure()
    max_copies = config.max_copies
    initial_cols = named(
        tilt=f"CASE WHEN target <= 0 THEN double('-inf') WHEN target >= {max_copies}D * source_size"
        " THEN double('inf') ELSE 0D END",
        low="double('-inf')",
        high="double('inf')",
    )
    state = materialise(targets.select(*source_cols, *initial_cols), folder)
    for _ in range(_MAX_ITERATIONS):
        derivatives = _join_on_source(histogram, state).groupBy(
            *source_cols, "tilt", "low", "high"
        )
        derivatives = derivatives.agg(
            *named(
                gradient=f"sum(docs * size * {rate}) - target",
                curvature=f"sum(IF({rate} < {max_copies}, docs * size * {rate} * {exposure}, 0))",
            )
        )
        update_cols = named(
            solved=f"abs(gradient) <= {TOLERANCE} * target",
            newton="tilt - try_divide(gradient, curvature)",
            low="IF(gradient < 0, tilt, low)",
            high="IF(gradient > 0, tilt, high)",
        )
        next_tilt = "CASE WHEN solved THEN tilt WHEN newton > low AND newton < high THEN newton ELSE (low + high) / 2 END"
        state = materialise(
            derivatives.select(*source_cols, "tilt", *update_cols).withColumn(
                "tilt", expr(next_tilt)
            ),
            folder,
        )
        if state.filter("NOT solved").isEmpty():
            # Round to single precision to remove floating-point noise from the summation order across tasks.
            return state.select(*source_cols, *named(tilt="double(float(tilt))"))
    raise ArithmeticError(
        f"The mixing rates did not converge in {_MAX_ITERATIONS} iterations."
    )


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    spread_by = [column for column in df.columns if column != "source"]
    return skew_aware_join(
        df, sources, ["source"], how, spread_by=spread_by, nulls_match=True
    )


def _priority_bin(rate: str, uniform_draw: str) -> str:
    """Return SQL for a document's round-up priority bin. Integer rates map to a bin that is never rounded up.

    Uses Pareto sampling: the odds of the draw are compared with the odds of the rate's fractional part, so a
    document falls in the first half of the bins with probability equal to that fractional part.
    """
    fraction = f"nullif({rate} % 1, 0)"
    return f"coalesce(floor({_BINS} / (1 + (1 - {uniform_draw}) * {fraction} / ({uniform_draw} * (1 - {fraction})))), {_BINS})"


def _aggregate_bins(
    doc_sizes: DataFrame, plans: DataFrame, config: MixConfig
) -> DataFrame:
    """Sum tokens per source and bin: ``certain`` with rates rounded down, and the ``extra`` from rounding up."""
    bins = _join_on_source(doc_sizes, plans).groupBy(
        "source", *named(bin=_priority_bin(config.rate(), "draw"))
    )
    return bins.agg(
        *named(certain=f"sum(size * floor({config.rate()}))", extra="sum(size)")
    )


def _advance_cutoffs(bins: DataFrame, plans: DataFrame, stride: int) -> DataFrame:
    """Advance each source's ``cut`` in steps of ``stride`` without exceeding its target. Bins below it round up."""
    step = f"least(greatest(floor((bin - cut) / {stride}), -1), {_STEPS})"
    steps = _join_on_source(bins, plans).groupBy(*plans.columns, *named(step=step))
    steps = steps.agg(*named(certain="sum(certain)", extra="sum(extra)"))
    running_total = "sum(certain) OVER (PARTITION BY source) + sum(extra) OVER (PARTITION BY source ORDER BY step)"
    exceeds_target = named(too_far=f"step >= 0 AND {running_total} > target")
    next_cutoff = named(
        moved=f"least(cut + {stride} * coalesce(min(step) FILTER (WHERE too_far), {_STEPS}), {_BINS})"
    )
    return (
        steps.select("*", *exceeds_target)
        .groupBy(*plans.columns)
        .agg(*next_cutoff)
        .drop("cut")
        .withColumnRenamed("moved", "cut")
    )


def _with_filler_bins(bins: DataFrame, plans: DataFrame) -> DataFrame:
    """Add each source's ``fillers``: a few bins past the cutoff that also round up, to close the gap to the target.

    Each size class contributes only its lowest remaining bin, so a source has at most a few hundred candidates.
    """
    size_class = f"IF(bin >= cut AND bin < {_BINS}, floor({_SIZE_CLASSES_PER_DOUBLING} * log2(extra)), NULL)"
    size_classes = _join_on_source(bins, plans).groupBy(
        *plans.columns, *named(size_class=size_class)
    )
    size_classes = size_classes.agg(
        *named(
            taken="sum(certain + IF(bin < cut, extra, 0))",
            offer="min_by((extra, bin), bin)",
        )
    )
    candidate_bins = (
        "sort_array(collect_list(offer) FILTER (WHERE size_class IS NOT NULL), false)"
    )
    sources = size_classes.groupBy(*plans.columns).agg(
        *named(gap="target - sum(taken)", offers=candidate_bins)
    )
    return sources.select(*plans.columns, *named(fillers=_FILLER_BINS_EXPR))


# Greedily add candidate bins that fit the gap, largest first, and keep the selection with the smallest absolute error.
_FILLER_BINS_EXPR = """aggregate(
    offers,
    struct(gap, CAST(array() AS array<bigint>) AS fitted, abs(gap) AS miss, CAST(array() AS array<bigint>) AS best),
    (so_far, offer) -> struct(
        so_far.gap - IF(offer.extra <= so_far.gap, offer.extra, 0) AS gap,
        IF(offer.extra <= so_far.gap, array_append(so_far.fitted, offer.bin), so_far.fitted) AS fitted,
        least(abs(so_far.gap - offer.extra), so_far.miss) AS miss,
        IF(abs(so_far.gap - offer.extra) < so_far.miss, array_append(so_far.fitted, offer.bin), so_far.best) AS best
    )
).best"""
