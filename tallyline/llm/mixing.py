"""Corpus mixing to target shares by iterative proportional fitting (Deming and Stephan, 1940).

Documents are grouped into *cells* by their levels on several margins, such as source, language and
topic. Raking scales the cells' sampling rates one margin at a time until every level's expected
token count meets its target. Of all mixtures with those margins, this is closest to the corpus.

Levels, quotas and cells are all DataFrames, so a margin may have millions of levels, such as hosts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.joins import unique_column_name, join_lookup
from tallyline.llm.text import bind_once, index_range, null_to_empty
from tallyline.operators.group_totals import with_group_totals
from tallyline.storage import materialise

_SWEEPS_PER_CHECK = 4
_MAX_FACTOR = 1e12
# Upper bound on the per-level overhead in a cell row, excluding the level's text.
_LEVEL_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of one column.

    ``shares`` gives explicit relative weights. Its ``None`` key covers null and all unlisted
    values, which otherwise get a zero share. Without ``shares``, every value, including null, is a
    level weighted by its token count raised to ``exponent``: 1 preserves the corpus distribution
    and 0 makes it uniform. Set ``max_levels`` to pool the long tail: values outside the largest
    ``max_levels`` are merged into the null level, and their targets are summed.
    """

    column: str
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0
    max_levels: int | None = None


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates.

    Attributes:
        cells: One row per ``cell`` (an array of levels) with its ``tokens`` and ``rate``.
        quotas: The token ``quota`` for each ``margin`` index and ``level``.
        named: Per column, the values that have their own level, or ``None`` if all do.
        error: The largest deviation of any level from its quota, as a fraction of the budget.
        is_small: Whether the cells' measured size fits in one task, so they can be broadcast.
    """

    cells: DataFrame
    quotas: DataFrame
    named: Mapping[str, Sequence[str] | None]
    error: float
    is_small: bool


def fit_mixture(
    documents: DataFrame,
    margins: Sequence[Margin],
    tokens_col: str = "n_tokens",
    budget: float = 0.6,
    max_epochs: float = 1.0,
    tolerance: float = 1e-4,
    max_sweeps: int = 64,
    max_broadcast_bytes: int = 32 * 2**20,
) -> Mixture:
    """Fit sampling rates to the margins by raking, targeting ``budget`` times the corpus's tokens.

    Rates are capped at ``max_epochs``. A level too small for its target is sampled at the cap, and
    the shortfall is redistributed proportionally. If the margins conflict, raking stops after
    ``max_sweeps`` and ``error`` reports the residual. Null or negative token counts count as 0.

    If the cells fit in ``max_broadcast_bytes``, they are raked in one task and broadcast to the
    documents. Otherwise raking and lookups use salted joins, which give the same rates.
    """
    columns = [margin.column for margin in margins]
    if (
        not margins
        or len(set(columns)) < len(columns)
        or budget <= 0
        or max_epochs <= 0
    ):
        raise ValueError(
            "Give a positive budget and epochs, and margins on different columns."
        )

    values = [F.col(column).cast("string").alias(column) for column in columns]
    token_counts = documents.groupBy(F.struct(*values).alias("values"))
    token_counts = token_counts.agg(
        F.sum(F.greatest(F.col(tokens_col), F.lit(0))).alias("tokens")
    )
    token_counts = materialise(token_counts, "token-counts")
    values = [F.col("values")[column] for column in columns]
    row_bytes = F.octet_length(F.concat_ws("", *values)) + _LEVEL_OVERHEAD_BYTES * len(
        columns
    )
    total_tokens, size_bytes = (
        total or 0
        for total in token_counts.agg(F.sum("tokens"), F.sum(row_bytes)).first()
    )
    target_tokens = budget * total_tokens
    is_small = size_bytes <= max_broadcast_bytes

    named = {
        margin.column: _get_level_values(token_counts, margin) for margin in margins
    }
    levels = [
        _build_levels(token_counts, margin, named[margin.column]) for margin in margins
    ]
    quotas = _allocate_quotas(levels, target_tokens, max_epochs)
    cells = token_counts.groupBy(_cell_key(named, values).alias("cell")).agg(
        F.sum("tokens").alias("tokens")
    )
    cells = _with_quotas(cells, quotas, len(margins)).withColumn(
        "factor", F.lit(float(budget))
    )
    cells = materialise(cells, "cells")

    error = math.inf
    for _ in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        cells = materialise(
            _rake_cells(cells, len(margins), float(max_epochs), is_small), "cells"
        )
        error = (cells.agg(F.max("miss")).first()[0] or 0.0) / (target_tokens or 1)
        if error <= tolerance:
            break
    rate = F.least("factor", F.lit(float(max_epochs))).alias("rate")
    return Mixture(cells.select("cell", "tokens", rate), quotas, named, error, is_small)


def draw_copy_counts(
    documents: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add each row's cell sampling ``rate`` and the number of ``copies`` drawn at that rate.

    A rate below 1 is the probability of keeping the row. The draw depends only on ``doc_id`` and
    ``seed``, so it is stable across retries and shared by rows with the same id, including null.
    Cells unseen during fitting get rate 0. Existing ``rate`` or ``copies`` columns are replaced.
    """
    return _with_copy_counts(
        documents.drop("rate", "copies"), mixture, seed, "rate", "copies"
    )


def sample_mixture(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Replicate each row by its count from :func:`draw_copy_counts`, preserving the schema."""
    rate_col = unique_column_name(documents, "rate")
    copies_col = unique_column_name(documents, "copies")
    with_counts = _with_copy_counts(documents, mixture, seed, rate_col, copies_col)
    return with_counts.withColumn(
        copies_col, F.explode(index_range(F.col(copies_col)))
    ).drop(rate_col, copies_col)


def infer_keyword_topic(
    text: Column | str, topics: int = 8, min_letters: int = 6
) -> Column:
    """Infer a coarse topic for unlabelled text by hash-bucketing its most frequent long word.

    Ties go to the word that sorts last. Returns null if the text has no long word.
    """

    def find_most_frequent(sorted_words: Column) -> Column:
        def get_longest_run_word(run_ends: Column) -> Column:
            prev_ends = F.concat(F.array(F.lit(-1)), run_ends)
            runs = F.zip_with(
                run_ends, prev_ends, lambda end, prev_end: F.array(end - prev_end, end)
            )
            return F.get(sorted_words, F.array_max(runs)[1])

        def is_run_end(index: Column) -> Column:
            return ~sorted_words[index].eqNullSafe(F.get(sorted_words, index + 1))

        return bind_once(
            F.filter(index_range(F.size(sorted_words)), is_run_end),
            get_longest_run_word,
        )

    pattern = F.lit(rf"(?<!\p{{L}})\p{{L}}{{{min_letters},}}")
    long_words = F.regexp_extract_all(F.lower(null_to_empty(text)), pattern, 0)
    return bind_once(
        bind_once(F.sort_array(long_words), find_most_frequent),
        lambda word: F.when(
            word.isNotNull(), F.pmod(F.xxhash64(word), F.lit(topics)).cast("int")
        ),
    )


def _rake_cells(
    cells: DataFrame, num_margins: int, max_rate: float, is_small: bool
) -> DataFrame:
    """Run a batch of raking sweeps and set ``miss`` to the largest quota error of a cell's levels.

    A level above its quota is scaled down. A level below its quota must make up the shortfall from
    its cells that are not yet capped at ``max_rate``.
    """
    factor = F.col("factor")
    tokens = F.col("tokens")
    expected_tokens = F.col("drawn")
    aggregates = {
        "drawn": F.sum(tokens * F.least(factor, F.lit(max_rate))),
        "free": F.sum(F.when(factor < max_rate, tokens * factor)),
    }

    def update_column(
        df: DataFrame, margin_index: int, column: str, value: Column
    ) -> DataFrame:
        """Set a column to an expression that may reference the per-level ``aggregates``."""
        level = F.col("cell")[margin_index]
        if is_small:
            level_window = Window.partitionBy(level)
            df = df.withColumns(
                {
                    name: aggregate.over(level_window)
                    for name, aggregate in aggregates.items()
                }
            )
        else:
            df = materialise(df, "cells").withColumn("level", F.array(level))
            df = with_group_totals(df, "level", "cell", aggregates)
        return df.withColumn(column, value).drop("level", *aggregates)

    def rescale_factor(quota: Column) -> Column:
        adjustment = F.try_divide(
            quota - expected_tokens,
            F.when(quota > expected_tokens, F.col("free")).otherwise(expected_tokens),
        )
        new_factor = F.least(
            factor * (1 + F.coalesce(adjustment, F.lit(0.0))), F.lit(_MAX_FACTOR)
        )
        return F.when(quota > 0, new_factor).otherwise(0.0)

    quotas = [F.col("quotas")[margin_index] for margin_index in range(num_margins)]
    # With a single partition, consecutive window functions run without a shuffle.
    cells = (cells.coalesce(1) if is_small else cells).withColumn("miss", F.lit(0.0))
    for margin_index, factor_expr in [
        *enumerate(map(rescale_factor, quotas))
    ] * _SWEEPS_PER_CHECK:
        cells = update_column(cells, margin_index, "factor", factor_expr)
    for margin_index, quota in enumerate(quotas):
        cells = update_column(
            cells,
            margin_index,
            "miss",
            F.greatest("miss", F.abs(quota - expected_tokens)),
        )
    return cells


def _count_tokens_by_value(token_counts: DataFrame, margin: Margin) -> DataFrame:
    grouped = token_counts.groupBy(F.col("values")[margin.column].alias("value"))
    return grouped.agg(F.sum("tokens").alias("tokens")).filter(F.col("tokens") > 0)


def _get_level_values(token_counts: DataFrame, margin: Margin) -> list[str] | None:
    """Return the values that have their own level, or ``None`` if all do."""
    if margin.shares:
        return [level for level in margin.shares if level is not None]
    if margin.max_levels is None:
        return None
    largest_first = (
        _count_tokens_by_value(token_counts, margin)
        .dropna()
        .orderBy(F.desc("tokens"), "value")
    )
    return [row.value for row in largest_first.take(margin.max_levels)]


def _build_levels(
    token_counts: DataFrame, margin: Margin, named: Sequence[str] | None
) -> DataFrame:
    """Return each non-empty ``level`` of a margin with its ``tokens`` and target ``weight``."""
    level = _value_to_level(F.col("value"), named).alias("level")
    weight = F.sum(F.pow("tokens", margin.exponent)).alias("weight")
    tokens_by_value = _count_tokens_by_value(token_counts, margin)
    levels = tokens_by_value.groupBy(level).agg(F.sum("tokens").alias("tokens"), weight)
    if not margin.shares:
        return levels
    entries = (
        F.lit(part) for name in named for part in (name, float(margin.shares[name]))
    )
    explicit_share = F.try_element_at(
        F.create_map(*entries).cast("map<string, double>"), "level"
    )
    return levels.withColumn(
        "weight", F.coalesce(explicit_share, F.lit(margin.shares.get(None, 0.0)))
    )


def _allocate_quotas(
    levels_by_margin: Sequence[DataFrame], target_tokens: float, max_epochs: float
) -> DataFrame:
    """Allocate ``target_tokens`` across each margin's levels by weight, capped at their capacity.

    A margin's *scale* is its tokens per unit of weight. The shortfall from saturated levels raises
    the scale for the rest until no more levels saturate. Only scales are collected to the driver.
    """
    indexed_levels = (
        levels.withColumn("margin", F.lit(index))
        for index, levels in enumerate(levels_by_margin)
    )
    levels = materialise(
        reduce(DataFrame.union, indexed_levels).filter(F.col("weight") > 0), "levels"
    )
    weight = F.col("weight")
    capacity = F.col("tokens") * float(max_epochs)
    saturation_scale = capacity / weight
    scales = [0.0] * len(levels_by_margin)
    converged = False
    while not converged:
        is_unsaturated = saturation_scale > F.lit(scales)[F.col("margin")]
        remaining_tokens = target_tokens - F.sum(
            F.when(is_unsaturated, 0.0).otherwise(capacity)
        )
        scale = F.try_divide(
            remaining_tokens, F.sum(F.when(is_unsaturated, weight))
        ).alias("scale")
        limit = F.min(F.when(is_unsaturated, saturation_scale)).alias("limit")
        unsaturated_margins = (
            levels.groupBy("margin").agg(scale, limit).dropna().collect()
        )
        for row in unsaturated_margins:
            scales[row.margin] = max(scales[row.margin], row.scale)
        converged = all(row.scale <= row.limit for row in unsaturated_margins)
    quota = F.least(capacity, weight * F.lit(scales)[F.col("margin")])
    return levels.select("margin", "level", quota.alias("quota"))


def _with_quotas(cells: DataFrame, quotas: DataFrame, num_margins: int) -> DataFrame:
    """Add a ``quotas`` array with the quota for each of a cell's levels, defaulting to 0."""
    exploded = cells.select(
        "cell", "tokens", F.posexplode("cell").alias("margin", "level")
    )
    joined = join_lookup(exploded, quotas, ["margin", "level"], "cell").fillna(
        {"quota": 0.0}
    )
    margin_quotas = (
        F.max(F.when(F.col("margin") == index, F.col("quota")))
        for index in range(num_margins)
    )
    return joined.groupBy("cell", "tokens").agg(F.array(*margin_quotas).alias("quotas"))


def _value_to_level(value: Column, named: Sequence[str] | None) -> Column:
    return value if named is None else F.when(value.isin(list(named)), value)


def _cell_key(
    named: Mapping[str, Sequence[str] | None], values: Sequence[Column]
) -> Column:
    """Build a row's cell key: an array of its level on each margin."""
    return F.array(*map(_value_to_level, values, named.values()))


def _with_copy_counts(
    documents: DataFrame, mixture: Mixture, seed: int, rate_col: str, copies_col: str
) -> DataFrame:
    cell_col = unique_column_name(documents, "cell")
    values = [F.col(column).cast("string") for column in mixture.named]
    keyed = documents.withColumn(cell_col, _cell_key(mixture.named, values))
    rates = mixture.cells.select(
        F.col("cell").alias(cell_col), F.col("rate").alias(rate_col)
    )
    if mixture.is_small:
        with_rates = keyed.join(F.broadcast(rates), cell_col, "left")
    else:
        with_rates = join_lookup(keyed, rates, [cell_col], "doc_id")
    with_rates = with_rates.drop(cell_col).withColumn(
        rate_col, F.coalesce(rate_col, F.lit(0.0))
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix"), F.lit(seed)), 11)
        / 2.0**53
    )
    return with_rates.withColumn(
        copies_col, F.ceil(F.col(rate_col) - uniform).cast("int")
    )
