"""Sample a corpus to target token shares by iterative proportional fitting (raking), using only built-in functions.

The first pass sums the tokens in each *cell*, a combination of levels such as (source, language, topic). The cells'
sampling probabilities are then scaled to each margin in turn until all margins are met (Deming and Stephan, 1940).
A second pass samples each document with its cell's probability. The cells remain in a DataFrame throughout, so a
margin can have millions of levels, and texts are shuffled only if there are too many cells to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.text import ColumnOrName, as_column
from tillhouse.llm.corpus import document_key, let, store, text_or_empty
from tillhouse.operators.joins import lookup_join

_CELLS_PER_TASK = 1_000_000
# Each level total is two 8-byte values, so this limits a broadcast to a few megabytes.
_MAX_BROADCAST_LEVELS = 100_000


@dataclass(frozen=True)
class Margin:
    """Target distribution of sampled tokens across the levels of one attribute.

    `weights` sets the shares explicitly and need not be normalised. Unlisted levels are excluded from the sample,
    and the key None matches null. Without `weights`, a level's share is proportional to its token count raised to
    `exponent`: 1 preserves the corpus distribution and 0 makes it uniform.
    """

    level: ColumnOrName
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def weight(self, level: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        cases = (
            when(level.eqNullSafe(lit(name)), float(weight))
            for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(0.0))


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words to approximate the token count without a tokenizer."""
    return regexp_count(text_or_empty(text_col), lit(r"\S+"))


def keyword_topic(
    topics: Mapping[str, Sequence[str]],
    text_col: str = "text",
    default: str = "general",
) -> Column:
    """Return the first topic with a keyword that is a substring of the text. Keywords must be lowercase."""

    def match_topic(text: Column) -> Column:
        cases = (
            when(reduce(or_, map(text.contains, keywords)), topic)
            for topic, keywords in topics.items()
        )
        return coalesce(*cases, lit(default))

    return let(lower(text_or_empty(text_col)), match_topic)


def mix_documents(
    docs: DataFrame,
    margins: Sequence[Margin],
    budget: float,
    tokens: ColumnOrName | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample roughly a `budget` fraction (0 to 1) of the tokens so that the margins are met in expectation.

    Sampled rows are returned with `n_tokens` (from `tokens`, by default `word_count`) and their sampling
    `probability`, replacing any existing columns with those names. Sampling is without replacement; see `rake` for
    targets that would require oversampling. The draw is a hash of seed, id and text, so reruns select the same rows
    and duplicate rows are kept or dropped together. Null is treated as a regular level. Rows with a null or zero
    token count add nothing to the totals and use their cell's probability, or are dropped if the cell has no tokens.
    Empty input gives an empty sample.
    """
    n_tokens = greatest(
        word_count(text_col) if tokens is None else as_column(tokens), lit(0)
    ).cast("long")
    draw = (
        shiftrightunsigned(
            xxhash64(lit(seed), *document_key(id_col, text_col).values()), 11
        )
        / 2**53
    )
    annotated = docs.select(
        struct("*").alias("row"),
        array(*(as_column(margin.level).cast("string") for margin in margins)).alias(
            "cell"
        ),
        n_tokens.alias("tokens"),
        draw.alias("draw"),
    )
    cells = rake(
        annotated.groupBy("cell").agg(F.sum("tokens").alias("tokens")), margins, budget
    )
    sampled = lookup_join(
        annotated, cells.select("cell", "probability"), "cell", "inner"
    ).filter("draw < probability")
    row = (
        col("row")
        .withField("n_tokens", col("tokens"))
        .withField("probability", col("probability"))
    )
    return sampled.select(row.alias("row")).select("row.*")


def rake(
    cells: DataFrame,
    margins: Sequence[Margin],
    budget: float,
    tolerance: float = 1e-3,
    max_iterations: int = 40,
) -> DataFrame:
    """Fit a sampling `probability` for each `cell` that has `tokens` and is not excluded by a margin.

    A cell is an array with one level per margin. A level with fewer tokens than its target is included in full, and
    the remaining budget is split among the margin's other levels. Fitting converges when no probability has a
    relative change above `tolerance`. Conflicting margins give a compromise that fits the last one most closely.
    """
    if not margins or not 0 < budget <= 1:
        raise ValueError(
            "mixing needs at least one margin, and a budget above 0 and up to 1"
        )
    cells = store(cells)
    n_cells, total_tokens = cells.agg(
        count("*"), coalesce(F.sum("tokens"), lit(0))
    ).first()
    n_partitions = n_cells // _CELLS_PER_TASK + 1
    weight_filters = (
        margin.weight(col("cell")[axis], lit(1)) > 0
        for axis, margin in enumerate(margins)
    )
    level_cols = {
        f"level_{axis}": xxhash64(col("cell")[axis]) for axis in range(len(margins))
    }
    cells = (
        cells.coalesce(n_partitions)
        .filter(reduce(and_, weight_filters, col("tokens") > 0))
        .withColumns(level_cols)
    )

    state = cells
    is_fully_sampled = lit(False)
    broadcast_levels = set()
    for axis, (level, margin) in enumerate(zip(level_cols, margins)):
        targets = _allocate_token_budget(
            cells,
            level,
            margin.weight(first(col("cell")[axis]), F.sum("tokens")),
            budget * total_tokens,
        )
        state = lookup_join(
            state, targets.toDF(level, f"goal_{level}", f"whole_{level}"), level
        )
        is_fully_sampled |= col(f"whole_{level}")
        if targets.count() <= _MAX_BROADCAST_LEVELS:
            broadcast_levels.add(level)
    state = store(
        state.withColumn(
            "factor", when(is_fully_sampled, float("inf")).otherwise(float(budget))
        )
    )

    probability = least("factor", lit(1.0))
    for _ in range(max_iterations):
        state = state.coalesce(n_partitions).withColumn("before", probability)
        for level in level_cols:
            totals = state.groupBy(level).agg(
                F.sum(probability * col("tokens")).alias("drawn")
            )
            state = (
                state.join(broadcast(totals), level)
                if level in broadcast_levels
                else lookup_join(state, totals, level)
            )
            state = state.withColumn(
                "factor", col("factor") * col(f"goal_{level}") / col("drawn")
            ).drop("drawn")
        observation = Observation()
        state = store(
            state.observe(
                observation,
                F.max(F.abs(probability / col("before") - 1)).alias("change"),
            )
        )
        if state.isEmpty() or observation.get["change"] <= tolerance:
            break
    return state.select("cell", "tokens", probability.alias("probability"))


def _allocate_token_budget(
    cells: DataFrame, level: str, weight: Column, token_budget: float
) -> DataFrame:
    """Return each level's token target and whether it is fully sampled. Targets sum to the budget where possible."""
    level_totals = store(
        cells.groupBy(level).agg(
            F.sum("tokens").alias("tokens"), weight.alias("weight")
        )
    )
    scale = 0.0
    while True:
        is_fully_sampled = col("weight") * scale >= col("tokens")
        remaining_budget = token_budget - F.sum(
            when(is_fully_sampled, col("tokens")).otherwise(0)
        )
        next_scale = level_totals.agg(
            remaining_budget / F.sum(when(~is_fully_sampled, col("weight")))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-9):
            return level_totals.select(
                level, least(col("weight") * scale, "tokens"), is_fully_sampled
            )
        scale = next_scale
