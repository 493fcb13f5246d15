"""Resample a corpus to target token shares using iterative proportional fitting (raking).

Targets are set per dimension, such as source, language and topic, and the dimensions are not
independent. Raking fits one factor per value so that, when each document is sampled at the product of
its factors, the expected token counts match the targets of all dimensions simultaneously.

Fitting only needs the token total of each cell (combination of values). Cell totals, targets and
factors are all DataFrames, so high-cardinality dimensions are supported.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from keelworks.llm.corpus import deduplicate_by_id
from keelworks.operators.keyed import with_join_hint
from keelworks.scratch import materialize, materialize_with_count, new_scratch_path

# Catch-all key in a dimension's targets: matches null and any value that is not listed explicitly.
OTHER_VALUES = None
# Weight of each value in one dimension, as a mapping or a DataFrame with ``value`` and ``weight`` columns.
Weights = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Weights]

# Rake on the driver up to this many cell and weight rows, which saves several Spark jobs per iteration.
# Larger inputs run the same iterations as distributed joins and produce the same factors.
MAX_ROWS_IN_MEMORY = 500_000

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7
_MAX_FACTOR = 1e12


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: one ``value``/``factor`` DataFrame per dimension, and a cap on the sampling rate.

    ``gap`` is the maximum absolute difference between an expected share and its target. It exceeds
    rounding error when the corpus cannot satisfy the targets.
    """

    factors: Mapping[str, DataFrame]
    max_epochs: float
    gap: float

    def with_rates(self, profiles: DataFrame) -> DataFrame:
        """Add a ``rate`` column with the expected number of times each document is sampled."""
        rates_df = profiles.withColumn("rate", lit(1.0))
        for dimension, factors in self.factors.items():
            row_count, default_factor = factors.agg(
                F.count("*"), F.max(when(isnull("value"), col("factor")))
            ).first()
            lookup_df = with_join_hint(factors.toDF("_value", "_factor"), row_count)
            joined_df = rates_df.join(
                lookup_df, col(dimension) == col("_value"), "left"
            )
            rate = col("rate") * coalesce("_factor", lit(default_factor))
            rates_df = joined_df.withColumn("rate", rate).drop("_value", "_factor")
        return rates_df.withColumn("rate", least("rate", lit(float(self.max_epochs))))


def count_words(text: Column) -> Column:
    """Count whitespace-delimited words, as a proxy for tokens when no tokenizer is available."""
    return regexp_count(text, lit(r"\S+"))


def infer_keyword_topic(text: Column, topics: int = 8) -> Column:
    """Derive a coarse topic for unlabeled text by hash-bucketing its most frequent word of six or more letters.

    Ties are broken alphabetically. Returns null if the text has no such word.
    """

    def make_state(
        word: Column, count: Column, keyword: Column, max_count: Column
    ) -> Column:
        return struct(
            word.alias("word"),
            count.alias("uses"),
            keyword.alias("keyword"),
            max_count.alias("most"),
        )

    def update_state(acc: Column, word: Column) -> Column:
        count = when(word == acc["word"], acc["uses"] + 1).otherwise(1)
        keyword = when(count > acc["most"], word).otherwise(acc["keyword"])
        return make_state(word, count, keyword, greatest(count, acc["most"]))

    def to_topic(acc: Column) -> Column:
        bucket = pmod(xxhash64(lower(acc["keyword"])), lit(topics))
        return when(acc["most"] > 0, concat(lit("topic"), bucket))

    words = sort_array(regexp_extract_all(text, lit(r"\p{L}{6,}"), 0))
    return F.aggregate(
        words, make_state(lit(""), lit(0), lit(""), lit(0)), update_state, to_topic
    )


def profile_documents(
    docs: DataFrame,
    dimensions: Mapping[str, Column] | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per document with ``doc_id``, a string column per dimension, and ``n_tokens``.

    Dimensions default to ``source``, ``lang`` and a topic from ``infer_keyword_topic``. Token counts
    default to word counts.

    Null or empty texts have zero tokens, and long texts are not truncated. Rows with a null id are dropped,
    duplicate ids keep the lexicographically greatest text, and other columns are ignored.
    """
    text = col("text")
    dimensions = dimensions or {
        "source": col("source"),
        "lang": col("lang"),
        "topic": infer_keyword_topic(text),
    }
    dimension_cols = [
        value.cast("string").alias(name) for name, value in dimensions.items()
    ]
    token_count = greatest(
        count_words(text) if tokens is None else tokens, lit(0)
    ).cast("long")
    return materialize(
        deduplicate_by_id(docs).select(
            "doc_id", *dimension_cols, token_count.alias("n_tokens")
        )
    )


def compute_temperature_targets(
    profiles: DataFrame, dimensions: Sequence[str], exponent: float = 0.5
) -> dict[str, DataFrame]:
    """Weight each value by its token count raised to ``exponent``. Exponents below 1 upweight rare values.

    Every value with at least one token gets its own weight, including null.
    """
    targets = {}
    for dimension in dimensions:
        totals_df = profiles.groupBy(col(dimension).alias("value")).agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        targets[dimension] = totals_df.filter("n_tokens > 0").select(
            "value", F.pow("n_tokens", exponent).alias("weight")
        )
    return targets


def fit_mixture(
    profiles: DataFrame, targets: Targets, budget_share: float, max_epochs: float = 1.0
) -> Mixture:
    """Fit factors that sample ``budget_share`` of all tokens, split by the target weights of each dimension.

    Values without a weight are not sampled unless ``OTHER_VALUES`` has one. Sampling rates are capped at
    ``max_epochs``, and any value's shortfall is redistributed to the others. Empty input satisfies any targets.
    """
    if not targets or budget_share <= 0 or max_epochs <= 0:
        raise ValueError(
            "Give at least one dimension, and a positive budget and epoch limit."
        )
    weight_dfs, row_counts = zip(
        *(
            _build_weight_table(profiles.sparkSession, weights)
            for weights in targets.values()
        )
    )
    cells_df, cell_count = materialize_with_count(
        _aggregate_cell_totals(profiles, list(targets), weight_dfs, row_counts)
    )
    if cell_count + sum(row_counts) <= MAX_ROWS_IN_MEMORY:
        factors, gap = _rake_in_memory(cells_df, weight_dfs, budget_share, max_epochs)
    else:
        factors, gap = _rake_distributed(
            cells_df, weight_dfs, row_counts, budget_share, max_epochs
        )
    return Mixture(dict(zip(targets, factors)), max_epochs, gap)


def sample_mixture(profiles: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each document's sampling ``rate`` and its number of ``copies``, by stochastic rounding of the rate.

    Rounding uses a hash of the id, so the sample is deterministic across clusters and task retries.
    """
    uniform = (
        shiftrightunsigned(xxhash64(lit(f"mixture {seed}"), "doc_id"), 11) / 2.0**53
    )
    copies = floor("rate") + (uniform < col("rate") % 1).cast("long")
    return mixture.with_rates(profiles).withColumn("copies", copies)


def mix_documents(
    docs: DataFrame,
    targets: Targets | None = None,
    budget_share: float = 0.5,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Profile, fit and sample by source, language and topic. Targets default to ``compute_temperature_targets``.

    Returns one row per document, whether sampled or not. See ``profile_documents`` for edge cases. A null
    source, language or topic falls under ``OTHER_VALUES``, and empty input returns an empty result.
    """
    profiles = profile_documents(docs)
    targets = targets or compute_temperature_targets(
        profiles, ["source", "lang", "topic"]
    )
    return sample_mixture(
        profiles, fit_mixture(profiles, targets, budget_share, max_epochs), seed
    )


def rake(
    cells: Sequence[np.ndarray],
    tokens: np.ndarray,
    weights: Sequence[np.ndarray],
    budget: float,
    max_rate: float,
) -> tuple[list[np.ndarray], float]:
    """Rescale each dimension's factors in turn until all marginal totals converge to their targets.

    ``cells[d][i]`` is the class index of cell ``i`` in dimension ``d``, and ``tokens[i]`` is its token count.
    Returns the factors per class and the maximum absolute difference between an achieved and a target share.
    """
    factors = [(weight > 0).astype(float) for weight in weights]

    def compute_expected_tokens() -> np.ndarray:
        return tokens * np.minimum(
            prod(factor[cell] for factor, cell in zip(factors, cells)), max_rate
        )

    def compute_marginals(amounts: np.ndarray) -> list[np.ndarray]:
        return [
            np.bincount(cell, amounts, len(weight))
            for cell, weight in zip(cells, weights)
        ]

    supply = tokens * max_rate * (compute_expected_tokens() > 0)
    if not supply.any():
        return factors, float(tokens.any())
    targets = [
        _allocate_budget(weight, class_supply, budget)
        for weight, class_supply in zip(weights, compute_marginals(supply))
    ]
    for _ in range(_MAX_ITERATIONS):
        for cell, factor, target in zip(cells, factors, targets):
            marginal = np.bincount(cell, compute_expected_tokens(), len(target))
            scale = np.divide(
                target, marginal, out=np.ones_like(target), where=marginal > 0
            )
            factor[:] = np.clip(factor * scale, (factor > 0) / _MAX_FACTOR, _MAX_FACTOR)
        if all(
            np.abs(marginal - target).max() <= _TOLERANCE * budget
            for marginal, target in zip(
                compute_marginals(compute_expected_tokens()), targets
            )
        ):
            break
    gaps = [
        marginal / marginal.sum() - weight / weight.sum()
        for marginal, weight in zip(
            compute_marginals(compute_expected_tokens()), weights
        )
    ]
    return factors, float(np.abs(np.concatenate(gaps)).max())


def _allocate_budget(
    weights: np.ndarray, supply: np.ndarray, budget: float
) -> np.ndarray:
    """Split a budget by weight, capping each class at its supply and redistributing the excess."""
    allocations = supply.copy()
    is_uncapped = supply > 0
    while is_uncapped.any():
        shares = (
            (budget - allocations[~is_uncapped].sum())
            * weights
            / weights[is_uncapped].sum()
        )
        if (shares <= supply)[is_uncapped].all():
            return np.where(is_uncapped, shares, allocations)
        is_uncapped &= shares <= supply
    return allocations


def _build_weight_table(spark: SparkSession, weights: Weights) -> tuple[DataFrame, int]:
    """Return one ``value``/``weight`` row per class, always including ``OTHER_VALUES``, and the row count."""
    schema = pa.schema({"value": pa.string(), "weight": pa.float64()})
    if not isinstance(weights, DataFrame):
        weights = spark.createDataFrame(
            pa.table([list(weights), list(map(float, weights.values()))], schema=schema)
        )
    weight = col("weight").cast("double")
    weights_df = materialize(weights.select(col("value").cast("string"), weight))
    if not weights_df.filter(isnull(weight) | isnan(weight) | (weight < 0)).isEmpty():
        raise ValueError("Give no negative or missing weight.")
    default_df = spark.range(1, numPartitions=1).select(
        lit(OTHER_VALUES).cast("string"), lit(0.0)
    )
    return materialize_with_count(
        weights_df.union(default_df)
        .groupBy("value")
        .agg(F.sum("weight").alias("weight"))
    )


def _aggregate_cell_totals(
    profiles: DataFrame,
    dimensions: Sequence[str],
    weight_dfs: Sequence[DataFrame],
    row_counts: Sequence[int],
) -> DataFrame:
    """Sum ``n_tokens`` by ``class0``, ``class1``, etc., mapping values missing from the weight tables to null."""
    class_cols = [f"class{axis}" for axis in range(len(dimensions))]
    cells_df = profiles.select(*dimensions, "n_tokens").toDF(*class_cols, "n_tokens")
    for name, weight_df, row_count in zip(class_cols, weight_dfs, row_counts):
        joined_df = cells_df.join(
            with_join_hint(weight_df.select("value"), row_count),
            col(name) == col("value"),
            "left",
        )
        cells_df = joined_df.withColumn(name, col("value")).drop("value")
    return cells_df.groupBy(*class_cols).agg(
        F.sum("n_tokens").cast("double").alias("n_tokens")
    )


def _rake_in_memory(
    cells_df: DataFrame,
    weight_dfs: Sequence[DataFrame],
    budget_share: float,
    max_rate: float,
) -> tuple[list[DataFrame], float]:
    """Run ``rake`` on the driver. Inputs are sorted first so that sums do not depend on partitioning."""
    totals = cells_df.toArrow().sort_by(
        [(name, "ascending") for name in cells_df.columns]
    )
    weight_tables = [df.toArrow().sort_by("value") for df in weight_dfs]
    class_indices = [
        pc.index_in(totals[f"class{axis}"], table["value"]).to_numpy()
        for axis, table in enumerate(weight_tables)
    ]
    tokens = totals["n_tokens"].to_numpy()
    weights = [table["weight"].to_numpy() for table in weight_tables]
    factors, gap = rake(
        class_indices, tokens, weights, budget_share * tokens.sum(), max_rate
    )
    factor_tables = [
        pa.table({"value": table["value"], "factor": factor})
        for table, factor in zip(weight_tables, factors)
    ]
    return [
        materialize(cells_df.sparkSession.createDataFrame(table))
        for table in factor_tables
    ], gap


def _rake_distributed(
    cells_df: DataFrame,
    weight_dfs: Sequence[DataFrame],
    row_counts: Sequence[int],
    budget_share: float,
    max_rate: float,
) -> tuple[list[DataFrame], float]:
    """Run the ``rake`` algorithm as Spark joins. Only single-row aggregates are collected to the driver."""
    spark = cells_df.sparkSession
    axes = range(len(weight_dfs))
    tokens = col("n_tokens")
    factor = col("factor")
    target = col("goal")
    marginal = col("reached")
    factor_dfs = [
        df.withColumn("factor", (col("weight") > 0).cast("double")) for df in weight_dfs
    ]
    expected_tokens = tokens * least(
        prod(col(f"factor{axis}") for axis in axes), lit(float(max_rate))
    )

    def join_factors() -> DataFrame:
        joined_df = cells_df
        for axis in axes:
            lookup_df = with_join_hint(
                factor_dfs[axis].select("value", factor.alias(f"factor{axis}")),
                row_counts[axis],
            )
            joined_df = joined_df.join(
                lookup_df, col(f"class{axis}").eqNullSafe(col("value"))
            ).drop("value")
        return joined_df

    def compute_marginal(
        axis: int, amount: Column = expected_tokens, name: str = "reached"
    ) -> DataFrame:
        totals_df = (
            join_factors()
            .groupBy(col(f"class{axis}").alias("class"))
            .agg(F.sum(amount).alias(name))
        )
        return (
            factor_dfs[axis]
            .join(totals_df, col("value").eqNullSafe(col("class")), "left")
            .drop("class")
            .fillna(0, name)
        )

    def has_converged(axis: int) -> bool:
        return (
            _collect_scalar(compute_marginal(axis), F.max(F.abs(marginal - target)))
            <= _TOLERANCE * budget
        )

    budget = budget_share * _collect_scalar(cells_df, F.sum(tokens))
    if not _collect_scalar(join_factors(), F.sum(expected_tokens)):
        return [df.select("value", "factor") for df in factor_dfs], float(budget > 0)
    supply = when(expected_tokens > 0, tokens * max_rate)
    factor_dfs = [
        _with_allocated_budget(
            materialize(compute_marginal(axis, supply, "supply")), budget
        )
        for axis in axes
    ]
    scale = when(marginal > 0, target / marginal).otherwise(1.0)
    updated_factor = least(
        greatest(factor * scale, (factor > 0).cast("double") / _MAX_FACTOR),
        lit(_MAX_FACTOR),
    )
    scratch_dir = new_scratch_path(spark, "factors")
    for iteration in range(_MAX_ITERATIONS):
        for axis in axes:
            # Each iteration depends only on the previous one, so alternate between two paths per table.
            path = f"{scratch_dir}/{axis}-{iteration % 2}"
            updated_df = (
                compute_marginal(axis)
                .withColumn("factor", updated_factor)
                .drop("reached")
            )
            updated_df.write.parquet(path, mode="overwrite")
            factor_dfs[axis] = spark.read.schema(updated_df.schema).parquet(path)
        if all(map(has_converged, axes)):
            break
    share = marginal / _collect_scalar(join_factors(), F.sum(expected_tokens))
    target_shares = [
        col("weight") / _collect_scalar(df, F.sum("weight")) for df in weight_dfs
    ]
    gap = max(
        _collect_scalar(
            compute_marginal(axis), F.max(F.abs(share - target_shares[axis]))
        )
        for axis in axes
    )
    return [df.select("value", "factor") for df in factor_dfs], gap


def _with_allocated_budget(classes_df: DataFrame, budget: float) -> DataFrame:
    """Replace each class's ``supply`` with its allocated ``goal``. DataFrame version of ``_allocate_budget``."""
    weight, supply = col("weight"), col("supply")
    tokens_per_weight = 0.0
    while True:
        is_uncapped = (supply > 0) & (weight * tokens_per_weight <= supply)
        uncapped_weight, capped_supply = classes_df.agg(
            F.sum(when(is_uncapped, weight)), F.sum(when(~is_uncapped, supply))
        ).first()
        if uncapped_weight:
            tokens_per_weight = max(
                tokens_per_weight, (budget - (capped_supply or 0)) / uncapped_weight
            )
        if classes_df.filter(
            is_uncapped & (weight * tokens_per_weight > supply)
        ).isEmpty():
            return classes_df.withColumn(
                "goal", least(supply, weight * tokens_per_weight)
            ).drop("supply")


def _collect_scalar(df: DataFrame, aggregate: Column) -> float:
    return df.agg(aggregate).first()[0] or 0.0
