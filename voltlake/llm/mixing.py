"""Mix sources to target weights with capped water-filling, using only DataFrame functions.

Each source is allocated a share of the word budget proportional to its weight, capped at
``max_epochs`` times its size. The excess from capped sources is redistributed by weight until no
source exceeds its cap. For example, a source allocated 1.3 epochs contributes every document once,
plus a second copy of the first documents in seeded hash order, up to 0.3 of its words. The sampled
word count is therefore within half a document of the target.

Any number of sources is supported, and no task holds an entire source. Sampling depends only on a
few values per source, so the texts are never shuffled as long as those values can be broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.literals import constant, named_column
from voltlake.llm.frames import (
    skew_join_groups,
    with_hash_stripes,
    with_range_stripes,
    with_running_total,
)
from voltlake.runtime import (
    materialize,
    create_small_dataframe,
    repartition_if_few_files,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A source-to-weight mapping, or a DataFrame with ``source`` and ``weight`` columns.
Weights = Mapping[str | None, float] | DataFrame


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. The budget is ``budget_share`` times the corpus word count.

    Null is treated as a regular source. Sources without a positive weight are excluded, and weights
    of duplicate source entries are summed. If all weighted sources reach their caps, the mix stays
    below the budget.
    """

    weights: Weights
    budget_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        if not (self.budget_share >= 0 and self.max_epochs >= 0):
            raise ValueError("The budget and the number of epochs must not be negative")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``size`` (word count), the source's ``source_size`` and ``target``,
    ``taken`` (words sampled across all copies), ``copies`` and ``source``.

    Null and blank texts have size 0, and a source of size 0 has target 0 and no copies. Documents
    are never split, regardless of length. Ids may be null or duplicated; rows with the same id,
    text and source are sampled together as one long document. The result depends on the seed but
    not on row order. Empty input returns an empty result; other columns are ignored.
    """
    word_counts = _count_words(docs, config)
    return skew_join_groups(
        word_counts, _compute_quotas(word_counts, config), "source", "documents"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (_copy_count() * F.col("size")).alias("taken"),
        _copy_count().alias("copies"),
        "source",
    )


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as often as `plan_mix` specifies."""
    quotas = _compute_quotas(_count_words(docs, config), config)
    rows = docs.select(*_source_and_sampling_hash(config), F.struct("*").alias("row"))
    repeats = F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
    return (
        skew_join_groups(rows, quotas, "source", "documents")
        .select("row", repeats)
        .select("row.*")
    )


def cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    order = [F.asc_nulls_last("source")]
    sources = docs.select(named_column(source_column).alias("source")).distinct()
    striped = with_range_stripes(sources, order).withColumn("corpus", F.lit(0))
    ranked = with_running_total(striped, "corpus", order, F.lit(1), "place")
    weight = constant(list(pattern), "array<double>")[
        (F.col("place") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _source_and_sampling_hash(config: MixConfig) -> list[Column]:
    sampling_hash = F.xxhash64(
        F.lit(config.seed),
        named_column(config.id_column),
        named_column(config.text_column),
    )
    return [
        named_column(config.source_column).alias("source"),
        sampling_hash.alias("draw"),
    ]


def _count_words(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_id, text, source = map(
        named_column, (config.id_column, config.text_column, config.source_column)
    )
    word_count = (
        F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    projected = repartition_if_few_files(docs.select(doc_id, text, source))
    return materialize(
        projected.select(
            doc_id.alias("doc_id"), word_count, *_source_and_sampling_hash(config)
        )
    )


def _copy_count() -> Column:
    return F.col("whole_epochs") + F.when(
        F.col("draw") <= F.col("last_draw"), 1
    ).otherwise(0)


def _compute_quotas(word_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, full epoch count and inclusive hash cutoff for an extra copy."""
    targets = _compute_targets(word_counts, config)
    sizes_by_hash = word_counts.groupBy("source", "draw").agg(
        F.sum("size").alias("size")
    )
    cumulative = with_running_total(
        with_hash_stripes(sizes_by_hash, "draw"),
        "source",
        ["draw"],
        F.col("size"),
        "before",
    )
    remainder = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    hash_cutoffs = (
        skew_join_groups(cumulative, targets, "source", "documents")
        .filter(F.col("before") + F.col("size") / 2 < remainder)
        .groupBy(F.col("source").alias("drawn_source"))
        .agg(F.max("draw").alias("last_draw"))
    )
    join_condition = F.col("source").eqNullSafe(F.col("drawn_source"))
    return materialize(
        targets.join(hash_cutoffs, join_condition, "left").drop("drawn_source")
    )


def _compute_targets(word_counts: DataFrame, config: MixConfig) -> DataFrame:
    weights = config.weights
    if isinstance(weights, Mapping):
        rows = (
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        )
        weights = create_small_dataframe(
            word_counts.sparkSession, rows, "source string, weight double"
        )
    weights = (
        weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
        .groupBy(F.col("source").alias("weighted_source"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        word_counts.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(weights, F.col("source").eqNullSafe(F.col("weighted_source")), "left")
        .fillna({"weight": 0.0})
    )
    cap = F.col("source_size") * float(config.max_epochs)
    target = F.least(
        cap, F.col("weight") * _words_per_unit_weight(sources, cap, config.budget_share)
    )
    epochs = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources.select(
        "source",
        "source_size",
        "documents",
        target.alias("target"),
        F.floor(epochs).alias("whole_epochs"),
    )


def _words_per_unit_weight(
    sources: DataFrame, cap: Column, budget_share: float
) -> float:
    """Compute the words allocated per unit of weight after redistributing capped sources' excess."""
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level
