"""Corpus mixing by allocating a token budget over a hierarchy of weighted groups.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to
its siblings first, and only a shortfall that they cannot cover is redistributed at the level above.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    create_map,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    size,
    try_element_at,
    when,
    xxhash64,
)

from meterflow.llm.columns import pack_row, text_or_empty, unpack_row, words
from meterflow.llm.skew import hash_range_bucket, join_skewed_lookup
from meterflow.operators.hot_keys import salted_join
from meterflow.operators.offsets import exclusive_running_sum, with_offset
from meterflow.workspace import ScratchSpace, materialize, scratch

_REFINEMENT_BITS = (7, 14)
_CLASS_KEY = ["parent", "weight", "capacity"]


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a corpus mix.

    ``weights`` maps each hierarchy column, top level first, to the relative weights of its values.
    Unlisted values, including null, get ``default_weight``. The budget is ``tokens`` if set, and
    otherwise ``share`` times the corpus token count. No document is used more than ``max_epochs``
    times.
    """

    weights: Mapping[str, Mapping[str, float]]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self):
        explicit_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            min(*explicit_weights, self.default_weight, self.share, self.tokens or 0)
            < 0
        ):
            raise ValueError("Weights and budgets cannot be negative.")
        if not self.weights or self.max_epochs < 1:
            raise ValueError("A recipe needs at least one level and one epoch.")

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at the 1-based ``depth`` of a row's ``path``."""
        level_weights = list(self.weights.values())[depth - 1]
        entries = [
            lit(item)
            for name, value in level_weights.items()
            for item in (name, float(value))
        ]
        explicit_weight = try_element_at(create_map(*entries), col("path")[depth - 1])
        return coalesce(explicit_weight, lit(float(self.default_weight)))


def _compute_weighted_shares(classes: DataFrame) -> DataFrame:
    """Split each ``parent``'s budget by weighted water-filling, capping each child at its capacity.

    Each input row is a class of ``n`` children with the same weight and capacity. Every child gets
    ``whole`` tokens, and the first ``n_rounded_up`` children of a class get one more.
    """
    parent_window = Window.partitionBy("parent")
    n = col("n")
    capacity = col("capacity")
    weight = col("weight")
    sort_keys = (capacity / weight, capacity, weight)
    reverse_window = parent_window.orderBy(*(key.desc() for key in sort_keys))
    # Each candidate level assumes that all earlier classes are saturated. That never overestimates
    # the water level and is exact for one class, so the maximum is the true level.
    remaining_budget = col("budget") - exclusive_running_sum(
        n * capacity, ["parent"], *sort_keys
    )
    levels = classes.withColumn(
        "level", remaining_budget / F.sum(n * weight).over(reverse_window)
    )
    exact_share = least(capacity, F.max("level").over(parent_window) * weight)
    shares = levels.withColumn("exact", exact_share).withColumn("whole", floor("exact"))
    remainder = col("budget") - F.sum(n * col("whole")).over(parent_window)
    n_eligible = when(col("whole") < capacity, n).otherwise(0)
    n_preceding = exclusive_running_sum(
        n_eligible, ["parent"], col("whole") - col("exact"), *sort_keys
    )
    return shares.select(
        *_CLASS_KEY,
        "whole",
        least(n_eligible, remainder - n_preceding).alias("n_rounded_up")
    )


def _split_parent_budgets(children: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute each child's ``quota`` of its parent's budget.

    A parent may have millions of children, such as hosts, so children with equal weight and
    capacity are aggregated into one class. For t tokens, there are fewer than sqrt(2 t) classes per
    weight.
    """
    classes = (
        children.groupBy(*_CLASS_KEY).agg(count("*").alias("n")).join(budgets, "parent")
    )
    indexed = with_offset(
        children, _CLASS_KEY, hash_range_bucket(xxhash64("path")), ["path"], lit(1)
    )
    return salted_join(
        indexed, _compute_weighted_shares(classes), _CLASS_KEY
    ).selectExpr("path", "whole + bigint(offset < n_rounded_up) AS quota")


def _ancestor_path(depth: int) -> Column:
    return F.slice("path", 1, depth)


def allocate_quotas(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add an integer token ``quota`` to ``leaves``, which have a ``path`` and a token ``supply``.

    The quotas sum to the budget, or to the total capacity if that is smaller. Subtrees with weight
    0 get no tokens.
    """
    depths = range(1, len(config.weights) + 1)
    eligible_leaves = leaves.filter(array_min(array(*map(config.weight, depths))) > 0)
    budget = (
        F.sum("supply") * config.share if config.tokens is None else lit(config.tokens)
    )
    quotas = leaves.groupBy(_ancestor_path(0).alias("path")).agg(
        floor(budget).alias("quota")
    )
    with scratch(leaves.sparkSession) as workspace:
        for depth in depths:
            nodes = eligible_leaves.groupBy(_ancestor_path(depth).alias("path")).agg(
                (F.sum("supply") * config.max_epochs).alias("capacity")
            )
            node_cols = {
                "parent": _ancestor_path(depth - 1),
                "weight": config.weight(depth),
            }
            quotas = workspace.keep(
                _split_parent_budgets(
                    nodes.withColumns(node_cols), quotas.toDF("parent", "budget")
                )
            )
        return materialize(leaves.join(quotas, "path", "left").fillna(0, ["quota"]))


def _shuffle_key(config: MixConfig, epoch_col: str) -> Column:
    """Return the seeded hash that orders documents within an epoch."""
    return xxhash64(lit(config.seed), epoch_col, "identity")


def _find_epoch_cutoffs(
    doc_sizes: DataFrame, plan: DataFrame, config: MixConfig, workspace: ScratchSpace
) -> DataFrame:
    """Find the shuffle key (``cut``) that ends each leaf's last epoch, and the tokens taken there.

    The cutoff is narrowed down with token totals over successively finer hash ranges, so only a
    small fraction of each leaf is sorted.
    """

    def find_cutoff_bucket(df: DataFrame, bucket_col: str) -> DataFrame:
        totals = df.groupBy("path", "wanted", bucket_col).agg(
            F.sum("n_tokens").alias("n_tokens"), count("*").alias("n_rows")
        )
        remaining_tokens = col("wanted") - exclusive_running_sum(
            "n_tokens", ["path"], bucket_col
        )
        return totals.withColumn("wanted", remaining_tokens).filter(
            "wanted BETWEEN 1 AND n_tokens"
        )

    candidates = join_skewed_lookup(doc_sizes, plan, "path").withColumns(
        {"cut": _shuffle_key(config, "epochs"), "wanted": expr("quota % supply")}
    )
    for bits in _REFINEMENT_BITS:
        candidates = candidates.withColumn("range", shiftright("cut", 64 - bits))
        cutoff_ranges = workspace.keep(
            find_cutoff_bucket(candidates, "range").select("path", "range", "wanted")
        )
        candidates = workspace.keep(
            candidates.drop("wanted").join(cutoff_ranges, ["path", "range"])
        )
    cutoffs = find_cutoff_bucket(candidates, "cut")
    return cutoffs.selectExpr("path", "cut", "ceil(wanted / n_rows) AS cut_tokens")


def mix_documents(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample documents to match the target mix, returning one row per use of a document.

    Adds ``epoch``, ``draw``, ``n_tokens`` and ``tokens_taken``. Each leaf's documents are read epoch
    by epoch, ordered by the seeded ``draw``, until the quota is reached. Texts are never truncated;
    ``tokens_taken`` is less than ``n_tokens`` only for the document at the cutoff.

    ``tokens`` gives a document's token count, and defaults to its word count plus one end-of-text
    token. Every row counts as at least 1, so null and empty texts can be sampled. Null group values
    form their own group. Duplicate rows all count and are sampled together; at the cutoff they split
    the remaining quota evenly, rounded up. Empty input gives empty output.
    """
    token_count = size(words(text_or_empty())) + 1 if tokens is None else tokens
    packed = docs.select(
        pack_row(),
        array(*(col(level).cast("string") for level in config.weights)).alias("path"),
        xxhash64("doc_id", "text").alias("identity"),
        greatest(token_count.cast("long"), lit(1)).alias("n_tokens"),
    )
    with scratch(docs.sparkSession) as workspace:
        doc_sizes = workspace.keep(packed.drop("row"))
        leaves = doc_sizes.groupBy("path").agg(
            count("*").alias("n_docs"), F.sum("n_tokens").alias("supply")
        )
        plan = allocate_quotas(workspace.keep(leaves), config).withColumn(
            "epochs", expr("quota DIV supply")
        )
        plan = materialize(
            plan.join(
                _find_epoch_cutoffs(doc_sizes, plan, config, workspace), "path", "left"
            )
        )

    sampled = (
        join_skewed_lookup(packed, plan, "path")
        .withColumn("epoch", expr("explode(sequence(0L, epochs))"))
        .withColumn("draw", _shuffle_key(config, "epoch"))
        .filter("epoch < epochs OR draw <= cut")
        .selectExpr(
            "*",
            "if(epoch = epochs AND draw = cut, cut_tokens, n_tokens) AS tokens_taken",
        )
    )
    return unpack_row(sampled, "epoch", "draw", "n_tokens", "tokens_taken")
