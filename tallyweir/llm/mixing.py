"""Sampling a corpus to target mixture weights over a hierarchy such as domain, language and source.

The token budget is allocated top-down: each node splits its quota among its children by weight. A
child's shortfall is redistributed to its siblings, and to its parent's siblings only once those are
exhausted. Each leaf then fills its quota with full epochs plus one partial epoch, taken in a seeded
random order. Every step runs as a Spark job, so the tree can be as large as the data and the leaves
can be heavily skewed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.operators.ordered import Ordering, with_running_aggregates
from tallyweir.workspace import materialize

# Each epoch is ordered by a 62-bit hash, whose range is split into _NUM_BLOCKS blocks per leaf.
_ORDER_BITS = 62
_NUM_BLOCKS = 1 << 12


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a column and the weight of each value relative to its siblings.

    A key may also be a tuple giving a node's full path, which takes precedence over a plain value.
    Unlisted values, including null, default to ``otherwise``. A weight of 0 excludes the node.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    otherwise: float = 1.0


@dataclass(frozen=True)
class MixtureConfig:
    """The hierarchy and its budget: a number of ``tokens`` or, if unset, a ``share`` of the corpus.

    No document is sampled more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = chain.from_iterable(
            [*level.weights.values(), level.otherwise] for level in self.levels
        )
        if (
            not self.levels
            or min(*weights, self.share, self.tokens or 0, self.max_epochs) < 0
        ):
            raise ValueError(
                "A mixture needs a level, and no weight or amount may be negative"
            )

    def path(self) -> Column:
        """Return a row's root-to-leaf path as an array of strings."""
        return F.array(*[F.col(level.column).cast("string") for level in self.levels])


def allocate_token_quotas(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Assign a token ``quota`` to each ``(path, available)`` leaf.

    The quotas sum to the budget, unless it exceeds the capacity of the leaves with nonzero weight.
    """
    depths = range(1, len(config.levels) + 1)
    is_included = (
        F.least(F.lit(1.0), *[_node_weight(config, depth) for depth in depths]) > 0
    )
    leaves = leaves.withColumn(
        "capacity",
        F.when(is_included, F.col("available") * config.max_epochs).otherwise(0),
    )
    budget = config.tokens
    if budget is None:
        budget = round(config.share * (leaves.agg(F.sum("available")).first()[0] or 0))

    quotas = None
    for depth in depths:
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(
                F.sum("available").alias("available"),
                F.sum("capacity").alias("capacity"),
            )
            .withColumn("parent", F.slice("path", 1, depth - 1))
            .withColumn("weight", _node_weight(config, depth))
        )
        if quotas is None:
            nodes = nodes.withColumn("budget", F.lit(budget).cast("bigint"))
        else:
            nodes = nodes.join(
                quotas.selectExpr("path AS parent", "quota AS budget"), "parent"
            )
        quotas = _allocate_among_siblings(nodes)
    return quotas.select("path", "available", "quota")


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | str, key: str = "doc_id"
) -> DataFrame:
    """Return each row once per zero-based ``epoch`` in which it is sampled, dropping unsampled rows.

    A document is included in its leaf's final, partial epoch if its midpoint falls within the quota,
    so a leaf misses its quota by at most half a document. Null is a regular value in the hierarchy,
    and null or negative ``tokens`` count as 0. Rows in a leaf that share a key, including a null key,
    are sampled together. Token counts are computed once, and the rows themselves are only filtered.
    """
    token_counts = materialize(
        docs.select(
            config.path().alias("path"),
            F.xxhash64(key).alias("identity"),
            F.greatest(tokens, F.lit(0)).cast("bigint").alias("tokens"),
        ),
        "sizes",
    )
    leaves = materialize(
        token_counts.groupBy("path").agg(F.sum("tokens").alias("available")), "leaves"
    )
    epoch_plan = materialize(
        allocate_token_quotas(leaves, config)
        .where("quota > 0")
        .selectExpr(
            "path",
            "cast(quota DIV available AS int) AS epochs",
            "quota % available AS rest",
        ),
        "quotas",
    )
    # Materialize for size statistics: Spark broadcasts small cutoffs and otherwise splits skewed leaves.
    cutoffs = materialize(
        epoch_plan.join(
            _partial_epoch_cutoffs(token_counts, epoch_plan, config), "path", "left"
        ),
        "cuts",
    )

    passthrough_cols = [name for name in docs.columns if name != "epoch"]
    rows = docs.select(
        F.struct(*passthrough_cols).alias("row"),
        config.path().alias("path"),
        F.xxhash64(key).alias("identity"),
    )
    in_partial_epoch = F.coalesce(
        _shuffle_position(config) <= F.col("last_position"), F.lit(False)
    )
    return (
        rows.join(cutoffs, "path")
        .select("row", (F.col("epochs") + in_partial_epoch.cast("int")).alias("uses"))
        .selectExpr(
            "row.*",
            "explode(filter(sequence(0, uses), epoch -> epoch < uses)) AS epoch",
        )
    )


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by water-filling, in order of saturation.

    A child's ``level`` is the allocation per unit of weight if all earlier children are saturated.
    The maximum over the siblings is the true level. Rounding the running sum keeps the total exact.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_level = F.try_divide("capacity", "weight")
    saturation_window = sibling_window.orderBy(saturation_level, "path")
    preceding_capacity = F.sum("capacity").over(saturation_window) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(saturation_level.desc(), F.desc("path"))
    )
    return (
        nodes.withColumn(
            "level",
            F.try_divide(F.col("budget") - preceding_capacity, remaining_weight),
        )
        .withColumn(
            "level", F.coalesce(F.max("level").over(sibling_window), F.lit(0.0))
        )
        .withColumn("exact", F.least("capacity", F.col("weight") * F.col("level")))
        .withColumn(
            "running", F.round(F.sum("exact").over(saturation_window)).cast("bigint")
        )
        .withColumn(
            "quota", F.col("running") - F.lag("running", 1, 0).over(saturation_window)
        )
        .select("path", "available", F.least("quota", "capacity").alias("quota"))
    )


def _partial_epoch_cutoffs(
    token_counts: DataFrame, epoch_plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return the inclusive cutoff ``last_position`` for each leaf that has a partial epoch."""
    tokens_by_position = (
        token_counts.join(epoch_plan.where("rest > 0"), "path")
        .groupBy("path", "rest", _shuffle_position(config).alias("position"))
        .agg(F.sum("tokens").alias("tokens"))
    )
    ordering = Ordering(["path"], "position", (1 << _ORDER_BITS) // _NUM_BLOCKS)
    return (
        with_running_aggregates(tokens_by_position, ordering, through=(F.sum, "tokens"))
        .where("2 * through - tokens < 2 * rest")
        .groupBy("path")
        .agg(F.max("position").alias("last_position"))
    )


def _shuffle_position(config: MixtureConfig) -> Column:
    """Return a document's pseudorandom sort key in its leaf's final epoch; it varies by epoch."""
    position_hash = F.xxhash64(F.lit(config.seed), "epochs", "identity")
    return F.shiftrightunsigned(position_hash, 64 - _ORDER_BITS)


def _node_weight(config: MixtureConfig, depth: int) -> Column:
    """Return the weight of the node at ``depth`` along the ``path`` column."""
    level = config.levels[depth - 1]
    weight = F.when(F.lit(False), 0.0)
    for node in sorted(level.weights, key=lambda node: not isinstance(node, tuple)):
        if isinstance(node, tuple):
            matches_node = F.slice("path", 1, depth) == F.array(*map(F.lit, node))
        else:
            matches_node = F.col("path")[depth - 1] == node
        weight = weight.when(matches_node, float(level.weights[node]))
    return weight.otherwise(float(level.otherwise))
