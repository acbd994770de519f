"""PageRank for skewed graphs, in which a few nodes have most of the edges."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.sources.folders import materialize

# Nodes with more edges than this are salted across multiple buckets.
EDGES_PER_PART = 10_000
# Iterations between lineage checkpoints reuse the same two shuffles of the edges.
_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class _BipartiteSide:
    """One side of a bipartite graph, described by its node key columns and its degree column."""

    key: list[str]
    degree: str

    def nodes(self, edges: DataFrame) -> DataFrame:
        return edges.groupBy(*self.key).agg(count("*").alias(self.degree))

    def gather(self, contributions: DataFrame) -> DataFrame:
        return contributions.groupBy(*self.key, self.degree).agg(
            F.sum("score").alias("score")
        )


def compute_page_rank(
    edges: DataFrame,
    base_scores: DataFrame,
    source_key: Sequence[str],
    target_key: Sequence[str],
    iterations: int,
    damping: float,
    edges_per_part: int = EDGES_PER_PART,
) -> DataFrame:
    """Compute personalised PageRank on a bipartite graph. Return the ``target_key`` columns, ``degree`` and ``score``.

    Each source starts with its base score and distributes it equally among its targets. Targets
    propagate theirs back, and a source's new score is ``damping`` times its incoming contributions
    plus ``1 - damping`` times its base score. The target scores sum to the total of the base scores.

    Args:
        edges: Distinct pairs of the ``source_key`` and ``target_key`` columns. Should be cheap to re-read.
        base_scores: The ``source_key`` columns and ``base``, with one row per source in ``edges``.
    """
    sources = _BipartiteSide(list(source_key), "source_degree")
    targets = _BipartiteSide(list(target_key), "degree")
    edges_with_degrees = materialize(
        join_skewed_lookup(
            join_skewed_lookup(edges, sources.nodes(edges), source_key),
            targets.nodes(edges),
            target_key,
        )
    )
    initial_scores = materialize(
        sources.nodes(edges).join(
            base_scores.withColumnRenamed("base", "score"), sources.key
        )
    )

    def propagate_scores(
        scores: DataFrame, senders: _BipartiteSide, receivers: _BipartiteSide
    ) -> DataFrame:
        """Return one score contribution per edge. Each sender's score is replicated once per salt bucket."""
        num_buckets = ceil(col(senders.degree) / edges_per_part)
        salted_edges = edges_with_degrees.withColumn(
            "part", pmod(xxhash64(*receivers.key), num_buckets)
        )
        contributions = scores.select(
            *senders.key,
            explode(sequence(lit(0), num_buckets - 1)).alias("part"),
            (col("score") / col(senders.degree)).alias("score"),
        )
        return salted_edges.join(contributions, [*senders.key, "part"]).select(
            *receivers.key, receivers.degree, "score"
        )

    scores = targets.gather(propagate_scores(initial_scores, sources, targets))
    for iteration in range(1, iterations):
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        damped_contributions = _scale_scores(
            propagate_scores(scores, targets, sources), damping
        )
        source_scores = sources.gather(
            damped_contributions.unionByName(_scale_scores(initial_scores, 1 - damping))
        )
        scores = targets.gather(propagate_scores(source_scores, sources, targets))
    return scores


def _scale_scores(scores: DataFrame, factor: float) -> DataFrame:
    return scores.withColumn("score", col("score") * factor)
