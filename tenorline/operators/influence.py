"""Compute user influence as personalized PageRank over the links between users.

In each iteration, 85% of a user's rank is split evenly across their outgoing links. The other 15%,
plus the full rank of dangling users (those with no outgoing links), teleports to the seeds by weight.

Redistributing that rank would require a global sum per iteration. Instead, a synthetic pool vertex
represents all dangling users and links to the seeds. Each iteration is then one join and one
aggregation, and several iterations run in a single Spark job.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tenorline.operators.joins import (
    SALT,
    JoinSide,
    find_hot_keys,
    replicate_per_salt,
    add_salt,
)
from tenorline.runtime import (
    SHUFFLE_PARTITIONS,
    cached,
    checkpoint,
    bind_to_session,
    materialize_with_metrics,
    create_isolated_session,
    shuffle_partitions,
)

DAMPING = 0.85
ITERATIONS_PER_JOB = 6
_EXTRAPOLATE_AFTER_JOBS = 3
# Cannot collide with a real account, since handles are never empty.
_POOL_VERTEX_ID = ""
# Bounds on links per task: enough to amortize task startup, but few enough to fit in one task.
_MIN_LINKS_PER_TASK = 25_000
_MAX_LINKS_PER_TASK = 5_000_000


def page_rank(links: DataFrame, seeds: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute each reached user's ``influence`` to within a relative ``tolerance`` of its converged value.

    ``links`` holds distinct ``src``, ``dst`` pairs and should be checkpointed, as it is read twice.
    ``seeds`` has ``userid`` and ``weight`` columns.
    """
    with _Walk.over(links, seeds) as walk:
        # Each iteration shrinks the error by the damping factor, so a per-job change within this
        # threshold bounds the remaining error, even for the highest-ranked user.
        decay_iterations = math.log(
            max(walk.seed_count, 1) / (1 - DAMPING)
        ) / -math.log(DAMPING)
        threshold = tolerance / (
            decay_iterations / ITERATIONS_PER_JOB
            + 1 / (1 - DAMPING**ITERATIONS_PER_JOB)
        )
        before = walk.advance(walk.start(), ITERATIONS_PER_JOB)
        for job in count(2):
            after = walk.advance(before, ITERATIONS_PER_JOB)
            deltas = _changes(before, after)
            max_relative_delta = deltas.agg(
                F.max(try_divide(F.abs("change"), F.abs("value")))
            ).first()[0]
            if (max_relative_delta or 0.0) <= threshold:
                return walk.finish(after)
            before = _extrapolate(deltas) if job == _EXTRAPOLATE_AFTER_JOBS else after


def page_rank_fixed_iterations(
    links: DataFrame, seeds: DataFrame, steps: int
) -> DataFrame:
    """Compute each reached user's ``influence`` after exactly ``steps`` iterations from the seed weights."""
    with _Walk.over(links, seeds) as walk:
        ranks = walk.start()
        for completed_steps in range(0, steps, ITERATIONS_PER_JOB):
            ranks = walk.advance(
                ranks, min(ITERATIONS_PER_JOB, steps - completed_steps)
            )
        return walk.finish(ranks)


class _Walk:
    """Power iteration over links that are partitioned once by source, with hot sources salted."""

    def __init__(
        self,
        transitions: DataFrame,
        pooled_links: DataFrame,
        hot_keys: DataFrame | None,
        seed_count: int,
    ):
        self._shares = transitions
        self._pooled = pooled_links
        self._hot = hot_keys
        self.seed_count = seed_count

    @classmethod
    @contextmanager
    def over(cls, links: DataFrame, seeds: DataFrame) -> Iterator["_Walk"]:
        spark = links.sparkSession
        seeds = JoinSide(seeds.filter(col("weight") > 0), total=F.sum("weight"))
        transitions, metrics = materialize_with_metrics(
            checkpoint, _shares(links, seeds), links=F.count("*")
        )
        pooled_links = transitions.select("src", col("holder").alias("dst"), "share")
        hot_keys = checkpoint(find_hot_keys(pooled_links, ["src"]))
        if hot_keys.isEmpty():
            hot_keys, join_keys = None, ["src"]
        else:
            pooled_links = add_salt(pooled_links, ["src"], hot_keys)
            join_keys = ["src", SALT]
        # Each task adds driver overhead per iteration, so exceed the core count only if the link count requires it.
        cores = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        num_partitions = min(cores, math.ceil(metrics["links"] / _MIN_LINKS_PER_TASK))
        num_partitions = max(
            num_partitions, math.ceil(metrics["links"] / _MAX_LINKS_PER_TASK)
        )
        # Disable AQE: re-planning after every shuffle would cost more than the iterations, and
        # would discard the partitioning that avoids reshuffling the links.
        session = create_isolated_session(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                SHUFFLE_PARTITIONS: str(num_partitions),
            },
        )
        with cached(
            bind_to_session(pooled_links, session)
            .repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
        ) as partitioned:
            yield cls(transitions, partitioned, hot_keys, seeds.count)

    def start(self) -> DataFrame:
        """Assign all initial rank to the pool vertex. The first iteration distributes it to the seeds."""
        one_row = self._pooled.sparkSession.range(1, numPartitions=1)
        return one_row.select(
            lit(_POOL_VERTEX_ID).alias("src"), lit(1.0).alias("value")
        )

    def advance(self, ranks: DataFrame, steps: int) -> DataFrame:
        for _ in range(steps):
            if self._hot is None:
                links_with_ranks = self._pooled.hint("merge").join(ranks, "src")
            else:
                links_with_ranks = self._pooled.hint("merge").join(
                    replicate_per_salt(ranks, ["src"], self._hot), ["src", SALT]
                )
            ranks = _sum_contributions(links_with_ranks)
        return checkpoint(ranks)

    def finish(self, ranks: DataFrame) -> DataFrame:
        """Run a final iteration that assigns rank to the dangling users instead of the pool vertex."""
        final_ranks = _sum_contributions(
            JoinSide(ranks).joined_to(self._shares, ["src"])
        )
        return final_ranks.filter(col("value") > 0).toDF("userid", "influence")


def _shares(links: DataFrame, seeds: JoinSide) -> DataFrame:
    """Compute each link's transition probability (``share``) and ``holder``: ``dst``, or the pool if dangling."""
    out_degrees = JoinSide(links.groupBy("src").agg(F.count("*").alias("degree")))
    user_links = out_degrees.joined_to(links, ["src"], size="degree").select(
        "src", "dst", (1 / col("degree")).alias("share")
    )
    normalized_weight = col("weight") / lit(seeds.measures["total"])
    teleport_links = seeds.rows.select(
        lit(_POOL_VERTEX_ID), "userid", normalized_weight
    )
    # A zero-weight self-loop ensures the pool vertex has a rank row in every iteration.
    pool_self_loop = links.sparkSession.range(1, numPartitions=1).select(
        lit(_POOL_VERTEX_ID), lit(_POOL_VERTEX_ID), lit(0.0)
    )
    all_links = out_degrees.joined_to(
        user_links.union(teleport_links).union(pool_self_loop),
        ["dst"],
        "left",
        src="dst",
    )
    pooled_dst = (
        when(col("degree").isNull(), _POOL_VERTEX_ID)
        .otherwise(col("dst"))
        .alias("holder")
    )
    return all_links.select("src", "dst", pooled_dst, "share")


def _sum_contributions(links_with_ranks: DataFrame) -> DataFrame:
    outgoing_rank = DAMPING * col("value") + when(
        col("src") == _POOL_VERTEX_ID, 1 - DAMPING
    ).otherwise(0.0)
    return links_with_ranks.groupBy(col("dst").alias("src")).agg(
        F.sum(outgoing_rank * col("share")).alias("value")
    )


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    joined = after.join(before.withColumnRenamed("value", "before"), "src", "left")
    delta = col("value") - coalesce("before", lit(0.0))
    return joined.select("src", "value", delta.alias("change"))


def _extrapolate(deltas: DataFrame) -> DataFrame:
    """Extrapolate the ranks to cancel the slowest-decaying error term, saving a third of the iterations.

    Closed cycles of users converge at exactly the damping rate (Haveliwala et al.,
    "Computing PageRank using Power Extrapolation", 2003). The convergence check is unaffected.
    """
    decay_rate = DAMPING**ITERATIONS_PER_JOB
    extrapolated = col("value") + col("change") * decay_rate / (1 - decay_rate)
    return checkpoint(deltas.select("src", extrapolated.alias("value")))
