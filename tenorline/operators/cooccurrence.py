"""Exact tag co-occurrence counts.

Pair counting is quadratic in the size of a basket (a sentence or a post). These optimizations
reduce the cost without changing the result:

* Tags that appear in only one basket cannot reach the minimum support of two, and are pruned.
* Pairs are generated from blocks of bounded size. Most baskets fit in one block; larger ones are
  split, and their block pairs are distributed across tasks. Identical blocks, such as those from a
  sentence repeated in many posts, are deduplicated and weighted by their count.
* Finding each tag's top related tags does not require exploding the few giant baskets. Each gets a
  bit, each tag gets a membership bitmask, and the overlap of two masks is added to the pair's count.
  Tags with the same mask tie, so only the first few are candidates for pairs seen only in giant baskets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tenorline.operators.joins import JoinSide, skew_join
from tenorline.operators.ranking import top_k, top_per_group
from tenorline.runtime import materialize_with_metrics, save_table, shuffle_partitions

MIN_SHARED = 2
BLOCK_SIZE = 128
GIANT_BASKET_SIZE = 2048
# Limited by the bitmask width. Any additional giant baskets are split into blocks like regular ones.
MAX_GIANT_BASKETS = 63


class Cooccurrence:
    """Tag pairs that co-occur in at least two baskets, where ``basket_cols`` is the basket key.

    ``members`` holds the distinct (basket, tag) rows. ``counts`` holds the basket count (``own``)
    of every tag that appears in at least two. A pair's ``lift`` is the ratio of its observed
    co-occurrence count to the count expected by chance.
    """

    def __init__(
        self,
        tags: DataFrame,
        basket_cols: Sequence[str],
        block_size: int = BLOCK_SIZE,
        giant_size: int = GIANT_BASKET_SIZE,
    ):
        basket_cols = list(basket_cols)
        self.members = save_table(tags.select(*basket_cols, "tag").distinct())
        tag_counts = self.members.groupBy("tag").agg(count("*").alias("own"))
        self.counts = JoinSide(tag_counts.filter(col("own") >= MIN_SHARED))

        large_baskets, metrics = materialize_with_metrics(
            lambda sizes: JoinSide(
                sizes.filter(col("size") > min(block_size, giant_size))
            ),
            self.members.groupBy(basket_cols).agg(count("*").alias("size")),
            baskets=count("*"),
            largest=coalesce(F.max("size"), lit(0)),
        )
        self._baskets = metrics["baskets"]
        frequent_members = self.counts.joined_to(self.members, ["tag"], "left_semi")

        self._listing = (frequent_members, basket_cols, large_baskets, block_size)
        self._masks = None
        if metrics["largest"] > giant_size:
            giant_baskets = top_k(
                large_baskets.rows.filter(col("size") > giant_size),
                [desc("size"), *basket_cols],
                MAX_GIANT_BASKETS,
            )
            basket_bits = broadcast(
                giant_baskets.select(
                    *basket_cols, _bit_mask(col("rank_no") - 1).alias("bit")
                )
            )
            self._masks = JoinSide(
                frequent_members.join(basket_bits, basket_cols)
                .groupBy("tag")
                .agg(bit_or("bit").alias("mask"))
            )
            frequent_members = frequent_members.join(
                basket_bits, basket_cols, "left_anti"
            )

        self._pairs = _count_tag_pairs(
            frequent_members, basket_cols, large_baskets, block_size
        )
        if self._masks is not None:
            self._pairs = _add_giant_basket_counts(self._pairs, self._masks)

    def pairs(self) -> DataFrame:
        """Return each unordered pair with ``shared`` and ``lift``. Expands all baskets, including giant ones."""
        pair_counts = _count_tag_pairs(*self._listing)
        unique_pairs = pair_counts.filter(
            (col("tag") < col("related_tag")) & (col("shared") >= MIN_SHARED)
        )
        return self._with_lift(unique_pairs).select(
            "tag", "related_tag", "shared", "lift"
        )

    def related(self, k: int = 5) -> DataFrame:
        """Return each tag's top ``k`` related tags by co-occurrence count, across baskets of all sizes."""
        pairs = (
            self._pairs
            if self._masks is None
            else _add_top_k_candidates(self._pairs, self._masks.rows, k)
        )
        top_pairs = top_per_group(
            pairs.filter(col("shared") >= MIN_SHARED), ["tag"], _ranking_order(), k
        )
        return self._with_lift(top_pairs).select(
            "tag", "rank_no", "related_tag", "shared", "lift"
        )

    def _with_lift(self, pairs: DataFrame) -> DataFrame:
        with_counts = self.counts.joined_to(pairs, ["tag"])
        with_counts = self.counts.joined_to(
            with_counts, ["related_tag"], tag="related_tag", own="other"
        )
        count_product = col("own").cast("double") * col("other")
        return with_counts.withColumn(
            "lift", col("shared").cast("double") * self._baskets / count_product
        )


def _count_tag_pairs(
    members: DataFrame, basket_cols: list[str], large_baskets: JoinSide, block_size: int
) -> DataFrame:
    """Count ``shared`` baskets per ordered tag pair. ``large_baskets`` has the ``size`` of each basket to split."""
    members = large_baskets.joined_to(members, basket_cols, "left", size="size").fillna(
        1, ["size"]
    )
    block_id = pmod(xxhash64("tag"), ceil(col("size") / block_size)).alias("block")
    blocks = members.groupBy(*basket_cols, "size", block_id).agg(
        sort_array(collect_list("tag")).alias("tags")
    )
    cooccurrences = _pair_within_blocks(blocks)
    if large_baskets.count:
        cooccurrences = cooccurrences.unionByName(
            _pair_across_blocks(blocks.filter(col("size") > block_size), basket_cols)
        )
    pair_counts = (
        cooccurrences.select("tag", explode("partners").alias("partner"), "copies")
        .groupBy(
            least("tag", "partner").alias("a"), greatest("tag", "partner").alias("b")
        )
        .agg(F.sum("copies").alias("shared"))
    )
    both_directions = [
        struct(col(x).alias("tag"), col(y).alias("related_tag"))
        for x, y in ("ab", "ba")
    ]
    return pair_counts.select(inline(array(*both_directions)), "shared")


def _pair_within_blocks(blocks: DataFrame) -> DataFrame:
    """Pair each tag with the tags that follow it in its block, as ``partners``."""
    distinct_blocks = (
        blocks.filter(size("tags") > 1).groupBy("tags").agg(count("*").alias("copies"))
    )
    exploded = distinct_blocks.select("*", posexplode("tags").alias("position", "tag"))
    return exploded.select(
        "tag",
        F.slice("tags", col("position") + 2, size("tags")).alias("partners"),
        "copies",
    )


def _pair_across_blocks(blocks: DataFrame, basket_cols: list[str]) -> DataFrame:
    """Pair each tag with the tags of every preceding block in its basket, one row per block."""
    preceding_block_id = explode(sequence(lit(0), col("block") - 1))
    return (
        blocks.filter(col("block") > 0)
        .select(*basket_cols, "tags", preceding_block_id.alias("block"))
        .join(
            blocks.select(*basket_cols, "block", col("tags").alias("partners")),
            [*basket_cols, "block"],
        )
        .groupBy("tags", "partners")
        .agg(count("*").alias("copies"))
        .select(explode("tags").alias("tag"), "partners", "copies")
    )


def _add_giant_basket_counts(pairs: DataFrame, masks: JoinSide) -> DataFrame:
    """Add co-occurrences in giant baskets to each pair's ``shared`` count."""
    with_masks = masks.joined_to(pairs, ["tag"], "left")
    with_masks = masks.joined_to(
        with_masks, ["related_tag"], "left", tag="related_tag", mask="other"
    )
    giant_basket_count = coalesce(
        bit_count(col("mask").bitwiseAND(col("other"))), lit(0)
    )
    return with_masks.select(
        "tag", "related_tag", (col("shared") + giant_basket_count).alias("shared")
    )


def _add_top_k_candidates(pairs: DataFrame, masks: DataFrame, k: int) -> DataFrame:
    """Add pairs that co-occur only in giant baskets and could rank in a tag's top ``k``."""
    eligible = masks.filter(bit_count("mask") >= MIN_SHARED)
    # Take k + 1 because a tag may itself be one of the candidates for its own mask.
    joined = skew_join(eligible, _top_tags_per_mask(eligible, k + 1), ["mask"])
    candidates = joined.filter(col("tag") != col("related_tag")).select(pairs.columns)
    # A candidate that also co-occurs in a regular basket already has its full count in pairs, so take the max.
    return (
        pairs.unionByName(candidates)
        .groupBy("tag", "related_tag")
        .agg(F.max("shared").alias("shared"))
    )


def _top_tags_per_mask(masks: DataFrame, k: int) -> DataFrame:
    """For each distinct ``mask``, return the ``k`` tags that share the most giant baskets with it."""

    def explode_set_bits(df: DataFrame, mask_col: str) -> DataFrame:
        bits = transform(sequence(lit(0), lit(MAX_GIANT_BASKETS - 1)), _bit_mask)
        return df.withColumn(
            "bit",
            explode(F.filter(bits, lambda bit: bit.bitwiseAND(col(mask_col)) != 0)),
        )

    num_buckets = shuffle_partitions(masks.sparkSession)
    query_masks = explode_set_bits(masks.select("mask").distinct(), "mask")
    query_masks = query_masks.withColumn(
        "piece", pmod(xxhash64("mask"), lit(num_buckets))
    )
    top_tags = top_per_group(
        masks.toDF("related_tag", "other"), ["other"], ["related_tag"], k
    ).drop("rank_no")
    candidates = explode_set_bits(top_tags, "other").withColumn(
        "piece", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    shared_bits = col("mask").bitwiseAND(col("other"))
    # Two masks match once per shared bit; deduplicate by keeping only the match on the lowest one.
    matches = query_masks.join(candidates, ["bit", "piece"]).filter(
        shared_bits.bitwiseAND(-shared_bits) == col("bit")
    )
    shared_counts = matches.select(
        "mask", "related_tag", bit_count(shared_bits).alias("shared")
    )
    return top_per_group(
        shared_counts.filter(col("shared") >= MIN_SHARED), ["mask"], _ranking_order(), k
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _ranking_order() -> list[Column | str]:
    return [desc("shared"), "related_tag"]
