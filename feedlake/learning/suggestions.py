"""Suggest channels to authors using item-based collaborative filtering.

The model is a table of all channel pairs with an author in common, weighted by the fraction of the
first channel's authors who also use the second. A candidate's score is the sum of its weights from
all channels an author uses, plus a small popularity prior. Scoring is a join, so it scales to any
number of channels.

An author with n channels produces n^2 pairs, so *wide* authors (those with very many channels) are
excluded from pair generation. The model stores their channels instead, and their contribution to
each weight is added at scoring time.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
)

from feedlake.functions.clock import timestamp_literal
from feedlake.learning.evaluation import report_evaluation
from feedlake.operators.channels import with_all_channels
from feedlake.operators.joins import join_dimension
from feedlake.operators.overlap import closest_channels, jaccard
from feedlake.operators.ranking import top_k, with_running_total
from feedlake.session import get_shuffle_partitions
from feedlake.sources.scratch import materialize

MAX_AUTHOR_CHANNELS = 500

# Smoothing prior: channels with few authors are a weak signal of their authors' preferences.
_PRIOR_AUTHORS = 10
_POPULARITY_WEIGHT = 0.1
# Decimal sums are order-independent, so equal scores tie exactly.
_WEIGHT_TYPE = "decimal(27, 18)"
_SCORE_DIGITS = 10


def suggest_channels(
    casts: DataFrame, channels: DataFrame, cutoff: datetime, path: str, k: int = 5
) -> DataFrame:
    """Train on casts before `cutoff`, save the model to `path`, and suggest `k` channels per author.

    Reports how many authors later used a suggested channel, compared with a popularity baseline.
    """
    spark = casts.sparkSession
    before_cutoff = (col("ts") < timestamp_literal(cutoff)).alias("early")
    posts = with_all_channels(
        casts.select("fid", "parent_url", before_cutoff), channels, "parent_url"
    )
    interactions = posts.groupBy("fid", "channel").agg(bool_or("early").alias("early"))
    interactions = materialize(interactions, "channel-uses")
    train = interactions.filter("early")
    holdout = interactions.filter("NOT early")
    fit_suggestions(train, path)
    ranked = materialize(rank_channels(train, path, k), "ranked")
    hits = (
        ranked.join(holdout, ["fid", "channel"])
        .groupBy("method")
        .agg(count_distinct("fid"))
    )
    report_evaluation(
        spark, path, {"hits": {"model": 0, "popularity": 0} | dict(hits.collect())}
    )
    return ranked.filter(col("method") == "model").select(
        "fid", "rank", "channel", "score"
    )


def fit_suggestions(
    interactions: DataFrame, path: str, wide_author: int = MAX_AUTHOR_CHANNELS
) -> None:
    """Fit the model on distinct (`fid`, `channel`) rows and write its tables to `path`.

    The tables are `popularity`, `neighbours` for authors with up to `wide_author` channels, and
    `wide_uses` for the rest. The threshold affects the model's size but not its scores.
    """
    spark = interactions.sparkSession
    interactions = interactions.select("fid", "channel")
    author_counts = interactions.groupBy("channel").count()
    ranked = with_running_total(
        author_counts, "place", lit(1), [desc("count"), "channel"]
    )
    prior = _POPULARITY_WEIGHT * col("count") / ranked.agg(F.max("count")).first()[0]
    author_weight = (
        (1 / (col("count") + _PRIOR_AUTHORS))
        .cast("decimal(18, 18)")
        .alias("per_author")
    )
    popularity = ranked.select("channel", "place", prior.alias("prior"), author_weight)
    popularity.write.parquet(f"{path}/popularity")

    wide_fids = materialize(
        interactions.groupBy("fid").count().filter(col("count") > wide_author), "wide"
    )
    join_dimension(interactions, wide_fids, "fid", "left_semi").write.parquet(
        f"{path}/wide_uses"
    )
    pairs = closest_channels(
        join_dimension(interactions, wide_fids, "fid", "left_anti"), None, jaccard
    )
    weighted_pairs = join_dimension(
        pairs, spark.read.parquet(f"{path}/popularity"), "channel"
    )
    weight = (col("num_shared").cast("decimal(12)") * col("per_author")).cast(
        _WEIGHT_TYPE
    )
    neighbours = weighted_pairs.select(
        "channel", "other_channel", weight.alias("weight")
    )
    neighbours.write.parquet(f"{path}/neighbours")


def rank_channels(interactions: DataFrame, path: str, k: int) -> DataFrame:
    """Return each author's top `k` unused channels per `method`: 'model' and 'popularity'.

    Authors who use the same channels get the same list, so each distinct set is scored once.
    """
    used_channels = sort_array(collect_set("channel")).alias("channels")
    authors = materialize(
        interactions.groupBy("fid").agg(used_channels), "author-channels"
    )
    channel_sets = authors.select("channels").distinct()
    channel_sets = materialize(
        channel_sets.withColumn("set_id", monotonically_increasing_id()), "scored-sets"
    )
    entries = collect_list(struct("method", "channel", "score", "rank")).alias("best")
    suggestions = _rank_for_sets(channel_sets, path, k).groupBy("set_id").agg(entries)
    suggestions = materialize(
        suggestions.join(channel_sets, "set_id"), "set-suggestions"
    )
    return join_dimension(authors, suggestions, "channels").select(
        "fid", inline("best")
    )


def _rank_for_sets(channel_sets: DataFrame, path: str, k: int) -> DataFrame:
    """Return the top `k` channels per `set_id` and `method`, excluding the set's own `channels`.

    The candidates for a set of n channels are all their neighbours and the n + k most popular
    channels. No other channel could outscore the unused ones among these.
    """
    spark = channel_sets.sparkSession
    neighbours = spark.read.parquet(f"{path}/neighbours")
    popularity = spark.read.parquet(f"{path}/popularity")
    # Repartition first: the join fans out, so even a small input file needs many tasks.
    repartitioned = channel_sets.repartition(get_shuffle_partitions(spark), "set_id")
    members = repartitioned.select("set_id", explode("channels").alias("channel"))
    related = join_dimension(members, neighbours, "channel")
    related = related.selectExpr("set_id", "other_channel", "weight", "false")
    popularity_rank = explode(sequence(lit(1), size("channels") + k)).alias("place")
    top_ranks = channel_sets.select("set_id", popularity_rank)
    popular = join_dimension(top_ranks, popularity, "place").selectExpr(
        "set_id", "channel", "0", "false"
    )
    used = members.selectExpr("set_id", "channel", "0 AS weight", "true AS used")
    candidates = used.union(related).union(popular)
    wide_interactions = spark.read.parquet(f"{path}/wide_uses")
    if has_wide_authors := not wide_interactions.isEmpty():
        groups = _build_channel_groups(wide_interactions, popularity)
        group_scores = _score_channel_groups(members, wide_interactions, groups)
        candidates = candidates.union(
            _get_top_group_candidates(
                channel_sets.join(group_scores, "set_id"), groups, k
            )
        )
    totals = candidates.groupBy("set_id", "channel").agg(
        F.sum("weight").cast(_WEIGHT_TYPE).alias("weight"),
        bool_or("used").alias("used"),
    )
    unused = totals.filter("NOT used")
    if has_wide_authors:
        with_group = join_dimension(
            unused, groups.select("channel", "circle"), "channel", "left"
        )
        with_group_score = with_group.join(group_scores, ["set_id", "circle"], "left")
        unused = with_group_score.withColumn("weight", expr("weight + nvl(share, 0)"))
    model_score = f"round(weight, {_SCORE_DIGITS}) + prior"
    scores = f"stack(2, 'model', {model_score}, 'popularity', prior) AS (method, score)"
    scored = join_dimension(unused, popularity, "channel").selectExpr("*", scores)
    return top_k(scored, ["set_id", "method"], [desc("score"), "channel"], k)


def _build_channel_groups(
    wide_interactions: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Group channels that have exactly the same wide authors, with `circle` as the group id.

    `seat` is a global row number, ordered by group and then by descending popularity.
    """
    group_id = sha2(sort_array(collect_list("fid")).cast("string"), 256).alias("circle")
    groups = (
        wide_interactions.groupBy("channel").agg(group_id).join(popularity, "channel")
    )
    numbered = with_running_total(groups, "seat", lit(1), ["circle", "place"])
    return materialize(
        numbered.select("channel", "circle", "seat", "per_author"), "circles"
    )


def _score_channel_groups(
    members: DataFrame, wide_interactions: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return `share`, the weight that wide authors add to each channel, per `set_id` and group."""
    wide_channels = materialize(wide_interactions.join(groups, "channel"), "wide-uses")
    overlaps = join_dimension(members, wide_channels, "channel").groupBy(
        "set_id", "fid"
    )
    affinities = overlaps.agg(F.sum("per_author").cast(_WEIGHT_TYPE).alias("affinity"))
    with_group = join_dimension(
        affinities, wide_channels.select("fid", "circle").distinct(), "fid"
    )
    group_scores = with_group.groupBy("set_id", "circle").agg(
        F.sum("affinity").cast(_WEIGHT_TYPE).alias("share")
    )
    return materialize(group_scores, "circle-shares")


def _get_top_group_candidates(
    set_groups: DataFrame, groups: DataFrame, k: int
) -> DataFrame:
    """Return the most popular channels of each group matched to a set, as candidates.

    All channels in a group get the same `share`, so the rest cannot win on that weight alone.
    """
    bounds = groups.groupBy("circle").agg(
        F.min("seat").alias("first"), F.max("seat").alias("last")
    )
    row_numbers = f"explode(sequence(first, least(last, first + size(channels) + {k} - 1))) AS seat"
    top_channels = join_dimension(
        join_dimension(set_groups, bounds, "circle").selectExpr("set_id", row_numbers),
        groups,
        "seat",
    )
    return top_channels.selectExpr("set_id", "channel", "0", "false")
