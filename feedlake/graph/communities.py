"""Communities of users who engage mostly among themselves.

Plain label propagation lets one account that everybody engages with pull all users into a single
community. Here a user joins the neighbouring community that raises modularity most (Barber and
Clark, 2009): ties to it count only as far as they exceed what its size would give by chance.

While many users move, a sweep looks at everybody, with the ties packed in `tie_blocks`. Once few
do, sweeps look only at those and at the users close to them, and shuffle only their ties. The last
sweep is always a full one, and proves that nobody can gain.
"""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    when,
)

from feedlake.graph.edges import symmetrise_edges
from feedlake.graph.tie_blocks import BlockVotes, in_blocks
from feedlake.operators.joins import find_hot_keys, join_dimension, salted_join
from feedlake.sources.metrics import ObservedMetrics
from feedlake.sources.scratch import materialize

# If all users moved at once, neighbours would swap communities for ever.
_MOVE_FRACTION = 0.7
_MAX_SWEEPS = 1_000
# A local sweep takes more jobs than a full one, which outweighs shuffling up to this many ties.
_SMALL_GRAPH_THRESHOLD = 1_000_000
# Below this share of restless users, sweeps are local.
_ACTIVE_FRACTION_THRESHOLD = 0.02
# A local sweep looks at a user if this share of their ties leads to restless ones, which spares it
# the accounts that everybody engages with.
_NEAR_MOVE_MARGIN = 0.02


def communities(
    edges: DataFrame,
    max_sweeps: int = _MAX_SWEEPS,
    small_graph: int = _SMALL_GRAPH_THRESHOLD,
) -> DataFrame:
    """Per user: the community, named by its lowest fid, its size, and the user's `inside_share`.

    That is the share of the user's ties, by strength, that stay within the community. Sweeps go on
    until no user can gain by moving; if `max_sweeps` do not get there, the job fails. In a graph of
    no more ties than `small_graph`, all sweeps are full ones.
    """
    ties = materialize(_build_adjacency(edges), "ties")
    degrees = ties.groupBy("fid").agg(F.sum("strength").alias("degree"))
    members = materialize(degrees.withColumn("community", col("fid")), "communities")
    num_users, total_degree = members.selectExpr(
        "count(*)", "nvl(sum(degree), 1)"
    ).first()
    # A tie of no strength to oneself keeps a user's own community among the candidates.
    selves = members.selectExpr("fid", "fid AS neighbour", "0L AS strength", "degree")
    ties = salted_join(ties, members.drop("community"), "fid").unionByName(selves)
    ties = materialize(ties, "ties")
    sweeps = iter(range(max_sweeps))
    few = _ACTIVE_FRACTION_THRESHOLD * num_users if ties.count() > small_graph else 0

    with in_blocks(ties) as with_ties:
        for sweep in sweeps:
            votes = with_ties(_get_neighbour_communities(members, num_users))
            choices, num_restless = _choices(votes, total_degree)
            if not num_restless:
                return _label_communities(choices.withColumnRenamed("own", "community"))
            if num_restless > few:
                members = _apply_moves(choices, sweep, total_degree).drop("own")
            else:
                onward = itertools.chain([sweep], sweeps)
                members = _run_local_sweeps(
                    ties, members, choices, onward, total_degree
                )
            members = materialize(members, "communities")
    raise RuntimeError(f"users still gain by moving after {max_sweeps} sweeps")


def _build_adjacency(edges: DataFrame) -> DataFrame:
    # The logarithm keeps a pair that reacts to each other all day from outweighing everyone else.
    # Whole hundredths add up to the same sum in any order, which makes the result repeatable.
    strength = (100 * (1 + log(F.sum("weight")))).cast("bigint").alias("strength")
    return (
        symmetrise_edges(edges, "user", "author", "weight")
        .groupBy("fid", "neighbour")
        .agg(strength)
    )


def _choices(votes: DataFrame | BlockVotes, total_degree: int) -> tuple[DataFrame, int]:
    """The `_best_option` of each user who has votes, and how many of them are restless."""
    options = (
        votes.shortlist(total_degree)
        if isinstance(votes, BlockVotes)
        else _get_candidate_communities(votes)
    )
    choices = _select_best_community(options, total_degree)
    tally = ObservedMetrics(choices, restless=expr("count_if(best != own)"))
    return materialize(tally.rows, "choices"), tally.figures["restless"]


def _run_local_sweeps(
    ties: DataFrame,
    members: DataFrame,
    choices: DataFrame,
    sweeps: Iterator[int],
    total: int,
) -> DataFrame:
    """The members once local sweeps find nobody restless. Until then only the moves are stored."""
    volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
    volumes = materialize(volumes, "volumes")
    moves = None
    for sweep in sweeps:
        restless = choices.filter("best != own")
        latest = _apply_moves(restless, sweep, total).withColumn("sweep", lit(sweep))
        moves = (
            (latest if moves is None else latest.union(moves))
            .groupBy("fid", "degree")
            .agg(
                min_by("own", "sweep").alias("own"),
                max_by("community", "sweep").alias("community"),
                F.max("sweep").alias("sweep"),
            )
        )
        moves = materialize(moves, "moves")
        votes = _get_local_votes(ties, members, volumes, moves, restless)
        choices, num_restless = _choices(votes, total)
        if not num_restless:
            break
    return _moved(members, moves)


def _get_local_votes(
    ties: DataFrame,
    members: DataFrame,
    volumes: DataFrame,
    moves: DataFrame,
    restless: DataFrame,
) -> DataFrame:
    """The ties of the restless and of those close to them, with where each neighbour is by now."""
    stirred = join_dimension(
        ties, restless.selectExpr("fid AS neighbour"), "neighbour", "left_semi"
    )
    shares = stirred.groupBy("fid").agg(expr("sum(strength) / max(degree) AS share"))
    watched = (
        shares.filter(col("share") >= _NEAR_MOVE_MARGIN)
        .select("fid")
        .union(restless.select("fid"))
    )
    their_ties = materialize(
        join_dimension(ties, watched, "fid", "left_semi"), "local-ties"
    )
    around = join_dimension(
        members, their_ties.selectExpr("neighbour AS fid"), "fid", "left_semi"
    )
    around = materialize(_moved(around, moves), "local-members")
    flows = moves.selectExpr("stack(2, community, degree, own, -degree)")
    totals = join_dimension(
        volumes, around.select("community"), "community", "left_semi"
    ).union(flows)
    current = totals.groupBy("community").agg(F.sum("volume").alias("volume"))
    placed = join_dimension(
        their_ties, around.selectExpr("fid AS neighbour", "community"), "neighbour"
    )
    return join_dimension(placed, current, "community")


def _moved(members: DataFrame, moves: DataFrame) -> DataFrame:
    marked = join_dimension(
        members, moves.selectExpr("fid", "community AS next"), "fid", "left"
    )
    return marked.select(
        "fid", "degree", coalesce("next", "community").alias("community")
    )


def _apply_moves(choices: DataFrame, sweep: int, total_degree: int) -> DataFrame:
    """Each user's `own` community, and their `community` once some who can gain have moved.

    Others who enter or leave the same communities change their volumes, and can use up a user's
    lead. So a small lead is acted on only rarely where much is in flux. Otherwise the followers of
    two large accounts would stampede from one's community to the other's and back for ever.
    """
    restless = choices.filter("best != own")
    ends = restless.select(explode(array("own", "best")).alias("community"), "degree")
    flux = ends.groupBy("community").sum("degree")
    for end in ("own", "best"):
        restless = join_dimension(restless, flux.toDF(end, f"{end}_flux"), end)
    at_risk = expr(
        f"greatest(own_flux + best_flux - 2 * degree, 1) / {total_degree} * degree"
    )
    least_chance = expr("degree / (own_flux + best_flux)")
    chance = least(greatest(col("lead") / at_risk, least_chance), lit(_MOVE_FRACTION))
    draw = F.hash("fid", lit(sweep)) / 2**32 + 0.5
    community = when(draw < chance, col("best")).otherwise(col("own"))
    content = choices.filter("best = own").selectExpr(
        "fid", "degree", "own", "own AS community"
    )
    return content.union(restless.select("fid", "degree", "own", community))


def _get_neighbour_communities(members: DataFrame, num_users: int) -> DataFrame:
    """Each `neighbour` with their community and its `volume`, the sum of its members' degrees."""
    volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
    hot = find_hot_keys(members, "community", num_users)
    placed = salted_join(members, volumes, "community", hot=hot)
    return placed.selectExpr("fid AS neighbour", "community", "volume")


def _get_candidate_communities(votes: DataFrame) -> DataFrame:
    """Per user and neighbouring community, the `pull` of their ties to it."""
    return votes.groupBy("fid", "degree", "community", "volume").agg(
        F.sum("strength").alias("pull"),
        expr("bool_or(fid = neighbour)").alias("is_own"),
    )


def _select_best_community(options: DataFrame, total_degree: int) -> DataFrame:
    """Per user: their `own` community with its `pull`, and the `best` with its `lead`.

    `BlockVotes.shortlist` must rank options by the same worth.
    """
    gain = f"pull - (volume - if(is_own, degree, 0)) / {total_degree} * degree"
    # Far less than any real difference: equal gains go to staying put, or else by a hash.
    tie_break = "if(is_own, 1, hash(community) / 2147483648) / 1000"
    worth = expr(f"{gain} + {tie_break}")
    best = max_by("community", worth)
    lead = F.max(worth) - max_by(worth, "is_own")
    own = max_by("community", "is_own").alias("own"), max_by("pull", "is_own").alias(
        "pull"
    )
    return options.groupBy("fid", "degree").agg(
        *own, best.alias("best"), lead.alias("lead")
    )


def _label_communities(own: DataFrame) -> DataFrame:
    names = own.groupBy("community").agg(
        F.min("fid").alias("community_fid"), count("*").alias("community_size")
    )
    inside_share = (col("pull") / col("degree")).alias("inside_share")
    named = salted_join(own, names, "community")
    return named.select("fid", "community_fid", "community_size", inside_share)
