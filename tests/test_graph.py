import itertools
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest

from feedlake.graph import communities as sweeping
from feedlake.graph.communities import communities
from feedlake.graph.connectivity import connected_components, shortest_hops_from
from feedlake.graph.influence import influence
from feedlake.graph.threads import compute_subtree_engagement, find_thread_roots
from feedlake.queries.network import author_communities, author_influence_rank
from tests.building import MINUTE, NOON, cast, make_df, make_reaction, collect_sorted
from tests.comparing import fetch_sql_rows

EDGE_SCHEMA = "user bigint, author bigint, weight bigint"


def solve_pagerank(edges):
    """Compute reference PageRank scores by solving the linear system directly."""
    fids = sorted({fid for edge in edges for fid in edge[:2]})
    index_by_fid = {fid: n for n, fid in enumerate(fids)}
    adjacency = np.zeros((len(fids), len(fids)))
    for user, author, weight in edges:
        adjacency[index_by_fid[author], index_by_fid[user]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(fids)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(fids, np.linalg.solve(coefficients, np.full(len(fids), 0.15 / len(fids))))
    )


def assert_is_pagerank(ranks_df, edges):
    rows = ranks_df.collect()
    actual = {row.fid: row.influence for row in rows}
    assert actual == pytest.approx(solve_pagerank(edges), rel=1e-3)
    in_degrees = Counter(author for _, author, _ in edges)
    assert all(row.num_engagers == in_degrees[row.fid] for row in rows)


def test_influence_matches_pagerank_on_sample_tables(spark, sample_folder):
    edges = fetch_sql_rows(
        """SELECT e.fid, c.fid, count(*)
           FROM (SELECT reaction_id::TEXT, fid, target_hash FROM reactions
                 UNION SELECT hash, fid, parent_hash FROM casts) e
           JOIN (SELECT DISTINCT * FROM casts) c ON hash = target_hash AND e.fid <> c.fid
           GROUP BY ALL""",
        sample_folder,
    )
    assert_is_pagerank(author_influence_rank(spark, sample_folder), edges)


@pytest.mark.parametrize(
    "edges",
    [[(1, 2, 1)], [(1, 2, 5), (2, 1, 1), (3, 1, 1), (3, 4, 2), (4, -5, 1)]],
    ids=["one edge", "a pair that keeps all it gets"],
)
def test_influence_matches_pagerank_on_small_graphs(spark, edges):
    assert_is_pagerank(influence(make_df(spark, EDGE_SCHEMA, edges)), edges)


def test_connected_components_of_long_chain_large_star_and_pair(spark):
    chain = random.Random(4).sample(range(400), 400)
    star = range(1_000, 6_000)
    pairs = [
        *itertools.pairwise(chain),
        *((star[9], n) for n in star if n != star[9]),
        (-2, -1),
    ]
    components_df = connected_components(
        make_df(spark, "low bigint, high bigint", [tuple(sorted(p)) for p in pairs])
    )
    members = {}
    for fid, component in collect_sorted(components_df):
        members.setdefault(component, []).append(fid)
    assert sorted(members.values()) == [[-2, -1], sorted(chain), list(star)]


def test_shortest_paths_are_directed_and_break_ties_by_lowest_author_fid(spark):
    chain = [(n + 1, n, 1) for n in range(18)]
    extra_edges = [(50, 1, 1), (50, -1, 1), (-1, 0, 1), (0, 99, 1)]
    sources_df = make_df(spark, "fid bigint", [(0,), (0,), (77,)])
    hops_df = shortest_hops_from(
        sources_df, make_df(spark, EDGE_SCHEMA, chain + extra_edges)
    )
    expected_chain = [(n, n, n - 1) for n in range(1, 19)]
    assert collect_sorted(hops_df) == [
        (-1, 1, 0),
        (0, 0, None),
        *expected_chain,
        (50, 2, -1),
        (77, 0, None),
    ]


@pytest.mark.parametrize("depth", [1, 4, 5])
def test_thread_traversal_at_power_of_two_depth_boundaries(spark, depth):
    rows = [
        cast(f"h{n}", NOON - n * MINUTE, fid=n, parent_hash=f"h{n - 1}" if n else None)
        for n in range(depth + 1)
    ]
    casts_df = make_df(spark, "casts", rows * 2)
    assert collect_sorted(find_thread_roots(casts_df)) == [
        (f"h{n}", "h0", 0, n, False) for n in range(depth + 1)
    ]
    engagement_df = compute_subtree_engagement(
        casts_df, make_df(spark, "reactions", [make_reaction(1, f"h{depth}")] * 2)
    )
    expected = [
        (f"h{n}", 1, depth - n, depth - n, rows[n + 1]["ts"], 1) for n in range(depth)
    ]
    assert collect_sorted(engagement_df) == expected


def test_detects_planted_communities_despite_two_global_hubs(spark):
    rng = random.Random(5)
    users, size, hubs = range(240), 30, (-1, -2)
    weights = Counter()
    for user in users:
        members = range(user - user % size, user - user % size + size)
        targets = [*rng.choices(members, k=8), rng.choice(users), *hubs * 10]
        weights.update((user, author) for author in targets if author != user)
    edges_df = make_df(
        spark, EDGE_SCHEMA, [(*pair, weight) for pair, weight in weights.items()]
    )
    assignments = communities(edges_df).collect()
    assert sorted(row.fid for row in assignments) == [-2, -1, *users]
    sizes = Counter(row.community_fid for row in assignments)
    assert all(row.community_size == sizes[row.community_fid] for row in assignments)
    overlaps = Counter(
        (row.fid // size, row.community_fid) for row in assignments
    ).most_common(8)
    assert len({community for (_, community), _ in overlaps}) == 8
    assert sum(count for _, count in overlaps) >= 0.9 * len(users)


def test_communities_reach_local_modularity_optimum_after_more_than_ten_sweeps(spark):
    rng, users = random.Random(6), range(400)
    pairs = {tuple(sorted(rng.sample(users, 2))) for _ in range(2_400)}
    edges_df = make_df(spark, EDGE_SCHEMA, [(*pair, 1) for pair in pairs])
    with pytest.raises(RuntimeError, match="after 10 sweeps"):
        communities(edges_df, max_sweeps=10)
    community_by_fid = dict(
        collect_sorted(communities(edges_df), "fid", "community_fid")
    )
    symmetric_edges = [*pairs, *(pair[::-1] for pair in pairs)]
    volumes = Counter(community_by_fid[user] for user, _ in symmetric_edges)
    for user, community in community_by_fid.items():
        weights = Counter(
            community_by_fid[dst] for src, dst in symmetric_edges if src == user
        )
        adjusted_volumes = volumes - Counter({community: weights.total()})
        gains = {
            c: weights[c] - adjusted_volumes[c] * weights.total() / len(symmetric_edges)
            for c in {community, *weights}
        }
        assert gains[community] >= max(gains.values()) - 1e-4


def test_shared_followers_do_not_oscillate_between_two_hubs(spark):
    edges = [
        (user, hub, 1) for user in range(600) for hub in (-1, -2) if user % 3 != -hub
    ]
    communities_df = communities(make_df(spark, EDGE_SCHEMA, edges), max_sweeps=40)
    assert set(collect_sorted(communities_df, "community_size")) == {(301,)}


def test_communities_converge_on_sample_network(spark, sample_folder, monkeypatch):
    monkeypatch.setattr(
        "feedlake.queries.network.communities", partial(communities, small_graph=0)
    )
    original_choices = sweeping._choices
    vote_counts = []

    def choices_spy(votes_df, total_degree):
        vote_counts.append(votes_df.count())
        return original_choices(votes_df, total_degree)

    monkeypatch.setattr(sweeping, "_choices", choices_spy)
    result_pdf = author_communities(spark, sample_folder).toPandas()
    assert (
        result_pdf.community_size.max() < len(result_pdf) / 2
        and result_pdf.inside_share.mean() > 0.5
    )
    first_count, *_, penultimate_count, final_count = vote_counts
    assert first_count == final_count > 20 * penultimate_count


def test_empty_graph_has_no_communities(spark):
    assert communities(make_df(spark, EDGE_SCHEMA, [])).collect() == []
