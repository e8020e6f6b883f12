import random
from collections import Counter

import numpy as np
import pytest

from feedlake.llm import queries, simhash
from tests.building import make_df, collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def expected_groups(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    group_by_fp = brute_force.hamming_groups(set(fingerprints))
    ids_by_group = {}
    for (id, _), fp in zip(rows, fingerprints):
        ids_by_group.setdefault(group_by_fp[fp], []).extend([] if id is None else [id])
    min_id_by_fp = {
        fp: min(ids_by_group[group], default=None) for fp, group in group_by_fp.items()
    }
    return sort_rows(
        (id, fp, min_id_by_fp[fp]) for (id, _), fp in zip(rows, fingerprints)
    )


def flip_bits(value, bits):
    return (value ^ sum(1 << bit for bit in bits)) % 2**64


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    rows = collect_sorted(queries.read_table(spark, sample_folder), "doc_id", "text")
    expected = [
        (id, f"{fp:016x}", group_id) for id, fp, group_id in expected_groups(rows)
    ]
    assert collect_sorted(queries.simhash_groups(spark, sample_folder)) == expected
    assert (
        len({row[2] for row in expected})
        < len({row[1] for row in expected})
        < len(rows)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_cases_match_brute_force(spark):
    groups = simhash.near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    ).collect()
    unsigned_rows = sort_rows((id, fp % 2**64, group_id) for id, fp, group_id in groups)
    assert unsigned_rows == expected_groups(make_edge_case_rows())


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(4, 10_000), (4, 60), (2, 100), (0, 2)]
)
def test_bucket_splitting_preserves_connected_components(spark, distance, bucket_size):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    fingerprints = {
        flip_bits(centre, rng.sample(range(64), rng.randint(2, 7))) for _ in range(700)
    }
    for _ in range(500):
        chain.append(
            flip_bits(chain[-1], rng.sample(range(64), distance + rng.randint(0, 1)))
        )
    signed_fps = {fp - (fp >> 63 << 64) for fp in fingerprints.union(chain)}
    fingerprints_df = make_df(spark, "fingerprint bigint", [(fp,) for fp in signed_fps])
    links = simhash.hamming_links(fingerprints_df, distance, bucket_size).collect()
    assert brute_force.connected_components(
        signed_fps, links
    ) == brute_force.hamming_groups(signed_fps, distance)
    assert len(links) < 5 * len(signed_fps)


def test_groups_dense_cluster_exactly_with_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(5)
    levels = []
    original_search = simhash.search_levels
    centre, fingerprints = rng.getrandbits(64), set()
    while len(fingerprints) < 25_000:
        distance = rng.choice([2, *[3] * 30, 5, 7, 9])
        fingerprints.add(flip_bits(centre, rng.sample(range(64), distance)))
    values = np.array(sorted(fingerprints), np.uint64)

    def search_spy(*args):
        levels.extend(original_search(*args))
        return levels

    monkeypatch.setattr(simhash, "search_levels", search_spy)
    fingerprints_df = make_df(
        spark, "fingerprint bigint", list(zip(values.view(np.int64)))
    )
    endpoints = np.searchsorted(
        values,
        np.array(simhash.hamming_links(fingerprints_df).collect()).view(np.uint64),
    )
    actual = simhash._union_pairs(np.arange(25_000), *endpoints.T)
    expected = np.full(25_000, -1)
    for root in range(25_000):
        stack = [root] * int(expected[root] < 0)
        while stack:
            neighbour_mask = (np.bitwise_count(values ^ values[stack.pop()]) <= 4) & (
                expected < 0
            )
            expected[neighbour_mask] = root
            stack += np.flatnonzero(neighbour_mask).tolist()
    assert np.array_equal(actual, expected) and 100 < len(set(expected)) < 5_000

    buckets = [
        bucket
        for _, level_df in levels
        for (bucket,) in level_df.select("all.group").collect()
    ]
    num_pairs = (
        sum(
            len(bucket) ** 2 - sum(n * n for n in Counter(bucket).values())
            for bucket in buckets
        )
        / 2
    )
    assert num_pairs < 0.1 * 25_000**2 / 2 and sum(map(len, buckets)) < 6 * 25_000


@pytest.mark.parametrize(
    ("differences", "passes"),
    [
        ("01111", True),
        ("00040", False),
        ("02000", False),
        ("00004", True),
        ("00005", False),
    ],
)
def test_prunes_pair_when_segment_chain_exceeds_distance_bound(differences, passes):
    segment_masks = np.array([[0xFF << 8 * segment for segment in range(5)]], np.uint64)
    fingerprint = sum(
        (2 ** int(bits) - 1) << 8 * segment for segment, bits in enumerate(differences)
    )
    pair = np.array([0, fingerprint], np.uint64)
    ((matches, _),) = simhash._find_close_pairs(
        pair, pair, np.array([2]), segment_masks
    )
    assert len(matches) == passes


def test_keeps_one_full_row_per_group(spark):
    long_text = generate_text(3_000, "original")
    rows = [
        *make_edge_case_rows(),
        (20, f"{long_text} more"),
        *((id, long_text.upper()) for id in range(21, 3_000)),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = simhash.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert [id for (id,) in collect_sorted(deduped_df, "doc_id")] == [
        None,
        None,
        -8,
        1,
        4,
        5,
        7,
        7,
        20,
        2**62,
    ]


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_preserves_input_columns(spark):
    input_df = with_conflicting_columns(make_documents_df(spark, [(1, "a")]))
    assert_preserves_columns(input_df, simhash.with_simhash(input_df), ["fingerprint"])
