import random

import pytest
from pyspark.sql.functions import col, count_if

from feedlake.llm import set_links
from feedlake.llm.set_dedup import drop_similar_sets, group_similar_sets
from feedlake.llm.set_links import LinkRule
from tests.building import collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    huge_text,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BIGRAM_RULE = LinkRule(shingle_words=2)


@pytest.fixture
def seated_pairs(monkeypatch):
    """Record the number of candidate pairs in each call to `set_links._tiles`."""
    original_tiles, pair_counts = set_links._tiles, []

    def tiles_spy(candidates_df, shapes):
        num_pairs = count_if("hosts") * count_if(~col("hosts"))
        pair_counts.append(
            sum(
                count
                for _, count in candidates_df.groupBy("meeting")
                .agg(num_pairs)
                .collect()
            )
        )
        return original_tiles(candidates_df, shapes)

    monkeypatch.setattr(set_links, "_tiles", tiles_spy)
    return pair_counts


def make_near_duplicates(count, max_edits, seed, first_id=0):
    """Generate copies of a 100-word text, each with some words randomly replaced."""
    rng, rows = random.Random(seed), []
    for doc_id in range(first_id, first_id + count):
        words = [f"{seed}{pos}" for pos in range(100)]
        for pos in rng.sample(range(100), rng.randint(1, max_edits)):
            words[pos] = f"edit{rng.randrange(5)}"
        rows.append((doc_id, " ".join(words)))
    return rows


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def assert_equals_brute_force(spark, rows, rule):
    groups = collect_sorted(group_similar_sets(make_documents_df(spark, rows), rule))
    expected = brute_force.jaccard_groups(rows, rule.shingle_words)
    assert groups == sort_rows(
        (id, size, component_id, id == component_id)
        for id, size, component_id in expected
    )
    return groups


def test_groups_edge_cases_threshold_ties_and_transitive_chains(spark):
    at_threshold = [
        (20, make_numbered_words(0, 6)),
        (21, make_numbered_words(0, 5)),
        (22, "ONE"),
        (23, "one one"),
    ]
    below_threshold = [
        (24, make_numbered_words(1_000, 1_101)),
        (25, make_numbered_words(1_000, 1_080)),
    ]
    chain = [
        (200 - n, make_numbered_words(2_000 + 10 * n, 2_100 + 10 * n))
        for n in range(40)
    ]
    large_docs = [(30, huge_text()), (31, huge_text()[50_000:])]
    rows = make_edge_case_rows() + at_threshold + below_threshold + chain + large_docs
    groups = assert_equals_brute_force(spark, rows, BIGRAM_RULE)
    component_by_doc = {id: component_id for id, _, component_id, _ in groups}
    assert [component_by_doc[id] for id in (2, 21, 22, 23, 25, 31, 200)] == [
        2,
        20,
        4,
        23,
        25,
        30,
        161,
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_tiling_preserves_links_at_cluster_boundaries(spark, seated_pairs):
    rows = make_near_duplicates(400, 12, "a") + make_near_duplicates(
        150, 9, "b", first_id=-150
    )
    boundary_rows = [(1_000 + id, f"{text} tail") for id, text in rows[::5]]
    groups = assert_equals_brute_force(
        spark, rows + boundary_rows, LinkRule(2, block_shingles=4_000)
    )
    assert 50 < len({component_id for _, _, component_id, _ in groups}) < 400
    # Two unclustered texts are paired once in each direction, however many buckets they share.
    assert sum(seated_pairs) < len(groups) ** 2


def test_large_clusters_and_templates_need_few_comparisons_per_document(
    spark, seated_pairs
):
    """The two clusters share LSH buckets without matching, as do all pages of the template."""
    rows = [(id, f"{make_numbered_words(0, 100)} page{id}") for id in range(4_000)]
    rows += [
        (id, f"{make_numbered_words(14, 114)} page{id}") for id in range(4_000, 6_000)
    ]
    page_ids = range(6_000, 9_000)
    rows += [
        (
            id,
            f"{make_numbered_words(200, 300)} {make_numbered_words(20 * id, 20 * id + 18)}",
        )
        for id in page_ids
    ]
    by_component = group_similar_sets(
        make_documents_df(spark, rows), BIGRAM_RULE
    ).groupBy("component_id")
    assert collect_sorted(by_component.count()) == [
        (0, 4_000),
        (4_000, 2_000),
        *((id, 1) for id in page_ids),
    ]
    assert sum(seated_pairs) < 10 * len(rows)


def test_keeps_one_full_row_per_group(spark):
    text = generate_text(200, "kept")
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (4, f"{text} more"),
        (5, None),
        (6, ""),
        (6, ""),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_similar_sets(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (3, text),
        (5, None),
        (6, ""),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted(group_similar_sets(make_documents_df(spark, []))) == []


def test_link_rule_has_low_default_false_negative_rate_and_validates_threshold():
    assert LinkRule().miss_chance < 1e-8
    with pytest.raises(ValueError, match="threshold"):
        LinkRule(threshold=80)
