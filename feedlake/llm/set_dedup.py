"""Group near-duplicates by the Jaccard similarity of word shingles, using SetSketch LSH bands.

One duplicate cluster can cover much of a corpus, so an all-pairs comparison is avoided:

1. Texts with identical shingle sets are collapsed into one node.
2. Full shingle sets are computed only for nodes that share an LSH bucket with another node.
3. Each such node is compared with the most central node of its buckets. This costs one comparison
   per node and merges most of a cluster into one group.
4. All remaining pairs that share a bucket but belong to different groups are compared, so the
   shortcut in step 3 loses no links.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from feedlake.graph.connectivity import connected_components
from feedlake.llm.frames import left_join_lookup
from feedlake.llm.set_links import SETS_PER_BLOCK, LinkRule, link_candidate_buckets
from feedlake.llm.set_sketch import with_set_sketch
from feedlake.operators.joins import join_dimension, salted_join
from feedlake.sources.scratch import materialize

# Repeat the centre comparison while some bucket has more unassigned nodes than _LARGE_BUCKET_SIZE
# and the last pass linked at least _MIN_REDUCTION_RATIO of its nodes.
_LARGE_BUCKET_SIZE = 1_024
_MIN_REDUCTION_RATIO = 0.1


def group_similar_sets(docs: DataFrame, rule: LinkRule = LinkRule()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every input row.

    `component_id` is the smallest `doc_id` in the row's connected component, and `kept` is true if
    that is the row's own id. Null texts and texts without words never link, even to each other.
    Texts are not truncated. Duplicate rows are preserved, and empty input gives empty output. A row
    with a null id is grouped normally, and is kept only if every id in its group is null.
    """
    doc_id = col("key.doc_id")
    component_id = col("keeper.doc_id").alias("component_id")
    is_kept = doc_id.eqNullSafe(component_id).alias("kept")
    return _assign_groups(docs, rule).select(
        doc_id, "n_shingles", component_id, is_kept
    )


def drop_similar_sets(docs: DataFrame, rule: LinkRule = LinkRule()) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest id per `group_similar_sets` group.

    Null ids sort last and ties are broken by text hash. If rows match on both, only one is kept.
    """
    is_canonical = (col("key") == col("keeper")).alias("stays")
    key_counts = _assign_groups(docs, rule).groupBy("key", is_canonical).count()
    duplicates = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count"), "set-copies"
    )
    flagged = left_join_lookup(docs, _row_key(), duplicates)
    deduplicated = flagged.filter("stays").dropDuplicates(["key"])
    return flagged.filter("stays IS NULL").union(deduplicated).select("row.*")


def _row_key() -> Column:
    """Build a row key from the id and text hash that sorts a group's canonical row first."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text")
    )


def _assign_groups(docs: DataFrame, rule: LinkRule) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with its group's canonical key as `keeper`."""
    texts = docs.select(_row_key().alias("key"), "text")
    sketches = materialize(
        with_set_sketch(texts, rule.sketcher).drop("text"), "set-sketches"
    )
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("key").alias("key"), first("registers").alias("registers"))
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "distinct-sets"
    )
    entries = materialize(
        _filter_large_buckets(rule.bucket_entries(nodes), 1), "shared-buckets"
    )
    candidates = nodes.select("node", "key").join(
        entries.select("node").distinct(), "node"
    )
    candidate_texts = join_dimension(
        texts, materialize(candidates, "suspects"), "key"
    ).dropDuplicates(["node"])
    sets = with_set_sketch(candidate_texts, rule.sketcher, with_shingles=True).drop(
        "text"
    )
    sets = materialize(sets, "shingle-sets")

    components = materialize(_find_components(entries, sets, rule), "set-components")
    canonical_keys = components.groupBy("component").agg(F.min("key").alias("keeper"))
    remapped = salted_join(components, canonical_keys, "component").select(
        "set_digest", "keeper"
    )
    min_keys = nodes.select("set_digest", col("key").alias("first"))
    key_lookup = min_keys.join(remapped, "set_digest", "left")
    members = salted_join(sketches.drop("registers"), key_lookup, "set_digest", "left")
    return members.select(
        "key", "n_shingles", coalesce("keeper", "first", "key").alias("keeper")
    )


def _find_components(entries: DataFrame, sets: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the `set_digest`, `key` and `component` of every node that shares a bucket."""
    centre_links = reduce(DataFrame.union, _link_to_centres(entries, sets, rule))
    grouped = sets.select("node", "n_shingles", "set_digest", "key").join(
        centre_links, "node", "left"
    )
    grouped = materialize(
        grouped.withColumn("group", coalesce("group", "node")), "set-groups"
    )
    links = link_candidate_buckets(
        _plan_cross_group_comparisons(entries, grouped), sets, rule
    )
    links = materialize(links.toDF("low", "high").distinct(), "set-links")
    merged = join_dimension(
        grouped, connected_components(links).toDF("group", "component"), "group", "left"
    )
    return merged.select(
        "set_digest", "key", coalesce("component", "group").alias("component")
    )


def _filter_large_buckets(entries: DataFrame, size_threshold: int) -> DataFrame:
    """Keep the entries of buckets larger than `size_threshold`, adding the bucket's `size`."""
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
    return salted_join(
        entries, bucket_sizes.filter(col("size") > size_threshold), "bucket"
    )


def _link_to_centres(
    entries: DataFrame, sets: DataFrame, rule: LinkRule
) -> Iterator[DataFrame]:
    """For each pass, yield every `node` that links to its centre, with that centre as `group`."""
    while True:
        stars = materialize(_plan_star_comparisons(entries), "stars")
        assignments = stars.join(
            sets.select("node", "n_shingles", col("node").alias("group")), "node"
        )
        links = link_candidate_buckets(assignments, sets, rule).selectExpr(
            "guest AS node", "host AS group"
        )
        yield (centre_links := materialize(links, "followers"))
        assigned = centre_links.select("node").union(
            stars.filter("hosts").select("node")
        )
        unassigned = (
            entries.filter(col("size") > _LARGE_BUCKET_SIZE)
            .drop("size")
            .join(assigned, "node", "left_anti")
        )
        entries = materialize(
            _filter_large_buckets(unassigned, _LARGE_BUCKET_SIZE), "crowded-buckets"
        )
        if (
            entries.isEmpty()
            or centre_links.count() < _MIN_REDUCTION_RATIO * stars.count()
        ):
            return


def _plan_star_comparisons(entries: DataFrame) -> DataFrame:
    """Assign each `node` to exactly one candidate bucket (`meeting`), keyed by a centre node.

    A centre is the host of its own candidate bucket; any other node is a guest in its centre's.
    Centrality is the total size of a node's LSH buckets, because texts nearer the centre of a
    cluster collide with more texts.
    """
    centrality = F.sum("size").over(Window.partitionBy("node"))
    ranked = entries.select(
        "bucket", struct(centrality.alias("company"), "node").alias("rank")
    )
    bucket_centres = ranked.groupBy("bucket").agg(F.max("rank").alias("rank"))
    centres_by_node = salted_join(entries, bucket_centres, "bucket").groupBy("node")
    best_centres = centres_by_node.agg(F.max("rank")["node"].alias("centre"))
    guest_expr = "named_struct('node', node, 'seat', named_struct('hosts', false, 'meeting', centre))"
    host_expr = "named_struct('node', centre, 'seat', named_struct('hosts', true, 'meeting', centre))"
    assignments = best_centres.selectExpr(f"inline(array({guest_expr}, {host_expr}))")
    return (
        assignments.groupBy("node")
        .agg(F.max("seat").alias("seat"))
        .select("node", "seat.*")
    )


def _plan_cross_group_comparisons(entries: DataFrame, grouped: DataFrame) -> DataFrame:
    """Assign nodes to candidate buckets that cover every cross-group pair in each LSH bucket.

    The largest group in an LSH bucket, and any other large group, gets a dedicated candidate bucket
    where it is compared with the smaller groups. Its sets are thus shuffled to that one bucket
    instead of to every LSH bucket it appears in. Small groups are also compared with each other.
    """
    group_sizes = grouped.groupBy("group").agg(count("*").alias("num_members"))
    members = salted_join(
        grouped.select("node", "n_shingles", "group"), group_sizes, "group"
    )
    bucketed = materialize(
        entries.drop("size").join(members, "node"), "grouped-buckets"
    )
    bucket_stats = (
        bucketed.select("bucket", "group", "num_members")
        .distinct()
        .groupBy("bucket")
        .agg(
            F.max(struct("num_members", "group"))["group"].alias("largest"),
            count("*").alias("num_groups"),
        )
    )
    non_largest = salted_join(bucketed, bucket_stats.filter("num_groups > 1"), "bucket")
    non_largest = materialize(
        non_largest.filter(col("group") != col("largest")), "outsiders"
    )

    def assign_nodes(df: DataFrame, bucket_col: str, *host_flags: bool) -> DataFrame:
        is_host = explode(lit(list(host_flags))).alias("hosts")
        return df.select(
            col(bucket_col).alias("meeting"), "node", "n_shingles", "group", is_host
        )

    rank = struct("num_members", "group")
    is_large = col("num_members") > SETS_PER_BLOCK
    large_groups = (
        non_largest.filter(is_large).select("bucket", rank.alias("host")).distinct()
    )
    large_group_guests = join_dimension(non_largest, large_groups, "bucket").filter(
        rank < col("host")
    )
    guests = assign_nodes(non_largest, "largest", False).union(
        assign_nodes(large_group_guests, "host.group", False)
    )
    guests = materialize(guests.distinct(), "visits")
    host_groups = guests.select(col("meeting").alias("group")).distinct()
    hosts = assign_nodes(
        join_dimension(grouped, host_groups, "group", "left_semi"), "group", True
    )
    small_groups = _colocate_buckets(
        non_largest.filter(~is_large & (col("num_groups") > 2))
    )
    return hosts.union(guests).union(
        assign_nodes(small_groups, "venue", True, False).distinct()
    )


def _colocate_buckets(entries: DataFrame) -> DataFrame:
    """Add `venue`, a candidate bucket key shared by all entries of an LSH bucket.

    Similar sets share many buckets and would be compared in each. A bucket is therefore colocated
    with the overlapping bucket that has the most groups, unless that would shuffle more sets.
    """
    largest_bucket = F.max(struct("num_groups", "bucket")).over(
        Window.partitionBy("node")
    )
    bucket_targets = (
        entries.select("bucket", largest_bucket.alias("fullest"))
        .groupBy("bucket")
        .agg(
            F.max("fullest")["bucket"].alias("crowd"),
            ceil(count("*") / SETS_PER_BLOCK).alias("trips"),
        )
    )
    with_targets = materialize(salted_join(entries, bucket_targets, "bucket"), "crowds")
    node_costs = with_targets.groupBy("crowd", "node").agg(
        F.sum("trips").alias("trips")
    )
    colocated_cost = count("*") * ceil(count("*") / SETS_PER_BLOCK)
    decisions = node_costs.groupBy("crowd").agg(
        (colocated_cost > F.sum("trips")).alias("stay_apart")
    )
    flagged = join_dimension(
        with_targets,
        materialize(decisions.filter("stay_apart"), "crowds"),
        "crowd",
        "left",
    )
    return flagged.withColumn("venue", expr("if(stay_apart, bucket, crowd)"))
