"""Classify URLs with explicit allow/block rules, falling back to a model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. It has a
fixed number of weights and is applied as a native Spark expression.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    endswith,
    explode,
    from_json,
    get,
    left,
    length,
    lit,
    lower,
    max_by,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from feedlake.llm.expressions import let, window_hashes
from feedlake.llm.frames import left_join_lookup, with_fields
from feedlake.llm.regression import fit_cumulative_logit, sigmoid
from feedlake.operators.joins import join_dimension
from feedlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 50_000
NUM_WEIGHTS = 2**16
# Set above 0.5 because blocked URLs are far more common in labelled data than in a crawl.
MIN_BLOCK_CHANCE = 0.75

_NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for a host and all its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


@dataclass(frozen=True)
class UrlModel:
    """Logistic model: the log odds of blocking are the summed n-gram weights minus `threshold`."""

    weights: Sequence[float]
    threshold: float


def fit_url_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_weights: int = NUM_WEIGHTS,
) -> UrlModel:
    """Fit a model on `url` and the boolean label `blocked`, which must contain both classes.

    Rows with a null are dropped and the rest are deduplicated. If more than `max_examples` remain,
    those with the lowest URL hashes are used.
    """
    labelled = examples.select("url", "blocked").dropna().distinct()
    sampled = labelled.orderBy(xxhash64("url"), "blocked").limit(max_examples)
    features = let(
        _parse_host_and_path(), lambda url_parts: _features(url_parts, num_weights)
    )
    training_data = sampled.select(
        features.alias("features"), col("blocked").cast("int")
    ).toArrow()
    labels = training_data["blocked"].to_numpy()
    if len(set(labels)) < 2:
        raise ValueError("the examples must hold both blocked and allowed URLs")
    features = training_data["features"].combine_chunks()
    fitted = fit_cumulative_logit(features, labels, np.zeros(num_weights), _L2_PENALTY)
    return UrlModel(fitted.weights.round(6).tolist(), float(fitted.thresholds[0]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    min_block_chance: float = MIN_BLOCK_CHANCE,
) -> DataFrame:
    """Add the `host`, `path`, matching `rule`, `verdict` and `block_chance` for each `url`.

    The longest matching rule takes precedence; ties go to the longer host, then to the blocking
    rule. If none matches, `rule` is null and the model decides. A null URL, or one without `://`,
    has an empty host and path. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Every URL is checked against every rule; for large rule sets,
    use `classify_urls_by_rule_table`.
    """
    weights = from_json(lit(json.dumps(model.weights)), "array<double>")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    )
    rules_json = lit(json.dumps([vars(rule) for rule in reversed(sorted_rules)]))
    by_precedence = from_json(
        rules_json, "array<struct<verdict string, host string, path string>>"
    )

    def classify(url_parts: Column) -> Column:
        def matches_url(rule: Column) -> Column:
            dotted_hosts = (
                concat(lit("."), item["host"]) for item in (url_parts, rule)
            )
            return endswith(*dotted_hosts) & url_parts["path"].startswith(rule["path"])

        def build_result(rule: Column, block_prob: Column) -> Column:
            model_verdict = when(block_prob >= min_block_chance, BLOCK).otherwise(ALLOW)
            return struct(
                url_parts["host"].alias("host"),
                url_parts["path"].alias("path"),
                concat(rule["host"], rule["path"]).alias("rule"),
                coalesce(rule["verdict"], model_verdict).alias("verdict"),
                block_prob.alias("block_chance"),
            )

        features = _features(url_parts, len(model.weights))
        score = aggregate(
            features, lit(-model.threshold), lambda acc, idx: acc + weights[idx]
        )
        best_match = get(F.filter(by_precedence, matches_url), 0)
        return let(
            best_match,
            lambda rule: let(sigmoid(score), lambda prob: build_result(rule, prob)),
        )

    return with_fields(pages, let(_parse_host_and_path(), classify))


def classify_urls_by_rule_table(
    pages: DataFrame,
    model: UrlModel,
    rules: DataFrame,
    min_block_chance: float = MIN_BLOCK_CHANCE,
) -> DataFrame:
    """Like `classify_urls`, but join against a `verdict`, `host`, `path` rule table of any size.

    The join keys for a URL are its host suffixes, each paired with only the path prefixes whose
    length matches a rule for that host. Rules with a null field or an unknown verdict are ignored.
    """
    rules = (
        rules.select("verdict", "host", "path")
        .dropna()
        .filter(rules.verdict.isin(ALLOW, BLOCK))
    )
    verdicts = rules.groupBy(struct("host", "path").alias("rule")).agg(F.max("verdict"))
    path_lengths = rules.select("host", length("path").alias("length")).distinct()
    url_keys = materialize(
        pages.select(_parse_host_and_path().alias("key")).distinct(), "addresses"
    )
    num_labels = explode(sequence(lit(1), regexp_count("key.host", lit(r"\.")) + 1))
    suffixes = url_keys.withColumn("labels", num_labels)
    suffixes = suffixes.selectExpr(
        "key", "substring_index(key.host, '.', -labels) AS host"
    )
    rule_key = struct("host", left("key.path", "length").alias("path")).alias("rule")
    candidates = join_dimension(suffixes, path_lengths, "host").select("key", rule_key)
    matches = join_dimension(candidates, verdicts.toDF("rule", "verdict"), "rule")
    name = concat("rule.host", "rule.path")
    precedence = struct(length(name), length("rule.host"))
    best_matches = matches.groupBy("key").agg(
        max_by(name, precedence).alias("rule"),
        max_by("verdict", precedence).alias("verdict"),
    )
    predictions = classify_urls(pages, model, (), min_block_chance)
    joined = left_join_lookup(
        predictions, struct("host", "path"), materialize(best_matches, "fitting-rules")
    )
    row = col("row").withField("rule", col("rule"))
    row = row.withField("verdict", coalesce("verdict", "row.verdict"))
    return joined.select(row.alias("row")).select("row.*")


def _parse_host_and_path() -> Column:
    url = coalesce(col("url"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    lowercase_host = translate(host, ascii_uppercase, ascii_lowercase)
    return struct(lowercase_host.alias("host"), path.alias("path"))


def _features(url_parts: Column, num_weights: int) -> Column:
    """Return the distinct hashed feature indices of a URL's character n-grams.

    Host and path share weights, and punctuation is normalised to a single character, so a word
    learned in one position generalises to any other. Digits, which are mostly page numbers, are
    likewise normalised to a single 0.
    """

    def hash_ngrams(characters: Column) -> Column:
        return concat(*(window_hashes(characters, size) for size in _NGRAM_SIZES))

    address = lower(concat(lit("."), url_parts["host"], url_parts["path"], lit(".")))
    normalised = regexp_replace(
        regexp_replace(address, r"\p{Punct}+", "."), r"\d+", "0"
    )
    hashes = let(split(normalised, ""), hash_ngrams)
    return array_distinct(transform(hashes, lambda h: pmod(h, num_weights).cast("int")))
