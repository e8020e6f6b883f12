"""Document quality rules, with results stored in a ledger of failure bitmasks.

`evaluate_rules` scans the text once. A policy decides which failures reject a document, so
applying a different policy or running a rule ablation only reads the ledger.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from feedlake.llm.expressions import (
    WORD_PATTERN,
    let,
    total,
    text_or_empty,
    window_hashes,
    words,
)
from feedlake.llm.frames import with_fields
from feedlake.sources.scratch import scratch_folder

REPEAT_WINDOW = 8
_MAX_RULES = 63

# Each rule's failure condition, as a SQL predicate over the text metrics. A rule's position is its
# bit index in every stored ledger, so new rules must be appended at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "10 * n_capitals > 3 * n_letters",
    "stuttering": "10 * n_echoes > 3 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass to be kept."""

    version: int
    enforced: tuple[str, ...]

    def bits(self, rules: Mapping[str, str] = RULES) -> dict[str, int]:
        """Map each enforced rule to its bit value in a ledger built from `rules`."""
        if unknown := set(self.enforced).difference(rules):
            raise ValueError(
                f"policy {self.version} names unknown rules: {sorted(unknown)}"
            )
        return {name: 1 << i for i, name in enumerate(rules) if name in self.enforced}

    def violations(self, rules: Mapping[str, str] = RULES) -> Column:
        """Return `failure_bits` masked to the rules this policy enforces."""
        return col("failure_bits").bitwiseAND(sum(self.bits(rules).values()))


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
STRICT_POLICY = Policy(
    2,
    BASE_POLICY.enforced
    + ("symbol_heavy", "duplicate_lines", "short_words", "long_words")
    + ("few_letters", "shouting", "stuttering"),
)


def evaluate_rules(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Add text metrics and `failure_bits`, a bitmask of the rules each document fails.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols` (characters in
    `#*$%&|<>`), `n_lines` (lines containing a word), `n_dup_lines` (duplicates of an earlier line),
    `n_repeat_words` (words in an 8-word window that occurs more than once in the text),
    `n_letters`, `n_capitals` and `n_echoes` (words equal to the previous word).

    Null text is treated as empty, so all its metrics are zero. Each row is evaluated independently
    on its full text, and duplicate rows are preserved. A rule that evaluates to null passes.
    """
    if len(rules) > _MAX_RULES:
        raise ValueError(f"a ledger has room for {_MAX_RULES} rules")
    flags = (
        when(expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(rules.values())
    )
    bitmask = reduce(operator.add, flags, lit(0).cast("long"))
    return with_fields(docs, _compute_text_metrics(text_or_empty())).withColumn(
        "failure_bits", bitmask
    )


def write_quality_ledger(
    docs: DataFrame, path: str | None = None, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Write `doc_id`, metrics and failure bits to a new Parquet folder and read them back."""
    path = path or scratch_folder(docs.sparkSession, "quality-ledger")
    ledger = evaluate_rules(docs.select("doc_id", "text"), rules).drop("text")
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(
    ledger: DataFrame, policy: Policy = STRICT_POLICY, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add `kept`, `policy_version` and `sole_cause` (the enforced rule, if exactly one failed)."""
    violations = policy.violations(rules)
    causes = [when(violations == bit, name) for name, bit in policy.bits(rules).items()]
    result_columns = {
        "kept": violations == 0,
        "policy_version": lit(policy.version),
        "sole_cause": coalesce(*causes, lit(None).cast("string")),
    }
    return ledger.withColumns(result_columns)


def compute_ablations(
    ledger: DataFrame,
    policies: Sequence[Policy] = (STRICT_POLICY,),
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Compute the effect of disabling one rule, per `policy_version` and enforced `rule`.

    `n_failed` counts the documents that fail the rule. `n_rescued` counts those that fail no other
    enforced rule, and `words_rescued` is their total word count. `co_failure_bits` is a bitmask of
    the other enforced rules that fail together with this one. An empty ledger yields no rows.
    """
    counts_by_bitmask = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    cases = [
        struct(*map(lit, (policy.version, name, bit)), policy.violations(rules))
        for policy in policies
        for name, bit in policy.bits(rules).items()
    ]
    schema = "array<struct<policy_version int, rule string, bit long, violations long>>"
    exploded = counts_by_bitmask.select(
        "docs", "words", inline(array(*cases).cast(schema))
    )
    violations = col("violations")
    bit = col("bit")
    failed = violations.bitwiseAND(bit) != 0
    is_only_failure = violations == bit
    return exploded.groupBy("policy_version", "rule").agg(
        F.sum(when(failed, col("docs")).otherwise(0)).alias("n_failed"),
        F.sum(when(is_only_failure, col("docs")).otherwise(0)).alias("n_rescued"),
        F.sum(when(is_only_failure, col("words")).otherwise(0)).alias("words_rescued"),
        bit_or(when(failed, violations.bitwiseXOR(bit)).otherwise(0)).alias(
            "co_failure_bits"
        ),
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return regexp_count(text, lit(f"[{char_class}]"))

    def build_metrics(tokens: Column, lines: Column) -> Column:
        word_chars = length(array_join(tokens, ""))
        consecutive_duplicates = F.filter(
            tokens, lambda token, i: token == get(tokens, i - 1)
        )
        counts = {
            "n_words": size(tokens),
            "word_chars": word_chars,
            "n_symbols": count_chars("#*$%&|<>"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(
                window_hashes(tokens, REPEAT_WINDOW), _count_words_in_repeats
            ),
            "n_letters": word_chars - count_chars(r"^\p{L}\p{M}\x20\x09-\x0D"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_echoes": size(consecutive_duplicates),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda tokens: let(
            lines_with_words, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by windows whose 64-bit hash occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                [get(sorted_windows, i + offset)["hash"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return total(transform(starts, count_new_words))

    windows = transform(hashes, lambda h, i: struct(h.alias("hash"), i.alias("start")))
    duplicate_starts = let(sort_array(windows), find_duplicate_starts)
    all_distinct = size(array_distinct(hashes)) == size(hashes)
    return when(all_distinct, 0).otherwise(let(duplicate_starts, count_covered_words))
