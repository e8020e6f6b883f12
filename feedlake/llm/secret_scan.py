"""Incremental secret scanning across all file versions, deduplicated by content hash.

Each distinct text is a *blob*, identified by its SHA-256. The ledger records which rule versions
have scanned each blob, along with their findings. A new commit only scans its new blobs, and adding
or changing a rule only runs that rule. Findings are joined back to every path containing the blob.
"""

import codecs
import hashlib
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from feedlake.llm.expressions import let, prefix_scan, text_or_empty
from feedlake.llm.frames import left_join_lookup
from feedlake.operators.joins import bloom_prefilter
from feedlake.sources.scratch import materialize
from feedlake.sources.store import Store, Table

_CODE_POINT_BYTES = 4
_SPAN_TYPE = "struct<kind: string, start: int, end: int>"
# One row per blob and scan. `rules` lists every rule version that ran, even with no findings.
SCANS_TABLE = Table(
    "blob_scans",
    "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>",
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that captures one kind of secret in `group`, which must end the match.

    Matches are leftmost and non-overlapping. Secrets shorter than `min_length` are dropped. The
    span covers only the secret, unless `whole_match` extends it to the prefix, such as a key name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger. It changes whenever the rule does."""
        definition = repr((self.kind, self.pattern, self.group, self.min_length))
        digest = hashlib.sha256(definition.encode()).hexdigest()[:8]
        return f"{self.kind}@{digest}{'-whole' if self.whole_match else ''}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the documented formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=:,]*+(?:-(?!-)[\w\s+/=:,]*+){0,8}"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, min_length=3
    ),
)


def scan_secrets(
    file_versions: DataFrame,
    ledger: Store | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Add `spans`: the `kind`, `start` and `end` of every secret in each row's full `text`.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then by rule order, and spans from different rules may overlap. Null text has no spans. Invalid
    UTF-8 bytes are treated as U+FFFD. Other columns, such as path and commit, pass through, and
    duplicate rows are preserved. Empty input yields no rows.

    Scans already recorded in `ledger` are skipped. Defaults to a new ledger in scratch storage.
    """
    ledger = ledger or Store.scratch(file_versions.sparkSession)
    scans = DataFrame.union(*_scan_incrementally(file_versions, ledger, rules))
    joined = left_join_lookup(
        file_versions,
        _content_hash(),
        materialize(_spans_by_blob(scans, rules), "secret-spans"),
    )
    spans = coalesce("spans", array().cast(f"array<{_SPAN_TYPE}>"))
    return joined.select(col("row").withField("spans", spans).alias("row")).select(
        "row.*"
    )


def update_ledger(
    file_versions: DataFrame, ledger: Store, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Scan new (blob, rule version) pairs and return the rows committed to the ledger."""
    return _scan_incrementally(file_versions, ledger, rules)[1]


def redact_spans(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace spans with `mask`, merging any that overlap or touch. Spans must be sorted by start."""

    def apply_mask(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = _decode_utf32_slice(utf32, prev_end, span["start"])
            return when(
                (i == 0) | (span["start"] > prev_end), concat(prefix, lit(mask))
            )

        num_code_points = (length(utf32) / _CODE_POINT_BYTES).cast("int")
        suffix = _decode_utf32_slice(utf32, element_at(max_ends, -1), num_code_points)
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    # Slicing UTF-8 rescans the string from the start; fixed-width UTF-32 allows random access.
    utf32_text = encode(make_valid_utf8(text), "UTF-32")
    running_max_ends = prefix_scan(spans["end"], greatest)
    masked = let(
        utf32_text,
        lambda utf32: let(
            running_max_ends, lambda max_ends: apply_mask(utf32, max_ends)
        ),
    )
    return when(size(spans) > 0, masked).otherwise(text)


def find_secret_spans(text: Column, rule: SecretRule) -> Column:
    """Find the rule's secret spans, deriving offsets from the lengths of matches and gaps."""
    pattern = lit(rule.pattern)

    def build_finding(span_text: Column, end: Column) -> Column:
        start = (end - length(span_text)).alias("start")
        return struct(lit(rule.version).alias("rule"), start, end.alias("end"))

    def locate_secrets(secrets: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(secrets))
        matches = regexp_extract_all(text, pattern, 0)
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        span_texts = matches if rule.whole_match else secrets
        findings = zip_with(
            span_texts, prefix_scan(lengths, operator.add), build_finding
        )
        valid_findings = F.filter(
            findings, lambda _, i: length(secrets[i]) >= rule.min_length
        )
        return when(size(secrets) > 0, valid_findings)

    return let(regexp_extract_all(text, pattern, rule.group), locate_secrets)


def _decode_utf32_slice(utf32: Column, start: Column, end: Column) -> Column:
    """Decode a UTF-32 slice, prepending a BOM so that a leading BOM in the data is preserved."""
    slice_bytes = substr(
        utf32, _CODE_POINT_BYTES * start + 1, _CODE_POINT_BYTES * (end - start)
    )
    return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _scan_incrementally(
    file_versions: DataFrame, ledger: Store, rules: Sequence[SecretRule]
) -> tuple[DataFrame, DataFrame]:
    """Return existing and newly committed scans of these texts, without shuffling other history."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each rule a kind of its own")
    texts = file_versions.select(
        _content_hash().alias("blob"), make_valid_utf8(text_or_empty()).alias("text")
    )
    rule_versions = lit([rule.version for rule in rules])
    existing_scans = ledger.read(SCANS_TABLE)
    if ledger.has(SCANS_TABLE):
        blobs = materialize(texts.select("blob").distinct(), "blobs")
        existing_scans = materialize(
            bloom_prefilter(existing_scans, blobs, "blob"), "earlier-scans"
        )
        unscanned = materialize(
            _find_unscanned_blobs(blobs, existing_scans, rule_versions), "unseen-blobs"
        )
        pending = (
            bloom_prefilter(texts, unscanned, "blob")
            .dropDuplicates(["blob"])
            .join(unscanned, "blob")
        )
    else:
        pending = texts.dropDuplicates(["blob"]).withColumn("rules", rule_versions)
    text = col("text")
    rule_findings = [
        when(array_contains("rules", rule.version), find_secret_spans(text, rule))
        for rule in rules
    ]
    findings = flatten(array_compact(array(*rule_findings)))
    with ledger.transaction() as txn:
        return existing_scans, txn.append(
            SCANS_TABLE, pending.select("blob", "rules", findings.alias("findings"))
        )


def _find_unscanned_blobs(
    blobs: DataFrame, scans: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return each `blob` that still needs scanning, with its missing rule versions in `rules`."""
    scanned_versions = flatten(
        collect_list(array_intersect("rules", rule_versions))
    ).alias("seen")
    joined = blobs.join(scans.groupBy("blob").agg(scanned_versions), "blob", "left")
    missing_versions = coalesce(array_except(rule_versions, "seen"), rule_versions)
    return joined.select("blob", missing_versions.alias("rules")).filter(
        size("rules") > 0
    )


def _spans_by_blob(scans: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return `key` and `spans` for each blob with findings from these rule versions."""
    rule_versions = lit([rule.version for rule in rules])
    kinds = lit([rule.kind for rule in rules])

    def to_sort_key(finding: Column) -> Column:
        rule_position = (
            array_position(rule_versions, finding["rule"]).cast("int").alias("place")
        )
        return struct(
            finding["start"].alias("start"), rule_position, finding["end"].alias("end")
        )

    def to_span(finding: Column) -> Column:
        kind = element_at(kinds, finding["place"])
        return struct(kind, finding["start"], finding["end"]).cast(_SPAN_TYPE)

    current_findings = F.filter(
        transform("findings", to_sort_key), lambda finding: finding["place"] > 0
    )
    scans = scans.select(col("blob").alias("key"), current_findings.alias("found"))
    # Each rule version scans a blob once, so this collects at most one row per rule for each blob.
    sorted_findings = sort_array(flatten(collect_list("found")))
    scans_with_findings = scans.filter(size("found") > 0)
    return scans_with_findings.groupBy("key").agg(
        transform(sorted_findings, to_span).alias("spans")
    )
