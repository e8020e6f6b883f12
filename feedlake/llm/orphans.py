"""Redaction of secrets that passage removal would hide from a downstream scan.

A secret is often detectable only by its context, such as `password:` or a key's header line. That
context is shared by many files, so deduplication tends to remove it. This module locates secrets
in the original text, where they are still detectable, and redacts the remaining fragments.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_prepend,
    coalesce,
    flatten,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from feedlake.llm.expressions import WORD_PATTERN, let, prefix_scan, total
from feedlake.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    find_secret_spans,
    redact_spans,
)

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"


def mask_orphaned_secrets(
    original: Column,
    edited: Column,
    removed: Column,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> Column:
    """Redact secret fragments in the `edited` text that the rules can no longer detect.

    `removed` holds the word index ranges deleted from `original`. Secrets that are still detectable
    are left as is, and texts with no removals are not scanned. Null input returns null.
    """

    def find_spans(text: Column) -> Column:
        matches = flatten(
            array_compact(array(*(find_secret_spans(text, rule) for rule in rules)))
        )
        return transform(matches, lambda match: _span(match["start"], match["end"]))

    def redact_orphans(text: Column, spans: Column) -> Column:
        edit_info = struct(
            _to_character_spans(text, removed).alias("gaps"),
            length(edited).alias("length"),
        )
        remapped_spans = let(
            edit_info, lambda info: _remap_spans(spans, info["gaps"], info["length"])
        )
        orphan_spans = sort_array(array_except(remapped_spans, find_spans(edited)))
        return when(
            size(spans) > 0,
            let(orphan_spans, lambda orphans: redact_spans(edited, orphans)),
        )

    def scan_and_redact(text: Column) -> Column:
        return let(find_spans(text), lambda spans: redact_orphans(text, spans))

    return coalesce(
        when(size(removed) > 0, let(make_valid_utf8(original), scan_and_redact)), edited
    )


def _to_character_spans(text: Column, word_spans: Column) -> Column:
    """Convert word index ranges to code point spans that end at the next word or end of text."""
    indent = regexp_extract(text, f"^{_WHITESPACE_PATTERN}", 0)
    segments = array_prepend(
        regexp_extract_all(text, lit(WORD_PATTERN + _WHITESPACE_PATTERN), 0), indent
    )
    word_offsets = prefix_scan(
        transform(segments, lambda segment: length(segment)), operator.add
    )

    def convert_spans(offsets: Column) -> Column:
        return transform(
            word_spans, lambda span: _span(offsets[span.start], offsets[span.end])
        )

    return let(word_offsets, convert_spans)


def _remap_spans(spans: Column, gaps: Column, edited_length: Column) -> Column:
    """Shift spans to account for deleted `gaps`, clamp to `edited_length` and drop empty spans."""

    def remap_offset(offset: Column) -> Column:
        removed_lengths = transform(
            gaps, lambda gap: least(gap.end, offset) - least(gap.start, offset)
        )
        return least(offset - total(removed_lengths), edited_length)

    remapped = transform(
        spans,
        lambda span: _span(remap_offset(span["start"]), remap_offset(span["end"])),
    )
    return F.filter(remapped, lambda span: span["start"] < span["end"])


def _span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
