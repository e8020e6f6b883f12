"""Corpus queries that take a SparkSession and a folder of Parquet tables.

Each query applies one operator to a full table and returns digests instead of text and token ids.
"""

import hashlib
import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from feedlake.llm import (
    alignment,
    language,
    packing,
    quality,
    secret_scan,
    sentence_pieces,
    set_dedup,
    simhash,
    substrings,
    toxicity,
    urls,
    vector_codes,
)
from feedlake.llm.expressions import text_or_empty, words
from feedlake.llm.set_links import LinkRule
from feedlake.llm.token_cache import ID_TYPE
from feedlake.llm.vocabularies import Vocabulary

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: local $TOKENIZER_DIR)."""
    folder = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{folder}/{name}"


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and strict policies.

    For a document rejected by exactly one rule, `n_rescued` is the number of documents that
    disabling that rule would retain.
    """
    ledger = quality.write_quality_ledger(read_table(spark, folder))
    ablations = quality.compute_ablations(ledger).select(
        col("rule").alias("sole_cause"), "n_rescued"
    )
    results = quality.apply_policy(ledger).join(
        broadcast(ablations), "sole_cause", "left"
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (quality.BASE_POLICY.violations() != 0).alias("base_failed")
    reason_columns = ["failure_bits", "policy_version", "sole_cause", "n_rescued"]
    return results.select(
        "doc_id", *metric_columns, base_failed, "kept", *reason_columns
    )


def substring_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    deduplicated = substrings.remove_repeated_passages(_read_texts(spark, folder))
    digest = sha2(array_join(words(text_or_empty()), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def toxicity_grades(
    spark: SparkSession, folder: str, labels: DataFrame | None = None
) -> DataFrame:
    """Predict each document's expected severity on the scale of `labels` (`doc_id`, `grade`).

    Defaults to the folder's `labels` table, using its `toxic` column as the grade.
    """
    docs = _read_texts(spark, folder)
    if labels is None:
        labels = read_table(spark, folder, "labels").selectExpr(
            "doc_id", "toxic AS grade"
        )
    model = toxicity.fit_severity(toxicity.sample_examples(docs, labels))
    return toxicity.with_severity(docs, model).drop("text")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequence and position assigned to each piece of each document."""
    path = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = packing.split_into_pieces(read_table(spark, folder), path)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def page_verdicts(
    spark: SparkSession,
    folder: str,
    labels: DataFrame,
    rules: Sequence[urls.UrlRule] = URL_RULES,
) -> DataFrame:
    """Allow or block pages by rule, falling back to a model fit on `labels` (`url`, `blocked`)."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return urls.classify_urls(pages, urls.fit_url_model(labels), rules).drop("url")


def piece_round_trips(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = sentence_pieces.PieceModel.load(
        spark, tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return sentence_pieces.round_trip(_read_texts(spark, folder), model).select(
        "doc_id",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base rules' findings.

    Base rule spans cover the whole match, so an assignment's span starts at the key name.
    """
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds)
        for rule in secret_scan.DEFAULT_RULES
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return secret_scan.scan_secrets(_read_texts(spark, folder), rules=rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from profile training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, folder).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    profiles = language.learn_profiles(docs.filter(~col("held_out")))
    return language.identify_language(docs.drop("lang"), profiles).drop("text")


def similar_set_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by two-word shingle similarity, with a threshold of 0.8."""
    return set_dedup.group_similar_sets(
        _read_texts(spark, folder), LinkRule(shingle_words=2)
    )


def token_alignments(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report link frequencies."""
    byte_vocab = Vocabulary.byte_level(
        spark, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    piece_vocab = Vocabulary.sentence_piece(
        spark, tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = alignment.with_link_support(
        _read_texts(spark, folder), byte_vocab, piece_vocab
    )
    return aligned.select(
        "doc_id", *count_columns, digest.alias("groups_sha256"), "n_group_links"
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize finite embeddings, returning code, error, per-label error and a codebook digest."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = vector_codes.train_codebooks(vectors)
    codebooks_csv = ",".join(map(str, codebooks.entries.ravel().tolist()))
    encoded = vector_codes.with_codes(vectors, codebooks).drop("embedding")
    return vector_codes.with_label_error(encoded).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder).select("doc_id", "text")
