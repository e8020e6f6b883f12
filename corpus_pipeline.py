"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input schema. Each result is materialised to Parquet, so no
stage is recomputed and losing an executor only reruns that executor's tasks.

Every stage processes texts of any length without truncation, returns empty output for empty input,
and accepts extra columns of any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from feedlake.llm import language, packing, secret_scan, simhash, substrings
from feedlake.llm.orphans import mask_orphaned_secrets
from feedlake.llm.queries import BYTE_TOKENIZER, read_table, tokenizer_path
from feedlake.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Null texts and texts without letters are dropped. A null `lang` does not exclude a document, and
    if no row is labelled, all remaining texts are kept. Duplicate rows are kept or dropped together.
    """
    return language.keep_known_languages(docs, language.learn_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last).

    Identical rows are deduplicated too. Null and empty texts form a single group.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id.

    Documents that lose all their words are dropped; null and empty texts are kept. Duplicate rows
    get the same edits, and null ids sort last. If a removal deletes the context that identifies a
    secret, such as the word before a password, the next stage would miss it, so it is masked here.
    """
    deduped = substrings.remove_repeated_passages(_with_original_row(docs))
    masked_text = mask_orphaned_secrets(
        col("original.text"), col("text"), col("removed")
    )
    return _apply_text_edits(
        deduped.filter("n_removed < n_words OR n_words = 0").withColumn(
            "text", masked_text
        )
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret. All rows are kept, including duplicates, and null texts stay null."""
    scanned = secret_scan.scan_secrets(_with_original_row(docs))
    masked_text = secret_scan.redact_spans(scanned.text, scanned.spans)
    return _apply_text_edits(scanned.withColumn("text", masked_text))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each text, treating null as empty, and pack the pieces into 2,048-token sequences."""
    pieces = packing.split_into_pieces(docs, tokenizer_path(BYTE_TOKENIZER))
    packed = packing.pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))
    position_cols = ["sequence_id", "offset"]
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", *position_cols, "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the full row in `original` so operators cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def _apply_text_edits(edited: DataFrame) -> DataFrame:
    """Return the original rows with the edited `text`, updating `n_chars` where the text changed."""
    row = col("original").withField("text", col("text"))
    original_schema = edited.schema["original"].dataType
    if "n_chars" in original_schema.names:
        length = F.length("text").cast(original_schema["n_chars"].dataType)
        changed = col("text") != col("original.text")
        row = row.withField(
            "n_chars", when(changed, length).otherwise(col("original.n_chars"))
        )
    return edited.select(row.alias("row")).select("row.*")
