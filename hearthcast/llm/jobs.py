"""Jobs that run each operator on a full input table and return a compact, auditable result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm.corpus import read_documents, read_pages, text_column
from hearthcast.llm.exact_dedup import flag_exact_duplicates
from hearthcast.llm.jaccard_join import find_components
from hearthcast.llm.katz import score_documents, train_model
from hearthcast.llm.line_dedup import drop_repeated_lines
from hearthcast.llm.mixing import compute_copy_counts, assign_round_robin_weights
from hearthcast.llm.packing import split_documents, assign_to_sequences
from hearthcast.llm.pii import find_personal_data
from hearthcast.llm.pii_candidates import BASE_KINDS
from hearthcast.llm.quality import evaluate_documents
from hearthcast.llm.token_files import read_token_files, write_token_files
from hearthcast.llm.tokens import resolve_tokenizer_path
from hearthcast.llm.warc import read_archives, resolve_revisits, write_archives
from hearthcast.sources.files import resolve_output_folder

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (3, 1, 2)

# Tokenizer file and end-of-document token id, for token storage and for sequence packing.
STORAGE_TOKENIZER = "word_bpe_49k.json"
STORAGE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end`` and count the high-confidence ones."""
    detected = find_personal_data(read_documents(spark, data_dir))
    with_base_spans = detected.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    )
    counts = (
        F.expr(
            f"CAST(size(filter(base, span -> span.kind = '{kind}')) AS LONG) AS n_{kind}"
        )
        for kind in BASE_KINDS
    )
    return with_base_spans.select(
        "doc_id",
        *counts,
        F.sha2(_format_spans(F.col("base")), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def katz_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on a 6/7 split, save it as ``katz_model`` and score all documents."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_model(
        docs.filter(~held_out), f"{resolve_output_folder(spark, out_dir)}/katz_model"
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    cleaned = drop_repeated_lines(read_documents(spark, data_dir))
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def coded_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids under ``token_ids``, then read them back and checksum each document."""
    folder = f"{resolve_output_folder(spark, out_dir)}/token_ids"
    tokenizer_path = resolve_tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), folder, tokenizer_path, STORAGE_END_ID
    )
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC files under ``archives``, then read back and summarize each record."""
    folder = f"{resolve_output_folder(spark, out_dir)}/archives"
    write_archives(read_pages(spark, data_dir), folder)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_sha1": F.sha1("payload"),
    }
    records = read_archives(spark, folder).withColumns(payload_cols).drop("payload")
    return resolve_revisits(records, content=list(payload_cols)).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_sha1 AS payload_digest",
        "record_type",
        "refers_to",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster."""
    return find_components(read_documents(spark, data_dir)).drop("row_key", "keeper")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir)
    copy_counts = compute_copy_counts(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    return copy_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "quality",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed rules and whether its host is blocked."""
    base_rules = F.lit(["too_short", "repeated_words"])
    return evaluate_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "domain",
        "host_failure_rate",
        "host_blocked",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's checksum and position in the packed sequences."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_documents(
        read_documents(spark, data_dir), tokenizer_path, PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return assign_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report which of its exact duplicates is retained."""
    docs = read_documents(spark, data_dir)
    return flag_exact_duplicates(
        docs, F.sha2(text_column(docs), 256).alias("text_sha256")
    )
