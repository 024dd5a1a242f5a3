"""Jobs that run each corpus operator on the tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from coppice.llm.embedding_duplicates import find_embedding_duplicates
from coppice.llm.language_model import score_documents, train_language_model
from coppice.llm.lattice import Vocabulary
from coppice.llm.mixing import plan_mix
from coppice.llm.near_duplicates import find_near_duplicates
from coppice.llm.packing import pack_documents
from coppice.llm.quality import assess_quality, fit_references
from coppice.llm.repeated_spans import find_repeated_passages, remove_repeated_spans
from coppice.llm.secret_scan import PATTERNS, find_secrets
from coppice.llm.token_counts import count_tokens
from coppice.llm.token_store import write_token_store
from coppice.llm.vocabularies import DocumentEncoder, vocabulary_path
from coppice.plans.balance import spread
from coppice.plans.lineage import new_scratch_path
from coppice.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_LENGTH = 4096
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
STORED_END_ID = 2
PACKED_END_ID = 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document, with source weights cycling through 1, 2, 3."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_copies=3
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then look up each one's offset, length and checksum by id."""
    docs = read_table(spark, data_dir, "documents")
    encoder = DocumentEncoder.from_file(
        vocabulary_path(WORD_VOCABULARY, tokenizer_dir), STORED_END_ID
    )
    store = write_token_store(
        docs, encoder, output or new_scratch_path(spark, "tokens")
    )
    return store.fetch(docs).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances to the nearest language, and pass/fail flag."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return assess_quality(docs.select("doc_id", "text"), fit_references(docs)).drop(
        "text"
    )


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a subword model and a word baseline, holding out 1/7 from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = expr("crc32(binary(string(doc_id))) % 7 <=> 2")
    vocabulary = Vocabulary.from_model(vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    model = train_language_model(docs.filter(~held_out), vocabulary)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds one sequence, and how many characters fit."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return count_tokens(
        docs, vocabulary_path(PIECE_VOCABULARY, tokenizer_dir), [SEQUENCE_LENGTH]
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) as n_bytes",
        "n_tokens",
        f"n_tokens > {SEQUENCE_LENGTH} as over_limit",
        "fitting_chars[0] as fitting_chars",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's links and connected component within its label, at a cosine similarity threshold of 0.98."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles into connected components."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), min_percent=75, shingle_words=5
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated substrings of at least 400 bytes and hash the remaining text.

    ``n_repeated_words`` counts words in repeated passages of at least 50 words, including passages too short to remove.
    """
    docs = read_table(spark, data_dir, "documents")
    digests = remove_repeated_spans(docs, min_bytes=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "bigint(size(removed)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )
    repeated_word_counts = find_repeated_passages(docs, min_words=50).selectExpr(
        "doc_id",
        "aggregate(passages, 0L, (_sum, _run) -> _sum + _run.end - _run.start) as n_repeated_words",
    )
    return digests.join(repeated_word_counts, "doc_id", "left").fillna(
        {"n_repeated_words": 0}
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's placement in the training sequences, with a checksum of its token ids."""
    encoder = DocumentEncoder.from_file(
        vocabulary_path(WORD_VOCABULARY, tokenizer_dir), PACKED_END_ID
    )
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), encoder, SEQUENCE_LENGTH
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern matches, and all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return find_secrets(spread(read_table(spark, data_dir, "documents"))).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )
