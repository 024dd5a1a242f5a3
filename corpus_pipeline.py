"""Convert raw documents into packed training sequences: filter, deduplicate, mask secrets, mix and pack.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from coppice.llm.documents import deduplicate_by_id
from coppice.llm.mixing import apply_mix, plan_mix
from coppice.llm.near_duplicates import drop_near_duplicates
from coppice.llm.packing import assemble_sequences, pack_documents
from coppice.llm.quality import assess_quality, fit_references
from coppice.llm.queries import (
    PACKED_END_ID,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    WORD_VOCABULARY,
)
from coppice.llm.secret_scan import find_secrets, mask_secrets
from coppice.llm.vocabularies import DocumentEncoder, vocabulary_path
from coppice.plans.balance import spread
from coppice.plans.lineage import scratch_tables
from coppice.sources.tables import read_table


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Rows are evaluated individually."""
    docs = spread(docs)
    assessed_df = assess_quality(
        docs.select("text", struct("*").alias("row")), fit_references(docs)
    )
    return assessed_df.filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to a single row with the smallest id.

    Texts with no words are retained. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, min_percent=75, shingle_words=5)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    masked_df = mask_secrets(
        find_secrets(docs.select("text", struct("*").alias("row")))
    )
    row_struct = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row_struct = row_struct.withField(
            "n_chars", expr("if(size(secrets) = 0, row.n_chars, length(text))")
        )
    return masked_df.select(row_struct.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source weights, with up to three copies per id. Null counts as a source."""
    deduplicated_df = deduplicate_by_id(docs)
    return apply_mix(
        deduplicated_df, plan_mix(deduplicated_df, SOURCE_WEIGHTS, max_copies=3)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into token id sequences. A null text is encoded as just the end token."""
    encoder = DocumentEncoder.from_file(vocabulary_path(WORD_VOCABULARY), PACKED_END_ID)
    return assemble_sequences(pack_documents(docs, encoder, SEQUENCE_LENGTH))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results as Parquet to the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    *preprocessing_stages, (_, pack) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, data_dir))
        # Packing materializes its chunks before returning, so the result does not depend on the scratch tables.
        return pack(spark, docs, data_dir)
