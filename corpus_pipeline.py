"""Pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from depotkit.llm import mixing, packing, quality, sanitisation, simhash, tokens
from depotkit.llm.corpus import read_table, read_training_labels
from depotkit.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, SOURCE_WEIGHTS
from depotkit.sources.files import allocate_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    training_data = read_table(spark, sf_dir, "documents"), read_training_labels(
        spark, sf_dir
    )
    return quality.filter_by_quality(docs, quality.fit_quality_model(*training_data))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers and terms that reveal them, updating `n_chars` for changed text."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return sanitisation.sanitise(docs, spans=None, length=length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source has its target share of the word count."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks_df = tokens.tokenize_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", sanitise_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor does not recompute earlier stages. A stage's scratch files are deleted as
    soon as it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = allocate_scratch_folder(spark, stage_name)
        with scratch_scope(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
