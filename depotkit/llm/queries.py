"""Entry points that apply each operator to a full table in a corpus directory.

The directory contains `<table>.parquet` for documents (doc_id, text, source), labels (doc_id,
quality, toxic), embeddings (vec_id, embedding, label), pages (page_id, url) and conversations
(conv_id, turn, role, text). Each entry point reads only the tables it needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from depotkit.llm import (
    chat,
    embedding_dedup,
    mixing,
    neighbours,
    packing,
    quality,
    sanitisation,
    simhash,
    tokens,
    toxicity,
    url_filter,
)
from depotkit.llm.corpus import read_table, read_training_labels
from depotkit.llm.identifiers import IDENTIFIER_KINDS
from depotkit.llm.training import is_held_out

ALLOW_RULES = ("org/", "com/fr/")
BLOCK_RULES = ("example.org/es/", "example.org/en/1", "com/de/")
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2


def toxicity_scores(
    spark: SparkSession, corpus: str, threshold: float = toxicity.TOXICITY_THRESHOLD
) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs = read_table(spark, corpus, "documents")
    model = toxicity.fit_toxicity_model(docs, read_training_labels(spark, corpus))
    return _select_predictions(toxicity.score_toxicity(docs, model), threshold)


def quality_scores(
    spark: SparkSession, corpus: str, threshold: float = quality.MIN_QUALITY_SCORE
) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    docs = read_table(spark, corpus, "documents")
    model = quality.fit_quality_model(docs, read_training_labels(spark, corpus))
    return _select_predictions(quality.score_quality(docs, model), threshold)


def embedding_neighbours(
    spark: SparkSession,
    corpus: str,
    k: int = 20,
    query_every: int = 20,
    target_recall: float = neighbours.TARGET_RECALL,
) -> DataFrame:
    """Find the top k neighbours by inner product for each vec_id divisible by `query_every`."""
    embeddings = read_table(spark, corpus, "embeddings")
    queries = embeddings.where(col("vec_id") % query_every == 0)
    return neighbours.nearest_neighbours(embeddings, queries, k, target_recall)


def embedding_duplicate_groups(
    spark: SparkSession, corpus: str, min_cosine: float = embedding_dedup.MIN_COSINE
) -> DataFrame:
    """Group near-duplicate embeddings per label by cosine similarity, and mark one to keep."""
    return embedding_dedup.find_embedding_duplicates(
        read_table(spark, corpus, "embeddings"), min_cosine
    )


def personal_data_spans(
    spark: SparkSession,
    corpus: str,
    max_disclosure: float = sanitisation.MAX_DISCLOSURE,
) -> DataFrame:
    """Report each document's spans of personal identifiers and terms that could disclose them.

    `spans` lists every span as kind:start:end, and `base_sha256` hashes only the identifier spans.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    return sanitisation.sanitise(docs, max_disclosure).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(
    spark: SparkSession,
    corpus: str,
    allow: Sequence[str] = ALLOW_RULES,
    block: Sequence[str] = BLOCK_RULES,
) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    pages = read_table(spark, corpus, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.build_rule_table(spark, allow, block)
    ).drop("url")


def formatted_conversations(spark: SparkSession, corpus: str) -> DataFrame:
    """Render each conversation with turn markers and a loss mask selecting the assistant's text."""
    return chat.format_conversations(read_table(spark, corpus, "conversations"))


def simhash_duplicate_groups(
    spark: SparkSession,
    corpus: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents by SimHash Hamming distance, returning hex fingerprints."""
    docs = read_table(spark, corpus, "documents")
    groups = simhash.simhash_groups(docs, shingle_words, max_distance)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packing_plan(
    spark: SparkSession,
    corpus: str,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all document pieces into training sequences, replacing token ids with a checksum."""
    docs = read_table(spark, corpus, "documents")
    pieces = tokens.tokenize_documents(docs, max_tokens, end_id, tokenizer_file)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, max_tokens)


def source_mix(
    spark: SparkSession,
    corpus: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: float = mixing.MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each document's word allocation in the mix, cycling `weights` over the sources."""
    docs = read_table(spark, corpus, "documents")
    source_weights = mixing.assign_cyclic_weights(docs, weights)
    return mixing.plan_mix(
        docs, source_weights, budget_share, max_epochs, seed
    ).allocation()


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
