"""Jobs that run each operator with its production settings on the tables in a corpus directory.

A corpus directory holds ``documents``, ``labels`` and ``benchmark`` as Parquet. Each job returns
one narrow row per document, with digests in place of texts, so that runs are easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview.llm.bpe import BytePairTokenizer
from haulview.llm.decontamination import find_contamination
from haulview.llm.documents import in_fold, read_table
from haulview.llm.language_model import train_language_model
from haulview.llm.licenses import scan_licenses
from haulview.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from haulview.llm.quality import QualityClassifier, train_quality_classifier
from haulview.llm.sharding import assign_shards, shard_names
from haulview.llm.substrings import remove_repeats
from haulview.llm.subwords import EncodedCorpus
from haulview.llm.vocabulary import read_ranks

NEAR_DUPLICATE_PERCENT = 85
REPEAT_WORDS = 35
MIN_QUALITY = 0.3
SHARDS = 256

# For each model: the number of folds, and the fold held out from training for evaluation.
LANGUAGE_MODEL_HELD_OUT = (7, 2)
QUALITY_HELD_OUT = (5, 0)


def language_model_scores(
    spark: SparkSession, corpus: str, rank_file: str | None = None
) -> DataFrame:
    """Score each text's likelihood under a model trained on all but the ``held_out`` documents."""
    encoded = EncodedCorpus.of(
        read_table(spark, corpus, "documents"), read_ranks(rank_file)
    )
    is_held_out = in_fold(*LANGUAGE_MODEL_HELD_OUT)
    scores = train_language_model(encoded.where(~is_held_out)).score(encoded)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def near_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    docs = read_table(spark, corpus, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(NEAR_DUPLICATE_PERCENT))


def token_digests(
    spark: SparkSession, corpus: str, rank_file: str | None = None
) -> DataFrame:
    """Return each text's token count, with digests of its token ids and of the decoded text."""
    tokenizer = BytePairTokenizer(read_ranks(rank_file))
    token_ids = tokenizer.encode("text", packed=True).alias("ids")
    encoded = read_table(spark, corpus, "documents").select("doc_id", token_ids)
    return encoded.select(
        "doc_id",
        F.expr("length(ids) div 4 AS n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, with a digest of those items."""
    docs, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words removed as duplicate passages, with a digest of the rest."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    return remove_repeats(docs, REPEAT_WORDS).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized), 256).alias("kept_sha256"),
    )


def shard_placements(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document with its hash slot and the shard that owns that slot."""
    return assign_shards(read_table(spark, corpus, "documents"), shard_names(SHARDS))


def license_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Scan each document for known licences and licence notices."""
    return scan_licenses(read_table(spark, corpus, "documents"))


def quality_classifier(
    spark: SparkSession, docs: DataFrame, corpus: str
) -> QualityClassifier:
    """Train a classifier on ``docs`` using the corpus labels outside the held-out fold."""
    labels = read_table(spark, corpus, "labels").where(~in_fold(*QUALITY_HELD_OUT))
    return train_quality_classifier(docs, labels)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's probability of high quality and whether it meets ``MIN_QUALITY``."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    scored = quality_classifier(spark, docs, corpus).score(docs)
    return scored.select(
        "doc_id",
        in_fold(*QUALITY_HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )
