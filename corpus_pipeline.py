"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Every stage's output is written to the shared checkpoint directory and read back, so
losing an executor never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview.llm import queries
from haulview.llm.bpe import BytePairTokenizer
from haulview.llm.decontamination import drop_contaminated
from haulview.llm.documents import read_table, with_struct_fields
from haulview.llm.near_duplicates import drop_near_duplicates
from haulview.llm.substrings import remove_repeats
from haulview.llm.vocabulary import read_ranks
from haulview.session import build_session
from haulview.sources.scratch import Workspace, materialize, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, or keep all if no label is usable.

    Null text is scored as empty text. Retained rows are unchanged, including duplicates.
    """
    return queries.quality_classifier(spark, docs, sf_dir).keep_good(
        docs, queries.MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Documents match if they share 80% of their five-word shingles; texts without words never match.
    Duplicate rows are kept once, and retained rows are unchanged.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents that lose all their words.

    This also drops duplicate rows if they are long enough. ``n_chars`` is recomputed for modified
    texts. Everything else is unchanged, including texts that are null or never had any words.
    """
    deduplicated = remove_repeats(
        docs.select("doc_id", "text", F.struct("*").alias("document")),
        queries.REPEAT_WORDS,
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            document.n_chars
        )
        document = document.withField(
            "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
        )
    retained = deduplicated.where("n_removed = 0 OR n_removed < n_words")
    return retained.select(document.alias("document")).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Other rows are unchanged."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text`` and replace it with ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` indicates whether the ids decode to the original text. Null text has no tokens.
    All rows are kept, and existing columns with these names are overwritten.
    """
    encoded = with_struct_fields(
        docs, BytePairTokenizer(read_ranks()).encode_and_check("text")
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus directory.

    The result is written to ``output_dir``, which must not already exist. If it is omitted, the
    result is kept only until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.materialize(stage(spark, docs, sf_dir))
        result = final_stage(spark, docs, sf_dir)
        return write_table(result, output_dir) if output_dir else materialize(result)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder to write; it must not exist")
    options = parser.parse_args()
    run(build_session(), options.corpus, options.output)
