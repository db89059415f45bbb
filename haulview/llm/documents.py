"""Helpers for reading corpus tables and adding result columns to documents of any schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulview.operators.joins import join_many_to_one


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test ``crc32(doc_id) % num_folds == fold``, hashing the id as a string. False for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a text hash, as ids may be null or duplicated."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "key"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(docs, "_result")
    docs = docs.withColumn(temp_col, struct_col)
    fields = docs.schema[temp_col].dataType.names
    return docs.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_on_row_key(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Join the second column of ``findings``, which has one row per ``row_key``, onto ``docs``.

    Returns the joined DataFrame and the name of the added column.
    """
    key_col = unique_column_name(docs, "_key")
    finding_col = unique_column_name(docs, "_finding")
    keyed_df = docs.select(F.struct("*").alias("document"), row_key().alias(key_col))
    joined_df = join_many_to_one(keyed_df, findings.toDF(key_col, finding_col), key_col)
    return joined_df.select("document.*", finding_col), finding_col
