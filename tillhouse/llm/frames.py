"""Column expression, join and sampling helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.operators.skew import find_hot_keys, shuffle_partitions


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(col_name), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def document_key() -> Column:
    """Build a compact document join key that also handles null or duplicate ids."""
    return F.struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, base: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {name.lower() for name in df.columns}
    name = f"_{base}"
    while name in existing:
        name += "_"
    return name


def unpack_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "result")
    packed = df.withColumn(temp_col, struct)
    fields = packed.schema[temp_col].dataType.names
    return packed.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    output_col: str,
    salt_by: Column | None = None,
) -> DataFrame:
    """Left join ``lookup`` on ``key``, adding its value as ``output_col`` (null if unmatched).

    ``lookup`` has two columns, a unique key and a value. No broadcast hint is added, so Spark only
    broadcasts it when it is small enough. Pass ``salt_by`` if the join key may be skewed: rows with
    hot keys are then salted by its hash, and their lookup rows are replicated for every salt.
    """
    key_col, value_col, salt_col = (
        unique_column_name(df, c) for c in ("key", "value", "salt")
    )
    lookup = lookup.toDF(key_col, value_col)
    condition = key == col(key_col)
    if salt_by is not None:
        hot_keys = find_hot_keys(df.select(key.alias(key_col)), [key_col])
        if key_col in hot_keys:
            n_partitions = shuffle_partitions(df.sparkSession)
            lookup_salts, df_salts = (
                hot_keys.salt_count(key_col, k, n_partitions) for k in (lookup[0], key)
            )
            lookup = lookup.withColumn(
                salt_col, explode(sequence(lit(0), lookup_salts - 1))
            )
            condition &= pmod(F.hash(salt_by), df_salts) == col(salt_col)
    joined = df.join(lookup, condition, "left")
    return joined.withColumn(output_col, col(value_col)).drop(
        key_col, value_col, salt_col
    )


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a 0/1 ``label``, dropping null labels and documents with conflicts."""
    label = col(label_col).cast("int")
    return (
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` rows of ``labels`` per class (0 and 1) and join their texts.

    Rows are sampled by the hash of ``doc_id``, so the result does not depend on partitioning. The
    added ``weight`` column restores the original class proportions and has a mean of 1.
    """
    labels = labels.filter(col("doc_id").isNotNull())
    class_counts = dict(labels.groupBy("label").count().collect())
    sample_size = sum(min(count, max_per_label) for count in class_counts.values())
    uniform = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53

    def sample_class(label: int) -> DataFrame:
        count = class_counts.get(label, 1)
        weight = (
            max(count / max_per_label, 1)
            * sample_size
            / max(sum(class_counts.values()), 1)
        )
        # Downsample first so that few rows reach the global limit, regardless of the task count.
        sampled = labels.filter(
            (col("label") == label) & (uniform <= 2 * max_per_label / count)
        )
        return (
            sampled.orderBy(uniform)
            .limit(max_per_label)
            .withColumn("weight", lit(weight))
        )

    sample = sample_class(0).unionByName(sample_class(1))
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    joined = texts.join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))
