"""Join training labels to documents and select holdout folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def aggregate_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the mean ``label``, from 0 to 1, for each ``doc_id``.

    Rows with a null ``doc_id`` or a label other than 0 or 1 are ignored.
    """
    label = col("label").cast("double")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0.0, 1.0))
    return valid_labels.groupBy("doc_id").agg(avg(label).alias("label"))


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``label`` from ``aggregate_valid_labels`` with an inner join on ``doc_id``."""
    return df.join(aggregate_valid_labels(labels), "doc_id")
