"""Bounded samples of texts, for models that need no more."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_labelled(labelled: DataFrame, label: str, texts: int) -> DataFrame:
    """At most ``texts`` rows (doc_id, label, text) for each value of column ``label``.

    Rows with a null in any of the three are left out. Those whose hashed ids
    come first are taken, so the sample depends on the rows alone. Only ids
    are ranked; long texts stay where they are.
    """
    known = labelled.select("doc_id", F.col(label).alias("label"), "text").dropna()
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = known.select("doc_id", "label").withColumn("place", F.row_number().over(order))
    ids = [row.doc_id for row in ranked.filter(F.col("place") <= texts).collect()]
    return known.filter(F.col("doc_id").isin(ids))


def sampled_ids(docs: DataFrame, texts: int) -> DataFrame:
    """The doc_id of at most ``texts`` rows with a text, those whose hashed ids come first.

    Each partition passes on its own first rows only.
    """
    known = docs.select("doc_id", "text").dropna().select("doc_id")
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)


def sample_texts(docs: DataFrame, texts: int) -> DataFrame:
    """The rows (doc_id, text) of `sampled_ids`."""
    ids = [row.doc_id for row in sampled_ids(docs, texts).collect()]
    return docs.select("doc_id", "text").dropna().filter(F.col("doc_id").isin(ids))
