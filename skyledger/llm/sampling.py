"""Bounded, deterministic sampling of labelled texts for classifier training, and the held-out evaluation split."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import select_valid_docs

MAX_LABELS = 500


def held_out(n_folds: int = 4, fold: int = 2) -> Column:
    """Return whether a row is in the held-out evaluation fold. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> pa.Table:
    """Sample at most ``max_rows`` texts with their ``label``, using equal quotas per label and a deterministic order.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with nulls or with no matching document are ignored.
    A text longer than ``max_chars`` is reduced to an excerpt at an offset derived from its hash. Ids are
    sampled first and then joined to their texts, so only the sampled text is shuffled.
    """
    valid_docs = select_valid_docs(docs)
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(valid_docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    label_counts = dict(
        valid_labels.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > min(MAX_LABELS, max_rows):
        raise ValueError(
            f"There are more than {min(MAX_LABELS, max_rows)} different labels."
        )
    if not label_counts:
        return pa.table({"label": pa.nulls(0), "text": pa.array([], pa.string())})

    quota = max_rows // len(label_counts)
    sampling_rates = [
        F.lit(value)
        for label, count in label_counts.items()
        for value in (label, (2 * quota + 20) / count)
    ]
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(sample_key, "doc_id")
    )
    candidates = valid_labels.where(
        sample_key < F.create_map(*sampling_rates)[F.col("label")]
    )
    sampled_ids = candidates.withColumn("place", rank).where(F.col("place") <= quota)

    max_offset = F.greatest(F.length("text") - max_chars, F.lit(0))
    excerpt = F.substr(
        "text",
        (1 + F.pmod(F.xxhash64("text"), max_offset + 1)).cast("int"),
        F.lit(max_chars),
    )
    sample_df = (
        valid_docs.join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("place", "label")
        .agg(F.min(excerpt).alias("text"))
    )
    sample_table = sample_df.where(F.col("text") != "").toArrow()
    return sample_table.sort_by(
        [("place", "ascending"), ("label", "ascending")]
    ).select(["label", "text"])
