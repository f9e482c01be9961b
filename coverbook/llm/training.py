"""Size-limited samples of labelled documents for training the linear classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, ifnull, lit, octet_length

from coverbook.llm.frames import hash_uniform
from coverbook.operators.relational import union_all
from coverbook.sources.scratch import stage


@dataclass(frozen=True)
class LabelledSample:
    """Texts in seeded random order, with their labels and inverse sampling-rate weights."""

    texts: pa.ChunkedArray
    labels: np.ndarray
    weights: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> LabelledSample:
    """Collect a stratified sample of untruncated texts whose ``label_col`` is 0 or 1.

    Each class gets up to half of ``max_rows`` and ``max_bytes``, so a rare class is used in full.
    Other label values, null ids and labels with no matching document are ignored. Duplicate ids
    are reduced to one row with the maximum label and text.
    """
    valid_labels = labels.filter(col(label_col).cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(col(label_col).cast("int")).alias("label"))
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    valid_labels = stage(valid_labels.withColumn("draw", hash_uniform(seed, "doc_id")))
    strata = (valid_labels.filter(col("label") == value) for value in (0, 1))
    candidates = union_all(
        df.orderBy("draw", "doc_id").limit(max_rows // 2) for df in strata
    )

    # The sample has at most max_rows documents from here on, which bounds the broadcasts.
    texts = docs.select("doc_id", ifnull("text", lit("")).alias("text"))
    texts = texts.join(broadcast(candidates), "doc_id").filter(
        octet_length("text") <= max_bytes // 2
    )
    texts = stage(
        texts.groupBy("doc_id", "label", "draw").agg(F.max("text").alias("text"))
    )
    sizes = texts.select("doc_id", "label", "draw", octet_length("text").alias("bytes"))
    running_bytes = F.sum("bytes").over(
        Window.partitionBy("label").orderBy("draw", "doc_id")
    )
    in_budget = sizes.withColumn("filled", running_bytes).filter(
        col("filled") <= max_bytes // 2
    )
    sample = texts.join(broadcast(in_budget), "doc_id", "left_semi").orderBy(
        "draw", "doc_id"
    )
    sample = sample.select("text", "label").toArrow()

    sample_labels = sample["label"].to_numpy().astype(np.int64)
    totals = dict(valid_labels.groupBy("label").count().collect())
    class_weights = np.array([totals.get(0, 0), totals.get(1, 0)]) / np.bincount(
        sample_labels, None, 2
    ).clip(1)
    return LabelledSample(sample["text"], sample_labels, class_weights[sample_labels])
