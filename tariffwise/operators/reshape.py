"""Reshaping helpers: unions by name, labelled unions, and unpivots that keep empty groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_frames(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_labelled(frames_by_label: Mapping[str, DataFrame], label_column: str = "category") -> DataFrame:
    """Concatenate frames, tagging each row with the label of the frame it came from."""
    return union_frames([df.withColumn(label_column, F.lit(label)) for label, df in frames_by_label.items()])


def unpivot_groups(
    df: DataFrame,
    ids: Sequence[str],
    groups: Mapping[str, Sequence[str]],
    measures: Sequence[str],
    label_column: str,
) -> DataFrame:
    """One row per input row and group: the ids, the group label and the group's measures.

    groups maps a label to its measure columns, in the order of ``measures``. Groups whose
    measures are all null are kept. One scan: the rows are multiplied with ``inline``.
    """
    structs = [
        F.struct(*[F.col(c).alias(m) for c, m in zip(cols, measures)], F.lit(label).alias(label_column))
        for label, cols in groups.items()
    ]
    return df.select(*ids, F.inline(F.array(*structs)))
