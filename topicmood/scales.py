"""The binary and ordinal sentiment scales and their experiment settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum number of valid training rows required to train a model for a topic.
MIN_TOPIC_ROWS = 21
NUM_FOLDS = 10


@dataclass(frozen=True)
class SentimentScale:
    """A range of sentiment labels.

    Input tables use `labels` as is. Corpora and models use labels shifted to start at 0.
    `pool_share` is the default fraction of a topic's corpus that is drawn from the pool.
    """

    name: str
    labels: tuple[int, ...]
    pool_share: float

    @property
    def size(self) -> int:
        return len(self.labels)

    @property
    def shift(self) -> int:
        """The offset added to input labels to make them zero-based."""
        return -self.labels[0]

    def holds(self, label_col: str = "label") -> Column:
        """Return whether an input label is valid for this scale. False for null and NaN."""
        return F.coalesce(F.col(label_col).isin(*self.labels), F.lit(False))


BINARY = SentimentScale("binary", (0, 1), pool_share=0.4)
ORDINAL = SentimentScale("ordinal", (-2, -1, 0, 1, 2), pool_share=0.3)
SCALES = (BINARY, ORDINAL)
