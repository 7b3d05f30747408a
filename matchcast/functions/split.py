"""Repeatable train/test assignment from a hash of each row's identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast.schema import c

TRAIN, TEST = "train", "test"


def match_identity() -> Column:
    """League, date (yyyy-mm-dd), home team and away team joined by '|'."""
    return F.concat_ws("|", c("Div"), F.date_format(c("Date"), "yyyy-MM-dd"), c("HomeTeam"), c("AwayTeam"))


def hash_bucket(identity: Column, seed: int = 42, buckets: int = 100) -> Column:
    """The first 8 hex digits of md5('<seed>:' + identity) as a number, modulo ``buckets``.

    Depends only on the row's own values, never on row order or partitioning,
    so a split is the same on every run and every cluster size.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), identity))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def split_label(identity: Column | None = None, seed: int = 42, train_percent: int = 80) -> Column:
    """'train' for buckets below ``train_percent``, else 'test'."""
    bucket = hash_bucket(match_identity() if identity is None else identity, seed)
    return F.when(bucket < train_percent, F.lit(TRAIN)).otherwise(F.lit(TEST))
