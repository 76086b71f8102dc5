"""Stable, seeded hash buckets for splits and folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key, seed: int = 42) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5('<seed>:<key>').

    It depends only on the key, so a split made with it ignores partitioning
    and row order, and keeps every key on its side when rows are added.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(4294967296.0)


def split_side(key, train_share: float = 0.7, seed: int = 42) -> Column:
    """'train' when the key's unit hash is below ``train_share``, else 'test'."""
    return F.when(unit_hash(key, seed) < train_share, "train").otherwise("test")


def hash_fold(key, folds: int = 3, seed: int = 42) -> Column:
    """A fold number 0..folds-1 from the key's hash under another seed."""
    return F.floor(unit_hash(key, seed) * folds).cast("int")
