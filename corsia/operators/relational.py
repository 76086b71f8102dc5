"""Projections, filters, buckets, grouped statistics, sorts and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corsia.operators.ordering import rank_within, with_positions


def select_columns(df: DataFrame, *cols) -> DataFrame:
    """Project by name or by ``Column``."""
    return df.select(*cols)


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows passing every predicate; a null predicate fails."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & F.coalesce(p, F.lit(False))
    return df.where(cond)


def cast_and_rename(df: DataFrame, casts: dict[str, tuple[str, str]] | None = None,
                    names: dict[str, str] | None = None) -> DataFrame:
    """Add cast columns ``{new: (source, type)}`` and rename ``{old: new}``."""
    out = df
    if casts:
        out = out.withColumns({new: F.col(src).cast(t) for new, (src, t) in casts.items()})
    if names:
        out = out.withColumnsRenamed(names)
    return out


def bucket_by_range(col: str, low: float, high: float,
                    labels: tuple[str, str, str] = ("small", "medium", "large")) -> Column:
    """Below ``low``, from ``low`` to ``high`` inclusive, else the last label.

    A null value falls through to the last label, as a SQL CASE does.
    """
    c = F.col(col)
    return F.when(c < low, labels[0]).when(c.between(low, high), labels[1]).otherwise(labels[2])


def filter_above_mean(df: DataFrame, col: str) -> DataFrame:
    """Rows strictly above the table's mean of ``col``, by an uncorrelated scalar subquery."""
    mean = df.select(F.avg(col)).scalar()
    return df.where(F.col(col) > mean)


def group_stats(df: DataFrame, keys: list[str], measures: dict[str, list[tuple[str, str]]],
                count_name: str = "count") -> DataFrame:
    """``count(*)`` plus aggregates per group; ``measures`` maps column -> [(agg, alias)].

    Partial aggregation runs before the shuffle, so a hot group costs one row
    per partition on the wire.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for col, fns in measures.items():
        for fn, alias in fns:
            aggs.append(getattr(F, fn)(col).alias(alias))
    return df.groupBy(*keys).agg(*aggs)


def exact_mean(col: str, scale: int = 10) -> Column:
    """Mean of a column, computed in decimal from the first ``scale`` decimals of its values.

    Summing decimals keeps the mean exact, so rounding it afterwards follows the
    decimal digits rather than binary floating-point noise.
    """
    return F.avg(F.col(col).cast(f"decimal(28,{scale})"))


def round_half_up(value: Column, digits: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(value, digits).cast("double")


def group_having(df: DataFrame, key: str, col: str, min_mean: float, names: dict[str, str],
                 scale: int = 10) -> DataFrame:
    """Count, rounded mean, max and min for groups whose unrounded mean exceeds ``min_mean``.

    Presented by rounded mean, descending.
    """
    mean = exact_mean(col, scale)
    out = (df.groupBy(key)
           .agg(F.count(F.lit(1)).alias(names["count"]), mean.alias("_mean"),
                F.sum(F.col(col).cast(f"decimal(28,{scale})")).alias("_sum"), F.count(col).alias("_values"),
                F.max(col).alias(names["max"]), F.min(col).alias(names["min"]))
           .where(F.col("_sum") > F.lit(str(min_mean)).cast("decimal(18,6)") * F.col("_values"))
           .withColumn(names["mean"], round_half_up(F.col("_mean"), 2)))
    return (out.select(key, names["count"], names["mean"], names["max"], names["min"])
            .orderBy(F.col(names["mean"]).desc()))


def sort_rows(df: DataFrame, *keys: Column) -> DataFrame:
    """Total sort; ascending puts nulls first and descending puts them last."""
    return df.orderBy(*keys)


def numbered(df: DataFrame, *keys: Column, name: str = "position") -> DataFrame:
    """Every row with its 1-based place in a total order, computed in parallel."""
    return with_positions(df, list(keys), name)


def top_k(df: DataFrame, n: int, *keys: Column, name: str = "position") -> DataFrame:
    """The first ``n`` rows of the order with positions 1..n.

    Planned as one take-ordered step: each task keeps its own best ``n``.
    """
    first = df.orderBy(*keys).limit(n)
    # At most n rows remain, so numbering them in one task is bounded.
    return first.withColumn(name, F.row_number().over(Window.orderBy(*keys)))


def rank_in_group(df: DataFrame, group: str, col: str, name: str = "rank") -> DataFrame:
    """Descending rank of ``col`` within ``group``; ties share a rank and leave gaps."""
    return rank_within(df, group, col, name, descending=True)
