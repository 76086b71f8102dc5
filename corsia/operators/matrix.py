"""Distributed matrix-vector product over sparse cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def matrix_vector_product(cells: DataFrame, vector: DataFrame, rows: DataFrame) -> DataFrame:
    """``x_i = sum_j m_ij * v_j`` for every ``i`` of ``rows``; rows without products get 0.

    ``cells(i, j, m)`` holds one value per cell, ``vector(j, v)`` one entry per
    index and ``rows(i)`` the row indices.  The vector is joined to the cells on
    ``j`` instead of being copied to
    every row, and the products are summed per row with a map-side combine.
    """
    vec = vector.select("j", "v")
    products = (cells.join(vec, "j")
                .groupBy("i").agg(F.sum(F.col("m") * F.col("v")).alias("x")))
    return (rows.select("i").distinct().join(products, "i", "left")
            .select("i", F.coalesce(F.col("x").cast("double"), F.lit(0.0)).alias("x")))
