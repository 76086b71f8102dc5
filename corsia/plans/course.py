"""The course's table exercises over customer, part and orders: filters, groups, sorts, SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corsia.operators import relational as rel
from corsia.plans.common import table
from corsia.sources.files import read_csv, sql_over_views, write_csv
from corsia.workspace import run_dir


def segment_balance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = table(spark, data_dir, "customer")
    return rel.group_stats(customers, ["c_mktsegment"], {"c_acctbal": [
        ("avg", "avg_balance"), ("max", "max_balance"), ("min", "min_balance"),
        ("sum", "sum_balance")]}, count_name="customer_count")


def part_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = table(spark, data_dir, "part")
    out = rel.group_stats(parts, ["p_type"], {"p_retailprice": [("avg", "avg_price")],
                                             "p_size": [("sum", "total_size")]},
                          count_name="part_count")
    return out.withColumn("total_size", F.col("total_size").cast("long"))


def high_balance_segment_customers(spark: SparkSession, data_dir: str, segment: str = "AUTOMOBILE",
                                   bound: float = 2800.0) -> DataFrame:
    customers = table(spark, data_dir, "customer")
    return rel.filter_rows(customers, F.col("c_mktsegment") == segment,
                           F.col("c_acctbal") > bound).select("c_custkey", "c_name", "c_acctbal")


def cheap_parts_of_type(spark: SparkSession, data_dir: str, part_type: str = "PROMO",
                        bound: float = 950.0) -> DataFrame:
    parts = table(spark, data_dir, "part")
    return rel.filter_rows(parts, F.col("p_type") == part_type,
                           F.col("p_retailprice") < bound).select("p_partkey", "p_name", "p_retailprice")


def sorted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = table(spark, data_dir, "customer").select("c_custkey", "c_mktsegment", "c_acctbal")
    order = [F.col("c_mktsegment").asc_nulls_first(), F.col("c_acctbal").desc_nulls_last(),
             F.col("c_custkey").asc_nulls_first()]
    return rel.numbered(customers, *order).select("position", "c_custkey", "c_mktsegment",
                                                   "c_acctbal")


def top_balance_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    customers = table(spark, data_dir, "customer").select("c_custkey", "c_name", "c_acctbal")
    out = rel.top_k(customers, n, F.col("c_acctbal").desc_nulls_last(), F.col("c_custkey").asc())
    return out.select("position", "c_custkey", "c_name", "c_acctbal")


def segment_balance_having(spark: SparkSession, data_dir: str, min_mean: float = 2800.0) -> DataFrame:
    customers = table(spark, data_dir, "customer")
    return rel.group_having(customers, "c_mktsegment", "c_acctbal", min_mean,
                            {"count": "customer_count", "mean": "avg_balance",
                             "max": "max_balance", "min": "min_balance"})


def parts_above_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = table(spark, data_dir, "part")
    return rel.filter_above_mean(parts, "p_retailprice").select("p_partkey", "p_name",
                                                                "p_retailprice")


def completed_order_buckets(spark: SparkSession, data_dir: str, low: float = 100000.0,
                            high: float = 300000.0) -> DataFrame:
    orders = table(spark, data_dir, "orders")
    return (orders.where(F.col("o_orderstatus") == "F")
            .select("o_orderkey", "o_totalprice",
                    rel.bucket_by_range("o_totalprice", low, high).alias("size_bucket")))


def balance_rank_in_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = table(spark, data_dir, "customer").select("c_custkey", "c_mktsegment", "c_acctbal")
    return rel.rank_in_group(customers, "c_mktsegment", "c_acctbal", "balance_rank")


HIGH_BALANCE_SQL = """
SELECT c_custkey, c_name, c_acctbal FROM customer
WHERE c_nationkey < 10 AND c_acctbal > 2600
ORDER BY c_acctbal DESC"""


def sql_high_balance_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_over_views(spark, HIGH_BALANCE_SQL, customer=table(spark, data_dir, "customer"))


NTZ_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
PART_CSV_SCHEMA = ("p_partkey INT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
                   "p_retailprice DOUBLE")


def csv_roundtrip_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts written as a headed CSV folder and read back with inferred types."""
    folder = f"{run_dir(spark, 'csv_roundtrip_parts')}/parts"
    write_csv(table(spark, data_dir, "part"), folder, mode="overwrite")
    return read_csv(spark, folder)


ORDER_JSON_SCHEMA = ("o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
                     "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING")


def jsonl_roundtrip_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders written as JSON lines, one object a line, and read back with every value."""
    folder = f"{run_dir(spark, 'jsonl_roundtrip_orders')}/orders"
    columns = [F.col(c.name).cast(c.dataType) for c in StructType.fromDDL(ORDER_JSON_SCHEMA)]
    table(spark, data_dir, "orders").select(*columns).write.option("timestampNTZFormat", NTZ_MICROS).json(folder)
    return spark.read.schema(ORDER_JSON_SCHEMA).option("timestampNTZFormat", NTZ_MICROS).json(folder)


# Expected results of the jobs above, as DuckDB SQL.
SEGMENT_BALANCE_STATS_SQL = """
SELECT c_mktsegment, count(*) AS customer_count, avg(c_acctbal) AS avg_balance,
       max(c_acctbal) AS max_balance, min(c_acctbal) AS min_balance, sum(c_acctbal) AS sum_balance
FROM customer GROUP BY c_mktsegment"""

PART_TYPE_STATS_SQL = """
SELECT p_type, count(*) AS part_count, avg(p_retailprice) AS avg_price,
       CAST(sum(p_size) AS BIGINT) AS total_size FROM part GROUP BY p_type"""

HIGH_BALANCE_SEGMENT_CUSTOMERS_SQL = """
SELECT c_custkey, c_name, c_acctbal FROM customer
WHERE c_mktsegment = 'AUTOMOBILE' AND c_acctbal > 2800"""

CHEAP_PARTS_OF_TYPE_SQL = """
SELECT p_partkey, p_name, p_retailprice FROM part WHERE p_type = 'PROMO' AND p_retailprice < 950"""

SORTED_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY c_mktsegment ASC NULLS FIRST, c_acctbal DESC NULLS LAST,
                          c_custkey ASC) AS position, c_custkey, c_mktsegment, c_acctbal
FROM customer"""

TOP_BALANCE_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c_acctbal DESC NULLS LAST, c_custkey) AS INTEGER)
         AS position, c_custkey, c_name, c_acctbal
FROM customer ORDER BY c_acctbal DESC NULLS LAST, c_custkey LIMIT 10"""

SEGMENT_BALANCE_HAVING_SQL = """
SELECT c_mktsegment, count(*) AS customer_count,
       CAST(round(avg(CAST(c_acctbal AS DECIMAL(18,2))), 2) AS DOUBLE) AS avg_balance,
       max(c_acctbal) AS max_balance, min(c_acctbal) AS min_balance
FROM customer GROUP BY c_mktsegment HAVING avg(CAST(c_acctbal AS DECIMAL(18,2))) > 2800
ORDER BY avg_balance DESC"""

PARTS_ABOVE_MEAN_PRICE_SQL = """
SELECT p_partkey, p_name, p_retailprice FROM part
WHERE p_retailprice > (SELECT avg(p_retailprice) FROM part)"""

COMPLETED_ORDER_BUCKETS_SQL = """
SELECT o_orderkey, o_totalprice,
       CASE WHEN o_totalprice < 100000 THEN 'small'
            WHEN o_totalprice BETWEEN 100000 AND 300000 THEN 'medium' ELSE 'large' END AS size_bucket
FROM orders WHERE o_orderstatus = 'F'"""

BALANCE_RANK_IN_SEGMENT_SQL = """
SELECT c_custkey, c_mktsegment, c_acctbal,
       CAST(rank() OVER (PARTITION BY c_mktsegment ORDER BY c_acctbal DESC NULLS LAST) AS INTEGER)
         AS balance_rank
FROM customer"""

SQL_HIGH_BALANCE_CUSTOMERS_SQL = HIGH_BALANCE_SQL

CSV_ROUNDTRIP_PARTS_SQL = """
SELECT CAST(p_partkey AS INTEGER) AS p_partkey, p_name, p_brand, p_type, p_size, p_retailprice
FROM part"""

JSONL_ROUNDTRIP_ORDERS_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, CAST(o_orderdate AS TIMESTAMP) AS o_orderdate,
       o_orderpriority
FROM orders"""
