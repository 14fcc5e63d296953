"""Coverage extracts from the policy administration database over JDBC.

Monthly change extracts are read with one predicate per month, so each month is a
separate JDBC partition read in parallel by the executors, then stored by month.
The full coverage snapshot is read with a numeric partition column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.partitions import month_range, next_month


def month_predicates(first: int, last: int, column: str = "DATIME") -> list[str]:
    """One half-open ``[month, next month)`` predicate per month of ``first..last``."""
    preds = []
    for ym in month_range(first, last):
        nxt = next_month(ym)
        lo = f"{ym // 100:04d}-{ym % 100:02d}-01 00:00:00"
        hi = f"{nxt // 100:04d}-{nxt % 100:02d}-01 00:00:00"
        preds.append(f"{column} >= TIMESTAMP '{lo}' AND {column} < TIMESTAMP '{hi}'")
    return preds


def read_monthly_changes(spark: SparkSession, url: str, table: str, first: int, last: int,
                         properties: dict[str, str], column: str = "DATIME") -> DataFrame:
    """Coverage changes of months ``first..last``, one JDBC partition per month."""
    return spark.read.jdbc(url, table, predicates=month_predicates(first, last, column),
                           properties=properties)


def read_snapshot(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                  partition_column: str = "POLICYID", lower: int = 0, upper: int = 10**9,
                  partitions: int = 64) -> DataFrame:
    """The full coverage snapshot, split on a numeric column into ``partitions`` range reads."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)


def snapshot_extract(spark: SparkSession, url: str, table: str, as_of: int, properties: dict[str, str],
                     out_path: str, **partitioning) -> None:
    """Store the full snapshot stamped with the month before ``as_of`` as partition ``snapshot_ym``."""
    from pyspark.sql import functions as F

    from riskloom.sources.partitions import overwrite_partitions

    y, m = divmod(as_of, 100)
    stamp = (y - 1) * 100 + 12 if m == 1 else y * 100 + m - 1
    rows = read_snapshot(spark, url, table, properties, **partitioning)
    overwrite_partitions(rows.withColumn("snapshot_ym", F.lit(stamp)), out_path, "snapshot_ym", [stamp])


def extract_to_files(spark: SparkSession, url: str, table: str, first: int, last: int,
                     properties: dict[str, str], out_path: str, run_id: str | None = None) -> None:
    """Pull each month of changes and store it as partition ``ym``; reruns replace only those months."""
    from pyspark.sql import functions as F

    from riskloom.functions.columns import month_key
    from riskloom.sources.partitions import run_by_parts

    def build(chunk):
        rows = read_monthly_changes(spark, url, table, min(chunk), max(chunk), properties)
        time_col = [c for c in rows.columns if c.lower() == "datime"][0]
        return rows.withColumn("ym", month_key(F.col(time_col)))

    run_by_parts(spark, out_path, "ym", month_range(first, last), build, run_id=run_id)
