"""Control over how rows are placed in partitions.

Each operator performs the placement with Spark's own exchanges and reports
where every row ended up through ``spark_partition_id()``, evaluated after
the exchange in the same stage.

* :func:`partition_by_key`: hash placement, equal keys together.
* :func:`partition_custom`: a user expression names the partition directly.
* :func:`rescale`: round-robin spreading over a new partition count.
* :func:`broadcast_rows`: every row copied to every partition.
* :func:`partition_index`: tag rows with the partition that holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_index(df: DataFrame, column: str = "partition") -> DataFrame:
    """Add the index of the partition holding each row."""
    return df.withColumn(column, F.spark_partition_id())


def partition_by_key(df: DataFrame, n: int, *keys: str, column: str = "partition") -> DataFrame:
    """Hash-place rows in ``n`` partitions so equal keys share one.

    Nulls form one key.  A hot key fills one partition by design: this is the
    placement a keyed operator relies on, not a load balancer.
    """
    return partition_index(df.repartition(n, *keys), column)


def modulo_partitioner(value: Column, modulus: int = 2) -> Column:
    """``value % modulus`` with the sign of ``value``; a null value gives 0."""
    return F.coalesce(value % F.lit(modulus), F.lit(0))


def partition_custom(df: DataFrame, n: int, partitioner: Column,
                     column: str = "partition") -> DataFrame:
    """Place each row in the partition the ``partitioner`` expression names.

    Targets outside ``0 .. n-1`` are taken modulo ``n`` (so -1 goes to n-1).
    """
    target = F.pmod(partitioner, F.lit(n)).cast("int")
    return partition_index(df.repartitionById(n, target), column)


def rescale(df: DataFrame, n: int, column: str = "partition") -> DataFrame:
    """Spread rows round-robin over ``n`` partitions.

    Each input partition deals its rows in turn over the outputs, so every
    output partition holds ``rows / n`` rows, give or take one per input
    partition.
    """
    return partition_index(df.repartition(n), column)


def broadcast_rows(df: DataFrame, n: int, column: str = "shard") -> DataFrame:
    """Copy every row to each of ``n`` partitions; copy ``s`` sits in partition ``s``."""
    copies = df.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return copies.repartitionById(n, F.col(column))
