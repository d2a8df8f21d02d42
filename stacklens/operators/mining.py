"""Association rules over current domain stacks.

Transactions are the latest stacks of each domain.  Itemsets of up to three
technologies are counted by enumerating the subsets of each transaction
(bounded by the catalogue: a stack never holds more technologies than it
names) and aggregating them with partial aggregation; infrequent itemsets
are dropped before any rule is formed (downward closure).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacklens.storage import shared_dir


def _subsets(items):
    """Subsets of size 1, 2 and 3 of a sorted array column, as arrays."""
    ones = F.transform(items, lambda a: F.array(a))
    twos = F.flatten(
        F.transform(items, lambda a, i: F.transform(F.slice(items, i + 2, F.size(items)), lambda b: F.array(a, b)))
    )
    threes = F.flatten(
        F.transform(
            items,
            lambda a, i: F.flatten(
                F.transform(
                    F.slice(items, i + 2, F.size(items)),
                    lambda b, j: F.transform(
                        F.slice(items, i + j + 3, F.size(items)), lambda c: F.array(a, b, c)
                    ),
                )
            ),
        )
    )
    return F.concat(ones, twos, threes)


def stack_association_rules(
    transactions: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5
) -> DataFrame:
    """Rules {antecedent of 1-2 technologies} -> consequent, with support,
    confidence and lift, from a frame with a ``technologies`` array column."""
    # Transactions and itemset counts are each used several times; both are
    # checkpointed so the stacks behind them are computed once.
    shared_dir(transactions.sparkSession)
    tx = transactions.select(F.array_sort(F.array_distinct("technologies")).alias("items")).checkpoint()
    n = tx.count()
    counts = (
        tx.select(F.explode(_subsets(F.col("items"))).alias("itemset"))
        .groupBy("itemset")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") >= F.lit(min_support) * n)
    ).checkpoint()
    whole = counts.where(F.size("itemset") >= 2).select(
        "itemset", F.col("cnt").alias("n_all"), F.explode("itemset").alias("consequent")
    ).withColumn("antecedent", F.array_except("itemset", F.array("consequent")))
    ante = counts.select(F.col("itemset").alias("antecedent"), F.col("cnt").alias("n_ante"))
    single = counts.where(F.size("itemset") == 1).select(
        F.col("itemset")[0].alias("consequent"), F.col("cnt").alias("n_cons")
    )
    rules = whole.join(ante, "antecedent").join(single, "consequent")
    support = F.col("n_all") / n
    confidence = F.col("n_all") / F.col("n_ante")
    return (
        rules.select(
            "antecedent",
            "consequent",
            support.alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("n_cons") / n)).alias("lift"),
        )
        .where(F.col("confidence") >= min_confidence)
    )
