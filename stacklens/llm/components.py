"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stacklens.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """Columns ``id``, ``root``: for every linked id but the smallest of its component, that smallest id.

    ``links`` has two id columns.  In each round every id hands the smallest id
    it knows of to its larger neighbours, then to its smaller ones; the links
    turn into one star per component in a few rounds.  A round never makes
    more links than it got, and the last one is the first that changes none.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root"))
    stars = written(edges.filter("id != root"), "components")
    small = stars.count() <= 1_000_000
    by_id = Window.partitionBy("id").orderBy("root")
    while True:
        both = stars.select("id", "root").union(stars.select("root", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("root")).alias("least")).withColumnRenamed("id", "root")
        larger = stars.join(F.broadcast(least) if small else least, "root")
        larger = larger.select("id", F.col("least").alias("root"), (F.col("least") == F.col("root")).alias("same"))
        ranked = larger.withColumns({"least": F.min("root").over(by_id), "place": F.row_number().over(by_id)})
        smaller = ranked.filter("place = 1 or root != least").select(
            F.when(F.col("place") == 1, F.col("id")).otherwise(F.col("root")).alias("id"),
            F.col("least").alias("root"),
            (F.col("same") & (F.col("root") == F.col("least"))).alias("same"),
        )
        stars = written(smaller, "components")
        if stars.filter("not same").isEmpty():
            return stars.select("id", "root")
