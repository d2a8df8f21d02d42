"""Tables that several steps of one operator share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacklens import storage
from stacklens.storage import broadcast_up_to

#: Bytes of text that Python functions get at a time while a table is written.
_BATCH_BYTES = 4 << 20


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once and read back; Python functions in it get small batches.

    By default a batch may hold 64 MB, of which each core keeps several copies.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(name)
    conf.set(name, _BATCH_BYTES)
    try:
        return storage.written(df, job)
    finally:
        conf.set(name, before)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """The id and the text of every document; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))


def without(docs: DataFrame, ids: DataFrame, job: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``.

    Ids are written first and broadcast up to a bound, so texts stay where
    they are unless very many documents go.
    """
    return docs.join(broadcast_up_to(written(ids.select("doc_id").distinct(), job), 2_000_000), "doc_id", "left_anti").select(docs.columns)
