"""Rule catalogues from JSON or YAML files.

A catalogue file lists rule objects with the fields of ``signature_rules``
(``ordinal``, ``vector``, ``field``, ``needle``, ``technology``, ``category``,
``weight``, ``catalog``).  JSON (one object per line, or one array with
``multi_line``) is read by Spark with the declared schema.  YAML is read
through Spark's file reader, so any cluster file system works, and parsed on
the driver: a catalogue is configuration, bounded in size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacklens.schemas import SIGNATURE_RULES

# Largest catalogue accepted from a YAML file.
MAX_FILE_RULES = 100_000


def read_rules_json(spark: SparkSession, path: str, multi_line: bool = False, catalog: str = "user") -> DataFrame:
    rules = spark.read.schema(SIGNATURE_RULES).option("multiLine", multi_line).json(path)
    return rules.withColumn("catalog", F.coalesce("catalog", F.lit(catalog)))


def read_rules_yaml(spark: SparkSession, path: str, catalog: str = "user") -> DataFrame:
    try:
        import yaml
    except ImportError as exc:
        raise RuntimeError("reading YAML catalogues needs the PyYAML package") from exc
    texts = spark.read.text(path, wholetext=True).limit(2).collect()
    if len(texts) != 1:
        raise ValueError(f"expected one YAML catalogue file at {path}")
    loaded = yaml.safe_load(texts[0]["value"]) or []
    entries = loaded.get("rules", []) if isinstance(loaded, dict) else loaded
    if len(entries) > MAX_FILE_RULES:
        raise ValueError(f"catalogue file holds more than {MAX_FILE_RULES} rules")
    names = [f.name for f in SIGNATURE_RULES.fields]
    rows = []
    for e in entries:
        row = {n: e.get(n) for n in names}
        row["catalog"] = row["catalog"] or catalog
        rows.append(tuple(row[n] for n in names))
    return spark.createDataFrame(rows, SIGNATURE_RULES)
