"""Catalogue files round-trip, and the command line runs jobs."""

import json
import os

import pyarrow.parquet as pq

from stacklens.__main__ import main
from stacklens.sources import read_rules_json, read_rules_yaml


def _rules(data_dir):
    return pq.read_table(os.path.join(data_dir, "sf0.01", "signature_rules.parquet")).to_pylist()


def test_json_and_yaml_catalogues_round_trip(spark, data_dir, tmp_path):
    import yaml

    rows = _rules(data_dir)
    (tmp_path / "rules.jsonl").write_text("\n".join(json.dumps(r) for r in rows))
    (tmp_path / "rules.yaml").write_text(yaml.safe_dump({"rules": rows}, allow_unicode=True))
    want = sorted(tuple(r.values()) for r in rows)
    from_json = sorted(tuple(r) for r in read_rules_json(spark, str(tmp_path / "rules.jsonl")).collect())
    from_yaml = sorted(tuple(r) for r in read_rules_yaml(spark, str(tmp_path / "rules.yaml")).collect())
    names = list(rows[0].keys())
    assert names == ["ordinal", "catalog", "vector", "field", "needle", "technology", "category", "weight"]
    assert from_json == want
    assert from_yaml == want


def test_command_line_detect_and_report(spark, data_dir, tmp_path, capsys):
    folder = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "detect")
    main(["detect", "--captures", os.path.join(folder, "crawl_captures.parquet"),
          "--rules", os.path.join(folder, "signature_rules.parquet"), "--out", out], spark=spark)
    assert "Total technologies detected:" in capsys.readouterr().out
    lines = spark.read.text(os.path.join(out, "jsonl")).collect()
    assert lines and all(json.loads(r.value).keys() == {"domain", "technologies"} for r in lines)
    main(["report", "rule_hits", "--tables", folder, "--out", str(tmp_path / "hits")], spark=spark)
    assert spark.read.parquet(str(tmp_path / "hits")).count() == 31
