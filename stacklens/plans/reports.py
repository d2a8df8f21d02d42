"""Batch reports over a folder of crawl tables.

Every function takes a session and the folder holding ``domain_list``,
``crawl_captures``, ``signature_rules``, ``tech_implies`` and
``verified_stacks`` (Parquet) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stacklens import sources as src
from stacklens.operators import analytics, crawl, detect, extract, history, implies, labels, mining, releases, versions
from stacklens.operators import catalog as cat
from stacklens.storage import written


def _captures(spark: SparkSession, d: str) -> DataFrame:
    return src.read_captures(spark, d)


def _rules(spark: SparkSession, d: str) -> DataFrame:
    return src.read_rules(spark, d)


def _stacks(spark: SparkSession, d: str, *extra: str) -> DataFrame:
    keep = ("capture_id", "domain", *extra)
    return detect.stacks(_captures(spark, d), _rules(spark, d), keep=keep)


# --- domain list -----------------------------------------------------------------------


def scan_domains(spark: SparkSession, d: str) -> DataFrame:
    return src.scan_domains(src.read_domain_list(spark, d))


def validate_domains(spark: SparkSession, d: str) -> DataFrame:
    return crawl.validate_domains(src.read_domain_list(spark, d))


def build_requests(spark: SparkSession, d: str) -> DataFrame:
    return crawl.build_requests(src.read_domain_list(spark, d))


def distinct_crawl_targets(spark: SparkSession, d: str) -> DataFrame:
    return crawl.distinct_crawl_targets(src.read_domain_list(spark, d))


def plan_fetch_batches(spark: SparkSession, d: str) -> DataFrame:
    return crawl.plan_fetch_batches(src.read_domain_list(spark, d))


def resume_crawl(spark: SparkSession, d: str) -> DataFrame:
    return crawl.resume_crawl(src.read_domain_list(spark, d), _captures(spark, d))


# --- captures --------------------------------------------------------------------------


def keep_successful(spark: SparkSession, d: str) -> DataFrame:
    return extract.keep_successful(_captures(spark, d))


def fetch_outcomes(spark: SparkSession, d: str) -> DataFrame:
    return crawl.fetch_outcomes(_captures(spark, d))


def crawl_retry_candidates(spark: SparkSession, d: str) -> DataFrame:
    return crawl.crawl_retry_candidates(_captures(spark, d))


def host_fetch_health(spark: SparkSession, d: str) -> DataFrame:
    return crawl.host_fetch_health(_captures(spark, d))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return crawl.late_arrivals(_captures(spark, d))


# --- evidence --------------------------------------------------------------------------


def extract_features(spark: SparkSession, d: str) -> DataFrame:
    return extract.extract_features(_captures(spark, d))


def normalize_headers(spark: SparkSession, d: str) -> DataFrame:
    return extract.normalize_headers(_captures(spark, d))


def extract_div_ids(spark: SparkSession, d: str) -> DataFrame:
    return extract.extract_div_ids(_captures(spark, d))


def extract_links(spark: SparkSession, d: str) -> DataFrame:
    return extract.extract_links(_captures(spark, d))


def internal_links(spark: SparkSession, d: str) -> DataFrame:
    return extract.internal_links(_captures(spark, d))


def extract_scripts(spark: SparkSession, d: str) -> DataFrame:
    return extract.extract_scripts(_captures(spark, d))


def extract_generator(spark: SparkSession, d: str) -> DataFrame:
    return extract.extract_generator(_captures(spark, d))


def script_sources(spark: SparkSession, d: str) -> DataFrame:
    return extract.script_sources(_captures(spark, d))


def render_candidates(spark: SparkSession, d: str, min_chars: int = 200) -> DataFrame:
    return extract.render_candidates(_captures(spark, d), min_chars=min_chars)


# --- detection -------------------------------------------------------------------------


def technology_stacks(spark: SparkSession, d: str) -> DataFrame:
    return detect.technology_stacks(_captures(spark, d), _rules(spark, d))


def detections(spark: SparkSession, d: str) -> DataFrame:
    return detect.detections(_captures(spark, d), _rules(spark, d))


def detect_headers(spark: SparkSession, d: str) -> DataFrame:
    return detect.detect_vector(_captures(spark, d), _rules(spark, d), "header")


def detect_links(spark: SparkSession, d: str) -> DataFrame:
    return detect.detect_vector(_captures(spark, d), _rules(spark, d), "link")


def detect_div_ids(spark: SparkSession, d: str) -> DataFrame:
    return detect.detect_vector(_captures(spark, d), _rules(spark, d), "div_id")


def detect_scripts(spark: SparkSession, d: str) -> DataFrame:
    return detect.detect_vector(_captures(spark, d), _rules(spark, d), "script")


def detect_generator(spark: SparkSession, d: str) -> DataFrame:
    return detect.detect_vector(_captures(spark, d), _rules(spark, d), "generator")


def detect_redirects(spark: SparkSession, d: str) -> DataFrame:
    return releases.detect_redirects(_captures(spark, d), src.read_redirects(spark, d), src.read_next_rules(spark, d))


def stack_sizes(spark: SparkSession, d: str) -> DataFrame:
    return detect.stack_sizes(_stacks(spark, d))


def total_detections(spark: SparkSession, d: str) -> DataFrame:
    return detect.total_detections(_stacks(spark, d))


def undetected_captures(spark: SparkSession, d: str) -> DataFrame:
    return detect.undetected_captures(_captures(spark, d), _rules(spark, d))


def export_stacks_jsonl(spark: SparkSession, d: str) -> DataFrame:
    return detect.stacks_jsonl(_stacks(spark, d))


def detection_evidence(spark: SparkSession, d: str) -> DataFrame:
    return detect.detection_evidence(_captures(spark, d), _rules(spark, d))


def detect_strict(spark: SparkSession, d: str) -> DataFrame:
    return detect.detect_strict(_captures(spark, d), _rules(spark, d))


def score_with_catalog(spark: SparkSession, d: str) -> DataFrame:
    return detect.score_with_catalog(_captures(spark, d), _rules(spark, d))


def rule_hits(spark: SparkSession, d: str) -> DataFrame:
    rules = _rules(spark, d)
    return analytics.rule_hits(detect.fired(_captures(spark, d), rules), rules)


def catalog_lint(spark: SparkSession, d: str) -> DataFrame:
    return cat.catalog_lint(_rules(spark, d))


def infer_implied(spark: SparkSession, d: str) -> DataFrame:
    return implies.infer_implied(_stacks(spark, d), src.read_implies(spark, d))


def implied_closure(spark: SparkSession, d: str) -> DataFrame:
    return implies.implied_closure(_stacks(spark, d), src.read_implies(spark, d))


# --- analytics -------------------------------------------------------------------------


def technology_prevalence(spark: SparkSession, d: str) -> DataFrame:
    return analytics.technology_prevalence(_stacks(spark, d))


def technology_cooccurrence(spark: SparkSession, d: str) -> DataFrame:
    return analytics.technology_cooccurrence(_stacks(spark, d))


def stack_size_distribution(spark: SparkSession, d: str) -> DataFrame:
    return analytics.stack_size_distribution(_stacks(spark, d))


def distinct_stacks(spark: SparkSession, d: str) -> DataFrame:
    return analytics.distinct_stacks(_stacks(spark, d))


def category_prevalence(spark: SparkSession, d: str) -> DataFrame:
    return analytics.category_prevalence(_stacks(spark, d), _rules(spark, d))


def strict_vs_default_audit(spark: SparkSession, d: str) -> DataFrame:
    return analytics.strict_vs_default_audit(detect.default_and_strict(_captures(spark, d), _rules(spark, d)))


def header_value_profile(spark: SparkSession, d: str) -> DataFrame:
    return analytics.header_value_profile(extract.header_features(_captures(spark, d)))


def unmatched_header_values(spark: SparkSession, d: str) -> DataFrame:
    return analytics.unmatched_header_values(extract.header_features(_captures(spark, d)), _rules(spark, d))


def script_host_prevalence(spark: SparkSession, d: str) -> DataFrame:
    return analytics.script_host_prevalence(extract.script_sources_with_domain(_captures(spark, d)))


def unmatched_script_sources(spark: SparkSession, d: str) -> DataFrame:
    return analytics.unmatched_script_sources(
        extract.script_sources_with_domain(_captures(spark, d)), _rules(spark, d)
    )


def approx_distinct_domains_per_technology(spark: SparkSession, d: str) -> DataFrame:
    return analytics.approx_distinct_domains_per_technology(_stacks(spark, d))


def approx_top_script_hosts(spark: SparkSession, d: str) -> DataFrame:
    return analytics.approx_top_script_hosts(extract.script_sources_with_domain(_captures(spark, d)))


def approx_stack_size_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return analytics.approx_stack_size_quantiles(_stacks(spark, d))


# --- history ---------------------------------------------------------------------------


def latest_domain_stacks(spark: SparkSession, d: str) -> DataFrame:
    return history.latest_stacks(_stacks(spark, d, "fetched_at"))


def technology_first_last_seen(spark: SparkSession, d: str) -> DataFrame:
    return history.technology_first_last_seen(_stacks(spark, d, "fetched_at"))


def technology_adoption_by_day(spark: SparkSession, d: str) -> DataFrame:
    return history.technology_adoption_by_day(_stacks(spark, d, "fetched_at"))


def list_technology_share(spark: SparkSession, d: str) -> DataFrame:
    return history.list_technology_share(src.read_domain_list(spark, d), latest_domain_stacks(spark, d))


def stack_changes(spark: SparkSession, d: str) -> DataFrame:
    return history.stack_changes(_stacks(spark, d, "fetched_at"))


def technology_churn(spark: SparkSession, d: str) -> DataFrame:
    return history.technology_churn(stack_changes(spark, d))


def technology_migrations(spark: SparkSession, d: str) -> DataFrame:
    builtin = _rules(spark, d).where("catalog = 'builtin'")
    return history.technology_migrations(stack_changes(spark, d), builtin.select("technology", "category"))


def needle_words(spark: SparkSession, d: str) -> DataFrame:
    return versions.needle_words(_captures(spark, d), _rules(spark, d))


def technology_versions(spark: SparkSession, d: str) -> DataFrame:
    return versions.technology_versions(_captures(spark, d), _rules(spark, d))


def stack_association_rules(spark: SparkSession, d: str) -> DataFrame:
    return mining.stack_association_rules(latest_domain_stacks(spark, d))


# --- labels ----------------------------------------------------------------------------


def label_resolution(spark: SparkSession, d: str) -> DataFrame:
    return labels.label_resolution(src.read_labels(spark, d), _rules(spark, d))


def detector_accuracy(spark: SparkSession, d: str) -> DataFrame:
    return labels.detector_accuracy(label_resolution(spark, d), latest_domain_stacks(spark, d), _rules(spark, d))


def review_sample(spark: SparkSession, d: str) -> DataFrame:
    return labels.review_sample(_stacks(spark, d))


def learned_stack_classifier(spark: SparkSession, d: str) -> DataFrame:
    from stacklens.operators import classifier

    return classifier.learned_stack_classifier(_captures(spark, d), _rules(spark, d), label_resolution(spark, d))


def learned_detector_evaluation(spark: SparkSession, d: str) -> DataFrame:
    from stacklens.operators import classifier

    return classifier.evaluate(_captures(spark, d), _rules(spark, d), label_resolution(spark, d))


def reviewed_page_disagreements(spark: SparkSession, d: str) -> DataFrame:
    rules = _rules(spark, d)
    return labels.reviewed_page_disagreements(
        src.read_labels(spark, d), src.read_reviewed_pages(spark, d), detect.fired(_captures(spark, d), rules), rules
    )


def rule_candidates_from_labels(spark: SparkSession, d: str) -> DataFrame:
    latest = written(versions.latest_evidence(_captures(spark, d), _rules(spark, d)), "rule_candidates")
    return labels.rule_candidates(latest, label_resolution(spark, d))


def quarantine_reasons(spark: SparkSession, d: str) -> DataFrame:
    return crawl.quarantine_reasons(_captures(spark, d))


__all__ = [name for name, obj in list(globals().items()) if callable(obj) and not name.startswith("_")
           and getattr(obj, "__module__", "") == __name__]
