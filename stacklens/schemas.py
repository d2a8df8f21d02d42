"""Declared schemas of the tables the library reads and writes.

Tables are always read with these schemas, never inferred, so a malformed or
partially written file fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

HEADER = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]
)
HEADERS = T.ArrayType(HEADER)

DOMAIN_LIST = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("root_domain", T.StringType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("list_rank", T.IntegerType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("final_url", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("headers", HEADERS),
        T.StructField("body", T.StringType()),
    ]
)

SIGNATURE_RULES = T.StructType(
    [
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("catalog", T.StringType()),
        T.StructField("vector", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("needle", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("weight", T.IntegerType()),
    ]
)

TECH_IMPLIES = T.StructType(
    [
        T.StructField("technology", T.StringType()),
        T.StructField("implies", T.StringType()),
        T.StructField("catalog", T.StringType()),
    ]
)

VERIFIED_STACKS = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("checked_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
    ]
)

STACKS = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("technologies", T.ArrayType(T.StringType())),
    ]
)

REDIRECT_HOPS = T.StructType(
    [
        T.StructField("hop_id", T.LongType()),
        T.StructField("capture_id", T.LongType()),
        T.StructField("hop", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("headers", HEADERS),
    ]
)

NEXT_RULES = T.StructType(
    [
        T.StructField("ordinal", T.LongType()),
        T.StructField("vector", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("needle", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("weight", T.IntegerType()),
    ]
)

REVIEWED_PAGES = T.StructType([T.StructField("label_id", T.LongType()), T.StructField("capture_id", T.LongType())])

TABLE_SCHEMAS = {
    "domain_list": DOMAIN_LIST,
    "crawl_captures": CAPTURES,
    "signature_rules": SIGNATURE_RULES,
    "tech_implies": TECH_IMPLIES,
    "verified_stacks": VERIFIED_STACKS,
    "redirect_hops": REDIRECT_HOPS,
    "next_rules": NEXT_RULES,
    "reviewed_pages": REVIEWED_PAGES,
}
