"""Evidence extraction: successful captures -> header map, links, div ids,
scripts and the generator string.

The body of a capture is scanned once (:func:`stacklens.functions.html.html_tokens`)
in a projection of its own; every evidence array is then derived from those
tokens in a second projection.  Catalyst does not merge the two projections
because the token column is expensive and used several times, so the regex
scan runs once per body.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacklens.functions import html
from stacklens.functions.keys import is_success
from stacklens.storage import broadcast_up_to, written


def successful(captures: DataFrame) -> DataFrame:
    """Captures with a 2xx response and no error.

    A plain filter on stored columns, so Parquet receives it as a pushed
    filter and unsuccessful bodies are never decoded.  Exact copies are not
    removed here: they yield identical evidence, and the small derived rows
    are de-duplicated instead of the bodies.
    """
    return captures.where(is_success(F.col("status"), F.col("error")))


#: Ids of repeated captures that are broadcast; more of them are joined with a shuffle.
MAX_REPEATED_IDS = 2_000_000


def repeated_ids(captures: DataFrame) -> DataFrame:
    """The capture ids that several rows have, found from the id column alone and stored."""
    repeated = captures.groupBy("capture_id").count().where("count > 1").select("capture_id")
    return broadcast_up_to(written(repeated, "repeated_ids"), MAX_REPEATED_IDS)


def once_per_capture(
    captures: DataFrame, derive: Callable[[DataFrame], DataFrame] = lambda rows: rows, keys: Sequence[str] = ("capture_id",)
) -> DataFrame:
    """``derive`` applied to ``captures`` with exact copies of a row counted once.

    The repeated ids go to the rows, so pages stay where they are read.  Only
    what ``derive`` makes of rows with such an id is brought together, by
    ``keys``, to drop the results of copies.
    """
    repeated = repeated_ids(captures)
    alone = derive(captures.join(repeated, "capture_id", "left_anti").select(captures.columns))
    copies = derive(captures.join(repeated, "capture_id", "left_semi").select(captures.columns))
    return alone.unionByName(copies.dropDuplicates(list(keys)))


def keep_successful(captures: DataFrame) -> DataFrame:
    """One row per distinct successful capture with its stored columns."""
    return once_per_capture(
        successful(captures).select("capture_id", "entry_id", "domain", "url", "fetched_at", "status", "headers", "body")
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread a coarse scan over the cluster before CPU-heavy extraction.

    A large table arrives in many splits and is left alone; a small one stored
    as a single row group would otherwise be parsed by one task.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        # Hashing on capture_id puts the copies of a capture in one partition,
        # so the later copy removal needs no second shuffle.
        if "capture_id" in df.columns:
            return df.repartition(parallelism, "capture_id")
        return df.repartition(parallelism)
    return df


def header_map(headers: Column) -> Column:
    """Lower-cased header name -> lower-cased value; the last repeat wins."""
    pairs = F.transform(
        F.filter(F.coalesce(headers, F.array().cast("array<struct<name:string,value:string>>")),
                 lambda h: h["name"].isNotNull()),
        lambda h: F.struct(F.lower(h["name"]).alias("name"), F.lower(h["value"]).alias("value")),
    )
    names = F.transform(pairs, lambda h: h["name"])
    last = F.filter(
        pairs,
        lambda h, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), h["name"]),
    )
    return F.map_from_entries(last)


def internal(link: Column, domain: Column) -> Column:
    """The default notion of an internal link: relative, or naming the domain."""
    return link.startswith("/") | link.startswith("./") | link.contains(F.lower(domain))


def evidence(
    captures: DataFrame,
    keep: Sequence[str] = ("capture_id", "domain"),
    extras: Sequence[str] = (),
) -> DataFrame:
    """Evidence columns of every successful capture (copies not removed).

    ``keep`` lists capture columns to carry along.  ``extras`` may ask for
    ``script_srcs`` (per script, its src or null) and ``script_attrs`` (per
    script, its start tag's attribute values) used by strict detection and
    script-source analytics.
    """
    keep = list(keep)
    return _evidence(spread(successful(captures).select(*keep, "headers", "body")), keep, extras)


def token_evidence(tokens: Column) -> list[Column]:
    """The evidence that default rules look at, from the tokens of a page."""
    return [
        html.links(tokens).alias("links"),
        html.div_ids(tokens).alias("div_ids"),
        html.scripts(tokens).alias("scripts"),
        html.generator(tokens).alias("generator"),
    ]


def _evidence(pages: DataFrame, keep: Sequence[str], extras: Sequence[str] = ()) -> DataFrame:
    tokenized = pages.select(
        *keep,
        header_map(F.col("headers")).alias("header_map"),
        html.html_tokens(F.col("body")).alias("tokens"),
    )
    tokens = F.col("tokens")
    cols = [*keep, "header_map", *token_evidence(tokens)]
    if "script_srcs" in extras:
        cols.append(html.script_srcs(tokens).alias("script_srcs"))
    if "script_attrs" in extras:
        cols.append(html.script_attr_values(tokens).alias("script_attrs"))
    return tokenized.select(*cols)


def header_features(captures: DataFrame) -> DataFrame:
    """(capture_id, domain, header_map) of successful captures; bodies are not read."""
    return successful(captures).select("capture_id", "domain", header_map(F.col("headers")).alias("header_map"))


def extract_features(captures: DataFrame) -> DataFrame:
    """One row of evidence per distinct successful capture."""
    return once_per_capture(_pages(captures), lambda pages: _evidence(pages, ("capture_id", "domain")))


def _pages(captures: DataFrame) -> DataFrame:
    """The columns of successful captures that evidence comes from, spread while they are still a plain scan."""
    return spread(successful(captures).select("capture_id", "domain", "headers", "body"))


def _items(captures: DataFrame, array_col: str, out: str, keep: Sequence[str] = ("capture_id",), extras: Sequence[str] = ()) -> DataFrame:
    """One row per item of an evidence array, with its position, copies of a capture counted once."""
    return once_per_capture(
        _pages(captures),
        lambda pages: _positions(_evidence(pages, ("capture_id", "domain"), extras), array_col, out, keep),
        ("capture_id", "pos"),
    )


def normalize_headers(captures: DataFrame) -> DataFrame:
    """(capture_id, name, value) with lower-cased names, the last repeat winning."""
    return (
        successful(captures)
        .select("capture_id", F.explode(header_map(F.col("headers"))).alias("name", "value"))
        .dropDuplicates()
    )


def _positions(df: DataFrame, array_col: str, out: str, keep: Sequence[str] = ("capture_id",)) -> DataFrame:
    return (
        df.select(*keep, F.posexplode(array_col).alias("pos", out))
        .withColumn("pos", (F.col("pos") + 1).cast("int"))
    )


def extract_links(captures: DataFrame) -> DataFrame:
    return _items(captures, "links", "link")


def internal_links(captures: DataFrame) -> DataFrame:
    rows = _items(captures, "links", "link", keep=("capture_id", "domain"))
    return rows.where(internal(F.col("link"), F.col("domain"))).select("capture_id", "pos", "domain", "link")


def extract_div_ids(captures: DataFrame) -> DataFrame:
    return _items(captures, "div_ids", "div_id")


def extract_scripts(captures: DataFrame) -> DataFrame:
    return _items(captures, "scripts", "script")


def extract_generator(captures: DataFrame) -> DataFrame:
    return evidence(captures).select("capture_id", "generator").dropDuplicates(["capture_id"])


def script_sources(captures: DataFrame) -> DataFrame:
    """(capture_id, pos, src): the src of each script element that has one."""
    return _items(captures, "script_srcs", "src", extras=("script_srcs",)).where(F.col("src").isNotNull())


def script_sources_with_domain(captures: DataFrame) -> DataFrame:
    """Script srcs with the capture's domain, for host and candidate analytics."""
    feats = evidence(captures, extras=("script_srcs",))
    return (
        _positions(feats, "script_srcs", "src", keep=("capture_id", "domain"))
        .where(F.col("src").isNotNull())
        .dropDuplicates(["capture_id", "pos"])
    )


def render_candidates(captures: DataFrame, min_chars: int = 200) -> DataFrame:
    """Successful captures whose visible text is shorter than ``min_chars``.

    Visible text drops comments, scripts, raw-text elements and tags; white
    space is not counted and character references count as written.  Such
    pages need a browser to render before static detection can judge them.
    """
    text_chars = F.length(F.regexp_replace(html.visible_text(F.col("body")), r"(?U)\s+", "")).cast("int")
    return (
        successful(captures)
        .select("capture_id", "domain", text_chars.alias("text_chars"))
        .where(F.col("text_chars") < min_chars)
        .dropDuplicates(["capture_id"])
    )
