"""Personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A text
can name a person without them, by a word that stands beside the same address
wherever it occurs.  Counts over the whole corpus tell how much of the
information about a value such a term discloses,

    PMI(term, value) / information(value)
        = 1 + log(share of the term's documents near the value) / log(documents / documents with the value),

which is 1 for a term found nowhere else.  Terms above one threshold are
removed, those above a lower one are generalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stacklens.llm.storage import broadcast_up_to, texts, written

#: Kinds in the order in which spans at the same place are listed.
KINDS = ("email", "ip", "card", "phone", "removed", "generalised")

#: The matches are those of the plain patterns; possessive repeats and the
#: look-behinds only keep long texts without a match linear.
PATTERNS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
_NOT_WORD = r"[^\p{L}\p{N}]+"


def _split_at(table: DataFrame, patterns: list[Column], near: int = 0) -> DataFrame:
    """A row per match, with its kind (the place of its pattern), value, start and end.

    ``before`` and ``after`` hold the text around it, as far as ``near`` whole
    words or the next match of the kind.
    """
    words = rf"^(?:[^\p{{L}}\p{{N}}]*+[\p{{L}}\p{{N}}]++){{0,{near}}}"
    cut = table.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),  # keeps rows apart that repeat an id
        F.array(*[
            F.struct(F.regexp_extract_all("text", p, F.lit(0)).alias("value"), F.split("text", p, -1).alias("gap")) for p in patterns
        ]).alias("cut"),
    )
    by_kind = cut.select("doc_id", "row", F.posexplode("cut").alias("kind", "cut")).filter(F.size("cut.value") > 0)
    rows = by_kind.select("doc_id", "row", "kind", F.posexplode(F.arrays_zip("cut.value", "cut.gap")).alias("n", "at")).select(
        "doc_id", "row", "kind", "n", F.col("at.value").alias("value"), F.length("at.gap").alias("gap"),
        F.reverse(F.regexp_extract(F.reverse("at.gap"), words, 0)).alias("before"), F.regexp_extract("at.gap", words, 0).alias("after"),
    )
    order = Window.partitionBy("row", "kind").orderBy("n")
    length = F.coalesce(F.length("value"), F.lit(0))
    return (
        rows.withColumn("end", F.sum(F.col("gap") + length).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("after", F.lead("after").over(order))
        .filter("value is not null")
        .select("doc_id", "kind", "value", (F.col("end") - length).alias("start"), "end", "before", "after")
    )


def _valid() -> Column:
    """Whether ``value`` passes the test of its kind."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    padded = F.lpad(digits, 19, "0")
    checksum = sum(
        F.substring(F.translate(padded, "0123456789", "0246813579") if place % 2 else padded, place + 1, 1).cast("int")
        for place in range(19)
    )
    return (
        F.when(F.col("kind") == 1, F.col("value").rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"))
        .when(F.col("kind") == 2, F.length(digits).between(14, 19) & (checksum % 10 == 0))
        .when(F.col("kind") == 3, F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _corpus_terms(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The distinct lower-cased words of every whole text that ``wanted`` lists: its columns and doc_id."""
    words = docs.select("doc_id", F.explode(F.array_distinct(F.split(F.lower("text"), _NOT_WORD))).alias("term"))
    return words.join(broadcast_up_to(wanted, 2_000_000), "term")


def disclosing_terms(docs: DataFrame, found: DataFrame, contexts: int) -> DataFrame:
    """Terms seen beside a value in ``contexts`` different surroundings: term, disclosure."""
    around = found.select("doc_id", "value", F.split(F.lower(F.concat_ws(" ", "before", "after")), _NOT_WORD).alias("terms"))
    beside = around.select("doc_id", "value", F.hash("terms").alias("context"), F.explode("terms").alias("term"))
    beside = beside.filter(F.col("term").rlike(r"\p{L}.*\p{L}.*\p{L}"))
    together = written(
        beside.groupBy("value", "term")
        .agg(F.count_distinct("doc_id").alias("both"), F.count_distinct("context").alias("contexts"))
        .filter(F.col("contexts") >= contexts),
        "personal_data",
    )
    values = found.groupBy("value").agg(F.count_distinct("doc_id").alias("with_value"))
    terms = written(together.select("term").distinct(), "personal_data")
    counts = _corpus_terms(docs, terms).groupBy("term").agg(F.count("*").alias("with_term"))
    share = F.least(F.lit(1.0), F.col("both") / F.col("with_term"))
    information = F.log(F.greatest(F.lit(docs.count()) / F.col("with_value"), F.lit(1.0)) + 1e-9)
    return together.join(values, "value").join(counts, "term").groupBy("term").agg(F.max(1 + F.log(share) / information).alias("disclosure"))


def find_spans(
    docs: DataFrame, remove_at: float = 0.95, generalise_at: float = 0.85, near: int = 5, contexts: int = 2
) -> DataFrame:
    """Per document: doc_id, spans (start, kind, end), in order.

    Starts and ends count code points, ends exclusive; ``kind`` is a place in
    ``KINDS``.  Every whole text is read; a null text is empty.  Copies of
    a row count once.  Only doc_id and text are looked at.
    """
    docs = texts(docs)
    found = written(_split_at(docs, [F.lit(p) for p in PATTERNS], near).filter(_valid()), "personal_data")
    strong = written(
        disclosing_terms(docs, found, contexts)
        .filter(F.col("disclosure") >= generalise_at)
        .select("term", F.when(F.col("disclosure") >= remove_at, 0).otherwise(1).alias("mild")),
        "personal_data",
    )
    listed = [F.concat_ws("|", F.collect_list(F.when(F.col("mild") == mild, F.col("term")))) for mild in (0, 1)]
    holders = written(
        _corpus_terms(docs, strong).groupBy("doc_id").agg(listed[0].alias("removed"), listed[1].alias("generalised")), "personal_data"
    )
    patterns = [  # whole words that are not part of an address
        F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}@.-])(?:"), F.when(F.col(c) == "", "(?!)").otherwise(F.col(c)), F.lit(r")(?![\p{L}\p{N}]|[A-Za-z0-9._%+-]*+@)"))
        for c in ("removed", "generalised")
    ]
    terms = _split_at(docs.join(broadcast_up_to(holders, 500_000), "doc_id"), patterns).withColumn("kind", F.col("kind") + 4)
    span = F.struct(F.col("start").cast("bigint").alias("start"), F.col("kind").cast("int").alias("kind"), F.col("end").cast("bigint").alias("end"))
    spans = found.select("doc_id", span.alias("span")).union(terms.select("doc_id", span.alias("span")))
    nothing = docs.select("doc_id", F.lit(None).cast(spans.schema["span"].dataType).alias("span"))
    return nothing.union(spans).groupBy("doc_id").agg(F.sort_array(F.collect_set("span")).alias("spans"))


def sanitise(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced: by its kind in brackets, or by nothing if removed."""
    marks = F.array(*[F.lit("" if kind == "removed" else f"[{kind.upper()}]") for kind in KINDS])
    joined = docs.join(spans.filter(F.size("spans") > 0).select("doc_id", F.col("spans").alias("_found")), "doc_id", "left")
    pieces = F.transform(
        "_found",
        lambda s, i: F.concat(
            F.substring("text", F.coalesce(F.get("_found", i - 1)["end"], F.lit(0)).cast("int") + 1, (s["start"] - F.coalesce(F.get("_found", i - 1)["end"], F.lit(0))).cast("int")),
            F.get(marks, s["kind"]),
        ),
    )
    rest = F.substring("text", F.element_at("_found", -1)["end"].cast("int") + 1, F.length("text"))
    clean = F.when(F.col("_found").isNull(), F.col("text")).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return joined.withColumn("text", clean).select(docs.columns)
