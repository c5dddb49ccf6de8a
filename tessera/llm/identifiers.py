"""Personal data in texts: known forms by pattern, other identifiers by the company they keep.

Email addresses, IP addresses, card and phone numbers are found by their form.  They seed a bootstrapping pass over
all words that hold a digit.  Each such word occurs in two contexts: the word ahead of it and the word after it, each
with whether the word is long, since short numbers say little about long ones in the same place.
Contexts and words form a graph.  A context is trusted once most of the different words in it are known to be
identifiers, and a word is known once a trusted context holds it.  Scoring goes on until no further context earns
trust.  All of it is DataFrame operations.

Matches are located without searching twice from each: splitting a text at the matches gives the gaps between them,
and running totals of gap and match lengths are the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint
from tessera.sources.tables import read_table

#: The share of known identifiers that earns a context trust, and how many different words it must hold.
TRUST, SUPPORT = 0.8, 5
#: Words of so many characters are long.
LONG = 8

#: Forms by kind, in order of report.  A match can only start where a run of its characters does or the last one
#: ended, which the lookbehind says; so long runs are not searched again from each of their characters.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Any word with a digit, without punctuation at its end.
CANDIDATE = r"(?<![\p{L}\p{N}_.@+-])[\p{L}_.@+-]*+[0-9](?:[.@+-]*+[\p{L}\p{N}_]++)*+"
KINDS = [*FORMS, "id"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the sum with every second digit from the right doubled is a multiple of ten."""
    ordered = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(ordered, F.lit(0), lambda total, d: total + d) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match of a form's pattern is of that kind."""
    n = F.length(_digits(value))
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return (F.when(kind == "ip", F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255)))
            .when(kind == "card", n.between(13, 19) & _passes_luhn(_digits(value)))
            .when(kind == "phone", n.between(9, 15)).otherwise(F.lit(True)))


def _matches(docs: DataFrame) -> DataFrame:
    """Every match of every form and candidate: key columns, ``kind, start, end, value, ahead, after``."""
    text = F.col("text")

    def found(kind: str, pattern: str) -> Column:
        gaps = F.split(text, pattern, -1)
        rows = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), gaps.alias("gap"),
                            F.slice(gaps, 2, F.size(gaps)).alias("next"))
        rows = F.transform(rows, lambda x, k: F.struct(
            F.lit(kind).alias("kind"), k.alias("k"), x["value"].alias("value"), F.length(x["gap"]).alias("gap"),
            F.substring_index(F.rtrim(x["gap"]), " ", -1).alias("ahead"),
            F.substring_index(F.ltrim(x["next"]), " ", 1).alias("after")))
        return F.filter(rows, lambda x: x["value"].isNotNull())

    all_kinds = F.concat(F.when(F.contains(text, F.lit("@")), found("email", FORMS["email"])).otherwise(F.array()),
                         *(F.when(text.rlike("[0-9]"), found(kind, pattern)).otherwise(F.array())
                           for kind, pattern in [*list(FORMS.items())[1:], ("id", CANDIDATE)]))
    rows = docs.select("doc_id", F.xxhash64("text").alias("code"), F.explode(all_kinds).alias("m"))
    rows = rows.select("doc_id", "code", "m.*").dropDuplicates(["doc_id", "code", "kind", "k"])
    so_far = Window.partitionBy("doc_id", "code", "kind").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return rows.select("doc_id", "code", "kind", (end - F.length("value")).alias("start"), end.alias("end"), "value",
                       F.lower("ahead").alias("ahead"), F.lower("after").alias("after"))


def _trusted(candidates: DataFrame) -> DataFrame:
    """Contexts that seeds vouch for, directly or through other identifiers, from ``candidates(value, seed, contexts)``.

    Known words and trusted contexts only ever grow, so the rounds end, and where they end depends on no order.
    """
    graph = checkpoint(candidates.select("value", "seed", F.explode("contexts").alias("context"))
                       .groupBy("value", "context").agg(F.max("seed").alias("seed")))
    known = graph.groupBy("value").agg(F.max("seed").alias("known"))
    before = 0
    while True:
        trusted = checkpoint(graph.join(known, "value").groupBy("context")
                             .agg(F.avg("known").alias("trust"), F.count("value").alias("n"))
                             .where((F.col("n") >= SUPPORT) & (F.col("trust") >= TRUST)).select("context"))
        now = trusted.count()
        if now == before:
            return trusted
        before = now
        vouched = graph.join(trusted.withColumn("vouched", F.lit(1)), "context", "left")
        known = vouched.groupBy("value").agg(F.max(F.coalesce("vouched", "seed")).alias("known"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, code, kind, start, end)``: places of personal data in ``docs(doc_id, text)``, by code points.

    ``kind`` is email, ip, card or phone, or id for what only its contexts gave away; ``end`` is exclusive and
    ``code`` a hash of the text.  Matches of one kind don't overlap, and an id overlaps no other kind.  Null and empty
    texts have none, repeated rows count once, and other columns are ignored.
    """
    matches = _matches(docs.select("doc_id", "text").where("doc_id is not null and text is not null"))
    matches = checkpoint(matches.where(_holds(F.col("kind"), F.col("value"))))
    candidate = F.col("kind") == "id"
    here = Window.partitionBy("doc_id", "code").orderBy("start", F.col("end").desc())
    known_end = F.max(F.when(~candidate, F.col("end"))).over(here.rowsBetween(Window.unboundedPreceding, 0))
    next_start = F.min(F.when(~candidate, F.col("start"))).over(here.rowsBetween(0, Window.unboundedFollowing))
    marked = matches.withColumn("seed", (F.coalesce(known_end > F.col("start"), F.lit(False))
                                         | F.coalesce(next_start < F.col("end"), F.lit(False))).cast("int"))
    gap = F.when(F.length("value") < LONG, " short ").otherwise(" long ")
    candidates = marked.where(candidate).withColumn("contexts", F.array(
        F.concat("ahead", gap, F.lit(">")), F.concat(F.lit("<"), gap, "after")))
    trusted = _trusted(candidates)
    place = ["doc_id", "code", "kind", "start", "end"]
    more = (candidates.where("seed = 0").select(*place, F.explode("contexts").alias("context"))
            .join(trusted, "context", "left_semi").select(place).distinct())
    return matches.where(~candidate).select(place).unionByName(more)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a checksum of the personal data in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = personal_data(docs).groupBy("doc_id", "code").agg(
        F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind"))).alias("spans"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("code")).join(spans, ["doc_id", "code"], "left")
    rows = rows.withColumn("spans", F.coalesce("spans", F.array()))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select(
        "doc_id", *map(counted, FORMS),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "id")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
