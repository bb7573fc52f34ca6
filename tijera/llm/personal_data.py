"""Find personal data by pattern, and terms that give it away by how often they stand next to it.

E-mail addresses, network addresses, card and phone numbers are the protected entities. A term that the corpus shows
almost only near one entity discloses it even where the entity itself is hidden. How much it discloses is the
pointwise mutual information of term and entity as a share of the entity's own information; above one threshold a
term is replaced by what kind of term it is, above a higher one it is removed. All work is on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera.llm import text as tx
from tijera.sources.tables import scratch_root

# In the order in which results list them. The quantifiers never give characters back, so long texts need no stack.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this holds none of the kind.
REQUIRED = {"email": "@", "ip": ".", "card": None, "phone": "+"}

WORD = r"[^\p{L}\p{N}]+"
# Characters looked at on either side of an entity, and the shortest term.
CONTEXT = 80
SHORTEST_TERM = 4
# Different contexts in which term and entity must meet.
SUPPORT = 3
# Shares of an entity's information from which a term is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95
# Rows that may be broadcast, at some 50 bytes each.
MOST_BROADCAST_ROWS = 500_000

SPANS = "array<struct<kind: string, start: bigint, end: bigint, value: string>>"

FOUND_TERMS = "array<struct<start: bigint, end: bigint, kind: string, value: string>>"


def spans_of(text: Column, pattern: Column | str, kind: str) -> Column:
    """All matches of a pattern with their places by code point, leftmost first and without overlap."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr(f"cast(array() as {SPANS})").alias("out"))

    def step(done: Column, both: Column) -> Column:
        start = done["at"] + F.length(both["gap"])
        end = start + F.length(both["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), both["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

    pairs = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.aggregate(pairs, nothing, step, lambda done: done["out"])


def _luhn(digits: Column) -> Column:
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3
        return F.forall(F.split(value, r"\."), lambda p: part(p) & (F.substring(F.concat(F.lit("000"), p), -3, 3).cast("int") <= 255))
    if kind == "card":
        return (F.length(digits) <= 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _valid_spans(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def entities(text: Column) -> Column:
    """The personal data of a text, by kind and then place."""
    found = []
    for kind, pattern in PATTERNS.items():
        spans = _valid_spans(spans_of(text, pattern, kind), kind)
        may = F.contains(text, F.lit(REQUIRED[kind])) if REQUIRED[kind] else text.rlike("[0-9]")
        found.append(F.when(may, spans).otherwise(F.expr(f"cast(array() as {SPANS})")))
    return F.concat(*found)


def terms(text: Column) -> Column:
    """The distinct terms of a text, in lower case."""
    return F.filter(F.array_distinct(F.split(F.lower(text), WORD)), lambda w: F.length(w) >= SHORTEST_TERM)


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST_ROWS else rows


def disclosing_terms(rows: DataFrame) -> DataFrame:
    """Terms (with `disclosure`, 0 to 1) that reveal an entity, from rows with columns id, text and base."""
    documents = rows.count()
    near = rows.where(F.size("base") > 0).select("id", "text", F.explode("base").alias("e"))
    before = F.substring(F.col("text"), F.greatest(F.col("e.start") - CONTEXT + 1, F.lit(1)).cast("int"), F.least(F.col("e.start"), F.lit(CONTEXT)).cast("int"))
    after = F.substring(F.col("text"), (F.col("e.end") + 1).cast("int"), F.lit(CONTEXT))
    near = near.select("id", F.xxhash64(F.lower("e.value")).alias("entity"), F.concat_ws(" ", before, after).alias("context"))
    of_entity = near.groupBy("entity").agg(F.count_distinct("id").alias("n_entity"))
    near = near.select("id", "entity", F.xxhash64("context").alias("place"), F.explode(terms(F.col("context"))).alias("term"))
    met = near.groupBy("term", "entity").agg(F.count_distinct("id").alias("n_both"), F.count_distinct("place").alias("places"))
    met = met.where(F.col("places") >= SUPPORT).checkpoint()
    of_term = rows.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    information = F.log(F.lit(float(documents + 1)) / F.col("n_entity"))
    shared = F.log(F.col("n_both") * F.lit(float(documents + 1)) / (F.col("n_entity") * F.col("n_term")))
    known = met.join(of_term, "term").join(of_entity, "entity").withColumn("disclosure", F.least(F.lit(1.0), shared / information))
    return known.groupBy("term").agg(F.max("disclosure").alias("disclosure")).where(F.col("disclosure") >= GENERALISE).checkpoint()


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `base` (personal data found by pattern) and `revealing` (terms that disclose some) to every document.

    Both list kind, start, end and value, by code point. Terms are of kind `generalise` or `remove` and do not
    overlap with personal data. Null and empty texts have none. Texts are written once to the shared scratch folder.
    """
    spark = docs.sparkSession
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("base", "revealing")]
    body = F.coalesce(docs[text].cast("string"), F.lit(""))
    rows = docs.select(
        F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(keep)], F.lit(0).alias("_")).alias("row"),
        F.monotonically_increasing_id().alias("id"), body.alias("text"),
    ).withColumn("base", entities(F.col("text")))
    folder = scratch_root(spark, "personal-data")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)

    revealing = disclosing_terms(rows.select("id", "text", "base"))
    held = rows.select("id", F.explode(terms(F.col("text"))).alias("term")).join(_small(revealing), "term").checkpoint()
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])"), F.col("term"), F.lit(r"(?![\p{L}\p{N}])"))
    placed = rows.select("id", "text", "base").join(_small(held), "id")
    kind = F.when(F.col("disclosure") >= REMOVE, "remove").otherwise("generalise")
    free = F.filter(spans_of(F.col("text"), pattern, "term"), lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    placed = placed.select("id", F.transform(free, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), kind.alias("kind"), s["value"].alias("value"))).alias("found"))
    placed = placed.groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found")).checkpoint()
    found = rows.select("row", "id", "base").join(_small(placed), "id", "left")
    revealing = F.transform(F.coalesce("found", F.expr(f"cast(array() as {FOUND_TERMS})")), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return found.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(keep)], "base", revealing.alias("revealing"))


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data by its kind, and revealing terms by a general word or nothing; other columns stay."""
    held = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)])
    body = f"c{docs.columns.index(text)}"
    found = find_personal_data(held, body)
    kind = lambda s, name: s["kind"] == name
    out = F.col(body)
    removed = F.filter("revealing", lambda s: kind(s, "remove"))
    others = F.filter("revealing", lambda s: kind(s, "generalise"))
    fill = lambda spans, word: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), word(s).alias("word")))
    general = lambda s: F.when(s["value"].rlike("^[0-9]+$"), "[number]").otherwise("[term]")
    spans = F.concat(fill(F.col("base"), lambda s: F.concat(F.lit("["), s["kind"], F.lit("]"))), fill(removed, lambda s: F.lit("")), fill(others, general))
    return found.select(*[(tx.replace_each(out, F.array_sort(spans)) if c == text else F.col(f"c{i}")).alias(c) for i, c in enumerate(docs.columns)])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """For every document its personal data: numbers by kind, a digest of the spans, and all spans with revealing terms."""
    found = find_personal_data(tx.read_documents(spark, root), keep=["doc_id"])
    of = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[of(kind) for kind in PATTERNS], F.sha2(tx.span_list("base"), 256).alias("base_sha256"),
        tx.span_list(F.concat("base", "revealing")).alias("spans"),
    )
