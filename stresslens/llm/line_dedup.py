"""Drop lines that recur across documents, also when some of their fields vary.

Lines are parsed like log messages, by a tree of fixed depth: the number of tokens, then the
leading tokens, lead to a leaf.  Within a leaf, a token that few of its lines share at that
position is a variable field.  What remains is the line's template; templates found beside
many different texts are boilerplate.  Everything is DataFrame operations: only leaves that recur carry
text further, and every count is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslens.session import new_run_dir

# A line recurs if so many documents have it ...
MIN_DOCUMENTS = 10
# ... and, as short lines meet by chance, one in so many to the power of its tokens
SHARE_BASE = 10
DEPTH = 3
FIELD_SHARE = 0.1
# Lines with fewer fixed tokens after the leading ones recur only verbatim or with digit fields
MIN_FIXED = 3
_WILD = "<*>"


def _tokens(line: Column) -> Column:
    """A line's tokens with one space between them; any token with a digit is a variable field."""
    spaced = F.regexp_replace(F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")), "  +", " ")
    return F.regexp_replace(spaced, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", _WILD)


def _kept(df: DataFrame, spark: SparkSession, where: str) -> DataFrame:
    """Write and read back: the work is done once, survives lost executors and has a known
    size, by which Spark decides whether a join may broadcast it."""
    df.write.parquet(where)
    return spark.read.parquet(where)


def parse_lines(documents: DataFrame) -> DataFrame:
    """Every line that is not blank: its document, place, size, first and last tokens, fingerprint and tokens."""
    return documents.select(_document().alias("document"), "text").select("document", F.posexplode(F.split("text", "\n")).alias("at", "raw")) \
        .filter(F.col("raw").rlike(r"[^ \t\x0B\f\r]")) \
        .select("document", "at", _tokens(F.col("raw")).alias("tokens")) \
        .withColumn("split", F.split("tokens", " ")) \
        .select("document", "at", F.size("split").alias("size"), F.xxhash64(F.slice("split", 1, DEPTH)).alias("head"),
                F.hash(F.slice(F.reverse("split"), 1, DEPTH)).alias("tail"),
                F.xxhash64("tokens").alias("line"), "tokens")


def shared_lines(lines: DataFrame, spark: SparkSession, where: str, min_documents: int) -> DataFrame:
    """``leaf``, ``line`` and ``template`` of all lines that have most of their tokens from
    ``min_documents`` documents; copies of one document count as well."""
    counts = lines.groupBy("leaf", "line").agg(F.count_distinct("document").alias("documents"),
                                               F.min(F.struct("document", "at")).alias("seen"))
    counts = _kept(counts, spark, f"{where}/counts")
    leaves = _kept(counts.groupBy("leaf").agg(F.sum("documents").alias("in_leaf"))
                   .filter(F.col("in_leaf") >= min_documents), spark, f"{where}/leaves")
    found = _kept(counts.join(leaves, "leaf").select("leaf", "line", "documents", "in_leaf", "seen.*"), spark, f"{where}/found")

    near = lines.join(leaves, "leaf", "left_semi").select("document", "at", "tokens")  # few texts go on to be shuffled
    tokens = near.join(found, ["document", "at"]) \
        .select("leaf", "line", "documents", "in_leaf", F.posexplode(F.split("tokens", " ")).alias("at", "token"))
    tokens = _kept(tokens, spark, f"{where}/tokens")
    support = tokens.groupBy("leaf", "at", "token").agg(F.sum("documents").alias("support")) \
        .filter((F.col("support") >= min_documents) & (F.col("token") != _WILD))
    fixed = F.coalesce(F.col("support") >= FIELD_SHARE * F.col("in_leaf"), F.lit(False))
    later = F.when(F.col("at") >= DEPTH, fixed.cast("int"))  # all lines of a leaf have the leading tokens
    templates = tokens.join(support, ["leaf", "at", "token"], "left") \
        .groupBy("leaf", "line", "documents").agg(
            F.xxhash64(F.sort_array(F.collect_list(F.when(fixed, F.struct("at", "token"))))).alias("template"),
            F.avg(later).alias("fixed"), F.sum(later).alias("n_fixed")).filter((F.col("fixed") >= 0.5) & (F.col("n_fixed") >= MIN_FIXED))
    verbatim = found.filter(F.col("documents") >= min_documents).select("leaf", "line", F.lit(None).cast("long").alias("template"))
    shared = templates.select("leaf", "line", "template").union(verbatim).groupBy("leaf", "line").agg(F.max("template").alias("template"))
    return _kept(shared.select("leaf", "line", F.xxhash64("leaf", F.coalesce("template", "line")).alias("template")),
                 spark, f"{where}/shared")


def recurring_places(lines: DataFrame, shared: DataFrame, spark: SparkSession, where: str, min_documents: int, documents: int) -> DataFrame:
    """``document`` and ``at`` of all lines whose template stands beside enough different texts: at least
    ``min_documents``, and a tenth of all ``documents`` for a line of one token, a hundredth for two and so on.

    The text beside them is what a document has besides shared lines and edited forms of them,
    which start or end alike.  Copies and near copies of a document have none or the same, so they
    count once.
    """
    places = _kept(lines.select("document", "at", "size", "head", "tail", "leaf", "line").join(shared, ["leaf", "line"])
                   .select("document", "at", "size", "head", "tail", "template"), spark, f"{where}/places")
    heads = _kept(places.select("head").distinct(), spark, f"{where}/heads")
    tails = _kept(places.select("tail").distinct(), spark, f"{where}/tails")
    own = lines.select("document", "head", "tail").join(heads, "head", "left_anti").join(tails, "tail", "left_anti") \
        .groupBy("document").agg(F.min("head").alias("own"))
    beside = places.groupBy("document").agg(F.collect_set(F.struct("template", "size")).alias("templates")).join(own, "document", "left") \
        .select(F.coalesce("own", F.lit(0)).alias("own"), F.inline("templates"))
    enough = F.greatest(F.lit(min_documents), documents / F.pow(F.lit(SHARE_BASE), F.col("size")))
    recurring = _kept(beside.groupBy("template", "size").agg(F.count_distinct("own").alias("texts"))
                      .filter(F.col("texts") >= enough).select("template"), spark, f"{where}/recurring")
    return places.join(recurring, "template").select("document", "at")


def _document() -> Column:
    """Tells rows apart by doc_id and text, so a repeated doc_id cannot mix two texts."""
    return F.xxhash64("doc_id", "text")


def drop_recurring_lines(spark: SparkSession, documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with recurring lines cut out of ``text``; rows and other columns stay.

    A template recurs when at least ``min_documents`` documents with different texts have it; a short
    one needs more in a large corpus, so that headings such as "Ingredients" stay.
    Copies of one document count once: they keep its lines, for document-level deduplication.
    A document of nothing but boilerplate is left with an empty text.  NULL texts stay NULL.
    Repeated rows are treated alike and all stay.
    """
    where = new_run_dir(spark, "line-dedup")
    lines = _kept(parse_lines(documents), spark, f"{where}/parsed").withColumn("leaf", F.xxhash64("size", "head"))
    shared = shared_lines(lines, spark, where, min_documents)
    cuts = recurring_places(lines, shared, spark, where, min_documents, documents.count()) \
        .groupBy("document").agg(F.collect_set("at").alias("cuts"))
    # The lines in an array of their own are split once, not once per line that stays
    kept = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__row.cuts")), lambda i: F.get(lines, i))
    left = F.transform(F.array(F.split("text", "\n")), lambda lines: F.array_join(kept(lines), "\n"))[0]
    columns = documents.columns
    row = documents.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("__doc"), _document().alias("__key"), "text")
    joined = row.join(cuts.select(F.col("document").alias("__key"), F.struct("cuts").alias("__row")), "__key", "left")
    text = F.when(F.col("__row").isNull(), F.col("text")).otherwise(left)
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"__doc.`{c}`").alias(c) for c in columns))
