"""Line de-duplication with a fixed-depth tree of line templates.

A line goes down the tree by its number of tokens and its leading tokens.  In the leaf it
reaches, a token that few documents have at its place is a variable field; so is any token
with a digit.  The line with its variable fields blanked is its template.  Templates that
recur across documents are navigation, notices and the like: their lines are dropped, but
for those of the text where the template first stands.

Lines that recur unchanged, numbers included, are dropped in the same way whatever their
tokens.  Long ones do not recur by chance, so a few texts suffice for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import keep, read_documents, temporary_tables

LEADING_TOKENS = 2
#: Different texts that must share a template.
MIN_TEXTS = 10
#: Tokens from which an unchanged line is long, and different texts that must share it then.  Two
#: texts may be near copies, which are better dropped whole than line by line.
LONG_TOKENS = 10
MIN_TEXTS_LONG = 3
#: Share of a template's tokens that must be fixed.
MIN_FIXED = 0.5
DIGITS = "0"
#: Values into which keys are folded before they are sent to every task.
FOLDED_KEYS = 1 << 20


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def _tokens(line: str) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _likely_in(rows: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """The rows whose ``col`` is in ``keys``, and some others.

    Folded keys are few enough to send to every task however large the corpus is, which
    spares a shuffle of most rows; what slips through is left to the exact steps that follow.
    """
    fold = F.pmod(F.col(col), F.lit(FOLDED_KEYS))
    folded = keys.select(fold.alias("folded")).distinct()
    return rows.join(F.broadcast(folded), fold == F.col("folded"), "left_semi")


def _texts_holding(lines: DataFrame, *keys: str) -> DataFrame:
    """For each combination of ``keys``: how many different texts hold it, and the first, as ``texts, first``."""
    once = lines.groupBy(*keys, "text_key").agg(F.min("id").alias("id"))
    return once.groupBy(*keys).agg(F.count("*").alias("texts"), F.min(F.struct("id", "text_key")).alias("first"))


def recurring_lines(spark: SparkSession, df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_texts: int = MIN_TEXTS) -> DataFrame:
    """Lines to drop: one row ``text_key, gone`` for each text that loses some, with their numbers from 0.

    Equal texts count once, so copies of a document do not make its lines recur.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    spaced = F.regexp_replace(text, r"[\x09\x0B-\x0D]", " ")
    # The key and the lines come first, so that no row for a line carries the whole text.
    lines = df.select(F.col(f"`{id_col}`").alias("id"), _digest(text).alias("text_key"), F.split(spaced, "\n").alias("lines"))
    lines = lines.select("id", "text_key", F.posexplode("lines").alias("line", "written"))
    lines = lines.withColumn("content", F.regexp_replace("written", "[0-9]+", DIGITS))  # any number reads the same
    lines = lines.select("*", _tokens("content").alias("tokens"))
    n_tokens = F.size("tokens")
    with temporary_tables(spark) as keep_for_now:
        written = keep_for_now(lines.where(n_tokens > 0).select(
            "id", "text_key", "line", "content", n_tokens.alias("n_tokens"),
            F.xxhash64(n_tokens, F.slice("tokens", 1, LEADING_TOKENS)).alias("leaf"),
            F.xxhash64(n_tokens, "tokens").alias("shape"),
            F.when(F.col("content").contains(DIGITS), F.xxhash64(n_tokens, _tokens("written"))).alias("numbered")))
        # From here on only hashes move.  Nothing recurs in a leaf with fewer lines than the lowest threshold.
        long_texts = min(min_texts, MIN_TEXTS_LONG)
        leaves = written.groupBy("leaf").count().where(F.col("count") >= long_texts)
        hashed = keep_for_now(_likely_in(written.drop("content"), leaves, "leaf"))

        # Short lines without numbers are left to the templates, where all their tokens are fixed.
        unchanged = hashed.where((F.col("n_tokens") >= LONG_TOKENS) | F.col("numbered").isNotNull()).select(
            F.coalesce("numbered", "shape").alias("same"), "id", "text_key", "line", "n_tokens")
        enough = F.when(F.col("n_tokens") >= LONG_TOKENS, long_texts).otherwise(min_texts)
        again = keep_for_now(_texts_holding(unchanged, "same", "n_tokens").where(F.col("texts") >= enough).select(
            "same", F.col("first.text_key").alias("first_key")))

        # Equal lines are one shape from here on; a shape weighs as many texts as hold it.
        shapes = _texts_holding(hashed, "leaf", "shape")
        crowded = shapes.groupBy("leaf").agg(F.sum("texts").alias("in_leaf")).where(F.col("in_leaf") >= min_texts).select("leaf")
        shapes = keep_for_now(shapes.join(crowded, "leaf"))
        worded = _likely_in(written, shapes, "shape").groupBy("shape").agg(F.min("content").alias("content"))
        placed = keep_for_now(shapes.join(worded, "shape").select("leaf", "shape", "texts", F.posexplode(_tokens("content")).alias("at", "token")))
        fixed = placed.where(~F.col("token").contains(DIGITS)).groupBy("leaf", "at", "token").agg(F.sum("texts").alias("in_place")).where(
            F.col("in_place") >= min_texts).select("leaf", "at", "token", F.lit(True).alias("fixed"))
        templates = placed.join(fixed, ["leaf", "at", "token"], "left").groupBy("leaf", "shape").agg(
            F.count("fixed").alias("n_fixed"), F.count("*").alias("n_tokens"),
            _digest(F.to_json(F.array_sort(F.collect_list(F.when(F.col("fixed"), F.struct("at", "token")))))).alias("template"))
        named = keep_for_now(templates.where(F.col("n_fixed") >= MIN_FIXED * F.col("n_tokens")).join(shapes, ["leaf", "shape"]))
        recurring = named.groupBy("leaf", "template").agg(F.sum("texts").alias("in_all"), F.min("first").alias("first_of_all")).where(
            F.col("in_all") >= min_texts)
        dropped = keep_for_now(named.join(recurring, ["leaf", "template"]).select("shape", F.col("first_of_all.text_key").alias("first_key")))

        gone = hashed.select("shape", "text_key", "line").join(dropped, "shape").union(
            unchanged.select("same", "text_key", "line").join(again, "same")).where("text_key != first_key")
        return keep(spark, gone.groupBy("text_key").agg(F.collect_set("line").alias("gone")))


def drop_recurring_lines(spark: SparkSession, df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_texts: int = MIN_TEXTS, count_col: str | None = None) -> DataFrame:
    """``df`` with recurring lines taken out of its texts; ``count_col`` adds how many went.

    Null and blank texts stay as they are, and so does everything in an empty table.  Equal
    texts lose the same lines.  Other columns pass through.
    """
    gone = recurring_lines(spark, df, id_col, text_col, min_texts)
    text = F.col(f"row.`{text_col}`")
    rows = df.select(F.struct("*").alias("row"), _digest(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("text_key"))
    joined = rows.join(gone, "text_key", "left")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    columns = [F.when(F.col("gone").isNull(), text).otherwise(left).alias(c) if c == text_col else F.col(f"row.`{c}`") for c in df.columns
               if c != count_col]
    return joined.select(*columns, *([F.coalesce(F.size("gone"), F.lit(0)).alias(count_col)] if count_col else []))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without its recurring lines, and how many it lost."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return drop_recurring_lines(spark, docs, count_col="n_dropped_lines")
