"""Quality rules: a threshold table compiled into one projection.

Every rule names a measure of the text and the range in which it must lie.  The
measures are built-in column expressions, so the whole verdict is one projection
over the scan, with no shuffle and no user function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import SPACES, all_of, read_documents

#: Frequent function words of English, French, German and Spanish prose.
STOP_WORDS = (
    "the of and to in a is that it for on was be with as "
    "de la le les des et un une que en est "
    "der die das und den von zu mit ist ein "
    "el los las y del por con se para"
).split()

#: (measure, lowest, highest): a text is kept when each measure lies in its range.
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _windows(words: Column) -> Column:
    """A 64-bit hash of each three-word window, in text order."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))


def _sorted_if_repeated(windows: Column, limit: Column) -> Column:
    """The windows' starts in the order of their hashes, or null when no two are equal.

    Each is one number: the top bits of the hash, then the start, which is below
    ``limit``, a power of two.  Sorting plain numbers puts equal windows side by side at a
    cost of n log n.  A hash set tells without the sort when a text repeats no window.
    """
    packed = F.transform(windows, lambda h, i: h.bitwiseAND(-limit).bitwiseOR(i.cast("bigint")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(packed))


def _repeated_starts(packed: Column, windows: Column, limit: Column) -> Column:
    """Starts of the windows that equal another one, ascending."""
    def start(p: Column) -> Column:
        return p.bitwiseAND(limit - 1).cast("int")

    def same(p: Column, i: Column) -> Column:
        return F.coalesce(F.get(windows, start(p)) == F.get(windows, start(F.get(packed, i))), F.lit(False))

    repeated = F.filter(packed, lambda p, i: same(p, i + 1) | same(p, i - 1))
    return F.sort_array(F.transform(repeated, start))


def _covered(starts: Column) -> Column:
    """Size of the union of the windows [s, s + 2]."""
    zero = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("total"))
    return F.aggregate(
        starts, zero,
        lambda acc, s: F.struct(s.alias("last"), (acc["total"] + F.least(F.lit(3), s - acc["last"])).alias("total")),
        lambda acc: acc["total"])


def measure_texts(df: DataFrame, text_col: str = "text", measure_col: str = "quality") -> DataFrame:
    """Add one struct column with the text's counts, ratios and verdict.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, one field for each measure in ``RULES``, ``base_failed`` and
    ``kept``.  A null text counts as an empty one; an empty text fails the base rule
    (fewer than 50 words) and is not kept.  Other columns pass through untouched; a
    column that is already called ``measure_col`` is replaced.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != measure_col]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    # The row travels as one struct, so that no column of it can clash with these.  Each step reads
    # the columns of the one before it several times, so Spark keeps them as separate projections.
    steps = df.select(
        F.struct(*others).alias("row"),
        F.array_remove(F.split(text, f"[{SPACES}]+"), "").alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        lines.alias("lines"))
    steps = steps.select("*", _windows(F.col("words")).alias("windows"))
    steps = steps.select("*", F.expr("shiftleft(1L, length(bin(size(windows))))").alias("limit"))
    steps = steps.select("*", _sorted_if_repeated(F.col("windows"), F.col("limit")).alias("packed"))
    starts = _repeated_starts(F.col("packed"), F.col("windows"), F.col("limit"))
    counts = steps.select("row", F.struct(
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(_covered(starts), F.lit(0).cast("bigint")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
    ).alias("c"))
    c = lambda name: F.col(f"c.{name}")
    per_word = lambda n: F.coalesce(F.try_divide(n, c("n_words")), F.lit(0.0))
    measures = {
        "mean_word_length": per_word(c("word_chars")),
        "symbols_per_word": per_word(c("n_symbols")),
        "stop_word_share": per_word(c("n_stop_words")),
        "duplicate_line_share": F.coalesce(F.try_divide(c("n_dup_lines"), c("n_lines")), F.lit(0.0)),
    }
    within = [m for name, low, high in RULES for m in (
        [measures[name] >= low] if low is not None else []) + ([measures[name] <= high] if high is not None else [])]
    base_failed = (c("n_words") < MIN_WORDS) | (100 * c("n_repeat_words") > MAX_REPEAT_PERCENT * c("n_words"))
    verdict = F.struct(
        *[c(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        *[m.alias(name) for name, m in measures.items()],
        base_failed.alias("base_failed"), (~base_failed & all_of(within)).alias("kept"))
    return counts.select("row.*", verdict.alias(measure_col))


def keep_good_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Only the rows whose text passes every rule, with their columns unchanged."""
    name = "quality_verdict"
    while name in df.columns:
        name += "_"
    columns = [F.col(f"`{c}`") for c in df.columns]
    # Spark would push a plain filter below the measures and compute them again and again inside it;
    # it leaves a filter on a generated row in place.
    judged = measure_texts(df, text_col, name).select(F.inline(F.array(F.struct(*columns, F.col(name)["kept"].alias(name)))))
    return judged.where(F.col(name)).select(*columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict and rule verdict of every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return measure_texts(docs).select("doc_id", "quality.*")
