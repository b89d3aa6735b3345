"""Labelled web pages stored as raw tab-separated lines.

A line holds 27 fields: 0 URL, 1 page id, 2 page text, 3 category, 4 to 25 the
numeric features, 26 the label.  Fields are split on tab with no quote handling;
trailing empty fields are dropped, then every double quote is deleted from every
field, inner ones too.  A missing feature is written ``?`` and read as 0.0 (not
imputed).  Lines that do not parse, the header among them, are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

N_FIELDS = 27
PAGE_ID_FIELD = 1
TEXT_FIELD = 2
CATEGORY_FIELD = 3
FIRST_FEATURE = 4
N_FEATURES = 22
MISSING = "?"
# A decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def read_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_lines")


def split_fields(line: Column) -> Column:
    """Tab-split fields with trailing empty fields dropped and all quotes removed."""
    trimmed = F.regexp_replace(line, r"\t+$", "")
    return F.transform(F.split(trimmed, "\t", -1), lambda f: F.translate(f, '"', ""))


def page_words(line: Column) -> Column:
    """The words of a page's title and body, lower-cased: runs of letters or digits of any script.

    The text field is a JSON object, in double quotes with the inner ones doubled.  A field
    that cannot be read as such has no words.
    """
    field = F.coalesce(F.get(F.split(line, "\t", -1), F.lit(TEXT_FIELD)), F.lit(""))
    text = F.replace(F.regexp_replace(field, '^"|"$', ""), F.lit('""'), F.lit('"'))
    parts = F.from_json(text, "title string, body string")
    words = F.regexp_extract_all(F.concat_ws(" ", parts["title"], parts["body"]), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.transform(words, F.lower)


def _feature_fields(fields: Column) -> Column:
    return F.slice(fields, FIRST_FEATURE + 1, N_FEATURES)


def parse_problem(fields: Column, labelled: bool = True) -> Column:
    """Why a split line cannot be parsed, or NULL when it parses.

    Without ``labelled`` the label may hold anything or be absent.
    """
    page_id = F.try_element_at(fields, F.lit(PAGE_ID_FIELD + 1))
    label = F.try_element_at(fields, F.lit(N_FIELDS))
    whole = F.size(fields) == N_FIELDS if labelled else F.size(fields).isin(N_FIELDS - 1, N_FIELDS)
    bad_label = ~F.coalesce(label.isin("0", "1"), F.lit(False)) if labelled else F.lit(False)
    return (
        F.when(~whole, F.lit("field_count"))
        .when(~F.coalesce(page_id.rlike(INTEGER_PATTERN), F.lit(False))
              | page_id.try_cast("bigint").isNull(), F.lit("bad_page_id"))
        .when(bad_label, F.lit("bad_label"))
        .when(~F.forall(_feature_fields(fields),
                        lambda x: (x == MISSING) | x.rlike(NUMBER_PATTERN)), F.lit("bad_feature"))
    )


def fill_missing(values: Column) -> Column:
    """'?' becomes 0.0 and every other value becomes a double.

    Only applied to fields already validated as '?' or numbers, so the lenient cast
    never hides junk: junk lines are quarantined before their values are used.
    """
    return F.transform(values, lambda x: F.when(x == MISSING, F.lit(0.0)).otherwise(x.try_cast("double")))


def split_lines(lines: DataFrame) -> DataFrame:
    """(line_id, line, fields): each line split once, for parsing and quarantine alike."""
    return lines.select("line_id", "line", split_fields(F.col("line")).alias("fields"))


def _ensure_split(lines: DataFrame) -> DataFrame:
    return lines if "fields" in lines.columns else split_lines(lines)


def parse_examples(lines: DataFrame, keep: tuple[str, ...] = (), labelled: bool = True) -> DataFrame:
    """(line_id, page_id, category, label, features) for every line that parses, with the columns ``keep``.

    Accepts raw lines or the output of :func:`split_lines`.  The parsed values and
    the parse check are built in one generator expression over the split fields, so
    each line is split exactly once.  Repeated lines under different ``line_id``
    stay separate examples.
    """
    split = _ensure_split(lines)
    fields = F.col("fields")
    parsed = F.struct(
        parse_problem(fields, labelled).alias("problem"),
        F.try_element_at(fields, F.lit(PAGE_ID_FIELD + 1)).try_cast("bigint").alias("page_id"),
        F.try_element_at(fields, F.lit(CATEGORY_FIELD + 1)).alias("category"),
        F.try_element_at(fields, F.lit(N_FIELDS)).try_cast("double").alias("label"),
        fill_missing(_feature_fields(fields)).alias("features"),
    )
    return (split.select("line_id", *keep, F.inline(F.array(parsed)))
            .where(F.col("problem").isNull())
            .select("line_id", "page_id", "category", "label", "features", *keep))


def quarantined_lines(lines: DataFrame, labelled: bool = True) -> DataFrame:
    """(line_id, reason, line) for every line that does not parse."""
    split = _ensure_split(lines)
    return (split.select("line_id", "line", F.inline(F.array(F.struct(parse_problem(F.col("fields"), labelled).alias("reason")))))
            .where(F.col("reason").isNotNull())
            .select("line_id", "reason", "line"))


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_examples(read_page_lines(spark, data_dir))
