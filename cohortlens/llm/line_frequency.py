"""Rules on text quality, led by how many documents of a host share a line.

Lines are compared by a hash of their normal form. A line that many different
texts of one host carry is furniture, not content. It is removed, and a
document that loses most of itself so is rejected. Everything here runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.shared import written

#: ASCII white space.
SPACE = r"[\x20\x09-\x0D]"
#: A line is furniture if over this share of its host's texts have it, and over
#: so many texts; on hosts of under ten texts over half of them, three at least.
MOST_SHARE = 0.05
MOST_TEXTS = 5
LEAST_TEXTS = 3
#: Large hosts repeat short lines by chance. A line of so many letters is
#: furniture if over so many texts have it, whatever their share.
LONG_LINE = 40
LONG_LINE_TEXTS = 100
#: A document must keep this share of its letters.
LEAST_LEFT = 0.3


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, rf"{SPACE}+"))


def repeated_words(words: Column) -> Column:
    """How many words stand in a run of three that occurs again in the text."""

    def count(grams: Column) -> Column:
        # Sorted, equal runs are neighbours; only texts with repeats get here.
        at = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        both = _bound(at, lambda s: F.zip_with(s, F.slice(s, 2, F.greatest(F.size(s), F.lit(1))), lambda a, b: F.when(a["g"] == b["g"], F.array(a["i"], a["i"] + 1, a["i"] + 2, b["i"], b["i"] + 1, b["i"] + 2))))
        return F.size(F.array_distinct(F.flatten(F.filter(both, lambda x: x.isNotNull()))))

    grams = _bound(words, lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
    return _bound(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(count(g))).cast("long")


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text that the base rules need; ``measures`` holds
    ``n_words``, ``word_chars`` and ``n_repeat_words``. It is an array, since
    fields of a struct would each be worked out anew."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measures = _bound(words_of(text), lambda w: F.array(F.size(w).cast("long"), F.length(F.array_join(w, "")).cast("long"), repeated_words(w)))
    return {
        "measures": measures,
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def normal_lines(text: Column) -> Column:
    """The lines of a text in lower case, with every number as 0, every run of
    white space as one space, and none at the ends. Digits after a letter are
    part of a name and stay."""
    alike = F.regexp_replace(F.lower(text), r"(?<![\p{L}0-9])[0-9]+", "0")
    # Single spaces, the most common case, are no match.
    spaced = F.regexp_replace(alike, r"[\x09\x0B-\x0D][\x20\x09\x0B-\x0D]*|\x20[\x20\x09\x0B-\x0D]+", " ")
    return F.transform(F.split(spaced, "\n"), lambda x: F.trim(x))


def shared_lines(lines: DataFrame, most_texts: int = MOST_TEXTS, most_share: float = MOST_SHARE) -> DataFrame:
    """``host, line, n_texts`` of the ``document_lines`` that too many different
    texts of a host have, measured by how many texts the host has."""
    hosts = lines.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("n_host"))
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("n_texts"), F.max("size").alias("size")).where(F.col("n_texts") >= LEAST_TEXTS)
    often = F.col("n_texts") > F.greatest(F.least(F.lit(most_texts), F.col("n_host") / 2), most_share * F.col("n_host"))
    long = (F.col("size") >= LONG_LINE) & (F.col("n_texts") > LONG_LINE_TEXTS)
    return counts.join(hosts, "host").where(often | long).select("host", "line", "n_texts")


def document_lines(docs: DataFrame, host: str, text: str) -> DataFrame:
    """One row per host, text and distinct line: hashes, and the line's length.
    Exact copies of a text count once, so that they alone don't make their lines
    furniture."""
    each = F.transform(F.array_distinct(F.filter(normal_lines(F.col(text)), lambda x: x != "")), lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("size")))
    return docs.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(host), F.lit("")).alias("host"), F.xxhash64(text).alias("text_hash"), F.explode(each).alias("x")
    ).select("host", "text_hash", "x.line", "x.size").distinct()


def apply_line_rules(docs: DataFrame, host: str = "source", text: str = "text", most_texts: int = MOST_TEXTS, least_left: float = LEAST_LEFT, most_share: float = MOST_SHARE) -> DataFrame:
    """Every row of ``docs`` with ``text`` cleaned of shared lines, the counts
    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of the text
    as it was, ``n_shared_lines``, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in repeated runs
    of three. ``kept``: passed that, and at least ``least_left`` of its letters
    are in lines that stay. A null text has no words and fails; a null host is a
    host of its own. Repeated rows are judged alike, an empty table stays
    empty, and columns named like new ones are replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shared_lines", "base_failed", "kept"]
    docs = docs.drop(*new)
    lines = written(document_lines(docs, host, text), "lines")
    found = lines.join(shared_lines(lines, most_texts, most_share), ["host", "line"], "left")
    shared = F.col("n_texts").isNotNull()
    # By text and host, so rows that repeat an id can't be mistaken for each other.
    lost = found.groupBy("host", "text_hash").agg(
        F.collect_list(F.when(shared, F.col("line"))).alias("__lines"), F.sum(F.when(shared, F.col("size"))).alias("__lost"), F.sum("size").alias("__letters")
    ).where("__lost > 0")
    whole = F.coalesce(F.col(text), F.lit(""))
    counts = text_measures(whole)
    out = docs.withColumns({f"__{k}": v for k, v in counts.items()} | {"__host": F.coalesce(F.col(host), F.lit("")), "__hash": F.xxhash64(text)})
    out = out.join(lost.withColumnsRenamed({"host": "__host", "text_hash": "__hash"}), ["__host", "__hash"], "left")
    n_words, word_chars, n_repeat = (F.col("__measures")[i] for i in range(3))
    failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
    normal = F.arrays_zip(F.split(text, "\n").alias("line"), normal_lines(F.col(text)).alias("normal"))
    stays = F.transform(F.filter(normal, lambda x: ~F.array_contains("__lines", F.xxhash64(x["normal"]))), lambda x: x["line"])
    depleted = F.col("__letters") - F.col("__lost") < least_left * F.col("__letters")
    return out.select(
        *(F.when(F.col("__lines").isNull(), F.col(text)).otherwise(F.array_join(stays, "\n")).alias(text) if c == text else F.col(c) for c in docs.columns),
        n_words.alias("n_words"), word_chars.alias("word_chars"), F.col("__n_symbols").alias("n_symbols"), F.col("__n_dup_lines").alias("n_dup_lines"),
        n_repeat.alias("n_repeat_words"), F.coalesce(F.size("__lines"), F.lit(0)).cast("long").alias("n_shared_lines"),
        failed.alias("base_failed"), (~failed & ~F.coalesce(depleted, F.lit(False))).alias("kept"),
    )
