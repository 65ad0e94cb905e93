"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor names recognised in scanner headers, in the order they are tried.
VENDORS = ["SIEMENS", "GE", "PHILIPS", "TOSHIBA", "HITACHI"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim leading and trailing white space of any kind (tabs included);
    Spark's ``trim`` removes only spaces."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True for null or white-space-only text."""
    return col_(c).isNull() | (strip_ws(c) == F.lit(""))


def is_yes(c: str | Column) -> Column:
    """An inclusion flag: trimmed, lower-cased text equal to ``yes``."""
    return F.coalesce(F.lower(strip_ws(c)) == F.lit("yes"), F.lit(False))


def subject_of(image_id: str | Column) -> Column:
    """Subject id of an image id: the id without its last ``_`` part."""
    return F.regexp_replace(col_(image_id), r"_[^_]*$", "")


def study_subject(trial_id: str | Column) -> Column:
    """``OS_`` plus the trial number zero-padded to at least six digits.

    ``format_string`` pads without truncating, unlike ``lpad``."""
    return F.format_string("OS_%06d", col_(trial_id).cast("long"))


def decimal_comma(c: str | Column) -> Column:
    """Parse text with a decimal comma as a double; unparsable gives null."""
    txt = F.regexp_replace(strip_ws(c), ",", ".")
    # Only plain decimal numbers are ages; words such as 'NaN' are not.
    return F.when(txt.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), txt.try_cast("double"))


def truncated_int(c: str | Column) -> Column:
    """Truncate a double toward zero as an int."""
    return col_(c).try_cast("int")


def category(c: str | Column, blank_as: str | None = "unknown", trim: bool = True) -> Column:
    """Clean a category: null or white space becomes ``blank_as``; other text
    is trimmed (or kept exactly when ``trim`` is False)."""
    kept = strip_ws(c) if trim else col_(c)
    fill = F.lit(blank_as) if blank_as is not None else F.lit(None).cast("string")
    return F.when(is_blank(c), fill).otherwise(kept)


def response_text(huvos: str | Column) -> Column:
    """Histologic response: ``good`` if the text holds ``Good`` (case kept),
    else ``poor`` if it holds ``poor`` in any case, else null."""
    h = col_(huvos)
    return (
        F.when(h.contains("Good"), F.lit("good"))
        .when(F.lower(h).contains("poor"), F.lit("poor"))
        .otherwise(F.lit(None).cast("string"))
    )


def response_label(response: str | Column) -> Column:
    """0 for a good response, 1 for a poor one, else null."""
    r = col_(response)
    return F.when(r == "good", F.lit(0)).when(r == "poor", F.lit(1)).cast("int")


def title_words(c: str | Column) -> Column:
    """Title case per space-separated word: first letter upper, rest lower."""
    words = F.split(col_(c), " ")
    return F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))),
        " ",
    )


def vendor_name(manufacturer: str | Column, vendors: list[str] = VENDORS) -> Column:
    """Normalised vendor: the first listed vendor contained in the upper-cased
    name, title-cased; otherwise the trimmed name title-cased; blank gives
    ``Unknown``."""
    up = F.upper(col_(manufacturer))
    expr = None
    for v in vendors:
        hit = up.contains(v)
        label = F.lit(v[:1].upper() + v[1:].lower())
        expr = F.when(hit, label) if expr is None else expr.when(hit, label)
    expr = expr.otherwise(title_words(strip_ws(manufacturer)))
    return F.when(is_blank(manufacturer), F.lit("Unknown")).otherwise(expr)


def safe_div(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """Division where a zero denominator gives ``zero`` (0 or null)."""
    z = F.lit(zero).cast("double") if zero is not None else F.lit(None).cast("double")
    return F.when(den == 0, z).otherwise(num.cast("double") / den.cast("double"))


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` already does this for
    decimals; going through decimal avoids binary-float surprises)."""
    return F.round(c.cast("decimal(38,18)"), digits).cast("double")


def nan_to_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
