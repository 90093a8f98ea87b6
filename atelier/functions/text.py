"""Text functions for mail bodies, attachment lists and numbers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words whose presence (surrounded by spaces, case-sensitive) marks a language.
FRENCH_MARKERS = (" le ", " de ")
ENGLISH_MARKERS = (" the ",)


def clean_text(c: Column) -> Column:
    """CR LF and tab each become one space; every other control character is deleted."""
    spaced = F.regexp_replace(c, r"\r\n|\t", " ")
    return F.regexp_replace(spaced, r"\p{Cc}", "")


def count_attachments(c: Column) -> Column:
    """Element count of a JSON array; 0 for NULL, malformed JSON (text after the array too) or a non-array."""
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2
    return F.coalesce(F.when(alone, F.json_array_length(c)), F.lit(0)).cast("int")


def detect_language(c: Column) -> Column:
    """'fr' if a French marker occurs, else 'en' if an English one does, else 'unknown'."""
    fr = F.lit(False)
    for w in FRENCH_MARKERS:
        fr = fr | F.coalesce(c.contains(w), F.lit(False))
    en = F.lit(False)
    for w in ENGLISH_MARKERS:
        en = en | F.coalesce(c.contains(w), F.lit(False))
    return F.when(fr, F.lit("fr")).when(en, F.lit("en")).otherwise(F.lit("unknown"))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def plain_number(c: Column) -> Column:
    """A double as the shortest decimal digits that read back to it: a dot, at least one decimal, no exponent.

    From 10^16 on the last digit may be another one that reads back to the same value.
    """

    def fewer(digits: Column) -> Column:
        return F.call_function("div", digits.cast("bigint") + 5, F.lit(10)).cast("string")

    def reads_back(digits: Column, exponent: Column) -> Column:
        return F.concat(digits, F.lit("E"), exponent).try_cast("double") == F.abs(c)

    def split(text: Column) -> Column:
        mantissa = F.translate(F.substring_index(text, "E", 1), "-", "")
        exponent = F.when(text.contains("E"), F.substring_index(text, "E", -1).cast("int")).otherwise(0)
        # Digits before the dot; zeros at the start of a small number count as such.
        before = F.instr(mantissa, ".") - 1 + exponent
        return F.struct(F.translate(mantissa, ".", "").alias("digits"), before.alias("before"))

    def shortest(n: Column) -> Column:
        # The JVM sometimes prints one digit more than needed: the last one goes where the rest reads back the same.
        size = F.length(n.digits)
        same = reads_back(fewer(n.digits), n.before - size + 1)
        digits = F.when(same, F.lpad(fewer(n.digits), size - 1, F.lit("0"))).otherwise(n.digits)
        return F.struct(digits.alias("digits"), n.before.alias("before"))

    def written(n: Column) -> Column:
        whole = F.when(n.before > 0, F.rpad(F.substring(n.digits, F.lit(1), n.before), n.before, F.lit("0"))).otherwise("0")
        small = F.concat(F.repeat(F.lit("0"), -n.before), n.digits)
        after = F.when(n.before > 0, F.substring(n.digits, n.before + 1, F.length(n.digits))).otherwise(small)
        number = F.rtrim(F.concat(F.when(c < 0, "-").otherwise(""), whole, F.lit("."), after), F.lit("0"))
        return _once(number, lambda text: F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text))

    # Only exponents and needless digits are taken apart, which costs many times more than printing a number.
    text = c.cast("string")
    plain = ~text.contains("E")
    # No two numbers of up to 15 digits read back to the same double, so such a text is the shortest already.
    short = (F.length(text) <= 16) & (text.endswith(".0") | ~text.endswith("0"))
    digits = F.replace(F.abs(c).cast("string"), F.lit("."), F.lit(""))
    needless = reads_back(fewer(digits), F.instr(text, ".") - F.length(text) + 1)
    apart = _once(text, lambda t: _once(split(t), lambda n: _once(shortest(n), written)))
    return F.when(text.isNull() | (plain & short), text).when(plain & ~needless, text).otherwise(apart)
