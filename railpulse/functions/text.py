"""Text rules for the post stream: tracking, cleaning, complaint flag and hashtags."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.config import COMPLAINT_STEMS, TRACKED_KEYWORD


def mentions_keyword(text: Column, keyword: str = TRACKED_KEYWORD) -> Column:
    """True when ``keyword`` occurs as a whole word, in any letter case.

    A whole word is not preceded or followed by a letter, digit or underscore in
    any script, so "#Name" and "@NAME" count while "Namefan" does not. Null text
    is not a match.
    """
    word = "".join(ch if ch.isalnum() else "\\" + ch for ch in keyword)
    pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}_]){word}(?![\p{{L}}\p{{N}}_])"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def clean_text(text: Column) -> Column:
    """Replace every tab with a space and delete every line feed; carriage returns stay."""
    return F.translate(text, "\t\n", " ")


def complaint_flag(cleaned: Column, stems=COMPLAINT_STEMS) -> Column:
    """1 when the lower-cased text contains any complaint stem as a substring, else 0."""
    lowered = F.lower(cleaned)
    hit = reduce(lambda a, b: a | b, [lowered.contains(stem) for stem in stems])
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def hashtag_texts(entities: Column) -> Column:
    """The texts of a status's hashtag entities in order; empty when there are none."""
    return F.coalesce(entities.getField("hashtags").getField("text"), F.array().cast("array<string>"))
