"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything except Unicode letters and numbers, the ASCII punctuation marks
# !"#$%&'()*+,-./ :;<=>?@ [\]^_` {|}~ and the ASCII space.
NOT_KEPT = r"[^\p{L}\p{N}\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E ]"


def _composed(text: Column) -> Column:
    """NFC of text that is not NULL, by the ICU library that Spark ships for its collations."""
    return F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))


def nfc(col: Column) -> Column:
    """Unicode NFC normalisation (``e`` + U+0301 becomes ``é``). NULL stays NULL.

    Spark has no built-in for it. Calling ICU keeps the text in the JVM, one row at a time:
    Python workers would hold batches of thousands of texts, however long these are.
    """
    return F.when(col.isNotNull(), _composed(col))


def clean_text(col: Column) -> Column:
    """NFC, then delete every character that is not a letter, number, ASCII punctuation
    or space (tabs, newlines, zero-width characters and emoji go without a trace),
    collapse runs of spaces and trim. Deleting can bring letters together that combine, so
    NFC comes last as well, and cleaning again changes nothing. NULL stays NULL; case is kept.
    """
    kept = F.regexp_replace(nfc(col), NOT_KEPT, "")
    # Only col is tested for NULL: testing the cleaned text would clean it twice.
    return F.when(col.isNotNull(), _composed(F.trim(F.regexp_replace(kept, " {2,}", " "))))
