"""Text expressions: phone masks and the search tokeniser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search tokens: every Han character on its own, and every maximal run of
# other letters or digits. Everything else separates tokens.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def tokens(text: Column) -> Column:
    """Lower-cased search tokens of ``text`` in order; empty for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0)),
                      F.array().cast("array<string>"))


def mask_phone(tel: Column) -> Column:
    """Hide characters 4 to 7 of a phone number.

    NULL stays NULL; a number under 7 characters becomes ``****``.
    """
    return (F.when(tel.isNull(), F.lit(None).cast("string"))
            .when(F.length(tel) < 7, F.lit("****"))
            .otherwise(F.concat(F.substr(tel, F.lit(1), F.lit(3)), F.lit("****"),
                                F.substr(tel, F.lit(8)))))
