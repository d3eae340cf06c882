"""Search jobs over the day's sale rows: hits, facets, pages, bulk answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import search as s
from shoplens.plans.commerce import DEFAULT_DAY, sale_details
from shoplens.session import stored
from shoplens.sources.tables import SEARCH_REQUESTS, read_table
from shoplens.streaming.jobs import sales_table

# The dashboard's default keyword: "mobile phone".
DEFAULT_KEYWORD = "手机"


def search_hits(spark: SparkSession, base: str, date: str = DEFAULT_DAY,
                keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Sale rows of a day whose product name holds every keyword token."""
    return s.search_hits(sale_details(spark, base), date, keyword).select(*s.HIT_COLUMNS)


def search_total(spark: SparkSession, base: str, date: str = DEFAULT_DAY,
                 keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Number of matching order lines."""
    return s.search_total(search_hits(spark, base, date, keyword))


def age_counts(spark: SparkSession, base: str, date: str = DEFAULT_DAY,
               keyword: str | None = DEFAULT_KEYWORD, size: int = 100) -> DataFrame:
    """Hits per buyer age for the most frequent ages."""
    return s.age_counts(search_hits(spark, base, date, keyword), size)


def gender_counts(spark: SparkSession, base: str, date: str = DEFAULT_DAY,
                  keyword: str | None = DEFAULT_KEYWORD, size: int = 2) -> DataFrame:
    """Hits per buyer gender for the most frequent genders."""
    return s.gender_counts(search_hits(spark, base, date, keyword), size)


def age_shares(spark: SparkSession, base: str, date: str = DEFAULT_DAY,
               keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Percent of hits per buyer age band."""
    return s.age_shares(search_hits(spark, base, date, keyword))


def gender_shares(spark: SparkSession, base: str, date: str = DEFAULT_DAY,
                  keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Percent of hits by female and male buyers."""
    return s.gender_shares(search_hits(spark, base, date, keyword))


def search_page(spark: SparkSession, base: str, date: str = DEFAULT_DAY,
                keyword: str | None = DEFAULT_KEYWORD, page: int = 1, size: int = 5) -> DataFrame:
    """One page of hits in relevance order."""
    return s.search_page(sale_details(spark, base), date, keyword, page, size)


def sale_report(spark: SparkSession, base: str, date: str = DEFAULT_DAY,
                keyword: str | None = DEFAULT_KEYWORD, page: int = 1, size: int = 5) -> DataFrame:
    """One search response: total, shares and a page of rows. From the raw feed, the
    day's sale rows are computed and stored first; ``served_sale_report`` reads a
    table that is kept current."""
    day = stored(sale_details(spark, base).where(F.col("dt") == date))
    return s.sale_report(day, date, keyword, page, size)


def served_sale_report(spark: SparkSession, table: str, date: str = DEFAULT_DAY,
                       keyword: str | None = DEFAULT_KEYWORD, page: int = 1, size: int = 5) -> DataFrame:
    """The same response from the sale table that ``streaming.jobs.sale_details`` keeps."""
    return s.sale_report(sales_table(table).read_day(spark, date), date, keyword, page, size)


def keyword_search_batch(spark: SparkSession, base: str) -> DataFrame:
    """Every dashboard search request answered in bulk."""
    return s.keyword_search_batch(read_table(spark, base, SEARCH_REQUESTS), sale_details(spark, base))


def search_keyword_stats(spark: SparkSession, base: str) -> DataFrame:
    """Requests and zero-hit requests per day and normalised keyword."""
    return s.search_keyword_stats(read_table(spark, base, SEARCH_REQUESTS), sale_details(spark, base))
