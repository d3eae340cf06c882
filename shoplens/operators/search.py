"""Keyword search over a day's sale rows, with its facets and paging.

A row matches when its product name's tokens include every token of the
keyword, in any order (``shoplens.functions.text.tokens``). Relevance is
BM25 (k1 = 1.2, b = 0.75) over the day's rows.

Many requests at once are answered per distinct query and distinct set of
product name tokens: a day's rows are first counted per token set, so that a
product sold a million times is one entry. Each query then looks up the sets
that hold its rarest token, and checks its other tokens there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import strict_date, utc_date
from shoplens.functions.text import tokens

K1 = 1.2
B = 0.75

# Age bands of the age shares, as labelled on the dashboard: under 20,
# 20 to 29, 30 and over.
AGE_BAND_NAMES = ["20岁以下", "20岁到30岁", "30岁及30岁以上"]
# Titles of the two pie charts of a search response: age bands, gender.
AGE_CHART_TITLE = "年龄段占比"
GENDER_CHART_TITLE = "性别占比"

HIT_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_name", "user_gender", "user_age", "sku_price"]


def search_hits(sales: DataFrame, date: str, keyword: str | None) -> DataFrame:
    """Sale rows of ``date`` whose product name holds every keyword token.
    A keyword without tokens matches nothing."""
    want = tokens(F.lit(keyword).cast("string"))
    have = tokens(F.col("sku_name"))
    match = (F.size(want) > 0) & F.forall(want, lambda t: F.array_contains(have, t))
    return sales.where((F.col("dt") == date) & match)


def search_total(hits: DataFrame) -> DataFrame:
    """One row: the number of hits."""
    return hits.agg(F.count(F.lit(1)).alias("total"))


def top_groups(hits: DataFrame, key: str, size: int, tie: F.Column) -> DataFrame:
    """The ``size`` groups of ``key`` with most hits (NULL keys dropped)."""
    counts = hits.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), tie).limit(size)


def age_counts(hits: DataFrame, size: int = 100) -> DataFrame:
    return top_groups(hits, "user_age", size, F.asc("user_age"))


def gender_counts(hits: DataFrame, size: int = 2) -> DataFrame:
    return top_groups(hits, "user_gender", size, F.asc("user_gender"))


def percent(n: F.Column, total: F.Column) -> F.Column:
    """Percent to one decimal, half up: floor(n * 1000 / total + 0.5) / 10;
    0.0 when total is 0."""
    return F.when(total > 0, F.floor(n * 1000 / total + 0.5) / 10).otherwise(F.lit(0.0)).cast("double")


def band_counts(hits: DataFrame) -> DataFrame:
    """One row: total, the three age-band counts and the F and M counts."""
    age = F.col("user_age")
    return hits.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(age < 20, 1)).alias("under_20"),
        F.count(F.when((age >= 20) & (age <= 29), 1)).alias("age_20_29"),
        F.count(F.when(age >= 30, 1)).alias("age_30_plus"),
        F.count(F.when(F.col("user_gender") == "F", 1)).alias("female"),
        F.count(F.when(F.col("user_gender") == "M", 1)).alias("male"))


def age_shares(hits: DataFrame) -> DataFrame:
    """Three rows (name, value): percent of hits per age band."""
    c = band_counts(hits)
    rows = F.array(*[F.struct(F.lit(name).alias("name"), percent(F.col(col), F.col("total")).alias("value"))
                     for name, col in zip(AGE_BAND_NAMES, ["under_20", "age_20_29", "age_30_plus"])])
    return c.select(F.inline(rows))


def gender_shares(hits: DataFrame) -> DataFrame:
    """Two rows (name, value): percent of hits by female and male buyers."""
    c = band_counts(hits)
    rows = F.array(*[F.struct(F.lit(name).alias("name"), percent(F.col(col), F.col("total")).alias("value"))
                     for name, col in [("female", "female"), ("male", "male")]])
    return c.select(F.inline(rows))


def scored_hits(sales: DataFrame, date: str, keyword: str | None) -> DataFrame:
    """Hits of ``date`` with their BM25 score, rounded to 6 places.

    Collection statistics (rows, mean length, rows per keyword token) are
    one aggregate over the day's rows, attached as a scalar subquery."""
    day = sales.where(F.col("dt") == date).withColumn("_tok", tokens(F.col("sku_name")))
    want = F.array_distinct(tokens(F.lit(keyword).cast("string")))
    stats = day.agg(F.struct(F.count(F.lit(1)).alias("n"),
                             F.avg(F.size("_tok")).alias("avgdl"))).scalar()
    n_docs, avgdl = stats["n"], stats["avgdl"]
    # Rows holding each keyword token: at most one entry per keyword token.
    dfs = (day.select(F.explode(F.array_distinct("_tok")).alias("t"))
           .where(F.array_contains(want, F.col("t")))
           .groupBy("t").agg(F.count(F.lit(1)).alias("c"))
           .agg(F.map_from_entries(F.collect_list(F.struct("t", "c")))).scalar())
    # Attach the statistics as columns: subqueries cannot sit inside the
    # per-token lambdas below.
    day = day.select("*", n_docs.alias("_n"), avgdl.alias("_avgdl"), dfs.alias("_dfs"))
    have = F.col("_tok")
    match = (F.size(want) > 0) & F.forall(want, lambda t: F.array_contains(have, t))
    dl = F.size(have)

    def term(t):
        tf = F.size(F.filter(have, lambda x: x == t))
        nt = F.coalesce(F.element_at(F.col("_dfs"), t), F.lit(0))
        idf = F.log(F.lit(1.0) + (F.col("_n") - nt + 0.5) / (nt + 0.5))
        return idf * tf * (K1 + 1) / (tf + K1 * (F.lit(1 - B) + B * dl / F.col("_avgdl")))

    per_term = F.transform(want, term)
    score = F.aggregate(per_term, F.lit(0.0), lambda acc, x: acc + x)
    return (day.where(match).withColumn("score", F.round(score, 6))
            .drop("_tok", "_n", "_avgdl", "_dfs"))


def search_page(sales: DataFrame, date: str, keyword: str | None, page: int, size: int) -> DataFrame:
    """Rows (page - 1) * size + 1 to page * size of the hits by score
    descending, then order_detail_id; ``position`` counts from 1."""
    if page < 1:
        raise ValueError(f"page must be 1 or more, got {page}")
    if size < 0:
        raise ValueError(f"size must not be negative, got {size}")
    hits = scored_hits(sales, date, keyword)
    ordered = hits.orderBy(F.desc("score"), F.asc("order_detail_id"))
    rows = ordered.offset((page - 1) * size).limit(size)
    pos = F.row_number().over(Window.orderBy(F.desc("score"), F.asc("order_detail_id")))
    # At most ``size`` rows remain: numbering them is a tiny global window.
    return rows.select((pos + (page - 1) * size).cast("long").alias("position"),
                       "order_detail_id", "score", "sku_name", "user_age", "user_gender")


def page_rows(total: F.Column, page: F.Column, size: F.Column) -> F.Column:
    """How many rows a page returns out of ``total`` hits."""
    return F.greatest(F.lit(0), F.least(size, total - (page.cast("long") - 1) * size)).cast("long")


def query_key(keyword: F.Column) -> F.Column:
    """Tokens that decide a query's hits: distinct and sorted."""
    return F.array_sort(F.array_distinct(tokens(keyword)))


HIT_COUNTS = ["total", "under_20", "age_20_29", "age_30_plus", "female", "male"]


def batch_hits(queries: DataFrame, sales: DataFrame) -> DataFrame:
    """Per distinct query (dt, qkey) with hits: their number and band counts.

    ``queries`` has dt and qkey (sorted distinct tokens, non-empty)."""
    age, gender = F.col("user_age"), F.col("user_gender")
    counted = {"total": F.lit(True), "under_20": age < 20, "age_20_29": age.between(20, 29), "age_30_plus": age >= 30,
               "female": gender == "F", "male": gender == "M"}
    names = (sales.where(F.col("dt").isNotNull()).groupBy("dt", query_key(F.col("sku_name")).alias("have"))
             .agg(*[F.count_if(c).alias(n) for n, c in counted.items()]))
    entries = names.select("*", F.explode("have").alias("token"))
    frequency = entries.groupBy("dt", "token").agg(F.count(F.lit(1)).alias("_names"))
    rarest = F.min_by("token", F.struct(F.coalesce("_names", F.lit(0)), "token"))
    wanted = (queries.select("dt", "qkey").distinct().select("dt", "qkey", F.explode("qkey").alias("token"))
              .join(frequency, ["dt", "token"], "left").groupBy("dt", "qkey").agg(rarest.alias("token")))
    return (entries.join(wanted, ["dt", "token"]).where(F.size(F.array_except("qkey", "have")) == 0)
            .groupBy("dt", "qkey").agg(*[F.sum(n).alias(n) for n in HIT_COUNTS]))


def keyword_search_batch(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Per request: validity, hit total, page rows and the five shares."""
    day = strict_date(F.col("dt"))
    valid = day.isNotNull() & (F.col("startpage") >= 1) & (F.col("size") >= 1)
    reqs = requests.select("request_id", "dt", "startpage", "size",
                           F.coalesce(valid, F.lit(False)).alias("valid"),
                           query_key(F.coalesce(F.col("keyword"), F.lit(""))).alias("qkey"))
    live = reqs.where(F.col("valid") & (F.size("qkey") > 0))
    # Only days someone searched are counted.
    answers = batch_hits(live, sales.join(live.select("dt").distinct(), "dt", "left_semi"))
    joined = reqs.join(answers, ["dt", "qkey"], "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")

    def share(col: str) -> F.Column:
        return F.when(F.col("valid"), percent(F.coalesce(F.col(col), F.lit(0)), total))

    return joined.select(
        "request_id", "valid",
        F.when(F.col("valid"), total).alias("total"),
        F.when(F.col("valid"), page_rows(total, F.col("startpage"), F.col("size"))).alias("page_rows"),
        *[share(c).alias(c) for c in ["under_20", "age_20_29", "age_30_plus", "female", "male"]])


def search_keyword_stats(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Per (request day, normalised keyword): requests and those that found
    nothing. The normalised keyword is its tokens joined by spaces."""
    reqs = (requests.where(strict_date(F.col("dt")).isNotNull())
            .select(utc_date(F.col("requested_at")).alias("request_date"), "dt",
                    F.array_join(tokens(F.coalesce(F.col("keyword"), F.lit(""))), " ").alias("normalized"),
                    query_key(F.coalesce(F.col("keyword"), F.lit(""))).alias("qkey")))
    live = reqs.where(F.size("qkey") > 0)
    # Only days someone searched are counted.
    answers = batch_hits(live, sales.join(live.select("dt").distinct(), "dt", "left_semi")).select(
        "dt", "qkey", "total")
    joined = reqs.join(answers, ["dt", "qkey"], "left")
    return (joined.groupBy("request_date", "normalized")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.coalesce(F.col("total"), F.lit(0)) == 0, 1)).alias("zero_hit")))


def sale_report(sales: DataFrame, date: str, keyword: str | None, page: int, size: int) -> DataFrame:
    """One search response as one row: total, stat (age shares then gender
    shares, each a title and a list of (name, value)), and the page of
    rows. The day is read several times: pass stored sale rows."""
    hits = search_hits(sales, date, keyword)
    c = band_counts(hits)
    t = F.col("total")
    age = F.struct(F.lit(AGE_CHART_TITLE).alias("title"), F.array(*[
        F.struct(F.lit(name).alias("name"), percent(F.col(col), t).alias("value"))
        for name, col in zip(AGE_BAND_NAMES, ["under_20", "age_20_29", "age_30_plus"])]).alias("options"))
    gender = F.struct(F.lit(GENDER_CHART_TITLE).alias("title"), F.array(*[
        F.struct(F.lit(name).alias("name"), percent(F.col(col), t).alias("value"))
        for name, col in [("female", "female"), ("male", "male")]]).alias("options"))
    page_df = search_page(sales, date, keyword, page, size)
    detail = page_df.agg(F.sort_array(F.collect_list(F.struct(*page_df.columns))).alias("detail")).scalar()
    return c.select(t.alias("total"), F.array(age, gender).alias("stat"), detail.alias("detail"))
