"""Market analyses over the catalogue and the search-trend keywords.

Each function takes DataFrames and returns a lazy DataFrame. Keyword tables
are small dimensions (one copy, a few thousand rows), which Spark broadcasts by
their size. Aggregations run partially on the map side before a shuffle on a
handful of category keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, normalize_rating, norm_key, rounded_mean
from ..functions.rules import TREND_CATEGORIES, SUCCESS_THRESHOLD, contains_keyword, trend_category, trend_category_sql
from .common import asc_nulls_last, desc_nulls_last

TREND_VIEW_COLUMNS = ["product_id", "brand", "perfume_name", "rating_value", "main_accords", "trend_category"]


def classify_trend(perfumes: DataFrame) -> DataFrame:
    """Add ``trend_category`` to every catalogue row (see ``rules.trend_category``)."""
    return perfumes.withColumn("trend_category", trend_category())


def list_trends(perfumes: DataFrame) -> DataFrame:
    """The five-column trend view plus product id: one row per catalogue row, NaN ratings as NULL."""
    return (classify_trend(perfumes)
            .withColumn("rating_value", nan_to_null("rating_value"))
            .select(*TREND_VIEW_COLUMNS))


def create_trend_view(spark: SparkSession, name: str, table: str) -> None:
    """Create or replace the stored view ``name`` over the catalogue table ``table``.

    It is kept in the catalog, so other sessions find it, and it reads the table's current contents.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT brand, perfume_name, rating_value, main_accords, "
              f"{trend_category_sql()} AS trend_category FROM {table}")


def register_trend_view(perfumes: DataFrame, name: str = "v_perfume_market_trends") -> DataFrame:
    """Create or replace the named trend view over ``perfumes``; return it as a table of the session.

    The view is lazy: queries on it are planned together with its definition,
    so a category filter is pushed into the classification and the scan.
    """
    list_trends(perfumes).createOrReplaceTempView(name)
    return perfumes.sparkSession.table(name)


def _category_keywords(trends: DataFrame) -> DataFrame:
    """Keyword rows that name a trend category, keyed by their lower-cased term, NaN metrics as NULL.

    Only these rows can meet a product, so that the joined side stays tiny however
    many keywords there are.
    """
    return (trends.select(F.lower("keyword_term").alias("trend_category"), "keyword_term",
                          nan_to_null("mean_demand").alias("mean_demand"),
                          nan_to_null("growth_rate").alias("growth_rate"))
            .where(F.col("trend_category").isin(*TREND_CATEGORIES)))


def attach_category_trends(classified: DataFrame, trends: DataFrame) -> DataFrame:
    """Inner-join products to every keyword row equal (lower-cased, untrimmed) to their category.

    Unmatched categories drop out and repeated keyword rows repeat products.
    """
    return classified.join(_category_keywords(trends), "trend_category", "inner")


def category_market_summary(perfumes: DataFrame, trends: DataFrame) -> DataFrame:
    """Per category and its search metrics: product count, mean rating, demand and growth.

    Grouping includes the metrics, so a keyword listed twice with different
    metrics gives two rows and one listed twice with equal metrics doubles the count.
    """
    # four rows of products meet the keywords; equal keyword rows multiply the counts
    products = (classify_trend(perfumes).groupBy("trend_category")
                .agg(F.count("perfume_name").alias("products"),
                     rounded_mean(nan_to_null("rating_value")).alias("avg_product_rating")))
    keywords = (_category_keywords(trends).groupBy("trend_category", "mean_demand", "growth_rate")
                .agg(F.count(F.lit(1)).alias("keyword_rows")))
    return (products.join(keywords, "trend_category")
            .withColumn("product_count", F.col("products") * F.col("keyword_rows"))
            .select("trend_category", "product_count", "avg_product_rating",
                    F.col("mean_demand").alias("market_search_volume"),
                    F.col("growth_rate").alias("market_growth_trend"))
            .orderBy(desc_nulls_last("market_search_volume"), "trend_category",
                     desc_nulls_last("market_growth_trend")))


def category_satisfaction(perfumes: DataFrame) -> DataFrame:
    """Per category: all rows and the rounded mean rating as given, best first, NULL last."""
    return (classify_trend(perfumes)
            .groupBy("trend_category")
            .agg(F.count(F.lit(1)).alias("product_volume"),
                 rounded_mean(nan_to_null("rating_value")).alias("avg_satisfaction_score"))
            .orderBy(desc_nulls_last("avg_satisfaction_score"), "trend_category"))


def category_rating_vs_demand(perfumes: DataFrame, trends: DataFrame) -> DataFrame:
    """Per category over its keyword-joined rows: rounded mean rating and mean search volume."""
    # every product of a category meets the same keyword rows, so that both means can be taken first
    products = (classify_trend(perfumes).groupBy("trend_category")
                .agg(rounded_mean(nan_to_null("rating_value")).alias("avg_product_rating")))
    keywords = _category_keywords(trends).groupBy("trend_category").agg(rounded_mean("mean_demand").alias("avg_search_volume"))
    return (products.join(keywords, "trend_category")
            .orderBy(desc_nulls_last("avg_search_volume"), "trend_category"))


def product_category_trends(perfumes: DataFrame, trends: DataFrame) -> DataFrame:
    """Every product paired with each keyword row of its category (product level)."""
    return (attach_category_trends(classify_trend(perfumes).select("product_id", "trend_category"), trends)
            .select("product_id", "trend_category", "keyword_term", "mean_demand", "growth_rate"))


def keyword_products(perfumes: DataFrame, keyword: str = "oud") -> DataFrame:
    """Products whose accords or name contain the keyword (case-insensitive substring)."""
    return perfumes.where(contains_keyword(keyword, "main_accords", "perfume_name"))


def brand_leaders(perfumes: DataFrame, keyword: str = "oud", k: int = 5) -> DataFrame:
    """Brands with the most keyword products; brands equal ignoring case form one group.

    The shown spelling is the smallest exact spelling in the group; the NULL
    brand is a group of its own and sorts last among ties.
    """
    return (keyword_products(perfumes, keyword)
            .groupBy(F.lower("brand").alias("brand_group"))
            .agg(F.min("brand").alias("brand"), F.count(F.lit(1)).alias("oud_perfume_count"))
            .orderBy(F.col("oud_perfume_count").desc(), asc_nulls_last("brand_group"))
            .limit(k)
            .select("brand", "oud_perfume_count"))


def top_rated(perfumes: DataFrame, keyword: str = "oud", votes_above: int = 50, k: int = 5) -> DataFrame:
    """Best-rated keyword products with more than ``votes_above`` votes; ratings as given."""
    return (keyword_products(perfumes, keyword)
            .where(F.col("rating_count") > votes_above)
            .select("product_id", "perfume_name", "brand",
                    nan_to_null("rating_value").alias("rating"), F.col("rating_count").alias("votes"))
            .orderBy(desc_nulls_last("rating"), "product_id")
            .limit(k))


def top_growth_keywords(trends: DataFrame, k: int = 5) -> DataFrame:
    """Fastest-growing search keywords (regional demand); repeated rows stay separate."""
    return (trends.select("keyword_term", nan_to_null("growth_rate").alias("growth_rate"),
                          nan_to_null("mean_demand").alias("mean_demand"))
            .orderBy(desc_nulls_last("growth_rate"), asc_nulls_last("keyword_term"),
                     desc_nulls_last("mean_demand"))
            .limit(k))


def _name_keyword_pairs(perfumes: DataFrame, trends: DataFrame) -> DataFrame:
    """Every (product, keyword row) pair whose name equals the keyword ignoring case only."""
    keywords = (trends.where(F.col("keyword_term").isNotNull())
                .select(F.lower("keyword_term").alias("name_key"), "keyword_term",
                        nan_to_null("mean_demand").alias("mean_demand"),
                        nan_to_null("growth_rate").alias("growth_rate")))
    products = perfumes.where(F.col("perfume_name").isNotNull()).select(
        "product_id", "brand", "perfume_name", nan_to_null("rating_value").alias("rating_value"),
        F.lower("perfume_name").alias("name_key"))
    return products.join(keywords, "name_key", "inner").drop("name_key")


def keyword_product_matches(perfumes: DataFrame, trends: DataFrame) -> DataFrame:
    """Products whose name is a search keyword (ignoring case), with the keyword's metrics.

    Repeated keyword rows and repeated listings each give their own row.
    """
    return _name_keyword_pairs(perfumes, trends).select(
        "product_id", "brand", "perfume_name", "keyword_term", "mean_demand", "growth_rate")


def product_demand(perfumes: DataFrame, trends: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product-keyword matches with the highest search demand."""
    return (_name_keyword_pairs(perfumes, trends)
            .orderBy(desc_nulls_last("mean_demand"), "product_id", asc_nulls_last("keyword_term"),
                     desc_nulls_last("growth_rate"))
            .limit(k)
            .select("product_id", "brand", "perfume_name", "rating_value", "mean_demand", "growth_rate"))


def success_rate_by_category(perfumes: DataFrame, threshold: float = SUCCESS_THRESHOLD) -> DataFrame:
    """Per category: rows, rated rows and market hits on the normalised 0-5 scale."""
    rating = normalize_rating("rating_value")
    return (classify_trend(perfumes)
            .groupBy("trend_category")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.count(rating).alias("rated_count"),
                 F.count(F.when(rating >= threshold, 1)).alias("success_count"))
            .withColumn("success_share", F.try_divide(F.col("success_count").cast("double"),
                                                      F.col("rated_count").cast("double")))
            .orderBy("trend_category"))


def rating_votes_correlation(perfumes: DataFrame) -> DataFrame:
    """Per category: complete (votes, rating) pairs and their sample Pearson correlation.

    The correlation is covariance over the product of standard deviations, NULL
    when fewer than two pairs or either side is constant.
    """
    rating = nan_to_null("rating_value")
    votes = F.col("rating_count").cast("double")
    pair = rating.isNotNull() & votes.isNotNull()
    x, y = F.when(pair, votes), F.when(pair, rating)
    agg = (classify_trend(perfumes).groupBy("trend_category")
           .agg(F.count(F.when(pair, 1)).alias("pair_count"),
                F.covar_samp(x, y).alias("cov"), F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"),
                # exact, while rounding can leave a constant column a tiny deviation
                ((F.max(x) > F.min(x)) & (F.max(y) > F.min(y))).alias("varied")))
    return agg.select(
        "trend_category", "pair_count",
        F.when((F.col("pair_count") >= 2) & F.col("varied"),
               F.col("cov") / (F.col("sx") * F.col("sy"))).alias("correlation")
    ).orderBy("trend_category")


def brand_category_mix(perfumes: DataFrame) -> DataFrame:
    """Per brand key and category: products and their share of the brand's catalogue.

    The share's denominator is a window over the (brand, category) aggregate,
    at most four rows per brand, so a brand holding a third of the catalogue
    is still pre-aggregated on the map side and never forms a hot partition.
    """
    counts = (classify_trend(perfumes).withColumn("brand_key", norm_key("brand"))
              .groupBy("brand_key", "trend_category").agg(F.count(F.lit(1)).alias("product_count")))
    brand_total = F.sum("product_count").over(Window.partitionBy("brand_key"))
    return counts.withColumn("share", F.col("product_count") / brand_total)


REGIONAL_KEYWORD = r"^(.+?) perfume (.+)$"


def regional_keyword_demand(trends: DataFrame) -> DataFrame:
    """Search demand by region, from keywords shaped '<term> perfume <region>' (e.g. 'fig perfume dubai').

    Keywords are compared trimmed and lower-cased. Per region: keyword rows,
    distinct keywords, mean demand and mean growth (NaN as missing), and the
    keyword with the highest demand (ties by keyword).
    """
    key = norm_key("keyword_term")
    regional = (trends.where(key.rlike(REGIONAL_KEYWORD))
                .select(key.alias("keyword_key"), F.regexp_extract(key, REGIONAL_KEYWORD, 2).alias("region"),
                        nan_to_null("mean_demand").alias("mean_demand"), nan_to_null("growth_rate").alias("growth_rate")))
    return (regional.groupBy("region")
            .agg(F.count(F.lit(1)).alias("keyword_rows"), F.count_distinct("keyword_key").alias("keyword_count"),
                 F.avg("mean_demand").alias("avg_demand"), F.avg("growth_rate").alias("avg_growth"),
                 F.min(F.struct(F.when(F.col("mean_demand").isNull(), 1).otherwise(0).alias("missing"),
                                (-F.col("mean_demand")).alias("neg_demand"), F.col("keyword_key"))).alias("top"))
            .select("region", "keyword_rows", "keyword_count", "avg_demand", "avg_growth",
                    F.col("top.keyword_key").alias("top_keyword")))


def category_refresh_report(refreshed: DataFrame) -> DataFrame:
    """Per trend category: products, those with a new rating, and the mean rating before and after."""
    return (classify_trend(refreshed).groupBy("trend_category")
            .agg(F.count("*").alias("product_count"), F.count("refreshed_at").alias("refreshed_count"),
                 F.avg("previous_rating").alias("rating_before"), F.avg("rating_value").alias("rating_after")))


def category_shift_by_year(perfumes: DataFrame) -> DataFrame:
    """Per release year and trend category: products, their share of the year, and its change on the year before.

    A category absent from the year before had a share of 0 there; without any product in
    that year the change is NULL.
    """
    counts = (classify_trend(perfumes).where(F.col("release_year").isNotNull())
              .groupBy("release_year", "trend_category").agg(F.count(F.lit(1)).alias("product_count")))
    totals = counts.groupBy("release_year").agg(F.sum("product_count").alias("total"))
    before = Window.partitionBy("trend_category").orderBy("release_year").rangeBetween(-1, -1)
    share = F.col("product_count") / F.col("total")
    return (counts.withColumn("count_before", F.coalesce(F.max("product_count").over(before), F.lit(0)))
            .join(totals, "release_year")
            .join(totals.select((F.col("release_year") + 1).alias("release_year"), F.col("total").alias("total_before")),
                  "release_year", "left")
            .select("release_year", "trend_category", "product_count", share.alias("share"),
                    (share - F.col("count_before") / F.col("total_before")).alias("share_change")))
