"""Catalogue lookups, cleaning and profiling.

Lookups ("first product with this name / category") are built as aggregations
with ``min_by(struct(...), product_id)``: Spark combines them partially on each
partition, so a hot name or category never gathers its raw rows in one task,
unlike a ``row_number()`` window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import nan_to_null, norm_key, normalize_rating, strip_outer
from .market import classify_trend, list_trends

CATALOG_COLUMNS = ["product_id", "brand", "perfume_name", "rating_value", "rating_count", "main_accords",
                   "longevity", "gender", "release_year", "url"]
PAGE_ITEM_COLUMNS = ["product_id", "brand", "perfume_name", "rating_value"]
MAX_PAGE_SIZE = 100


def _first_by_product_id(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the listed columns of the row with the lowest product_id."""
    others = [c for c in columns if c != "product_id"]
    best = F.min_by(F.struct("product_id", *others), "product_id").alias("best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"best.{c}").alias(c) for c in ["product_id"] + others])


def list_products(perfumes: DataFrame, brand: str | None = None, fold_accents: bool = False) -> DataFrame:
    """Products with brand, name and rating; one brand only when ``brand`` is non-empty.

    The brand comparison ignores case only (no trimming); with
    ``fold_accents`` it also ignores accents ('Hermès' equals 'hermes') through
    the UNICODE_CI_AI collation, at the cost of a string comparison that
    cannot be pushed into the scan.
    """
    rows = perfumes
    if brand and fold_accents:
        rows = rows.where(F.collate(F.col("brand"), "UNICODE_CI_AI") == F.collate(F.lit(brand), "UNICODE_CI_AI"))
    elif brand:
        rows = rows.where(F.lower("brand") == F.lower(F.lit(brand)))
    return rows.select("product_id", "brand", "perfume_name", nan_to_null("rating_value").alias("rating_value"))


def valid_page(page: int, limit: int) -> None:
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer >= 1, got {page!r}")
    if not isinstance(limit, int) or not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be an integer between 1 and {MAX_PAGE_SIZE}, got {limit!r}")


def paginate(df: DataFrame, page: int = 1, limit: int = 10, order_by: str = "product_id") -> DataFrame:
    """Rows ``(page-1)*limit`` .. ``page*limit - 1`` in ``order_by`` order.

    Page must be at least 1 and limit between 1 and 100. Sort, offset and limit
    plan as one top-k, so each partition keeps at most ``page * limit`` rows.
    """
    valid_page(page, limit)
    return df.orderBy(order_by).offset((page - 1) * limit).limit(limit)


def paginate_after(df: DataFrame, after: int | None, limit: int = 10, key: str = "product_id") -> DataFrame:
    """The ``limit`` rows following key ``after`` (keyset paging), in key order.

    For deep pages and bulk export: the ``key > after`` filter reaches the
    Parquet scan, and each partition keeps only ``limit`` rows, however deep
    the page. Pass the last key of one page to get the next; None starts.
    """
    if not isinstance(limit, int) or limit < 1:
        raise ValueError(f"limit must be a positive integer, got {limit!r}")
    rows = df if after is None else df.where(F.col(key) > F.lit(after))
    return rows.orderBy(key).limit(limit)


def page_envelope(rows: DataFrame, page: int, limit: int, order_key: str = "product_id") -> DataFrame:
    """Exactly one row: page, limit, count of rows on the page and the rows in order.

    ``count`` is the page's size, not the total; an empty page gives count 0.
    """
    items = F.struct(*[F.col(c) for c in rows.columns])
    ordered = F.transform(F.sort_array(F.collect_list(F.struct(F.col(order_key).alias("_k"), items.alias("_v")))),
                          lambda e: e["_v"])
    return rows.agg(F.count(F.lit(1)).cast("int").alias("count"), ordered.alias("data")).select(
        F.lit(page).cast("int").alias("page"), F.lit(limit).cast("int").alias("limit"), "count", "data")


def list_products_page(perfumes: DataFrame, page: int = 1, limit: int = 10, brand: str | None = None) -> DataFrame:
    """The product list endpoint: one envelope row holding the requested page."""
    rows = paginate(list_products(perfumes, brand), page, limit, "product_id")
    return page_envelope(rows.select(*PAGE_ITEM_COLUMNS), page, limit)


def product_detail(perfumes: DataFrame) -> DataFrame:
    """Name lookup table: per lower-cased name, all columns of its lowest-id product."""
    named = (perfumes.where(F.col("perfume_name").isNotNull())
             .withColumn("name_key", F.lower("perfume_name"))
             .withColumn("rating_value", nan_to_null("rating_value")))
    return _first_by_product_id(named, "name_key", CATALOG_COLUMNS)


def lookup_product(details: DataFrame, name: str) -> DataFrame:
    """One name lookup (case-insensitive); empty when the name is unknown."""
    return details.where(F.col("name_key") == F.lower(F.lit(name)))


def trend_detail(perfumes: DataFrame) -> DataFrame:
    """Category lookup table: per trend category, its lowest-id product."""
    classified = classify_trend(perfumes).withColumn("rating_value", nan_to_null("rating_value"))
    return _first_by_product_id(classified, "trend_category",
                                ["product_id", "brand", "perfume_name", "rating_value", "main_accords"])


def lookup_trend(details: DataFrame, category: str) -> DataFrame:
    """One category lookup, ignoring case; empty when the category is unknown."""
    return details.where(F.col("trend_category") == F.lower(F.lit(category)))


def to_json_records(df: DataFrame, keep: list[str] | None = None, column: str = "record") -> DataFrame:
    """Each row as one JSON object (explicit nulls for missing values) in ``column``.

    Columns in ``keep`` stay alongside the record, outside it.
    """
    keep = keep or []
    fields = [F.col(c) for c in df.columns if c not in keep]
    return df.select(*keep, F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias(column))


def trend_records(perfumes: DataFrame) -> DataFrame:
    """Trend-view rows as JSON objects with explicit nulls, keyed by product id.

    The record keys follow the serving format: brand, perfume_name,
    rating_value, 'Main Accords' and Trend_Category.
    """
    view = list_trends(perfumes).select(
        "product_id", "brand", "perfume_name", "rating_value", F.col("main_accords").alias("Main Accords"),
        F.col("trend_category").alias("Trend_Category"))
    return to_json_records(view, keep=["product_id"])


def deduplicate_products(perfumes: DataFrame) -> DataFrame:
    """Cleaned catalogue: one row per repeated listing group, ratings on one 0-5 scale.

    Rows whose brand and name (both non-NULL) are equal after trimming and
    lower-casing form a group; others stand alone. The kept row has the most
    votes (NULL lowest), then the lowest product_id; ``duplicate_count`` is the
    group size.
    """
    grouped = perfumes.withColumn(
        "group_key",
        F.when(F.col("brand").isNotNull() & F.col("perfume_name").isNotNull(),
               F.to_json(F.array(norm_key("brand"), norm_key("perfume_name"))))
        .otherwise(F.concat(F.lit("#"), F.col("product_id").cast("string"))))
    others = [c for c in CATALOG_COLUMNS if c != "product_id"]
    rank = F.struct(F.col("rating_count").isNotNull().alias("has_votes"), F.col("rating_count").alias("votes"),
                    (-F.col("product_id")).alias("neg_id"))
    best = F.max_by(F.struct("product_id", *others), rank).alias("best")
    kept = grouped.groupBy("group_key").agg(best, F.count(F.lit(1)).alias("duplicate_count"))
    return kept.select(*[F.col(f"best.{c}").alias(c) for c in CATALOG_COLUMNS], "duplicate_count").withColumn(
        "rating_value", normalize_rating("rating_value"))


def catalog_quality_report(perfumes: DataFrame) -> DataFrame:
    """Per column: rows, missing values (NULL, NaN, blank text) and distinct present values.

    The table is unpivoted to (column, value) once; values are counted per pair
    with a map-side partial aggregate and then summed per column, so a single
    scan and one shuffle serve all ten columns.
    """
    cells = []
    for field in perfumes.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            missing = c.isNull() | (strip_outer(c) == "")
            text = c
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = c.isNull() | F.isnan(c)
            text = F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")  # -0.0 and 0.0 are one value
        else:
            missing = c.isNull()
            text = c.cast("string")
        cells.append(F.struct(F.lit(field.name).alias("column_name"),
                              F.when(~missing, text).alias("value")))
    long = perfumes.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = (per_value.groupBy("column_name")
               .agg(F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing_count"),
                    F.count("value").alias("distinct_count")))
    # every column has its row, also when the table is empty
    names = perfumes.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, perfumes.columns))).alias("column_name"))
    return names.join(counted, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "missing_count", "distinct_count")])


def brand_name_variants(perfumes: DataFrame) -> DataFrame:
    """Per brand key (trimmed, lower-cased): canonical spelling, variants and products.

    The canonical spelling is the one most rows use, ties to the smallest in
    binary order.
    """
    spellings = (perfumes.where(F.col("brand").isNotNull())
                 .groupBy(norm_key("brand").alias("brand_key"), F.col("brand"))
                 .agg(F.count(F.lit(1)).alias("n")))
    return (spellings.groupBy("brand_key")
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("brand"))).alias("top"),
                 F.count(F.lit(1)).alias("variant_count"), F.sum("n").alias("product_count"))
            .select("brand_key", F.col("top.brand").alias("canonical_brand"), "variant_count",
                    F.col("product_count").cast("bigint")))
