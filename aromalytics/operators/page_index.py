"""A stored index of the product list's pages, so that any page is served by its number.

A page deep in the list otherwise costs a sort of all products before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stable_copy
from .catalog import list_products, page_envelope, valid_page


def catalog_page_index(perfumes: DataFrame, limit: int = 10) -> DataFrame:
    """(brand_filter, page, first_product_id, last_product_id, product_count) of every page of every list.

    There is one list of all products (brand_filter NULL) and one per brand in lower case, each in the order of
    product_id. All lists are sorted together, in ranges of rows: a row's place is its place in its range plus
    the list's rows in earlier ranges. So no task holds a whole list, not even that of all products.
    """
    brand = F.lower("brand")
    lists = F.when(F.col("brand") != "", F.array(F.lit(None).cast("string"), brand)).otherwise(F.array(F.lit(None).cast("string")))
    rows = perfumes.select("product_id", F.explode(lists).alias("brand_filter"))
    ranges = stable_copy(rows.repartitionByRange("brand_filter", "product_id").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("brand_filter").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy("brand_filter", "range").agg(F.count("*").alias("rows"))
              .select(F.col("brand_filter").alias("list"), F.col("range").alias("list_range"),
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("range", "brand_filter").orderBy("product_id")) - 1
    placed = ranges.withColumn("place", place)
    same_list = (placed["range"] == before["list_range"]) & placed["brand_filter"].eqNullSafe(before["list"])
    page = F.floor((F.col("place") + F.col("before")) / limit) + 1
    return (placed.join(before, same_list).groupBy("brand_filter", page.alias("page"))
            .agg(F.min("product_id").alias("first_product_id"), F.max("product_id").alias("last_product_id"),
                 F.count("*").cast("int").alias("product_count")))


def indexed_page(perfumes: DataFrame, index: DataFrame, page: int, limit: int = 10, brand: str | None = None) -> DataFrame:
    """The page of ``list_products_page`` by its number, through ``index``, which was built with the same ``limit``.

    Only the page's range of product ids is read: the condition reaches the scan, which skips all other
    files and row groups of a catalogue sorted by product_id.
    """
    valid_page(page, limit)
    own = F.col("brand_filter").isNull() if not brand else F.col("brand_filter") == F.lower(F.lit(brand))
    found = index.where(own & (F.col("page") == page)).select("first_product_id", "last_product_id").first()
    rows = list_products(perfumes, brand)
    return page_envelope(rows.where(F.col("product_id").between(*found) if found else F.lit(False)), page, limit)
