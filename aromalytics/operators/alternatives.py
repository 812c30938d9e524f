"""Competing products: the most similar accords among other brands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import norm_key
from ..sources.sinks import stable_copy

# Up to this many accords, a product is found by every combination of them; 10 give 1,023 combinations.
MOST_COMBINED = 10
BY_VOTES = (F.desc_nulls_last, "rating_count"), (F.asc, "product_id")


def accords() -> Column:
    """Those of an ``accord_set``, the text that stands for them wherever rows are shuffled."""
    return F.split("accord_set", ",")


def as_rival() -> Column:
    return F.struct("product_id", "brand_key", "rating_count", accords().alias("accords")).alias("rival")


def shared_accords() -> Column:
    """Those that a set's ``own`` accords and a ``rival`` have in common."""
    return F.array_intersect("own", "rival.accords")


def similarity() -> Column:
    """Of ``own`` accords and a ``rival`` that share ``common`` ones."""
    return F.col("common") / (F.size("own") + F.size("rival.accords") - F.col("common"))


def combinations(accords: Column) -> Column:
    """Every non-empty selection from a sorted array of accords, as text."""
    grown = F.aggregate(accords, F.array(F.lit("")), lambda found, accord: F.concat(
        found, F.transform(found, lambda chosen: F.concat(chosen, accord, F.lit(",")))))
    return F.filter(grown, lambda chosen: chosen != "")


def leading(rows: DataFrame, group: str, k: int, *first: tuple) -> DataFrame:
    """Of every group, 2k rows that hold the first k rows of other brands, whichever brand asks.

    At most k rows of one brand are kept, so that k rows remain when any brand is left out.
    """
    order = [direction(column) for direction, column in (*first, *BY_VOTES)]
    of_brand, of_all = (Window.partitionBy(*keys).orderBy(*order) for keys in ((group, "brand_key"), (group,)))
    return (rows.withColumn("brand_place", F.row_number().over(of_brand)).where(F.col("brand_place") <= k)
            .withColumn("place", F.row_number().over(of_all)).where(F.col("place") <= 2 * k))


def rival_lists(rivals: DataFrame, k: int) -> DataFrame:
    """Per combination of accords: its leading products, their fewest accords, and a product that stands for sure success.

    The first products of ``k + 1`` brands leave ``k`` rivals, whichever brand asks, and so does a full list. ``sure``
    is the last of them: whoever ranks below it can't be chosen. It is NULL for shorter lists and where a product is
    listed twice.
    """
    # Spark packs products into few tasks by their size before they are multiplied, and the combinations are sorted
    tasks = int(rivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rivals.repartition(tasks, "accord_set", "n_accords").withColumn("chosen", F.explode(combinations(accords())))
    index = leading(spread, "chosen", k, (F.asc, "n_accords"))
    standing = F.struct("place", "n_accords", "rating_count")
    firsts = F.array_sort(F.collect_list(F.when(F.col("brand_place") == 1, standing)))
    last = F.when(F.count("*") == 2 * k, F.max(standing))
    lists = index.groupBy("chosen").agg(F.collect_list(as_rival()).alias("rivals"), F.min("n_accords").alias("fewest"),
                                        F.coalesce(F.get(firsts, F.lit(k)), last).alias("sure"))
    once = F.size(F.array_distinct("rivals.product_id")) == F.size("rivals")
    return lists.withColumn("sure", F.when(once, F.col("sure")))


def listed_pairs(sets: DataFrame, lists: DataFrame) -> DataFrame:
    """Each set of accords with its rivals from ``lists`` that can be among the best, every rival once.

    A rival listed for some accords is also listed for all accords that it shares with the set, and is taken
    from that list alone.
    """
    # joins are merged, since Spark's size estimates leave out the many combinations of a product: it would
    # send large tables to every executor
    asked = sets.withColumn("chosen", F.explode(combinations(accords())))
    common = F.size(F.split("chosen", ",")) - 1
    sharing = lambda n: common / (F.col("n_accords") + F.col(n) - common)  # similarity to a rival with n accords
    least = (asked.join(lists.where("sure IS NOT NULL").select("chosen", "sure").hint("merge"), "chosen").groupBy("accord_set")
             .agg(F.max(F.struct(sharing("sure.n_accords").alias("similarity"), "sure.rating_count")).alias("least")))
    enough = lambda found: F.col("least").isNull() | (found >= F.col("least.similarity"))
    return (sets.join(least.hint("merge"), "accord_set", "left").withColumn("chosen", F.explode(combinations(accords())))
            .where(enough(common / F.col("n_accords")))  # no rival has fewer accords than are shared
            .join(lists.drop("sure").hint("merge"), "chosen").where(enough(sharing("fewest")))
            .withColumn("own", accords()).select("accord_set", "least", "own", common.alias("common"), F.explode("rivals").alias("rival"))
            .where((F.size(shared_accords()) == F.col("common"))
                   & (F.col("least").isNull() | (F.struct(similarity(), "rival.rating_count") >= F.col("least")))))


def compared_pairs(sets: DataFrame, rivals: DataFrame, many: Column) -> DataFrame:
    """Each set of accords with every rival that shares an accord, where ``many`` holds for one of the two."""
    asking = sets.select("accord_set", accords().alias("own"), many.alias("many"), F.explode(accords()).alias("accord"))
    offered = rivals.select(as_rival(), many.alias("many_too"), F.explode(accords()).alias("accord"))
    compare = lambda side, other: side.join(other.hint("merge"), "accord").select("accord_set", "own", "rival", "accord")
    return (compare(asking.where("many"), offered).unionByName(compare(asking.where("not many"), offered.where("many_too")))
            .where(F.col("accord") == F.array_min(shared_accords())).withColumn("common", F.size(shared_accords())))


def product_alternatives(perfumes: DataFrame, k: int = 5, most_combined: int = MOST_COMBINED) -> DataFrame:
    """Per product, the ``k`` products of other brands whose accords are most similar.

    Similarity is the share of common accords among all accords of the two. Ties go to more
    votes, then to the smaller id. Products without brand or accords take no part.

    Products are never compared in pairs. Those with equal accords are searched for once, and a
    combination of accords keeps only its leading products, the ones with the fewest other
    accords first: whoever shares just this combination with a product and is not among them
    has at least ``k`` better rivals. Combinations too small to yield one of the ``k`` best are
    left out before their products are looked at. Products with more than ``most_combined`` accords, which
    have too many combinations, are compared with all that share an accord.
    """
    listed_accords = F.array_distinct(F.filter(F.transform(F.split("main_accords", ","), norm_key), lambda a: a != ""))
    products = (perfumes.select("product_id", norm_key("brand").alias("brand_key"), "rating_count",
                                F.array_join(F.array_sort(listed_accords), ",").alias("accord_set"))
                .where(F.col("brand_key").isNotNull() & (F.col("accord_set") != "")))
    rivals = leading(products, "accord_set", k).drop("brand_place", "place").withColumn("n_accords", F.size(accords()))
    sets = rivals.select("accord_set", "n_accords").distinct()
    few = F.col("n_accords") <= most_combined
    scored = lambda pairs: pairs.select("accord_set", similarity().alias("similarity"), "rival.product_id", "rival.brand_key", "rival.rating_count")
    closest = lambda rows: leading(rows.dropDuplicates(["accord_set", "product_id"]), "accord_set", k, (F.desc, "similarity"))
    listed = scored(listed_pairs(sets.where(few), stable_copy(rival_lists(rivals.where(few), k))))
    compared = closest(scored(compared_pairs(sets, rivals, ~few)))

    # combinations and places bound the candidates of a set of accords, so that they can meet in one task
    candidates = listed.unionByName(compared.select(*listed.columns)).repartition("accord_set")
    best = (closest(candidates).groupBy("accord_set")
            .agg(F.array_sort(F.collect_list(F.struct("place", "product_id", "brand_key", "similarity"))).alias("best")))
    others = F.slice(F.filter("best", lambda b: b["brand_key"] != F.col("brand_key")), 1, k)
    return (products.select("product_id", "brand_key", "accord_set").join(best.hint("merge"), "accord_set")
            .select("product_id", F.posexplode(others).alias("at", "other"))
            .select("product_id", (F.col("at") + 1).alias("rank"), F.col("other.product_id").alias("alternative_id"),
                    F.col("other.similarity").alias("similarity")))
