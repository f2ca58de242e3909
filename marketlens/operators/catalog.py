"""Catalog analyses: category performance, rankings, weekly trends and baskets.

Categories are translated to English by exact byte match of
``product_category_name`` after a missing name becomes 'unknown'.  The join to
the translation table is inner, so untranslated, 'unknown', upper-case and
space-padded names drop out, as they do in the established reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import (
    CANCELED_STATUS,
    PURCHASED,
    exact_mean,
    is_delivered,
    ratio,
    sunday_week_label,
    valid_timeline,
)
from marketlens.operators.cleaning import impute_category
from marketlens.session import checkpoint_root

MONEY_SUM = "decimal(22,2)"
#: Column of order lines that hold their English categories.
CATEGORIES = "_categories"


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """``(product_id, category)`` for every product with an English category.

    The translation table has one row per source category and does not grow
    with the orders; the planner broadcasts it when its file statistics stay
    under ``spark.sql.autoBroadcastJoinThreshold`` and sort-merge joins it
    otherwise.
    """
    names = translation.select(
        "product_category_name", F.col("product_category_name_english").alias("category"))
    return (impute_category(products).select("product_id", "product_category_name")
            .join(names, "product_category_name")
            .select("product_id", "category"))


def attach_categories(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """``items`` with the English categories of each in an array, which :func:`join_categories` reads instead of joining again."""
    named = product_categories(products, translation).groupBy("product_id").agg(F.collect_list("category").alias(CATEGORIES))
    return items.join(named, "product_id", "left")


def product_key(items: DataFrame) -> list[str]:
    """The columns of ``items`` that tell products apart and that :func:`join_categories` needs."""
    return ["product_id", CATEGORIES] if CATEGORIES in items.columns else ["product_id"]


def join_categories(rows: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Inner join of ``rows`` with the English ``category`` of their products, by :func:`product_key`."""
    if CATEGORIES in rows.columns:
        return rows.select("*", F.explode(CATEGORIES).alias("category")).drop(CATEGORIES)
    return rows.join(product_categories(products, translation), "product_id")


def valid_order_lines(orders: DataFrame, items: DataFrame, delivered_only: bool = False) -> DataFrame:
    """Order lines whose order is valid (and delivered, if asked), with status and purchase time."""
    keep = valid_timeline() & is_delivered() if delivered_only else valid_timeline()
    return items.join(orders.where(keep).select("order_id", "order_status", PURCHASED), "order_id")


def category_performance(orders: DataFrame, items: DataFrame, products: DataFrame,
                         reviews: DataFrame, translation: DataFrame,
                         volume_over: int = 50) -> DataFrame:
    """Orders, revenue, review score and cancellation rate per English category.

    Each line is paired with each review of its order, so two reviews double a
    line and unreviewed orders vanish; ``cancellation_rate`` divides canceled
    rows by distinct orders and can exceed 1.  Lines are first aggregated per
    (order, product), then per (category, order), so the distinct order count
    needs no DISTINCT aggregate.
    """
    per_order_product = (valid_order_lines(orders, items)
                         .groupBy("order_id", *product_key(items), "order_status")
                         .agg(F.count(F.lit(1)).alias("_lines"), F.sum("price").alias("_price")))
    per_order_reviews = (reviews.groupBy("order_id")
                         .agg(F.count(F.lit(1)).alias("_reviews"),
                              F.sum("review_score").alias("_score"),
                              F.count("review_score").alias("_n_score")))
    rows = join_categories(per_order_product, products, translation).join(per_order_reviews, "order_id")
    canceled = F.when(F.col("order_status") == CANCELED_STATUS, F.col("_lines") * F.col("_reviews"))
    per_category_order = (rows.groupBy("category", "order_id")
                          .agg(F.sum(F.col("_price") * F.col("_reviews")).alias("_revenue"),
                               F.sum(F.col("_score") * F.col("_lines")).alias("_score"),
                               F.sum(F.col("_n_score") * F.col("_lines")).alias("_n_score"),
                               F.coalesce(F.sum(canceled), F.lit(0)).alias("_canceled")))
    totals = (per_category_order.groupBy("category")
              .agg(F.count(F.lit(1)).alias("total_orders"),
                   F.sum("_revenue").cast(MONEY_SUM).alias("total_revenue"),
                   F.sum("_score").alias("_score"), F.sum("_n_score").alias("_n_score"),
                   F.sum("_canceled").alias("_canceled")))
    c = F.col
    return (totals.where(c("total_orders") > volume_over)
            .select("category", "total_orders", "total_revenue",
                    exact_mean(c("_score"), c("_n_score")).alias("avg_review_score"),
                    ratio(c("_canceled"), c("total_orders")).alias("cancellation_rate")))


def category_leaderboard(performance: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` best and ``top_n`` worst categories by revenue, then review score.

    With fewer than 2 * ``top_n`` categories a category can appear in both
    lists.  Both lists come from one pass over ``performance``; missing figures rank lowest.
    """
    # A sign turns the ascending order of the worst into the descending one of the best.
    sign = F.when(F.col("performance_type") == "Best Performing", -1).otherwise(1)
    ranked = [sign * key for c in ("total_revenue", "avg_review_score") for key in (F.col(c).isNotNull().cast("int"), F.col(c))]
    place = F.row_number().over(Window.partitionBy("performance_type").orderBy(*ranked, "category"))
    return (performance.withColumn("performance_type", F.explode(F.array(F.lit("Best Performing"), F.lit("Worst Performing"))))
            .withColumn("_place", place).where(F.col("_place") <= top_n)
            .orderBy("performance_type", "_place").limit(2 * top_n).drop("_place"))


def top_categories(items: DataFrame, products: DataFrame, translation: DataFrame,
                   top_n: int = 5) -> DataFrame:
    """The ``top_n`` English categories by item revenue over all lines, any status.

    Lines are summed per product before the product lookup, so a hot product
    is reduced map-side and the join sees one row per product.
    """
    per_product = items.groupBy("product_id").agg(F.sum("price").alias("_revenue"))
    return (per_product.join(product_categories(products, translation), "product_id")
            .groupBy("category")
            .agg(F.sum("_revenue").cast(MONEY_SUM).alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col("category").asc())
            .limit(top_n))


def weekly_category_revenue(orders: DataFrame, items: DataFrame, products: DataFrame,
                            translation: DataFrame, top_n: int = 5,
                            categories: DataFrame | None = None) -> DataFrame:
    """Weekly item revenue of valid delivered orders in the top categories.

    The top categories are chosen over all lines regardless of status
    (:func:`top_categories`); their list holds at most ``top_n`` rows and is
    broadcast.  ``sales_week`` is the Sunday-start week label; a NULL purchase
    time gives a NULL week.  Pass ``categories`` to track another list.
    """
    chosen = categories if categories is not None else top_categories(items, products, translation, top_n)
    tracked = (product_categories(products, translation)
               .join(F.broadcast(chosen.select("category")), "category", "left_semi"))
    lines = valid_order_lines(orders, items, delivered_only=True)
    per_product_week = (lines.groupBy("product_id", sunday_week_label(PURCHASED).alias("sales_week"))
                        .agg(F.sum("price").alias("_revenue")))
    return (per_product_week.join(tracked, "product_id")
            .groupBy("category", "sales_week")
            .agg(F.sum("_revenue").cast(MONEY_SUM).alias("weekly_revenue")))


def category_lifecycle(weekly: DataFrame, window_rows: int = 4) -> DataFrame:
    """Weekly revenue with a trailing moving average over ``window_rows`` rows.

    The window counts rows of the category, not calendar weeks, so weeks
    without sales are skipped.  Partitioned by category, the window sees one
    category's weeks at a time.
    """
    w = (Window.partitionBy("category").orderBy(F.col("sales_week").asc_nulls_first())
         .rowsBetween(-(window_rows - 1), 0))
    return (weekly.select("sales_week", "category", "weekly_revenue",
                          exact_mean(F.sum("weekly_revenue").over(w), F.count("weekly_revenue").over(w))
                          .alias("four_week_moving_avg"))
            .orderBy(F.col("category").asc(), F.col("sales_week").asc_nulls_first()))


def category_lifecycle_phases(lifecycle: DataFrame, lookback_rows: int = 4,
                              threshold: float = 0.10) -> DataFrame:
    """Label each week of each tracked category as growth, maturity or decline.

    The trend compares the moving average with its value ``lookback_rows``
    rows earlier: a rise of more than ``threshold`` (10%) is 'growth', a fall of
    more than ``threshold`` is 'decline', anything between is 'maturity'.  The
    first weeks of a category, with no earlier value, are 'introduction'.
    """
    w = Window.partitionBy("category").orderBy(F.col("sales_week").asc_nulls_first())
    earlier = F.lag("four_week_moving_avg", lookback_rows).over(w)
    change = ratio(F.col("four_week_moving_avg") - F.col("_earlier"), F.col("_earlier"))
    return (lifecycle.withColumn("_earlier", earlier)
            .withColumn("trend_change", change)
            .withColumn("phase",
                        F.when(F.col("_earlier").isNull(), "introduction")
                        .when(F.col("trend_change") > threshold, "growth")
                        .when(F.col("trend_change") < -threshold, "decline")
                        .otherwise("maturity"))
            .drop("_earlier")
            .orderBy(F.col("category").asc(), F.col("sales_week").asc_nulls_first()))


def product_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of lines with different products in one valid order, any status.

    ``product_a < product_b`` in byte order; m lines of one product and n of
    another give m x n rows.  The self-join is an equi-join on ``order_id``
    with a range condition, so each order's lines meet only each other and the
    output per order is bounded by its own line count.
    """
    lines = items.join(orders.where(valid_timeline()).select("order_id"), "order_id", "left_semi")
    a = lines.select("order_id", F.col("product_id").alias("product_a"))
    b = lines.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
            .select("product_a", "product_b", "order_id"))


def basket_category_pairs(orders: DataFrame, items: DataFrame, products: DataFrame,
                          translation: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` category pairs most often bought together in one order.

    Counts the rows of :func:`product_pairs` per (category of product_a,
    category of product_b).  Lines are first counted per (order, product);
    pairing those weighted rows and summing m x n gives the same counts on a
    much smaller join.  (X, Y), (Y, X) and (X, X) stay separate groups.
    """
    counted = (items.join(orders.where(valid_timeline()).select("order_id"), "order_id", "left_semi")
               .groupBy("order_id", *product_key(items)).agg(F.count(F.lit(1)).alias("_n")))
    lines = join_categories(counted, products, translation)
    a = lines.select("order_id", F.col("product_id").alias("_pa"), F.col("category").alias("category_a"),
                     F.col("_n").alias("_na"))
    b = lines.select("order_id", F.col("product_id").alias("_pb"), F.col("category").alias("category_b"),
                     F.col("_n").alias("_nb"))
    return (a.join(b, "order_id").where(F.col("_pa") < F.col("_pb"))
            .groupBy("category_a", "category_b")
            .agg(F.sum(F.col("_na") * F.col("_nb")).alias("pair_frequency"))
            .orderBy(F.col("pair_frequency").desc(), F.col("category_a").asc(), F.col("category_b").asc())
            .limit(top_n))


def order_categories(orders: DataFrame, items: DataFrame, products: DataFrame,
                     translation: DataFrame) -> DataFrame:
    """Distinct ``(order_id, category)`` of valid orders, any status."""
    per_product = (items.join(orders.where(valid_timeline()).select("order_id"), "order_id", "left_semi")
                   .select("order_id", "product_id").distinct())
    return (per_product.join(product_categories(products, translation), "product_id")
            .select("order_id", "category").distinct())


def association_lift(both: Column, x: Column, y: Column, n: Column) -> Column:
    """How much more often two categories meet than by chance; as doubles, which large counts don't overflow."""
    return ratio(both.cast("double") * n, x.cast("double") * y.cast("double"))


def category_pair_association(orders: DataFrame, items: DataFrame, products: DataFrame,
                              translation: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of categories bought in one order.

    Baskets are reduced to distinct categories per order before pairing, so
    the pairs per order are bounded by the categories it spans.
    """
    checkpoint_root(orders.sparkSession)
    baskets = order_categories(orders, items, products, translation).checkpoint()
    n_orders = baskets.select(F.count_distinct("order_id")).first()[0]
    per_category = baskets.groupBy("category").agg(F.count(F.lit(1)).alias("_orders"))
    x = baskets.select("order_id", F.col("category").alias("category_x"))
    y = baskets.select("order_id", F.col("category").alias("category_y"))
    both = (x.join(y, "order_id").where(F.col("category_x") < F.col("category_y"))
            .groupBy("category_x", "category_y").agg(F.count(F.lit(1)).alias("orders_both")))
    cx = per_category.select(F.col("category").alias("category_x"), F.col("_orders").alias("orders_x"))
    cy = per_category.select(F.col("category").alias("category_y"), F.col("_orders").alias("orders_y"))
    n = F.lit(n_orders).cast("double")
    c = F.col
    return (both.join(cx, "category_x").join(cy, "category_y")
            .select("category_x", "category_y", "orders_both", "orders_x", "orders_y",
                    ratio(c("orders_both"), n).alias("support"),
                    ratio(c("orders_both"), c("orders_x")).alias("confidence_x_to_y"),
                    association_lift(c("orders_both"), c("orders_x"), c("orders_y"), n).alias("lift")))


def frequent_category_sets(orders: DataFrame, items: DataFrame, products: DataFrame,
                           translation: DataFrame, min_orders: int = 20) -> DataFrame:
    """Every set of categories contained in at least ``min_orders`` baskets, of any size.

    Uses Spark's parallel FP-growth, which is exact for a given minimum count.
    The minimum support passed to it is placed half an order below
    ``min_orders`` so that rounding of the fraction cannot change the count.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = (order_categories(orders, items, products, translation)
               .groupBy("order_id").agg(F.collect_set("category").alias("items")))
    n = baskets.count()
    schema = "itemset array<string>, set_size int, orders bigint"
    if n == 0 or min_orders > n:
        return orders.sparkSession.createDataFrame([], schema)
    support = max(min_orders - 0.5, 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets)
    return (model.freqItemsets
            .where(F.col("freq") >= min_orders)
            .select(F.array_sort("items").alias("itemset"),
                    F.size("items").cast("int").alias("set_size"),
                    F.col("freq").cast("long").alias("orders")))


def category_review_distribution(orders: DataFrame, items: DataFrame, products: DataFrame,
                                 translation: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews at each score for each English category, with the score's share.

    A review counts once in every category its order spans; ``reviews`` counts
    distinct (review_id, order_id) pairs.
    """
    cats = order_categories(orders, items, products, translation)
    rated = (reviews.where(F.col("review_score").isNotNull())
             .select("review_id", "order_id", "review_score").distinct())
    counts = (rated.join(cats, "order_id")
              .groupBy("category", "review_score").agg(F.count(F.lit(1)).alias("reviews")))
    # One window partition per category over at most five scores.
    total = F.sum("reviews").over(Window.partitionBy("category"))
    return counts.select("category", "review_score", "reviews",
                         ratio(F.col("reviews"), total).alias("share"))


def seller_revenue_concentration(orders: DataFrame, items: DataFrame, products: DataFrame,
                                 translation: DataFrame, top_n: int = 3) -> DataFrame:
    """How much of each category's item revenue its largest sellers hold.

    Over the lines of valid delivered orders, per English category:
    ``total_revenue``, the number of ``sellers``, the largest seller
    (``top_seller_id``, ties to the smaller id) and its ``top_seller_share``,
    the share of the ``top_n`` largest sellers (``top_sellers_share``) and the
    Herfindahl-Hirschman index ``hhi`` (sum of squared percentage shares,
    10000 for a single seller).  Shares are NULL when a category earned
    nothing.

    Lines are summed per (product, seller) before the category lookup and per
    (category, seller) after it, so the hot seller is reduced map-side.  The
    top sellers come from a ``row_number`` filter, which Spark turns into a
    partial group limit before the shuffle: each map task sends at most
    ``top_n`` rows per category, however many sellers a category has.
    """
    lines = valid_order_lines(orders, items, delivered_only=True)
    per_product_seller = (lines.groupBy("product_id", "seller_id")
                          .agg(F.sum("price").alias("_revenue")))
    per_seller = (per_product_seller.join(product_categories(products, translation), "product_id")
                  .groupBy("category", "seller_id")
                  .agg(F.sum("_revenue").alias("_revenue")))
    revenue = F.col("_revenue")
    totals = (per_seller.groupBy("category")
              .agg(F.sum(revenue).cast(MONEY_SUM).alias("total_revenue"),
                   F.count(F.lit(1)).alias("sellers"),
                   F.sum(revenue.cast("double") * revenue.cast("double")).alias("_squares")))
    order = Window.partitionBy("category").orderBy(revenue.desc(), F.col("seller_id").asc())
    top = (per_seller.withColumn("_rank", F.row_number().over(order))
           .where(F.col("_rank") <= top_n)
           .groupBy("category")
           .agg(F.max(F.when(F.col("_rank") == 1, F.col("seller_id"))).alias("top_seller_id"),
                F.sum(F.when(F.col("_rank") == 1, revenue)).alias("_top1"),
                F.sum(revenue).alias("_top")))
    total = F.col("total_revenue")
    return (totals.join(top, "category")
            .select("category", "total_revenue", "sellers", "top_seller_id",
                    ratio(F.col("_top1"), total).alias("top_seller_share"),
                    ratio(F.col("_top"), total).alias("top_sellers_share"),
                    (F.lit(10000.0) * F.try_divide(F.col("_squares"),
                                                  total.cast("double") * total.cast("double")))
                    .alias("hhi"))
            .orderBy(F.col("top_seller_share").desc_nulls_last(), F.col("category").asc()))


def product_recommendations(orders: DataFrame, items: DataFrame, top_n: int = 5) -> DataFrame:
    """For every product, the ``top_n`` others most often bought in the same valid order.

    Ties go to the product in fewer orders, then to the smaller id.
    ``confidence`` is the share of the product's orders that hold the other one.
    Each pair is counted once and then read in both directions, and the rank
    filter keeps at most ``top_n`` rows per product before the shuffle.
    """
    baskets = (items.join(orders.where(valid_timeline()).select("order_id"), "order_id", "left_semi")
               .select("order_id", "product_id").distinct())
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    a = baskets.select("order_id", F.col("product_id").alias("_a"))
    b = baskets.select("order_id", F.col("product_id").alias("_b"))
    both = (a.join(b, "order_id").where(F.col("_a") < F.col("_b"))
            .groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("orders_both")))
    way = lambda x, y: F.struct(F.col(x).alias("product_id"), F.col(y).alias("recommended_product_id"))
    others = both.select("orders_both", F.inline(F.array(way("_a", "_b"), way("_b", "_a"))))
    rarity = counts.select(F.col("product_id").alias("recommended_product_id"), F.col("_orders").alias("_other_orders"))
    order = Window.partitionBy("product_id").orderBy(
        F.col("orders_both").desc(), F.col("_other_orders").asc(), F.col("recommended_product_id").asc())
    return (others.join(rarity, "recommended_product_id")
            .withColumn("position", F.row_number().over(order)).where(F.col("position") <= top_n)
            .join(counts, "product_id")
            .select("product_id", "position", "recommended_product_id", "orders_both",
                    ratio(F.col("orders_both"), F.col("_orders")).alias("confidence")))


def category_demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame,
                             weeks: int = 4, mean_weeks: int = 8) -> DataFrame:
    """Weekly item revenue per English category: the last ``weeks`` full weeks and a forecast of the next.

    The forecast is the mean of the ``mean_weeks`` full weeks before the
    forecast period; a week without sales counts as 0.  The last full weeks are
    forecast the same way from the weeks before them, so ``actual_revenue``
    beside ``forecast_revenue`` shows how far off the method is.  Weeks start on
    Sunday, and one is full if its Saturday isn't after the latest purchase.
    """
    latest = orders.where(valid_timeline()).agg(F.max(F.to_date(PURCHASED))).first()[0] or dt.date(1970, 1, 1)
    after = latest + dt.timedelta(days=1)
    last = after - dt.timedelta(days=after.isoweekday() % 7 + 7)
    starts = [last + dt.timedelta(weeks=i - weeks + 1) for i in range(2 * weeks)]
    sunday = F.date_sub(F.to_date(PURCHASED), F.dayofweek(PURCHASED) - 1)
    per_product = (valid_order_lines(orders, items).withColumn("_week", sunday).where(F.col("_week") <= F.lit(last))
                   .groupBy("product_id", "_week").agg(F.sum("price").alias("_revenue")))

    def revenue(first: dt.date, end: dt.date) -> Column:
        within = (F.col("_week") >= F.lit(first)) & (F.col("_week") < F.lit(end))
        return F.coalesce(F.sum(F.when(within, F.col("_revenue"))), F.lit(0)).cast(MONEY_SUM)

    means = [revenue(s - dt.timedelta(weeks=mean_weeks), s).cast("double") / mean_weeks for s in (starts[0], starts[weeks])]
    rows = [F.struct(F.lit(s).alias("week_start"),
                     (revenue(s, s + dt.timedelta(weeks=1)) if i < weeks else F.lit(None).cast(MONEY_SUM)).alias("actual_revenue"),
                     means[i // weeks].alias("forecast_revenue")) for i, s in enumerate(starts)]
    return (per_product.join(product_categories(products, translation), "product_id")
            .groupBy("category").agg(F.array(*rows).alias("_rows"))
            .select("category", F.inline("_rows")))


_VALID =("(o.order_purchase_timestamp < o.order_delivered_customer_date "
          "OR o.order_delivered_customer_date IS NULL)")

_CATS = """
  SELECT p.product_id, t.product_category_name_english AS category
  FROM products p JOIN product_category_name_translation t
    ON coalesce(p.product_category_name, 'unknown') = t.product_category_name
"""

CATEGORY_PERFORMANCE_SQL = f"""
SELECT pc.category,
       count(DISTINCT o.order_id) AS total_orders,
       sum(oi.price) AS total_revenue,
       sum(r.review_score)::DOUBLE / count(r.review_score) AS avg_review_score,
       (sum(CASE WHEN o.order_status = 'canceled' THEN 1 ELSE 0 END))::DOUBLE / count(DISTINCT o.order_id) AS cancellation_rate
FROM order_items oi
JOIN ({_CATS}) pc ON oi.product_id = pc.product_id
JOIN shop_orders o ON oi.order_id = o.order_id
JOIN order_reviews r ON o.order_id = r.order_id
WHERE {_VALID}
GROUP BY pc.category
HAVING count(DISTINCT o.order_id) > 50
"""

CATEGORY_LEADERBOARD_SQL = f"""
WITH cp AS ({CATEGORY_PERFORMANCE_SQL})
(SELECT *, 'Best Performing' AS performance_type FROM cp
 ORDER BY total_revenue DESC, avg_review_score DESC NULLS LAST, category LIMIT 10)
UNION ALL
(SELECT *, 'Worst Performing' AS performance_type FROM cp
 ORDER BY total_revenue ASC, avg_review_score ASC NULLS FIRST, category LIMIT 10)
"""

TOP_CATEGORIES_SQL = f"""
SELECT pc.category, sum(oi.price) AS total_revenue
FROM order_items oi JOIN ({_CATS}) pc ON oi.product_id = pc.product_id
GROUP BY pc.category
ORDER BY total_revenue DESC, pc.category
LIMIT 5
"""

WEEKLY_CATEGORY_REVENUE_SQL = f"""
SELECT pc.category, strftime(o.order_purchase_timestamp, '%Y-%U') AS sales_week, sum(oi.price) AS weekly_revenue
FROM order_items oi
JOIN shop_orders o ON oi.order_id = o.order_id
JOIN ({_CATS}) pc ON oi.product_id = pc.product_id
WHERE o.order_status = 'delivered' AND {_VALID}
  AND pc.category IN (SELECT category FROM ({TOP_CATEGORIES_SQL}))
GROUP BY 1, 2
"""

CATEGORY_LIFECYCLE_SQL = f"""
WITH w AS ({WEEKLY_CATEGORY_REVENUE_SQL})
SELECT sales_week, category, weekly_revenue,
       (sum(weekly_revenue) OVER win)::DOUBLE / count(weekly_revenue) OVER win AS four_week_moving_avg
FROM w
WINDOW win AS (PARTITION BY category ORDER BY sales_week ASC NULLS FIRST ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
ORDER BY category, sales_week ASC NULLS FIRST
"""

PRODUCT_PAIRS_SQL = f"""
SELECT a.product_id AS product_a, b.product_id AS product_b, a.order_id
FROM order_items a JOIN order_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
WHERE a.order_id IN (SELECT o.order_id FROM shop_orders o WHERE {_VALID})
"""

BASKET_CATEGORY_PAIRS_SQL = f"""
SELECT ca.category AS category_a, cb.category AS category_b, count(*) AS pair_frequency
FROM ({PRODUCT_PAIRS_SQL}) pp
JOIN ({_CATS}) ca ON pp.product_a = ca.product_id
JOIN ({_CATS}) cb ON pp.product_b = cb.product_id
GROUP BY 1, 2
ORDER BY pair_frequency DESC, category_a, category_b
LIMIT 10
"""

_ORDER_CATEGORIES = f"""
  SELECT DISTINCT oi.order_id, pc.category
  FROM order_items oi JOIN shop_orders o ON oi.order_id = o.order_id
  JOIN ({_CATS}) pc ON oi.product_id = pc.product_id
  WHERE {_VALID}
"""

CATEGORY_PAIR_ASSOCIATION_SQL = f"""
WITH b AS ({_ORDER_CATEGORIES}),
     n AS (SELECT count(DISTINCT order_id) AS n FROM b),
     c AS (SELECT category, count(*) AS k FROM b GROUP BY category),
     p AS (SELECT x.category AS category_x, y.category AS category_y, count(*) AS orders_both
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.category < y.category
           GROUP BY 1, 2)
SELECT p.category_x, p.category_y, p.orders_both, cx.k AS orders_x, cy.k AS orders_y,
       p.orders_both::DOUBLE / n.n AS support,
       p.orders_both::DOUBLE / cx.k AS confidence_x_to_y,
       (p.orders_both * n.n)::DOUBLE / (cx.k * cy.k)::DOUBLE AS lift
FROM p JOIN c cx ON p.category_x = cx.category JOIN c cy ON p.category_y = cy.category, n
"""

CATEGORY_REVIEW_DISTRIBUTION_SQL = f"""
WITH b AS ({_ORDER_CATEGORIES}),
     r AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews WHERE review_score IS NOT NULL),
     g AS (SELECT b.category, r.review_score, count(*) AS reviews
           FROM r JOIN b ON r.order_id = b.order_id GROUP BY 1, 2)
SELECT category, review_score, reviews,
       reviews::DOUBLE / sum(reviews) OVER (PARTITION BY category) AS share
FROM g
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT oi.order_id, oi.product_id
           FROM order_items oi JOIN shop_orders o ON oi.order_id = o.order_id WHERE {_VALID}),
     n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
     p AS (SELECT x.product_id, y.product_id AS other, count(*) AS orders_both
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
     r AS (SELECT p.*, row_number() OVER (PARTITION BY p.product_id ORDER BY p.orders_both DESC, n.orders, p.other) AS place
           FROM p JOIN n ON n.product_id = p.other)
SELECT r.product_id, r.place AS "position", r.other AS recommended_product_id, r.orders_both,
       r.orders_both::DOUBLE / n.orders AS confidence
FROM r JOIN n ON n.product_id = r.product_id
WHERE r.place <= 5
"""

SELLER_REVENUE_CONCENTRATION_SQL = f"""
WITH s AS (
  SELECT pc.category, oi.seller_id, sum(oi.price) AS revenue
  FROM order_items oi
  JOIN shop_orders o ON oi.order_id = o.order_id
  JOIN ({_CATS}) pc ON oi.product_id = pc.product_id
  WHERE o.order_status = 'delivered' AND {_VALID}
  GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, seller_id) AS rn FROM s)
SELECT category, sum(revenue) AS total_revenue, count(*) AS sellers,
       max(CASE WHEN rn = 1 THEN seller_id END) AS top_seller_id,
       sum(CASE WHEN rn = 1 THEN revenue END)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE AS top_seller_share,
       sum(CASE WHEN rn <= 3 THEN revenue END)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE AS top_sellers_share,
       10000 * sum(revenue::DOUBLE * revenue::DOUBLE) / nullif(sum(revenue)::DOUBLE * sum(revenue)::DOUBLE, 0) AS hhi
FROM r
GROUP BY category
ORDER BY top_seller_share DESC NULLS LAST, category
"""
