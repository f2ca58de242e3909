"""Cleaning steps that every analysis builds on.

- :func:`impute_category` names products that have no category 'unknown'.
- :func:`valid_orders` keeps the orders whose timeline is possible.
- :func:`zip_centroids` averages the many coordinate samples of a zip prefix.

Further steps handle the known defects of the raw tables: coordinates outside
the country, exact repeated rows and spelling variants of city names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import valid_timeline

#: Bounding box of the country's coordinates, in degrees (inclusive).
LAT_MIN, LAT_MAX = -34.0, 5.5
LNG_MIN, LNG_MAX = -74.0, -34.0

UNKNOWN_CATEGORY = "unknown"


def impute_category(products: DataFrame, fill: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Replace a NULL ``product_category_name`` by ``fill``.

    Every row and column is kept in place; empty, blank, upper-case and
    space-padded names are left exactly as they are.  Applying it twice
    changes nothing.
    """
    return products.withColumn(
        "product_category_name", F.coalesce(F.col("product_category_name"), F.lit(fill)))


def valid_order_rows(orders: DataFrame) -> DataFrame:
    """The order rows whose timeline is possible (see :func:`valid_timeline`)."""
    return orders.where(valid_timeline())


def valid_orders(orders: DataFrame) -> DataFrame:
    """``order_id`` of each order purchased strictly before delivery, or not yet delivered.

    Status, approval, carrier and estimate play no part, so negative durations
    between those milestones remain in later analyses.
    """
    return valid_order_rows(orders).select("order_id")


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One averaged coordinate per zip prefix.

    Prefixes compare as exact strings.  Exact repeated samples weigh as often
    as they occur and outliers are kept, as in the raw-sample average.
    """
    return (geolocation
            .groupBy("geolocation_zip_code_prefix")
            .agg(F.avg("geolocation_lat").alias("avg_lat"),
                 F.avg("geolocation_lng").alias("avg_lng")))


def in_country(lat: str = "geolocation_lat", lng: str = "geolocation_lng",
               lat_min: float = LAT_MIN, lat_max: float = LAT_MAX,
               lng_min: float = LNG_MIN, lng_max: float = LNG_MAX):
    """True for a coordinate inside the bounding box; False for NULL or NaN."""
    la, ln = F.col(lat), F.col(lng)
    inside = (la.between(lat_min, lat_max) & ln.between(lng_min, lng_max)
              & ~F.isnan(la) & ~F.isnan(ln))
    return F.coalesce(inside, F.lit(False))


def split_geolocation_outliers(geolocation: DataFrame, lat_min: float = LAT_MIN,
                               lat_max: float = LAT_MAX, lng_min: float = LNG_MIN,
                               lng_max: float = LNG_MAX) -> tuple[DataFrame, DataFrame]:
    """Return ``(kept, outliers)``: samples inside the box and all the others."""
    inside = in_country(lat_min=lat_min, lat_max=lat_max, lng_min=lng_min, lng_max=lng_max)
    return geolocation.where(inside), geolocation.where(~inside)


def geolocation_outliers(geolocation: DataFrame, **bounds: float) -> DataFrame:
    """Samples outside the country's box, or with a NULL or NaN coordinate."""
    return split_geolocation_outliers(geolocation, **bounds)[1]


def clean_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Centroid per prefix after removing exact repeats and out-of-box samples."""
    kept = geolocation.dropDuplicates().where(in_country())
    return (kept.groupBy("geolocation_zip_code_prefix")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.avg("geolocation_lat").alias("avg_lat"),
                 F.avg("geolocation_lng").alias("avg_lng")))


def standard_formats(table: str) -> dict[str, Column]:
    """The columns of ``table`` that have a standard format, with their standardised values.

    Statuses and category names are lower case without outer spaces, zip
    prefixes have at least five digits, and every product has a category.
    """
    tidy = lambda c: F.lower(F.trim(c))
    prefix = {"customers": "customer_zip_code_prefix", "sellers": "seller_zip_code_prefix",
              "geolocation": "geolocation_zip_code_prefix"}.get(table)
    if prefix:
        return {prefix: F.when(F.char_length(prefix) < 5, F.lpad(prefix, 5, "0")).otherwise(F.col(prefix))}
    return {
        "shop_orders": {"order_status": tidy("order_status")},
        "products": {"product_category_name": F.coalesce(tidy("product_category_name"), F.lit(UNKNOWN_CATEGORY))},
        "product_category_name_translation": {"product_category_name": tidy("product_category_name")},
    }.get(table, {})


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view so SQL and later steps can reuse it."""
    df.createOrReplaceTempView(name)
    return df


VALID_ORDERS_SQL = """
SELECT order_id
FROM shop_orders
WHERE order_purchase_timestamp < order_delivered_customer_date
   OR order_delivered_customer_date IS NULL
"""

IMPUTE_CATEGORY_SQL = """
SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
       product_name_length, product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM products
"""

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS avg_lat, avg(geolocation_lng) AS avg_lng
FROM geolocation
GROUP BY geolocation_zip_code_prefix
"""

GEOLOCATION_OUTLIERS_SQL = """
SELECT *
FROM geolocation
WHERE NOT coalesce(geolocation_lat BETWEEN -34.0 AND 5.5 AND geolocation_lng BETWEEN -74.0 AND -34.0
                   AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng), false)
"""

CLEAN_ZIP_CENTROIDS_SQL = """
WITH kept AS (
  SELECT DISTINCT * FROM geolocation
)
SELECT geolocation_zip_code_prefix, count(*) AS samples,
       avg(geolocation_lat) AS avg_lat, avg(geolocation_lng) AS avg_lng
FROM kept
WHERE geolocation_lat BETWEEN -34.0 AND 5.5 AND geolocation_lng BETWEEN -74.0 AND -34.0
  AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)
GROUP BY geolocation_zip_code_prefix
"""
