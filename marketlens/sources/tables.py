"""Loading the marketplace tables.

A *table folder* holds one Parquet dataset per table, named
``<table>.parquet`` (the orders table is ``shop_orders``).  Every table is
read with its declared schema: Parquet binds columns by name, so extra or
reordered columns load correctly, a column of the wrong type fails the scan,
and no footer has to be read to infer a schema.  Raw sources, where a column
may be missing altogether, go through :mod:`marketlens.sources.ingest`,
which checks every declared column with :func:`bind_by_name`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources import committed, deliveries
from marketlens.sources.schemas import SCHEMAS


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema requires."""


def bind_by_name(df: DataFrame, schema: T.StructType, source: str = "source") -> DataFrame:
    """Select the declared columns of ``schema`` from ``df`` by name and cast them.

    Extra columns are dropped; a missing declared column raises
    :class:`MissingColumnError`.  Casting to the type a column already has is
    removed by the optimizer, so for typed sources this is a pure projection
    that column pruning pushes into the scan.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks declared columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema.

    The folder holds ``<table>.parquet``, or, after an ingest, versions of
    ``<table>`` of which the newest complete one counts, or the rows of all
    deliveries (see :mod:`marketlens.sources.deliveries`).
    """
    path = table_path(folder, name)
    if committed.exists(spark, path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    folder = folder.rstrip("/")
    delivered = deliveries.state(spark, folder)
    paths = delivered["paths"].get(name) if delivered else None
    return spark.read.schema(SCHEMAS[name]).parquet(*(paths or [committed.latest_version(spark, f"{folder}/{name}") or path]))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).shop_orders``.

    Wherever a job takes a folder, it also takes such an object, and then reads
    the frames that it holds.  ``frames`` replace tables by prepared ones.
    """

    def __init__(self, spark: SparkSession, folder: str | Tables, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        held = folder._cache if isinstance(folder, Tables) else {}
        self.folder = folder.folder if isinstance(folder, Tables) else folder
        self._cache: dict[str, DataFrame] = {**held, **(frames or {})}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    # Short names used throughout the operators.
    @property
    def orders(self) -> DataFrame:
        return self.shop_orders

    @property
    def items(self) -> DataFrame:
        return self.order_items

    @property
    def payments(self) -> DataFrame:
        return self.order_payments

    @property
    def reviews(self) -> DataFrame:
        return self.order_reviews

    @property
    def translation(self) -> DataFrame:
        return self.product_category_name_translation
