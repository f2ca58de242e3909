"""Joining a table with hot keys to a table that has one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"
#: Tasks that the rows of one key are dealt over.
SALTS = 16


def salt(spread: str, salts: int = SALTS) -> Column:
    """The task, of ``salts``, that :func:`join_per_key` deals a row to."""
    return F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int")


def join_per_key(left: DataFrame, right: DataFrame, key: str, spread: str, how: str = "inner",
                 salts: int = SALTS, filled: str | None = None) -> DataFrame:
    """Join ``left`` to ``right`` on ``key``, dealing each key's left rows over ``salts`` tasks.

    ``right`` holds one row per key and is repeated once per salt, so a key with
    a third of all rows does not meet in one task.  ``spread`` is a column of
    ``left`` that varies among the rows of a key.  ``how`` is inner or left.
    If most keys have few rows, most of these copies meet none.  A column
    ``filled`` of ``right``, which goes, prevents them: its bits tell for which
    values of :func:`salt` the key has rows.
    """
    salted = left.withColumn(_SALT, salt(spread, salts))
    wanted = F.sequence(F.lit(0), F.lit(salts - 1))
    if filled:
        wanted = F.filter(wanted, lambda i: F.getbit(F.col(filled), i) == 1)
    copies = right.withColumn(_SALT, F.explode(wanted)).drop(*[filled] if filled else [])
    return salted.join(copies, [key, _SALT], how).drop(_SALT)
