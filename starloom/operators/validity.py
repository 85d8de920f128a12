"""Point-in-time lookups: the version of a member that was valid at a time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import shuffle_partitions


def join_versions(
    fact: DataFrame,
    versions: DataFrame,
    key: str,
    start: str,
    end: str,
    order: Sequence[str],
    values: Mapping[str, tuple[str, Column | None]],
    hot: Sequence = (),
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Add columns of the versions that were valid at given times.

    A version of ``key`` is valid from ``start`` to before ``end``; a NULL end
    is open.  ``values`` maps each new column to a version column and the
    time to look at, or None for the version that is open now.  Where several
    versions qualify, the latest start wins, then the largest ``order``;
    where none does, or the key is NULL, the new column is NULL.

    Each key's intervals are kept sorted in one row, so a fact row meets its
    key once however many versions and times there are, and is never
    repeated.  Rows of the ``hot`` keys (see :func:`~starloom.operators.keys.hot_values`)
    are spread by a hash of ``salt_by``, and NULL keys with them.
    """
    carried = list(dict.fromkeys(column for column, _ in values.values()))
    salts = shuffle_partitions(fact.sparkSession) if hot else 1
    version = F.struct(F.col(start).alias("start"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)],
                       F.col(end).alias("end"), *[F.col(c).alias(f"value_{i}") for i, c in enumerate(carried)])
    sorted_versions = versions.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.sort_array(F.collect_list(version), asc=False).alias("_versions")  # as many as a member has versions
    )
    is_hot = lambda c: F.coalesce(c.isin(list(hot)), F.lit(False)) if hot else F.lit(False)
    copies = F.when(is_hot(F.col("_key")), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    sorted_versions = sorted_versions.withColumn("_copy", F.explode(copies))
    spread = F.pmod(F.xxhash64(*(salt_by or fact.columns)), F.lit(salts)).cast("int") if hot else F.lit(0)
    salted = fact.withColumn("_salt", F.when(is_hot(F.col(key)) | F.col(key).isNull(), spread).otherwise(0))
    joined = salted.join(sorted_versions, (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_copy")), "left")

    def found(column: str, at: Column | None) -> Column:
        if at is None:
            valid = F.filter("_versions", lambda v: v["end"].isNull())
        else:
            valid = F.filter("_versions", lambda v: (v["start"] <= at) & (v["end"].isNull() | (v["end"] > at)))
        return F.get(valid, F.lit(0))[f"value_{carried.index(column)}"]

    return joined.withColumns({name: found(*how) for name, how in values.items()}).drop("_salt", "_key", "_copy", "_versions")
