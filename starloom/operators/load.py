"""Loading facts: key resolution, full and delta loads, pending-row previews,
query-defined facts and date slices.

Targets are names of stored tables (:mod:`starloom.sources.catalog`): a full
load replaces the table, a delta load appends to it, and a load that fails
leaves the table's rows exactly as they were.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import hot_values, resolve_key
from starloom.sources.catalog import append_rows, reload_partitions, replace_table, stored
from starloom.sources.storage import run_folder, write_table

FILES = 8  # most files that a rebuilt partition is written as


def resolve_lookups(
    src: DataFrame,
    lookups: Mapping[str, tuple[DataFrame, str, str]],
    default: int | None = -1,
    hot: Mapping[str, list] | None = None,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Resolve natural keys to surrogates.

    ``lookups`` maps an output key name to (dimension, natural column shared
    by source and dimension, dimension key column).  A miss, or a NULL
    natural key, gets ``default`` (-1 for the unknown member, or None to
    leave it NULL).  Each dimension must hold a natural key once.

    Natural keys holding a large share of the rows are found in one pass over
    the source and salted in their join (see
    :func:`~starloom.operators.keys.resolve_key`).  ``hot`` supplies values
    found earlier, say over a whole table of which ``src`` is one batch; an
    empty mapping skips that pass.  ``salt_by`` names the columns whose hash
    spreads a hot key's rows.
    """
    naturals = [natural for _, natural, _ in lookups.values()]
    if hot is None:
        hot = hot_values(src, naturals)
    out = src
    for alias, (dim, natural, key) in lookups.items():
        out = resolve_key(
            out, dim, {natural: natural}, key, alias=alias, default=default, hot=hot.get(natural), salt_by=salt_by
        )
    return out


def materialize_flat(
    fact: DataFrame,
    chain: Sequence[tuple[DataFrame, str, str]],
    attrs: Sequence[str],
    sums: Sequence[str],
    path: str,
) -> DataFrame:
    """Inner-join a fact up its dimension chain, sum ``sums`` by the
    descriptive ``attrs`` and store the result; unclassified facts drop out.

    ``chain`` lists (dimension, foreign key, primary key) from the fact
    upwards.  The fact is first summed per first-level key (and any fact
    attributes), so a hot member meets the chain as one row.
    """
    fact_attrs = [a for a in attrs if a in fact.columns]
    out = fact.groupBy(chain[0][1], *fact_attrs).agg(*[F.sum(c).alias(c) for c in sums])
    for dim, fk, pk in chain:
        out = out.join(dim.withColumnRenamed(pk, fk), fk, "inner")
    summed = out.groupBy(*attrs).agg(*[F.sum(c).alias(c) for c in sums])
    summed.write.mode("errorifexists").parquet(path)
    return fact.sparkSession.read.parquet(path)


def load_full(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the rows of the stored table ``target`` with ``df``; a rerun leaves an identical table."""
    return replace_table(df, target, partition_by)


def pending_rows(batch: DataFrame, target: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not in the target yet.

    Copies inside the batch all stay: the load does not deduplicate a batch.
    """
    if target is None:
        return batch
    return batch.join(target.select(*keys), list(keys), "left_anti")


def load_delta(
    batch: DataFrame, target: str, keys: Sequence[str], prune: str | None = None
) -> DataFrame:
    """Append the batch rows not yet loaded (by ``keys``); never updates or
    removes.  Running the same batch again appends nothing.

    ``prune`` names a partition column of the target that is equal for all
    rows sharing a key (a re-sent line keeps its order month): the stored
    keys are then read only from the partitions the batch touches, so the
    cost of a delta follows the batch, not the history.
    """
    present = stored(batch.sparkSession, target)
    if present is not None and prune is not None:
        values = [r[0] for r in batch.select(prune).distinct().collect()]
        touched = F.col(prune).isin([v for v in values if v is not None])
        if None in values:
            touched = touched | F.col(prune).isNull()
        present = present.where(touched)
    return append_rows(pending_rows(batch, present, keys), target)


def reload_late(batch: DataFrame, target: str, keys: Sequence[str], partition: str, belongs: Column) -> DataFrame:
    """Bring late rows into a partitioned table by rebuilding only the partitions they touch.

    The batch's new rows (by ``keys``, which share a partition; copies count once)
    and the stored rows of the touched partitions are staged together.  Staged
    rows for which ``belongs`` is not true are refused.  All other partitions' files
    stay, and a batch without new rows writes nothing.
    """
    spark, staging = batch.sparkSession, run_folder(batch.sparkSession, "staging")
    touched = [r[0] for r in batch.select(partition).distinct().collect()]  # one value per partition
    present = stored(spark, target).where(F.col(partition).isin(touched))
    fresh = write_table(pending_rows(batch, present, keys).dropDuplicates(list(keys)), f"{staging}/new")
    rebuilt = [r[0] for r in fresh.select(partition).distinct().collect()]
    if not rebuilt:
        return stored(spark, target)
    staged = write_table(present.where(F.col(partition).isin(rebuilt)).unionByName(fresh), f"{staging}/rebuilt")
    strays = staged.where(~F.coalesce(belongs, F.lit(False))).count()
    if strays:
        raise ValueError(f"{strays} staged rows lie outside their {partition}")
    return reload_partitions(staged.repartition(partition, F.pmod(F.xxhash64(*keys), F.lit(FILES))), target)


def delta_preview(batch: DataFrame, target: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Distinct pending rows, each shown once."""
    return pending_rows(batch, target, keys).distinct()


def virtual_fact(df: DataFrame, view: str, distinct: bool = True) -> DataFrame:
    """Expose a key-resolved fact as a named view instead of a stored table.

    With ``distinct`` equal rows merge into one, as a DISTINCT query would.
    """
    (df.distinct() if distinct else df).createOrReplaceTempView(view)
    return df.sparkSession.table(view)


def fact_slice(fact: DataFrame, date_col: str, value: Column | int | _dt.date | None) -> DataFrame:
    """Rows for one date value, or every row with a date when ``value`` is None."""
    if value is None:
        return fact.where(F.col(date_col).isNotNull())
    return fact.where(F.col(date_col) == (value if isinstance(value, Column) else F.lit(value)))
