"""Skew-resistant joins for data in which one source, day or word accounts for many of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    to_json,
    try_divide,
    xxhash64,
)

from corpuslens.operators.partitioning import parallelism
from corpuslens.workspace import Measured, checkpoint, measure

# A hot key is split into salt buckets this many times smaller than the average task's input.
_PIECES_PER_TASK = 4

# A stream's hot keys are not known in advance, so every key gets this many salt buckets.
_STREAM_SALTS = 16


def lookup_join(
    facts: DataFrame,
    lookup_table: DataFrame | Measured,
    join_keys: Sequence[str],
    how: str = "inner",
    load: str | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``lookup_table`` with few rows per key.

    The lookup table is measured first. If it fits the broadcast limit, the facts are not
    shuffled. Otherwise each hot key is salted in proportion to its share of the facts, which
    should have an id or another column that distinguishes their rows.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        load: A lookup table column with the approximate number of fact rows per key. It saves
            the salted join a scan of the facts.
    """
    measured = (
        lookup_table if isinstance(lookup_table, Measured) else measure(lookup_table)
    )
    if measured.fits_broadcast:
        return facts.join(broadcast(measured.rows), list(join_keys), how)
    return salted_join(facts, measured.rows, join_keys, how, load)


def with_totals(rows: DataFrame, by: Sequence[str], /, **totals: Column) -> DataFrame:
    """Add group aggregates to each row, or global aggregates if ``by`` is empty.

    Unlike a window function, this never moves a whole group into one partition. It scans ``rows``
    more than once, so checkpoint expensive inputs. Rows with a null grouping key are dropped.
    """
    if not by:
        return rows.withColumns(
            {name: rows.agg(total).scalar() for name, total in totals.items()}
        )
    group_totals = rows.groupBy(*by).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    return lookup_join(rows, group_totals, by)


def reindex_by_key(rows: DataFrame, key: str, values: Sequence[str | int]) -> DataFrame:
    """Return the row for each key in ``values``, filled with nulls if the key is missing."""
    requested_keys = explode(array_distinct(lit(list(values)))).alias(key)
    return rows.sparkSession.range(1).select(requested_keys).join(rows, key, "left")


def salted_join(
    facts: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    how: str,
    load: str | None = None,
) -> DataFrame:
    """Join on salted keys to a table that grows with the facts.

    Unlike ``lookup_join``, this never materializes or broadcasts the lookup table.
    """
    # Derive the salt from the row's content so a retried task sends it to the same partition.
    row_hash = xxhash64(
        *[to_json(name) if "map<" in dtype else name for name, dtype in facts.dtypes]
    )
    if facts.isStreaming:
        num_salts = lit(_STREAM_SALTS)
    else:
        # Equal values of different types hash differently, so cast both sides to the lookup types.
        key = xxhash64(
            *[
                col(name).try_cast(lookup_table.schema[name].dataType)
                for name in join_keys
            ]
        )
        hot_keys = (
            _hot_keys(lookup_table, key, col(load))
            if load
            else _hot_keys(facts, key, lit(1))
        )
        facts, lookup_table = (
            df.join(broadcast(hot_keys), key == col("_key"), "left").drop("_key")
            for df in (facts, lookup_table)
        )
        num_salts = coalesce("_salts", lit(1))
    salted_facts = facts.withColumn("_salt", pmod(row_hash, num_salts)).drop("_salts")
    replicated_lookup = lookup_table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("_salts")
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _hot_keys(rows: DataFrame, key: Column, load: Column) -> DataFrame:
    """Return the keys whose load exceeds one bucket's share, with their salt counts.

    There are always fewer such keys than buckets.
    """
    num_buckets = _PIECES_PER_TASK * parallelism(rows.sparkSession)
    key_loads = rows.groupBy(key.alias("_key")).agg(F.sum(load).alias("_load"))
    loads_with_total = with_totals(key_loads, [], _all=F.sum("_load"))
    num_salts = ceil(try_divide("_load", "_all") * num_buckets)
    return checkpoint(
        loads_with_total.select("_key", num_salts.alias("_salts")).filter(
            col("_salts") > 1
        )
    )
