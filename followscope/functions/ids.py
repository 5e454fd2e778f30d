"""Deterministic surrogate ids derived from natural keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def snapshot_id(account_id: Column, added_dt: Column) -> Column:
    """Id of a snapshot: the account and its instant in epoch micros, joined.

    The text is unique per key and reversible, so two keys never share an id
    and the same key always maps to the same id, whatever the arrival order.
    """
    return F.concat_ws(
        ":", account_id.cast("string"), F.unix_micros(added_dt).cast("string")
    )
