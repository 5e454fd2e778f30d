"""Id lists are sets: order and repeats never matter."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_set(ids: Column) -> Column:
    """Distinct ids in ascending order; null stays null, empty stays empty."""
    return F.array_sort(F.array_distinct(ids))


def has_null_element(ids: Column) -> Column:
    """True when a list holds a null element (null for a null list)."""
    return F.exists(ids, lambda x: x.isNull())


def set_digest(ids: Column) -> Column:
    """A digest of the set of ids in a list: its size and two independent hashes.

    Lists holding the same ids get the same digest whatever their order and
    repeats, so replays and conflicts can be told apart by comparing digests
    instead of shipping whole lists to one place. Two different sets share a
    digest only if they have the same size and collide in both a 64-bit and
    a 32-bit hash. A null element counts as a member; a null list has a null
    digest.
    """
    ordered = F.array(F.sort_array(F.array_distinct(ids)))
    digest = lambda x: F.struct(F.size(x).alias("n"), F.xxhash64(x).alias("h64"), F.hash(x).alias("h32"))
    return F.when(ids.isNotNull(), F.transform(ordered, digest)[0])
