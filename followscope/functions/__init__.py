"""Column expressions shared by the operators: instants, id sets and ids."""

from followscope.functions.ids import snapshot_id
from followscope.functions.members import has_null_element, id_set, set_digest
from followscope.functions.time import instant, stamp_utc, utc_date

__all__ = [
    "has_null_element",
    "id_set",
    "instant",
    "set_digest",
    "snapshot_id",
    "stamp_utc",
    "utc_date",
]
