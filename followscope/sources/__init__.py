"""Readers for the stored tables and for landed collector output."""

from followscope.sources.landed import (
    landed_instants,
    read_friend_profiles,
    read_id_lists,
    read_profiles,
    stamp_landed_texts,
)
from followscope.sources.tables import read_table, register_views

__all__ = [
    "landed_instants",
    "read_friend_profiles",
    "read_id_lists",
    "read_profiles",
    "read_table",
    "register_views",
    "stamp_landed_texts",
]
