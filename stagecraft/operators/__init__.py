"""DataFrame -> DataFrame operators."""

from .calendar import DEFAULT_CALENDAR, Calendar, build_calendar, date_spine
from .columns import conform, flatten, rename_columns, update_where
from .joins import DEFAULT_BROADCAST_ROWS, hot_keys, lookup, new_keys_only, not_in, salted_lookup, sized
from .keys import union_members, with_dense_ids
from .profiling import approx_profile, profile, profile_tables

__all__ = [
    "DEFAULT_CALENDAR", "Calendar", "build_calendar", "date_spine",
    "conform", "flatten", "update_where",
    "DEFAULT_BROADCAST_ROWS", "hot_keys", "lookup", "new_keys_only", "not_in", "salted_lookup", "sized",
    "union_members", "with_dense_ids",
    "approx_profile", "profile", "profile_tables",
]
