"""Column expressions and small per-record helpers shared by the operators."""

from landfall.functions.columns import (
    MIB,
    has_unsafe_segment,
    is_blank,
    is_folder_name,
    key_ancestors,
    object_key,
    size_mib,
    top_folder,
    write_order,
)

__all__ = [
    "MIB",
    "has_unsafe_segment",
    "is_blank",
    "is_folder_name",
    "key_ancestors",
    "object_key",
    "size_mib",
    "top_folder",
    "write_order",
]
