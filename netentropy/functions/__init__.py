"""Column expressions shared by the operators. All of them are built-in Spark expressions."""

from netentropy.functions.entropy import entropy_from_counts
from netentropy.functions.labels import bucket_start, time_label
from netentropy.functions.text import (
    ASCII_BLANKS,
    is_long_text,
    java_trim,
    size_class,
)

__all__ = [
    "ASCII_BLANKS",
    "bucket_start",
    "entropy_from_counts",
    "is_long_text",
    "java_trim",
    "size_class",
    "time_label",
]
