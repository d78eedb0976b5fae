"""File paths as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parent_dir(path: Column) -> Column:
    """Everything before the last ``/`` of a path."""
    return F.regexp_replace(path, "/[^/]*$", "")


def last_segment(path: Column) -> Column:
    """The part after the last ``/`` of a path (the file name)."""
    return F.substring_index(path, "/", -1)


def path_parts(path: Column) -> tuple[Column, Column]:
    """A path split into its parent folder and its last segment."""
    return parent_dir(path), last_segment(path)
