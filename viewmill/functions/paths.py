"""Parsing of ``key=value`` partition paths in the raw zone's file-per-media layout."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOCUMENT_PATH_PATTERN = r"(?s)\Aexecution_date=([^/]+)/(?:.*/)?data\.json\z"
_PARTITION_PATH_PATTERN = r"\Aexecution_date=([^/]+)/media_id=([^/]+)/data\.json\z"


def _extract_path_group(path: Column, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(path, pattern, group), F.lit(""))


def extract_document_date(path: Column) -> Column:
    """Extract the date partition of a ``data.json`` at any depth, or null for marker and other files."""
    return _extract_path_group(path, _DOCUMENT_PATH_PATTERN, 1)


def extract_partition_keys(path: Column) -> dict[str, Column]:
    """Extract the date and media ID as strings; both are null unless the path matches the layout exactly."""
    return {
        "execution_date": _extract_path_group(path, _PARTITION_PATH_PATTERN, 1),
        "folder_id": _extract_path_group(path, _PARTITION_PATH_PATTERN, 2),
    }
