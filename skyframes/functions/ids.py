"""Frame identifiers and file names as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A frame file lies at <root>/<seq_id>/img<digits>.jpg.
FRAME_PATH_PATTERN = r"^.+/([^/]+)/img([0-9]+)\.jpg$"
# Any file directly inside a sequence folder: <root>/<folder>/<name>.
FOLDER_FILE_PATTERN = r"^.+/([^/]+)/([^/]+)$"


def frame_id(seq_id: Column, frame_no: Column) -> Column:
    """``<seq>_<frame number padded to 6 digits>``; longer numbers stay whole."""
    return F.format_string("%s_%06d", seq_id, frame_no)


def frame_path_parts(path: Column) -> tuple[Column, Column]:
    """(seq_id, frame_no) of a frame file path, nulls when the path is not one."""
    seq = F.regexp_extract(path, FRAME_PATH_PATTERN, 1)
    digits = F.regexp_extract(path, FRAME_PATH_PATTERN, 2)
    ok = path.rlike(FRAME_PATH_PATTERN)
    return (F.when(ok, seq), F.when(ok, digits.try_cast("int")))


def folder_and_name(path: Column) -> tuple[Column, Column]:
    """(folder, file name) of ``<root>/<folder>/<name>``; nulls otherwise."""
    ok = path.rlike(FOLDER_FILE_PATTERN)
    return (F.when(ok, F.regexp_extract(path, FOLDER_FILE_PATTERN, 1)),
            F.when(ok, F.regexp_extract(path, FOLDER_FILE_PATTERN, 2)))


def consolidated_name(folder: Column, name: Column) -> Column:
    """Flat name ``<folder>_<last 10 characters of name>`` (whole name if shorter)."""
    tail = F.when(F.length(name) > 10, F.substring(name, -10, 10)).otherwise(name)
    return F.concat(folder, F.lit("_"), tail)


def strip_last_extension(name: Column) -> Column:
    """Name without its last ``.ext`` (unchanged when there is no dot)."""
    return F.regexp_replace(name, r"\.[^./]*$", "")


def last_extension(name: Column) -> Column:
    """Text after the last dot, empty when there is none."""
    return F.regexp_extract(name, r"\.([^./]*)$", 1)


def before_first_dot(name: Column) -> Column:
    return F.substring_index(name, ".", 1)
