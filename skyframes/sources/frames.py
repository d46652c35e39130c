"""Frame files: a binary-file listing (path, modification_time, length, content).

Frame images lie at ``<root>/<seq_id>/img<digits>.jpg``. Their bytes tell the format,
whatever the extension says; a file may be empty, truncated or not an image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframes.functions.ids import FRAME_PATH_PATTERN, frame_id, frame_path_parts
from skyframes.operators.arrow import map_rows
from skyframes.pixels import images

FOOTAGE_PREFIX = "footage/"


def frame_catalogue(files: DataFrame) -> DataFrame:
    """Frame files only, with seq_id, frame_no, frame_id and file_name."""
    seq, no = frame_path_parts(F.col("path"))
    framed = files.filter(F.col("path").rlike(FRAME_PATH_PATTERN))
    return framed.select(
        "*",
        seq.alias("seq_id"),
        no.alias("frame_no"),
        frame_id(seq, no).alias("frame_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
    ).filter(F.col("frame_no").isNotNull())


def _probe(row: dict):
    img = images.decode(row["content"])
    out = dict(row)
    out["decoded"] = img is not None
    out["height"] = int(img.shape[0]) if img is not None else None
    out["width"] = int(img.shape[1]) if img is not None else None
    out["no_codec"] = img is None and images.lacks_codec(row["content"])
    yield out


def _drop_content(row: dict):
    for out in _probe(row):
        del out["content"]
        yield out


def probe_images(files: DataFrame, keep: list[str], keep_content: bool = False) -> DataFrame:
    """Decode each ``content`` on the executors: add decoded, height, width and no_codec.

    ``no_codec`` marks images in a format that the workers cannot read.

    ``keep`` lists the columns carried through; ``content`` is carried only
    when asked, so later stages need no join to get the bytes back.
    """
    base = files.select(*keep, "content")
    fields = [f for f in base.schema.fields if keep_content or f.name != "content"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    ddl = (ddl + ", " if ddl else "") + "decoded boolean, height int, width int, no_codec boolean"
    return map_rows(base, _probe if keep_content else _drop_content, ddl)


def read_frames(files: DataFrame) -> DataFrame:
    """Catalogue of frame files with decode status and size."""
    cat = frame_catalogue(files)
    probed = probe_images(cat, ["frame_id", "seq_id", "frame_no", "file_name", "path"])
    return probed.drop("no_codec")


def decodable_frames(files: DataFrame, keep_content: bool = True) -> DataFrame:
    """Frames whose content decodes, with their size (and content when asked)."""
    cat = frame_catalogue(files)
    probed = probe_images(cat, ["frame_id", "seq_id", "frame_no", "file_name", "path"], keep_content)
    return probed.filter("decoded").drop("decoded", "no_codec")
