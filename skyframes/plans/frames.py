"""Frame files: catalogue, numbering, clips, consolidation, names and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.operators import dataset
from skyframes.sources import frames as frame_source
from skyframes.sources.files import write_named_files, write_reports
from skyframes.sources.tables import read_table

FOOTAGE_PREFIX = frame_source.FOOTAGE_PREFIX

NUMBER_FRAMES_SQL = r"""
SELECT seq_id, file_name,
       CAST(row_number() OVER (PARTITION BY seq_id ORDER BY file_name) AS INTEGER) AS k
FROM (SELECT regexp_extract(path, '^.+/([^/]+)/([^/]+\.jpg)$', 1) AS seq_id,
             regexp_extract(path, '^.+/([^/]+)/([^/]+\.jpg)$', 2) AS file_name
      FROM frame_files WHERE regexp_matches(path, '^.+/([^/]+)/([^/]+\.jpg)$'))
"""

ORGANISE_IMAGES_JOB_SQL = r"""
SELECT folder || '_' || right(name, 10) AS file_name, folder AS seq_id, length
FROM (SELECT regexp_extract(path, '^.+/([^/]+)/([^/]+)$', 1) AS folder,
             regexp_extract(path, '^.+/([^/]+)/([^/]+)$', 2) AS name, length
      FROM frame_files WHERE regexp_matches(path, '^.+/([^/]+)/([^/]+)$'))
"""

OUTPUT_NAMES_SQL = r"""
SELECT n AS file_name,
       regexp_replace(n, '\.[^./]*$', '') || '-fsyn.jpg' AS fog,
       regexp_replace(n, '\.[^./]*$', '') || '-rsyn.jpg' AS rain,
       regexp_replace(n, '\.[^./]*$', '') || '-ssyn.jpg' AS snow,
       regexp_replace(n, '\.[^./]*$', '') || '-stl.' || regexp_extract(n, '\.([^./]*)$', 1) AS style,
       split_part(n, '.', 1) || '_rgan.jpg' AS gan
FROM (SELECT regexp_extract(path, '^.+/([^/]+)/([^/]+)$', 1) || '_'
             || right(regexp_extract(path, '^.+/([^/]+)/([^/]+)$', 2), 10) AS n
      FROM frame_files
      WHERE starts_with(path, 'footage/') AND regexp_matches(path, '^.+/([^/]+)/([^/]+)$'))
"""


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "frame_files")


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Frame files with decode status: frame_id, seq_id, frame_no, file_name, path, decoded, height, width."""
    return frame_source.read_frames(_files(spark, root))


CATALOGUE_DDL = ("frame_id string, seq_id string, frame_no int, file_name string, path string, "
                 "decoded boolean, height int, width int")


def build_frame_catalogue(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Decode every frame once and store the catalogue as a Parquet table at ``output``.

    Later jobs can read the stored catalogue (``read_frame_catalogue``) instead
    of decoding all frames again; the written table also cuts the lineage back
    to the frame bytes.
    """
    catalogue(spark, root).write.mode("errorifexists").parquet(output)
    return read_frame_catalogue(spark, output)


def read_frame_catalogue(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOGUE_DDL).parquet(path)


def read_frames(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of frame files: sequence, frame number, id, and decoded size (null when undecodable)."""
    return catalogue(spark, root).select("frame_id", "seq_id", "frame_no", "file_name",
                                         "decoded", "height", "width")


def number_frames(spark: SparkSession, root: str) -> DataFrame:
    """Each sequence's ``.jpg`` files numbered 1, 2, 3... in file-name byte order."""
    files = _files(spark, root).select("path")
    return dataset.number_frames(files).select("seq_id", "file_name", "k")


def assemble_clips(spark: SparkSession, root: str, clip_len: int = 100, fps: int = 20) -> DataFrame:
    """Clip index per sequence: frames ``clip_len`` at a time, timed at ``fps``."""
    files = _files(spark, root)
    numbered = dataset.number_frames(files.select("path"))
    decoded = frame_source.probe_images(files.select("path", "content"), ["path"]).select("path", "decoded")
    return dataset.assemble_clips(numbered.join(decoded, "path"), clip_len, fps)


def undecodable_frames(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of ``.jpg`` files that are empty or do not decode as a complete image.

    The reason is ``empty``, ``corrupt``, or ``no codec`` for images in a format that the workers cannot read.
    """
    files = _files(spark, root).filter(F.col("path").endswith(".jpg")).select("path", "length", "content")
    probed = frame_source.probe_images(files, ["path", "length"])
    return probed.filter(~F.col("decoded")).select(
        "path", "length",
        F.when(F.col("length") == 0, F.lit("empty")).when(F.col("no_codec"), F.lit("no codec"))
        .otherwise(F.lit("corrupt")).alias("reason"))


def organise_images(files: DataFrame, output: str | None = None) -> dict[str, DataFrame]:
    """Flatten sequence folders into one set named ``<folder>_<last 10 characters>``.

    Returns ``files`` (file_name, seq_id, length) and ``collisions`` (names that
    several inputs map to). With ``output``, copies each file's bytes unchanged
    into that folder; inputs are never touched. Colliding names are written to its
    ``reports`` instead, so nothing is silently overwritten.
    """
    flat = dataset.consolidate_files(files)
    collisions = dataset.name_collisions(flat.select("flat_name", "path"))
    result = {
        "files": flat.select(F.col("flat_name").alias("file_name"), F.col("folder").alias("seq_id"), "length"),
        "collisions": collisions,
    }
    if output:
        clean = flat.join(collisions.select("flat_name"), "flat_name", "left_anti")
        write_named_files(clean.select(F.col("flat_name").alias("name"), "content"), output)
        write_reports(output, {"collisions": collisions})
    return result


def organise_images_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Flat frame names per file (and the copied files when ``output`` is given)."""
    return organise_images(_files(spark, root), output)["files"]


def output_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of every augmentation output for each footage file."""
    files = _files(spark, root).select("path").filter(F.col("path").startswith(FOOTAGE_PREFIX))
    flat = dataset.consolidate_files(files)
    return flat.select(F.col("flat_name").alias("file_name"), *dataset.effect_names(F.col("flat_name")))


def resize_frames(spark: SparkSession, root: str) -> DataFrame:
    """Target sizes per decodable frame for the translation model and style transfer."""
    frames = frame_source.decodable_frames(_files(spark, root), keep_content=False)
    return dataset.target_sizes(frames)
