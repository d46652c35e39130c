"""Dataset organisation: numbering, clips, consolidation, pairing and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframes.functions import draws
from skyframes.functions.ids import (before_first_dot, consolidated_name, folder_and_name,
                                     last_extension, strip_last_extension)
from skyframes.operators.ordering import rank_within, running_sums
from skyframes.session import work_dir

SPLITS = ("train", "test", "val")
JPG_IN_FOLDER = r"^.+/([^/]+)/([^/]+\.jpg)$"


def number_frames(files: DataFrame) -> DataFrame:
    """Number the ``.jpg`` files of each sequence folder 1, 2, 3... by name bytes.

    The number is the file's rank, whatever number its name holds. Ranking is
    range-chunked, so one very long sequence is numbered by many tasks.
    """
    jpg = files.filter(F.col("path").rlike(JPG_IN_FOLDER)).select(
        "*",
        F.regexp_extract("path", JPG_IN_FOLDER, 1).alias("seq_id"),
        F.regexp_extract("path", JPG_IN_FOLDER, 2).alias("file_name"))
    ranked = rank_within(jpg, ["seq_id"], [F.col("file_name")], "k")
    return ranked.withColumn("k", F.col("k").cast("int"))


def assemble_clips(numbered: DataFrame, clip_len: int = 100, fps: int = 20) -> DataFrame:
    """Index of fixed-length clips: decodable file names in frame order, timed at ``fps``.

    ``numbered`` needs seq_id, file_name, k and decoded. Undecodable frames keep
    their number but are left out of the clip.
    """
    rows = numbered.filter("decoded").withColumn(
        "clip_no", F.floor((F.col("k") - 1) / clip_len).cast("int"))
    clips = rows.groupBy("seq_id", "clip_no").agg(
        F.sort_array(F.collect_list(F.struct("k", "file_name"))).alias("_frames"),
        F.min("k").alias("_kmin"), F.max("k").alias("_kmax"))
    return clips.select(
        "seq_id", "clip_no",
        F.size("_frames").cast("int").alias("n_frames"),
        ((F.col("_kmin") - 1) / F.lit(float(fps))).alias("start_s"),
        (F.col("_kmax") / F.lit(float(fps))).alias("end_s"),
        F.transform("_frames", lambda f: f["file_name"]).alias("file_names"))


def consolidate_files(files: DataFrame) -> DataFrame:
    """Flat names ``<folder>_<last 10 characters of name>`` for every file in a folder."""
    folder, name = folder_and_name(F.col("path"))
    return files.filter(folder.isNotNull()).select(
        "*",
        consolidated_name(folder, name).alias("flat_name"),
        folder.alias("folder"))


def name_collisions(consolidated: DataFrame) -> DataFrame:
    """Flat names that two or more inputs map to: an error to report, never to overwrite."""
    return (consolidated.groupBy("flat_name")
            .agg(F.count(F.lit(1)).alias("n_inputs"), F.sort_array(F.collect_set("path")).alias("paths"))
            .filter(F.col("n_inputs") > 1))


def effect_names(consolidated_names) -> list:
    """Output names of every augmentation effect for a consolidated name column."""
    n = consolidated_names
    stem = strip_last_extension(n)
    return [
        F.concat(stem, F.lit("-fsyn.jpg")).alias("fog"),
        F.concat(stem, F.lit("-rsyn.jpg")).alias("rain"),
        F.concat(stem, F.lit("-ssyn.jpg")).alias("snow"),
        F.concat(stem, F.lit("-stl."), last_extension(n)).alias("style"),
        F.concat(before_first_dot(n), F.lit("_rgan.jpg")).alias("gan"),
    ]


EFFECT_SUFFIX = {
    "rainy": ("gan", "_rgan.jpg"),
    "snowy": ("gan", "_rgan.jpg"),
    "fog": ("stem", "-fsyn.jpg"),
    "rain": ("stem", "-rsyn.jpg"),
    "snow": ("stem", "-ssyn.jpg"),
}


def effect_output_name(effect: str, flat_name):
    """Output file name of ``effect`` for a consolidated name (name before its first dot + suffix)."""
    _kind, suffix = EFFECT_SUFFIX[effect]
    return F.concat(before_first_dot(flat_name), F.lit(suffix))


def target_sizes(frames: DataFrame) -> DataFrame:
    """Sizes for the translation model ('gan') and for style transfer content ('content')."""
    h = F.col("height").cast("double")
    w = F.col("width").cast("double")
    gan = F.struct(F.lit("gan").alias("policy"),
                   F.floor(F.greatest(F.lit(1280.0) * h / w, F.lit(224.0))).cast("int").alias("height"),
                   F.lit(1280).alias("width"))
    content = F.struct(F.lit("content").alias("policy"),
                       F.floor(F.lit(640.0) * h / w).cast("int").alias("height"),
                       F.lit(640).alias("width"))
    return frames.select("frame_id", F.explode(F.array(gan, content)).alias("s")) \
                 .select("frame_id", "s.policy", "s.height", "s.width")


def exact_split(candidates: DataFrame, train_n: int, test_n: int, seed: int,
                id_col: str = "frame_id") -> DataFrame:
    """Assign train / test / val by exact counts in a seeded random order.

    The order is by a hash of (seed, id), ties by id, so it never depends on
    partitioning. The global rank comes from range-chunked numbering: no single
    task sees all candidates.
    """
    keyed = candidates.select(id_col).withColumn("_u", draws.hash32(seed, "split", F.col(id_col)))
    ranked = rank_within(keyed, [], [F.col("_u"), F.col(id_col)], "_rank")
    split = (F.when(F.col("_rank") <= train_n, F.lit("train"))
              .when(F.col("_rank") <= train_n + test_n, F.lit("test"))
              .otherwise(F.lit("val")))
    return ranked.select(id_col, split.alias("split"))


def count_splits(assigned: DataFrame) -> DataFrame:
    """Frames per split, with zero rows for empty splits (the three names are fixed)."""
    names = assigned.sparkSession.createDataFrame([(s,) for s in SPLITS], "split string")
    counts = assigned.groupBy("split").agg(F.count(F.lit(1)).alias("n_frames"))
    return names.join(F.broadcast(counts), "split", "left").select(
        "split", F.coalesce("n_frames", F.lit(0)).cast("bigint").alias("n_frames"))


def sequence_split(candidates: DataFrame, train_share: float, test_share: float, seed: int) -> DataFrame:
    """Split by whole sequences in a seeded order, filling train, then test, then val.

    Walking sequences in hash order, one goes to train while the train count is
    below ``train_share`` of all candidates, then to test while the test count is
    below ``test_share``. Because the walk fills train first, train is the prefix
    of sequences whose earlier total is below the train target, and test is
    decided the same way on what follows. The running totals are range-chunked
    over one row per sequence; the two grand totals are single numbers.
    """
    sizes = candidates.groupBy("seq_id").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_u", draws.hash32(seed, "sequence", F.col("seq_id")))
    walked = running_sums(sizes, [], [F.col("_u"), F.col("seq_id")], {"_upto": F.col("_n")}) \
        .withColumn("_before", F.col("_upto") - F.col("_n"))
    # One row per sequence: store it once in the shared checkpoint folder so the two
    # totals below read it instead of recomputing the candidates.
    work_dir(candidates.sparkSession)
    walked = walked.checkpoint()
    total = walked.agg(F.sum("_n")).first()[0] or 0
    walked = walked.withColumn("_train", F.col("_before") < F.lit(train_share * total))
    train_total = walked.filter(F.col("_train")).agg(F.sum("_n")).first()[0] or 0
    split = (F.when(F.col("_train"), F.lit("train"))
              .when(F.col("_before") - F.lit(train_total) < F.lit(test_share * total), F.lit("test"))
              .otherwise(F.lit("val")))
    per_seq = walked.select("seq_id", split.alias("split"))
    return candidates.join(per_seq, "seq_id").select("frame_id", "seq_id", "split")
