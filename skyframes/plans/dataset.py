"""Training-set assembly: pairing labels with images and splitting train/test/val."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.operators import boxes, dataset
from skyframes.plans import labels as label_plans
from skyframes.plans.labels import KEPT_SQL, LABELS_PER_FRAME_SQL
from skyframes.sources import frames as frame_source
from skyframes.sources.files import computed_once, write_named_files, write_reports
from skyframes.sources.tables import read_table

DEFAULT_TRAIN = 30000
DEFAULT_TEST = 5000
DEFAULT_SEED = 0

# Frame files addressed by their frame id (path form only, any decode state).
CATALOGUE_SQL = r"""
SELECT path, seq_id, frame_no, printf('%s_%06d', seq_id, frame_no) AS frame_id
FROM (SELECT path, regexp_extract(path, '^.+/([^/]+)/img([0-9]+)\.jpg$', 1) AS seq_id,
             TRY_CAST(regexp_extract(path, '^.+/([^/]+)/img([0-9]+)\.jpg$', 2) AS INTEGER) AS frame_no
      FROM frame_files WHERE regexp_matches(path, '^.+/([^/]+)/img([0-9]+)\.jpg$'))
WHERE frame_no IS NOT NULL
"""

PAIR_IMAGES_LABELS_SQL = f"""
SELECT l.frame_id, c.path AS image_path, l.n_boxes AS label_boxes
FROM ({LABELS_PER_FRAME_SQL}) l JOIN ({CATALOGUE_SQL}) c ON l.frame_id = c.frame_id
"""

ORPHAN_LABELS_SQL = f"""
SELECT frame_id, n_boxes FROM ({LABELS_PER_FRAME_SQL}) l
WHERE frame_id NOT IN (SELECT frame_id FROM ({CATALOGUE_SQL}))
"""

CANDIDATES_SQL = f"""
SELECT DISTINCT l.frame_id, c.seq_id
FROM ({LABELS_PER_FRAME_SQL}) l JOIN ({CATALOGUE_SQL}) c ON l.frame_id = c.frame_id
"""


def split_sql(train_n: int = DEFAULT_TRAIN, test_n: int = DEFAULT_TEST, seed: int = DEFAULT_SEED) -> str:
    """Exact-count split in DuckDB SQL: same hash order, same cut points."""
    return f"""
SELECT frame_id, CASE WHEN r <= {train_n} THEN 'train' WHEN r <= {train_n + test_n} THEN 'test'
                      ELSE 'val' END AS split
FROM (SELECT frame_id, row_number() OVER (
        ORDER BY ('0x' || substr(md5('{seed}:split:' || frame_id), 1, 8))::BIGINT, frame_id) AS r
      FROM ({CANDIDATES_SQL}))
"""


SPLIT_DATASET_JOB_SQL = split_sql()

SPLIT_COUNTS_SQL = f"""
SELECT s.split, coalesce(c.n, 0) AS n_frames
FROM (VALUES ('train'), ('test'), ('val')) s(split)
LEFT JOIN (SELECT split, count(*) AS n FROM ({SPLIT_DATASET_JOB_SQL}) GROUP BY split) c ON s.split = c.split
"""


def split_by_sequence_sql(train_share: float = 0.75, test_share: float = 0.125, seed: int = DEFAULT_SEED) -> str:
    return f"""
WITH c AS ({CANDIDATES_SQL}),
s AS (SELECT seq_id, count(*) AS n, ('0x' || substr(md5('{seed}:sequence:' || seq_id), 1, 8))::BIGINT AS u
      FROM c GROUP BY seq_id),
w AS (SELECT seq_id, n, coalesce(sum(n) OVER (ORDER BY u, seq_id ROWS BETWEEN UNBOUNDED PRECEDING
                                               AND 1 PRECEDING), 0) AS before,
             sum(n) OVER () AS total FROM s),
t AS (SELECT *, before < {train_share} * total AS is_train FROM w),
v AS (SELECT *, sum(CASE WHEN is_train THEN n ELSE 0 END) OVER () AS train_total FROM t)
SELECT c.frame_id, c.seq_id,
       CASE WHEN is_train THEN 'train' WHEN before - train_total < {test_share} * total THEN 'test'
            ELSE 'val' END AS split
FROM c JOIN v ON c.seq_id = v.seq_id
"""


SPLIT_BY_SEQUENCE_SQL = split_by_sequence_sql()

PREPARE_TRAINING_SET_SQL = f"""
SELECT b.frame_id, s.split, b.class_id, b.xc, b.yc, b.wn, b.hn
FROM (SELECT printf('%s_%06d', seq_id, frame_no) AS frame_id, category - 1 AS class_id,
             (x + w / 2) / 1024 AS xc, (y + h / 2) / 540 AS yc, w / 1024 AS wn, h / 540 AS hn
      FROM ({KEPT_SQL})) b
JOIN ({SPLIT_DATASET_JOB_SQL}) s ON b.frame_id = s.frame_id
"""

# Clear frames and finished weather copies, each with the split and boxes of its frame.
WEATHER_TRAINING_SET_SQL = f"""
WITH i AS (
  SELECT path, frame_id, 'clear' AS effect FROM ({CATALOGUE_SQL})
  UNION ALL
  SELECT f.path, left(name, length(name) - length(suffix)) AS frame_id, e.effect
  FROM (SELECT path, length, split_part(path, '/', 2) AS effect, substr(path, length('out/' || split_part(path, '/', 2) || '/') + 1) AS name
        FROM finished_files WHERE starts_with(path, 'out/')) f
  JOIN (VALUES ('rainy', '_rgan.jpg'), ('snowy', '_rgan.jpg'), ('fog', '-fsyn.jpg'), ('rain', '-rsyn.jpg'),
               ('snow', '-ssyn.jpg')) e(effect, suffix) ON f.effect = e.effect AND ends_with(f.name, e.suffix)
  WHERE f.length > 0)
SELECT i.path, i.frame_id, i.effect, s.split, l.boxes
FROM i JOIN ({SPLIT_DATASET_JOB_SQL}) s ON i.frame_id = s.frame_id JOIN ({LABELS_PER_FRAME_SQL}) l ON i.frame_id = l.frame_id
"""


def _catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Frame files by frame id, path form only (no decoding needed to pair)."""
    files = read_table(spark, root, "frame_files").select("path")
    return frame_source.frame_catalogue(files).select("frame_id", "seq_id", "path")


def pair_images_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled frames with their image file; unlabelled images drop out."""
    per_frame = label_plans.frame_labels(spark, root)
    return per_frame.join(_catalogue(spark, root), "frame_id").select(
        "frame_id", F.col("path").alias("image_path"), F.col("n_boxes").alias("label_boxes"))


def orphan_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled frames that have no image file (the error case of pairing)."""
    per_frame = label_plans.frame_labels(spark, root)
    return per_frame.join(_catalogue(spark, root), "frame_id", "left_anti").select("frame_id", "n_boxes")


def unlabelled_frames(spark: SparkSession, root: str) -> DataFrame:
    """Image files that no surviving label refers to."""
    per_frame = label_plans.frame_labels(spark, root).select("frame_id")
    frames = frame_source.read_frames(read_table(spark, root, "frame_files").select("path", "content"))
    return frames.join(per_frame, "frame_id", "left_anti").select("frame_id", "seq_id", "decoded")


def candidates(spark: SparkSession, root: str) -> DataFrame:
    """Frames with a surviving label and an image file: (frame_id, seq_id)."""
    per_frame = label_plans.frame_labels(spark, root).select("frame_id")
    return per_frame.join(_catalogue(spark, root).select("frame_id", "seq_id"), "frame_id").distinct()


def split_dataset(spark: SparkSession, root: str, train_n: int = DEFAULT_TRAIN, test_n: int = DEFAULT_TEST,
                  seed: int = DEFAULT_SEED, output: str | None = None) -> dict[str, DataFrame]:
    """Exact-count split of the candidates, with the job's reports.

    Returns ``assignment`` (frame_id, split), ``counts`` (frames per split) and
    ``orphans`` (labels without an image). With ``output``, lays out
    ``<split>/images/<frame_id>.jpg`` and ``<split>/labels/<frame_id>.txt``
    under it, and writes counts and orphans to ``reports``; inputs are never deleted.
    """
    assignment = dataset.exact_split(candidates(spark, root), train_n, test_n, seed)
    result = {
        "assignment": assignment,
        "counts": dataset.count_splits(assignment),
        "orphans": orphan_labels(spark, root),
    }
    if output:
        files = read_table(spark, root, "frame_files").select("path", "content")
        images = frame_source.frame_catalogue(files).join(assignment, "frame_id")
        write_named_files(images.select(
            F.concat_ws("/", "split", F.lit("images"), F.concat("frame_id", F.lit(".jpg"))).alias("name"),
            "content"), output)
        texts = boxes.label_file_text(label_plans.frame_labels(spark, root)) \
            .withColumn("frame_id", F.regexp_replace("file_name", r"\.txt$", "")) \
            .join(assignment, "frame_id")
        write_named_files(texts.select(
            F.concat_ws("/", "split", F.lit("labels"), "file_name").alias("name"),
            F.encode("text", "UTF-8").alias("content")), output)
        write_reports(output, {name: result[name] for name in ("counts", "orphans")})
    return result


def split_dataset_job(spark: SparkSession, root: str, train_n: int = DEFAULT_TRAIN, test_n: int = DEFAULT_TEST,
                      seed: int = DEFAULT_SEED, output: str | None = None) -> DataFrame:
    """Frames with a label and an image, cut into train, test and val by exact counts."""
    return split_dataset(spark, root, train_n, test_n, seed, output)["assignment"]


def split_counts(spark: SparkSession, root: str, train_n: int = DEFAULT_TRAIN, test_n: int = DEFAULT_TEST,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Frames per split of the exact-count split, with empty splits as zero rows."""
    return split_dataset(spark, root, train_n, test_n, seed)["counts"]


def split_by_sequence(spark: SparkSession, root: str, train_share: float = 0.75, test_share: float = 0.125,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Whole sequences to train, test and val, so neighbouring frames never cross splits."""
    return dataset.sequence_split(candidates(spark, root), train_share, test_share, seed)


def prepare_training_set(spark: SparkSession, root: str, train_n: int = DEFAULT_TRAIN,
                         test_n: int = DEFAULT_TEST, seed: int = DEFAULT_SEED,
                         output: str | None = None) -> DataFrame:
    """Normalized training boxes with their frame's split (all boxes of a frame share it).

    With ``output``, also writes the images and label files laid out by split, and as
    ``reports`` the frames per split, labels without an image, lines that do not parse
    (``quarantine``) and coordinates out of range (``warnings``).
    """
    parts = split_dataset(spark, root, train_n, test_n, seed, output)
    if output:
        found = label_plans.organise_labels(read_table(spark, root, "gt_lines"))
        write_reports(output, {name: found[name] for name in ("quarantine", "warnings")})
    per_frame = label_plans.frame_labels(spark, root)
    joined = per_frame.join(parts["assignment"], "frame_id")
    return joined.select("frame_id", "split", F.inline("boxes"))


def weather_copies(finished: DataFrame) -> DataFrame:
    """Finished images of every effect with their frame_id; other files have no row."""
    named = finished.select("path", "length", F.regexp_extract("path", r"^out/([^/]+)/", 1).alias("effect"))
    suffix = F.create_map(*[F.lit(x) for effect, (_, end) in dataset.EFFECT_SUFFIX.items() for x in (effect, end)])[F.col("effect")]
    start = F.length("effect") + len("out//") + 1
    return named.filter(F.col("path").endswith(suffix)).withColumn(
        "frame_id", F.substring("path", start, F.length("path") - start - F.length(suffix) + 1))


def weather_training_set(spark: SparkSession, root: str, train_n: int = DEFAULT_TRAIN, test_n: int = DEFAULT_TEST,
                         seed: int = DEFAULT_SEED, output: str | None = None) -> DataFrame:
    """Clear frames and their finished weather copies; all images of a frame share its split and boxes.

    With ``output``, writes a label file per image as ``<split>/labels/<effect>/<image name>.txt``, so
    rainy and snowy copies of one name keep apart, and as ``reports`` the ``empty_copies`` and the
    ``copies_without_labels``.
    """
    assigned = dataset.exact_split(candidates(spark, root), train_n, test_n, seed)
    labelled = assigned.join(label_plans.frame_labels(spark, root).select("frame_id", "boxes"), "frame_id")
    copies = weather_copies(read_table(spark, root, "finished_files"))
    images = _catalogue(spark, root).select("path", "frame_id", F.lit("clear").alias("effect")).unionByName(
        copies.filter("length > 0").select("path", "frame_id", "effect"))
    rows = images.join(labelled, "frame_id").select("path", "frame_id", "effect", "split", "boxes")
    if output:
        rows = computed_once(rows, "weather-training-set")
        stem = F.regexp_replace(F.substring_index("path", "/", -1), r"\.[^.]*$", "")
        # Clear frames of all sequences share names such as img000001, so theirs follow the frame.
        named = rows.select(F.concat_ws("/", "split", F.lit("labels"), "effect", F.when(F.col("effect") == "clear", F.col("frame_id")).otherwise(stem))
                            .alias("frame_id"), "boxes")
        write_named_files(boxes.label_file_text(named).select(
            F.col("file_name").alias("name"), F.encode("text", "UTF-8").alias("content")), output)
        write_reports(output, {"empty_copies": copies.filter("length = 0").select("path"),
                               "copies_without_labels": copies.join(assigned, "frame_id", "left_anti").select("path", "frame_id")})
    return rows


def near_train(assigned: DataFrame, window: int) -> DataFrame:
    """Per (seq_id, split) of test and val frames: how many have a train frame within ``window`` frames.

    Train frames are widened to the 2 * window + 1 frame numbers around them (a
    bounded explode), then matched on (seq_id, frame_no) with an equi-join, so
    no pairs within a sequence are formed.
    """
    frames_ = assigned.withColumn("frame_no", F.substring_index("frame_id", "_", -1).cast("int"))
    reach = frames_.filter(F.col("split") == "train").select(
        "seq_id", F.explode(F.sequence(F.col("frame_no") - window, F.col("frame_no") + window)).alias("frame_no")) \
        .distinct().withColumn("_near", F.lit(True))
    held = frames_.filter(F.col("split") != "train")
    marked = held.join(reach, ["seq_id", "frame_no"], "left")
    return marked.groupBy("seq_id", "split").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count(F.when(F.col("_near"), 1)).alias("n_near_train")) \
        .withColumn("share_near_train", F.col("n_near_train") / F.col("n_frames"))


def split_leakage_report(spark: SparkSession, root: str, window: int = 5, train_share: float = 0.75,
                         test_share: float = 0.125, seed: int = DEFAULT_SEED) -> DataFrame:
    """How much a per-frame split leaks: test and val frames with a train frame a few frames away.

    The exact-count split is cut at the given shares of the candidates (the
    counts are rounded down), the way the per-frame shuffle assigns frames.
    """
    cands = candidates(spark, root)
    n = cands.count()
    train_n, test_n = int(train_share * n), int(test_share * n)
    assigned = dataset.exact_split(cands, train_n, test_n, seed).join(cands, "frame_id")
    return near_train(assigned, window)


def split_leakage_sql(window: int = 5, train_share: float = 0.75, test_share: float = 0.125,
                      seed: int = DEFAULT_SEED) -> str:
    """DuckDB statement of the leakage report over the same candidates and split."""
    return f"""
WITH c AS ({CANDIDATES_SQL}),
n AS (SELECT count(*) AS n FROM c),
r AS (SELECT c.frame_id, c.seq_id, CAST(split_part(c.frame_id, '_', 2) AS INTEGER) AS frame_no,
             row_number() OVER (ORDER BY ('0x' || substr(md5('{seed}:split:' || c.frame_id), 1, 8))::BIGINT,
                                c.frame_id) AS k
      FROM c),
s AS (SELECT r.*, CASE WHEN k <= floor({train_share} * n.n) THEN 'train'
                       WHEN k <= floor({train_share} * n.n) + floor({test_share} * n.n) THEN 'test'
                       ELSE 'val' END AS split
      FROM r, n)
SELECT h.seq_id, h.split, count(*) AS n_frames,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM s t WHERE t.split = 'train' AND t.seq_id = h.seq_id
                                      AND abs(t.frame_no - h.frame_no) <= {window})) AS n_near_train,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM s t WHERE t.split = 'train' AND t.seq_id = h.seq_id
                                      AND abs(t.frame_no - h.frame_no) <= {window})) / count(*) AS share_near_train
FROM s h WHERE h.split <> 'train'
GROUP BY h.seq_id, h.split
"""


SPLIT_LEAKAGE_REPORT_SQL = split_leakage_sql()
