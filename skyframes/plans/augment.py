"""Weather augmentation queries and jobs over the stored frames and depth maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.functions import draws
from skyframes.functions.ids import consolidated_name, folder_and_name
from skyframes.operators import augment, dataset
from skyframes.operators.ordering import rank_within
from skyframes.operators import depth as depth_ops
from skyframes.pixels.weather import CANVAS
from skyframes.sources import frames as frame_source
from skyframes.sources.files import computed_once, write_named_files
from skyframes.sources.tables import read_table

DEFAULT_SEED = 0

SELECT_BY_MANIFEST_SQL = r"""
WITH c AS (SELECT path, printf('%s_%06d', seq_id, frame_no) AS frame_id,
                  regexp_extract(path, '^.+/([^/]+)/([^/]+)$', 1) || '_'
                  || right(regexp_extract(path, '^.+/([^/]+)/([^/]+)$', 2), 10) AS flat
           FROM (SELECT path, regexp_extract(path, '^.+/([^/]+)/img([0-9]+)\.jpg$', 1) AS seq_id,
                        TRY_CAST(regexp_extract(path, '^.+/([^/]+)/img([0-9]+)\.jpg$', 2) AS INTEGER) AS frame_no
                 FROM frame_files WHERE regexp_matches(path, '^.+/([^/]+)/img([0-9]+)\.jpg$'))
           WHERE frame_no IS NOT NULL),
m AS (SELECT manifest, line, count(*) AS n FROM manifests WHERE line <> '' GROUP BY manifest, line)
SELECT m.manifest, c.frame_id, c.path AS image_path, CAST(m.n AS INTEGER) AS n_listed
FROM m JOIN c ON m.line = c.flat
"""


def pending_sql(effect: str = "rainy") -> str:
    suffix = {"rainy": "_rgan.jpg", "snowy": "_rgan.jpg", "fog": "-fsyn.jpg", "rain": "-rsyn.jpg",
              "snow": "-ssyn.jpg"}[effect]
    return rf"""
SELECT frame_id, output_name FROM (
  SELECT printf('%s_%06d', seq_id, frame_no) AS frame_id,
         split_part(regexp_extract(path, '^.+/([^/]+)/([^/]+)$', 1) || '_'
                    || right(regexp_extract(path, '^.+/([^/]+)/([^/]+)$', 2), 10), '.', 1) || '{suffix}'
           AS output_name
  FROM (SELECT path, regexp_extract(path, '^.+/([^/]+)/img([0-9]+)\.jpg$', 1) AS seq_id,
               TRY_CAST(regexp_extract(path, '^.+/([^/]+)/img([0-9]+)\.jpg$', 2) AS INTEGER) AS frame_no
        FROM frame_files WHERE regexp_matches(path, '^.+/([^/]+)/img([0-9]+)\.jpg$'))
  WHERE frame_no IS NOT NULL)
WHERE 'out/{effect}/' || output_name NOT IN (SELECT path FROM finished_files)
"""


PENDING_FRAMES_SQL = pending_sql("rainy")


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "frame_files")


def _with_flat_name(cat: DataFrame) -> DataFrame:
    folder, name = folder_and_name(F.col("path"))
    return cat.withColumn("flat_name", consolidated_name(folder, name))


def manifest_names(manifests: DataFrame, manifest: str | None = None) -> DataFrame:
    """Listed names as a set per manifest, with how many lines name each; empty lines ignored."""
    lines = manifests if manifest is None else manifests.filter(F.col("manifest") == manifest)
    return lines.filter(F.col("line") != "").groupBy("manifest", "line") \
        .agg(F.count(F.lit(1)).cast("int").alias("n_listed"))


def select_by_manifest(spark: SparkSession, root: str, manifest: str | None = None) -> DataFrame:
    """Frames named in a manifest (exact, case-sensitive names), once each."""
    names = manifest_names(read_table(spark, root, "manifests"), manifest)
    cat = _with_flat_name(frame_source.frame_catalogue(_files(spark, root).select("path")))
    return names.join(cat, names["line"] == cat["flat_name"]).select(
        "manifest", "frame_id", F.col("path").alias("image_path"), "n_listed")


def pending_frames(spark: SparkSession, root: str, effect: str = "rainy") -> DataFrame:
    """Frames whose ``effect`` output is not among the finished files yet."""
    cat = _with_flat_name(frame_source.frame_catalogue(_files(spark, root).select("path")))
    named = cat.select("frame_id", dataset.effect_output_name(effect, F.col("flat_name")).alias("output_name"))
    done = read_table(spark, root, "finished_files").select("path")
    keyed = named.withColumn("_done_path", F.concat(F.lit(f"out/{effect}/"), F.col("output_name")))
    return keyed.join(done, keyed["_done_path"] == done["path"], "left_anti").select("frame_id", "output_name")


def pair_random_asset(spark: SparkSession, root: str, kind: str = "style", seed: int = DEFAULT_SEED) -> DataFrame:
    """One uniformly drawn style image (or streak mask) per frame, reproducibly, with replacement."""
    cat = frame_source.frame_catalogue(_files(spark, root).select("path")).select("frame_id")
    names = read_table(spark, root, "style_assets").filter(F.col("kind") == kind).select(F.col("file_name").alias("asset_file"))
    numbered = rank_within(names, [], [F.col("asset_file")], "_no")
    n = numbered.count()
    pick = F.floor(draws.uniform(seed, f"asset:{kind}", F.col("frame_id")) * n) + 1
    return cat.withColumn("_no", pick).join(numbered, "_no").select("frame_id", "asset_file")


def classified_frames(spark: SparkSession, root: str) -> DataFrame:
    """Decodable frames with luma shares, light class and size."""
    cat = frame_source.frame_catalogue(_files(spark, root).select("path", "content"))
    return augment.classify_illumination(cat, ["frame_id", "seq_id"])


def classify_illumination(spark: SparkSession, root: str) -> DataFrame:
    """Luma-histogram shares and light class (0 night, 1 dusk, 2 day, 3 bright) of each decodable frame."""
    return classified_frames(spark, root).select("frame_id", "share0", "share1", "share2", "share3",
                                                 "illumination")


def illumination_mix_per_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Share of night, dusk, day and bright frames per sequence."""
    cls = classified_frames(spark, root)
    return cls.groupBy("seq_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        *[F.avg((F.col("illumination") == c).cast("double")).alias(f"frac{c}") for c in range(4)])


def _depth_stats(spark: SparkSession, root: str) -> DataFrame:
    return depth_ops.depth_stats(read_table(spark, root, "depth_maps"))


def plan_weather(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Darkness, visibility and fog colour per paired frame and weather."""
    from skyframes.plans.depth import frames_with_keys

    keyed = frames_with_keys(_files(spark, root).select("path", "content"))
    classes = augment.classify_illumination(keyed, ["frame_id", "map_key"])
    stats = _depth_stats(spark, root).filter(F.col("max_depth").isNotNull())
    paired = classes.join(stats, classes["map_key"] == stats["depth_key"])
    return augment.plan_weather(paired, seed)


def darken_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames darkened by their fog darkness, as R, G, B values."""
    cat = frame_source.frame_catalogue(_files(spark, root).select("path", "content"))
    return augment.darken_frames(cat)


def _frames_with_maps(spark: SparkSession, root: str, frames: DataFrame | None = None) -> DataFrame:
    """Frame catalogue rows (all, or ``frames``) joined to their valid depth map."""
    if frames is None:
        frames = frame_source.frame_catalogue(_files(spark, root).select("path", "content"))
    return augment.with_maps(frames, read_table(spark, root, "depth_maps"))


def add_fog(spark: SparkSession, root: str, visibility: float = 1000.0, colour: float = 200.0,
            seed: int = DEFAULT_SEED) -> DataFrame:
    """Depth-based fog with fixed visibility and colour on every frame with a valid map."""
    return augment.add_fog(_frames_with_maps(spark, root), visibility, colour, seed)


def _planned(spark: SparkSession, root: str, weather_name: str, seed: int,
             frames: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Frames with a valid map, their light class, greatest depth and weather plan, bytes kept.

    One join (frames to maps); the class comes from one decode that keeps the
    bytes on the row, and the greatest depth and the plan are column
    expressions, so frame bytes are never shuffled back in.
    """
    pairs = _frames_with_maps(spark, root, frames)
    classes = augment.classify_illumination(
        pairs, ["frame_id", "path", "depth", "map_height", "map_width", *keep], keep_content=True)
    with_depth = classes.withColumn("max_depth", augment.greatest_depth()).filter(F.col("max_depth").isNotNull())
    return augment.with_plan(with_depth, weather_name, seed)


def add_weather(spark: SparkSession, root: str, effect: str, seed: int = DEFAULT_SEED,
                canvas=CANVAS) -> DataFrame:
    """Darken, fog and (for rain and snow) streak or flake layers on every frame with a valid map."""
    planned = _planned(spark, root, effect, seed)
    return augment.apply_weather(planned, effect, seed, canvas)


def add_rain(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rainy frames: light fog plus two streak layers blended by local brightness."""
    return add_weather(spark, root, "rain", seed).select("frame_id", "height", "width", "illumination",
                                                         "visibility", "content")


def add_snow(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Snowy frames: light fog plus screen-blended flake layers."""
    return add_weather(spark, root, "snow", seed).select("frame_id", "height", "width", "illumination",
                                                         "visibility", "content")


OUTPUT_SUFFIX = {"fog": "-fsyn.jpg", "rain": "-rsyn.jpg", "snow": "-ssyn.jpg"}


def augmentation_job(spark: SparkSession, root: str, effect: str, seed: int = DEFAULT_SEED,
                     manifest: str | None = None, output: str | None = None, canvas=CANVAS) -> DataFrame:
    """Manifest-selected frames with a valid depth map, rendered with ``effect``.

    Names listed in the manifests (non-blank, as a set, exact match) select
    frames; frames without a depth map are skipped. With ``output``, each image
    is written as ``output/<output_name>``.
    """
    names = manifest_names(read_table(spark, root, "manifests"), manifest).select("line").distinct()
    cat = _with_flat_name(frame_source.frame_catalogue(_files(spark, root).select("path", "content")))
    selected = cat.join(names, cat["flat_name"] == names["line"], "left_semi")
    planned = _planned(spark, root, effect, seed, selected, keep=("flat_name",))
    rendered = augment.apply_weather(planned, effect, seed, canvas, keep=["flat_name"])
    out = rendered.select(
        F.concat(F.regexp_replace("flat_name", r"\.[^./]*$", ""), F.lit(OUTPUT_SUFFIX[effect])).alias("output_name"),
        "height", "width", "illumination", "visibility", "fog_colour", "content")
    if output:
        out = computed_once(out, "rendered")
        write_named_files(out.select(F.col("output_name").alias("name"), "content"), output)
    return out


def fog_augmentation_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                         output: str | None = None) -> DataFrame:
    """Foggy copies of the manifest-selected frames that have depth maps."""
    return augmentation_job(spark, root, "fog", seed, output=output)


def rain_augmentation_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                          output: str | None = None) -> DataFrame:
    """Rainy copies of the manifest-selected frames that have depth maps."""
    return augmentation_job(spark, root, "rain", seed, output=output).drop("fog_colour")


def snow_augmentation_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                          output: str | None = None) -> DataFrame:
    """Snowy copies of the manifest-selected frames that have depth maps."""
    return augmentation_job(spark, root, "snow", seed, output=output).drop("fog_colour")
