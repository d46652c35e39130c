"""Training logs: padded CSV files (``results.csv``) read as text lines.

Line 1 is a header of 14 padded names; each further line holds one epoch's 14
values. A resumed run repeats the header and rewrites some epochs (the later
line wins); a stopped run may leave a half line; a diverged run logs ``nan``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Output names of the 14 logged columns, in the header's order.
LOG_COLUMNS = ["epoch", "train_box_loss", "train_cls_loss", "train_dfl_loss", "precision", "recall",
               "map50", "map50_95", "val_box_loss", "val_cls_loss", "val_dfl_loss",
               "lr_pg0", "lr_pg1", "lr_pg2"]
LOSS_COLUMNS = ["train_box_loss", "train_cls_loss", "train_dfl_loss",
                "val_box_loss", "val_cls_loss", "val_dfl_loss"]


def _field(i: int):
    return F.trim(F.get(F.split("line", ","), i))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Classify each line: kind is 'row', 'header', 'blank' or 'partial' (plain expressions only)."""
    n = F.size(F.split("line", ","))
    values = [_field(i).try_cast("double") for i in range(len(LOG_COLUMNS))]
    numeric = reduce(lambda a, b: a & b, [v.isNotNull() for v in values])
    kind = (F.when(F.trim("line") == "", F.lit("blank"))
             .when(_field(0) == "epoch", F.lit("header"))
             .when((n == len(LOG_COLUMNS)) & numeric & _field(0).try_cast("int").isNotNull(), F.lit("row"))
             .otherwise(F.lit("partial")))
    return lines.select("path", "line_no", "line",
                        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("run"), kind.alias("kind"))


def read_training_log(lines: DataFrame) -> DataFrame:
    """One typed row per (run, epoch); the line with the greatest line_no wins."""
    rows = parse_log_lines(lines).filter(F.col("kind") == "row")
    typed = rows.select("run", "line_no", _field(0).try_cast("int").alias("epoch"),
                        *[_field(i).try_cast("double").alias(c) for i, c in enumerate(LOG_COLUMNS) if i > 0])
    latest = typed.groupBy("run", "epoch").agg(
        F.max_by(F.struct(*LOG_COLUMNS[1:]), F.col("line_no")).alias("v"))
    return latest.select("run", "epoch", *[F.col(f"v.{c}").alias(c) for c in LOG_COLUMNS[1:]])


def log_quarantine(lines: DataFrame) -> DataFrame:
    """Partial or malformed lines, with their file and line number."""
    return parse_log_lines(lines).filter(F.col("kind") == "partial").select("path", "line_no", "line")


def run_report(epochs: DataFrame) -> DataFrame:
    """Per run: epochs, last epoch, best epoch by mAP50-95 (NaN ignored, earliest on a tie), divergence."""
    ok = ~F.isnan("map50_95") & F.col("map50_95").isNotNull()
    best = F.max(F.when(ok, F.struct(F.col("map50_95"), (-F.col("epoch")).alias("neg_epoch"),
                                     "map50", "precision", "recall")))
    any_nan = F.max(F.greatest(*[F.isnan(c).cast("int") for c in LOSS_COLUMNS]))
    agg = epochs.groupBy("run").agg(
        F.count_distinct("epoch").cast("int").alias("n_epochs"),
        F.max("epoch").alias("last_epoch"),
        best.alias("b"),
        any_nan.alias("_nan"))
    return agg.select("run", "n_epochs", "last_epoch",
                      (-F.col("b.neg_epoch")).cast("int").alias("best_epoch"),
                      F.col("b.map50_95").alias("best_map50_95"), F.col("b.map50").alias("best_map50"),
                      F.col("b.precision").alias("best_precision"), F.col("b.recall").alias("best_recall"),
                      (F.col("_nan") == 1).alias("diverged"))
