"""Training-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframes.sources import training_log
from skyframes.sources.tables import read_table

_FIELDS = "list_transform(string_split(line, ','), lambda f: trim(f))"

READ_TRAINING_LOG_SQL = f"""
WITH p AS (SELECT regexp_extract(path, '([^/]+)/[^/]+$', 1) AS run, line_no, {_FIELDS} AS f
           FROM log_lines WHERE trim(line) <> ''),
r AS (SELECT * FROM p WHERE f[1] <> 'epoch' AND len(f) = 14
        AND len(list_filter(f, lambda v: TRY_CAST(v AS DOUBLE) IS NULL)) = 0
        AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL),
t AS (SELECT run, line_no, TRY_CAST(f[1] AS INTEGER) AS epoch,
             TRY_CAST(f[2] AS DOUBLE) AS train_box_loss, TRY_CAST(f[3] AS DOUBLE) AS train_cls_loss,
             TRY_CAST(f[4] AS DOUBLE) AS train_dfl_loss, TRY_CAST(f[5] AS DOUBLE) AS precision,
             TRY_CAST(f[6] AS DOUBLE) AS recall, TRY_CAST(f[7] AS DOUBLE) AS map50,
             TRY_CAST(f[8] AS DOUBLE) AS map50_95, TRY_CAST(f[9] AS DOUBLE) AS val_box_loss,
             TRY_CAST(f[10] AS DOUBLE) AS val_cls_loss, TRY_CAST(f[11] AS DOUBLE) AS val_dfl_loss,
             TRY_CAST(f[12] AS DOUBLE) AS lr_pg0, TRY_CAST(f[13] AS DOUBLE) AS lr_pg1,
             TRY_CAST(f[14] AS DOUBLE) AS lr_pg2,
             row_number() OVER (PARTITION BY run, TRY_CAST(f[1] AS INTEGER) ORDER BY line_no DESC) AS k
      FROM r)
SELECT * EXCLUDE (line_no, k) FROM t WHERE k = 1
"""

TRAINING_LOG_REPORT_SQL = f"""
WITH e AS ({READ_TRAINING_LOG_SQL}),
b AS (SELECT run, epoch, map50_95, map50, precision, recall,
             row_number() OVER (PARTITION BY run ORDER BY map50_95 DESC, epoch) AS k
      FROM e WHERE NOT isnan(map50_95)),
a AS (SELECT run, CAST(count(DISTINCT epoch) AS INTEGER) AS n_epochs, max(epoch) AS last_epoch,
             bool_or(isnan(train_box_loss) OR isnan(train_cls_loss) OR isnan(train_dfl_loss)
                     OR isnan(val_box_loss) OR isnan(val_cls_loss) OR isnan(val_dfl_loss)) AS diverged
      FROM e GROUP BY run)
SELECT a.run, a.n_epochs, a.last_epoch, b.epoch AS best_epoch, b.map50_95 AS best_map50_95,
       b.map50 AS best_map50, b.precision AS best_precision, b.recall AS best_recall, a.diverged
FROM a LEFT JOIN (SELECT * FROM b WHERE k = 1) b ON a.run = b.run
"""


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines").select("path", "line_no", "line")


def read_training_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed epochs of every run's training log."""
    return training_log.read_training_log(_lines(spark, root))


def training_log_errors(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: partial or malformed log lines."""
    return training_log.log_quarantine(_lines(spark, root))


def training_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run: epochs completed, best epoch by mAP50-95 and its scores, divergence."""
    return training_log.run_report(training_log.read_training_log(_lines(spark, root)))
