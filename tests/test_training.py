"""Training logs against DuckDB statements."""

import pytest

from skyframes.plans import training
from tests.helpers import data_root, diff_rows, duck, rows_of_duck, rows_of_spark, same_rows

CASES = [
    (training.read_training_log, training.READ_TRAINING_LOG_SQL),
    (training.training_log_report, training.TRAINING_LOG_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, fn, sql):
    root = data_root(scale)
    got = fn(spark, root)
    left = rows_of_spark(got)
    right = rows_of_duck(duck(root), sql, got.columns)
    assert same_rows(left, right), diff_rows(left, right)


def test_partial_lines_are_quarantined(spark):
    rows = rows_of_spark(training.training_log_errors(spark, data_root("sf0.01")))
    assert rows and all(len(r[2].split(",")) != 14 or "" in r[2] for r in rows)
