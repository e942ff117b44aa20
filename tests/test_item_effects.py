"""Item effects against a dense solver, and the history of restated days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from leadlens.operators.attribution import entity_rows
from leadlens.operators.merge import day_versions
from leadlens.plans.common import cleaned_rows
from leadlens.session import materialize


def dense_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The same minimum by small damped steps over single rows."""
    b = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ b))
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(b)), x.T @ (y - p) - b)
        b = b + move * min(1.0, 0.5 / max(np.abs(move).max(), 1e-9))
    return b


def test_history_does_not_depend_on_the_order_of_files(spark, sf_dir):
    rows = cleaned_rows(spark, sf_dir)
    files = [r[0] for r in rows.select("export_file").distinct().orderBy("export_file").collect()]
    early, late = rows.where(F.col("export_file") < files[len(files) // 2]), rows.where(F.col("export_file") >= files[len(files) // 2])
    whole = sorted(map(tuple, day_versions(None, rows).collect()), key=repr)
    for first, second in ((early, late), (late, early), (rows, late)):
        kept = materialize(day_versions(None, first))
        assert sorted(map(tuple, day_versions(kept, second).collect()), key=repr) == whole
