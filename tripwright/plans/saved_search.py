"""Tuned models saved for reuse, so that one search serves every report on it.

A search is saved under a name made from the rows it saw and from its grids. Reports on the
same rows read it back; changed rows or grids have another name and are searched anew.
"""

from __future__ import annotations

import hashlib
import json
import uuid

import numpy as np
from pyspark.sql import SparkSession

from tripwright import schemas as S
from tripwright.operators.digests import digest_by
from tripwright.operators.linear import LinearModel
from tripwright.plans import modelling as M
from tripwright.session import shared_dir

SCHEMA = ("model string, family string, grid map<string,double>, params string, rmse double, mae double, r2 double, "
          "n_nonzero int, rank int, coef array<double>, intercept double, epochs int")


def search_name(ws: M.Workspace) -> str:
    """A name for the search's input: the splits' rows in any order, repeats counted, and all settings."""
    rows = sorted(tuple(r) for r in digest_by(ws.splits, ["split"], S.FRAME_NAMES).collect())
    settings = [M.RIDGE_GRID, M.LASSO_GRID, M.ELASTIC_NET_GRID, M.SGD_GRID, M.SGD_SEARCH_EPOCHS, M.SGD_SEARCH_PATIENCE,
                sorted(M.FOLD_MONTHS.items()), ws.names]
    return hashlib.sha256(json.dumps([rows, settings]).encode()).hexdigest()[:24]


def complete_searches(spark: SparkSession, folder: str) -> list[str]:
    """Searches saved in ``folder`` whose write was finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().getParent().toString() for found in fs.globStatus(path) or [])


def with_saved_search(ws: M.Workspace, root: str | None = None) -> M.Workspace:
    """``ws`` with its leaderboard of tuned models, read from ``root`` or searched for and saved there.

    ``root`` is a folder in the cluster's shared one unless given. Runs that search at the same time save a
    copy each; a stopped run leaves nothing that counts as saved.
    """
    if "leaderboard" in ws.cache:
        return ws
    folder = f"{(root or f'{shared_dir(ws.spark)}/tripwright/searches').rstrip('/')}/{search_name(ws)}"
    saved = complete_searches(ws.spark, folder)
    if saved:
        rows = ws.spark.read.schema(SCHEMA).parquet(saved[0]).orderBy("rank").collect()
        ws.cache["leaderboard"] = [
            {**r.asDict(), "fitted": LinearModel(np.array(r.coef), r.intercept, r.family, r.grid, r.epochs)} for r in rows]
        return ws
    rows = [(r["model"], r["family"], {k: float(v) for k, v in r["grid"].items()}, r["params"], r["rmse"], r["mae"], r["r2"],
             r["n_nonzero"], r["rank"], r["fitted"].coef.tolist(), float(r["fitted"].intercept), r["fitted"].epochs)
            for r in M.leaderboard(ws)]
    ws.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{uuid.uuid4().hex[:12]}")
    return ws
