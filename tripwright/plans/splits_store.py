"""Saved modelling splits, and the end-to-end modelling run that uses them.

The sampled, split and deduplicated rows are written partitioned by split
into a new version folder; Spark's commit marks the version complete only
once every file is in place. A later run reuses the newest complete version
holding all three splits and otherwise writes a new one, so no earlier files
are ever overwritten or removed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripwright import schemas as S
from tripwright.operators import frame as FR
from tripwright.operators import linear as L
from tripwright.operators import profile as P
from tripwright.plans import modelling as M
from tripwright.plans.saved_search import with_saved_search
from tripwright.session import narrow_file_splits
from tripwright.sources import warehouse as W


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders under ``root`` that still hold the rows recorded when they were written."""
    fs, jvm = _fs(spark, root)
    rp = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(rp):
        return []
    out = []
    for st in fs.listStatus(rp):
        v = st.getPath()
        counts = jvm.org.apache.hadoop.fs.Path(rp, v.getName().replace("v-", "rows-", 1))
        if not v.getName().startswith("v-") or not fs.exists(jvm.org.apache.hadoop.fs.Path(counts, "_SUCCESS")):
            continue
        recorded = {r["split"]: r["rows"] for r in spark.read.parquet(counts.toString()).collect() if r["rows"]}
        if split_rows(spark, v.toString()) == recorded:
            out.append((st.getModificationTime(), v.toString()))
    return [p for _, p in sorted(out)]


def read_splits(spark: SparkSession, version: str) -> DataFrame:
    """A saved version; its schema is given, as a version may have no rows."""
    frame = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(f"{version}/schema").schema)
    return spark.read.schema(frame).parquet(f"{version}/data")


def split_rows(spark: SparkSession, version: str) -> dict:
    """Rows of each split that has any."""
    return {r["split"]: r["count"] for r in read_splits(spark, version).groupBy("split").count().collect()}


def materialize(spark: SparkSession, root: str, frame: Callable[[], DataFrame], n: int = 50000,
                seed: int = 42, quick: bool = False) -> DataFrame:
    """Saved splits under ``root``: reused when complete and drawn with the same parameters, else built and saved."""
    root = f"{root.rstrip('/')}/rows={n}-seed={seed}-{'january' if quick else 'all'}"
    versions = complete_versions(spark, root)
    if not versions:
        sample = FR.sample_per_period(frame(), n, seed, quick)
        out = FR.dedup_splits(FR.split_by_year(sample))
        target = f"{root}/v-{uuid.uuid4().hex[:12]}"
        out.limit(0).write.parquet(f"{target}/schema")
        with narrow_file_splits(spark):
            out.write.partitionBy("split").parquet(f"{target}/data")
        found = split_rows(spark, target)
        counts = [(split, found.get(split, 0)) for split in FR.SPLITS]
        # Written last: without it the version doesn't count.
        spark.createDataFrame(counts, "split string, rows long").write.parquet(target.replace("/v-", "/rows-"))
        versions = [target]
    return read_splits(spark, versions[-1]).select("split", *S.FRAME_NAMES)


def stored_frame(spark: SparkSession, table: str, quick: bool = False) -> DataFrame:
    """The modelling frame of a stored wide table; only the months and columns it needs are read.

    ``quick`` takes only January of each year.
    """
    periods = [(year, month) for year in FR.SPLIT_YEARS for month in ([1] if quick else range(1, 13))]
    return FR.select_training_rows(W.scan_table(spark, table, None, periods, "partition_year", "partition_month"))


def table_version(spark: SparkSession, table: str) -> str:
    """A name for what a stored table holds now; every write gives it new files."""
    files = "\n".join(sorted(spark.table(table).inputFiles()))
    return hashlib.sha256(f"{table}\n{files}".encode()).hexdigest()[:16]


TRAINING_SCHEMA = ("split string, frame_rows bigint, sampled_rows bigint, saved_rows bigint, model string, "
                   "baseline_rmse double, model_rmse double")


def train_from_table(spark: SparkSession, table: str, root: str, rows_per_month: int = 50000, quick: bool = False,
                     seed: int = 42) -> DataFrame:
    """Sample, split, tune, compare, select, refit and test in one run over a stored wide table.

    The splits are saved under ``root`` and reused as long as the table and the parameters
    stay the same. Returns a row for each split: the frame's rows in the months taken, how many
    were sampled and saved, and the errors of the train mean and of the selected model (on test, of
    its refit on train and validation). Without train or validation rows no model is selected.
    """
    months = stored_frame(spark, table, quick).groupBy("year", "month").count().collect()
    saved = materialize(spark, f"{root.rstrip('/')}/{table_version(spark, table)}", lambda: stored_frame(spark, table, quick),
                        rows_per_month, seed, quick)
    counts = {r["split"]: r["count"] for r in saved.groupBy("split").count().collect()}
    name, errors = None, {}
    if counts.get("train"):
        ws = M.workspace_from_splits(spark, saved)
        models = {"baseline": M.baseline_model(ws)}
        if counts.get("validation"):
            choice = M.select_best(with_saved_search(ws, f"{root.rstrip('/')}/searches"))
            name, models["model"], models["refit"] = choice["model"], choice["fitted"], M.refit(ws, choice)
        errors = {(r["split"], r["model"]): r["rmse"] for r in L.metrics(ws.fm, models, ["split"]).collect()}
    rows = []
    for year, split in FR.SPLIT_YEARS.items():
        frame_rows = [r["count"] for r in months if r["year"] == year]
        rows.append((split, sum(frame_rows), sum(min(rows_per_month, n) for n in frame_rows), counts.get(split, 0), name,
                     errors.get((split, "baseline")), errors.get((split, "refit" if split == "test" else "model"))))
    return spark.createDataFrame(rows, TRAINING_SCHEMA)


def train_and_evaluate(spark: SparkSession, data_dir: str, n: int = 50000, seed: int = 42) -> DataFrame:
    """Frame, sample, split, deduplicate, save, profile, encode, tune, compare,
    select, refit and test in one run.

    Returns (section, model, params, metric, value) rows: the leaderboard on
    validation and the final comparison on test.
    """
    from tripwright.session import new_run_dir
    run_dir = new_run_dir(spark, "modelling")
    sp = materialize(spark, f"{run_dir}/splits", lambda: M.frame(spark, data_dir), n, seed)
    P.profile_report(sp).write.parquet(f"{run_dir}/profile")
    ws = with_saved_search(M.workspace_from_splits(spark, sp))
    board = M.leaderboard(ws)
    choice = M.select_best(ws)
    final = M.refit(ws, choice)
    test = {r.model: r for r in L.metrics(ws.rows("test"), {"baseline": M.baseline_model(ws),
                                                             choice["model"]: final}).collect()}
    rows = []
    for r in board:
        for metric in ("rmse", "mae", "r2", "rank"):
            rows.append(("leaderboard", r["model"], r["params"], metric, float(r[metric]) if r[metric] is not None else None))
    for name, r in test.items():
        params = "" if name == "baseline" else choice["params"]
        for metric in ("rmse", "mae", "r2"):
            rows.append(("test", name, params, metric, getattr(r, metric)))
    base, best = test["baseline"], test[choice["model"]]
    rows.append(("test", choice["model"], choice["params"], "rmse_improvement_pct",
                 (base.rmse - best.rmse) / base.rmse * 100.0))
    return spark.createDataFrame(rows, "section string, model string, params string, metric string, value double")
