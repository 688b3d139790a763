"""Sampling with repeated rows, and saved splits. All rows are made up."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tripwright import schemas as S, session
from tripwright.operators import frame as FR
from tripwright.plans import model_queries as MQ
from tripwright.plans import splits_store as ST
from tripwright.plans import modelling as M


def _repeated(spark, sf_small, copies):
    frame = M.frame(spark, sf_small).where("year = 2024 and month = 2").orderBy(*S.FRAME_NAMES).limit(20)
    one = frame.limit(1).withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_i")
    return frame.unionByName(one).persist()


def test_copies_of_a_row_are_drawn_apart(spark, sf_small, monkeypatch):
    monkeypatch.setattr(FR, "COPIES_PER_CHUNK", 64)
    frame = _repeated(spark, sf_small, 500)
    samples = []
    for parts in (1, 7):
        rows = FR.sample_per_period(frame.repartition(parts), 200).collect()
        assert len(rows) == 200
        samples.append(sorted(map(str, rows)))
    assert samples[0] == samples[1]
    most = max(samples[0].count(r) for r in set(samples[0]))
    assert 150 < most < 200
    assert FR.sample_per_period(frame, 5000).count() == 520


def _most_tasks(spark, group, run):
    """Tasks of the largest stage that ``run`` starts."""
    spark.sparkContext.setJobGroup(group, "splits in small pieces")
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return max(s.numTasks for s in stages if s)


def test_splits_fold_repeated_rows_of_small_file_pieces(spark, sf_small, monkeypatch):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    monkeypatch.setattr(session, "FOLDED_BYTES", 20_000)
    size = os.path.getsize(f"{sf_small}/yellow_tripdata.parquet")
    assert _most_tasks(spark, "folded", lambda: M.splits(spark, sf_small)) >= size // 20_000 > 2
    assert spark.conf.get(setting) == before


@pytest.mark.parametrize("query", [
    MQ.feature_matrix,
    MQ.fit_elastic_net,
    MQ.fit_lasso,
    MQ.fit_ridge,
    MQ.fit_sgd,
    MQ.holdout_grid_search_elastic_net,
    MQ.holdout_grid_search_lasso,
    MQ.holdout_grid_search_ridge,
    MQ.holdout_grid_search_sgd,
    MQ.impute_median,
    MQ.lasso_path,
    MQ.mean_baseline,
], ids=lambda query: query.__name__)
def test_queries_fold_repeated_rows_of_small_file_pieces(spark, sf_small, monkeypatch, query):
    monkeypatch.setattr(session, "FOLDED_BYTES", 4_000)
    pieces = os.path.getsize(f"{sf_small}/yellow_tripdata.parquet") // 4_000
    # No other stage has as many tasks: shuffles are dealt to fewer partitions.
    assert pieces > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert _most_tasks(spark, query.__name__, lambda: query(spark, sf_small)) >= pieces


def test_saved_splits_are_reused_until_rows_are_lost(spark, sf_small, tmp_path):
    built = []

    def frame():
        built.append(1)
        return M.frame(spark, sf_small).where("year < 2025")

    root = str(tmp_path / "splits")
    first = ST.materialize(spark, root, frame, 50).groupBy("split").count().collect()
    assert {r["split"] for r in first} == {"train", "validation"}
    again = ST.materialize(spark, root, frame, 50).groupBy("split").count().collect()
    assert sorted(first) == sorted(again) and len(built) == 1
    for path in glob.glob(f"{root}/*/v-*/data/split=train/*.parquet")[:1]:
        os.rename(path, tmp_path / "lost")
    assert sorted(ST.materialize(spark, root, frame, 50).groupBy("split").count().collect()) == sorted(first)
    assert len(built) == 2
