"""Tests for model selection by cross-validation."""

import math
import threading

import pytest

from arrivalcast.errors import ModelError
from arrivalcast.jobs import model_training
from arrivalcast.jobs.model_training import (
    CANDIDATE_LEARNERS,
    SPLIT_FRACTIONS,
    Grid,
    search_grid,
    select_model,
    tune_tree_depth,
)
from arrivalcast.models.store import load_model
from arrivalcast.models.trees import BoostedLearner, TreeLearner
from arrivalcast.models.tuning import Folds, cross_validate
from arrivalcast.operators.sampling import with_duplicate_index, with_split
from arrivalcast.queries.modelling import grid_search_job, model_selection_job
from arrivalcast.schema import LABEL, NUMERIC_INPUTS
from arrivalcast.sources.tables import read_table, write_table
from tests.brute_force import DenseLinear, r_squared, rmse, training_rows


class FailingEstimator:
    def fit(self, data):
        raise ValueError("cannot learn")


@pytest.mark.side_by_side
def test_selects_lowest_cv_rmse_and_generalizes_to_test_set(spark, larger_data_dir):
    results = {
        row.candidate: row
        for row in model_selection_job(spark, larger_data_dir).collect()
    }
    assert list(results) == ["ridge", "tree_5", "tree_8", "boosted"]
    (best,) = (row for row in results.values() if row.chosen)
    assert best.cv_rmse == min(row.cv_rmse for row in results.values())
    assert all(
        (row.test_rmse is not None) == (row.test_r2 is not None) == row.chosen
        for row in results.values()
    )

    rows = training_rows(larger_data_dir)
    assert best.train_rows + best.test_rows == best.total_rows == len(rows)
    assert abs(best.test_rows - 0.2 * len(rows)) < 5 * math.sqrt(0.16 * len(rows))
    assert max(best.cv_rmse, best.test_rmse) < 1.15 * rmse(
        DenseLinear(rows).predict(rows), rows[LABEL]
    )


def test_best_candidate_is_refitted_on_train_split_and_saved(
    spark, table_folder, tmp_path, reports
):
    candidates = {
        "broken": FailingEstimator(),
        "first": CANDIDATE_LEARNERS["ridge"],
        "twin": CANDIDATE_LEARNERS["ridge"],
    }
    failed, first, duplicate = select_model(
        spark, table_folder, str(tmp_path), candidates=candidates
    ).collect()
    assert (failed.cv_rmse, failed.chosen, first.chosen, duplicate.chosen) == (
        None,
        False,
        True,
        False,
    )
    assert (
        "candidate broken failed" in reports.text
        and "held-out predictions" in reports.text
    )

    rows = with_split(
        with_duplicate_index(read_table(spark, table_folder)), SPLIT_FRACTIONS
    ).toPandas()
    rows = rows.dropna(subset=list(NUMERIC_INPUTS))
    train, test = (rows[rows["split"] == split] for split in SPLIT_FRACTIONS)
    expected = DenseLinear(train).predict(test)
    assert first.test_rmse == pytest.approx(rmse(expected, test[LABEL]))
    assert first.test_r2 == pytest.approx(r_squared(expected, test[LABEL]))

    saved = load_model(spark, str(tmp_path))
    assert (saved.name, saved.form, saved.validations["first"].mean_rmse) == (
        "first",
        "tuned",
        first.cv_rmse,
    )
    assert saved.validations["broken"].failure == "ValueError: cannot learn"


def test_sample_fraction_reduces_row_count(spark, awkward_dir, table_folder, tmp_path):
    ridge = {"ridge": CANDIDATE_LEARNERS["ridge"]}
    (result,) = select_model(
        spark, table_folder, str(tmp_path), candidates=ridge, sample_fraction=0.5
    ).collect()
    assert result.total_rows == pytest.approx(
        len(training_rows(awkward_dir)) / 2, rel=0.15
    )


def test_raises_and_saves_nothing_when_all_candidates_fail(
    spark, table_folder, tmp_path
):
    with pytest.raises(ModelError, match="no candidate.*cannot learn"):
        select_model(
            spark,
            table_folder,
            str(tmp_path),
            candidates={"broken": FailingEstimator()},
        )
    assert not any(tmp_path.iterdir())


def test_duplicate_rows_are_assigned_to_splits_and_folds_independently(
    spark, table_folder, tmp_path
):
    base_df = write_table(
        read_table(spark, table_folder).dropna().limit(12), str(tmp_path / "few")
    )
    duplicated_df = base_df.selectExpr("*", "explode(sequence(1, 1000)) AS day").drop(
        "day"
    )
    test_counts = set()
    for num_partitions in (1, 7):
        df = write_table(
            duplicated_df.repartition(num_partitions), str(tmp_path / "table")
        )
        ridge = {"ridge": CANDIDATE_LEARNERS["ridge"]}
        (result,) = select_model(
            spark, str(tmp_path / "table"), str(tmp_path / "model"), candidates=ridge
        ).collect()
        assert abs(result.test_rows - 2400) < 5 * math.sqrt(0.16 * 12_000)
        test_counts.add(result.test_rows)
    assert len(test_counts) == 1
    for fold in tune_tree_depth(df, str(tmp_path / "model"), depths=[1]).collect():
        assert abs(fold.validation_rows - 4000) < 5 * math.sqrt(12_000 * 2 / 9)


@pytest.mark.side_by_side
def test_grid_search_evaluates_all_combinations(spark, awkward_dir):
    scores = grid_search_job(spark, awkward_dir).orderBy("candidate").collect()
    rows = training_rows(awkward_dir)
    linear = [
        ("linear", penalty, l1_ratio, None, None)
        for penalty in (0.01, 0.1, 1.0)
        for l1_ratio in (0.0, 0.5, 1.0)
    ]
    boosted = [
        ("boosted", None, None, depth, rounds)
        for depth in (3, 5)
        for rounds in (10, 20)
    ]
    assert [row[:7] for row in scores] == [
        (n, *params, len(rows)) for n, params in enumerate(linear + boosted, 1)
    ]
    assert [row for row in scores if row.chosen] == [
        min(scores, key=lambda row: row.cv_rmse)
    ]

    for candidate in (scores[3], scores[7], scores[8]):
        fold_rmses = []
        for holdout_mask in (rows["Month"] % 3 == fold for fold in range(3)):
            reference = DenseLinear(rows[~holdout_mask], candidate.penalty)
            if candidate.l1_share:
                reference.weights, reference.intercept = reference.elastic_net(
                    candidate.penalty, candidate.l1_share
                )
            fold_rmses.append(
                rmse(reference.predict(rows[holdout_mask]), rows[holdout_mask][LABEL])
            )
        assert candidate.cv_rmse == pytest.approx(sum(fold_rmses) / 3, rel=1e-4)


def test_truncated_ensemble_rmse_matches_standalone_fit(spark, table_folder):
    folds = Folds(
        read_table(spark, table_folder).selectExpr("*", "pmod(Month, 2) AS fold"), 2
    )
    results = cross_validate(
        {rounds: BoostedLearner(rounds, 2) for rounds in (2, 3)}, folds
    )
    assert results[2].fold_rmse[0] == pytest.approx(folds.rmse(BoostedLearner(2, 2), 0))


def test_sampled_grid_search_logs_failed_candidate_and_saves_scores(
    spark, table_folder, tmp_path, reports
):
    grid = Grid(penalties=[0.1], l1_shares=[2.0, 0.5], depths=[])
    failed, succeeded = search_grid(
        spark, table_folder, str(tmp_path), grid, fold_count=4, sample_fraction=0.5
    ).collect()
    assert (failed.cv_rmse, succeeded.chosen) == (
        None,
        True,
    ) and "candidate 1 failed" in reports.text
    saved = load_model(spark, str(tmp_path))
    assert (saved.name, len(saved.validations["2"].fold_rmse)) == ("linear_2", 4)
    assert saved.model.encoding.row_count == succeeded.total_rows


def test_shallower_trees_reuse_deepest_fit_and_match_standalone_rmse(
    spark, table_folder, monkeypatch
):
    folds = Folds(
        read_table(spark, table_folder).selectExpr("*", "pmod(Month, 2) AS fold"), 2
    )
    expected = {depth: folds.rmse(TreeLearner(depth), 0) for depth in (2, 6)}
    fitted_depths = []
    original_fit = TreeLearner.fit
    monkeypatch.setattr(
        TreeLearner,
        "fit",
        lambda self, data: fitted_depths.append(self.max_depth)
        or original_fit(self, data),
    )
    results = cross_validate({depth: TreeLearner(depth) for depth in expected}, folds)
    assert {
        depth: result.fold_rmse[0] for depth, result in results.items()
    } == pytest.approx(expected, rel=1e-12)
    assert fitted_depths == [6, 6]


def test_invalid_depth_does_not_fail_shallower_candidate(spark, table_folder):
    folds = Folds(
        read_table(spark, table_folder).selectExpr("*", "pmod(Month, 2) AS fold"), 2
    )
    results = cross_validate({depth: TreeLearner(depth) for depth in (1, 99)}, folds)
    assert results[99].failure and results[1].mean_rmse > 0


def test_fold_assignment_is_not_recomputed_on_each_pass(
    spark, table_folder, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        model_training, "Folds", lambda df, count: df.explain(True) or Folds(df, count)
    )
    select_model(
        spark,
        table_folder,
        str(tmp_path),
        candidates={"ridge": CANDIDATE_LEARNERS["ridge"]},
    )
    plan = capsys.readouterr().out
    assert "fold" in plan and "xxhash64" not in plan


@pytest.mark.parametrize(
    "rows_per_core, together", [(100_000, True), (1_000_000, False)]
)
def test_all_folds_train_concurrently_only_when_data_fits_in_memory(
    spark, rows_per_core, together
):
    barrier = threading.Barrier(3, timeout=2)

    class BarrierFolds(Folds):
        def __init__(self):
            self.rows, self.numbers = spark.range(0), range(3)

        def size(self, fold):
            return rows_per_core * spark.sparkContext.defaultParallelism

        def rmse(self, learner, fold):
            try:
                return float(barrier.wait())
            except threading.BrokenBarrierError:
                return None

    validation = cross_validate({"ridge": CANDIDATE_LEARNERS["ridge"]}, BarrierFolds())[
        "ridge"
    ]
    assert validation.mean_rmse == (1 if together else None)
