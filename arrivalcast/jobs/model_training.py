"""Train, tune, select and save arrival delay models."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.models.data import DELAY_INPUTS, PREDICTION, TrainingSet
from arrivalcast.models.evaluation import evaluate
from arrivalcast.models.linear import LinearLearner
from arrivalcast.models.store import NamedModel, save_model
from arrivalcast.models.trees import BoostedLearner, TreeLearner
from arrivalcast.models.tuning import (
    Folds,
    Learner,
    select_best_candidate,
    cross_validate,
    fit,
)
from arrivalcast.operators.sampling import (
    SEED,
    sample,
    with_duplicate_index,
    with_fold,
    with_split,
)
from arrivalcast.reporting import format_table
from arrivalcast.schema import LABEL
from arrivalcast.session import run_concurrently
from arrivalcast.sources.scratch import temporary_folder
from arrivalcast.sources.tables import read_table, create_stats_table, write_table

log = logging.getLogger(__name__)

# Ordered from cheapest and most interpretable to most expensive; ties go to the earlier candidate.
CANDIDATE_LEARNERS = {
    "ridge": LinearLearner(penalty=0.1),
    "tree_5": TreeLearner(max_depth=5),
    "tree_8": TreeLearner(max_depth=8),
    "boosted": BoostedLearner(trees=20, max_depth=5),
}
NUM_FOLDS = 3
SPLIT_FRACTIONS = {"train": 0.8, "test": 0.2}

# Columns shown when logging sample predictions for a spot check.
DISPLAY_COLUMNS = ("UniqueCarrier", "DepDelay", LABEL, PREDICTION)


def train_model(
    spark: SparkSession, table_path: str, model_folder: str, candidate: str = "ridge"
) -> NamedModel:
    """Fit one candidate on the full training table and save it, overwriting any existing model."""
    artifact = NamedModel(
        candidate, fit(CANDIDATE_LEARNERS[candidate], read_table(spark, table_path))
    )
    save_model(spark, artifact, model_folder)
    log.info("saved the %s model to %s", candidate, model_folder)
    return artifact


def select_model(
    spark: SparkSession,
    table_path: str,
    model_folder: str,
    *,
    candidates: Mapping[str, Learner] = CANDIDATE_LEARNERS,
    fold_count: int = NUM_FOLDS,
    sample_fraction: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate the candidates, then refit the best one, save it and evaluate it on a held-out test set.

    Returns one row per candidate. The test set is not used for fitting or model selection. Set
    ``sample_fraction`` to run on a reproducible sample for cheaper experiments.
    """

    def assign_splits(rows: DataFrame) -> DataFrame:
        return with_split(
            with_fold(rows, fold_count, seed), SPLIT_FRACTIONS, seed, by=rows.columns
        )

    with _materialize_splits(
        DELAY_INPUTS.usable(read_table(spark, table_path)),
        assign_splits,
        sample_fraction,
        seed,
    ) as rows:
        train_df, test_df = (
            rows.filter(f"split = '{split}'").drop("split") for split in SPLIT_FRACTIONS
        )
        folds = Folds(train_df, fold_count)
        validations = cross_validate(candidates, folds)
        best = select_best_candidate(validations)
        best_model = NamedModel(best, folds.refit(candidates[best]), validations)
        save_model(spark, best_model, model_folder)

        predictions = best_model.predict(test_df)
        test_metrics = evaluate(predictions)
        log.info(
            "saved the winner, %s, to %s; on held-out flights: %s",
            best,
            model_folder,
            test_metrics,
        )
        log.info(
            "some held-out predictions:\n%s",
            format_table(predictions.select(*DISPLAY_COLUMNS)),
        )
    row_counts = (
        folds.total + test_metrics.row_count,
        folds.total,
        test_metrics.row_count,
    )
    test_scores = dict.fromkeys(candidates, (None, None)) | {
        best: (test_metrics.rmse, test_metrics.r2)
    }
    records = [
        (name, result.mean_rmse, name == best, *test_scores[name], *row_counts)
        for name, result in validations.items()
    ]
    return create_stats_table(
        spark,
        records,
        """candidate string, cv_rmse double, chosen boolean, test_rmse double, test_r2 double,
           total_rows bigint, train_rows bigint, test_rows bigint""",
    )


@contextmanager
def _materialize_splits(
    rows: DataFrame,
    draw: Callable[[DataFrame], DataFrame],
    sample_fraction: float | None = None,
    seed: int = SEED,
) -> Iterator[DataFrame]:
    """Materialize the rows, or a sample, with the fold or split assignments from ``draw`` to avoid rehashing later.

    Duplicates are indexed first, because distinct flights can have identical values in all training columns.
    """
    indexed_df = with_duplicate_index(rows)
    sampled_df = (
        indexed_df
        if sample_fraction is None
        else sample(indexed_df, sample_fraction, seed)
    )
    with temporary_folder(rows.sparkSession) as folder:
        yield write_table(draw(sampled_df), folder)


@dataclass(frozen=True)
class Grid:
    """Search space: ``penalties`` x ``l1_shares`` for linear models and ``depths`` x ``rounds`` for boosted trees."""

    penalties: Sequence[float] = (0.01, 0.1, 1.0)
    l1_shares: Sequence[float] = (0.0, 0.5, 1.0)
    depths: Sequence[int] = (3, 5)
    rounds: Sequence[int] = (10, 20)

    def candidates(self) -> Iterator[tuple[Learner, tuple]]:
        """Yield each learner with its (family, penalty, L1 ratio, depth, rounds) tuple."""
        for penalty, l1_ratio in product(self.penalties, self.l1_shares):
            yield LinearLearner(penalty, l1_ratio), (
                "linear",
                penalty,
                l1_ratio,
                None,
                None,
            )
        for depth, rounds in product(self.depths, self.rounds):
            yield BoostedLearner(rounds, depth), ("boosted", None, None, depth, rounds)


def search_grid(
    spark: SparkSession,
    table_path: str,
    model_folder: str,
    grid: Grid = Grid(),
    *,
    fold_count: int = NUM_FOLDS,
    fold_by: str | None = None,
    sample_fraction: float | None = None,
) -> DataFrame:
    """Run a cross-validated grid search, refit the best candidate on all rows and save it with all scores.

    Folds are assigned randomly, or by the integer expression ``fold_by`` modulo ``fold_count``. Returns one row per
    candidate, numbered from 1. If no candidate can be validated, none is selected and any existing model is kept.
    """
    table = DELAY_INPUTS.usable(read_table(spark, table_path))
    learners, parameters = {}, {}
    for candidate_id, candidate in enumerate(grid.candidates(), 1):
        learners[str(candidate_id)], parameters[str(candidate_id)] = candidate

    def assign_folds(rows: DataFrame) -> DataFrame:
        fold_expr = f"pmod({fold_by}, {fold_count}) AS fold"
        return (
            rows.selectExpr("*", fold_expr) if fold_by else with_fold(rows, fold_count)
        )

    skip_materialization = fold_by and sample_fraction is None
    with (
        nullcontext(assign_folds(table))
        if skip_materialization
        else _materialize_splits(table, assign_folds, sample_fraction)
    ) as rows:
        folds = Folds(rows, fold_count)
        validations = cross_validate(learners, folds)
        if best := _best_candidate_or_none(validations):
            best_model = NamedModel(
                f"{parameters[best][0]}_{best}",
                folds.refit(learners[best]),
                validations,
            )
            save_model(spark, best_model, model_folder)
            log.info(
                "saved candidate %s, %s, to %s", best, learners[best], model_folder
            )
    records = [
        (
            int(key),
            *parameters[key],
            folds.total,
            validations[key].mean_rmse,
            key == best,
        )
        for key in learners
    ]
    schema = """candidate int, family string, penalty double, l1_share double, max_depth int, rounds int,
                total_rows bigint, cv_rmse double, chosen boolean"""
    return create_stats_table(spark, records, schema)


def _best_candidate_or_none(validations: Mapping):
    if all(result.mean_rmse is None for result in validations.values()):
        log.warning("no candidate could be validated, so none is chosen")
        return None
    return select_best_candidate(validations)


def tune(
    folds: Folds, learners: Mapping[float, Learner], param_name: str, sql_type: str
) -> tuple[float | None, DataFrame]:
    """Cross-validate each hyperparameter value. Returns the best value (or None) and one row per value and fold."""
    validations = cross_validate(learners, folds)
    if (best := _best_candidate_or_none(validations)) is not None:
        log.info(
            "chose %s = %s, with a mean RMSE of %.4f",
            param_name,
            best,
            validations[best].mean_rmse,
        )
    records = [
        (
            value,
            fold,
            folds.total,
            folds.size(fold),
            rmse,
            folds.baseline_rmse(fold),
            result.mean_rmse,
            value == best,
        )
        for value, result in validations.items()
        for fold, rmse in enumerate(result.fold_rmse)
    ]
    schema = f"""{param_name} {sql_type}, fold int, total_rows bigint, validation_rows bigint,
                 rmse double, baseline_rmse double, mean_rmse double, chosen boolean"""
    return best, create_stats_table(folds.rows.sparkSession, records, schema)


def tune_ridge_penalty(
    folds: Folds, penalties: Sequence[float] = (0.01, 0.1, 1.0)
) -> DataFrame:
    """Cross-validate ridge penalties on the given folds. Additional penalties need no extra pass over the data."""
    return tune(
        folds,
        {penalty: LinearLearner(penalty) for penalty in penalties},
        "penalty",
        "double",
    )[1]


def tune_tree_depth(
    rows: DataFrame, model_folder: str, depths: Sequence[int] = (5, 8), seed: int = SEED
) -> DataFrame:
    """Cross-validate tree depths on random folds, then refit the best tree on all rows and save it."""
    learners = {depth: TreeLearner(depth, seed) for depth in depths}
    with _materialize_splits(
        DELAY_INPUTS.usable(rows), lambda df: with_fold(df, NUM_FOLDS, seed)
    ) as folds_df:
        folds = Folds(folds_df, NUM_FOLDS)
        best, scores = tune(folds, learners, "max_depth", "int")
        if best is not None:
            save_model(
                rows.sparkSession,
                NamedModel(f"tree_{best}", folds.refit(learners[best])),
                model_folder,
            )
    return scores


def boosting_curve(
    learner: BoostedLearner, table: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Fit a boosted model once and return the training and scoring RMSE for each number of ``trees``."""
    spark = table.sparkSession
    training_set = TrainingSet(table)
    model = learner.fit(training_set)
    train_rmse, score_rmse, score_count = run_concurrently(
        spark,
        [
            lambda: model.rmse_by_tree_count(training_set.rows),
            lambda: model.rmse_by_tree_count(scoring_df),
            scoring_df.count,
        ],
    )
    row_counts = model.encoding.row_count, score_count
    curve = [
        (num_trees, *row_counts, *errors)
        for num_trees, errors in enumerate(zip(train_rmse, score_rmse), 1)
    ]
    schema = "trees int, train_rows bigint, score_rows bigint, train_rmse double, score_rmse double"
    return create_stats_table(spark, curve, schema)
