"""Model selection by k-fold cross-validation.

Scaling and category levels are fitted per fold and reused across learners. Linear learners share one
aggregation across all folds and penalties. Boosted learners that differ only in the number of rounds share
one fit, as do decision trees that differ only in depth.
"""

import logging
import math
from collections.abc import Hashable, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import add
from statistics import fmean
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from arrivalcast.errors import ModelError, summarize_error
from arrivalcast.models.data import DELAY_INPUTS, Inputs, Model, TrainingSet, lazy_once
from arrivalcast.models.design import Design, compute_designs
from arrivalcast.models.evaluation import evaluate
from arrivalcast.models.linear import LinearLearner
from arrivalcast.models.trees import BoostedLearner, TreeLearner
from arrivalcast.operators.moments import Moments, compute_grouped_moments
from arrivalcast.session import run_concurrently

log = logging.getLogger(__name__)

# Cache budget shared by concurrent fits, in rows per core (about 400 MB).
_CACHED_ROWS_PER_CORE = 1_000_000

# The hyperparameter along which a larger model can be truncated to obtain a smaller one.
_COMPLEXITY_PARAMS = {BoostedLearner: "trees", TreeLearner: "max_depth"}
_FIT_ERRORS = (ModelError, ValueError, PySparkException, Py4JJavaError)


class Learner(Protocol):
    def fit(self, data: TrainingSet) -> Model:
        """Fit a model on the training set."""


def fit(learner: Learner, rows: DataFrame, inputs: Inputs = DELAY_INPUTS) -> Model:
    """Fit a learner on the usable rows of a DataFrame."""
    return learner.fit(TrainingSet(rows, inputs))


class Folds:
    """Cross-validation splits defined by a ``fold`` column with values from 0 to ``count - 1``."""

    def __init__(self, rows: DataFrame, count: int, inputs: Inputs = DELAY_INPUTS):
        self.rows = inputs.usable(rows)
        self.numbers = range(count)
        self.inputs = inputs
        self._labels = compute_grouped_moments(self.rows, [inputs.label], "fold")
        if invalid_folds := self._labels.keys() - set(self.numbers):
            raise ModelError(
                f"folds must be numbered from 0 to {count - 1}, but there are rows in {invalid_folds}"
            )
        self._designs = lazy_once(lambda: compute_designs(self.rows, inputs, "fold"))
        self._others = [
            TrainingSet(self.rows.filter(f"fold != {fold}"), inputs)
            for fold in self.numbers
        ]

    def size(self, fold: int) -> int:
        """Return the number of rows in a fold."""
        return self._labels[fold].count if fold in self._labels else 0

    @property
    def total(self) -> int:
        return sum(map(self.size, self.numbers))

    def can_validate(self, fold: int) -> bool:
        """Return whether the fold's training and validation sets are both non-empty."""
        return 0 < self.size(fold) < self.total

    def baseline_rmse(self, fold: int) -> float | None:
        """Return the fold's RMSE for a baseline that predicts the mean label of the other folds."""
        if not self.can_validate(fold):
            return None
        held_out = self._labels[fold]
        train = _sum_excluding_fold(self._labels, fold)
        return math.sqrt(
            held_out.scatter[0, 0] / held_out.count
            + (held_out.mean[0] - train.mean[0]) ** 2
        )

    def rmse(self, learner: Learner, fold: int) -> float | None:
        """Return the fold's RMSE for a model trained only on the other folds."""
        if not self.can_validate(fold):
            return None
        if isinstance(learner, LinearLearner):
            return learner.solve(
                _sum_excluding_fold(self._designs(), fold), self.inputs
            ).rmse_on(self._designs()[fold])
        model = learner.fit(self._others[fold])
        return evaluate(
            model.predict(self.rows.filter(f"fold = {fold}")), self.inputs.label
        ).rmse

    def rmse_by_extent(
        self, learner: BoostedLearner | TreeLearner, fold: int
    ) -> dict[int, float]:
        """Return the fold's RMSE at each tree count of a boosted model, or each depth of a decision tree."""
        if not self.can_validate(fold):
            return {}
        model = learner.fit(self._others[fold])
        validation_df = self.rows.filter(f"fold = {fold}")
        if isinstance(learner, BoostedLearner):
            return dict(enumerate(model.rmse_by_tree_count(validation_df), 1))
        return dict(enumerate(model.rmse_by_depth(validation_df)))

    def refit(self, learner: Learner) -> Model:
        """Refit the learner on all folds."""
        if isinstance(learner, LinearLearner):
            return learner.solve(
                _sum_excluding_fold(self._designs(), fold=None), self.inputs
            ).model(self.rows.sparkSession)
        return fit(learner, self.rows, self.inputs)


@dataclass(frozen=True)
class Validation:
    """A candidate's RMSE per fold (None for an empty split or failed fit) and its failure reason, if any."""

    fold_rmse: tuple[float | None, ...]
    failure: str | None = None

    @property
    def mean_rmse(self) -> float | None:
        scores = [rmse for rmse in self.fold_rmse if rmse is not None]
        return fmean(scores) if scores and self.failure is None else None


def cross_validate(
    candidates: Mapping[Hashable, Learner], folds: Folds, parallelism: int | None = None
) -> dict[Hashable, Validation]:
    """Evaluate every candidate on every fold, recording failures without stopping the other candidates.

    At most ``parallelism`` fits run concurrently. A fit leaves cores idle between tree levels but also caches
    its training data, so the default is as many fits as the cache budget allows, clamped to between 2 and 6.
    Later candidates are assumed to be more expensive and start first, so cheaper ones can use the idle capacity.
    Candidates that only reuse another candidate's fit are scheduled last.
    """
    spark = folds.rows.sparkSession
    if parallelism is None:
        max_train_rows = max(
            folds.total - min(map(folds.size, folds.numbers), default=0), 1
        )
        parallelism = min(
            max(
                _CACHED_ROWS_PER_CORE
                * spark.sparkContext.defaultParallelism
                // max_train_rows,
                2,
            ),
            6,
        )
    failures = {}
    largest_learners = _map_to_largest_learners(candidates.values())
    rmse_curves = {
        (learner, fold): lazy_once(partial(folds.rmse_by_extent, learner, fold))
        for learner in largest_learners.values()
        for fold in folds.numbers
    }

    def reuses_larger_fit(name: Hashable) -> bool:
        return (
            _get_complexity(learner := candidates[name]) > 0
            and largest_learners[learner] != learner
        )

    def get_rmse_from_curve(learner: Learner, fold: int) -> float | None:
        return rmse_curves[largest_learners[learner], fold]().get(
            _get_complexity(learner)
        )

    def run_trial(name: Hashable, fold: int) -> float | None:
        try:
            if reuses_larger_fit(name):
                # If the larger model fails, this one may still succeed, so fall back to fitting it separately.
                with suppress(*_FIT_ERRORS):
                    return get_rmse_from_curve(candidates[name], fold)
            elif _get_complexity(candidates[name]) > 0:
                return get_rmse_from_curve(candidates[name], fold)
            return folds.rmse(candidates[name], fold)
        except _FIT_ERRORS as error:
            log.warning("candidate %s failed on fold %d: %s", name, fold, error)
            failures[name] = summarize_error(error)
            return None

    run_order = sorted(reversed(candidates), key=reuses_larger_fit)
    trials = {
        (name, fold): partial(run_trial, name, fold)
        for name in run_order
        for fold in folds.numbers
    }
    scores = dict(zip(trials, run_concurrently(spark, trials.values(), parallelism)))
    return {
        name: Validation(
            tuple(scores[name, fold] for fold in folds.numbers), failures.get(name)
        )
        for name in candidates
    }


def select_best_candidate(results: Mapping[Hashable, Validation]) -> Hashable:
    """Return the candidate with the lowest mean RMSE, preferring the earlier one on ties."""
    scores = {
        name: result.mean_rmse
        for name, result in results.items()
        if result.mean_rmse is not None
    }
    if not scores:
        reasons = "; ".join(
            f"{name}: {result.failure or 'too few rows'}"
            for name, result in results.items()
        )
        raise ModelError(f"no candidate could be fitted ({reasons})")
    return min(scores, key=scores.get)


def _get_complexity(learner: Learner) -> int:
    """Return a boosted learner's number of rounds, a decision tree's maximum depth, or 0 for other learners."""
    return (
        getattr(learner, _COMPLEXITY_PARAMS[type(learner)])
        if type(learner) in _COMPLEXITY_PARAMS
        else 0
    )


def _map_to_largest_learners(learners: Iterable[Learner]) -> dict[Learner, Learner]:
    """Map each tree-based learner to the most complex one with otherwise identical hyperparameters."""
    tree_learners = sorted(
        (candidate for candidate in learners if _get_complexity(candidate) > 0),
        key=_get_complexity,
    )
    base_configs = {
        learner: replace(learner, **{_COMPLEXITY_PARAMS[type(learner)]: 0})
        for learner in tree_learners
    }
    largest_by_config = {config: learner for learner, config in base_configs.items()}
    return {
        learner: largest_by_config[config] for learner, config in base_configs.items()
    }


def _sum_excluding_fold[Sums: (Moments, Design)](
    fold_stats: Mapping[Hashable, Sums], fold: int | None
) -> Sums:
    return reduce(
        add, (fold_stats[other] for other in sorted(fold_stats) if other != fold)
    )
