"""In-memory reference implementations of the models, using data prepared by DuckDB."""

from collections import Counter

import numpy as np
import pandas as pd

from arrivalcast.queries.scoring_sql import SCORING_TABLE
from arrivalcast.queries.training_sql import TRAINING_TABLE
from arrivalcast.schema import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS
from tests.compare import connect


def query_pandas(statement: str, data_dir: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        result = connection.sql(statement)
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def training_rows(data_dir: str) -> pd.DataFrame:
    return query_pandas(TRAINING_TABLE, data_dir).dropna(subset=list(NUMERIC_INPUTS))


def scoring_rows(data_dir: str) -> pd.DataFrame:
    return query_pandas(SCORING_TABLE, data_dir)


def add_predictions(model: "DenseLinear", rows: pd.DataFrame) -> pd.DataFrame:
    return rows.assign(prediction=model.predict(rows))


def to_tuples(rows: pd.DataFrame) -> list[tuple]:
    return [
        tuple(None if pd.isna(value) else value for value in row)
        for row in rows.itertuples(index=False)
    ]


def decile_baseline_rmse(rows: pd.DataFrame) -> float:
    """Return the RMSE of predicting the mean arrival delay within each departure delay decile."""
    deciles = pd.qcut(rows["DepDelay"], 10, labels=False, duplicates="drop")
    return rmse(rows.groupby(deciles)[LABEL].transform("mean"), rows[LABEL])


def rmse(predictions, labels) -> float:
    return float(np.sqrt(np.mean((np.asarray(predictions) - np.asarray(labels)) ** 2)))


def r_squared(predictions, labels) -> float | None:
    variance = float(np.var(labels))
    return 1 - rmse(predictions, labels) ** 2 / variance if variance else None


class DenseLinear:
    """Regularised least squares regression on the full dense design matrix."""

    def __init__(
        self, rows: pd.DataFrame, penalty: float = 0.1, left_out: str | None = None
    ):
        numeric, categorical = (
            [c for c in columns if c != left_out]
            for columns in (NUMERIC_INPUTS, CATEGORICAL_INPUTS)
        )
        self.mean = rows[numeric].mean()
        self.deviation = rows[numeric].std()
        self.levels = [
            (column, level)
            for column in categorical
            for level in Counter(rows[column].dropna())
        ]
        self.names = [*numeric, *(f"{column}={level}" for column, level in self.levels)]
        self.x = self.design(rows)
        self.y = rows[LABEL].to_numpy(float)
        penalty_matrix = np.diag(
            np.sqrt(len(self.y) * penalty / self.y.std()) * self.x.std(axis=0)
        )
        x_augmented = np.vstack([self.x - self.x.mean(axis=0), penalty_matrix])
        self.weights = np.linalg.lstsq(
            x_augmented, np.pad(self.y - self.y.mean(), (0, len(penalty_matrix)))
        )[0]
        self.intercept = self.y.mean() - self.x.mean(axis=0) @ self.weights

    def design(self, rows: pd.DataFrame) -> np.ndarray:
        scaled = ((rows[self.mean.index] - self.mean) / self.deviation).to_numpy(float)
        return np.column_stack(
            [
                scaled,
                *(
                    (rows[column] == level).to_numpy(float)
                    for column, level in self.levels
                ),
            ]
        )

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return self.design(rows) @ self.weights + self.intercept

    def elastic_net_objective(
        self, weights: np.ndarray, intercept: float, penalty: float, l1_ratio: float
    ) -> float:
        scaled_weights = weights * self.x.std(axis=0)
        lasso = 2 * l1_ratio * np.abs(scaled_weights).sum()
        ridge = (1 - l1_ratio) * (scaled_weights**2).sum() / self.y.std()
        return rmse(self.x @ weights + intercept, self.y) ** 2 + penalty * (
            lasso + ridge
        )

    def elastic_net(self, penalty: float, l1_ratio: float) -> tuple[np.ndarray, float]:
        """Fit an elastic net by coordinate descent and return its weights and intercept."""
        x_std = self.x.std(axis=0)
        x_scaled = (self.x - self.x.mean(axis=0)) / x_std
        gram = x_scaled.T @ x_scaled / len(self.y)
        xty = x_scaled.T @ self.y / len(self.y)
        scaled_weights = np.zeros(len(x_std))
        for _ in range(2000):
            for j in range(len(scaled_weights)):
                rho = xty[j] - gram[j] @ scaled_weights + scaled_weights[j]
                soft_thresholded = np.sign(rho) * max(abs(rho) - penalty * l1_ratio, 0)
                scaled_weights[j] = soft_thresholded / (
                    1 + penalty * (1 - l1_ratio) / self.y.std()
                )
        return scaled_weights / x_std, self.y.mean() - self.x.mean(axis=0) @ (
            scaled_weights / x_std
        )
