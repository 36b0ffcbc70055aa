"""In-memory reference implementation of the rent model, fitted by least squares on the full design matrix."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from fairlease.operators.regression import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests.support import read_rows, run_sql


def table(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, f"SELECT * FROM {name}").to_pandas()


def station_coordinates(data_dir: str, city: str | None = None) -> np.ndarray:
    slugs = {
        row["city_slug"] for row in read_rows(data_dir, "cities") if row["city"] == city
    }
    stations = table(data_dir, "metro_stations")
    coordinates = stations.loc[
        stations.city_slug.isin(slugs) | (city is None), ["lat", "lng"]
    ].to_numpy(float)
    return coordinates[(np.isfinite(coordinates) & (coordinates != 0)).all(axis=1)]


def clean_flats(raw_df: pd.DataFrame, stations: np.ndarray) -> pd.DataFrame:
    """Filter to flats with a plausible area, then normalize, impute and derive features per row."""
    flats = raw_df[raw_df.area_sqft.between(150, 10_000)].copy()
    for column in ("floor", "lat", "lng", "bhk", "price"):
        flats[column] = flats[column].astype(float).replace([np.inf, -np.inf], np.nan)
    flats["locality"] = [
        (name or "").strip().title() or None for name in flats.locality
    ]
    flats["furnishing"] = [
        (name or "").strip().lower() or "unknown" for name in flats.furnishing
    ]
    flats["bhk"] = np.where(
        flats.bhk.isna(), np.clip(np.rint(flats.area_sqft / 450), 1, 6), flats.bhk
    ).astype(int)
    flats["floor_missing"] = flats.floor.isna() * 1
    flats["rate"] = np.rint(flats.price / flats.area_sqft * 10)
    flats["log_area"] = np.log(1 + flats.area_sqft)
    chord_lengths = np.linalg.norm(
        _vectors(flats[["lat", "lng"]].to_numpy())[:, None] - _vectors(stations), axis=2
    )
    flats["metro_km"] = (
        np.round(2 * 6371 * np.arcsin(chord_lengths.min(axis=1) / 2), 2)
        if len(stations)
        else np.nan
    )
    return flats


def filter_plausible_flats(flats: pd.DataFrame) -> pd.DataFrame:
    return flats.query("5000 <= price <= 1000000 and 200 <= rate <= 6000").copy()


@dataclass
class Fit:
    means: pd.Series
    scales: pd.Series
    coefficients: pd.Series
    intercept: float
    categories: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: pd.DataFrame,
        numeric_cols=NUMERIC_FEATURES,
        categorical_cols=CATEGORICAL_FEATURES,
    ) -> "Fit":
        values = df[list(numeric_cols)].astype(float)
        fit = cls(
            values.mean(),
            values.std(ddof=0).where(values.nunique() > 1, 1.0),
            pd.Series(),
            0.0,
            categorical_cols,
        )
        design = fit._design(df)
        label = np.log(1 + df.price)
        solution = np.linalg.lstsq(
            design - design.mean(), label - label.mean(), rcond=1e-9
        )[0]
        fit.coefficients = pd.Series(solution, design.columns)
        fit.intercept = float(label.mean() - design.mean() @ solution)
        return fit

    def score(self, df: pd.DataFrame) -> pd.Series:
        return (
            self.intercept
            + self._design(df).reindex(columns=self.coefficients.index, fill_value=0.0)
            @ self.coefficients
        )

    def terms(self) -> list[dict]:
        return [
            {
                "feature": name,
                "mean": float(self.means.get(name, 0)),
                "scale": float(self.scales.get(name, 1)),
                "coef_log": value,
            }
            for name, value in [
                *self.coefficients.items(),
                ("intercept", self.intercept),
            ]
        ]

    def _design(self, df: pd.DataFrame) -> pd.DataFrame:
        one_hot = pd.get_dummies(df[list(self.categories)], dtype=float)
        return pd.concat(
            [(df[self.means.index].astype(float) - self.means) / self.scales, one_hot],
            axis=1,
        )


def accuracy(
    df: pd.DataFrame, predictions: pd.Series | None = None
) -> dict[str, float]:
    label = np.log(1 + df.price)
    predictions = df.predicted_log if predictions is None else predictions
    residuals = df.price - (np.exp(predictions) - 1)
    r2 = 1 - ((label - predictions) ** 2).sum() / ((label - label.mean()) ** 2).sum()
    return {
        "r2": float(r2),
        "mae_rupees": float(residuals.abs().mean()),
        "rmse_rupees": float((residuals**2).mean() ** 0.5),
    }


def to_records(df: pd.DataFrame, columns: list[str]) -> list[dict]:
    """Convert the given columns to one dict per row, replacing missing values with None."""
    return [
        {name: None if pd.isna(value) else value for name, value in row.items()}
        for row in df[columns].to_dict("records")
    ]


def _vectors(coordinates: np.ndarray) -> np.ndarray:
    lat, lng = np.radians(coordinates).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )
