"""Test model jobs on the sample tables for correct output rows and out-of-sample predictive skill."""

import numpy as np
import pandas as pd
import pytest

from galeframe.queries import streams
from galeframe.queries.climate_sql import (
    FORECAST_CALENDAR,
    SCENARIO_EXPANSION,
    WIND_CLIMATOLOGY,
)
from galeframe.queries.inputs_sql import TIMESTAMPED_READINGS, NON_NULL_SPEEDS
from galeframe.queries.labels_sql import (
    MONTH_PARITY_SPLIT,
    PLANT_INPUT_CHECK,
    TRAINING_LABELS,
)
from galeframe.queries.streams_sql import STREAM_FEED_INGEST
from tests.support.frames import assert_scalable, run_sql, to_pandas


class ExpectedModelData:
    """Expected inputs for the model jobs, computed with reference SQL."""

    def __init__(self, folder: str):
        self.folder = folder
        labels = self.sql(
            f"from ({MONTH_PARITY_SPLIT}) semi join ({TIMESTAMPED_READINGS}) using (plant_name)"
        )
        self.training = labels[labels.split == "train"]
        self.held_out = labels[
            (labels.split == "holdout")
            & labels.plant_name.isin(self.training.plant_name)
        ]
        self.energy = self.training.groupby("plant_name").energy_kwh
        self.plants = self.sql("from plants").set_index("plant_name")
        label_counts = self.energy.size()
        self.qualifying = set(label_counts.index)
        self.learnable = set(label_counts[label_counts >= 300].index) & set(
            self.sql(NON_NULL_SPEEDS).plant_name
        )

    def sql(self, query: str) -> pd.DataFrame:
        return run_sql(self.folder, query).to_pandas()

    def median(self, df: pd.DataFrame, metric_fn) -> float:
        """Return the median of a per-plant metric across plants with enough training data."""
        return np.nanmedian(
            [
                metric_fn(plant_df)
                for plant, plant_df in df.groupby("plant_name")
                if plant in self.learnable
            ]
        )

    def with_usual_wind(
        self, df: pd.DataFrame, time_col: str, climatology_sql: str = WIND_CLIMATOLOGY
    ) -> pd.DataFrame:
        return df.assign(month=df[time_col].dt.month, hour=df[time_col].dt.hour).merge(
            self.sql(climatology_sql)
        )

    def follows_wind(
        self,
        df: pd.DataFrame,
        time_col: str,
        value_col: str,
        climatology_sql: str = WIND_CLIMATOLOGY,
    ) -> float:
        joined_df = self.with_usual_wind(df, time_col, climatology_sql)
        return self.median(
            joined_df,
            lambda plant_df: plant_df[value_col].corr(plant_df.wind_speed_mps),
        )

    def is_plausible(self, df: pd.DataFrame, value_col: str) -> bool:
        labels = self.sql(TRAINING_LABELS)
        peak_energy = labels.energy_kwh.abs().groupby(labels.plant_name).max()
        return (df[value_col].abs() <= 1.25 * df.plant_name.map(peak_energy)).all()


@pytest.fixture(scope="module")
def sample(medium_dir) -> ExpectedModelData:
    return ExpectedModelData(medium_dir)


@pytest.fixture(autouse=True)
def scalable_plans(stored_plans):
    yield
    assert_scalable(*stored_plans)


def rmse(errors) -> float:
    return np.sqrt(np.mean(np.square(errors)))


def relative_rmse(df: pd.DataFrame) -> float:
    return rmse(df.predicted_kwh - df.energy_kwh) / rmse(
        df.baseline_kwh - df.energy_kwh
    )


def keys(df: pd.DataFrame, *columns: str) -> list[tuple]:
    return sorted(df[list(columns)].itertuples(index=False, name=None))


def assert_validation_split(result_df: pd.DataFrame, sample: ExpectedModelData) -> None:
    expected = {}
    for plant, plant_df in sample.training.groupby("plant_name"):
        month = plant_df.end_datetime.dt.to_period("M")
        train = plant_df.energy_kwh[month < month.max()]
        validation = plant_df.energy_kwh[month == month.max()]
        if len(train):
            expected[plant] = pytest.approx(
                (len(train), len(validation), rmse(validation - train.mean()))
            )
    actual = {
        row.plant_name: (row.fit_rows, row.validation_rows, row.baseline_rmse)
        for row in result_df.itertuples()
    }
    assert actual == expected


def test_streaming_predictions_cover_scorable_messages_and_correlate_with_wind(
    spark, sample
):
    scores = to_pandas(streams.stream_yield_scoring(spark, sample.folder))
    messages = sample.sql(STREAM_FEED_INGEST)
    scorable = messages[
        messages.plant_name.isin(sample.qualifying) & messages.wind_speed_mps.notna()
    ]
    assert keys(scores, "message_id", "dt", "wind_speed_mps") == keys(
        scorable, "message_id", "dt", "wind_speed_mps"
    )
    assert (scores.predicted_kwh >= 0).all()
    assert (
        sample.median(
            scores,
            lambda plant_df: plant_df.predicted_kwh.rank().corr(
                plant_df.wind_speed_mps.rank()
            ),
        )
        > 0.8
    )
