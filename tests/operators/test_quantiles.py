import numpy as np
import pytest

from galeframe.operators.quantiles import (
    compute_clip_bounds,
    exact_percentiles,
    winsorize,
)
from tests.support.frames import create_df, collect_sorted_rows, values

SCHEMA = "row int, site string, x double"


def test_winsorize_clips_to_percentile_bounds(spark):
    records = [("a", x) for x in (0.0, 10.0, 20.0, 30.0, 100.0, None)] + [
        ("b", None),
        ("c", 5.0),
    ]
    df = create_df(
        spark, SCHEMA, [(row_id, *record) for row_id, record in enumerate(records)]
    )
    clipped_df = winsorize(df, "x", compute_clip_bounds(df, ["site"], "x"))
    assert values(clipped_df, "x", "row") == pytest.approx(
        [0.4, 10, 20, 30, 97.2, None, None, 5]
    )
    assert collect_sorted_rows(exact_percentiles(df, ["site"], "x"))[1:] == [
        ("b", 0, None, None),
        ("c", 1, 5.0, 5.0),
    ]


def test_percentiles_are_exact_for_hot_keys(spark, tiny_tasks):
    rng = np.random.default_rng(1)
    samples = {
        "hot": [*rng.normal(size=500), *[0.25] * 300],
        "cold": rng.integers(0, 4, 20).astype(float),
    }
    df = create_df(
        spark,
        SCHEMA,
        [(0, site, x) for site, sample in samples.items() for x in sample],
    )
    quantiles = {"least": 0.0, "low": 0.01, "middle": 0.5, "high": 0.99, "most": 1.0}
    result = {
        site: stats
        for site, *stats in collect_sorted_rows(
            exact_percentiles(df, ["site"], "x", quantiles)
        )
    }
    for site, sample in samples.items():
        assert result[site] == pytest.approx(
            [len(sample), *np.quantile(sample, list(quantiles.values()))], abs=1e-12
        )
