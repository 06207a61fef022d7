"""Test jobs with random or approximate output against exact reference results."""

import math

import numpy as np
import pytest
from hearthcast.model.features import TrainingSet
from hearthcast.operators.panel import build_panel
from hearthcast.sources.catalog import load_sources
from tests.awkward import HOT_KEY
from tests.comparison import get_reference_pandas_df


def test_medians_from_train_excludes_validation_rows(spark, awkward):
    training_set = TrainingSet.prepare(
        build_panel(load_sources(spark, awkward)), medians_from_train=True
    )
    keys = ["fips", "year", "month"]
    splits_pdf = get_reference_pandas_df(awkward, "split_features")[
        [*keys, "side"]
    ].drop_duplicates()
    train_pdf = (
        get_reference_pandas_df(awkward, "labelled_panel")
        .merge(splits_pdf)
        .query("side == 'train'")
    )
    assert training_set.scaling.fills[0] == pytest.approx(train_pdf.avg_temp_f.median())
    assert len(splits_pdf.set_index(keys).sort_index().loc[[HOT_KEY]]) == 1
