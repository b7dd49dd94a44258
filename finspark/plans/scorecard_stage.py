"""The credit scorecard as a stage of ``pyspark.ml`` pipelines."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from finspark.plans.scorecard import Scorecard, develop


class ScorecardModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``log_odds`` and ``score`` to accounts with their behaviour features.

    The bins, weights and coefficients are one parameter, so the model is saved
    and loaded like any other stage."""

    card = Param(Params._dummy(), "card", "the scorecard as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, card: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def scorecard(self) -> Scorecard:
        return Scorecard.from_json(self.getOrDefault(self.card))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.scorecard.transform(dataset, keep=dataset.columns)


class ScorecardEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Develops a scorecard from training accounts: ``account_id, label`` and the behaviour features."""

    def _fit(self, dataset: DataFrame) -> ScorecardModel:
        return self._copyValues(ScorecardModel(card=develop(dataset).to_json()))
