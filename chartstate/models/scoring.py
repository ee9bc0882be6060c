"""Shared model utilities for persisting fitted pipelines and reporting evaluation metrics."""

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from chartstate.sources.files import Location

SEED = 2025


@dataclass(frozen=True)
class ScoringResult:
    """A model's scored rows and evaluation metrics. A metric is ``None`` if it has no data."""

    rows: DataFrame
    metrics: dict[str, float | None] = field(default_factory=dict)


def save_and_reload(model: PipelineModel, location: Location) -> PipelineModel:
    """Save a model to a new location and reload it, so that scoring uses the persisted model."""
    model.save(location.path)
    return PipelineModel.load(location.path)
