"""Train models on warehouse tables and save them for later runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from lakesteward import schemas
from lakesteward.config import DEFAULTS, Settings
from lakesteward.models.emissions import (
    EmissionsModel,
    compute_held_out_error,
    get_latest_report_metrics,
)
from lakesteward.models.sensitivity import SensitivityModel, extract_column_sets
from lakesteward.sources.scratch import materialize
from lakesteward.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EMISSIONS_MODEL_TABLE = "emissions_model"
EMISSIONS_ERROR_TABLE = "emissions_model_error"
SENSITIVITY_MODEL_TABLE = "sensitivity_model"


def train_emissions_model(
    warehouse: Warehouse, table_name: str = "environmental"
) -> DataFrame:
    """Fit and save the emissions model, save and log its held-out error, and return its predictions."""
    latest_metrics = materialize(get_latest_report_metrics(warehouse.read(table_name)))
    model = EmissionsModel.fit(latest_metrics).save(
        warehouse.table(EMISSIONS_MODEL_TABLE)
    )
    predictions = model.estimate(latest_metrics)
    key_count, error = (
        warehouse.table(EMISSIONS_ERROR_TABLE)
        .replace(compute_held_out_error(predictions))
        .first()
    )
    log.info(
        "emissions model: median relative error %s on %d held-out keys",
        error,
        key_count,
    )
    return predictions


def train_sensitivity_model(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save the sensitivity model, and return its suggested classes for unclassified tables."""
    column_sets = materialize(
        extract_column_sets(
            warehouse.read(schemas.METADATA_TABLE), settings.table_classes
        )
    )
    return (
        SensitivityModel.fit(column_sets)
        .save(warehouse.table(SENSITIVITY_MODEL_TABLE))
        .suggest(column_sets)
    )
