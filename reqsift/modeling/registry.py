"""Model registry using the ``stored_models`` and ``model_features`` table schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.modeling.detectors import Detectors
from reqsift.modeling.entries import INTERCEPT
from reqsift.sources.outputs import write_table
from reqsift.sources.tables import read_table

_MODELS = "stored_models"
_FEATURES = "model_features"
