"""Explainable anomaly detection for large tables and folders of CSV files, on Spark."""

import sys

from pyspark import cloudpickle

from outskirts.errors import InputError, UnfinishedRunError
from outskirts.operators.forest import Forest
from outskirts.operators.preparation import Preparation, prepare_features
from outskirts.plans.job import AnomalyJob, detect_anomalies, read_report
from outskirts.plans.model import AnomalyModel, ImportedForest, fit_model
from outskirts.session import build_session
from outskirts.settings import Settings
from outskirts.sources.csv_files import CsvFiles

__all__ = [
    "AnomalyJob",
    "AnomalyModel",
    "CsvFiles",
    "Forest",
    "ImportedForest",
    "InputError",
    "Preparation",
    "Settings",
    "UnfinishedRunError",
    "build_session",
    "detect_anomalies",
    "fit_model",
    "prepare_features",
    "read_report",
]

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
