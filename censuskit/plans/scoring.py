"""A saved scoring pipeline: the survey's feature encoding plus a fitted forest.

The pipeline casts the analysis columns, applies the frequency dictionaries of
the prepared feature table, assembles the four-slot vector and runs the random
forest fitted on the keyed training rows.  It is fitted and saved once; a
streaming job loads it once at start and applies it to every micro-batch, so a
row's prediction depends only on the row.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import SparkSession

from censuskit import workspace
from censuskit.plans.features import prepare_features
from censuskit.plans.models import keyed_model
from censuskit.schema import CATEGORICAL_COLUMNS


def _casts() -> SQLTransformer:
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}__dbl" for c in ["agep", *CATEGORICAL_COLUMNS])
    return SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")


def forest_scoring_pipeline(spark: SparkSession, data_dir: str) -> str:
    """Fit (or reuse) the forest scoring pipeline of ``data_dir``; returns its path."""
    folder = workspace.job_dir(spark, "scoring_pipeline", data_dir) + "/model"

    def fit() -> PipelineModel:
        prepared = prepare_features(spark, data_dir)
        forest = keyed_model(spark, data_dir, "RF")
        assembler = VectorAssembler(
            inputCols=["agep__dbl", "sex_idx", "rac1p_idx", "schl_idx"], outputCol="features",
            handleInvalid="error",
        )
        return PipelineModel(stages=[_casts(), *prepared.index.indexers, assembler, forest])

    return workspace.save_model_once(spark, folder, fit)
