"""Persist a trained language model as Parquet so that later jobs can score other corpora without retraining."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from hoodscope.llm.language_model import LanguageModel
from hoodscope.llm.maxent import WIDTH, MaxEnt, FeatureTemplate, WordTree


def write_language_model(model: LanguageModel, path: str) -> None:
    """Write the ``vocabulary`` and ``parameters`` tables under ``path``. Fails if a model already exists there."""
    arrays = {
        **vars(model.maxent.tree),
        "unseen": model.unseen,
        "weights": model.maxent.weights,
    }
    parameters = {
        "train_tokens": [model.train_tokens],
        "distinct_tokens": [model.distinct_tokens],
        "templates": [[template._asdict() for template in model.maxent.templates]],
        **{
            name: [arrays[name].ravel()]
            for name in ("bounds", "runs", "masses", "unseen", "weights")
        },
    }
    model.vocabulary.write.parquet(f"{path}/vocabulary")
    model.vocabulary.sparkSession.createDataFrame(pa.table(parameters)).write.parquet(
        f"{path}/parameters"
    )


def read_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load the model saved under ``path``. It produces the same scores as the original."""
    parameters = spark.read.parquet(f"{path}/parameters").toArrow()

    def get_array(name: str) -> np.ndarray:
        return parameters[name][0].values.to_numpy()

    templates = [
        FeatureTemplate(tuple(spec["distances"]), spec["by_word"])
        for spec in parameters["templates"][0].as_py()
    ]
    tree = WordTree(get_array("bounds"), get_array("runs"), get_array("masses"))
    return LanguageModel(
        vocabulary=spark.read.parquet(f"{path}/vocabulary"),
        train_tokens=parameters["train_tokens"][0].as_py(),
        distinct_tokens=parameters["distinct_tokens"][0].as_py(),
        unseen=get_array("unseen"),
        maxent=MaxEnt(templates, tree, get_array("weights").reshape(-1, WIDTH)),
    )
