"""Shared model workflow: train, save, reload, score, and evaluate on held-out data."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.expressions import to_select_exprs, literal
from tallybook.session import materialise
from tallybook.sources.warehouse import Warehouse


def train_and_score(
    warehouse: Warehouse,
    model_name: str,
    build_pipeline: Callable[[float], Pipeline],
    examples: DataFrame,
    cases: DataFrame,
    keep: Sequence[str],
    untrained: float,
) -> DataFrame:
    """Train on ``examples``, score ``cases``, then write and return their ``keep`` columns and ``score``.

    ``examples`` needs ``label`` and ``weight`` columns; ``cases`` needs a ``label`` column, null where unknown.
    ``build_pipeline`` receives the total training weight. Each model is saved to a unique directory and reloaded for
    scoring. The ``<model_name>_evaluation`` table records that directory and compares the held-out error with a
    baseline that always predicts the training mean. If the training set is empty, no model is fitted and every row
    gets the default score ``untrained``.
    """
    examples = materialise(examples)
    total_weight, mean_label = examples.selectExpr(
        "sum(weight)", "try_divide(sum(weight * label), sum(weight))"
    ).first()
    if total_weight:
        model_dir = warehouse.folder(f"models/{model_name}/{uuid.uuid4().hex}")
        build_pipeline(total_weight).fit(examples).save(model_dir)
        predictions = PipelineModel.load(model_dir).transform(cases)
        score = (
            F.get(vector_to_array("probability"), 1)
            if "probability" in predictions.columns
            else F.col("prediction")
        )
    else:
        model_dir = None
        mean_label = untrained
        predictions = cases
        score = F.lit(untrained)

    scores = warehouse.save(
        f"{model_name}_scores", predictions.select(*keep, "label", score.alias("score"))
    )
    evaluation = {
        "model_folder": f"string({literal(model_dir)})",
        "training_rows": f"bigint({total_weight or 0})",
        "held_out_rows": "count(label)",
        "mean_squared_error": "avg(pow(label - score, 2))",
        "baseline_squared_error": f"avg(pow(label - {mean_label!r}D, 2))",
    }
    warehouse.save(
        f"{model_name}_evaluation", scores.selectExpr(*to_select_exprs(evaluation))
    )
    return scores.drop("label")
