"""Save and load tuned models of any type, so that new data can be scored without retraining."""

from shoplens.ml.binned_boosting import BinnedTrees
from shoplens.ml.elastic_net import LinearModel
from shoplens.ml.nearest import KnnModel
from shoplens.ml.support_vector import KernelModel
from shoplens.ml.trees import TreeModel
from shoplens.sources.outputs import OutputFolder

StorableModel = LinearModel | TreeModel | BinnedTrees | KernelModel | KnnModel
MODEL_TYPES = {
    "linear": LinearModel,
    "trees": TreeModel,
    "binned_trees": BinnedTrees,
    "kernel": KernelModel,
    "neighbours": KnnModel,
}


def save_model(model: StorableModel, folder: OutputFolder) -> None:
    """Save `model` with its features and fitted scaling. The `kind` report is written last as a completion marker."""
    model.save(folder)
    folder.report(
        "kind",
        {
            "kind": next(
                name
                for name, model_cls in MODEL_TYPES.items()
                if isinstance(model, model_cls)
            )
        },
    )


def load_model(folder: OutputFolder) -> StorableModel:
    """Load the model saved in `folder`."""
    return MODEL_TYPES[folder.read_report("kind")["kind"]].load(folder)
