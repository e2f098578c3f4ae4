"""Registry of the jobs and queries available from the command line, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shoplens.plans import end_to_end
from shoplens.plans.collection import importing
from shoplens.plans.collection import queries as collection
from shoplens.plans.exploration import queries as exploration
from shoplens.plans.modelling import queries as modelling
from shoplens.plans.preparation import queries as preparation
from shoplens.plans.questions import queries as questions
from shoplens.streaming import jobs as streaming


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


# Batch jobs read the input tables as of the start of the run.
BATCH_JOBS = _get_public_functions(
    collection, exploration, preparation, questions, modelling, end_to_end
)
JOBS = _get_public_functions(importing) | BATCH_JOBS | _get_public_functions(streaming)
