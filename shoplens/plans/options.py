"""User-configurable options for the train/test split and model training."""

from dataclasses import dataclass

from shoplens.columns import TARGET
from shoplens.ml.segments import HIGH_SEGMENT_THRESHOLD
from shoplens.operators.features import LEAKING_FEATURES
from shoplens.operators.splitting import SEED


@dataclass(frozen=True)
class JobOptions:
    """Options for the splitting and modelling jobs. Each field is exposed as a command-line `--option`.

    - `target` is the label column. All other columns are features, except the `leaking` ones derived from it.
    - `unscaled` columns are excluded from scaling, as are the target and binary (0/1) columns.
    - `seed` is the random seed for the split, folds and models; `test_share` is the fraction held out for testing.
    - `high_from` is the inclusive target threshold for the high segment.
    - `selected_features` is the number of features for the SVR and KNN models (20 and 40 by default).
    - `random_settings` is the number of random search trials for boosting (2 by default, or 10 in a full search).
    - `top_features` is the number of feature importances reported per model.
    """

    target: str = TARGET
    leaking: tuple[str, ...] = LEAKING_FEATURES
    unscaled: tuple[str, ...] = ()
    seed: int = SEED
    test_share: float = 0.2
    high_from: float = HIGH_SEGMENT_THRESHOLD
    selected_features: int | None = None
    random_settings: int | None = None
    top_features: int = 10

    def __post_init__(self) -> None:
        counts = (self.selected_features, self.random_settings, self.top_features)
        if (
            not 0 < self.test_share < 1
            or self.seed < 0
            or any(count is not None and count < 1 for count in counts)
        ):
            raise ValueError(
                "The test share must lie between 0 and 1, the seed be at least 0, and counts at least 1."
            )


DEFAULT_OPTIONS = JobOptions()
