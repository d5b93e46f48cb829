"""Model registry that tracks versions, promotion decisions and drift alerts."""

from dataclasses import asdict, astuple, dataclass
from json import JSONDecodeError

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.files import (
    join_path,
    exists,
    list_names,
    read_json,
    write_json,
)
from creditloom.sources.tables import create_small_dataframe

_HISTORY_SCHEMA = (
    "version bigint, trigger string, changed_outcomes bigint, max_psi double, "
    "drifted_columns array<string>, drift_month string, train_rows bigint, holdout_rows bigint, "
    "holdout_auc double, champion_version bigint, champion_auc double, promoted boolean, "
    "deployed boolean"
)


@dataclass(frozen=True)
class PromotionDecision:
    """A version's training trigger, champion/challenger metrics and promotion outcome."""

    version: int
    trigger: str
    changed_outcomes: int | None
    max_psi: float | None
    drifted_columns: list[str]
    drift_month: str | None
    train_rows: int
    holdout_rows: int
    holdout_auc: float | None
    champion_version: int | None
    champion_auc: float | None
    promoted: bool


@dataclass(frozen=True)
class DriftAlert:
    """Input drift for one month, relative to the cohort of the version deployed at the time."""

    month: str
    version: int
    max_psi: float
    drifted_columns: list[str]


class ModelRegistry:
    """A file-based registry of model versions, numbered from 1.

    A version is committed by its ``decision.json``, which is written last. The latest promoted
    version is the deployed one, so an interrupted run deploys nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def model_dir(self, version: int) -> str:
        """Return the model directory for a version."""
        return join_path(self.folder, f"version-{version:06d}")

    def _decision_path(self, version: int) -> str:
        return join_path(self.model_dir(version), "decision.json")

    def decisions(self) -> list[PromotionDecision]:
        """Return the promotion decision for each committed version, oldest first."""
        decisions = []
        while exists(self.spark, path := self._decision_path(len(decisions) + 1)):
            try:
                decisions.append(PromotionDecision(**read_json(self.spark, path)))
            except JSONDecodeError:
                break
        return decisions

    def record(self, decision: PromotionDecision) -> None:
        """Commit a version by writing its decision, which deploys it if it was promoted."""
        write_json(self.spark, self._decision_path(decision.version), asdict(decision))

    def raise_alert(self, alert: DriftAlert) -> None:
        """Write a drift alert, overwriting any existing alert for the same month and version."""
        filename = f"{alert.month}-version-{alert.version:06d}.json"
        write_json(
            self.spark, join_path(self.folder, "alerts", filename), asdict(alert)
        )

    def alerts(self) -> list[DriftAlert]:
        """Return all drift alerts, oldest month first."""
        alerts_dir = join_path(self.folder, "alerts")
        paths = (
            join_path(alerts_dir, name) for name in list_names(self.spark, alerts_dir)
        )
        return [DriftAlert(**read_json(self.spark, path)) for path in paths]

    def deployed_version(self) -> int | None:
        """Return the latest promoted version, or None if there is none."""
        return max((d.version for d in self.decisions() if d.promoted), default=None)

    def history(self) -> DataFrame:
        """Return one row per version, with ``deployed`` flagging the one in use."""
        deployed = self.deployed_version()
        rows = [
            (*astuple(decision), decision.version == deployed)
            for decision in self.decisions()
        ]
        return create_small_dataframe(self.spark, rows, _HISTORY_SCHEMA)


def resolve_model_dir(spark: SparkSession, folder: str) -> str:
    """Return the deployed version's directory if ``folder`` has one, otherwise ``folder``."""
    registry = ModelRegistry(spark, folder)
    version = registry.deployed_version()
    return registry.model_dir(version) if version else folder
