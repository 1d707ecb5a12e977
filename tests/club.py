"""Pipeline harness for tests that load real files from disk."""

from pathlib import Path

from pitchledger.jobs.audit import audit_warehouse
from pitchledger.jobs.load import LoadSummary, run_load
from pitchledger.jobs.metrics import Metrics
from pitchledger.sources.folders import FolderLanding
from pitchledger.sources.warehouse import MATCHES, PLAYER_SEASON_STATS, Warehouse
from tests.builders import encode


class PipelineHarness:
    """Manages a landing folder and a warehouse folder. Every call reopens them to simulate a new process."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.landing = folder / "landing zone"
        self.root = folder / "warehouse"

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.root)

    def deliver(self, path: str, content: dict | bytes) -> Path:
        file = self.landing / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content if isinstance(content, bytes) else encode(content))
        return file

    def load(
        self, batches=("raw", "update"), metrics=Metrics.SKIP, **options
    ) -> LoadSummary:
        return run_load(
            FolderLanding(self.spark, self.landing, batches),
            self.warehouse,
            metrics=metrics,
            **options
        )

    def scores(self) -> dict[int, int]:
        return dict(
            self.warehouse.read(MATCHES).select("match_id", "score_home").collect()
        )

    def season_goals(self) -> int | None:
        return (
            self.warehouse.read(PLAYER_SEASON_STATS).selectExpr("sum(goals)").first()[0]
        )

    def data_files(self) -> dict[Path, int]:
        tables = (
            "matches",
            "players",
            "events",
            "player_match_stats",
            "player_season_stats",
        )
        return {
            file: file.stat().st_mtime_ns
            for table in tables
            for file in (self.root / table).rglob("*")
        }

    def failed_checks(self) -> tuple[str, ...]:
        return audit_warehouse(self.spark, self.root).failed
