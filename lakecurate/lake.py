"""Layout of a lake folder.

    raw/<YYYY-MM-DD>/<shard>/<entity>.json   one run's landed extract, JSON Lines (a folder of part files)
    bronze/<entity>/run_date=<YYYY-MM-DD>/   append-only typed history, one partition per batch
    bronze/venda/batch=<name>/run_date=<..>/ the same for sales, of which one date may have several batches
    quarantine/venda/batch=<name>/           raw lines and records that failed validation
    bronze/<entity>_batches/                 history whose batches can replace one another, with its registry
    silver/<entity>/                         current snapshot, rewritten as a whole
    silver/<entity>_versions/                current snapshot in versions, of which the newest complete one counts
    scans/<entity>/wave=<n>/                 answers of an endpoint, stored wave by wave
    marks/venda/batch=<name>/                one row per run date of a completed batch; the incremental mark

The root must be a folder every executor can reach (the cluster's shared
storage), never a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt


def _day(run_date: str | dt.date) -> str:
    return run_date.isoformat() if isinstance(run_date, dt.date) else str(run_date)


class Lake:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def raw(self, run_date: str | dt.date, entity: str, shard: str | None = None) -> str:
        middle = f"{_day(run_date)}/{shard}" if shard else _day(run_date)
        return f"{self.root}/raw/{middle}/{entity}.json"

    def bronze(self, entity: str) -> str:
        return f"{self.root}/bronze/{entity}"

    def quarantine(self, entity: str) -> str:
        return f"{self.root}/quarantine/{entity}"

    def silver(self, entity: str) -> str:
        return f"{self.root}/silver/{entity}"

    def marks(self, entity: str) -> str:
        return f"{self.root}/marks/{entity}"

    def published(self, name: str) -> str:
        return f"{self.root}/published/{name}"
