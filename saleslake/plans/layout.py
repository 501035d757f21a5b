"""Where the ingestion jobs read and write: one folder per zone under a base folder."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Zones:
    """Folders of the sales ingestion.

    raw: landed JSON per run day (``ds=YYYY-MM-DD``); pages: the verdict of every requested page per
    day; stg: staged Avro per day; quarantine: records that break the sales schema, with reason;
    audit: records per raw file and its layout; lake_root: the published lake, whose dataset lives
    at ``<lake_root>/<source>/sales/<version>`` in ``year=/month=/day=`` partitions; run_log: one row
    per day and run; work: intermediate tables written once per run and read by later steps.
    """

    raw: str
    pages: str
    stg: str
    quarantine: str
    audit: str
    lake_root: str
    run_log: str
    work: str
    source: str = "src1"
    version: str = "v1"

    @property
    def lake(self) -> str:
        return f"{self.lake_root}/{self.source}/sales/{self.version}"

    @staticmethod
    def under(base: str, source: str = "src1", version: str = "v1") -> "Zones":
        b = base.rstrip("/")
        return Zones(
            raw=f"{b}/raw/sales", pages=f"{b}/raw/sales_pages", stg=f"{b}/stg/sales",
            quarantine=f"{b}/stg/sales_quarantine", audit=f"{b}/stg/raw_file_audit",
            lake_root=f"{b}/lake", run_log=f"{b}/log/sales_runs", work=f"{b}/work",
            source=source, version=version,
        )
