"""Folder layout of the Bronze, Silver and Gold layers."""

from __future__ import annotations

from dataclasses import dataclass

from cartilha.sources.tables import table_path


@dataclass(frozen=True)
class Lakehouse:
    """Where each layer's tables live.

    ``root`` holds everything the jobs write.  Bronze batch tables are
    ``<bronze_batch>/<table>.parquet``; by default that folder is inside
    ``root``, but it can point at an existing extract (read-only), in which
    case the Bronze batch load is simply not run.  ``gold_root`` holds the Gold
    tables if they are not in ``root`` itself, as for a version of them.
    """

    root: str
    bronze_batch_root: str | None = None
    gold_root: str | None = None

    @property
    def bronze_batch(self) -> str:
        return self.bronze_batch_root or f"{self.root}/bronze/batch"

    def bronze(self, table: str) -> str:
        return table_path(self.bronze_batch, table)

    @property
    def event_log(self) -> str:
        """Append-only log of every ingested event file, valid or not."""
        return f"{self.root}/bronze/streaming/eventos"

    @property
    def merged_event_log(self) -> str:
        """Merged files of the event log, a folder for each compaction, and the record of what they stand for."""
        return f"{self.root}/bronze/streaming/eventos_compactados"

    @property
    def packed_files(self) -> str:
        """Landing table of the raw files of an inbox folder, one record per file."""
        return f"{self.root}/bronze/streaming/arquivos_recebidos"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    @property
    def silver_lots(self) -> str:
        """Silver students as lots, one for the batch and one for each wave of streamed students."""
        return f"{self.root}/silver/alunos_lotes"

    def gold(self, table: str) -> str:
        return f"{self.gold_root or f'{self.root}/gold'}/{table}"

    @property
    def gold_versions(self) -> str:
        """Gold tables by version, and the record of published versions."""
        return f"{self.root}/gold_versoes"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def state(self, name: str) -> str:
        """Tables maintained by streaming jobs (running counts, monitors)."""
        return f"{self.root}/streaming/{name}"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metricas/etapas"
