"""Folder layout of one lake."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Paths of every layer under one root folder."""

    root: str

    def raw(self, table: str) -> str:
        """A raw table's folder. Names come from delivered files, so anything but letters and digits is spelt out."""
        safe = "".join(c if c.isalnum() or c == "_" else f"-{ord(c):x}-" for c in table)
        return f"{self.root}/raw/{safe or '-'}"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def failures(self) -> str:
        return f"{self.root}/raw_failures"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/raw_quarantine"

    def hot(self, table: str) -> str:
        return f"{self.root}/curated/{table}/hot"

    def rejected(self, table: str) -> str:
        return f"{self.root}/curated/{table}/rejected"

    def curated_from(self, table: str) -> str:
        """Where the state of the raw files behind a curated table is kept."""
        return f"{self.root}/curated/{table}/origem"

    @property
    def mart(self) -> str:
        return f"{self.root}/service/exames_por_pacientes"

    @property
    def extract(self) -> str:
        return f"{self.root}/service/exames_por_pacientes_sp"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"
