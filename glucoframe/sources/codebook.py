"""The feature codebook: which columns are features, their order, kinds, ranges and codes.

The codebook is a fixed-size dimension table (one row per survey column), so it is collected to
the driver once, behind a row-count guard, and used to build column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# A codebook describes one row per survey column; anything far larger is not a codebook.
MAX_CODEBOOK_ROWS = 10_000


@dataclass(frozen=True)
class CodebookEntry:
    column_name: str
    role: str
    position: int | None
    kind: str
    min_value: float
    max_value: float
    missing_codes: tuple[float, ...]


@dataclass(frozen=True)
class Codebook:
    entries: tuple[CodebookEntry, ...]

    @property
    def label(self) -> CodebookEntry:
        labels = [e for e in self.entries if e.role == "label"]
        if len(labels) != 1:
            raise ValueError(f"codebook must name exactly one label column, found {len(labels)}")
        return labels[0]

    @property
    def features(self) -> list[CodebookEntry]:
        """Feature entries in model-vector position order."""
        return sorted((e for e in self.entries if e.role == "feature"), key=lambda e: e.position)

    @property
    def feature_names(self) -> list[str]:
        return [e.column_name for e in self.features]

    @property
    def checked_columns(self) -> list[CodebookEntry]:
        """Columns in validation order: the label first, then features by position."""
        return [self.label, *self.features]


def load_codebook(df: DataFrame) -> Codebook:
    """Collect a codebook DataFrame (bounded by ``MAX_CODEBOOK_ROWS``)."""
    rows = df.limit(MAX_CODEBOOK_ROWS + 1).collect()
    if len(rows) > MAX_CODEBOOK_ROWS:
        raise ValueError(f"codebook has more than {MAX_CODEBOOK_ROWS} rows")
    entries = tuple(
        CodebookEntry(
            column_name=r["column_name"],
            role=r["role"],
            position=r["position"],
            kind=r["kind"],
            min_value=float(r["min_value"]),
            max_value=float(r["max_value"]),
            missing_codes=tuple(float(x) for x in (r["missing_codes"] or [])),
        )
        for r in rows
    )
    return Codebook(entries)
