"""Column alignment: strict renames, shared columns, name normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rename_strict(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; renaming a column that is absent raises ValueError."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}; have {df.columns}")
    return df.withColumnsRenamed(mapping)


def common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Columns present in both frames, in the left frame's order."""
    right_names = set(right.columns)
    return [name for name in left.columns if name in right_names]


def normalize_names(df: DataFrame, space: str = "-") -> DataFrame:
    """Replace spaces in column names by ``space``, then lower-case them.

    Two names that normalise to the same text raise ValueError instead of
    silently producing a frame with ambiguous columns.
    """
    new = [name.replace(" ", space).lower() for name in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both normalise to {name!r}")
        seen[name] = old
    return df.toDF(*new)
