"""Column naming rules."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_NON_LETTERS = re.compile(r"[^A-Za-z]+")


def pascal_case(name: str) -> str:
    """Split on anything but ASCII letters and upper-case each word's first letter only.

    ``avg_speed (km/h)`` becomes ``AvgSpeedKmH`` and ``air_temperature_deg_c`` becomes
    ``AirTemperatureDegC``; digits are dropped, and the rest of a word keeps its case.
    """
    return "".join(w[0].upper() + w[1:] for w in _NON_LETTERS.split(name) if w)


def pascal_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`pascal_case`; two columns mapping to one name is an error."""
    names = [pascal_case(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after renaming: {names}")
    return df.toDF(*names)
