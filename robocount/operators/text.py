"""Text normalisation that needs Python's Unicode tables, run as an Arrow UDF.

Pickled by value, so executors need no copy of the package.
"""

from __future__ import annotations

import pandas as pd


def fold_agents(agents: pd.Series) -> pd.Series:
    """Agents with surrounding whitespace removed and full Unicode case folding."""
    return agents.map(lambda a: None if a is None else a.strip().casefold())
