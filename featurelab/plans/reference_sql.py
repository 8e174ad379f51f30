"""Reference SQL of the queries, for checking the Spark plans.

Each ``<query>.sql`` file beside the job modules states in plain SQL (DuckDB
dialect, source tables as views under their own names) what a query returns,
written from the definition: pairwise joins and spines where the Spark plan
uses running sums and carried-forward windows.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """Map query name -> SQL text for every ``.sql`` file of this package."""
    out = {}
    for f in resources.files("featurelab.plans").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return dict(sorted(out.items()))
