"""Discovery of the jobs that run on a dataset directory, and their reference SQL definitions.

A job is any public function in `plans` or `streaming` that takes `(spark, data_dir)`. If its
result can be specified exactly, `sql/<job>.sql` next to its module defines it in DuckDB's
dialect. These definitions favor clarity over scalability, and the tests compare each job's
output against its definition.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("riskmatch.plans", "riskmatch.streaming")


def discover_jobs() -> dict[str, Job]:
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def get_sql_definition(job: Job) -> str | None:
    """Return a job's reference query over the dataset's tables, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return prepend_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs from `plans/sql/terms` that a query depends on."""
    cte_dir = resources.files("riskmatch.plans") / "sql" / "terms"
    shared_ctes = {
        file.name.removesuffix(".sql"): file.read_text() for file in cte_dir.iterdir()
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str, current_cte: str | None = None) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if (
                name in shared_ctes
                and name not in required_ctes
                and name != current_cte
            ):
                collect_dependencies(shared_ctes[name], name)
                required_ctes[name] = (
                    f"{name} AS NOT MATERIALIZED (\n{shared_ctes[name]})"
                )

    collect_dependencies(query)
    if not required_ctes:
        return query
    return "WITH " + ",\n".join(required_ctes.values()) + f"\nSELECT * FROM (\n{query})"
