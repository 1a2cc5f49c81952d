"""Discover built-in jobs that have a SQL statement of the same name in their sibling ``_sql`` module."""

import importlib
import inspect
import pkgutil

from logweir import plans


def _collect_jobs_with_sql() -> dict:
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    jobs = {}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        module = importlib.import_module(f"logweir.plans.{name}")
        sql_module = importlib.import_module(f"logweir.plans.{name}_sql")
        for job_name, job in inspect.getmembers(module, inspect.isfunction):
            if hasattr(sql_module, job_name.upper()) and not job_name.startswith("_"):
                jobs[job_name] = (job, getattr(sql_module, job_name.upper()))
    return jobs


JOBS = _collect_jobs_with_sql()
