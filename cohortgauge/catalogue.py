"""Registry of all jobs, keyed by name.

A job is a function ``job(spark, source, *, ...) -> DataFrame``. ``source`` specifies the input
locations (see ``sources.inputs``). Jobs that write results take the target folder as ``output``.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cohortgauge.plans.coding import jobs as coding
from cohortgauge.plans.deaths import jobs as deaths
from cohortgauge.plans.hospital import jobs as hospital
from cohortgauge.plans.linkage import jobs as linkage
from cohortgauge.plans.population import jobs as population
from cohortgauge.plans.report import jobs as report
from cohortgauge.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def _get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS_BY_SUBJECT = {
    "report": _get_module_jobs(report),
    "deaths": _get_module_jobs(deaths),
    "hospital": _get_module_jobs(hospital),
    "coding": _get_module_jobs(coding),
    "linkage": _get_module_jobs(linkage),
    "population": _get_module_jobs(population),
    "streaming": _get_module_jobs(streaming),
}
JOBS = {name: job for jobs in JOBS_BY_SUBJECT.values() for name, job in jobs.items()}


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
