"""Registry of all jobs, keyed by name."""

import inspect

from factorloom.plans import (
    experiments,
    ingest,
    models,
    panels,
    point_in_time,
    portfolios,
    scores,
    series,
    streams,
    study,
    trading,
    upkeep,
)

JOB_MODULES = (ingest, panels, models, study, experiments, trading, point_in_time)
JOB_MODULES += (scores, portfolios, series, upkeep, streams)

# A job is any public function defined in these modules whose first two parameters are ``spark`` and ``data_dir``.
JOBS = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}
