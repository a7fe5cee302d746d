"""Entry points for launching jobs by name with declarative options."""

from fleetlens.entrypoints.job import Job, LaunchError, Option, load_job_class

__all__ = ["Job", "LaunchError", "Option", "load_job_class"]
