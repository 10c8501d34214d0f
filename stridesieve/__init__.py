"""Validate, filter by consent and curate phone and step-trainer sensor feeds on Spark."""

from stridesieve.plans.curation_job import CurationResult, run_curation, run_from_file
from stridesieve.settings import Settings

__all__ = ["CurationResult", "Settings", "run_curation", "run_from_file"]
