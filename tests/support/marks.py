"""Pytest marks that parametrize the job and dataset used by the ``result`` fixture."""

import pytest

on_empty_tables = pytest.mark.parametrize("sf_dir", ["empty"], indirect=True)


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs)
