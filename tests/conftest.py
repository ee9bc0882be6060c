"""Shared pytest fixtures."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from chartstate.sources.files import Location
from chartstate.sources.table import Table
from chartstate.sources.upserts import KeyedTable
from tests.awkward import write_edge_case_dataset
from tests.support import large_data_paths, settings, start_session, write_dataset


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def table(folder):
    return KeyedTable(folder / "videos")


@pytest.fixture
def quarantine(folder):
    return Table(folder / "quarantine")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(settings(spark, {name: value}))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward_files(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield


@pytest.fixture
def awkward_dir(awkward_files, as_if_large):
    return awkward_files


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
