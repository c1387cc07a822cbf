"""Pytest plugin that runs independent tests concurrently in a shared Spark session.

On tiny inputs, run time is dominated by query planning, which uses a single core. Tests that
take ``spark`` and no other fixtures besides ``data_dirs`` and ``tmp_path`` cannot interfere with
each other, so they are submitted to a thread pool and reported in order. The remaining tests
run sequentially afterwards.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

THREADS = 6


def parameters(item):
    return item.callspec.params if hasattr(item, "callspec") else {}


def fixtures(item):
    return inspect.signature(item.function).parameters.keys() - parameters(item).keys()


def is_independent(item):
    return {"spark"} <= fixtures(item) <= {"spark", "data_dirs", "tmp_path"}


@pytest.fixture(scope="session")
def started_tests(request, spark, data_dirs, tmp_path_factory):
    def submit_test(item):
        fixture_values = {
            "spark": spark,
            "data_dirs": data_dirs,
            "tmp_path": tmp_path_factory.mktemp("t"),
        }
        kwargs = {name: fixture_values[name] for name in fixtures(item)} | parameters(
            item
        )
        return pool.submit(item.function, **kwargs)

    pool = ThreadPoolExecutor(THREADS)
    yield {
        item: submit_test(item)
        for item in filter(is_independent, request.session.items)
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    items.sort(key=is_independent, reverse=True)
    for item in filter(is_independent, items):
        item.fixturenames.append("started_tests")


def pytest_pyfunc_call(pyfuncitem):
    if not is_independent(pyfuncitem):
        return None
    pyfuncitem.funcargs["started_tests"][pyfuncitem].result()
    return True
