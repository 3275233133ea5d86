"""Compare jobs with the brute-force model and their SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import duckdb
import pytest

from loadgate.jobs.__main__ import discover_jobs, main
from loadgate.jobs.sql import load_statement
from tests.awkward import COLUMNS, write_register, write_tables
from tests.limits import TINY_LIMITS
from tests.model.compare import assert_same_rows, verify_job_result
from tests.model.register import Model

JOBS = discover_jobs()

get_model = cache(Model)


def run_statement(job_name, folder):
    with duckdb.connect() as connection:
        for table in COLUMNS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.execute(load_statement(job_name)).fetchall()


def on(register, job_names):
    return [(register, name) for name in job_names]


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    paths = {
        name: str(tmp_path_factory.mktemp(name))
        for name in ("awkward", "tangled", "empty")
    }
    write_register(paths["awkward"], seed=4)
    write_register(paths["tangled"], seed=1, tangled=True, uploads=45)
    write_tables(paths["empty"], {})
    return paths | {"ordinary": f"{data_dir}/sf0.01"}


@pytest.fixture(scope="class")
def results(request, spark, folders):
    """Yield futures for the class's selected jobs, run concurrently because they mostly wait."""

    def run_job(register, name):
        return JOBS[name](spark, folders[register]).collect()

    selected = (
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    )
    cases = dict.fromkeys((params["register"], params["name"]) for params in selected)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        for name, limit in request.cls.limits.items():
            patch.setattr(name, limit)
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


class TestWithUsualLimits:
    limits = {}

    @pytest.mark.parametrize(("register", "name"), on("ordinary", JOBS))
    def test_job_returns_rows(self, register, name, results):
        assert results[register, name].result()


class TestWithTinyLimits:
    limits = TINY_LIMITS

    @pytest.mark.parametrize(("register", "name"), on("awkward", JOBS))
    def test_job_matches_model(self, register, name, folders, results):
        verify_job_result(
            name, get_model(folders[register]), results[register, name].result()
        )


def test_cli_lists_and_runs_jobs(spark, folders, tmp_path, capsys):
    main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    folder = folders["ordinary"]
    result_path = str(tmp_path / "result")
    main(["config_audit", "--register", folder, "--result", result_path])
    assert_same_rows(
        spark.read.parquet(result_path).collect(), run_statement("config_audit", folder)
    )
