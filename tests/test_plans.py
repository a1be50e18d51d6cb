"""Check that plans without a SQL equivalent return the same schema on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chaintally.plans import all_plans, sql
from tests.chain import write_dataset

PLANS = all_plans()
DATASETS = ("sample", "awkward", "empty")


@pytest.fixture(scope="module")
def folders(spark, data_root, awkward, tmp_path_factory):
    return dict(
        zip(
            DATASETS,
            [
                str(data_root / "sf0.01"),
                awkward,
                write_dataset(tmp_path_factory.mktemp("empty")),
            ],
        )
    )


@pytest.fixture(scope="module")
def result(request, spark, splitting, folders):
    """Yield a plan result lookup. Selected plans run eagerly in parallel, since one small job leaves cores idle."""

    def run_plan(name, dataset):
        session = splitting if dataset == "awkward" else spark.newSession()
        return PLANS[name](session, folders[dataset]).toArrow()

    plan_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    )
    pool = ThreadPoolExecutor(6)
    futures = {
        (name, dataset): pool.submit(run_plan, name, dataset)
        for name in plan_names
        for dataset in DATASETS
    }
    yield lambda name, dataset: futures[name, dataset].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(PLANS) - set(sql.names())))
def test_plan_without_sql_has_consistent_schema_across_datasets(result, name):
    tables = [result(name, dataset) for dataset in DATASETS]
    assert [len(table) > 0 for table in tables] == [True, True, False]
    assert len({(*table.column_names, *table.schema.types) for table in tables}) == 1
