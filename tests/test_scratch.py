from pathlib import Path
from urllib.parse import urlparse

from chaintally.scratch import ScratchTables
from chaintally.session import run_concurrently


def exists_on_disk(df) -> bool:
    return all(Path(urlparse(path).path).exists() for path in df.inputFiles())


def test_context_exit_deletes_scratch_tables_and_keeps_results(spark):
    with ScratchTables(spark) as scratch:
        released_df = scratch.store(spark.range(3))
        intermediate_df = scratch.store(spark.range(4))
        scratch.release(released_df)
        assert [exists_on_disk(released_df), exists_on_disk(intermediate_df)] == [
            False,
            True,
        ]
        result_df = scratch.result(intermediate_df.filter("id > 0"))
    assert (exists_on_disk(intermediate_df), result_df.count()) == (False, 3)


def test_session_config_is_restored_after_concurrent_writes(spark):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ScratchTables(session) as scratch:
        run_concurrently(
            session, lambda size: scratch.store(session.range(size)), range(6)
        )
    assert session.conf.get(config_key) == "false"
