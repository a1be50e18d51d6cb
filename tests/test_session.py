from types import SimpleNamespace

import pytest

from chaintally import session


def test_scratch_table_uses_configured_checkpoint_dir(spark, tmp_path):
    configured_spark = spark.newSession()
    configured_spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configured_spark.conf.set(session.CHECKPOINT_SETTING, str(tmp_path))
    assert all(
        str(tmp_path) in path
        for path in session.scratch_table(configured_spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(fake_spark)
