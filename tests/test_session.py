"""Test SparkSession cloning."""

from quarterhouse.session import clone_session_with_task_per_file


def test_clone_session_tolerates_core_config_set_by_another_builder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("fs.example.endpoint", "nearby")
    sql_conf = session._jsparkSession.sessionState().conf()
    sql_conf.setConfString("spark.checkpoint.dir", str(tmp_path))

    cloned_session = clone_session_with_task_per_file(session)

    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert cloned_session.conf.get("fs.example.endpoint") == "nearby"
