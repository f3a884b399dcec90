"""The JDBC serving table's writes and statements, captured instead of sent (no database)."""

from pyspark.sql.readwriter import DataFrameWriter

from bytemeter.schemas import METRIC_SCHEMA
from bytemeter.sources.serving import JdbcTable


class Captured(JdbcTable):
    """Records the driver-side statements instead of opening a connection."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.statements = []

    def _execute(self, statements):
        self.statements.extend(statements)


def test_append_loads_a_staging_table_then_moves_it_in_one_transaction(spark, monkeypatch):
    writes = []
    calls = {}
    real_option, real_mode = DataFrameWriter.option, DataFrameWriter.mode

    def option(writer, key, value):
        calls.setdefault(id(writer), {})[key] = value
        return real_option(writer, key, value)

    def mode(writer, save_mode):
        calls.setdefault(id(writer), {})["mode"] = save_mode
        return real_mode(writer, save_mode)

    monkeypatch.setattr(DataFrameWriter, "option", option)
    monkeypatch.setattr(DataFrameWriter, "mode", mode)
    monkeypatch.setattr(DataFrameWriter, "save", lambda writer, *a, **k: writes.append(calls[id(writer)]))
    # Made-up connection settings; nothing connects to them.
    table = Captured(spark, "jdbc:postgresql://db.invalid/metering", "py_bytes", METRIC_SCHEMA,
                     user="meter", password="not-a-secret")

    table.append(spark.createDataFrame([], METRIC_SCHEMA))
    (staging,) = writes
    stage = staging["dbtable"]
    assert stage.startswith("py_bytes_stage_") and staging["mode"] == "errorifexists"
    assert staging["url"] == "jdbc:postgresql://db.invalid/metering"
    assert table.statements == [
        f"INSERT INTO py_bytes (timestamp, id, value, type) SELECT timestamp, id, value, type FROM {stage}",
        f"DROP TABLE {stage}"]

    table.ensure()
    assert writes[-1]["dbtable"] == "py_bytes" and writes[-1]["mode"] == "ignore"


def test_delete_matches_staged_keys_in_one_transaction(spark, monkeypatch):
    monkeypatch.setattr(Captured, "_stage", lambda table, keys: f"staged_{keys.columns[0]}")
    table = Captured(spark, "jdbc:postgresql://db.invalid/metering", "py_bytes", METRIC_SCHEMA)
    table.delete(spark.createDataFrame([("u",)], "id string"), "id", "type = 'user_total_bytes'")
    assert table.statements == [
        "DELETE FROM py_bytes WHERE (type = 'user_total_bytes') AND LOWER(TRIM(id)) IN (SELECT folded FROM staged_folded)",
        "DROP TABLE staged_folded"]
