"""Round trips through the writers and readers."""

from pyspark.sql import functions as F
from riskweave.operators.scoring import kth_smallest
from riskweave.plans import analyst as PA
from riskweave.plans import features as PF
from riskweave.sources.alerts import read_alert_store
from riskweave.sources.schemas import ALERTS
from riskweave.sources.tables import read_or_empty, read_table
from riskweave.sources.writers import write_json
from tests.conftest import sf_dir


def test_alert_store_json_round_trip(spark, tmp_path):
    alerts = read_table(spark, sf_dir("sf0.001"), "alerts")
    write_json(alerts, str(tmp_path / "alerts"))
    back = read_alert_store(spark, str(tmp_path / "alerts"), fmt="json")
    assert back.count() == alerts.count()
    assert back.select("id", "explanation.natural_language").exceptAll(
        alerts.select("id", "explanation.natural_language")).count() == 0


def test_missing_store_gives_no_rows(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "nothing"), ALERTS).count() == 0


def test_feature_table_written(spark, tmp_path):
    out = PF.build_feature_table(spark, sf_dir("sf0.001"), str(tmp_path / "f"))
    assert out.count() > 0 and "geo_anomaly_score" in out.columns


def test_export_writes_one_csv_file(spark, tmp_path):
    import csv
    import glob

    from riskweave.plans import analyst as A
    rows = A.export_alerts_csv(spark, sf_dir("odd"), out_path=str(tmp_path / "export"))
    files = glob.glob(str(tmp_path / "export" / "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == rows.columns and len(lines) - 1 == rows.count()
    assert [int(r[0]) for r in lines[1:]] == list(range(len(lines) - 1))


def test_stored_tables_are_read_back(spark, tmp_path):
    d = sf_dir("odd")
    risk = PA.refresh_entity_risk(spark, d, f"{tmp_path}/risk")
    assert spark.read.parquet(f"{tmp_path}/risk").count() == risk.count() > 0
    PA.evaluation_report(spark, d, f"{tmp_path}/eval")
    assert all(spark.read.parquet(f"{tmp_path}/eval/{t}").count() > 0 for t in ("metrics", "class_report", "class_confusion"))
    first = PA.upsert_alerts(spark, d, f"{tmp_path}/store").collect()
    again = PA.upsert_alerts(spark, d, f"{tmp_path}/store").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_alert_store_may_be_missing_invalid_or_an_array(spark, tmp_path):
    assert PA.load_alert_store(spark, f"{tmp_path}/nothing").count() == 0
    for name, text, rows in (("bad", "no json\n{", 0), ("array", '[{"id": 1,\n "event_id": 5}, {"id": 2}]', 2), ("lines", '{"id": 1}\n{"id": 2}\n', 2)):
        (tmp_path / name).write_text(text)
        assert read_alert_store(spark, f"{tmp_path}/{name}", "json").count() == rows


def test_rank_search_on_large_integers(spark):
    keys = spark.range(500).select(F.xxhash64("id").alias("x"))
    ordered = sorted(r.x for r in keys.collect())
    assert [kth_smallest(keys, k, 500) for k in (0, 1, 250, 498, 499)] == [ordered[k] for k in (0, 1, 250, 498, 499)]
