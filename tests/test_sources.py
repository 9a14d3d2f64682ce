"""Raw sources in text formats keep every record and put columns by name."""

from pathlib import Path

from hearthwatch.operators.sessions import sessionize
from hearthwatch.sources import read_source


def test_csv_columns_go_by_header_name(spark, scratch_dir):
    Path(scratch_dir, "rooms.csv").write_text("property_id,room_id,colour\nP1,R1,red\n")
    row = read_source(spark, scratch_dir, "rooms").first()
    assert (row.room_id, row.property_id, row.colour) == ("R1", "P1", "red")
    assert read_source(spark, scratch_dir, "rooms").columns[:3] == ["property_id", "room_id", "colour"]


def test_json_lines_and_arrays_keep_all_records(spark, scratch_dir):
    path = Path(scratch_dir, "device_alert_logs.json")
    records = [f'{{"alert_id": "A{i}"}}' for i in range(3)]
    arrays = ["[" + ",".join(records) + "]", "[\n" + ",\n".join(records) + "\n]", "[" + "\n,".join(records) + "]"]
    for text in ["\n".join(records), *arrays]:
        path.write_text(text)
        assert [r.alert_id for r in read_source(spark, scratch_dir, "device_alert_logs").collect()] == ["A0", "A1", "A2"]


def test_files_of_one_source_are_put_together_by_column_name(spark, scratch_dir):
    files = {
        "rooms.csv/1.csv": 'room_id,room_name\nR1,"two\nlines, ""quoted"""\n',
        "rooms.csv/2.csv": "colour,room_name,room_id\nred, padded ,R2\n",
        "rooms.csv/3.csv": "",
        "device_alert_logs.json/1.json": '{"alert_id": "A1", "site": {"floor": 2}}\n{"alert_id": "A2"}\n',
        "device_alert_logs.json/2.json": '[{"battery": 7, "alert_id": "A3"}]',
    }
    for name, text in files.items():
        Path(scratch_dir, name).parent.mkdir(exist_ok=True)
        Path(scratch_dir, name).write_text(text)
    rooms = read_source(spark, scratch_dir, "rooms")
    assert rooms.columns[:3] == ["room_id", "room_name", "colour"]
    assert sorted(r[:3] for r in rooms.collect()) == [("R1", 'two\nlines, "quoted"', None), ("R2", " padded ", "red")]
    alerts = read_source(spark, scratch_dir, "device_alert_logs").orderBy("alert_id").collect()
    assert [(r.alert_id, r.site, r.battery, r.error_code) for r in alerts] == [
        ("A1", '{"floor":"2"}', None, None), ("A2", None, None, None), ("A3", None, "7", None)
    ]


def test_sessions_measure_gaps_in_microseconds(spark):
    events = spark.sql("SELECT 'd' AS k, explode(array(timestamp'2024-01-01 10:00:00', timestamp'2024-01-01 10:30:00.4')) AS t")
    assert sessionize(events, ["k"], "t", 1800, {}).count() == 2
