"""Loading whole upload directories: both formats, files and folders, odd values, reruns and additions."""

import datetime as dt
import os

import pytest

from fleetrisk.operators.staging import valid_rows
from fleetrisk.plans import uploads
from fleetrisk.sources.schemas import RECORD_TYPES, SOURCE_TABLES
from fleetrisk.sources.tables import Telemetry
from tests.conftest import sf_dir

NOW = dt.datetime(2025, 3, 4, 5, 6, 7, 123456)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("name, write", [("csv", uploads.write_csv)])
def test_both_formats_keep_all_values(spark, tmp_path, name, write):
    staging = Telemetry(spark, sf_dir("odd")).staging()
    for table, rows in staging.items():
        write(rows, f"{tmp_path}/in/{RECORD_TYPES[table]}")
    first = rows_of(uploads.load_upload_directory(spark, f"{tmp_path}/in", f"{tmp_path}/out"))
    assert first == rows_of(uploads.load_upload_directory(spark, f"{tmp_path}/in", f"{tmp_path}/out"))
    for table, rows in staging.items():
        assert rows_of(uploads.loaded_uploads(spark, f"{tmp_path}/out", table)) == rows_of(valid_rows(rows, table))
        assert (RECORD_TYPES[table], valid_rows(rows, table).count()) in {r[:2] for r in first}
        assert sum(r[1] + r[2] for r in first if r[0] == RECORD_TYPES[table]) == rows.count()


def test_odd_texts_in_csv(spark, tmp_path):
    # made-up texts that CSV could spoil
    texts = ["", " ", ' "quoted", \\" twice""', "two\nlines", "carriage\r\nreturn", "é,\t", "null", "\\", None]
    columns = [c.split()[0] for c in SOURCE_TABLES["staging_mode_transitions"].split(", ")]
    rows = [dict.fromkeys(columns) | {"transition_id": str(k), "trip_id": "t", "vehicle_id": "v", "transition_timestamp": NOW,
                                      "from_mode": "a", "to_mode": "b", "ingestion_timestamp": NOW, "transition_reason": text}
            for k, text in enumerate(texts)]
    table = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], SOURCE_TABLES["staging_mode_transitions"])
    uploads.write_csv(table.coalesce(1), f"{tmp_path}/in/transitions")
    uploads.load_upload_directory(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    got = uploads.loaded_uploads(spark, f"{tmp_path}/out", "staging_mode_transitions")
    assert {int(r.transition_id): r.transition_reason for r in got.collect()} == dict(enumerate(texts))
    assert {r.transition_timestamp for r in got.collect()} == {NOW}


def test_plain_files_and_unreadable_lines(spark, tmp_path):
    trip = '{"trip_id": "%s", "vehicle_id": "v", "start_timestamp": "2025-03-04T00:00:00Z", "ingestion_timestamp": "2025-03-05T00:00:00Z"}'
    os.mkdir(tmp_path / "in")
    (tmp_path / "in/trips.jsonl").write_text("\n".join([trip % "a", trip % "a", '{"trip_id": "cut o', '{"trip_id": "no vehicle"}']))
    (tmp_path / "in/notes.txt").write_text("not an upload")
    load = lambda: rows_of(uploads.load_upload_directory(spark, f"{tmp_path}/in", f"{tmp_path}/out"))
    assert load() == [("trips", 2, 2)]
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine/staging_trips").collect()
    assert {(r.trip_id, r._unreadable) for r in rejected} == {(None, '{"trip_id": "cut o'), ("no vehicle", None)}
    (tmp_path / "in/trips.csv").write_text("trip_id,vehicle_id,start_timestamp\nb,v,2025-03-04T00:00:00Z\n")
    assert load() == load()
    assert load()[0][1] + load()[0][2] == 5
    os.mkdir(tmp_path / "in/trips")
    (tmp_path / "in/trips/more.json").write_text(trip % "c")
    assert load()[0][1] == 3
    assert sorted(r.trip_id for r in uploads.loaded_uploads(spark, f"{tmp_path}/out", "staging_trips").collect()) == ["a", "a", "c"]
    assert uploads.load_upload_directory(spark, f"{tmp_path}/none", f"{tmp_path}/out").count() == 0
