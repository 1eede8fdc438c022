"""Landed traffic file pairs: refused whole for any problem, loaded once."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pandas as pd

from skyroad import schemas
from skyroad.plans import ingest
from skyroad.plans.traffic_files import traffic_csv_load_job, traffic_csv_load_run
from skyroad.sources.tables import read_table

UUID = re.compile(r"[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}")


def _bad(column, raw):
    """The declared rules of one field, written out in plain Python."""
    if raw is None:
        return False
    if column in ("id", "traffic_data_id"):
        return not UUID.fullmatch(raw)
    if column in ("city", "frc"):
        return len(raw) > {"city": 255, "frc": 10}[column]
    if column == "roadclosure":
        return raw.lower() not in ("true", "false")
    if column == "extraction_timestamp_utc":
        m = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)(\.\d{1,6})?\+00:00", raw)
        try:
            return not (m and dt.datetime(*map(int, m.groups()[:6])))
        except ValueError:
            return True
    whole, fraction = {"latitude": (2, 8), "longitude": (3, 8)}.get(column, (12, 6))
    return not re.fullmatch(rf"[+-]?[0-9]{{1,{whole}}}(\.[0-9]{{1,{fraction}}})?", raw)


def _files(folder, table):
    files = defaultdict(set)
    for name, *fields in pd.read_parquet(f"{folder}/{table}.parquet").itertuples(index=False, name=None):
        files[name].add(tuple(x if isinstance(x, str) and x else None for x in fields))
    return files


def _expected(folder):
    """(file, id, vertices) of every reading that loads."""
    main, coord = _files(folder, "traffic_landing"), _files(folder, "coord_landing")
    stored = {x.lower() for x in pd.read_parquet(f"{folder}/raw_traffic.parquet").id if x}
    seen, out = set(), set()
    for name in sorted(main, key=str.encode):
        ids = [row[0] and row[0].lower() for row in main[name]]
        partner = coord.get(name.replace("_main_traffic_", "_coord_traffic_"))
        fine = partner is not None and None not in ids and len(set(ids)) == len(ids) and not set(ids) & (stored | seen)
        fine = fine and not any(_bad(c, x) for row in main[name] for c, x in zip(schemas.RAW_TRAFFIC_COLUMNS, row))
        fine = fine and not any(_bad(c, x) for row in partner for c, x in zip(schemas.RAW_COORD_COLUMNS, row))
        if fine:
            references = Counter(row[3].lower() for row in partner if row[3])
            if set(references) <= set(ids) | stored:
                out |= {(name, i, references[i]) for i in ids}
        seen |= set(ids)
    return out


def test_accepted_pairs_match_plain_python(spark, data_root):
    for data_set in ("sf0.01", "odd"):
        folder = f"{data_root}/{data_set}"
        rows = traffic_csv_load_run(spark, folder).collect()
        found = {(r.file_name, r.id, r.vertices) for r in rows}
        assert len(found) == len(rows) and found == _expected(folder)


def _land(folder, second, reading, vertices):
    for kind, lines in (("main", [reading]), ("coord", vertices)):
        header = schemas.RAW_TRAFFIC_COLUMNS if kind == "main" else schemas.RAW_COORD_COLUMNS
        (folder / f"A_{kind}_traffic_20250901_0000{second:02}_UTC.csv").write_text("\n".join([",".join(header), *lines]) + "\n")


def test_job_loads_each_pair_once_and_knows_earlier_readings(spark, tmp_path):
    # Readings and vertices made up for the test.
    ids = [f"{i:08x}-0000-4000-8000-000000000000" for i in range(4)]
    reading = lambda i, day=1: f"{ids[i]},A,FRC1,10,20,5,4,1,False,2025-09-0{day} 00:00:00+00:00"
    vertex = lambda i, day=1: f"1.5,2.5,2025-09-0{day} 00:00:00+00:00,{ids[i].upper()}"
    landing, tables = tmp_path / "landing", [str(tmp_path / "tables" / t) for t in ("readings", "vertices", "files", "refused")]
    landing.mkdir()

    def load():
        traffic_csv_load_job(spark, str(landing), *tables, batch_id="same")
        readings, vertices = ingest.read_staging(spark, traffic=tables[0], coord=tables[1])
        return (sorted((ids.index(r.id), r.ext_date.day) for r in readings.collect()),
                sorted((ids.index(r.traffic_data_id), r.ext_date.day) for r in vertices.collect()))

    _land(landing, 1, reading(0), [vertex(0), vertex(0, 2)])
    _land(landing, 2, reading(1), [vertex(3)])
    first = load()
    assert first == ([(0, 1)], [(0, 1), (0, 1)])
    assert load() == first
    # The second pair's vertex waits for a reading; the fourth repeats a stored one.
    _land(landing, 3, reading(3, 3), [vertex(3), vertex(0)])
    _land(landing, 4, reading(0), [vertex(0)])
    assert load() == ([(0, 1), (3, 3)], [(0, 1), (0, 1), (0, 1), (3, 3)])
    assert load() == ([(0, 1), (1, 1), (3, 3)], [(0, 1), (0, 1), (0, 1), (3, 3), (3, 3)])
    assert len(list(landing.iterdir())) == 8
