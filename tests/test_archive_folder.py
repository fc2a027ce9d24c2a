"""An archive folder of JSON files reads into the same rows as the archive table."""

import json
import os
import tempfile

from skyfare.operators import offers as O
from skyfare.schemas import RAW_OFFER_FILES
from skyfare.sources.archive import read_archive_folder
from tests.test_jobs import rows


def test_folder_reads_like_the_table(spark):
    # Made-up archive files: two intact, one truncated mid-write, one unfinished upload.
    offer = {"itineraries": [{"duration": "PT1H", "segments": [
        {"departure": {"iataCode": "LHR", "at": "2026-06-01T08:00:00"},
         "arrival": {"iataCode": "JFK", "at": "2026-06-01T09:00:00"}, "carrierCode": "BA"}]}],
        "price": {"grandTotal": "100.00", "currency": "GBP"}}
    files = {
        "LHR_JFK_2026-06-01_20260301_060005.json": json.dumps([offer, 7, offer], indent=2),
        "LHR_MAD_2026-06-01_20260301_060007.json": json.dumps([offer], indent=2),
        "LHR_DXB_2026-06-01_20260301_060009.json": json.dumps([offer], indent=2)[:40],
        "LHR_JFK_2026-06-02_20260301_060011.json.tmp": json.dumps([offer], indent=2),
    }
    folder = tempfile.mkdtemp(prefix="skyfare-archive-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    from_folder = read_archive_folder(spark, folder)
    from_table = spark.createDataFrame(list(files.items()), RAW_OFFER_FILES)
    assert rows(from_folder) == rows(from_table)
    assert rows(O.replay_archive(from_folder)) == rows(O.replay_archive(from_table))
    scan = {(r.file_name, r.offer_pos): r.is_object for r in O.raw_archive_scan(from_folder).collect()}
    assert scan == {("LHR_JFK_2026-06-01_20260301_060005.json", 0): True,
                    ("LHR_JFK_2026-06-01_20260301_060005.json", 1): False,
                    ("LHR_JFK_2026-06-01_20260301_060005.json", 2): True,
                    ("LHR_MAD_2026-06-01_20260301_060007.json", 0): True,
                    ("LHR_DXB_2026-06-01_20260301_060009.json", -1): False}
    latest = O.replay_latest_file(from_folder).collect()
    assert {r.file_name for r in latest} == {"LHR_MAD_2026-06-01_20260301_060007.json"}
