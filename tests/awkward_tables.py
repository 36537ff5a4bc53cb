"""Generate small input tables covering edge cases. All data, including the corrupted text, is synthetic.

The tables contain hot keys, ties, boundary values for every threshold, coordinates at a pole and on the date
line, and polls that span midnight and a daylight saving time (DST) transition.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import timedelta
from pathlib import Path
from typing import Any

from tests.support import at, write_tables
from wayfeed.schemas import DISRUPTION_FIELDS, DISRUPTION_KEYS

EDGE_CASE_IDS = [
    None,
    "",
    "rd-1",
    "RD-1 ",
    "RD-é",
    "RD-😀",
    "RD-～",
    "L" * 100,
    "L" * 101,
    "P" * 99 + "   ",
    "😀" * 100,
]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "roadworks",
    "Roadworks ",
    "a/b=c%",
    "C" * 50 + " ",
    "C" * 51,
    "😀" * 50,
    "C" * 101,
]
EDGE_CASE_SEVERITIES = [
    None,
    "",
    "serious",
    "Severe",
    "Serious" + " " * 100,
    "S" * 100 + "\t",
]
EDGE_CASE_LOCATIONS = [
    None,
    "",
    "  ",
    "[] MILL LANE ()",
    " [A7] MILL LANE (Northby) ",
    "[A7 MILL LANE (a(b))",
    "[[A7]] X ( , Northby,Northby , Østby)",
    "[A7]\nX (Northby)\n",
    "[" + "R" * 256 + "] X",
    "[" + "R" * 254 + "   ] X",
]
EDGE_CASE_COMMENTS = [
    None,
    "",
    " ",
    "?!",
    "null",
    'a "quoted", word\\',
    "one\ntwo\r\nthree\rfour\t ",
    '""',
    "\\N",
    "# 😀 ÉCOLE école 12",
    '{"point":[1.50,2]}',
    "word " * 2000,
]
EDGE_CASE_TIMES = [
    None,
    "",
    "to be confirmed",
    "2026-02-01",
    "2026-02-01Z",
    " 2026-03-01T00:00:00Z ",
    "2026-01-31T23:30:00-05:00",
    "2026-03-01T00:20:00+00:30",
    "2026-03-29T01:30:00",
    "2026-03-29T00:00:00.1234567-00:45",
    "2026-03-02 08:00:00",
    "2026-03-02T08:00",
    "2026-03-02T08:00:00Z\n",
    "2026-02-30T08:00:00Z",
    "2026-03-02T24:00:00Z",
    "2026-03-02T23:59:60Z",
    "2026-3-2",
    "2024-02-29T12:00:00+23:59",
    "2100-01-01T00:00:00Z",
]
EDGE_CASE_POINTS = [
    None,
    "",
    "somewhere",
    "[1]",
    "[1],[2]",
    "[[0.01,51.5]]",
    " [ 0.01 , 51.495 ] ",
    "[0.0100004,51.7000005]",
    "[-0.2500005,51.6]",
    "[-0.001,51.57]",
    "[-0.0000001,-0]",
    "[0.0,0.0]",
    "[1e1,+2.5]",
    "[1d,NaN]",
    "[180,90]",
    "[-180.000,90]",
    "[180.0000001,0]",
    "[530000,180000]",
    "[51.5,-0.1]",
    "[0.05,51.52,3]",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "[]",
    " [ ] ",
    "{}",
    "null",
    '"text"',
    "7",
    "[1]",
    "<html>",
]
EDGE_CASE_BODIES += ['[{"id":"X"},null]', '[{"id":"X"},[]]']
EDGE_CASE_BODIES += [
    '[{"id":"X"}] and more',
    '{"id":"X"},{"id":"Y"}',
    '[{"id":"X"}]]',
    '[{"id":"X"',
    "[{'id':'X'}]",
]
EDGE_CASE_JSON_VALUES = [
    None,
    "",
    7,
    2.5,
    True,
    {"a": 1},
    "007",
    "null",
    "{not an object}",
    "[not,an,array]",
]

WORDS = "lane closed while gas main is mended near the old mill bridge".split()
# Longitude, latitude and the spread of each in degrees.
COORDINATE_CLUSTERS = [
    (0, 51.5, 0.004, 0.002),
    (0.05, 51.56, 0.01, 0.006),
    (180, -16, 0.001, 0.001),
    (0, 89.9994, 180, 0.0005),
]
STATIONS = [
    "Mill Lane",
    "Old Bridge",
    "Østby",
    "Market",
    "Quay",
    "Hill Top",
    "Church",
    "Ferry Station",
]
LINES = ["x1", "x1", "7", "007", "N3"]
SNAPSHOT_TIMES = [
    at("2026-03-26T06:00") + timedelta(hours=hours)
    for hours in (0, 17.99, 30, 30.5, 67.5, 90, 140)
]


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(
        self, default: Any, edge_cases: list[Any], probability: float = 0.15
    ) -> Any:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def drifted(self, record: dict[str, Any]) -> dict[str, Any]:
        """Simulate schema drift by randomly dropping keys and changing value types in a copy of the record."""
        retained_keys = (key for key in record if self.random.random() > 0.03)
        return {
            key: self.pick(record[key], EDGE_CASE_JSON_VALUES, 0.03)
            for key in retained_keys
        }

    def position(self) -> tuple[float, float]:
        longitude, latitude, *spread = self.random.choice(COORDINATE_CLUSTERS)
        lon_offset, lat_offset = (
            self.random.uniform(-width, width) for width in spread
        )
        return round((longitude + lon_offset + 180) % 360 - 180, 6), round(
            latitude + lat_offset, 6
        )

    def fields(
        self, disruption_id: str | None, odd_labels: float = 0.1
    ) -> dict[str, Any]:
        choice = self.random.choice
        start = choice([at("2026-02-01"), at("2026-03-01"), at("2026-03-28T22:00")])
        start += choice([0, 1, 1, 48]) * timedelta(
            minutes=30 * self.random.randint(-8, 8)
        )
        end = start + timedelta(hours=choice([-1, 0, 0.5, 1, 2, 24, 700, 3000]))
        words = self.random.sample(WORDS, choice([3, 7, 10, 11]))
        road = choice(["A7", "A7", f"B{self.random.randint(1, 25)}"])
        location = f"[{road}] MILL LANE (N1 ) ({choice(['Northby', 'Northby,Sele'])})"
        point = self.pick(
            "[{:.6f},{:.6f}]".format(*self.position()), ["[0.001,51.5]"], 0.3
        )
        return {
            "id": disruption_id,
            "category": self.pick(
                choice(["Roadworks", "Roadworks", "Crashes"]),
                EDGE_CASE_CATEGORIES,
                odd_labels,
            ),
            "severity": self.pick(
                choice(["Minimal", "Minimal", "Moderate", "Serious"]),
                EDGE_CASE_SEVERITIES,
                odd_labels,
            ),
            "location": self.pick(location, EDGE_CASE_LOCATIONS),
            "comments": self.pick(" ".join(words).capitalize(), EDGE_CASE_COMMENTS),
            "startdatetime": self.pick(f"{start.isoformat()}Z", EDGE_CASE_TIMES),
            "enddatetime": self.pick(f"{end.isoformat()}Z", EDGE_CASE_TIMES),
            "lastmoddatetime": self.pick(None, EDGE_CASE_TIMES),
            "point": self.pick(point, EDGE_CASE_POINTS),
        }

    def load(self, records_by_id: dict[str, dict[str, Any]]) -> list[dict[str, Any]]:
        """Generate one snapshot of one area: mostly existing records, a few of them updated."""
        rows = []
        for id_number in self.random.sample(range(390, 410), self.random.randint(1, 6)):
            record = records_by_id.setdefault(
                f"RD-{id_number}", self.fields(f"RD-{id_number}", odd_labels=0)
            )
            updated_field = self.random.choice(DISRUPTION_FIELDS)
            record[updated_field] = self.fields(record["id"], odd_labels=0)[
                updated_field
            ]
            rows.append(
                self.pick(
                    dict(record),
                    [
                        self.fields(
                            self.random.choice([*EDGE_CASE_IDS, record["id"]]), 0.3
                        )
                    ],
                    0.08,
                )
            )
        return rows + self.pick([], [rows[:1], [self.fields(rows[0]["id"])]], 0.1)

    def road_disruptions(self) -> list[dict[str, Any]]:
        ids = [f"RD-{i}" for i in range(400)] + EDGE_CASE_IDS[1:]
        times = [
            at("2026-03-10"),
            at("2026-03-27T12:00"),
            at("2026-03-29T01:30:00.000001"),
        ]
        return [
            {**self.fields(disruption_id), "extracted_at": self.random.choice(times)}
            for disruption_id in ids
        ]

    def disruption_snapshots(self) -> list[dict[str, Any]]:
        rows, records_by_id = [], {}
        # Each edge-case ID and label goes into a separate load, regardless of the seed.
        overrides = [{"id": value} for value in EDGE_CASE_IDS] + [
            {"category": value} for value in EDGE_CASE_CATEGORIES
        ]
        overrides += [{"severity": value} for value in EDGE_CASE_SEVERITIES]
        for snapshot_ts in SNAPSHOT_TIMES:
            for area in self.random.sample(range(12), 11):
                landed_at = snapshot_ts + timedelta(
                    seconds=self.pick(60, [0, 3600, 3600.000001, 64800, 250000], 0.4)
                )
                records = self.load(records_by_id)
                if overrides and area < 5:
                    records.append(
                        self.fields(f"RD-{area}", odd_labels=0) | overrides.pop()
                    )
                for fields in records:
                    row = dict(
                        fields,
                        record_id=len(rows),
                        area_id=area,
                        snapshot_ts=snapshot_ts,
                        landed_at=landed_at,
                    )
                    rows += [row] * self.pick(1, [2, 30], 0.02)
        return rows

    def responses(
        self, endpoints: list[str], make_records: Any
    ) -> list[dict[str, Any]]:
        rows = []
        for snapshot_ts in SNAPSHOT_TIMES[2:]:
            for endpoint in endpoints:
                for attempt in self.pick([1], [[1, 2], [2, 1, 1], [2]], 0.6):
                    records = make_records()
                    json_options = {
                        "ensure_ascii": self.pick(False, [True]),
                        "indent": self.pick(None, [1]),
                    }
                    body = json.dumps(self.pick(records, records[:1]), **json_options)
                    request = {
                        "snapshot_ts": snapshot_ts,
                        "endpoint": endpoint,
                        "params": "",
                        "attempt": attempt,
                    }
                    response = {
                        "http_status": self.pick(200, [None, 404, 503]),
                        "body": self.pick(body, EDGE_CASE_BODIES, 0.3),
                    }
                    rows.append({"response_id": len(rows), **request, **response})
        return rows

    def road_responses(self) -> list[dict[str, Any]]:
        records_by_id: dict[str, dict[str, Any]] = {}

        def to_api_record(fields: dict[str, Any]) -> dict[str, Any]:
            values = dict(zip(DISRUPTION_KEYS, fields.values(), strict=True)) | {
                "rank": 3,
                "ID": "not the id",
                "hasClosures": False,
                "corridorIds": self.pick(["a7", "b1"], [[], [None], ["a7", 1]]),
                "streets": self.pick(
                    [{"name": "Mill Lane", "closed": True}],
                    [[], [{"name": 1}, None, "x"]],
                ),
                "geography": {
                    "type": "Point",
                    "coordinates": [0, 51.5],
                    "crs": self.pick({"name": "WGS"}, [None, 7]),
                },
                "permit": self.pick(
                    {"ref": "P1", "lanes": 2},
                    [{"lanes": "2"}, {"a.b": 1, "a": {"b": 2, "c": {}}}],
                ),
            }
            point_variants = [
                [0.00051, 51.5],
                [-0.1, 51.0],
                [],
                {"lat": 51, "lon": "0"},
            ]
            return self.drifted(
                values | {"point": self.pick(values["point"], point_variants, 0.3)}
            )

        return self.responses(
            [f"Road/{area}" for area in range(8)],
            lambda: [to_api_record(row) for row in self.load(records_by_id)],
        )

    def arrival_responses(self) -> list[dict[str, Any]]:
        def make_records() -> list[dict[str, Any]]:
            values = {
                "vehicleId": "V1",
                "stationName": self.pick("Mill Lane", EDGE_CASE_COMMENTS, 0.6),
                "lineId": self.random.choice(LINES),
                "lineName": " 7 ",
                "direction": "inbound",
                "timeToStation": self.random.choice(
                    [-30, 0, 60, 3600, 3601, 60.0, "60", "due", 2**62]
                ),
                "towards": "null",
            }
            return [self.drifted(values) for _ in range(4)]

        return self.responses(
            [f"Line/{line}/Arrivals" for line in range(6)], make_records
        )

    def archive_files(self) -> list[dict[str, Any]]:
        files = {
            "notes.txt": "x",
            "other/data_20260301_000000.jsonl": '{"id":"RD-new"}',
            "json/../up.jsonl": "{}",
        }
        records_by_id: dict[str, dict[str, Any]] = {}
        edge_case_endings = [
            [],
            ["", " \r"],
            ['{"id":"X"'],
            ["[]"],
            ["null"],
            ["{} {}"],
            ['{"Id":"X","id":7}'],
        ]
        timestamps = [
            "20260304_060000",
            "20260329_013000",
            "20260330_120000",
            "20260230_060000",
            "20260304_240000",
            "copy",
        ]
        for area in range(60):
            stem = f"area_{area}/{self.random.choice(['data', 'road_data'])}_{self.random.choice(timestamps)}"
            rows = [list(fields.values()) for fields in self.load(records_by_id)]
            keyed_rows = [list(zip(DISRUPTION_KEYS, row, strict=True)) for row in rows]
            json_lines = [
                json.dumps(dict(self.random.sample(items, len(items))))
                for items in keyed_rows
            ]
            json_lines += self.pick([""], edge_case_endings, 0.3)
            buffer = io.StringIO()
            quoting = self.pick(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
            writer = csv.writer(
                buffer,
                lineterminator=self.random.choice(["\n", "\r\n"]),
                quoting=quoting,
            )
            writer.writerows(
                [
                    self.pick(DISRUPTION_KEYS, [["other\nheader"]]),
                    *rows[::-1],
                    *self.pick([], [rows[:1]]),
                ]
            )
            csv_text = buffer.getvalue() + self.pick(
                "", ["\n", 'X,"open', "X,,,,,,,,", "X,,,,,,,,,\n"], 0.25
            )
            for path, content in (
                (f"json/{stem}.jsonl", "\n".join(json_lines)),
                (f"csv/{stem}.csv", csv_text),
            ):
                if self.random.random() > 0.2:
                    files[path] = self.pick(content, [""], 0.05)
        return [{"file_path": path, "file_text": text} for path, text in files.items()]

    def arrival_snapshots(self) -> list[dict[str, Any]]:
        rows, choice = [], self.random.choice
        for poll_ts in (
            at("2026-03-28T23:20"),
            at("2026-03-29T01:10"),
            at("2026-03-29T23:35"),
        ):
            arrival_times = [
                poll_ts + timedelta(seconds=seconds)
                for seconds in (900, 1500, 2400, 2700, 3300)
            ]
            for _ in range(12):
                poll_ts += timedelta(seconds=choice([120, 180, 180, 180, 600, 601]))
                for _ in range(50):
                    line = choice(LINES)
                    station = self.pick(choice(STATIONS), STATIONS[:1], 0.4)
                    seconds = int(
                        (
                            arrival_times[STATIONS.index(station) % 5] - poll_ts
                        ).total_seconds()
                    )
                    seconds += choice([0, 0, 0, 59, 60, 601])
                    row = {
                        "snapshot_ts": poll_ts,
                        "vehicleid": self.pick(
                            choice(["V1", "V1", "v1", "V😀", "V～"]), [None, ""], 0.05
                        ),
                        "stationname": self.pick(station, [None, ""], 0.05),
                        "lineid": self.pick(line, [None, ""], 0.05),
                        "linename": self.pick(line, [None, ""]),
                        "direction": self.pick("inbound", [None, "", "outbound"]),
                        "timetostation": self.pick(
                            seconds,
                            [None, -30, 0, 120, 180, 181, 3600, 3601, 65535],
                            0.1,
                        ),
                        "towards": self.pick("Quay", [None, "", "null"]),
                    }
                    for _ in range(self.pick(1, [2, 3])):
                        rows.append(
                            {
                                **row,
                                "landed_at": poll_ts
                                + timedelta(seconds=self.pick(5, [3600, 3601])),
                            }
                        )
        return rows

    def bus_stops(self) -> list[dict[str, Any]]:
        edge_cases = [
            (None, None),
            (0.0, None),
            (360.0, 51.5),
            (float("nan"), 51.5),
            *[(0.0011, 51.5001)] * 4,
        ]
        return [
            {
                "stop_id": stop_id,
                "stationname": self.random.choice(
                    [*STATIONS, None, "Station", "Ferry station"]
                ),
            }
            | dict(
                zip(
                    ("longitude", "latitude"),
                    self.pick(self.position(), edge_cases, 0.25),
                    strict=True,
                )
            )
            for stop_id in range(80)
        ]

    def route_stops(self) -> list[dict[str, Any]]:
        rows = []
        for line in sorted({*LINES, ""}):
            for direction in ("inbound", "outbound"):
                for stop_seq in self.random.sample(
                    [*range(-2, 12), 20_000, 2**31 - 1], 10
                ):
                    stop = {
                        "stop_id": self.random.randrange(85),
                        "stationname": self.random.choice([*STATIONS, None]),
                    }
                    rows += [
                        {
                            "lineid": line,
                            "direction": direction,
                            "stop_seq": stop_seq,
                            **stop,
                        }
                    ] * self.pick(1, [2])
        return rows


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write all input tables with their rows in random order and return the directory path."""
    generator = _TableGenerator(seed)
    tables = {
        "road_disruptions": generator.road_disruptions(),
        "disruption_snapshots": generator.disruption_snapshots(),
        "road_responses": generator.road_responses(),
        "arrival_responses": generator.arrival_responses(),
        "archive_files": generator.archive_files(),
        "arrival_snapshots": generator.arrival_snapshots(),
        "bus_stops": generator.bus_stops(),
        "route_stops": generator.route_stops(),
    }
    for rows in tables.values():
        generator.random.shuffle(rows)
    return write_tables(data_dir, **tables)
