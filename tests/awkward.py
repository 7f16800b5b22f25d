"""Generate a small snapshot of edge cases: nulls, ties, duplicates, hot keys and malformed text.

All data, including the corrupted lines and payloads, is synthetic.
"""

import csv
import io
import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from airstats.schemas import STATS_COLUMNS
from tests.support import make_line_rows, write_snapshot

AIRPORTS = (
    ["HUB"] * 12
    + ["AAA", "BBB", "CCC"] * 4
    + ["hub", " HUB", "ØZV", "😀", "Ａ", "", "A,B", 'A"B', "A\\"]
)
FLAGS = ["False", "0", "0.00"] * 4 + [
    *("True", "1", "1.00", " True ", "\tyes", "Y", "t", "+1", "1e0", "01", "1 "),
    *("no", "F", "-0", "2", "-1", "x", "1f", "NaN", "sí", "", None),
]
# The dates span a year boundary, a leap day, the start of daylight saving time, and the refresh cutoff.
DAYS = [
    start + timedelta(days=offset)
    for start, num_days in (
        (date(2019, 12, 26), 12),
        (date(2020, 2, 27), 12),
        (date(2020, 12, 12), 5),
    )
    for offset in range(num_days)
] + [date(2019, 3, 1), date(2021, 1, 1)]
DAY_CELLS = [str(day) for day in DAYS[:8]] * 2 + [
    "2019-02-30",
    "2019-1-5",
    " 2019-12-26",
    "2019-12-26T08",
    "x",
    "",
]
FLIGHT_HEADER = [
    "FlightDate",
    "Airline",
    "Origin",
    "Cancelled",
    "Diverted",
    "DepDel15",
    "Remark",
]
MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        "7",
        '"text"',
        "heartbeat",
        '{"Origin":"AAA"',
        '{"Origin":["AAA"',
    ),
    *(
        '{"Origin":"AAA"} trailing',
        "{}{}",
        "{},{}",
        "{}]}",
        "{'Origin':'AAA'}",
        '{Origin:"AAA"}',
        '{"a":"\\x"}',
    ),
]


def _format_csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value, null_rate=0.04):
        return None if self.random.random() < null_rate else value

    def with_repeats(self, rows):
        with_duplicates = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [self.pick(rows)] * (len(rows) // 8)
        )
        self.random.shuffle(with_duplicates)
        return with_duplicates

    def moment(self, day):
        """Return a random timestamp, usually 15-minute aligned so that ties and boundary values are common."""
        offset = timedelta(
            minutes=15 * self.random.randrange(104),
            microseconds=self.pick([0] * 8 + [1, -1]),
        )
        return datetime.combine(day, time()) + offset

    def flight(self, record_id):
        day = self.pick(DAYS + DAYS[:3] * 4)
        departure = self.moment(day)
        values = {
            "flightdate": day,
            "airline": self.pick(["Air", "Air", "air", 'Quote "Q", Inc.', "Aéro", ""]),
            "flight_number": self.random.randrange(12),
            "tail_number": self.pick(["T1"] * 4 + ["T2", "T3", "t1", ""]),
            "origin": self.pick(AIRPORTS + ["A\nB"]),
            "dest": self.pick(AIRPORTS + ["END"]),
            "sched_dep": departure,
            "sched_arr": departure
            + timedelta(minutes=self.pick([-15, 0, 45, 60, 75, 180])),
            "distance": self.pick([-1, 0, 90, 250, 700, 2**31 - 1]),
            "dep_delay": self.pick([-1440, -3, 0, 14, 15, 70, 2**31 - 1]),
            "arr_delay": self.maybe(self.random.randrange(-20, 60), 0.3),
            "cancelled": self.pick(FLAGS),
            "diverted": self.pick(FLAGS + ["False"] * 60),
            "depdel15": self.pick([1.0] * 6 + [0.0] * 4 + [-0.0, 2.0, -1.0]),
            "remark": self.pick(
                [None, None, "", "é", "é", "😀\nline" * 40, "😀\nline" * 40 + "!"]
            ),
        }
        reported_at = datetime.combine(day, time()) + timedelta(
            days=self.pick([-1, 0, 0, 1, 3, 70])
        )
        return {"record_id": record_id, "reported_at": reported_at} | {
            k: self.maybe(v) for k, v in values.items()
        }

    def payload(self):
        fields = {
            "FlightDate": self.pick(DAY_CELLS + [None, 20190101]),
            "Origin": self.pick(AIRPORTS + [None]),
            "origin": "low",
            "Cancelled": self.pick(FLAGS + [True, False, 1, 1.0, 0, [1], {"a": 1}]),
            "Diverted": self.pick([True, False, 1, "True"]),
            "DepDel15": self.pick([1, 1.0, 0.0, 2, "1", True, None]),
            "Remark": self.pick(["}]", {"Origin": "NOT"}, 'say "hi"\n']),
        }
        valid_json = json.dumps(
            {
                name: value
                for name, value in fields.items()
                if self.random.random() < 0.8
            }
        )
        return self.pick(
            [valid_json] * 3
            + [
                f" {valid_json}\n",
                "{}",
                valid_json[: len(valid_json) // 2],
                self.pick(MALFORMED_PAYLOADS),
            ]
        )

    def message(self, message_id):
        event_time = self.moment(
            self.pick([date(2020, 2, 29), date(2020, 3, 7), date(2020, 3, 8)])
        )
        event_type = self.pick(
            ["departed", "DEPARTED", "arrived", "Diverted", "scheduled", " arrived", ""]
        )
        flight_id = self.pick(
            [7, self.random.randrange(-30, 30), self.random.randrange(4) << 40]
        )
        published_at = event_time + timedelta(days=self.pick([0, 0, 4, 400]))
        return (
            message_id,
            *map(self.maybe, (flight_id, event_type, event_time)),
            published_at,
            self.payload(),
        )

    def warehouse_row(self):
        counts = [self.pick([8, 8, 8, 3, 0, -2, 2**31 - 1])] + [
            self.pick([0, 1, 1, 9, -1]) for _ in range(3)
        ]
        percentages = [
            Decimal(self.pick(["12.50", "12.51", "33.33", "0.00", "-999.99"]))
            for _ in range(3)
        ]
        return (
            self.pick(AIRPORTS + ["A\nB", " "]),
            self.pick(DAYS[:16]),
            *map(self.maybe, counts + percentages),
        )

    def staged_rows(self):
        run_ids = (-5000, -1, 0, 1, 2, 4095, 4096, 4097, 9000, 2**40)
        keys = {
            (
                self.pick(run_ids),
                self.maybe(self.pick(AIRPORTS)),
                self.maybe(self.pick(DAYS[10:20])),
            ): None
            for _ in range(500)
        }
        counts = [1] * 30 + [0, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1]
        percentages = [12.5] * 30 + [
            3.125,
            -3.125,
            1.005,
            999.994,
            999.995,
            1e30,
            float("nan"),
            float("-inf"),
        ]
        return [
            (
                *key,
                self.maybe(self.pick([8, 8, 8, 3])),
                *(self.maybe(self.pick(counts)) for _ in range(3)),
                *(self.maybe(self.pick(percentages)) for _ in range(3)),
            )
            for key in keys
        ]

    def spoiled(self, header, fields):
        line = _format_csv_line(fields)
        malformed_lines = [
            _format_csv_line(fields[:3]),
            f"{line},extra",
            "",
            " \t",
            _format_csv_line(header),
            "," * (len(header) - 1),
        ]
        all_quoted = ",".join(
            '"{}"'.format(str(field or "").replace('"', '""')) for field in fields
        )
        return self.pick(
            [line] * 24 + [all_quoted] * 4 + malformed_lines + [f"#{line}"]
        )

    def flight_file(self, header, num_rows=40, flags=FLAGS):
        def generate_line():
            values = {
                "flightdate": self.pick(DAY_CELLS),
                "airline": self.pick(["Air", 'Quote "Q", Inc.']),
                "origin": self.pick(AIRPORTS),
                "cancelled": self.pick(flags),
                "diverted": self.pick(flags),
                "depdel15": self.pick(
                    ["1", "1.0", "0.00", "0", "", "2", " 1", "1.", "late", "NaN", "1d"]
                ),
                "remark": self.pick(["", "", 'a "b", c', '"x", ' * 4000]),
            }
            return self.spoiled(
                header, [values.pop(name.lower(), "other") for name in header]
            )

        return [_format_csv_line(header)] + [generate_line() for _ in range(num_rows)]

    def flight_files(self):
        duplicated_lines = self.flight_file(FLIGHT_HEADER, flags=["True", "false"])
        files = {
            "big.csv": self.flight_file(FLIGHT_HEADER, 250),
            "twice.csv": duplicated_lines,
            "twice again.csv": duplicated_lines[:1] + duplicated_lines[:0:-1],
            "_under[score]+%41,{é}:*.csv": self.flight_file(
                FLIGHT_HEADER[::-1], flags=["0", "1"]
            ),
            "upper.csv": self.flight_file(
                [name.upper() for name in FLIGHT_HEADER], flags=["0.00", "1"]
            ),
            "partial.csv": self.flight_file(
                ["Origin", "ORIGIN", " Diverted", "", "a,b", "FlightDate"]
            ),
            "typed.csv": [
                "a,b,c,d,e",
                "1,1,true,2020-02-29,",
                '-2,"2.5",FALSE,2019-01-01,""',
            ],
            "only header.csv": self.flight_file(FLIGHT_HEADER, 0),
            "empty header.csv": [""] + self.flight_file(FLIGHT_HEADER, 3),
        }
        ignored_paths = (
            "loud.CSV",
            "draft.csv.tmp",
            "archive/old.csv",
            "year=2019/old.csv",
            "dir.csv/in.csv",
            "../up.csv",
        )
        files |= {path: self.flight_file(FLIGHT_HEADER, 3) for path in ignored_paths}
        return (
            make_line_rows(files)
            + make_line_rows({"headless.csv": self.flight_file(FLIGHT_HEADER, 5)})[1:]
        )

    def stats_file(self, header, num_rows):
        def generate_line():
            counts = ["7"] * 30 + [
                "",
                "-3",
                "+4",
                "2147483648",
                "1,204",
                "12.0",
                " 5",
                "many",
            ]
            percentages = ["12.5"] * 30 + [
                "",
                "7",
                "3.125",
                "999.994",
                "999.999",
                "1e2",
                "12%",
            ]
            values = [
                self.pick(AIRPORTS),
                self.pick(DAY_CELLS),
                *(self.pick(counts) for _ in range(4)),
            ]
            return self.spoiled(
                header, values + [self.pick(percentages) for _ in range(3)]
            )

        return [_format_csv_line(header)] + [generate_line() for _ in range(num_rows)]

    def stats_files(self):
        return make_line_rows(
            {
                "part-0.csv": self.stats_file(STATS_COLUMNS, 200),
                "swapped.csv": self.stats_file(
                    ["date", "airport", *STATS_COLUMNS[2:]], 10
                ),
                "late/_more.txt": self.stats_file(STATS_COLUMNS, 10),
                "only header.csv": self.stats_file(
                    [name.upper() for name in STATS_COLUMNS], 0
                ),
            }
        )


def write_edge_case_snapshot(folder, seed=1):
    """Write the snapshot to ``folder`` and return its path as a string. Rows are deterministic for a given seed."""
    generator = _EdgeCaseGenerator(seed)
    return write_snapshot(
        folder,
        flights=generator.with_repeats(
            [generator.flight(record_id) for record_id in range(-5, 1500)]
        ),
        flight_messages=generator.with_repeats(
            [generator.message(message_id) for message_id in range(500)]
        ),
        warehouse_stats=generator.with_repeats(
            [generator.warehouse_row() for _ in range(150)]
        ),
        staged_stats=generator.with_repeats(generator.staged_rows()),
        flight_file_lines=generator.flight_files(),
        stats_file_lines=generator.stats_files(),
    )
