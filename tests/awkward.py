"""Generate small extracts of edge-case rows. All text is synthetic and deliberately malformed.

Values come from small pools, so ties, duplicates and exact threshold matches are common.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tallymart.sources.extracts import SCHEMAS
from tallymart.tables import MONITORED_METRICS, QUALITY_COUNTS, QUALITY_FLAGS
from tests.support import make_arrow_table

IDS = [
    None,
    "",
    " ",
    "\u3000",
    "\t\u00a0",
    "NULL",
    "c1",
    " C1",
    "C1\u2003",
    "É1",
    "é1",
    "𠮷",
    "ｱ",
]
IDS += [f"C{number}" for number in range(150)]
EMAILS = [
    None,
    "",
    " ",
    "none@example.com",
    " NONE@example.com\u0085",
    "𠮷@x.test",
    "ｱ@x.test",
]
INVALID_TIMES = [
    None,
    "",
    "\u3000",
    "created_at",
    " CREATED_AT",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "0000-01-01 00:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01  10:00:00",
    "2024-03-01 10:00:00.5",
    "２０２４-03-01 10:00:00",
    "2024/03/01",
]
EDGE_TIMES = [
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2024-9-30 14:59:59",
    "\t2024-09-30 15:0:0\u00a0",
    "2024-10-01 14:59:59",
    "2024-10-01 15:00:00",
    "2024-02-29 23:00:00\n",
]
EDGE_LOAD_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 30, 14, 59, 59, 999_999),
    datetime(2024, 9, 30, 15),
]
EDGE_CSV_LINES = [
    "",
    " ",
    "a,b",
    "a,b,c,d",
    'a,"b,c',
    'a,b"b,c',
    '"a""","b,c",""',
    ",,",
    "#,\\,\0",
]
METRICS = [
    *MONITORED_METRICS,
    "Raw_Row_Count",
    "raw_row_count ",
    "raw_duplicate_customer_id_keys",
]
LAST_DAY = date(2024, 12, 31)


def write_edge_case_extracts(folder, seed, empty=False):
    generator = _ExtractGenerator(seed)
    for name, schema in SCHEMAS.items():
        rows = [] if empty else getattr(generator, name)()
        generator.shuffle(rows)
        pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


class _ExtractGenerator(random.Random):
    """A seeded row generator with one method per extract."""

    def instant(self, lookback_days):
        base_time = datetime(2024, 12, 30, 15) - timedelta(
            days=self.randrange(lookback_days)
        )
        return base_time + timedelta(
            microseconds=self.choice([-1, 0, 1, 41_400_000_000])
        )

    def record(self):
        customer_id = "GUEST" if self.random() < 0.33 else self.choice(IDS)
        email = self.choice(
            [self.choice(EMAILS), f"User{self.randrange(300)}@example.com"]
        )
        valid_time = f"{self.instant(330):%Y-%m-%d %H:%M:%S}"
        created_at = self.choice(
            [self.choice(INVALID_TIMES), self.choice(EDGE_TIMES), valid_time]
        )
        return customer_id, email, created_at

    def figures(self):
        counts = {
            name: self.choice([None, 0, 0, 5, 10, 10, 13, 60])
            for name in QUALITY_COUNTS
        }
        return counts | {
            name: self.choice([None, True, *[False] * 6]) for name in QUALITY_FLAGS
        }

    def setting(self, metric_name):
        return {
            "metric_name": metric_name,
            "metric_type": self.choice(
                ["row", "error_or_kpi", "cumulative", "Cumulative", None]
            ),
            "threshold_abs": self.choice([None, -1, 0, 5, 10, 50, 50]),
            "threshold_rate": self.choice([None, 0.0, 0.3, 1.0, 2.0, 2.0]),
            "is_enabled": self.choice([None, False, *[True] * 8]),
            "updated_at": self.instant(20),
        }

    def raw_customers(self):
        files = [
            [self.record() for _ in range(self.randrange(1, 16))] for _ in range(70)
        ]
        files += [records[::-1] for records in files[:5]] + [files[0] * 2, files[0]]
        files += [[("a", None, "b")], [("a", "b", None)], [("a", "", "b")]]
        files += [
            [("old", None, "1969-12-31 14:59:59"), ("new", None, "2026-01-01 00:00:00")]
        ]
        rows = []
        for file_id, records in enumerate(files):
            shop_id, load_times = self.randrange(-1, 4), [
                self.instant(200),
                self.instant(200),
            ]
            rows += [
                (*record, shop_id, file_id, self.choice(load_times))
                for record in records
            ]
        return rows + [(str(ts), None, "soon", 1, 900, ts) for ts in EDGE_LOAD_TIMES]

    def customer_files(self):
        def format_field(value):
            quoted = '"' + (value or "").replace('"', '""') + '"'
            return self.choice([value or "", value or "", quoted])

        def make_line():
            return self.choice(
                [
                    self.choice(EDGE_CSV_LINES),
                    *[",".join(map(format_field, self.record()))] * 3,
                ]
            )

        def make_csv():
            headers = [
                "customer_id,email,created_at",
                ' EMAIL,"customer_id",created_at',
                "a;b;c",
            ]
            lines = [
                self.choice(headers),
                *(make_line() for _ in range(self.randrange(12))),
            ]
            return self.choice(["", "\ufeff"]) + self.choice(["\n", "\r\n", "\r"]).join(
                lines
            )

        contents = [None, "", "\ufeff", "\n\r\n", "\ufeff\ufeffa,b,c\n\ufeffd,e,f"]
        contents += [make_csv() for _ in range(12)] * 2
        return [
            (file_id, self.randrange(-1, 4), "members.csv", self.instant(2), text)
            for file_id, text in enumerate(contents, start=-2)
        ]

    def stored_customers(self):
        times = [
            None,
            datetime(2024, 10, 1, 15),
            datetime(2024, 11, 3, 1, 30),
            self.instant(50),
        ]
        emails = [None, "", "none@example.com", "z@example.com"]
        ids = [*IDS[:60], "GUEST", "gone"]
        return [
            (customer_id, self.choice(emails), self.choice(times))
            for customer_id in ids
        ]

    def quality_history(self):
        days = [LAST_DAY - timedelta(days=offset) for offset in range(-1, 150)]
        sampled_days = [day for day in days if day == LAST_DAY or self.random() < 0.85]
        return [{"run_date": day, **self.figures()} for day in sampled_days]

    def alert_thresholds(self):
        return [self.setting(name) for name in self.sample(METRICS, len(METRICS) - 1)]

    def alert_history(self):
        defaults = {
            "avg_3d": 1.5,
            "rule_version": "v2_avg3d",
            "created_at": self.instant(5),
        }
        days = [LAST_DAY + timedelta(days=offset) for offset in (-1, 0, 1)]
        return [
            {"run_date": day, "metric_name": name, "metric_value": 7, **defaults}
            for day in days
            for name in self.sample(METRICS, 6)
        ]

    def shop_quality_history(self):
        return [
            {
                "shop_id": shop_id,
                "run_date": LAST_DAY - timedelta(days=offset),
                **self.figures(),
            }
            for shop_id in range(6)
            for offset in range(shop_id // 3 * 4, 45)
            if self.random() > shop_id / 8
        ]

    def migrated_quality_history(self):
        return []

    def quality_reports(self):
        days = [
            None,
            *(
                LAST_DAY - timedelta(days=offset)
                for offset in (-5, -1, 0, 9, 10, 30, 31)
            ),
        ]
        reports = [
            {
                "report_id": report_id,
                "shop_id": self.choice([None, 0, 1, 4, 9]),
                "run_date": self.choice(days),
                "measured_at": self.instant(1),
                **self.figures(),
            }
            for report_id in range(60)
        ]
        boundary_date_reports = [
            reports[0] | {"report_id": 100 + i, "shop_id": 1, "run_date": day}
            for i, day in enumerate([date.min, date.max])
        ]
        return (
            reports
            + reports[:10]
            + boundary_date_reports
            + [reports[0] | {"report_id": 99}]
        )

    def threshold_edits(self):
        edits = [
            {"edit_id": edit_id, "shop_id": self.choice([0, 0, 1, 8])}
            | self.setting(self.choice([None, *METRICS]))
            for edit_id in range(120)
        ]
        return edits + edits[:10]

    def incident_reviews(self):
        return [
            (
                review_id,
                self.randrange(8),
                LAST_DAY - timedelta(days=self.randrange(90)),
                self.choice([None, True, False]),
                self.instant(2),
            )
            for review_id in range(200)
        ]
