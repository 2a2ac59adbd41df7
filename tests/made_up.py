"""Test data builders. All names, IDs and corrupted lines are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ambulytics.sources.schemas import LANDING_SCHEMA, TABLE_SCHEMAS

HEADER = "|".join(LANDING_SCHEMA.names)

day = date.fromisoformat
parse_datetime = datetime.fromisoformat


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a warehouse table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict] = ()
) -> DataFrame:
    """Build a DataFrame with a warehouse table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_warehouse(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a warehouse as Parquet. Omitted tables are empty, except for a default dim_date."""
    tables.setdefault("dim_date", make_calendar("2021-01-01", "2025-12-31"))
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def add_file(
    warehouse: Path, table_name: str, file_stem: object, rows: Iterable[dict]
) -> None:
    """Atomically add a Parquet file to a table stored as a directory."""
    folder = warehouse / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), folder / ".arriving", row_group_size=1_000
    )
    (folder / ".arriving").rename(folder / f"{file_stem}.parquet")


def make_period_columns(calendar_date: date) -> dict:
    """Return the month and fiscal columns for a date. The fiscal year starts in July."""
    year, month = divmod(calendar_date.year * 12 + calendar_date.month + 5, 12)
    return {
        "month_start": calendar_date.replace(day=1),
        "fiscal_year": year,
        "fiscal_yearmonth": date(year, month + 1, 1),
    }


def make_calendar(
    start_date: str, end_date: str, holidays: Sequence[str] = ()
) -> list[dict]:
    """Build dim_date rows, marking non-holiday weekdays as business days."""
    days = [
        day(start_date) + timedelta(n)
        for n in range((day(end_date) - day(start_date)).days + 1)
    ]
    return [
        {
            "calendar_date": calendar_date,
            "isbusinessday": calendar_date.weekday() < 5
            and str(calendar_date) not in holidays,
            "calendar_year": calendar_date.year,
            "calendar_quarter_of_year": (calendar_date.month + 2) // 3,
            **make_period_columns(calendar_date),
        }
        for calendar_date in days
    ]


def make_visit(visit_date: str, **columns: object) -> dict:
    """Build a completed family medicine appointment, with optional column overrides."""
    return {
        "csn": "1",
        "mrn": "p",
        "appt_status": "Completed",
        "dept_specialty_name": "FAMILY MEDICINE",
        "visit_prov_id": "100",
        "appt_date": day(visit_date),
        "appt_time": parse_datetime(f"{visit_date} 09:00"),
        **make_period_columns(day(visit_date)),
        **columns,
    }


def line(csn: str, **fields: object) -> str:
    """Build a pipe-delimited line of the daily file. Omitted fields are empty."""
    values = {"csn": csn, **fields}
    return "|".join(
        "" if values.get(name) is None else str(values[name])
        for name in LANDING_SCHEMA.names
    )


def make_feed_file(
    drop_date: str, lines: Sequence[str], file_name: str | None = None
) -> list[dict]:
    """Build the feed archive rows for one file, including its header."""
    file_metadata = {
        "file_name": file_name or f"extract_{drop_date}.txt",
        "drop_date": day(drop_date),
    }
    return [
        {**file_metadata, "line_no": n, "line_text": text}
        for n, text in enumerate([HEADER, *lines], 1)
    ]


def write_deliveries(drop_folder: Path, feed: Iterable[dict]) -> str:
    """Recreate the source text files in the drop folder from archived feed rows."""
    drop_folder.mkdir(exist_ok=True)
    for row in sorted(feed, key=lambda row: row["line_no"]):
        path = drop_folder / str(row["drop_date"]) / row["file_name"]
        if not path.exists():
            path.parent.mkdir(exist_ok=True)
            path.write_text(f"{HEADER}\n")
        if row["line_no"] != 1:
            with path.open("ab") as file:
                file.write(f"{row['line_text']}\n".encode())
    return str(drop_folder)


def generate_random_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a small, low-cardinality warehouse with many ties, duplicates, cycles and nulls."""
    generator = _RandomRowGenerator(seed)
    calendar_rows = make_calendar("2019-01-01", "2025-12-31")
    tables = {
        "dim_date": [
            {**row, "isbusinessday": generator.pick(row["isbusinessday"])}
            for row in calendar_rows
            if generator.random() > 0.1 and row["month_start"] != day("2023-05-01")
        ],
        "dim_procedure": [
            {"proc_id": n, "proc_name": generator.pick("a", "b")} for n in range(4)
        ],
        "dim_provider": [
            {
                "prov_id": prov_id,
                "provider_name": generator.pick("x"),
                "supervisor_prov_id": generator.provider(),
            }
            for prov_id in _PROVIDERS[1:]
        ],
        "appointment": generator.with_copies(
            [generator.appointment() for _ in range(1500)]
        ),
        "appointment_raw": generator.with_copies(
            [generator.landing_row() for _ in range(400)]
        ),
        "appointment_feed": [
            row for file_index in range(7) for row in generator.file(file_index)
        ],
        "charges": generator.with_copies(
            [generator.charge(tx_id) for tx_id in range(900)]
        ),
        "order_activations": generator.with_copies(
            [generator.order() for _ in range(900)]
        ),
        "patient": generator.with_copies([generator.patient() for _ in range(130)]),
        "pcp_snapshot": generator.with_copies([generator.report() for _ in range(110)]),
        "nurse_only": [{"mrn": generator.mrn()} for _ in range(30)],
        "etl_file_log": generator.with_copies([generator.log_row() for _ in range(40)]),
        "provider_slot": generator.with_copies(
            [generator.slot(slot_id) for slot_id in range(900)]
        ),
    }
    tables["appointment"] += [generator.waiting_appointment() for _ in range(120)]
    tables["charges"] += [
        generator.reversible_charge(tx_id) for tx_id in range(900, 1100)
    ]
    return tables


_PROVIDERS = [*map(str, range(100, 112)), "100 ", "123456 ", "9000001"]
_BOUNDARY_DATES = "2019-06-28 2021-02-27 2021-12-30 2022-01-30 2023-04-29 2024-02-27 2024-03-08 2025-02-08"


class _RandomRowGenerator(random.Random):
    """Generate random rows biased towards the boundary values of business rules."""

    def pick(self, *values: object) -> object:
        return None if self.random() < 0.07 else self.choice(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def day(self) -> date:
        if self.random() < 0.5:
            return day(self.choice(_BOUNDARY_DATES.split())) + timedelta(
                self.randrange(5)
            )
        return day("2018-11-01") + timedelta(self.randrange(2400))

    def time_on(self, base_date: date) -> datetime | None:
        minutes = self.choice([0, 0, 90, 150, 540, 550, 560, 570, 600, 660, 1430])
        offset = timedelta(
            minutes=minutes, microseconds=self.choice([0, 0, 0, 1, 999_999])
        )
        return self.pick(datetime.combine(base_date, time()) + offset)

    def mrn(self) -> str | None:
        return self.pick("007" if self.random() < 0.25 else f"{self.randrange(90):03d}")

    def csn(self) -> str | None:
        return self.pick(str(self.randrange(8 if self.random() < 0.2 else 500)))

    def provider(self) -> str | None:
        return self.pick(*_PROVIDERS)

    def pcp(self) -> str | None:
        return self.pick(
            "100", "100 ", "101", "55555", "55555 ", "44444", "88888", "80355555"
        )

    def status(self) -> str | None:
        other_statuses = ["Canceled", "no show", "Scheduled", " Completed", "NULL"]
        return self.pick(*["Completed", "COMPLETED "] * 4, *other_statuses)

    def number(self) -> str | None:
        return self.pick(
            "0", "10", "11", " 20 ", "+30", "-3", "", " ", "7.0", "1440", "1234567890"
        )

    def booking(self, appt_date: date) -> dict:
        return {
            "csn": self.csn(),
            "mrn": self.mrn(),
            "appt_status": self.status(),
            "dept_specialty_name": self.pick(
                "FAMILY MEDICINE", "primary care ", "ÉYES", "NULL"
            ),
            "department_name": self.pick("North", "north", "null "),
            "visit_prov_id": self.provider(),
            "visit_provider_name": self.pick("x", "X"),
            "pcp_prov_id": self.pcp(),
            "pcp_name": self.pick("x", "y"),
            "prc_name": self.pick("NEW", "RETURN"),
            "fin_class_name": self.pick(*"aaaaaaaabbbbcd"),
            "days_to_appt": self.number(),
            "appt_length": self.number(),
            "appt_time": self.time_on(appt_date),
            "appt_made_date": self.pick(appt_date - timedelta(self.randrange(-2, 30))),
            "appt_canc_dttm": self.pick(
                None, self.time_on(appt_date - timedelta(self.randrange(-1, 5)))
            ),
        }

    def appointment(self) -> dict:
        appt_date = self.day()
        scheduled_date = appt_date if self.random() < 0.95 else self.day()
        return {
            **self.booking(scheduled_date),
            **{
                name: self.pick(value)
                for name, value in make_period_columns(appt_date).items()
            },
            "fiscal_year": self.pick(
                make_period_columns(scheduled_date)["fiscal_year"]
            ),
            "appt_date": self.pick(
                *[appt_date] * 60, day("1925-01-01"), day("2090-01-01")
            ),
            "activity_name": self.pick("a", "b"),
            "subdivision_name": self.pick("a", "b"),
            "provider_specialty": self.pick("a", "b"),
            "rescheduled_from_csn": self.pick(None, None, self.csn()),
        }

    def landing_row(self) -> dict:
        appt_date = day("2024-03-08") + timedelta(self.choice([0, 1, 2, 40, 300]))
        timestamp_columns = [
            name for name in LANDING_SCHEMA.names if name.endswith("_dttm")
        ]
        return {
            **{name: self.time_on(appt_date) for name in timestamp_columns},
            **self.booking(appt_date),
            "csn": self.pick(*[self.csn()] * 20, "NULL", "null "),
            "center_name": self.pick("East", "NULL"),
            "payor_id": self.pick(
                "1", "1.0", "10.05", "1..00", "1....0000", "NU.0LL", " NULL"
            ),
            "bp_systolic": self.pick(
                "120", " 140", "49", "300", "120.0", "refused", ""
            ),
            "bp_diastolic": self.pick("80", "90", "120", "19"),
            "cancel_reason": self.pick("Ill", "NULL"),
            "data_import_date": self.pick(appt_date, day("2025-02-01")),
            "enc_close_date": self.time_on(appt_date + timedelta(self.randrange(6))),
        }

    def file(self, file_index: int) -> list[dict]:
        """Generate the feed archive rows for one file.

        File 1 has duplicate encounters, file 3 too many malformed lines and file 6 only a header.
        """
        csns = [
            *self.sample(range(40), 25),
            *self.sample(range(600, 606), 3),
            "NULL",
            "null ",
        ]
        csns += [csns[0]] * 8 if file_index == 1 else []
        lines = [line(**{**self.landing_row(), "csn": csn}) for csn in csns]
        malformed_lines = [
            "",
            "a|b",
            line(""),
            line("1", age="é" * 201),
            line("1", appt_time="2024-02-30"),
        ]
        lines += self.choices(
            malformed_lines, k=11 if file_index == 3 else self.choice([0, 10])
        )
        self.shuffle(lines)
        raw_lines = [
            text + self.choice(["", "\r"]) for text in lines if file_index != 6
        ]
        return make_feed_file(
            f"2025-02-1{file_index // 2}",
            raw_lines,
            f"extract {9 - file_index // 2}{file_index}.txt",
        )

    def charge(self, tx_id: int) -> dict:
        service_date = self.day()
        return {
            "tx_id": tx_id,
            "pat_enc_csn_id": self.csn(),
            "pat_id": self.mrn(),
            "cpt_code": self.pick(
                "99203", "99204 ", "99213", "99024", "992031", "00000"
            ),
            "proc_id": self.pick(0, 1, 2, 9),
            "orig_service_date": self.pick(service_date),
            "post_date": self.pick(
                service_date + timedelta(self.choice([-1, 0, 1, 30, 31, 400]))
            ),
            "amount": self.pick(100, -40, 0),
        }

    def reversible_charge(self, tx_id: int) -> dict:
        return {
            **self.charge(tx_id),
            "pat_enc_csn_id": self.pick("1", "2"),
            "cpt_code": self.pick("99213", "99213 "),
            "orig_service_date": self.pick(day("2024-03-08")),
            "post_date": self.pick(day("2024-03-08") + timedelta(self.randrange(9))),
            "amount": self.pick(100, -100, 40, -40),
        }

    def slot(self, slot_id: int) -> dict:
        slot_date = (
            self.day()
            if slot_id % 2
            else day("2025-02-08") + timedelta(self.randrange(20))
        )
        return {
            "slot_id": slot_id,
            "prov_id": self.pick("100", "101", self.provider()),
            "slot_start": self.time_on(slot_date),
            "slot_minutes": self.pick(*[10, 20, 30] * 5, 1, 0, -5, 1440, 1441),
            "prc_name": self.pick("NEW", "new ", "RETURN"),
        }

    def waiting_appointment(self) -> dict:
        appt_date = day("2025-02-09") + timedelta(self.randrange(20))
        booking = {**self.booking(appt_date), "visit_prov_id": self.pick("100", "101")}
        return {
            **booking,
            **make_period_columns(appt_date),
            "appt_date": appt_date,
            "appt_status": self.pick("scheduled "),
        }

    def order(self) -> dict:
        order_date = self.day()
        return {
            "patient_name": self.pick("n", "N"),
            "mrn": self.mrn(),
            "pat_enc_csn_id": self.pick(*map(str, range(45))),
            "auth_prov_id": self.pick("100", "101"),
            "fiscal_year": self.pick(2023, 2024, 2040),
            "fiscal_period": self.pick(1, 11),
            "smartset_id": self.pick("1", "2"),
            "protocol_name": self.pick("P", "p"),
            "order_date": self.pick(order_date),
            "order_description": self.pick(
                *"aaaaabbbbcccdeéZ", str(self.randrange(99))
            ),
            "order_type": self.pick(
                "Lab", "lab ", "Referral", "REFERRAL", "Micro", "Nursing"
            ),
        }

    def patient(self) -> dict:
        birth_dates = (
            "1960-02-10 1960-02-11 2000-02-29 2007-02-10 2007-02-11 2025-03-01".split()
        )
        return {
            "mrn": self.mrn() if self.random() < 0.1 else f"{self.randrange(90):03d}",
            "pat_id": self.mrn(),
            "patient_name": self.pick(
                "Arden, Bo", "ARDEN, BO", "Ardn, Bo", "Quill, Ysa", ","
            ),
            "birth_date": self.pick(*map(day, birth_dates)),
            "merged_into_mrn": self.pick(None, self.mrn()),
        }

    def report(self) -> dict:
        return {
            "pat_mrn_id": (
                self.mrn() if self.random() < 0.2 else f"{self.randrange(99):03d}"
            ),
            "cur_pcp_prov_id": self.pcp(),
            "pcp_name": self.pick("s"),
            "pcp_status": self.pick("has pcp", "HAS PCP ", "no pcp"),
            "pcp_report_date": self.pick(self.day()),
        }

    def log_row(self) -> dict:
        import_date = day("2025-01-01") + timedelta(self.randrange(45))
        return {
            "import_date": import_date,
            "rows_inserted": self.pick(1, 50),
            "rows_updated": self.pick(7),
            "file_name": self.choice(
                [f"visits_{import_date:%Y%m%d}.txt", "ledger.txt"]
            ),
        }
