"""Generate small versions of the standard tables from pools of edge-case values.

All data is synthetic, including the error messages and malformed log lines. The rows contain many
nulls, duplicates and ties, and each table is skewed so that one key has about a third of its rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sliceload.sources.tables import SCHEMAS, table_path

OTHER_SCHEMAS = {
    "customer": "c_custkey bigint, c_mktsegment string, c_nationkey int",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_quantity double, l_returnflag string",
    "part": "p_partkey bigint, p_name string",
    "supplier": "s_suppkey bigint, s_name string",
    "nation": "n_nationkey int, n_name string",
    "documents": "doc_id bigint, lang string, n_chars bigint",
}

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "null",
        "\\N",
        "\\",
        'say "hi"',
        '"',
        '""',
        "a,b",
        " padded ",
    ),
    *(
        "two\nlines",
        "crlf\r\nend",
        "\r",
        "\n",
        "#note",
        "tab\t",
        "ends in \\",
        "Ö水😀",
        "\ufeffx",
    ),
    *('"\0', "x" * 200, "😀" * 200, "x" * 200 + " "),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 5, 1),
    datetime(2025, 5, 16),
    datetime(2025, 5, 16, 0, 0, 0, 1),
    datetime(2025, 6, 30, 23, 59, 59, 999999),
    datetime(2025, 7, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 21),
    datetime(2025, 12, 31, 12),
]
COUNTER_VALUES = [
    None,
    "",
    "0",
    "00",
    " 0",
    "1",
    " +7 ",
    "-3",
    "40",
    "1e3",
    "7\n",
    "9" * 18,
    "٣",
]
TABLE_NAMES = [
    "GRID.METER_READINGS",
    "A.ÉTÉ",
    *(f"{o}.T{i}" for o in "AB" for i in range(6)),
]
LINK_NAMES = [None, "mainline", "MAINLINE", "Far", "FAR "]
FILE_NUMBERS = [-1, 3, 18, 19, 20]
BLOCK_NUMBERS = [-2, *range(40), 1152, 1153, 2**40]


class _RandomDataGenerator(random.Random):
    def skewed(self, values):
        """Return the first value a third of the time, and a uniformly random one otherwise."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def spelled(self, name):
        variants = [name, name.lower(), name.title(), f"{name} ", None]
        return self.choices(variants, [9, 6, 3, 1, 1])[0]

    def moment(self):
        """Return a timestamp near the US daylight saving time gap, with frequent ties."""
        offset = timedelta(
            minutes=15 * self.randrange(40), microseconds=self.choice([0, 0, 0, 1])
        )
        return datetime(2025, 3, 8, 20) + offset

    def repeating(self, rows):
        rows = [*rows, *self.sample(rows, len(rows) // 10), *rows[:1] * 30]
        return self.sample(rows, len(rows))


def _generate_readings(rng):
    ids = [64, None, -1, -64, -65, -1025, 2**63 - 1, -(2**63), *range(0, 4000, 13)]
    codes = ["KMS-1", None, "", "K", "KM", "KM ", " KMS", "kms-1", "KMS-2"]
    codes += ["ÅÅM", "😀😀😀😀", "\uffff"]
    charges = [
        None,
        *map(Decimal, ["0", "0.05", "-0.05", "999.94", "999.95", "-999.95", "12.34"]),
    ]
    timestamps = EDGE_CASE_TIMESTAMPS + [
        datetime(2025, 1, 1) + timedelta(hours=211 * i) for i in range(41)
    ]
    dial_texts = [None, "0", " +12 ", "-007", "999999999"] * 25 + [
        "",
        "1234567890",
        "1.5",
        "7\n",
        "\t7",
    ]
    flags = [None, [], [None], ["a", "b"], ["b", "a"]]
    devices = [None, {"model": None, "firmware": None}, {"model": "m", "firmware": 1}]
    payloads = rng.repeating(
        [
            (
                rng.skewed(ids),
                rng.skewed([7, None, -7, *range(100, 160)]),
                rng.skewed(codes),
                rng.skewed(timestamps),
                rng.choice(
                    [
                        "manual",
                        "Manual",
                        "manual ",
                        "owner's",
                        "owners",
                        "estimate",
                        None,
                    ]
                ),
                rng.choice([None, 0, -5, 1, 2, 199, 10**15]),
                *map(
                    rng.choice, (charges, dial_texts, EDGE_CASE_STRINGS, flags, devices)
                ),
            )
            for _ in range(300)
        ]
    )
    addresses = rng.sample(
        list(product(FILE_NUMBERS, BLOCK_NUMBERS, range(3))), len(payloads)
    )
    return [
        payload + address for payload, address in zip(payloads, addresses, strict=True)
    ]


def _generate_corrupted_copy(rng, readings):
    rows = []
    for (
        reading_id,
        account_id,
        _,
        read_at,
        channel,
        quantity,
        charge,
        _,
        note,
        *_,
    ) in readings:
        is_billable = channel == "manual" or (quantity or 0) > 0
        is_intact = read_at is not None and read_at.month <= 4
        for _ in range(is_billable if is_intact else rng.choice([0, 1, 1, 1, 2])):
            copied_note = (
                note
                if is_intact or rng.random() < 0.7
                else rng.choice(EDGE_CASE_STRINGS)
            )
            row_id = rng.choice([None, "r"])
            part_num = rng.skewed([11, None, -1, 0, 1, 12, 32, 33])
            rows.append(
                (
                    charge,
                    reading_id,
                    row_id,
                    copied_note,
                    account_id,
                    read_at,
                    quantity,
                    part_num,
                )
            )
    return rows


def _generate_changes(rng, readings):
    addresses = [row[-3:] for row in readings[:40]] + [
        (99, block, 0) for block in range(20)
    ]
    day_by_commit = {-1: 1, 1: 8, 2: 8, 2**40: 9}
    commits = [
        (None, None),
        *(
            (commit_no, datetime(2026, 1, day))
            for commit_no, day in day_by_commit.items()
        ),
    ]
    change_types = ["INSERT", "UPDATE", "DELETE", "delete"]
    return rng.repeating(
        [
            (change_id, *rng.choice(commits), rng.choice(change_types))
            + rng.skewed(addresses)
            + rng.choice(readings)[:-3]
            for change_id in range(200)
        ]
    )


def _generate_catalog_tables(rng):
    segment_types = [
        (None, "TABLE"),
        ("P1", "TABLE PARTITION"),
        ("P2", "TABLE PARTITION"),
        (None, "INDEX"),
    ]
    extents = [
        (
            *rng.skewed(TABLE_NAMES[:-2]).split("."),
            *rng.skewed(segment_types),
            *address,
            rng.choice([-8, 0, 1, 1, 2, 3, 8, 8, 700, 1024, 2048, 2049]),
        )
        for address in rng.sample(list(product(FILE_NUMBERS[1:], BLOCK_NUMBERS)), 160)
    ]
    objects = [
        (
            object_id,
            *name.split("."),
            *rng.skewed(segment_types),
            rng.choice([None, 5, object_id]),
        )
        for object_id, name in enumerate(TABLE_NAMES[:-1] * 4)
    ]
    columns = [
        (*name.split("."), column, rng.skewed(["NUMBER", "DATE", None]), None)
        for num_columns, name in enumerate(reversed(TABLE_NAMES))
        for column in [
            "PART_NUM",
            "ID",
            "row_id",
            "ROW_ID",
            "Ö",
            "A B",
            "😀",
            "\uffff",
        ][:num_columns]
    ]
    columns += [("GRID", "METER_READINGS", f"C{i}", "NUMBER", i) for i in range(60)]
    return {
        "storage_extents": extents,
        "catalog_objects": objects,
        "catalog_columns": columns,
    }


def _generate_history_tables(rng):
    def generate_table_pair():
        source_index = rng.skewed(range(len(TABLE_NAMES) - 1))
        target_index = rng.randrange(
            source_index + 1, min(source_index + 3, len(TABLE_NAMES))
        )
        return rng.spelled(TABLE_NAMES[source_index]), rng.spelled(
            TABLE_NAMES[target_index]
        )

    cyclic_pairs = [("B.T4", "B.T3"), ("b.t4", "B.T4")]
    invalid_pairs = [("A", "A.B.C"), (".T1", "A."), ("X.Y", "A.T0")]
    runs = [
        (
            run_id,
            rng.choice([rng.moment()] * 4 + [datetime(2025, 10, 1)]),
            *table_pair,
            rng.skewed(LINK_NAMES),
            rng.choice([None, 0, 1, 8, 32, 33]),
            rng.choice([None, True, False]),
            rng.skewed([None, "", " ", "a = 'b'"]),
        )
        for run_id, table_pair in enumerate(
            [generate_table_pair() for _ in range(120)] + cyclic_pairs + invalid_pairs
        )
    ]

    def generate_address():
        return rng.choice(FILE_NUMBERS), rng.choice(BLOCK_NUMBERS)

    slice_counts = {run_id: rng.choice([0, 1, 1, 2, 4]) for run_id in range(130)} | {
        0: 70
    }
    slices = [
        (
            run_id,
            part_num,
            *rng.skewed([(3, 0, 18, 5), generate_address() + generate_address()]),
            rng.randrange(99),
        )
        for run_id, num_slices in slice_counts.items()
        for part_num in range(1, num_slices + 1)
    ]
    errors = [
        None,
        "",
        "db-41020: lost",
        "see DB-300012 and DB-11111",
        "DB-123",
        "x\nDb-00000",
    ]
    status_sequences = [["STARTED", "SUCCESS"]] * 6
    status_sequences += [[], ["STARTED"], ["STARTED", "ERROR"], ["SUCCESS"] * 2]
    slice_keys = [row[:2] for row in slices] + [(0, 1)] * 40
    slice_keys += [(rng.randrange(135), rng.choice([None, 1, 9])) for _ in range(40)]
    events = [
        (
            *key,
            status,
            logged_at,
            rng.choice([None, 0, 1, 2, 4, 2**40]),
            rng.choice(errors),
        )
        for key in slice_keys
        for status, logged_at in zip(
            rng.choice(status_sequences), sorted([rng.moment(), rng.moment()])
        )
    ]
    events = rng.repeating(
        [(event_id, *event) for event_id, event in enumerate(events)]
    )
    return {"copy_runs": runs, "run_slices": slices, "load_audit": events}


def _generate_reports(rng):
    messages_by_code = {
        "db-41020": "link lost",
        "DB-52008": "FULL área",
        "DB-11111": "link full",
        "": "odd",
    }

    def generate_error_text():
        code, message = rng.skewed(list(messages_by_code.items()))
        return rng.choice(
            [
                None,
                "",
                code,
                message,
                f"{code}: {message}",
                f"{message} {code} DB-99999",
            ]
        )

    return rng.repeating(
        [(i, None, rng.moment(), generate_error_text()) for i in range(150)]
    )


def _generate_param_tables(rng):
    counters = product(TABLE_NAMES, ("MAINLINE", "FAR"), ("COMPLETED", "ERROR"))
    names = [f"{table}@{link}:{counter}" for table, link, counter in counters]
    params = [
        (
            rng.spelled(rng.choice(names)),
            rng.choice(COUNTER_VALUES),
            rng.choice([None, "why"]),
        )
        for _ in range(70)
    ]
    calls = [
        (
            call_id,
            rng.moment(),
            rng.choices(["GET", "ADD", "SET", "RESET", "PING"], [8, 8, 2, 1, 1])[0],
            rng.spelled(rng.skewed(names)),
            rng.choice(COUNTER_VALUES),
        )
        for call_id in range(500)
    ]
    return {"param_store": rng.repeating(params), "param_calls": rng.repeating(calls)}


def _generate_verify_log(rng):
    format_line = "Test#:{} -> Source:{} Target:{}".format
    messages = [format_line("01", 5, 5)] * 8 + [
        f" {format_line('10', '007', 7)} ",
        format_line("02", 2**40, 3),
        None,
    ]
    messages += [format_line("1", 5, 6), format_line("01", 5, "1" * 19)]
    messages += [format_line("01", 5, 6) + "\n", "Test#:03 -> So"]
    return rng.repeating(
        [(i, rng.skewed(range(40)), None, rng.choice(messages)) for i in range(120)]
    )


COPY_JOBS = [
    (
        9,
        "grid.meter_readings",
        "S.O",
        2**31 - 1,
        True,
        "channel = 'owner''s'",
        " Note,note,FLAGS",
    ),
    (1, "GRID.METER_READINGS", "s.o", 3, None, "  ", None),
    (2, None, None, None, None, "(", "nope"),
    (3, "GRID.METER_READINGS ", "S.T", 1, False, None, None),
    (4, "GRID.METER_READINGS", "S.T\n", 0, False, None, None),
    (5, "GRID.METER_READINGS", "S.T", None, False, None, "nope"),
    (6, "GRID.METER_READINGS", "S.T", 1, False, "(", "note,"),
    (7, "GRID.METER_READINGS", "S.T", 1, False, "quantity", None),
]


def _generate_all_tables(rng):
    readings = _generate_readings(rng)
    keys = [-65, -64, -1, 2**62 + 1, *range(0, 3000, 7)]
    return {
        "meter_readings": readings,
        "readings_copy": _generate_corrupted_copy(rng, readings),
        "copy_jobs": COPY_JOBS,
        "verify_log": _generate_verify_log(rng),
        **_generate_catalog_tables(rng),
        **_generate_history_tables(rng),
        **_generate_param_tables(rng),
        "customer": [
            (key, rng.choice([None, "HOUSEHOLD", "household"]), key % 9 or None)
            for key in keys[:30]
        ],
        "orders": [
            (
                key,
                key % 240 or None,
                EDGE_CASE_TIMESTAMPS[key % len(EDGE_CASE_TIMESTAMPS)],
            )
            for key in keys
        ],
        "lineitem": [
            (
                rng.skewed(keys),
                rng.choice([None, 45.0, 46.0, float("nan")]),
                rng.choice("Rr"),
            )
            for _ in range(300)
        ],
        "part": [(1, None)],
        "nation": [(key, "n") for key in range(25)],
        "documents": [
            (
                key,
                rng.skewed(["en", "EN", None]),
                rng.choice([None, 0, -1, 1, 50, 9000]),
            )
            for key in keys
        ],
        "reading_changes": _generate_changes(rng, readings),
        "error_reports": _generate_reports(rng),
    }


def write_tables(folder, seed):
    """Write all tables to the folder and return its path. Tables are empty if ``seed`` is None."""
    tables = {} if seed is None else _generate_all_tables(_RandomDataGenerator(seed))
    for name, ddl in (SCHEMAS | OTHER_SCHEMAS).items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(folder, name))
    return str(folder)
