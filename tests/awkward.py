"""Small tables full of odd rows. All values, the garbled ones too, are made up for the tests."""

import bz2
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from arrivalcast.schema import FLIGHT_COLUMNS, STORED_FLIGHT_TYPES

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}
PLANE_TYPES = dict.fromkeys(
    (
        "tailnum",
        "type",
        "manufacturer",
        "issue_date",
        "model",
        "status",
        "aircraft_type",
        "engine_type",
        "year",
    ),
    "string",
)
AIRPORT_TYPES = dict.fromkeys(
    ("iata", "airport", "city", "state", "country"), "string"
) | {
    "lat": "double",
    "long": "double",
}
LINE_TYPES = {"file_name": "string", "line_no": "bigint", "line": "string"}
HEADER = ",".join(FLIGHT_COLUMNS)

AIRPORT_CODES = [f"A{number}" for number in range(10)]
ODD_AIRPORT_CODES = [
    " A1",
    "a2",
    "A3 ",
    "",
    "None",
    "NAN",
    "NOCITY",
    "NOLAT",
    "NOWHERE",
    None,
]
CARRIER_CODES = ["C1", "C2", "C3", "C4"]
ODD_CARRIER_CODES = [
    " C1 ",
    "c2",
    "",
    "None",
    " None ",
    "C3\t",
    "O'\\x",
    "__unknown",
    "～",
    "\U0001f600",
    None,
]
TAILS = [f"T{number}" for number in range(20)]
ODD_YEAR_TAILS = ["NOYEAR", "ZERO", "GARBLED", "FUTURE", "LOW", "WIDE", "PADDED"]
ODD_TAILS = [" t1 ", "T2\t", "0", "", "None", *ODD_YEAR_TAILS, "É1", None]


def flight(**changes) -> dict:
    """A completed flight with plain values, apart from the given ones."""
    values = {
        "Year": 2008,
        "Month": 3,
        "DayofMonth": 14,
        "DayOfWeek": 5,
        "CRSDepTime": 930,
        "CRSArrTime": 1110,
    }
    values |= {
        "UniqueCarrier": "C1",
        "FlightNum": 1,
        "TailNum": "T1",
        "Origin": "A0",
        "Dest": "A1",
    }
    values |= {
        "CRSElapsedTime": 100,
        "ArrDelay": 5,
        "DepDelay": 3,
        "Distance": 500,
        "TaxiOut": 12,
    }
    return (
        dict.fromkeys(FLIGHT_COLUMNS)
        | values
        | {"Cancelled": 0, "Diverted": 0}
        | changes
    )


def flights(count: int, years: Sequence[int], seed: int) -> list[dict]:
    """Flights with a hub, a hot aircraft, stray nulls, odd codes, copies and near copies."""
    rng = random.Random(seed)

    def code(plain: Sequence[str], odd: Sequence[str | None]) -> str | None:
        lot = rng.random()
        return (
            rng.choice(odd)
            if lot < 0.1
            else plain[0] if lot < 0.43 else rng.choice(plain)
        )

    rows = []
    for _ in range(count):
        distance, delay = rng.randint(80, 2500), int(rng.expovariate(1 / 14)) - 6
        taxi_out = rng.randint(4, 40)
        taxi_in = rng.randint(2, 15)
        air = distance // 8 + rng.randint(0, 20)
        row = flight(
            Year=rng.choice(years),
            Month=rng.randint(1, 12),
            DayofMonth=rng.randint(1, 31),
            DayOfWeek=rng.randint(1, 7),
            DepTime=rng.randint(0, 2500),
            CRSDepTime=rng.choice([5, 2400, -30, *rng.sample(range(500, 2300), 30)]),
            CRSArrTime=rng.randint(0, 2359),
            UniqueCarrier=code(CARRIER_CODES, ODD_CARRIER_CODES),
            FlightNum=rng.choice([rng.randint(1, 9999), 2**40]),
            TailNum=code(TAILS, ODD_TAILS),
            Origin=code(AIRPORT_CODES, ODD_AIRPORT_CODES),
            Dest=code(AIRPORT_CODES[::-1], ODD_AIRPORT_CODES),
            ActualElapsedTime=taxi_out + air + taxi_in,
            CRSElapsedTime=rng.choice(
                [None, *(distance // 8 + extra for extra in range(20, 45))]
            ),
            AirTime=air,
            ArrDelay=delay + taxi_out - 20 + rng.randint(-6, 6),
            DepDelay=delay,
            Distance=distance,
            TaxiIn=taxi_in,
            TaxiOut=taxi_out,
            Cancelled=int(rng.random() < 0.02),
            Diverted=int(rng.random() < 0.02),
        )
        if (row["Origin"], row["Dest"]) == ("A5", "A9"):
            row["CRSElapsedTime"] = None
        if rng.random() < 0.25:
            row[rng.choice(FLIGHT_COLUMNS)] = None
        rows.append(row)
        if rng.random() < 0.15:
            padded = (
                {"Origin": " A1"}
                if row["Origin"] == "A1"
                else {"UniqueCarrier": f" {row['UniqueCarrier']}"}
            )
            rows.append(
                row
                | rng.choice([{}, {"FlightNum": 7}, {"TailNum": "T3"}, padded, padded])
            )
    return rows + [flight(Year=years[0], CRSElapsedTime=-3)] * (count // 3)


def planes() -> list[dict]:
    """Aircraft with copies, conflicting rows, and years and names of every odd kind."""
    makers = ["ALPHA", "Alpha", " BÉTA ", "GAMMA, LTD"]
    rows = [
        (tail, makers[number % 4], str(1985 + number))
        for number, tail in enumerate(TAILS)
    ]
    rows += [rows[0]] * 2 + [
        ("T4", "Alpha", "1989"),
        ("T5", "DELTA", "2001"),
        (" t6 ", "DELTA", "1999"),
    ]
    rows += [
        ("NOYEAR", "ALPHA", None),
        ("None", "None", "None"),
        ("ZERO", "NONE", "0000"),
        ("", " ", "1990"),
    ]
    rows += [
        ("GARBLED", " None ", "199?"),
        ("FUTURE", "ALPHA", "2030"),
        ("LOW", "ALPHA", "-2147483648"),
    ]
    rows += [
        ("WIDE", "ALPHA", "1990.0"),
        ("PADDED", "ALPHA", " +1995 "),
        ("é1", "ALPHA", "2000"),
        (None, "X", "1990"),
    ]
    return [
        {"tailnum": tail, "manufacturer": maker, "year": year}
        for tail, maker, year in rows
    ]


def airports() -> list[dict]:
    """Airports with copies, a padded twin, conflicting and missing places, and a NaN coordinate."""
    rng = random.Random(3)
    rows = [
        (code, f"City {code}", f"S{i % 3}", rng.uniform(25, 50), rng.uniform(-120, -70))
        for i, code in enumerate(AIRPORT_CODES)
    ]
    rows += [
        rows[0],
        (" A1", " City A1 ", *rows[1][2:]),
        ("A2", "None", "S1", 30.5, -80.25),
    ]
    rows += [
        (None, "Lost", "S0", 1.0, 1.0),
        ("NAN", "Foggy", "S2", float("nan"), -90.0),
    ]
    rows += [("NOCITY", None, "S2", 40.0, -90.0), ("NOLAT", "Flat", "S0", None, -85.0)]
    rows += [("None", "Blank", "S0", 41.0, -99.0), ("A4", "City A4 ", *rows[4][2:])]
    return [dict(zip(("iata", "city", "state", "lat", "long"), row)) for row in rows]


def csv_line(row: Mapping, columns: Sequence[str] = FLIGHT_COLUMNS) -> str:
    """A record as a line of text, without any quoting."""
    return ",".join(
        "NA" if row.get(column) is None else str(row[column]) for column in columns
    )


def deliveries() -> dict[str, list[str]]:
    """Delivered files, from regular to hopeless."""
    rows = flights(90, [2008], seed=5)
    backwards = FLIGHT_COLUMNS[::-1]
    lacking = [column for column in FLIGHT_COLUMNS if column not in ("Dest", "TaxiOut")]
    extra = ("Remarks", *FLIGHT_COLUMNS, "Year", "")
    remark = '"late, ""very"" late' + ", again" * 800 + '"'
    numbers = [
        "None",
        "n/a",
        " 12 ",
        "12\t",
        "12.0",
        "7:45",
        "0745",
        "+7",
        "-",
        "1e3",
        "١٢",
    ]
    numbers += ['"42"', '""', '"NA"', " NA"]
    ragged = ["", "   ", "2008,1", ",", "#2008", csv_line(flight()) + ",1,2,3"]
    wide = [flight(Distance=2**31, TaxiOut=-(2**31)), flight(Distance="0" * 30 + "7")]
    return {
        "regular.csv": [HEADER, *map(csv_line, rows), HEADER],
        "backwards +1 é%.csv": [
            ",".join(backwards),
            *(csv_line(row, backwards) for row in rows[:30]),
        ],
        "extra.csv": [
            ",".join(f'"{c}"' for c in extra),
            *(f"{remark},{csv_line(row)},1066,x" for row in rows[:20]),
        ],
        "lacking.csv": [
            ",".join(lacking).replace("Origin", "origin"),
            *(csv_line(row, lacking) for row in rows[:9]),
        ],
        "ragged.csv": [HEADER, *ragged, csv_line(flight(Dest='"A,""1"'))],
        "numbers.csv": [
            HEADER,
            *(
                csv_line(flight(DepDelay=n, Dest=n, ArrDelay=i))
                for i, n in enumerate(numbers)
            ),
        ],
        "wide.csv": [HEADER, *map(csv_line, wide)],
        "wider.csv": [HEADER, csv_line(flight(Distance=2**63))],
        "cancelled.csv": [HEADER, csv_line(flight(Cancelled=1))],
        "header_only.csv": [HEADER],
    }


def line_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Files as a table of lines, in reverse order and with line numbers that neither start at 1 nor are dense."""
    rows = [
        {"file_name": name, "line_no": 1000 * number - 2000, "line": line}
        for name, lines in files.items()
        for number, line in enumerate(lines)
    ]
    return rows[::-1]


def arrow_table(
    rows: Iterable[Mapping], types: Mapping[str, str] = STORED_FLIGHT_TYPES
) -> pa.Table:
    """The rows under the given column types."""
    return pa.Table.from_pylist(
        list(rows), pa.schema({name: ARROW_TYPES[kind] for name, kind in types.items()})
    )


def hollowed(table: pa.Table) -> pa.Table:
    """The table with some columns null throughout and others constant."""
    values = {
        "TaxiOut": None,
        "Dest": None,
        "Distance": 7,
        "ArrDelay": 3,
        "year": "None",
    }
    for column in values.keys() & table.column_names:
        replacement = pa.array([values[column]] * len(table), table[column].type)
        table = table.set_column(table.column_names.index(column), column, replacement)
    return table


DEGENERATIONS = {
    "empty": lambda table: table[:0],
    "one_row": lambda table: table[-1:],
    "hollow": hollowed,
}


def write_files(folder: Path, files: Mapping[str, Sequence[str]]) -> None:
    """Write text files from their lines."""
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )


def write_tables(
    folder: Path, change: Callable[[pa.Table], pa.Table] = lambda table: table
) -> None:
    """Write a complete data folder, with ``change`` applied to every table."""
    history = {
        f"{year}.csv": [
            HEADER,
            *map(csv_line, flights(400, [year], seed=year)),
            " ",
            "2006,1",
        ]
        for year in (2006, 2007)
    }
    lookups = {
        "names.csv": [
            '"code","name",NA,ratio,big,none',
            'A,"x, ""y""",1,1.5,3000000000,NA',
            "B",
            ",z, 2,-.5e3,7,,surplus",
        ],
        "empty.csv": ["code,name"],
    }
    years = (0, 1, 1500, 2008, 9999, 10000)
    dates = [
        flight(Year=year, Month=2, DayofMonth=day)
        for year in years
        for day in (28, 29, 30)
    ]
    carriers = [
        ("C1", "One"),
        ("C1", "One"),
        (" c1", "Uno"),
        ("C2", None),
        ("c3", "Three"),
        (None, "Nobody"),
    ]
    tables = {
        "flights": arrow_table(flights(1800, [2006, 2007], seed=1)),
        "new_flights": arrow_table(
            flights(500, [2008], seed=2)
            + dates
            + [flight(UniqueCarrier="NEW", Origin="NEW")]
        ),
        "planes": arrow_table(planes(), PLANE_TYPES),
        "airports": arrow_table(airports(), AIRPORT_TYPES),
        "carriers": pa.table(list(zip(*carriers)), names=["Code", "Description"]),
        "history_csv": arrow_table(line_rows(history), LINE_TYPES),
        "incoming_csv": arrow_table(line_rows(deliveries()), LINE_TYPES),
        "lookup_csv": arrow_table(line_rows(lookups), LINE_TYPES),
    }
    for name, table in tables.items():
        pq.write_table(change(table), folder / f"{name}.parquet")


def write_truncated_file(path: Path) -> None:
    """A compressed delivery, made up for the tests, that breaks off after many good records."""
    lines = [HEADER, *(csv_line(flight(FlightNum=number)) for number in range(4000))]
    whole = bz2.compress("\n".join(lines).encode(), compresslevel=1)
    path.write_bytes(whole[: len(whole) * 2 // 3])
