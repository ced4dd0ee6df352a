"""Small synthetic input tables that cover edge cases."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from starwright.plans.inputs import (
    BATCH_COLUMNS,
    COUNTRY_COLUMNS,
    SCHEMAS,
    STRING_INDICATOR_COLUMNS,
)
from tests.support import make_arrow_table

NAN, INFINITY = float("nan"), float("inf")

VALUE_DICTIONARY = {
    "ذكر": "1",
    "أنثى": "2",
    "nor": "Norland ",
    "nor2": "Norland ",
    "sud": "Sudmark",
    "twin": "Twinland",
    "pad": "Padland",
    "low": "sudmark ",
    "arab": "Arab Countries ",
    "arab2": "Arab Countries",
    "asia": "Asian Countries",
    "eur": "European Countries",
    "fel1": "Fellowship",
    "fel2": "Fellowship",
    "law": "Law ",
    "law2": "Law",
    "chain": "law",
    "self": "self",
    " spaced ": " Spaced",
    "y15": "2015",
    "unused": "Never",
}
TITLE_DICTIONARY = [
    ("law", "Shadowed"),
    ("طب 😀", "Medicine "),
    ("طب 😀", "Medicine "),
    ("art", "Arts"),
]
HEADER_DICTIONARY = {
    "السنة": "academic_year",
    "بلد": "country",
    "دولة": "country",
    "level ": "educational_level",
}

YEARS = ["2015", "2016", "2017", "2018"] * 4 + ["2018 ", "٢٠١٧", "y15", "", None]
COUNTRIES = ["nor"] * 8 + [
    "nor2",
    "sud",
    "twin",
    "pad",
    "low",
    "arab",
    "arab2",
    "asia",
    "eur",
]
COUNTRIES += [
    "Sudmark",
    "Zeroland",
    "Ünïland",
    "ÜNÏLAND",
    "nor ",
    "Atlantis",
    "",
    "  ",
    None,
]
SPECIALIZATIONS = ["law"] * 6 + [
    "law2",
    "chain",
    "self",
    "spaced",
    "Law ",
    "lab",
    "la",
    "طب 😀",
    "طب 😁",
]
SPECIALIZATIONS += [
    "طب",
    "￮",
    "😀",
    "art",
    "arts",
    "x" * 700,
    "x" * 699 + "y",
    "",
    " ",
    "a\tb",
    None,
]
BATCH_SIZES = [1.0, 2.0, 2.0, 3.0, 7.0, 12.0, 150.0, 4.5, 0.0, -3.0, 17500.0, NAN, None]
INDICATOR_STRINGS = [
    "1,5",
    "-2,19",
    " 8.5 ",
    "1.",
    ".5",
    "12",
    "0",
    "7,25",
    "1.204,5",
    "12%",
    "n.a.",
    "",
    "٣",
    "1e3",
]
INDICATOR_STRINGS += ["+4", ".", "5\n", None]

BOUNDARY_TIMESTAMPS = [
    datetime(2016, 8, 31, 23, 59, 59),
    datetime(2016, 9, 1),
    datetime(2017, 3, 26, 2, 30),
    datetime(2017, 9, 1, 6, 59, 59),
    datetime(2017, 9, 1, 7),
    datetime(2017, 9, 1, 13),
    datetime(2018, 9, 1),
    datetime(2019, 9, 1),
]

ENGLISH_HEADER = ",".join(BATCH_COLUMNS)
CSV_FILES = {
    1: [
        "\ufeffالسنة,بلد,scholarship_type,level ,specialization,sex,student_count,remarks",
        '2015,nor,grant,fel1,law,ذكر,10,"with, comma"',
        '2015,nor,grant,fel1,law,ذكر,10,"other remark"',
        "2015,nor,grant,fel2,law,ذكر,10",
        '2016,twin,grant,msc,"say ""hi""",أنثى, 7 ,',
        '2016,"arab2",NA,"N/A","",null,1e2,x',
        '2017,sud,gr"ant,msc,law2,1,"1,200",',
        "",
        ",,,,,,,",
        "2018,eur",
        '2018,nor,"open,msc,law,1,3,',
        '2018,nor,"closed"late,msc,law,1,3,',
        "2018,nor,grant,msc,law,1,3,remark,extra",
        '2018,nor, "padded",msc,law,1,ذكر,"' + 'long "" text, ' * 2000 + '"',
        " ",
    ],
    2: [
        "",
        "",
        'دولة,"sex",بلد,level,student_count,',
        "sud,2,nor,phd,+5,",
        "sud,2,nor,phd,-6,",
    ],
    3: [ENGLISH_HEADER],
    4: ["", ""],
    5: ['"broken,header', "2015,nor"],
    6: [ENGLISH_HEADER, "2015,nor,a,b,law,1,9223372036854775807", "2016,sud,a,b,,2,.5"],
    7: ["big,small,none", "9223372036854775808,1,NA", "1,-2,"],
    -8: [ENGLISH_HEADER, "NA,NA", ",,,,,,"],
}


def write_edge_case_tables(output_dir):
    """Write all input tables as Parquet and return the directory path."""
    rng = random.Random(7)
    tables = {
        "scholarship_batches": _make_batch_records(rng),
        "country_stats": _make_country_list(rng),
        "country_revisions": _make_revisions(rng),
        "batch_csv_lines": [
            (file_id, line_no, text)
            for file_id, lines in CSV_FILES.items()
            for line_no, text in enumerate(lines, start=1)
        ],
        "country_csv_lines": _make_country_lines(),
        "value_dictionary": list(VALUE_DICTIONARY.items()),
        "title_dictionary": TITLE_DICTIONARY,
        "header_dictionary": list(HEADER_DICTIONARY.items()),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    for name, table in (_make_order_tables() | _make_stored_star(rng)).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_tables(output_dir):
    """Write all input tables as empty Parquet files and return the directory path."""
    tables = {name: make_arrow_table([], schema) for name, schema in SCHEMAS.items()}
    extra_tables = _make_order_tables() | _make_stored_star(random.Random(7))
    tables.update({name: table.slice(0, 0) for name, table in extra_tables.items()})
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_batch_records(rng):
    def make_random_batch():
        return (
            rng.choice(YEARS),
            rng.choice(COUNTRIES),
            rng.choice(["grant", "grant", "staff", "", None]),
            rng.choice(["fel1", "fel2", "msc", None]),
            rng.choice(SPECIALIZATIONS),
            rng.choice(["ذكر", "أنثى", "ذكر", "أنثى", "1", "?", None]),
            rng.choice(BATCH_SIZES),
        )

    batches = [make_random_batch() for _ in range(500)]
    batches += rng.choices(batches, k=60)
    batches += [("2016", "nor", "grant", "msc", "law", "ذكر", 5.0)] * 300
    batches += [(None,) * 6 + (size,) for size in (None, NAN, None, NAN)]
    batches += [
        ("2017", "sud", "grant", "msc", "zero", "1", size) for size in (0.0, -0.0)
    ]
    batches += [("2081", "Atlantis", "staff", "phd", "endless", "2", INFINITY)]
    rng.shuffle(batches)
    # Remarks are dense enough to be retained and affect deduplication; the sparse last column is dropped.
    return [
        (
            3 * index - 40,
            rng.choice(
                [
                    *BOUNDARY_TIMESTAMPS,
                    datetime(2015, 9, 1) + timedelta(hours=rng.randrange(35000)),
                ]
            ),
            *values,
            rng.choice(["law", 'a "note",\non two lines', None, None, None, None]),
            "x" if index % 40 == 0 else None,
        )
        for index, values in enumerate(batches)
    ]


def _make_country_row(rng, name):
    values = {
        indicator: rng.choice(INDICATOR_STRINGS)
        for indicator in STRING_INDICATOR_COLUMNS
    }
    values.update(
        country=name,
        world_region=rng.choice(["NORTH   ", "NORTH", " SOUTH", None]),
        population=(
            0 if name == "Zeroland" else rng.choice([5_000_000_000, 1200, 90_000, None])
        ),
        area_sq_mi=rng.choice([-1, 10, 250, 4000]),
        gdp_per_capita=rng.choice([100.0, 2500.5, 31000.0, NAN, None]),
        climate="0,1",
        other_pct=None,
    )
    return (*(values[column] for column in COUNTRY_COLUMNS), None)


def _make_country_list(rng):
    names = [
        "Norland ",
        "Sudmark",
        "Twinland",
        "Twinland",
        "Padland ",
        "Zeroland",
        "Ünïland",
    ]
    names += ["Unvisited", "SUDMARK ", "Asian Countries", "", None]
    rows = [_make_country_row(rng, name) for name in names]
    rows += [rows[0], (None,) * 21, (None,) * 20 + ("only a footnote",)]
    return [(100 - 2 * index, *values) for index, values in enumerate(rows)]


def _make_revisions(rng):
    names = ["Norland "] * 5 + [
        "Sudmark",
        "Twinland",
        "Norland",
        "New 😀",
        "New ￮",
        "",
        None,
    ]
    rows = [
        (
            revision_id,
            datetime(2017, 8, 30) + timedelta(days=rng.randrange(5)),
            *_make_country_row(rng, rng.choice(names)),
        )
        for revision_id in range(80)
    ]
    rows.append((80, datetime(2017, 9, 9), "Sudmark", *(None,) * 20))
    return rows + rows[:5] + [rows[7]] * 34


def _make_country_lines():
    def make_line(name, population="12", gdp="2310.0"):
        return ",".join(
            [
                name,
                "NORTH  ",
                population,
                "40",
                '"1,5"',
                "0",
                "0",
                "0",
                gdp,
                *["1"] * 11,
            ]
        )

    lines = [
        "",
        ",".join(f'"Column, {index}"' for index in range(20)),
        make_line("Norland "),
        make_line("Norland "),
        make_line("Sudmark", population="2147483648", gdp="about 5"),
        make_line("Twinland", population=" -7 "),
        make_line("Twinland", population="7.0", gdp="1e3"),
        make_line("NA"),
        "European Countries,EUROPE",
        make_line("Toolong") + ",1",
        '"Unclosed,NORTH',
        ",,,NA",
    ]
    return [(3 * index + 1, text) for index, text in enumerate(lines)]


def _make_stored_star(rng):
    """Build a star schema with duplicate rows and names, conflicting and negative keys, and orphan facts."""
    names = [
        "Norland ",
        "Sudmark",
        "Twinland",
        "Twinland",
        "Arab Countries",
        None,
        None,
        "Padland",
    ]
    names.append("Norland ")
    countries = [
        (key, name, 10 * key, rng.choice([1.5, NAN]))
        for key, name in enumerate(names, -1)
    ]
    countries += [
        countries[1],
        (2, "Contested", 0, 1.0),
        (9, "Zeroland", 0, NAN),
        (9, "Zeroland", 0, None),
    ]
    specializations = list(
        enumerate(["Law ", "Law", None, "", "Law ", "lab", None, "طب 😀"], -2)
    )
    specializations += [specializations[0], (3, "Contested"), (40, "unused")]
    facts = [
        (
            rng.randrange(-3, 150),
            rng.choice([*range(-2, 6), None, 2**40]),
            rng.choice([*range(-1, 10), None]),
            rng.choice(YEARS),
            rng.choice(["msc", None]),
            rng.choice(["1", "2", "2 ", None]),
            rng.choice(BATCH_SIZES),
        )
        for _ in range(200)
    ]
    facts += [*facts[:30], (900, 0, 0, "2018", "msc", "1", 1.0)]

    def make_table(rows, **column_types):
        return pa.table(list(map(list, zip(*rows))), schema=pa.schema(column_types))

    key_type, string_type = pa.int64(), pa.string()
    fact_types = dict.fromkeys(["scholarships_id", "spec_id", "country_id"], key_type)
    fact_types |= dict.fromkeys(
        ["academic_year", "educational_level", "sex"], string_type
    )
    return {
        "stored_scholarships": make_table(
            facts, **fact_types, student_count=pa.float32()
        ),
        "stored_countries": make_table(
            countries,
            country_id=key_type,
            country_name=string_type,
            population=key_type,
            gdp_per_capita=pa.float64(),
        ),
        "stored_specializations": make_table(
            specializations, spec_id=key_type, spec_desc=string_type
        ),
    }


def _make_order_tables():
    def make_key_array(*values):
        return pa.array(values, pa.int32())

    return {
        "region": pa.table(
            {"r_regionkey": make_key_array(0, 1), "r_name": ["EAST", "WEST"]}
        ),
        "nation": pa.table(
            {
                "n_nationkey": make_key_array(0, 1, 2, 3),
                "n_name": ["b", None, "B", "a"],
                "n_regionkey": make_key_array(0, 1, 9, 0),
            }
        ),
        "customer": pa.table(
            {
                "c_custkey": [0, 1, 2, 3, 4, 5],
                "c_nationkey": make_key_array(0, 1, 2, None, 77, 0),
                "c_mktsegment": ["CARS", None, "cars ", "LOST", "LOST", "IDLE"],
            }
        ),
        "orders": pa.table(
            {
                "o_orderkey": [9, 8, 7, 6, 5, 4, 3, 2],
                "o_custkey": [0, 0, 1, 2, 3, 4, None, 42],
                "o_orderstatus": ["F", None, "O", "P", "F", "F", "F", "F"],
                "o_totalprice": [1.5, NAN, None, 4.0, 5.0, 6.0, 7.0, 8.0],
                "o_orderdate": [
                    datetime(1998, 12, 31, 23, 59),
                    None,
                    *[datetime(1999, 1, 1)] * 6,
                ],
                "o_orderpriority": ["1-URGENT", None, *["5-LOW"] * 6],
            }
        ),
    }
