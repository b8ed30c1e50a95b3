"""Builders for small test input tables. All names, ids and corrupt files are synthetic."""

import io
import random
import zipfile
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cache
from math import inf, nan
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tablemill.sources.schemas import SCHEMAS

LARGE_INT = 2**53 + 1
NBSP = "\N{NO-BREAK SPACE}"
COLLEGE_HEADER = ",Private,Apps,Accept,Enroll,Top10perc,Outstate,Room.Board,Books,Personal,PhD,Terminal,S.F.Ratio,Expend,Grad.Rate"


def write_tables(folder: Path, **tables: list) -> str:
    """Write all tables as Parquet. Rows are tuples or dicts; omitted fields are null and omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        schema = _arrow_schema(columns)
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_text_file_rows(**bodies: str) -> list[tuple]:
    """Build one ``input_files`` row for each ``kind=body`` keyword argument."""
    return [
        (file_id, kind, f"{kind}.txt", body)
        for file_id, (kind, body) in enumerate(bodies.items(), start=1)
    ]


def workbook(sheets: dict[str, dict[int, list]], shared_strings: bool = True) -> bytes:
    """Build an .xlsx file. Each sheet maps row numbers to lists of cell values (text, numbers or None)."""
    namespace = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    string_table, parts = [], {}

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return (
                f'<c r="{address}"/>'
                if value is None
                else f'<c r="{address}"><v>{value}</v></c>'
            )
        text_runs = f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r><rPh><t>hint</t></rPh>"
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        string_table.append(f"<si>{text_runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    for sheet_index, rows in enumerate(sheets.values()):
        body = "".join(
            f'<row r="{row}">'
            + "".join(
                render_cell(f"{c}{row}", value) for c, value in zip("ABCDEFG", values)
            )
            + "</row>"
            for row, values in rows.items()
        )
        parts[f"xl/worksheets/s{sheet_index}.xml"] = (
            f'<worksheet xmlns="{namespace}"><sheetData>{body}</sheetData></worksheet>'
        )
    sheet_entries = "".join(
        f'<sheet name="{name}" sheetId="{n + 1}" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    relationships = "".join(
        f'<Relationship Id="r{n}" Target="worksheets/s{n}.xml"/>'
        for n in range(len(sheets))
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{namespace}" xmlns:r="urn:links"><sheets>{sheet_entries}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships}</Relationships>"
    )
    if shared_strings:
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{namespace}">{"".join(string_table)}</sst>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all tables from small pools of edge-case values to get many nulls, duplicates, ties and collisions."""
    rng = random.Random(seed)
    tables = {
        **_generate_bookstore_tables(rng),
        **_generate_movie_tables(rng),
        **_generate_company_tables(rng),
        "colleges": _generate_college_rows(rng),
        "embeddings": _generate_embedding_rows(rng),
        "input_files": _generate_file_rows(rng),
    }
    timestamps = [None, *(datetime(2020, 1, day, tzinfo=UTC) for day in range(1, 6))]
    user_ids = [None, *range(12)]
    search_file_ids = [
        file[0]
        for file in tables["input_files"]
        if file[1] == "searches" and file[2] == "lines"
    ]
    replies = [None, "", "x", "1.0", "[2]", "-1", "9" * 25, "٣"]
    replies += [
        template % number for number in range(45) for template in ("%d", " +0%d\t")
    ]
    return tables | {
        "books": [
            (*book, None, rng.choice([1, 1, 2, LARGE_INT, None]))
            for book in tables["books"]
        ],
        "ratings": [
            (rng.choice(user_ids), *rating[1:], rng.choice(timestamps))
            for rating in tables["ratings"]
        ],
        "search_replies": _random_rows(
            rng, 400, [*search_file_ids * 5, None, 424242], [None, *range(47)], replies
        ),
    }


@cache
def _arrow_schema(columns: str) -> pa.Schema:
    duckdb_ddl = (
        columns.replace("array<struct<", "struct(")
        .replace(">>", ")[]")
        .replace(":", "")
    )
    duckdb_ddl = (
        duckdb_ddl.replace("array<", "")
        .replace(">", "[]")
        .replace("timestamp", "timestamptz")
    )
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE layout ({duckdb_ddl})")
        return conn.table("layout").to_arrow_table().schema


def _random_ids(rng: random.Random, count: int) -> list[int]:
    """Return unique, non-contiguous ids in random order, some negative and some beyond double precision."""
    return rng.sample(
        [
            *range(-3, count),
            *range(70_000, 70_000 * count, 70_001),
            *range(LARGE_INT, LARGE_INT + count),
        ],
        count,
    )


def _random_rows(rng: random.Random, count: int, *columns: list) -> list[tuple]:
    return [(row_id, *map(rng.choice, columns)) for row_id in _random_ids(rng, count)]


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rng.sample(
        rows + rows[: len(rows) // 5] + rows[:1] * 9, len(rows) + len(rows) // 5 + 9
    )


def _generate_bookstore_tables(rng: random.Random) -> dict[str, list]:
    valid_isbns = [f"991000000000{digit}" for digit in range(8)]
    isbns = [
        *valid_isbns * 3,
        None,
        "",
        "123",
        f"{valid_isbns[0]} ",
        f"{NBSP}{valid_isbns[1]}\t",
        "9999999999999",
    ]
    store_ids = [1, 2, 3, LARGE_INT] * 3 + [4, 5, 99, None]
    names = ["Åsa", "Bo", "", "x" * 50 + "  ", "🎬" * 50, "x" * 51, None]
    quantities = [0, 1, 1, 2, 3, 5, 8, -1, 2**31 - 1, None]
    prices = [
        Decimal("10.25"),
        Decimal("0.00"),
        Decimal("99999999.99"),
        Decimal("-0.01"),
        None,
    ]
    dates = [date(2024, 2, 29), date(1775, 12, 16), date(2025, 12, 31), None]

    def generate_arrays(make_element) -> list:
        return [None, [], [None]] + [
            [make_element() for _ in range(rng.randint(1, 7))] for _ in range(25)
        ]

    def generate_order_line() -> dict:
        return {
            "isbn": rng.choice(isbns),
            "quantity": rng.choice(quantities),
            "price": rng.choice(prices),
        }

    author_ids = [None] * 4 + [*range(1, 12), LARGE_INT]
    return {
        "authors": _random_rows(
            rng,
            40,
            author_ids,
            names,
            names,
            dates,
            generate_arrays(lambda: rng.choice(isbns)),
        ),
        "books": _random_rows(
            rng, 40, isbns[:-1], ["Title", "Other", "y" * 101, None], prices, names
        ),
        "stores": [
            (1, "A", "a"),
            (2, "A", "b"),
            (3, "C", "c"),
            (LARGE_INT, "D", "d"),
            (4, None, "e"),
            (5, "F", "f" * 101),
        ],
        "stock": _random_rows(rng, 60, store_ids, isbns, quantities),
        "book_orders": _with_duplicates(
            rng,
            _random_rows(
                rng,
                60,
                [1, None],
                store_ids,
                dates,
                generate_arrays(generate_order_line),
            ),
        ),
        "transfer_requests": _with_duplicates(
            rng, _random_rows(rng, 300, [None], store_ids, store_ids, isbns, quantities)
        ),
    }


_TITLES = [
    "Toy",
    "toy",
    "Toy 2",
    "Night (1999)",
    "100% Öl_",
    'A "B", C ',
    "a.*b",
    "Жук",
    "🎬 霧",
    "",
    None,
]


def _generate_movie_tables(rng: random.Random) -> dict[str, list]:
    genres = [
        "A",
        "A",
        "A|B",
        "B|A",
        "A|A|B",
        "a",
        " A",
        "",
        "|",
        "C|",
        "fun",
        "D|E|F",
        None,
        None,
    ]
    movies = _random_rows(rng, 45, ["Same"], genres)
    movies[:12] = [
        (movie_id, title, movie_genres)
        for (movie_id, _, movie_genres), title in zip(
            movies, [*_TITLES, "long " * 300 + "end"]
        )
    ]
    movie_ids = (
        [movie[0] for movie in movies[3:38]] + [movies[0][0]] * 15 + [None, 424242]
    )
    words = [
        "Fun",
        "fun",
        "dark",
        "the",
        "of",
        "x",
        "sci-fi",
        "ÖL",
        "жук",
        "霧鴉",
        "a_b",
        "42",
        "🎬",
        '"q",',
        "a\nb",
    ]
    tags = [None, "", " ", f"{NBSP}fun\t", "one\r\ntwo", "back\\slash"]
    tags += [" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(30)]
    rating_values = [0.5, 3.0, 3.0, 4.5, 5.0, nan, None]
    ratings = [
        (1, rng.choice(movie_ids), rng.choice(rating_values)) for _ in range(150)
    ] + [(1, movies[1][0], inf)]
    return {
        "movies": movies,
        "movie_tags": _random_rows(rng, 130, [1, None], movie_ids, tags),
        "ratings": ratings,
    }


def _generate_company_tables(rng: random.Random) -> dict[str, list]:
    national_ids = [
        "690101-0020",
        "260101-0010",
        "270101-0000 ",
        "197001010030",
        "19690101-0040",
        "209901010020",
    ]
    national_ids += [
        " 690101-0020",
        "69",
        "6",
        "",
        "ab0101-00x0",
        "19x901010020",
        "٦٩0101-00٢0",
        None,
    ]
    user_names = ["ann"] * 6 + [
        "Ann",
        "ANN ",
        " ann",
        "ann2",
        "ann22",
        "ann 2",
        "Åsa",
        "åsa",
        "",
        " ",
        "2",
        None,
    ]
    words = ["Word", " pad ", "", None]
    accounts = _random_rows(
        rng,
        90,
        national_ids,
        user_names,
        [None],
        words,
        words,
        [None],
        [None],
        words,
        words,
    )
    account_ids = [account[0] for account in accounts]
    # The hierarchy has one deep chain, a self-reference and a three-node cycle. Other accounts get random managers.
    manager_ids = [
        None,
        *account_ids[:39],
        account_ids[40],
        account_ids[42],
        account_ids[43],
        account_ids[41],
    ]
    manager_ids += rng.choices(
        account_ids + [None, 424242] * 9, k=len(account_ids) - len(manager_ids)
    )
    foreign_keys = [0, 1, 2, 3, 77, None]
    return {
        "user_accounts": [
            (*account, manager_id) for account, manager_id in zip(accounts, manager_ids)
        ],
        "part": [
            (
                key,
                rng.choice(words),
                None,
                rng.choice(words),
                rng.choice([15, 16, 26, 41, None]),
            )
            for key in range(-20, 20)
        ],
        "supplier": [(key, rng.choice(words)) for key in range(3)],
        "lineitem": _random_rows(rng, 40, foreign_keys, foreign_keys),
        "orders": _random_rows(rng, 20, foreign_keys),
        "customer": [
            (0, "C", 0),
            (1, "C", 1),
            (2, "C", 9),
            (3, "C", None),
            (4, "C", 2),
        ],
        "nation": [(0, "N0", 0), (1, "N1", 0), (2, "N2", 1)],
        "region": [(0, "R0"), (1, "R1")],
    }


def _generate_college_rows(rng: random.Random) -> list[tuple]:
    def sample_nullable_ints(low: int, high: int) -> list:
        return [None, *rng.choices(range(low, high), k=25)]

    apps = [*sample_nullable_ints(0, 9000), 2**31 - 1]
    accept = sample_nullable_ints(0, 5000)
    enroll = sample_nullable_ints(-5, 900)
    top10perc = [0, 1, 50, 51, 100, 101, -1, None, *range(5, 95, 7)]
    ratios = [nan, inf, -inf, None, *sample_nullable_ints(5, 30)]
    districts = ["North", "North", "South", "south", "Älv", "Älv", "", None]
    private_flags = ["Yes", "Yes", "No", "No", "yes", None]
    costs = (
        sample_nullable_ints(2000, 20000),
        [7],
        sample_nullable_ints(100, 900),
        [None],
    )
    return _random_rows(
        rng,
        250,
        ["C"],
        private_flags,
        districts,
        apps,
        accept,
        enroll,
        top10perc,
        *costs,
        sample_nullable_ints(0, 3),
        [None] * 120 + [5],
        ratios,
        sample_nullable_ints(3000, 50000),
        sample_nullable_ints(10, 118),
    )


def _generate_embedding_rows(rng: random.Random) -> list[tuple]:
    vectors = [[float(rng.randint(0, 1)) for _ in range(64)] for _ in range(25)]
    vectors += vectors[:1] * 12 + [
        None,
        [],
        [1.0] * 63,
        [nan] * 64,
        [None] * 64,
        [inf] * 64,
        [1e30] * 64,
    ]
    return _random_rows(rng, 80, vectors, [0, 1, 2, None])


def _generate_file_rows(rng: random.Random) -> list[tuple]:
    def generate_lines(separator: str, *columns: list) -> list[str]:
        return [separator.join(map(rng.choice, columns)) for _ in range(60)]

    numbers = [
        "1",
        "2",
        "3",
        "-1",
        "+2.",
        ".5",
        "0.125",
        "2.675",
        "-0.001",
        "1e1",
        " 2\t",
        f"{NBSP}3",
    ] * 3
    numbers += ["", "NaN", "Infinity", "1e999", "1d", "0x10", "1_0", "n/a", "1e23"]
    unsigned = ["1", "2.5", "3.", ".5", "1.2.3", ".", "-1", "900"]
    texts = ["Org", "org", " Org ", f"{NBSP}Org", "", " ", "Öl"]
    cells = ["1", "20", "60", " 75 ", '"300"', "+4", "", "NA"] * 20 + [
        "1.5",
        "x",
        "99999999999",
        " ",
        "1e999",
    ]
    college_names = [
        "Plain",
        '"A, B"',
        '"The ""Old"""',
        " pad ",
        "NA",
        '""',
        'mid"quote',
        '"open',
        '"a"b',
    ]
    lines_by_kind = {
        "datapoints": generate_lines(
            ",", numbers, numbers, ["0", "1", "+2", " 1 ", "1.0", "3000000000"]
        )
        + ["1,1,0"] * 25,
        "testpoints": generate_lines(
            "", ["(", "a ("], unsigned, [",", ",  ", " ,"], unsigned, [")", ") (1, 2)"]
        ),
        "unlabelled": generate_lines(",", numbers, numbers),
        "searches": generate_lines(
            "",
            [
                *_TITLES[:-1],
                "TOY 2",
                "o",
                "%",
                ".*",
                " toy",
                "same",
                "long " * 9 + "end",
                "zz",
            ],
            ["", "\t1", "\t2", "\t3", "\t1\t", "\t 2"],
        ),
        "missions": generate_lines(
            "\t",
            ["P 2 (B)", "(x)", "P", ""],
            ["1969-07-20", "2023-02-29", "1969-7-2", ""],
            texts,
            texts,
            texts,
            ["Successful", "SUCCESS", "success", " Success", "Partial success", ""],
        ),
        "college": generate_lines(",", college_names, ["Yes", "No", ""], *[cells] * 13),
    }
    files = []
    for kind, candidate_lines in lines_by_kind.items():
        files += [(kind, "empty", body) for body in (None, "", "\n")]
        for line_ending in ("\n", "\r\n", "\n"):
            body = [COLLEGE_HEADER] * (kind == "college") + rng.choices(
                [*candidate_lines, "", "a,b", "1,2,3,4"], k=45
            )
            files.append(
                (kind, "lines", line_ending.join(body) + rng.choice(["", line_ending]))
            )

    def generate_sheet() -> dict[int, list]:
        populations = [7, 7, 12.0, 5000, 3 * 10**9] * 4 + [1.5, "..", None]
        columns = (
            [1, 2],
            populations,
            ["Alby", "alby", " Öby ", "Z&", 5],
            populations,
            populations,
            [0.5, -1, 2, ".."],
            ["extra"],
        )
        return {
            row: list(map(rng.choice, columns))
            for row in sorted(rng.sample(range(1, 40), 25))
        }

    workbooks = [
        workbook({"Utkast": generate_sheet(), "Totalt": generate_sheet()}),
        workbook({"Totalt": generate_sheet()}, shared_strings=False),
    ]
    workbooks += [
        workbooks[0],
        workbooks[0][:200],
        b"",
        None,
        workbook({"totalt": generate_sheet()}),
    ]
    workbooks.append(workbook({"Totalt": {2: [1, 1, "Alone", 7, 7, 0]}}))
    files += [("population", "book.xlsx", None, content) for content in workbooks]
    return [
        (file_id, *file) for file_id, file in zip(_random_ids(rng, len(files)), files)
    ]
