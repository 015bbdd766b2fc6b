"""Generate small test tables of edge-case values. All data is synthetic, including the corrupted texts."""

import json
import random
from datetime import datetime, timedelta

from tests.tables import JULY

NO_BREAK, WIDE, ZERO_WIDTH, LINE_BREAK, NEXT_LINE, SEPARATOR = map(
    chr, (0xA0, 0x3000, 0x200B, 0x2028, 0x85, 0x1F)
)

WORDS = "sparse deep graph Ledger data: big with café ROUTING 3d tidal noise über-fast 100% a_b $x$ сеть flows".split()
NAMES = [
    f"{given} {family}"
    for given in ("Ana", "Bo", "Émile", "Zoë")
    for family in ("Ruiz", "Chen", "Øst", "𝛽eta")
]
EDGE_CASE_NAMES = [None, "", " ", "Unknown", "unknown", "A. Ruiz", "N" * 201, "～tilde"]
KEYWORDS = [
    None,
    "",
    " Routing",
    "routing",
    "Routing",
    "Routing",
    "Routing",
    "Non spécifié",
    "k" * 101,
]
COUNTRIES = [None, "", "Aland", "Aland", "Aland", "aland", "Borduria", "c" * 101]
CITIES = [None, "", "Inconnu", "Twin", "Twin", "L'Île"]
COMMON_TITLES = [
    "Editorial",
    "Editorial",
    "editorial",
    "",
    "Same four words here",
    "here, WORDS four same",
]


def _random_title(rng):
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 9)))


def publications(rng):
    consortium = [f"Member {index}" for index in range(60)]
    rows = []
    for index in range(240):
        authors = rng.choice(
            [
                None,
                [],
                ["Unknown"],
                rng.choices(NAMES + EDGE_CASE_NAMES, k=3),
                rng.sample(NAMES, 2),
            ]
        )
        if index % 30 == 0:
            authors = (
                consortium[:40]
                if index < 60
                else rng.sample(consortium, 36) + rng.sample(NAMES, 2)
            )
        cited_dois = [f"10.5555/s.{rng.randrange(260)}" for _ in range(4)] + [
            f"10.5555/s.{index}",
            "10.5555/S.1",
        ]
        rows.append(
            {
                "ingest_seq": (index - 3) * 2**50 + 7,
                "title": rng.choice(
                    [
                        _random_title(rng),
                        _random_title(rng),
                        _random_title(rng),
                        rng.choice(COMMON_TITLES),
                    ]
                ),
                "doi": rng.choice(
                    [f"10.5555/s.{index}"] * 6
                    + ["local:1", "10.5555/S.1", "10.5555/É", ""]
                ),
                "url": rng.choice([None, "", "https://a.example/1"]),
                "source": rng.choice(["Index", "Index", "index", "", "Library"]),
                "abstract": rng.choice(
                    [
                        None,
                        "",
                        "No abstract available",
                        "𝛽" * 49,
                        "x" * 50,
                        _random_title(rng),
                        f'"a"\\\r\n{LINE_BREAK}\0',
                    ]
                ),
                "keyword": rng.choice(KEYWORDS),
                "keywords": rng.choice(
                    [
                        None,
                        [],
                        [None, WIDE],
                        rng.choices([*WORDS[:6], " DEEP", "Deep\n", ""], k=4),
                    ]
                ),
                "authors": authors,
                "institution": rng.choice([None, "", "North", "South"]),
                "year": rng.choice(
                    [
                        None,
                        0,
                        -5,
                        2**31 - 1,
                        2015,
                        2019,
                        2020,
                        2020,
                        2021,
                        2021,
                        2022,
                        2026,
                    ]
                ),
                "issn": rng.choice(
                    [None, "", "1111-1111", "2222-2222", "3333-3333", "4444-4444"]
                ),
                "quartile": rng.choice([None, None, "Q1", "Q2", "Q3", "Q4", "q1"]),
                "citations": rng.choice([None, -3, 0, 0, 1, 2, 3, 7, 40, 2**31 - 1]),
                "impact_factor": rng.choice([None, 0.0, 0.1 + 0.2, 5e-324, 12.5]),
                "country": rng.choice(COUNTRIES),
                "city": rng.choice(CITIES),
                "latitude": rng.choice(
                    [None, 0.0, 10.2, 10.9, -90.0, 999.0, float("nan")]
                ),
                "longitude": rng.choice([None, 0.0, 179.9, -179.95, 20.1]),
                "cited_dois": rng.choice(
                    [
                        None,
                        [],
                        cited_dois,
                        [*cited_dois, *cited_dois, None, "", "local:1", "10.5555/é"],
                    ]
                ),
                "page_count": rng.choice([None, -1, 12]),
                "open_access": rng.choice([None, True, False]),
                "scraped_at": datetime(2026, 4, 5, 2, 30)
                + timedelta(days=rng.randrange(80), microseconds=index),
                "spider_name": rng.choice(["index", "library"]),
            }
        )
    return rows


def raw_publications(rng, existing_rows):
    whitespace_text = (
        f"{WIDE}Odd{NO_BREAK}{SEPARATOR}white\t\nspace{ZERO_WIDTH}{NEXT_LINE}"
    )
    titles = [
        None,
        "",
        "abcd",
        "𝛽𝛽𝛽𝛽",
        "     ",
        "a   b",
        "100% a",
        whitespace_text,
        *COMMON_TITLES,
    ]
    years = [None, "", " ", "n/a", "0", "1949", "1950", "2030", "2031"]
    years += ["2020.0", "+02020", f"2020{WIDE}", "9" * 30, "٢٠٢٠"]
    authors = [
        None,
        "",
        "  ",
        "A, B",
        "[]",
        "null",
        '"Ana"',
        '[" Ana ", "", null, "Ana"]',
        '["Ana", 1]',
        '["Ana"] x',
        "['Ana']",
        '["Ana",]',
        '["Ana", "B',
        '[["Ana"]]',
        '{"name": "Ana"}',
        json.dumps([f"É{NO_BREAK}", 'q"\\'], indent=1),
    ]
    citation_counts = [
        None,
        "",
        " ",
        "12",
        " -3 ",
        "+7",
        "1e3",
        "12.0",
        "many",
        "2147483647",
        "2147483648",
        "1_0",
    ]
    coordinates = [
        None,
        "",
        "48.85",
        " -1.5e1 ",
        ".5",
        "5.",
        "48,85",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
    ]
    day = timedelta(days=1)
    half_hour = timedelta(minutes=30)
    microsecond = timedelta(microseconds=1)
    rows, received_at = [], JULY
    for index in range(300):
        received_at += rng.choice(
            [timedelta(0), half_hour, half_hour + microsecond] * 3 + [-2 * half_hour]
        )
        existing_row = rng.choice(existing_rows)
        row = {
            "ingest_seq": 2**58 + index * 3,
            "collector": rng.choice(["index"] * 4 + ["Index", ""]),
            "received_at": received_at,
            "fetched_at": rng.choice(
                [None, received_at - day, received_at - day - microsecond]
            ),
            "title": rng.choice(
                [
                    _random_title(rng),
                    _random_title(rng),
                    f" {existing_row['title']}\n",
                    rng.choice(titles),
                ]
            ),
            "doi": rng.choice(
                [
                    None,
                    "",
                    " ",
                    "local:1",
                    "10.5555/pending",
                    existing_row["doi"],
                    f"10.5555/r.{index}",
                ]
            ),
            "source": rng.choice([None, "", " ", *["Index", "Library", "Émile"] * 4]),
            "abstract": rng.choice(
                [None, "", whitespace_text, "𝛽" * 5000, "𝛽" * 5001, "ab  " * 1667]
            ),
            "keyword": rng.choice(KEYWORDS),
            "authors": rng.choice(authors),
            "year": rng.choice([rng.choice(years), "2021"]),
            "quartile": rng.choice([None, "", "q2", " Q2", "Q1\n", "Q5", "Q4"]),
            "citations": rng.choice(citation_counts),
            "country": rng.choice(COUNTRIES),
            "latitude": rng.choice(coordinates),
            "longitude": rng.choice(coordinates),
        }
        if index % 5 == 0:
            chain_index = index // 5
            row |= {
                "title": f"Chained {chain_index // 2}",
                "doi": f"10.5555/c.{(chain_index + 1) // 2}",
            }
            row |= {"source": "Index", "year": None}
        rows.append(row)
    return rows


def _random_search_result(rng):
    arxiv_id = f"24{rng.randint(1, 2):02}.{rng.randint(1, 9):05}"
    links = ["", "<a>none</a>", '<a href="">x</a>', "<a href=/abs/cs/0112017>old</a>"]
    links += ['<a href="http://b.example/?a=1&amp;b">x</a>']
    titles = [
        "",
        "<p class='title is-5'> \n</p>",
        "<p class='subtitle is-5'>Not it</p>",
    ]
    titles += ["<p class='title is-5'>Ox</p>"]
    dates = ["", "<p class=is-size-7>May 2014</p>", "<p class=is-size-7>no. 120195</p>"]
    dates += ["<p class=is-size-7><b>2016</b> or 2027"]
    parts = [
        rng.choice(
            [
                '<li class="arxiv-result">',
                "<LI CLASS='new arxiv-result'>",
                '<li class="arxiv-result">',
            ]
        ),
        f'<p class="list-title">{rng.choice([*links, *[f'<a href="/abs/{arxiv_id}v2">id</a>'] * 8])}</p>',
        rng.choice(["", "<ul><li>new<li>listed</ul>"]),
        rng.choice(
            [
                *titles,
                *[
                    f'<p class="is-5 title"> {_random_title(rng)}&nbsp; &amp; <span>hit</span> end'
                ]
                * 8,
            ]
        ),
        rng.choice(
            [
                "<p class=authors></p>",
                "<p class=authors><a> Ana </a>, <a></a><i><a>Bo<b>ld</b> C</a></i></p>",
            ]
        ),
        rng.choice(
            ["", '<span class="abstract-short">Short&hellip; <a>More</a></span>']
        ),
        rng.choice(
            [
                "",
                "<span class=abstract-full> </span>",
                '<span class="abstract-full">A <b>lost</b>word</span>',
            ]
        ),
        rng.choice([*dates, *["<p class='is-size-7'>Submitted 2023</p>"] * 4]),
        rng.choice(["", "</li>"]),
    ]
    return "".join(parts)


def listing_pages(rng):
    ignored_markup = (
        "<script>x = '<li class=arxiv-result>'</script><!-- <li class=arxiv-result> -->"
    )
    rows = []
    for crawl_id in (5, -1, 2**40):
        for keyword in ("Routing", "routing", ""):
            for offset in [*range(0, 450, 50), 50, 25]:
                html = f"{ignored_markup}<ol>{''.join(_random_search_result(rng) for _ in range(rng.randint(4, 7)))}</ol>"
                if crawl_id != 5:
                    html = rng.choice(
                        [html] * 8
                        + [None, "", "<h1>Blocked</h1>", html[: html.rindex("<p")]]
                    )
                if crawl_id == 5 or rng.random() < 0.9:
                    fetched_at = JULY + timedelta(hours=rng.randrange(4))
                    page = {
                        "crawl_id": crawl_id,
                        "keyword": keyword,
                        "page_offset": offset,
                        "fetched_at": fetched_at,
                    }
                    rows.append(
                        {
                            "page_id": (len(rows) - 9) * 2**55,
                            **page,
                            "url": "https://a.example",
                            "html": html,
                        }
                    )
    return [*rows, {**rows[0], "page_id": 1, "crawl_id": 6, "page_offset": 400}]


def portal_pages(rng):
    search_pages = [
        None,
        "<p>Nothing",
        "<a href=/document/9>x</a><h2><a name=top></a>"
        "<span><a href='/document/1'>A</a></span><a href=/document/1></a></h2>",
        '<a href="/Document/2">no</a><a href="https://portal.example/document/2">B</a>',
        *(f"<h2><a href='/document/{doc_id}'>C</a></h2>" for doc_id in (1, 3, 4, 5, 9)),
        '<h2><a href="">empty</a></h2>',
    ]
    title_block = (
        "<h1></h1><div class='a document-title'><b><span>T&amp;T</span></b></div>"
    )
    detail_pages = [None, "<h1> <b>Cut</b></h1>", title_block, "<h1>Plain"]
    rows = [
        {
            "page_kind": "search",
            "url": "https://portal.example/document/9",
            "html": html,
        }
        for html in search_pages
    ]
    for doc_id in (1, 1, 1, 2, 2, 3, 4, 5):
        url = f"https://portal.example/document/{doc_id}"
        rows.append(
            {
                "page_kind": "detail",
                "url": url,
                "html": detail_pages[len(rows) % len(detail_pages)],
            }
        )
    for index, row in enumerate(rows):
        row.update(
            page_id=index,
            keyword=rng.choice(KEYWORDS),
            fetched_at=JULY + timedelta(hours=rng.randrange(2)),
        )
    return rows


def export_files(rng):
    field_values = {
        "title": [None, "", 'Tïtle \\ "x"', 7, ["a"]],
        "year": [None, 2020, 2020, 2021, -1, "2020", 2020.0, 2**31, True],
        "country": [*COUNTRIES, {"name": "Aland"}],
        "city": CITIES,
        "keyword": KEYWORDS,
        "source": [None, "Index", False],
        "latitude": [None, 10, 48.85, 1e-7, "48.85"],
        "longitude": [None, -179.123456789012345, 999],
        "authors": [None, [], ["Ana", None, "Ana"], "Ana"],
        "unknown": [{"a": [1, {"b": None}]}],
    }

    def generate_body(**json_options):
        records = [
            {
                key: rng.choice(values)
                for key, values in field_values.items()
                if rng.random() < 0.9
            }
            for _ in range(30)
        ]
        return json.dumps(records, **json_options)

    base_body = generate_body()
    bodies = [
        base_body,
        generate_body(indent=2, ensure_ascii=False),
        base_body,
        '[{"year": 1, "year": 2022}, {}]',
        " [ ] ",
    ]
    malformed_bodies = [
        None,
        "",
        "null",
        base_body[:-1],
        base_body[:400],
        base_body + "]",
        '{"year": 2020}',
        '[{"year": 2020}, 1]',
    ]
    malformed_bodies += [
        '[{"year": 2020}, null]',
        "[{'year': 2020}]",
        '[{"year": 2020}], "x": 1',
    ]
    return [
        {
            "file_id": (7 - index) * 2**59,
            "file_name": f"export-{index}.json",
            "exported_at": JULY,
            "body": text,
        }
        for index, text in enumerate(bodies + malformed_bodies)
    ]


def store_dump(rng):
    timestamps = [
        "2025-10-05T02:30:00Z",
        "2025-07-05T00:59:48.012Z",
        "2025-07-05T00:59:48.123456+05:30",
    ]
    timestamps += ["2025-02-30T00:00:00Z"]
    field_values = {
        "_id": [
            *({"$oid": f"id{index}"} for index in range(20)),
            {"$oid": ""},
            {"$oid": 7},
            "id1",
            None,
        ],
        "title": [None, " Tïtle ", ""],
        "doi": ["10.5555/d.1"],
        "year": [
            None,
            2020,
            "2020",
            "+7",
            " 2020",
            "2020\n",
            2020.0,
            2**31,
            "n/a",
            True,
        ],
        "citations": [-3, "12", "many", [1]],
        "authors": [None, [], ["Ana", None, "Ana"], "A, B", "", '["Ana"]', 5],
        "scraped_at": [
            None,
            *({"$date": timestamp} for timestamp in timestamps),
            {"$date": "today"},
            {"$date": 5},
            timestamps[0],
        ],
        "unknown": [{"title": "nested"}],
    }
    lines = [
        json.dumps(
            {
                key: rng.choice(values)
                for key, values in field_values.items()
                if rng.random() < 0.9
            }
        )
        for _ in range(60)
    ]
    valid_line = json.dumps({"_id": {"$oid": "id1"}, "title": "Never restored"})
    lines += [
        "",
        " ",
        "connection lost",
        valid_line[:-1],
        valid_line + "}",
        valid_line + valid_line,
        f"[{valid_line}]",
    ]
    return [
        {"line_id": index * 3, "dump_name": "dump", "doc_json": line}
        for index, line in enumerate(lines)
    ]


def legacy_publications(rng):
    dates = [
        None,
        "",
        "2021",
        f" 2021{NO_BREAK}",
        "-4",
        "0",
        "2021-04-17",
        "2020.7",
        "20210417",
        "99999999999",
    ]
    rows = [
        {
            "title": rng.choice([None, " T "]),
            "date_pub": date,
            "country": rng.choice(COUNTRIES),
        }
        for date in dates * 3
    ]
    return rows + rows[:8]


def generate_locations():
    coordinates = [
        (10.0, 179.95),
        (10.0, 179.95),
        (10.85, -179.2),
        (11.0, 20.0),
        (-89.5, 70.0),
        (60.0, 0.0),
    ]
    return [
        {
            "location_id": 50 - index * 7,
            "country": f"Land {index}",
            "city": "Twin",
            "latitude": latitude,
        }
        | {
            "longitude": longitude,
            "affiliation": f"Lab {index}",
            "institution": f"School {index}",
        }
        for index, (latitude, longitude) in enumerate(coordinates)
    ]


def journal_ranks(rng):
    return [
        {
            "issn": rng.choice(["", "1111-1111", "2222-2222", "3333-3333"]),
            "rank_year": rng.choice([2016, 2020, 2022]),
            "quartile": rng.choice([None, "Q1", "Q2"]),
            "impact_factor": rng.choice([None, 1.5, 2.5]),
            "released_at": JULY + timedelta(days=rng.randrange(2)),
        }
        for _ in range(60)
    ]


def generate_all_tables():
    rng = random.Random(7)
    publication_rows = publications(rng)
    tables = {
        "publications": publication_rows,
        "raw_publications": raw_publications(rng, publication_rows),
        "locations": generate_locations(),
    }
    for generate_rows in (
        listing_pages,
        portal_pages,
        export_files,
        store_dump,
        legacy_publications,
        journal_ranks,
    ):
        tables[generate_rows.__name__] = generate_rows(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
