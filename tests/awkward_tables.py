"""Small tables sampled from a few edge-case values, so ties, nulls, duplicates and hot keys are common.

All data is synthetic, including the malformed HTML, CSV and JSON.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from webtally.schemas import SESSION_COLUMNS

HIT_VALUES = {
    "fullVisitorId": ["hot"] * 12
    + ["007", "7", "", None, *[f"v{i}" for i in range(20)]],
    "visitId": [None, -1, 0, *range(1, 9)],
    "time": [None, 0, 0, 5, 5, 9, -1],
    "channelGrouping": [
        None,
        "",
        "start",
        "Direct",
        "direct",
        "Social",
        "é",
        "\U0001f600",
        "￮",
    ],
    "country": [
        None,
        "Aruba",
        "aruba",
        "United States",
        "(not set)",
        "Curaçao",
        "Curaçao",
        " Aruba",
    ],
    "city": [None, "", "(not set)"],
    "date": [
        None,
        "20231231",
        "20240101",
        "20240107",
        "20240108",
        "20240229",
        "20240401",
        "20230229",
    ]
    + ["20240101\n", " 20240101", "2024-1-1", "00000101", "２０２４０１０１"],
    "totalTransactionRevenue": [None] * 6 + [0, 0, 10, 10, -10, 3_000_000],
    "timeOnSite": [None, 0, 1, 2, 3, -3, 70_000],
    "pageviews": [None, 0, 1, 2, 3],
    "sessionQualityDim": [None, 0],
    "productPrice": [None, 0, -1, 5, 5],
    "productRevenue": [None, 0, 100, 100, -100],
    "productRefundAmount": [None, None, None, 0, 10, 11],
    "productQuantity": [None, 0, 1],
    "v2ProductName": [
        None,
        "",
        "?",
        "&amp;",
        "7&quot; Dog Frisbee",
        '7" Dog Frisbee',
        "7 dog frisbee",
        "É",
        "é",
    ]
    + ["&am&amp;p;", "amp", "s1", *[f"Item {i}" for i in range(12)]],
    "productSKU": [None] * 400 + [f"s{i}" for i in range(12)],
    "transactionId": [None, None, "", *["big"] * 20, *[f"t{i}" for i in range(40)]],
    "transactionRevenue": [None, None, None, 0, 100],
    "searchKeyword": [None, "", " ", " Mug", "mug", "\tmug", "É"],
    "eCommerceAction_type": [
        None,
        "0",
        "2",
        "2",
        "3",
        "3",
        "5",
        "5",
        "6",
        "6",
        "6",
        "6 ",
        "7",
    ],
}
NUMBER_CELLS = ["NA", "None", "1.", ".5", "+1e2", "-2.5E-1"] * 5 + [
    "inf",
    "1d",
    "0x1",
    ".",
    "1,2",
]

SITES = ["https://a.example", "https://a.example/x", "https://b.example"]
PAGE_COUNTS = [(11, 23, 0), (10, 1, 3), (-1, 20, 21)]
TITLES = [
    "N/A",
    "N/A",
    "",
    " ",
    "n/a",
    " A.B ",
    "A.B",
    "A.C",
    ".x",
    "\t.x",
    'x,"y"\\',
    "two\r\nlines",
    "#1",
    "é.\r",
]
DETAILS = [
    "",
    "<h1 class=title></h1><div class=info-box><p><h2> </h2></div><b id=main-title>later</b>",
    "<H1 CLASS='big title'> A <b>.&amp;</b><!-- no --> B&nbsp;</H1>",
    "<h1 class=title>N/A</h1><meta property=og:title content=' padded &quot;'>",
    "<h1 class=Title>no</h1><meta property=og:title><meta property=og:title content=second>",
    "<div><h1 class=title>A.B<script>'</h1>'</script></div>outside",
    "<span id=main-title>A.C",
    "<h1 class=title>access denied</h1>",
]
ONCLICK_HANDLERS = [
    "go()",
    "",
    "go('')",
    "go('/encyclopedia/ips/{}",
    "if(n>1)go(&#39;/encyclopedia/ips/{}&#39;)",
]
ONCLICK_HANDLERS += [
    "go('/encyclopedia/ips/{}')",
    "go('/x/encyclopedia/ips/{}', 'tab')",
] * 2
LAYOUTS = [
    (
        "<section class=table-body>{}</section><tr onclick=\"go('/decoy')\">",
        '<div class=row onclick="{}">',
    ),
    (
        "<div><section class=table-body></div>{}",
        '<DIV class="item row" ONCLICK="{}"></div>',
    ),
    ("<table>{}</table>", '<tr onclick="{}"><td>x'),
    ("<!-- {} -->", '<li class=item onclick="{}">'),
]
LEDGERS = [
    '{"1": [3, 1, 2, 2, 9, 12, 0, -1], "2": [], "7": [], "06": [1]}',
    ' {"3":[1,2147483647,2]}\r\n',
    "{}",
]
LEDGERS += [
    "",
    '{"1": [1]',
    '{"1": [1]} x',
    "{'1': [1]}",
    '{"1": [1.0]}',
    '{"1": [null]}',
    '{"1": null}',
    "[]",
]
LEDGERS += [
    '{"a": [1]}',
    '{"1": ["1"]}',
    '{"1": [1], "2": [2147483648]}',
    '{"4294967296": [1]}',
    '{"1": [01]}',
]
LEDGERS += [
    '{"1": [1,]}',
    '{"-1": [1]}',
    '{"\\u0031": [-0, -2147483648]}',
    '{"1": [true]}',
    '{"1": [1]}{"2": [2]}',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)

    def generate_timestamp(minutes=(0, 0, 10, 10, 40, 71, 101, 200)):
        offset = timedelta(
            minutes=rng.choice(minutes), microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        return datetime(2024, 3, 10) + offset

    def add_duplicates(records):
        return rng.sample(
            records + records[:1] * 20 + records[::7],
            len(records) + 20 + len(records[::7]),
        )

    def generate_link(site):
        return f"{site}/encyclopedia/ips/{rng.randrange(25)}"

    plan = [
        (site, level, max_page)
        for site, max_pages in zip(SITES, PAGE_COUNTS)
        for level, max_page in enumerate(max_pages, 1)
    ]
    saved_titles = {
        (site, rng.choice([1, 6]), generate_link(site)): rng.choice(TITLES)
        for site in SITES[::2] * 30
    }
    hops = [(f"c{i}", f"c{i + 1}", 301, generate_timestamp()) for i in range(23)]
    hops += [
        (
            f"u{rng.randrange(30)}",
            rng.choice([None, "c5", f"u{rng.randrange(45)}"]),
            302,
            generate_timestamp(),
        )
        for _ in range(60)
    ]
    texts = [None, "", "a", "A", " a", "é", "é", "same", "same", "same"]
    calls = [
        (
            call_id,
            rng.choice([1, rng.randrange(45), rng.randrange(45)]),
            generate_timestamp([-1, 0, 5, 10, 20]),
        )
        + (rng.choice([None, 199, 200, 299, 300, 500]),)
        for call_id in range(120)
    ]
    return {
        "session_hits": add_duplicates([_generate_hit(rng) for _ in range(700)]),
        "session_exports": [
            (name, generate_timestamp(), content)
            for name, content in _generate_exports(rng).items()
        ],
        "crawl_plan": plan,
        "page_responses": add_duplicates(
            list(_generate_responses(rng, plan, generate_timestamp, generate_link))
        ),
        "redirect_hops": add_duplicates(hops),
        "saved_catalog": [
            (site, level, title, url)
            for (site, level, url), title in saved_titles.items()
        ],
        "catalog_progress": [
            (site, level, line_no, rng.choice(TITLES), generate_link(site))
            for site, level, _ in plan[:3]
            for line_no in rng.sample(range(1, 500), 30)
        ],
        "skip_ledgers": list(
            zip(SITES + [f"https://{i}.example" for i in range(len(LEDGERS))], LEDGERS)
        ),
        "sentences": add_duplicates(
            [(i, generate_timestamp([0, 5, 10]), rng.choice(texts)) for i in range(40)]
        ),
        "service_calls": add_duplicates(calls),
    }


def _generate_hit(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in HIT_VALUES.items()}


def _generate_exports(rng: random.Random) -> dict[str, str]:
    files = {
        "empty.csv": "",
        "blank.csv": "\r\n\n",
        "header.csv": "country,productPrice,v2ProductName",
    }
    names = [
        "_hidden.csv",
        ".dot",
        "../up.csv",
        "a b+c%41.csv",
        "é.csv",
        "x.csv.gz",
        "",
        "l" * 300,
        "[*].csv",
    ]
    for name in names + [f"plain{i}.csv" for i in range(4)]:
        header = rng.sample(
            [*SESSION_COLUMNS, "extra", "Country"], rng.choice([29, 33, 34])
        )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows([[], header])
        for _ in range(30):
            hit = _generate_hit(rng) | {
                "itemRevenue": rng.choice(NUMBER_CELLS),
                "pageTitle": rng.choice(
                    ['a,"b"', "x\r\n\r\ny", '"', " N/A", "N/A", "Null", "\\", '"\n"']
                ),
            }
            record = [hit.get(column) for column in header]
            writer.writerows(
                rng.choice(
                    [[record]] * 9
                    + [[record, [], record], [record[1:]], [record + [""]]]
                )
            )
        files[name] = buffer.getvalue()
    return files


def _generate_responses(
    rng: random.Random, plan: list, generate_timestamp, generate_link
):
    def generate_listing_page():
        page_template, row_template = rng.choice(LAYOUTS)
        handlers = [
            rng.choice(ONCLICK_HANDLERS).format(rng.randrange(25))
            for _ in range(rng.randrange(5))
        ]
        return page_template.format("".join(map(row_template.format, handlers)))

    def generate_detail_page():
        paths = [
            rng.choice(
                ["/other/1", generate_link(""), generate_link("").replace("/", "&#47;")]
            )
            for _ in range(2)
        ]
        return "".join(f"<A HREF={path}>see</a>" for path in paths) + rng.choice(
            DETAILS
        )

    requests = [
        (
            site,
            f"{site}/encyclopedia?type=ips&risk={level}&page={page}",
            generate_listing_page,
        )
        for site, level, max_page in plan
        for page in range(1, max_page + 2)
        for _ in range(rng.randrange(4))
    ]
    requests += [
        (site, generate_link(site), generate_detail_page) for site in SITES * 50
    ] + [(SITES[0], SITES[0], generate_detail_page)] * 90
    for fetch_id, (site, url, generate_page) in enumerate(
        rng.sample(requests, len(requests))
    ):
        body = rng.choice(
            [generate_page()] * 8
            + [None, generate_page() + "Access Denied", "<!-- Robot or Virus Scan -->"]
        )
        status = rng.choice([200] * 9 + [299, 300, None])
        yield fetch_id, site, url, generate_timestamp(), status, None, rng.choice(
            [None, 1, 20]
        ), body
