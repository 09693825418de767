"""Small input tables made up mostly of edge cases. The malformed values are synthetic.

Values are sampled from short lists, so ties, duplicates and key collisions are frequent.
"""

import random
from datetime import date, timedelta
from itertools import count

from chartspark.sites import SITE_NAMES
from tests.markup_samples import page, render_page, run
from tests.support import batch, group_by_table, make_entry, record, rule

MONDAYS = [
    "20230605",
    "20230612",
    "20241202",
    "20241209",
    "20250512",
    "20250526",
    "20250602",
]
OTHER_DAYS = (
    "20220228 20230610 20230611 20240229 20250520 20250521 20250603 20250611 20250612"
)
INVALID_DATES = [
    "",
    "2025-06-",
    "250602",
    "20250230",
    "+2025060",
    "00000103",
    "20250602\n",
    "２0250602",
]
TITLES = [
    "Aa",
    "AA",
    "Bb",
    "Undefeated (feat. Cy)",
    "노래",
    "🌙",
    "ｚ",
    "Cc ",
    "",
    None,
]
CREDITS = [
    *["Ann", "ann", "Bo", "Cy", "Éve", "Eve", "Dee\xa0", "Loop", "", " , ", None],
    *["Ann, Bo", "ANN,ann , Dee", ",Cy,,Flo", "Flo, Gus", "Gus, Hal", "Ivy, Jo"],
]
RANKS = [1, 1, 1, 2, 2, 3, 4, 10, 11, 100, 101, 200, 201, 0, -3, 99_999_999]
IDS = ["1", "2", "3", "4", "5", "6", "", "None", None]
MARKETS = ["KR", "KR", "US", "GLOBAL"]

RULES = [
    rule(1, "bugs", "artist", "Ann", "Ann & Bo", only_title="Aa"),
    rule(2, "bugs", "artist", "Ann", "Bo"),
    rule(3, "bugs", "artist", "Ann", "Shadowed", only_title="Bb"),
    rule(4, "bugs", "artist", "Bo", "Cy"),
    rule(5, "bugs", "artist", "Cy", "Eve"),
    rule(6, "bugs", "title", "Aa", "Bb"),
    rule(7, "bugs", "title", "feat", "Feat", kind="substring"),
    rule(8, "bugs", "title", "Undefeated (feat. Cy)", "Shadowed"),
    rule(9, "genie", "artist", "Loop", "Loop"),
    rule(10, "genie", "artist", "Ann", "Bo"),
    rule(11, "genie", "artist", "Bo", "Ann"),
    rule(12, "genie", "artist", "Cy", "Ann"),
    rule(13, "spotify", "artist", ", ", " & ", only_title="Aa", kind="substring"),
    rule(14, "spotify", "title", "AA", "Aa"),
    rule(15, "spotify", "title", "AA", "Aa"),
    rule(16, "billboard", "title", "Never Listed", "Aa"),
    rule(17, "billboard", "title", "", "Untitled"),
    rule(18, "billboard", "title", "Bb", "Aa", only_title="Aa"),
]


def tables(seed=1):
    rng = random.Random(seed)
    runs, pages = _generate_runs_and_pages(rng)
    return {
        **group_by_table(_entries(rng)),
        "name_rules": RULES,
        "load_batches": _generate_batches(rng),
        "crawl_runs": runs,
        "chart_pages": pages,
        "page_templates": _build_templates(),
    }


def _entries(rng):
    rows = []
    for _ in range(1800):
        site = rng.choice([*SITE_NAMES, "spotify"])
        nulls = [] if site == "spotify" else [None]
        basedt = rng.choice([*MONDAYS * 6, *OTHER_DAYS.split(), *INVALID_DATES, *nulls])
        song = rng.choice(TITLES), rng.choice(CREDITS)
        market = rng.choice(MARKETS) if site == "spotify" else None
        if market == "KR" and song[1] in ("Gus, Hal", "Ivy, Jo", "Eve"):
            continue
        rank = rng.choice(RANKS + nulls)
        music_id = rng.choice(IDS)
        rows.append(
            make_entry(
                site, basedt, rank, *song, market, music_id, rng.choice([1, 1, 2])
            )
        )
    rows += rng.sample(rows, 200)
    rows += [
        {**row, "basedt": "20250609"} for row in rows if row["basedt"] == "20250526"
    ]
    rows += [
        make_entry(site, "20250602", 5, "T" * 101, "A" * 101) for site in SITE_NAMES
    ]

    spotify_rows_by_key = {
        (row["chart_id"], row["basedt"], row["country_code"], row["music_rank"]): row
        for row in rows
        if row["site"] == "spotify"
    }
    return [
        *(row for row in rows if row["site"] != "spotify"),
        *spotify_rows_by_key.values(),
    ]


def _generate_batches(rng):
    def generate_record():
        rank = rng.choice(
            [*range(1, 9)] * 5 + ["01", "002", None, "NEW", " 1", "1\n", "9" * 9]
        )
        title = rng.choice([*TITLES * 3, "🌙" * 100, "T" * 101, "T" * 201])
        market = rng.choice([*MARKETS * 5, None, "M" * 11])
        return record(rank, title, rng.choice(CREDITS), market, rng.choice(IDS))

    batches = [
        batch(
            batch_id,
            rng.choice([*SITE_NAMES * 4, "spotify", "spotify", "radio"]),
            rng.choice(
                [None, *([generate_record() for _ in range(size)] for size in range(6))]
            ),
            rng.choice(
                [*MONDAYS[-2:] * 6, "20250616", "20251006", "20250603", "2025-06-02"]
            ),
            minute=rng.randrange(4),
            chart_id=rng.choice([1, 2]),
        )
        for batch_id in rng.sample(range(1000), 200)
    ]
    return batches + rng.sample(batches, 30)


def _generate_runs_and_pages(rng):
    def generate_html(site):
        songs = [
            (
                rng.choice([rank] * 30 + ["NEW", 1, "007"]),
                rng.choice(
                    ["Aa", "B&amp;b", "&nbsp;노래\n", ""] * 8 + ["T" * 150, "T" * 201]
                ),
                rng.choice(["Ann", "<b>B</b>o<!-- draft -->"] * 15 + [None, "N/A"]),
            )
            for rank in range(1, rng.randrange(5))
        ]
        return rng.choice(
            [render_page(site, songs)] * 15 + [None, "<p>No data available</p>"]
        )

    runs = [run(0, "radio")]
    pages = [page(0, "radio", "<p>")]
    page_ids = count(1)
    for run_id in rng.sample(range(1, 1000), 150):
        site = rng.choice(SITE_NAMES)
        day = date(2025, 6, 2) + timedelta(rng.choice([-7, 0, 0, 1, 7, 35]))
        options = {"minute": rng.randrange(3), "chart": rng.choice([1, 2])}
        page_keys = {"genie": [(None, 1), (None, 2)], "spotify": [("KR", 1), ("US", 1)]}
        page_keys = page_keys.get(site, [(None, 1)])
        if site == "genie":
            options["grain"] = rng.choice("WWWWDMS")
        if site == "billboard" and rng.random() < 0.4:
            day = date(2025, 5, rng.choice([4, 4, 4, 11, 5]))
            end = rng.choice(
                [None, *(date(2025, 5, last) for last in (3, 10, 17, 17, 17, 18))]
            )
            options |= {"kind": "backfill", "end": end}
            page_keys = [(None, page_no) for page_no in range(4)]
        runs.append(run(run_id, site, day, **options))
        for market, page_no in page_keys + rng.choice(
            [[]] * 10 + [page_keys[:1], [(None, 3)]]
        ):
            if rng.random() < 0.9:
                status = rng.choice([200] * 8 + [None, 503])
                minute = options["minute"] + rng.choice([0, 5, 180, 181, -1])
                pages.append(
                    page(
                        next(page_ids),
                        site,
                        generate_html(site),
                        run_id,
                        market,
                        page_no,
                        status,
                        minute,
                    )
                )
        if rng.random() < 0.05:
            pages.append(
                page(
                    next(page_ids),
                    "bugs",
                    generate_html("bugs"),
                    rng.choice([run_id, -1]),
                )
            )
    return runs, pages


def _build_templates():
    page_keys = [
        ("billboard", None, 1),
        ("bugs", None, 1),
        ("genie", None, 1),
        ("genie", None, 2),
    ]
    page_keys += [("spotify", market, 1) for market in ("KR", "US", "GB")]
    return [
        {
            "template_id": template_id,
            "site": site,
            "country_code": market,
            "page_no": page_no,
            "url_template": "https://charts.example/{chart}/{grain}/{date}?again={date}",
        }
        for template_id, (site, market, page_no) in enumerate(page_keys)
    ]
