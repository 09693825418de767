"""Test row extraction: site rules on handwritten pages, full tables against a reference parser."""

import pytest

from chartspark.plans import extraction_steps, streams
from chartspark.sources import markup, pages
from tests import markup_samples as html
from tests import plain_extraction as plain
from tests.support import (
    assert_rows_equal,
    to_multiset,
    to_dicts,
    make_df,
    read_stored_rows,
    write_tables,
)


def parse_html_pages(spark, site, *html_docs, status=200):
    """Return each page's status and its rows as (position, rank, id, title, credit)."""
    input_pages = [
        html.page(page_id, site, text, status=status)
        for page_id, text in enumerate(html_docs)
    ]
    parsed = to_dicts(pages.parse_pages(make_df(spark, "chart_pages", input_pages)))
    parsed.sort(key=lambda page: page["page_id"])
    return [
        (page["status"], [tuple(row.values())[:5] for row in page["rows"]])
        for page in parsed
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp; b &lt;3 &#39;&#x27; &eacute;</p>", "a & b <3 '' é"),
        ("<p>1 < 2 <3</p>", "1 < 2 <3"),
        ("<p>a<!-- </p> <b> -->b</p>", "ab"),
        ("<P TITLE='x > y' data-a=\"it's\" b=c/>a<BR>b<br/></P>c", "ab"),
        ("<p>a<script>'</p>'</script><style>p > b {}</style>b</p>", "ab"),
        ("<p>a<i/></b><u>b</p>c", "ab"),
        ("<p>cut <a href='short", "cut "),
    ],
)
def test_parses_html_that_is_not_valid_xml(source, text):
    assert "".join(markup.parse_html(source).find("p").itertext()) == text


def test_billboard_applies_item_limit_before_dropping_invalid_items(spark):
    songs = [(rank, "Song", None if rank == 5 else "Ann") for rank in range(1, 102)]
    songs[6] = ("NEW", "Song", "Ann")
    ((_, rows),) = parse_html_pages(
        spark, "billboard", html.render_page("billboard", songs), status=503
    )
    assert [row[0] for row in rows] == [
        rank for rank in range(1, 101) if rank not in (5, 7)
    ]


def test_bugs_drops_incomplete_items_and_rejects_page_with_invalid_rank(spark):
    valid_item = html.bugs_item(1, "&nbsp;A  b\n", "Ann")
    assert parse_html_pages(
        spark,
        "bugs",
        html.bugs_page(
            valid_item,
            html.bugs_item("NEW", "B", None),
            html.bugs_item(3, "", "Cy", None),
        ),
        html.bugs_page(valid_item, html.bugs_item("NEW", "B", "Bo")),
        html.bugs_page(),
    ) == [
        ("extracted", [(1, 1, "77", "A  b", "Ann"), (3, 3, "", "", "Cy")]),
        ("broken", []),
        ("no_items", []),
    ]
    assert parse_html_pages(spark, "bugs", html.bugs_page(valid_item), status=400) == [
        ("http_error", [])
    ]


def test_genie_removes_first_badge_and_rejects_malformed_pages(spark):
    valid_item = html.genie_item(
        1, "<span>19<span>+</span></span>\n Lo\nng <span>Mix</span>", "Ann", None
    )
    assert parse_html_pages(
        spark,
        "genie",
        html.genie_page(valid_item),
        html.genie_page(),
        html.genie_page(valid_item, html.genie_item(2, "B", None)),
        html.genie_page(valid_item, html.genie_item("<b>2</b>", "B", "Bo")),
        html.genie_page(valid_item, date_field=""),
        None,
    ) == [
        ("extracted", [(1, 1, None, "Long Mix", "Ann")]),
        ("no_items", []),
        *[("broken", [])] * 3,
        ("fetch_failed", []),
    ]


def test_spotify_fallbacks(spark):
    title = html.spotify_title
    credit = html.spotify_credit
    ann = html.spotify_credit("<a>Ann</a>")
    tracks = {
        title("A")
        + credit("<span><a>Ann</a>, </span><span>Bo</span><a> Ann</a><a></a>"): (
            ("A", "Ann, Bo")
        ),
        title("") + "<strong>Not this</strong>" + ann: ("", "Ann"),
        "<div>Not this</div><strong>B</strong>" + ann: ("B", "Ann"),
        "<div> </div><div>C</div>" + ann: ("C", "Ann"),
        title("D") + "<!-- note --><p> Bo </p>": ("D", "Bo"),
        "<strong>E</strong><p>Cy</p>": ("E", "Cy"),
        title("&amp;" + "x" * 119) + ann: ("&" + "x" * 99, "Ann"),
        f"<strong>{'y' * 100}</strong><p>Cy</p>": ("y" * 100, "Cy"),
        "<strong> Padded </strong><p>Cy</p>": None,
        f"<strong>{'y' * 120}</strong><p>Cy</p>": None,
        "<strong>Two <i>nodes</i></strong><p>Cy</p>": None,
        title("F") + credit("") + "<p>Bo</p>": None,
        title("N/A") + ann: None,
        title("G"): None,
    }
    rows = [
        html.spotify_row("<b><span>0</span></b><span> 09 </span>", track)
        for track in tracks
    ]
    ((_, actual),) = parse_html_pages(
        spark, "spotify", html.spotify_page("<tr><td>Advert</td></tr>", *rows)
    )
    assert actual == [
        (position, 9, None, *names)
        for position, names in enumerate(tracks.values(), 2)
        if names
    ]


def test_spotify_track_ids_and_no_data_notices(spark):
    ids_by_url = {
        f"{html.TRACK_URL_PREFIX}abc?si=1": "abc",
        f"{html.TRACK_URL_PREFIX}old/track/new": "new",
        f"{html.TRACK_URL_PREFIX}?si=1": "",
        f"{html.TRACK_URL_PREFIX}{'x' * 60}": "x" * 50,
        "https://shop.stream.example/track/abc": None,
    }
    chart = html.spotify_page(
        *(html.spotify_item(1, "A", "Ann", href) for href in ids_by_url)
    )
    chart_result, *notice_results = parse_html_pages(
        spark, "spotify", chart, *(chart + n for n in pages.NO_DATA_NOTICES)
    )
    assert [row[2] for row in chart_result[1]] == list(ids_by_url.values())
    assert notice_results == [("no_data", [])] * 2


@pytest.fixture(scope="module")
def saved_pages(data_dir):
    return [
        {**page, "rows": plain.page_rows(page)}
        for page in read_stored_rows(data_dir, "chart_pages")
    ]


def flatten_page_rows(saved_pages):
    return [row for page in saved_pages for row in page["rows"] or []]


def expected_fetch_status(parsed_pages):
    if flatten_page_rows(parsed_pages):
        return "성공"
    return "실패" if any(page["html"] is not None for page in parsed_pages) else "에러"


def test_streaming_extraction_matches_reference_parser(spark, data_dir, saved_pages):
    assert_rows_equal(
        streams.stream_page_extraction(spark, data_dir), flatten_page_rows(saved_pages)
    )


EXPECTED_STEP_RESULTS = {
    "validate_rows": (
        ("page_id", "status", "item_count", "row_count"),
        [(1, "extracted", 101, 100), (2, "broken", 1, 0), (3, "extracted", 2, 1)],
    ),
    "first_items": (("position",), [(position,) for position in range(1, 101)]),
    "id_from_handler": (
        ("onclick", "music_id"),
        [("bugs.music.listen('77',true);", "77")],
    ),
    "id_from_url": (("position", "music_id"), [(1, "abc"), (2, None)]),
    "join_artists": (("names_found", "credit"), [(2, "Ann"), (None, None)]),
    "field_fallback": (
        ("rank", "title", "rank_fell_back", "title_fell_back"),
        [("01", "x" * 101, False, False), ("NEW", " B ", True, True)],
    ),
    "fit_to_schema": (
        ("music_rank", "music_name", "title_was_cut"),
        [(1, "x" * 100, True), (None, "B", False)],
    ),
}


@pytest.mark.parametrize("step", EXPECTED_STEP_RESULTS)
def test_extraction_steps(spark, tmp_path, step):
    spotify_html = html.spotify_page(
        html.spotify_item("01", "x" * 101, "<span>Ann</span>"),
        html.spotify_row("<span>NEW</span>", "<strong> B </strong>"),
    )
    input_pages = [
        html.page(
            1, "billboard", html.render_page("billboard", [(1, "A", "Ann")] * 101)
        ),
        html.page(2, "bugs", html.render_page("bugs", [("NEW", "A", "Ann")])),
        html.page(3, "spotify", spotify_html),
    ]
    columns, expected = EXPECTED_STEP_RESULTS[step]
    result_df = getattr(extraction_steps, step)(
        spark, write_tables(tmp_path, chart_pages=input_pages)
    )
    assert to_multiset(result_df, *columns) == to_multiset(expected)


def test_unparsable_page_is_marked_broken_without_affecting_others(spark):
    sites = ("billboard", "bugs", "genie", "spotify")
    input_pages = [html.page(1, site, html.UNPARSABLE_HTML) for site in sites]
    input_pages += [
        html.page(2, site, html.render_page(site, [(1, "Song", "Ann")]))
        for site in sites
    ]
    parsed_df = pages.parse_pages(make_df(spark, "chart_pages", input_pages))
    assert_rows_equal(
        parsed_df.select("page_id", "status"), [(1, "broken"), (2, "extracted")] * 4
    )
